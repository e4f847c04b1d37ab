"""Documents packed into as few training sequences of a fixed length as can be.

Pieces are dealt to groups of bounded size, each packed by one task: a first best-fit
packing, then a local search that exchanges pieces between sequences with room. Every
exchange makes the fuller of the two fuller still, so the sum of squared fills grows and
the emptiest sequences drain until they are gone. Since groups are equal random shares,
more groups cost at most about one unfilled sequence each.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import materialise, read_table
from tillroll.llm.token_files import text_blocks, worker_encoder

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def document_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids): the token ids of each document, an end id after them.

    Only documents of more than ``capacity`` ids are cut, into pieces of that many; the first
    takes what is left over. ``ids`` holds little-endian numbers of two bytes, of four where the
    vocabulary needs them; the checksum is that of four-byte numbers in either case. Null and
    empty texts consist of the end id. Repeated rows are documents of their own.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        end = np.array([end_id], encoder.dtype)
        for batch in batches:
            for part in text_blocks(batch):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text"))):
                    ids = np.concatenate([ids, end])
                    first = (len(ids) - 1) % capacity + 1
                    for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                        start = stop - capacity if piece else 0
                        own = ids[start:stop]
                        rows.append((doc_id, piece, start, len(own), crc32(own.astype("<u4").tobytes()), own.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place the longest first, each where it leaves the least room."""
    packed, rooms, with_room = [], 0, defaultdict(list)
    for length in sorted(lengths, reverse=True):
        fitting = rooms >> length  # bit n: some sequence has room for n more than this piece
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            packed[place].append(length)
        else:
            room, place = capacity, len(packed)
            packed.append([length])
        if room > length:
            with_room[room - length].append(place)
            rooms |= 1 << room - length
    return packed


class LocalSearch:
    """Exchanges between sequences with room, until none can be made fuller by another.

    A sequence takes one piece from an emptier one and gives nothing, one smaller piece or two
    smaller pieces for it. Pieces of equal length are alike, so only lengths are tracked.
    """

    def __init__(self, packed: list[list[int]], capacity: int):
        self.packed, self.capacity = packed, capacity
        self.fill = [sum(lengths) for lengths in packed]
        self.holders: dict[int, list[tuple[int, int]]] = defaultdict(list)  # length: (fill, sequence), emptiest first
        self.held, self.lengths = Counter(), 0  # bit n of ``lengths``: a sequence with room holds a piece of n
        for place in range(len(packed)):
            self._enter(place)

    def _enter(self, place: int) -> None:
        if self.fill[place] < self.capacity:
            for length in set(self.packed[place]):
                heapq.heappush(self.holders[length], (self.fill[place], place))
                self.held[length] += 1
                self.lengths |= 1 << length

    def _leave(self, place: int) -> None:
        if self.fill[place] < self.capacity:
            for length in set(self.packed[place]):
                self.held[length] -= 1
                if not self.held[length]:
                    self.lengths &= ~(1 << length)

    def _emptiest(self, length: int, but: int) -> int | None:
        """The emptiest other sequence with room that holds a piece of this length."""
        heap, own = self.holders[length], None
        while heap:
            fill, place = heap[0]
            if self.fill[place] != fill or length not in self.packed[place]:
                heapq.heappop(heap)  # changed since it was noted
            elif place == but:
                own = heapq.heappop(heap)
            else:
                break
        found = heap[0][1] if heap else None
        if own:
            heapq.heappush(heap, own)
        return found

    def improve(self, place: int) -> int | None:
        """Make the best exchange that fills this sequence; returns the other one, or None if there is none."""
        own = sorted(set(self.packed[place]))
        room, best = self.capacity - self.fill[place], None
        twice = [length for length in own if self.packed[place].count(length) > 1]
        for given in chain([()], ((length,) for length in own), combinations(own, 2), ((x, x) for x in twice)):
            least = sum(given)
            wanted = (self.lengths & (1 << least + room + 1) - 1) >> least + 1
            if wanted and (gain := wanted.bit_length()) > (best[0] if best else 0):
                other = self._emptiest(least + gain, place)
                if other is not None and self.fill[place] + gain > self.fill[other]:
                    best = gain, given, other
                    if gain == room:
                        break
        if not best:
            return None
        gain, given, other = best
        for changed in (place, other):
            self._leave(changed)
        taken = sum(given) + gain
        self.packed[other].remove(taken)
        self.packed[place].append(taken)
        for length in given:
            self.packed[place].remove(length)
            self.packed[other].append(length)
        self.fill[place] += gain
        self.fill[other] -= gain
        for changed in (place, other):
            self._enter(changed)
        return other

    def run(self) -> list[list[int]]:
        """The sequences left once no exchange improves any of them."""
        waiting = {place for place in range(len(self.packed)) if self.fill[place] < self.capacity}
        while waiting:
            changed = set()
            for place in sorted(waiting, key=lambda place: -self.fill[place]):
                while 0 < self.fill[place] < self.capacity and (other := self.improve(place)) is not None:
                    changed |= {place, other}
            waiting = {place for place in changed if 0 < self.fill[place] < self.capacity}
        return [lengths for lengths in self.packed if lengths]


def pack(pieces: DataFrame, capacity: int = 1024, group_rows: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the place of each piece in a sequence of at most ``capacity``.

    ``pieces`` has a column ``length`` of 1 to ``capacity`` and is best a written table, as it
    is counted first; other columns are kept. The pieces of a sequence follow each other
    without gaps. Repeated rows are packed one by one; an empty table gives an empty one.
    """
    groups = -(-pieces.count() // group_rows) or 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = [batch for batch in batches if batch.num_rows]
        if not dealt:
            return
        rows = pa.Table.from_batches(dealt)
        lengths = rows["length"].to_numpy()
        packed = LocalSearch(best_fit(lengths.tolist(), capacity), capacity).run()
        flat = np.fromiter(chain.from_iterable(packed), np.int64, len(lengths))
        sizes = np.fromiter(map(len, packed), np.int64, len(packed))
        ends = np.cumsum(flat)
        firsts = np.repeat((np.cumsum(sizes) - sizes), sizes)
        order, slots = np.argsort(lengths, kind="stable"), np.argsort(flat, kind="stable")
        sequence, offset = np.empty((2, len(lengths)), np.int64)
        sequence[order] = (TaskContext.get().partitionId() << 32) + np.repeat(np.arange(len(packed)), sizes)[slots]
        offset[order] = (ends - flat - (ends - flat)[firsts])[slots]
        placed = rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from placed.to_batches(max_chunksize=5000)

    kept = pieces.drop("sequence_id", "offset")
    schema = kept.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return kept.repartition(groups).mapInArrow(place, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents and report where each piece went, with the checksum of its ids.

    The tokenizer is ``byte_bpe_50k.json`` of the folder in TOKENIZER_DIR unless given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = materialise(document_pieces(read_table(spark, data_dir, "documents"), tokenizer_file))
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
                               "offset")
