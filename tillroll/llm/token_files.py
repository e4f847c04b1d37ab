"""Tokenised corpora as Arrow files of equal-length sequences.

Documents in order of doc_id become one stream of token ids, an end id after each, cut
into sequences of equal length. A shard is an Arrow IPC file whose record batches hold
two fixed-size-list columns: ``ids`` and ``mask`` (false where the last sequence is
filled up). Fixed-size lists lie in one flat buffer, so a memory-mapped shard gives any
sequence without copying. Beside each shard lies a small file that tells where its
documents start.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import materialise, read_table
from tillroll.session import work_dir

# White space beside white space or at an end of the text: such texts are encoded whole.
_SPACE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
_UNEVEN = f"{_SPACE}{{2}}|^{_SPACE}|{_SPACE}$|\\x01"
_FIRST = "\x01"
_SHORT = 40  # characters of the longest word that is kept
MOST_WORDS = 1_000_000  # kept by each Python worker, in some 200 MB
_BLOCK = 1 << 20  # bytes of text encoded together; the tokenizer takes many times that in memory


def text_blocks(batch: pa.RecordBatch, most_bytes: int = _BLOCK) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of at most 1000 rows and ``most_bytes`` of text; a longer text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    through = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = through[start - 1] if start else 0
        fitting = int(np.searchsorted(through, before + most_bytes, side="right"))
        end = min(max(fitting, start + 1), start + 1000)
        yield batch.slice(start, end - start)
        start = end


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each different word once.

    Such a tokenizer never joins what stands before a single space with what follows,
    so a text's ids are those of its space-led words in a row. The short words seen last are
    kept, about ``most_words`` of them. The tokenizer's special tokens count as such where
    a text holds them, unless ``special_as_text``.
    """

    def __init__(self, tokenizer_file: str, most_words: int = MOST_WORDS, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = special_as_text
        special = [] if special_as_text else [
            re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.uneven = "|".join([_UNEVEN, *special])
        # Ids that begin with a space, and whether words can be encoded together: no added token spans two.
        size = self.tokenizer.get_vocab_size()
        self.led = np.fromiter(((self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(size)), bool, size)
        self.together = not any(" " in token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.most_words, self.known, self.older = most_words, {}, {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        code = "H" if self.dtype.itemsize == 2 else "I"
        return [array(code, found.ids).tobytes()
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it; all words are encoded as one text and told apart by it."""
        if not words or not self.together:
            return self._encode([" " + word for word in words])
        joined = self._encode([" " + " ".join(words)])[0]
        starts = np.flatnonzero(self.led[np.frombuffer(joined, self.dtype)]) * self.dtype.itemsize
        edges = [*starts.tolist(), len(joined)]
        return [joined[start:end] for start, end in zip(edges, edges[1:])]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        uneven = pc.match_substring_regex(texts, self.uneven)
        whole = iter(self._encode(texts.filter(uneven).to_pylist()))
        first, nothing = (pa.scalar(value, pa.large_string()) for value in (_FIRST, ""))
        even = pc.binary_join_element_wise(first, texts.filter(pc.invert(uneven)), nothing)
        split = pc.split_pattern(even, " ")
        coded = split.flatten().dictionary_encode()
        found = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        pieces = list(map(self.known.get, found))
        unseen = [at for at, ids in enumerate(pieces) if ids is None]
        for at in unseen:
            pieces[at] = self.older.get(found[at])
        new = [at for at in unseen if pieces[at] is None]
        opening = [at for at in new if found[at][:1] == _FIRST]
        later = [at for at in new if found[at][:1] != _FIRST]
        for places, fresh in ((opening, self._encode([found[at][1:] for at in opening])),
                              (later, self._encode_words([found[at] for at in later]))):
            for at, ids in zip(places, fresh, strict=True):
                pieces[at] = ids
        self.known.update({word: pieces[at] for at in unseen if len(word := found[at]) <= _SHORT})
        if len(self.known) > self.most_words // 2:
            self.known, self.older = {}, self.known
        ids = np.frombuffer(b"".join(pieces), self.dtype)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // self.dtype.itemsize
        starts = np.cumsum(lengths) - lengths
        order = coded.indices.to_numpy()
        ends = split.offsets.to_numpy() - (split.offsets[0].as_py() if len(split) else 0)
        at = 0
        for is_whole in uneven.to_pylist():
            if is_whole:
                yield np.frombuffer(next(whole), self.dtype)
                continue
            own = order[ends[at]:ends[at + 1]]
            at += 1
            size = lengths[own]
            through = np.cumsum(size)
            yield ids[np.repeat(starts[own] - through + size, size) + np.arange(through[-1])]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str, most_words: int = MOST_WORDS) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer_file, most_words)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def _write_file(path: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]) -> None:
    """Write an Arrow file under another name and move it in place once it is whole."""
    system, target = _file_system(path)
    unfinished = f"{target}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as sink, pa.ipc.new_file(sink, schema) as writer:
        for batch in batches:
            writer.write_batch(batch)
    system.move(unfinished, target)


def _sequences(documents: Iterable[np.ndarray], schema: pa.Schema, length: int,
               per_batch: int) -> Iterator[pa.RecordBatch]:
    """Record batches of ``per_batch`` sequences of ``length`` ids; the last one may be shorter."""
    dtype = schema.field("ids").type.value_type.to_pandas_dtype()
    room = np.zeros(length * per_batch, dtype)

    def batch(filled: int) -> pa.RecordBatch:
        used = -(-filled // length) * length
        mask = np.arange(used) < filled
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(flat), length) for flat in (room[:used].copy(), mask)]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    filled = 0
    for ids in documents:
        while len(ids):
            part = ids[:len(room) - filled]
            room[filled:filled + len(part)] = part
            filled, ids = filled + len(part), ids[len(part):]
            if filled == len(room):
                yield batch(filled)
                filled = 0
                room[:] = 0
    if filled:
        yield batch(filled)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int,
                      length: int = 1024, per_batch: int = 1024, most_words: int = MOST_WORDS) -> DataFrame:
    """Write ``docs`` (doc_id, text, ...) as shards in ``folder``; returns (shard, path, tokens, first).

    ``first`` counts the ids of all shards before. Documents stand in ascending order of
    doc_id, null ids first, repeated rows as often as they come; null and empty texts
    consist of the end id. An empty table writes no shard. ``folder`` is shared by all
    executors; a repeated task writes the same file again. Fewer ``most_words`` take less
    memory and more time.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file, most_words)
        end = np.array([end_id], encoder.dtype)
        doc_ids, sizes = [], []

        def documents() -> Iterator[np.ndarray]:
            for batch in batches:
                for part in text_blocks(batch):
                    doc_ids.extend(part.column("doc_id").to_pylist())
                    for ids in encoder.encode(part.column("text")):
                        sizes.append(len(ids) + 1)
                        yield np.concatenate([ids, end])

        schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(encoder.dtype), length)),
                            ("mask", pa.list_(pa.bool_(), length))])
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}"
        first = next(stream := documents(), None)
        if first is None:
            return
        chained = (ids for source in ([first], stream) for ids in source)
        _write_file(f"{path}.arrow", schema, _sequences(chained, schema, length, per_batch))
        through = np.cumsum(np.array(sizes, np.int64))
        index = pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "start": through - sizes,
                                 "n_tokens": np.array(sizes, np.int64)})
        _write_file(f"{path}.documents.arrow", index.schema, [index])
        yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "path": [path],
                               "tokens": pa.array([int(through[-1])], pa.int64())})

    system, target = _file_system(folder)
    system.create_dir(target)
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    shards = materialise(ordered.mapInArrow(write, "shard int, path string, tokens long"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return shards.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


class TokenShard:
    """Random access to a written shard; local files are memory-mapped."""

    def __init__(self, path: str):
        system, target = _file_system(f"{path}.arrow")
        source = pa.memory_map(target) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(target)
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("ids").type.list_size
        self.per_batch = self.reader.get_batch(0).num_rows
        with _file_system(f"{path}.documents.arrow")[0].open_input_file(
                _file_system(f"{path}.documents.arrow")[1]) as index:
            self.documents = pa.ipc.open_file(index).read_all()

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """The ids and the mask of one sequence; the ids are a view of the file."""
        batch = self.reader.get_batch(number // self.per_batch)
        row = number % self.per_batch
        return (batch.column("ids")[row].values.to_numpy(zero_copy_only=True), batch.column("mask")[row].values)

    def span(self, start: int, count: int) -> np.ndarray:
        """``count`` ids of the shard's stream from ``start``."""
        size, parts = self.length * self.per_batch, []
        while count:
            flat = self.reader.get_batch(start // size).column("ids").flatten().to_numpy(zero_copy_only=True)
            part = flat[start % size:start % size + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def read_documents(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the shards' files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                shard = TokenShard(path)
                starts, counts = (shard.documents[name].to_numpy() for name in ("start", "n_tokens"))
                sums = [zlib.crc32(shard.span(start, count).astype("<u4").tobytes())
                        for start, count in zip(starts.tolist(), counts.tolist())]
                yield pa.record_batch({"doc_id": shard.documents["doc_id"].combine_chunks(), "start": starts + first,
                                       "n_tokens": counts, "ids_crc32": pa.array(sums, pa.int64())})

    spread = shards.repartition(int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files under the work folder and report each from what was written."""
    return tokenise(read_table(spark, data_dir, "documents"))


def tokenise(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2,
             most_words: int = MOST_WORDS) -> DataFrame:
    """Token files of ``docs`` in a new folder of this run, read back document by document.

    The tokenizer is ``byte_bpe_50k.json`` of the folder in TOKENIZER_DIR unless given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_documents(write_token_files(docs, tokenizer_file, work_dir(docs.sparkSession), end_id,
                                            most_words=most_words))
