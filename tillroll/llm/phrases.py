"""Fixed expressions of a corpus, mined from a weighted de Bruijn graph of its words.

Texts are cut into pieces at punctuation and line ends. Runs of three words are the
graph's nodes; a run of four words is an edge between the two nodes that overlap in it.
Every word of the corpus starts one run, which stops at the end of its piece, so the
runs that pass or end at a node add up to the occurrences of each shorter phrase.

Edges that can't occur often enough are cut back to their longest frequent part before
anything is shuffled. A fixed-size table of hash counters tells which: it never counts
too low, so no frequent phrase is lost, however full it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import materialise, read_table, word_blocks

LONGEST = 4
_END = b"."
# A-Z become a-z, a tab a space, and . , ; : ! ? and line ends the mark of a piece's end.
_FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t,;:!?\n\v\f\r", bytes(range(97, 123)) + b" " + _END * 9)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 12  # counters in one row on their way to being added up


class _Block:
    """Words in a row and the language of each; runs may start at the first ``starts`` of them."""

    def __init__(self, words: list[bytes], owners: np.ndarray, langs: list[str], starts: int):
        coded = pa.array(words, pa.binary()).dictionary_encode()
        self.vocabulary, self.ids = coded.dictionary, coded.indices.to_numpy()
        self.owners, self.langs, self.starts = owners[:starts], langs, starts

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from one word: which starts have such a run, and the hashes of the runs."""
        listed = self.vocabulary.to_pylist()
        hashes = pd.util.hash_array(np.array(listed, object), categorize=False)
        is_end = np.fromiter((word == _END for word in listed), bool, len(listed))
        mixed = pd.util.hash_array(np.array(self.langs, object), categorize=False)[self.owners]
        whole = np.ones(self.starts, bool)
        for at in range(LONGEST):
            ids = self.ids[at:at + self.starts]
            whole = whole & ~is_end[ids]
            mixed = (mixed ^ hashes[ids]) * _MIX
            yield whole, mixed

    def counted(self, depth: np.ndarray) -> pa.RecordBatch:
        """(lang, phrase, n) of the runs, each cut to ``depth`` words; piece ends start none."""
        is_word = self.ids[:self.starts] != pc.index(self.vocabulary, pa.scalar(_END, pa.binary())).as_py()
        columns = {"lang": self.owners[is_word]}
        for at in range(LONGEST):
            columns[f"w{at}"] = pa.array(self.ids[at:at + self.starts][is_word], mask=depth[is_word] <= at)
        found = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
        parts = [self.vocabulary.take(found[f"w{at}"].combine_chunks()) for at in range(LONGEST)]
        parts[0] = pc.fill_null(parts[0], b"")  # a row of nulls alone would be left out
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary()), null_handling="skip")
        langs = pa.array(self.langs, pa.string()).take(found["lang"].combine_chunks())
        return pa.record_batch({"lang": langs, "phrase": phrases.cast(pa.string()),
                                "n": found["count_all"].combine_chunks()})


def _blocks(batches: Iterator[pa.RecordBatch], size: int = 1 << 18) -> Iterator[_Block]:
    """The words of a task's texts in blocks; each starts with the last words of the one before."""
    langs: dict[str, int] = {}
    words, owners, over = [], [], LONGEST - 1
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for text, lang in zip(texts, batch.column("lang").to_pylist()):
            owner = langs.setdefault(lang, len(langs))
            folded = (text.as_py() or b"").translate(_FOLD).replace(_END, b" " + _END + b" ")
            for part in word_blocks(folded + b" " + _END):
                words += part
                owners.append(np.full(len(part), owner))
                if len(words) >= size:
                    flat = np.concatenate(owners)
                    yield _Block(words, flat, list(langs), len(words) - over)
                    words, owners = words[-over:], [flat[-over:]]
    if words:
        yield _Block(words + [_END] * over, np.concatenate(owners), list(langs), len(words))


def _frequent_buckets(texts: DataFrame, min_count: int, bits: int) -> np.ndarray:
    """Which of 2^bits hash buckets hold at least ``min_count`` runs, of any length."""
    shift, kind = np.uint64(64 - bits), np.min_scalar_type(min_count)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, kind)  # no higher than min_count, so that a byte is enough
        for block in _blocks(batches):
            for whole, hashes in block.runs():
                found, times = np.unique((hashes[whole] >> shift).astype(np.int64), return_counts=True)
                counts[found] = np.minimum(counts[found] + times, min_count)
        chunks = counts.reshape(-1, _CHUNK)
        used = np.flatnonzero(chunks.any(axis=1))
        for at in range(0, len(used), 256):
            part = used[at:at + 256]
            yield pa.record_batch({"chunk": pa.array(part, pa.int32()),
                                   "counts": pa.array([chunks[row].tobytes() for row in part], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
                added = np.frombuffer(counts, kind) + sums.get(chunk, np.zeros(_CHUNK, np.int64))
                sums[chunk] = np.minimum(added, min_count).astype(kind)
        yield pa.record_batch({"chunk": pa.array(list(sums), pa.int32()),
                               "often": pa.array([np.packbits(total >= min_count).tobytes() for total in sums.values()],
                                                 pa.binary())})

    often = np.zeros((1 << bits) // _CHUNK * (_CHUNK // 8), np.uint8).reshape(-1, _CHUNK // 8)
    added = texts.mapInArrow(count, "chunk int, counts binary").repartition("chunk").mapInArrow(
        add, "chunk int, often binary")
    for row in added.collect():  # one bit for each bucket
        often[row["chunk"]] = np.frombuffer(row["often"], np.uint8)
    return often.reshape(-1)


def phrase_edges(docs: DataFrame, min_count: int = 30, bits: int = 25) -> DataFrame:
    """(lang, phrase, n): the run that each word of the corpus starts, counted and written.

    A run has four words unless its piece ends before, or the longer run surely occurs less
    than ``min_count`` times in its language; a word that does so itself counts under the
    empty phrase. Null texts are empty; documents without a language form the language ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    often, shift = _frequent_buckets(texts, min_count, bits), np.uint64(64 - bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            depth, going = np.zeros(block.starts, np.int8), np.ones(block.starts, bool)
            for whole, hashes in block.runs():
                bucket = (hashes >> shift).astype(np.int64)
                going &= whole & ((often[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8)) & 1).astype(bool)
                depth += going
            yield block.counted(depth)

    runs = texts.mapInArrow(count, "lang string, phrase string, n long")
    return materialise(runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def phrase_counts(edges: DataFrame, min_count: int = 30) -> DataFrame:
    """(lang, phrase, size, n) of every phrase of one to four words that occurs ``min_count`` times.

    A phrase occurs as often as runs start with it: those that pass it and those that end there.
    Each length is summed from the sums of the next longer one, which are far fewer than the runs.
    """
    runs = edges.where("phrase <> ''").withColumn("size", F.size(F.split("phrase", " ")))
    longer = runs.where(F.col("size") == LONGEST).select("lang", "phrase", "size", "n")
    counts = longer
    for size in range(LONGEST - 1, 0, -1):
        passing = longer.select("lang", F.substring_index("phrase", " ", size).alias("phrase"), "n")
        ending = runs.where(F.col("size") == size).select("lang", "phrase", "n")
        longer = (passing.unionByName(ending).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                  .select("lang", "phrase", F.lit(size).alias("size"), "n"))
        counts = counts.unionByName(longer)
    return counts.where(F.col("n") >= min_count)


def _last_words(phrase: str, count: int):
    return F.substring_index(phrase, " ", -count)


def compact_paths(counts: DataFrame) -> DataFrame:
    """(lang, phrase, n): the frequent edges, joined to long phrases wherever the path doesn't branch.

    Two edges are joined if both carry all that passes the node between them. Every
    four-word phrase of a path occurs ``n`` times, and so does every node inside it. The
    ends of paths are found by doubling: n steps take log2(n) joins.
    """
    edges = counts.where(F.col("size") == LONGEST).select("lang", "phrase", "n")
    nodes = counts.where(F.col("size") == LONGEST - 1).select("lang", F.col("phrase").alias("node"), "n")
    into = edges.select("lang", _last_words("phrase", LONGEST - 1).alias("node"), "n", F.col("phrase").alias("before"))
    out = edges.select("lang", F.substring_index("phrase", " ", LONGEST - 1).alias("node"), "n", "phrase")
    links = nodes.join(into, ["lang", "node", "n"]).join(out, ["lang", "node", "n"]).select("lang", "phrase", "before")
    # first: the earliest edge reached so far, ``steps`` edges before; open while it has one before it.
    reached = materialise(edges.join(links, ["lang", "phrase"], "left").select(
        "lang", "phrase", "n", F.coalesce("before", "phrase").alias("first"),
        F.col("before").isNotNull().cast("long").alias("steps"), F.col("before").isNotNull().alias("open")))
    while not reached.where("open").isEmpty():
        earlier = reached.select("lang", F.col("phrase").alias("first"), F.col("first").alias("_first"),
                                 F.col("steps").alias("_steps"), F.col("open").alias("_open"))
        reached = materialise(reached.join(earlier, ["lang", "first"]).select(
            "lang", "phrase", "n", F.col("_first").alias("first"), (F.col("steps") + F.col("_steps")).alias("steps"),
            F.col("_open").alias("open")))
    in_order = F.array_sort(F.collect_list(F.struct("steps", _last_words("phrase", 1).alias("word"))))
    return (reached.groupBy("lang", "first", "n").agg(in_order.alias("edges"))
            .select("lang", F.concat_ws(" ", F.substring_index("first", " ", LONGEST - 1),
                                        F.col("edges.word")).alias("phrase"), "n"))


def _held_phrases(holders: DataFrame, shorter_than: int) -> DataFrame:
    """(lang, phrase, held): the most occurrences of a longer phrase around each phrase."""
    words = F.split("phrase", " ")
    held = F.flatten(F.transform(F.sequence(F.lit(2), F.lit(shorter_than - 1)), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1),
        lambda at: F.array_join(F.slice("words", at, size), " "))))
    return (holders.select("lang", "n", F.explode(F.array(words)).alias("words"))
            .select("lang", "n", F.explode(held).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("n").alias("held")))


def collocations(docs: DataFrame, min_count: int = 30, held_percent: int = 80, most: int = 2000,
                 bits: int = 25) -> DataFrame:
    """Each language's ``most`` strongest phrases: (lang, rank, phrase, a, l, r, n, score).

    A phrase of two to four words with ``a`` >= ``min_count`` occurrences is cut in two where its parts
    (``l`` and ``r`` occurrences) predict it worst; its score is 2,000,000 a / (l + r), rounded
    down. Phrases that occur inside a longer one in ``held_percent`` of all cases are left
    out. ``n`` counts the language's words. Ties go to the more frequent phrase, then to
    the first in byte order. Without documents, or with none frequent, the result is empty.
    Repeated rows count as often as they come, other columns are ignored.
    """
    edges = phrase_edges(docs, min_count, bits)
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = materialise(phrase_counts(edges, min_count))
    nodes = counts.where(F.col("size") == LONGEST - 1).select("lang", "phrase", "n")
    held = (_held_phrases(compact_paths(counts), LONGEST).unionByName(_held_phrases(nodes, LONGEST - 1))
            .groupBy("lang", "phrase").agg(F.max("held").alias("held")))
    found = (counts.where("size > 1").withColumnRenamed("n", "a").join(held, ["lang", "phrase"], "left")
             .where(F.col("held").isNull() | (100 * F.col("held") < held_percent * F.col("a"))))
    part = counts.select("lang", F.col("phrase").alias("part"), "n")
    cuts = (found.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - size)"))
            .join(part.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(part.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("worst")).select("lang", "phrase", "a", "worst.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The first of all are among the first of each part, so no task sorts a whole language.
    spread = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = spread.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(
        F.col("rank") <= most)
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
