"""Remove lines that an earlier line already says, exactly or but for one word.

Two lines of at least ``min_words`` words are alike if inserting, deleting or replacing
one word makes them equal. Each line is indexed by its hash and by the hash of every
variant with one word left out. A variant that equals a whole line proves one missing
word; two variants that are equal and lack a word at the same place prove one replaced
word. So each match is verified by where its keys come from, and it is enough to know the
earliest line under each key: no pairs of lines are formed.

One edit leaves either the first or the last half of a line alone, so only lines that
share a half with another line are indexed at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import computed_once, materialise, read_table, words

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def variant_keys(line: str) -> np.ndarray:
    """The hash of the whole line, then of the line without its first, second, ... word."""
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in line.encode("utf-8", "surrogatepass").split()],
                      np.uint64)
    powers = np.cumprod(np.full(len(hashes), _BASE, np.uint64), dtype=np.uint64)
    through = np.cumsum(hashes * powers, dtype=np.uint64)
    whole = through[-1:]
    return np.concatenate([whole, through - hashes * powers + (whole - through) * _INVERSE]).view(np.int64)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for line, text in zip(batch.column("line").to_pylist(), batch.column("text").to_pylist()):
            keys = variant_keys(text)
            yield pa.record_batch({"key": keys, "place": np.arange(-1, len(keys) - 1, dtype=np.int32),
                                   "line": np.full(len(keys), line, np.int64)})


def near_repeats(lines: DataFrame) -> DataFrame:
    """The ``line`` of each row of (line, first, text) that is one word from a line with a smaller ``first``."""
    order = lines.select("line", "first")
    keys = materialise(lines.select("line", "text").mapInArrow(_index, "key long, place int, line long")
                       .join(order, "line"))
    whole, part = keys.where(F.col("place") < 0), keys.where(F.col("place") >= 0)
    earliest = [materialise(side.groupBy(*by).agg(F.min("first").alias("source")))
                for side, by in ((part, ["key", "place"]), (whole, ["key"]), (part, ["key"]))]
    matches = [part.join(earliest[0], ["key", "place"]), part.join(earliest[1], "key"), whole.join(earliest[2], "key")]
    later = [match.where(F.col("source") < F.col("first")).select("line") for match in matches]
    return later[0].union(later[1]).union(later[2]).distinct()


def drop_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """(doc_id, text, n_lines, n_removed): every row of ``docs`` (doc_id, text, ...) without repeated lines.

    Lines count in order of doc_id and place; the earliest stays. White space around a
    line and between its words makes no difference, blank lines always stay, and shorter
    lines than ``min_words`` must be equal. A null text stays null. Rows without a doc_id come
    last. Of repeated rows each keeps the same lines.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    each = texts.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("at", "line_text"))
    split = computed_once(each, "in_words", words(F.col("line_text"))).where(F.size("in_words") > 0)
    # Half the words of the line itself, and of one that lacks a word.
    size = F.size("in_words")
    halves = F.array_distinct(F.array(F.floor(size / 2).cast("int"), F.floor((size - 1) / 2).cast("int")))
    placed = materialise(split.select(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "at").alias("first"),
        F.xxhash64("in_words").alias("line"),
        F.when(size >= min_words, F.flatten(F.transform(halves, lambda half: F.array(
            F.xxhash64(F.lit(0), F.slice("in_words", 1, half)),
            F.xxhash64(F.lit(1), F.slice("in_words", -half, half)))))).alias("edges")))
    distinct = materialise(placed.groupBy("line").agg(F.min("first").alias("first"), F.first("edges").alias("edges")))
    edges = distinct.select("line", F.explode("edges").alias("edge"))
    shared = materialise(edges.groupBy("edge").agg(F.min("line").alias("low"), F.max("line").alias("high"))
                         .where(F.col("low") < F.col("high")).select("edge"))
    candidates = materialise(edges.join(shared, "edge").select("line").distinct().join(distinct, "line")
                             .select("line", "first", "first.doc_id", "first.text_hash", "first.at"))
    wanted = candidates.select("line", "first", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                               F.col("at").alias("_at"))
    written = each.join(wanted, each["doc_id"].eqNullSafe(wanted["_id"]) & (each["text_hash"] == wanted["_hash"])
                        & (each["at"] == wanted["_at"]))
    near = near_repeats(materialise(written.select("line", "first", F.col("line_text").alias("text"))
                                    .dropDuplicates(["line"])))
    kept = materialise(distinct.select("line", F.col("first").alias("source")).join(near, "line", "left_anti"))
    repeated = placed.join(kept, "line", "left").where(F.col("source").isNull() | (F.col("first") != F.col("source")))
    cuts = materialise(repeated.groupBy(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
                       .agg(F.collect_set("first.at").alias("cut")))
    joined = texts.join(cuts, texts["doc_id"].eqNullSafe(cuts["_id"]) & (texts["text_hash"] == cuts["_hash"]), "left")
    marked = computed_once(joined.withColumn("cut", F.coalesce("cut", F.array().cast("array<int>"))), "lines",
                           F.split("text", "\n"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("cut"))
    left = F.transform(places, lambda at: F.get("lines", at))
    return marked.select("doc_id", F.array_join(left, "\n").alias("text"),
                         F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.size("cut").alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already has."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
