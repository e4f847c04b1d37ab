"""Remove passages that an earlier document already has, by relative Lempel-Ziv parsing.

Every document is parsed against the text of all documents with a smaller doc_id: going
from left to right, the longest stretch whose every run of ``length`` words is found in
that reference becomes one factor. Runs are looked up across the place where one source
document of the reference gives way to another, so a factor's ends are exact.

The reference is too large for any machine, so it is indexed by hashes, in two steps.
First each document names anchors: of every run of ``length`` words, the smallest hash of
its short word groups. Two equal runs have equal anchors, and most anchors occur in one
document only. Only runs with a shared anchor are then indexed in full, each with the
smallest doc_id that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import materialise, read_table

GROUP_WORDS = 10
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


def _run_hashes(hashes: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A hash of every run of ``length`` words, by doubling: runs of 1, 2, 4, ... words are joined."""
    count = len(hashes) - length + 1
    total, power, done, base = np.zeros(count, np.uint64), hashes, 0, np.uint64(factor)
    size = 1
    while length >> size.bit_length() - 1:
        if length & size:
            total = total * base + power[done:done + count]
            done += size
        step = _mix(power * base + np.uint64(size))
        power = step[:-size] + power[size:] if len(power) > size else power[:0]
        size *= 2
    return _mix(total)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    size, low = 1, values
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return np.minimum(low[:len(values) - width + 1], low[width - size:])


def run_anchors(hashes: np.ndarray, length: int) -> np.ndarray:
    """The anchor of every run of ``length`` words, as signed integers."""
    if len(hashes) < length:
        return np.empty(0, np.int64)
    group = min(GROUP_WORDS, length)
    return _smallest(_run_hashes(hashes, group, 0x2545F4914F6CDD1D), length - group + 1).view(np.int64)


def _text_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _describe(length: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, anchors = [], [], []
            for text in batch.column("text").to_pylist():
                words = _text_words(text)
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                anchors.append(np.unique(run_anchors(_word_hashes(words), length)))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                "n_words": pa.array(counts, pa.int64()), "kept_sha256": digests,
                "anchors": pa.array(anchors, pa.list_(pa.int64()))})
    return describe


def _index_runs(length: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                hashes = _word_hashes(_text_words(batch.column("text")[row].as_py()))
                shared = batch.column("shared")[row].values.to_numpy()
                at = np.flatnonzero(np.isin(run_anchors(hashes, length), shared))
                runs, checks = (_run_hashes(hashes, length, factor)[at].view(np.int64)
                                for factor in (0x5851F42D4C957F2D, 0x14057B7EF767814F))
                yield pa.record_batch({
                    "run": runs, "check": (checks >> 32).astype(np.int32), "at": at.astype(np.int32),
                    "doc_id": pa.array([batch.column("doc_id")[row].as_py()] * len(at), pa.int64()),
                    "text_hash": pa.array([batch.column("text_hash")[row].as_py()] * len(at), pa.int64())})
    return index


def factors(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Greedy factors (first word, end word) from the starts of all runs found in the reference."""
    starts = np.sort(starts)
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > 1) + 1
    return [(int(part[0]), int(part[-1]) + length) for part in np.split(starts, breaks)]


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, digests, spans = [], [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts")):
                words = _text_words(text)
                keep = np.ones(len(words), bool)
                found = factors(starts.values.to_numpy(), length)
                for first, end in found:
                    keep[first:end] = False
                counts.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                digests.append(hashlib.sha256(b" ".join(words[at] for at in np.flatnonzero(keep))).hexdigest())
                spans.append([{"first": first, "end": end} for first, end in found])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "kept_sha256": digests,
                "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))})
    return cut


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, spans) for every row of ``docs`` (doc_id, text, ...).

    ``spans`` lists the factors of at least ``length`` words that stand in a document
    with a smaller doc_id, as word numbers, end exclusive; ``kept_sha256`` hashes the other
    words, joined by single spaces. Null and empty texts have no words. A row without a
    doc_id comes after all others and serves none as reference; repeated rows are parsed
    alike and do not count as each other's source.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    described = materialise(texts.mapInArrow(
        _describe(length), "doc_id long, text_hash long, n_words long, kept_sha256 string, anchors array<long>"))
    named = described.select("doc_id", "text_hash", F.explode("anchors").alias("anchor"))
    owners = named.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                         F.max(F.col("doc_id").isNull()).alias("unnamed"))
    shared = materialise(owners.where((F.col("low") < F.col("high"))
                                      | (F.col("unnamed") & F.col("low").isNotNull())).select("anchor"))
    concerned = materialise(named.join(shared, "anchor").distinct()
                            .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
                            .agg(F.collect_list("anchor").alias("shared")))
    same = lambda left, right: left["doc_id"].eqNullSafe(right["_id"]) & (left["text_hash"] == right["_hash"])
    parsed = materialise(texts.join(concerned, same(texts, concerned)).drop("_id", "_hash"))
    runs = materialise(parsed.dropDuplicates(["doc_id", "text_hash"]).mapInArrow(
        _index_runs(length), "run long, check int, at int, doc_id long, text_hash long"))
    reference = materialise(runs.groupBy("run", "check").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.max(F.col("doc_id").isNull()).alias("unnamed"))
        .where((F.col("low") < F.col("high")) | (F.col("unnamed") & F.col("low").isNotNull()))
        .select("run", "check", "low"))
    found = materialise(runs.join(reference, ["run", "check"])
                        .where(F.col("doc_id").isNull() | (F.col("low") < F.col("doc_id")))
                        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
                        .agg(F.collect_list("at").alias("starts")))
    cut = parsed.select("doc_id", "text_hash", "text").join(found, same(parsed, found)).select(
        "doc_id", "text", "starts").mapInArrow(
        _cut(length), "doc_id long, n_words long, n_removed long, kept_sha256 string, "
                      "spans array<struct<first: long, end: long>>")
    whole = described.join(found, same(described, found), "left_anti").select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256",
        F.array().cast("array<struct<first: long, end: long>>").alias("spans"))
    return whole.unionByName(cut)


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
