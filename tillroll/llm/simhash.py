"""Near-duplicate documents by SimHash, linked through deletion-variant signatures.

A document's fingerprint sums the bits of its word-shingle hashes. Two fingerprints
that differ in at most ``max_bits`` bits are cut into ``max_bits // 2 + 1`` segments;
then at least one segment differs in at most one bit. Every segment is therefore
indexed once for each of its bits, with that bit as a wildcard: fingerprints that
agree on such a key are compared in full. Each distinct fingerprint takes part once,
so a group of exact copies costs no more than one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import materialise, read_table, word_blocks
from tillroll.llm.components import connected_components

HASH_SEED = 42
# The eight bits of every byte value, lowest bit first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text as a signed integer.

    Only A-Z is lower-cased. A text with fewer words than a shingle counts as one
    shingle; a text without words, or a null, has fingerprint 0.
    """
    ones, total, carried = np.zeros(64, dtype=np.int64), 0, []

    def add(shingles: list[bytes]) -> int:
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles),
                             dtype="<u8", count=len(shingles)).view(np.uint8).reshape(-1, 8)
        for place in range(8):
            ones[place * 8:place * 8 + 8] += np.bincount(hashes[:, place], minlength=256) @ _BITS
        return len(shingles)

    for block in word_blocks((text or "").encode("utf-8", "surrogatepass").lower()):
        carried += block
        if len(carried) >= shingle_words:
            total += add([b" ".join(s) for s in zip(*(carried[i:] for i in range(shingle_words)))])
            carried = carried[len(carried) - shingle_words + 1:]
    if not total and carried:
        total = add([b" ".join(carried)])
    bits = np.packbits(ones * 2 > total, bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int, name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of ``text`` as a long column."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.withColumn(name, simhash("text"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (low, high) of distinct fingerprints that differ in at most ``max_bits`` bits.

    Each fingerprint has 64 keys, of which Spark's size estimate knows nothing. So the join is
    told to shuffle: the keys of a table small enough to broadcast may not fit into one process.
    """
    segments = max_bits // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        ones = (1 << (high - low)) - 1
        segment = F.shiftrightunsigned("fingerprint", low)
        keys += [segment.bitwiseAND(F.lit(_signed(ones ^ (1 << bit)))) for bit in range(high - low)]
    variants = prints.select("fingerprint", F.posexplode(F.array(*keys)).alias("wildcard", "rest"))
    left, right = variants.alias("l").hint("merge"), variants.alias("r")
    return (left.join(right, (F.col("l.wildcard") == F.col("r.wildcard")) & (F.col("l.rest") == F.col("r.rest"))
                      & (F.col("l.fingerprint") < F.col("r.fingerprint"))
                      & (F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= max_bits))
            .select(F.col("l.fingerprint").alias("low"), F.col("r.fingerprint").alias("high")))


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, first_id, root, component_id) for each fingerprint of ``prints`` (doc_id, fingerprint).

    ``root`` is a fingerprint of the group. It also tells groups apart that have the same
    component_id, or none.
    """
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(link_fingerprints(distinct, max_bits))
    linked = materialise(roots.select(F.col("node").alias("fingerprint"), "root")
                         .union(roots.select("root", "root").distinct())
                         .join(distinct, "fingerprint"))
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("lowest_id"))
    moved = linked.join(lowest, "root").select("fingerprint", "root", "lowest_id")
    return materialise(distinct.join(moved, "fingerprint", "left")
                       .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"),
                               F.coalesce("lowest_id", "first_id").alias("component_id")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text, ...).

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits. Rows without a doc_id are linked like any other but
    never name a component; a component of such rows only has a null id. Repeated
    rows come back as often as they came. Other columns are ignored.
    """
    prints = materialise(with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text"))
    return prints.join(fingerprint_groups(prints, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the smallest doc_id stays.

    Of repeated rows one stays. A group without any doc_id keeps one row.
    """
    own = "keep_print"
    while own in docs.columns:
        own += "_"
    marked = materialise(with_fingerprint(docs, shingle_words, own))
    groups = fingerprint_groups(marked.select("doc_id", F.col(own).alias("fingerprint")), max_bits)
    keepers = (groups.where(F.col("first_id").eqNullSafe(F.col("component_id")))
               .groupBy("root", "component_id").agg(F.min("fingerprint").alias(own)))
    kept = marked.join(keepers, marked["doc_id"].eqNullSafe(keepers["component_id"])
                       & (marked[own] == keepers[own]), "left_semi")
    return kept.dropDuplicates(["doc_id", own]).select(*docs.columns)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other: fingerprint and group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
