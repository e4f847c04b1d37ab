"""Mix sources to target weights by systematic sampling.

Every source has a target size in words. A document's expected number of copies is
its source's target over its source's size. Within a source the documents stand in
order of size; the running sum of expected copies starts at one random offset, and a
document is taken once for every whole number that its own share of the sum crosses.
So each document is taken the floor or the ceiling of its expectation, and since
documents of like size stand together, the words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import materialise, read_table
from tillroll.operators.ranking import with_global_position

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Targets per source: (source, source_size, keys, weight, target, first_key).

    Sources in code-point order, null last, take the ``weights`` in turn. Together they
    get as many words as all sources have; none gets more than ``max_repeats`` times
    its own size, and what it can't use is shared among the rest by weight. That level
    is found at once: in order of size over weight, the first source that its share
    does not fill sets the share of all that follow.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                          F.count(F.lit(1)).alias("keys"))
    in_order = with_global_position(sources, [F.col("source").asc_nulls_last()], "place",
                                    {"keys_through": "keys"})
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    weighted = (in_order.withColumn("weight", weight)
                .withColumn("most", F.col("source_size") * max_repeats)
                .withColumn("fill", F.col("most") / F.col("weight")))
    filling = with_global_position(weighted, [F.col("fill"), F.col("place")], "turn",
                                   {"most_through": "most", "weight_through": "weight"})
    total = filling.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights"))
    share = ((F.col("words") - F.col("most_through") + F.col("most"))
             / (F.col("weights") - F.col("weight_through") + F.col("weight")))
    level = (filling.crossJoin(F.broadcast(total)).withColumn("share", share)
             .where(F.col("share") <= F.col("fill")).agg(F.min_by("share", "turn").alias("level")))
    return materialise(
        filling.crossJoin(F.broadcast(level))
        .select("source", "source_size",
                F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"),
                (F.col("keys_through") - F.col("keys")).alias("first_key")))


def plan_copies(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source, text, ...).

    Returns (doc_id, source, text_hash, rows, size, source_size, target, copies), one
    row for each different document; ``rows`` counts its repeated rows, which are all
    taken alike. A null text has no words; a null source is a source of its own; an
    empty table gives an empty plan. The same input and seed give the same plan.
    """
    sizes = materialise(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .groupBy("doc_id", "source", "text_hash", "size").agg(F.count(F.lit(1)).alias("rows")))
    targets = source_targets(sizes, weights, max_repeats)
    placed = with_global_position(sizes, [F.col("source").asc_nulls_last(), F.col("size"),
                                          F.col("doc_id"), F.col("text_hash")])
    placed = placed.withColumnRenamed("source", "own_source")
    joined = placed.join(targets, F.col("own_source").eqNullSafe(F.col("source")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    before = F.col("position") - F.col("first_key")
    copies = F.floor((before + 1) * expected + offset) - F.floor(before * expected + offset)
    return joined.select("doc_id", "source", "text_hash", "rows", "size", "source_size", "target",
                         copies.cast("int").alias("copies"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                  seed: int = 0) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the plan takes it, columns unchanged."""
    plan = materialise(plan_copies(docs, weights, max_repeats, seed).where(F.col("copies") > 0)
                       .select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
                               F.col("text_hash").alias("_hash"), F.col("copies").alias("_copies")))
    taken = docs.join(plan, docs["doc_id"].eqNullSafe(plan["_id"]) & docs["source"].eqNullSafe(plan["_source"])
                      & (F.xxhash64(docs["text"]) == plan["_hash"]))
    return (taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*[docs[name] for name in docs.columns]))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes from each document, with its source's target."""
    plan = plan_copies(read_table(spark, data_dir, "documents"))
    return (plan.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"))
