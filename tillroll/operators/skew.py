"""Joins to a lookup table that stay even when a few keys hold most of the rows.

Where the lookup side is too large to broadcast, a plain join sends all rows of a key to
one task. Here the keys that fill more than one task are found by a frequent-items sketch,
their rows are dealt over several tasks, and only their lookup rows are copied there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sketch keeps this many counters per shuffle partition; with 8 it finds every key
# that holds more than half a partition's fair share of the rows.
COUNTERS_PER_PARTITION = 8
MOST_COUNTERS = 1_000_000
# A heavy key is cut into pieces of this part of a fair share: pieces are dealt by hash, so
# some tasks get several, and small ones even that out.
PIECES_PER_TASK = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's own estimate of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= limit


def heavy_keys(rows: DataFrame, key: str, partitions: int) -> DataFrame:
    """(key, pieces) for each key with more rows than one of ``partitions`` equal tasks.

    ``pieces`` is ``PIECES_PER_TASK`` for each such task that the key fills. There are fewer than
    ``partitions`` keys of this kind, so the number of all their pieces is bounded too.
    """
    counters = min(MOST_COUNTERS, max(1000, COUNTERS_PER_PARTITION * partitions))
    top = rows.agg(F.expr(f"approx_top_k(`{key}`, {min(partitions, counters)}, {counters})").alias("top"),
                   F.count(F.lit(1)).alias("total"))
    return (top.select("total", F.inline("top"))
            .where(F.col("item").isNotNull() & (F.col("count") * partitions > F.col("total")))
            .select(F.col("item").alias(key), F.ceil(F.col("count") * (partitions * PIECES_PER_TASK) / F.col("total"))
                    .alias("pieces")))


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                counted: DataFrame | None = None) -> DataFrame:
    """``rows.join(lookup, key, how)`` for an inner or left join, with heavy keys split.

    ``counted`` may name a cheaper table with about the same share of rows per key, from which
    the heavy keys are found. Rows with a NULL key match nothing and are dealt over all tasks.
    A row's piece follows from its values, so a task that runs again deals it the same way.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"heavy keys can be split in inner and left joins, not in {how!r} ones")
    if fits_broadcast(lookup):
        return rows.join(lookup, key, how)
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = F.broadcast(heavy_keys(rows if counted is None else counted, key, partitions)
                        .withColumnRenamed("pieces", "_pieces"))
    pieces = F.when(F.col(key).isNull(), partitions).otherwise(F.coalesce("_pieces", F.lit(1)))
    dealt = (rows.join(heavy, key, "left")
             .select(*rows.columns, F.pmod(F.xxhash64(*rows.columns), pieces).alias("_piece")))
    copied = (lookup.join(heavy, key, "left")
              .select(*lookup.columns, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_pieces", F.lit(1)) - 1))
                      .alias("_piece")))
    return dealt.join(copied, [key, "_piece"], how).drop("_piece")
