"""Keyed merges: which feed records count, which record wins per id, and upserts.

A record counts when its id is not NULL and its load's stage committed. Within
the counting records of an id, the one with the greatest ``(load_id, seq)`` wins
in full, NULL fields included. Winners are picked with ``max_by`` under a
``groupBy``: a declarative aggregate that Spark combines map-side, so a hot id
(a house account, a featured product) is reduced before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Load-run column holding each stage's commit time.
STAGE_TIME = {"products": "products_at", "customers": "customers_at", "carts": "carts_at"}


def committed_loads(load_runs: DataFrame, stage: str) -> DataFrame:
    """``load_id`` and ``stage_at`` of every load whose ``stage`` committed."""
    column = STAGE_TIME[stage]
    return (load_runs.where(F.col(column).isNotNull())
            .select("load_id", F.col(column).alias("stage_at")))


def committed_stage_times(load_runs: DataFrame, stage: str) -> dict[int, int]:
    """Commit time (microseconds since the epoch) of ``stage`` per load that committed it.

    The load table has one row per nightly run, so this is read once on the driver.
    """
    column = STAGE_TIME[stage]
    rows = (load_runs.where(F.col(column).isNotNull())
            .select("load_id", F.unix_micros(column).alias("micros")).collect())
    return {r["load_id"]: r["micros"] for r in rows}


def committed_records(feed: DataFrame, load_runs: DataFrame, stage: str) -> DataFrame:
    """Feed records of committed loads, with the stage's commit time as ``stage_at``.

    Records with a NULL id are set aside here. The committed load ids become a
    literal ``load_id IN (...)`` filter, which Spark pushes into the Parquet scan
    (skipping files and row groups of failed loads), and the commit time is a
    literal lookup, so the feed is neither joined nor shuffled for this step.
    """
    times = committed_stage_times(load_runs, stage)
    lookup = F.create_map(*[F.lit(x) for pair in sorted(times.items()) for x in pair]) \
        if times else F.create_map().cast("map<int,bigint>")
    return (feed.where(F.col("id").isNotNull() & F.col("load_id").isin(sorted(times)))
            .withColumn("stage_at", F.timestamp_micros(F.element_at(lookup, F.col("load_id")))))


def latest_committed_load(load_runs: DataFrame, stage: str):
    """``(load_id, stage_at)`` of the latest load whose ``stage`` committed, or ``(None, None)``.

    Reads one row of run metadata so the load number can be pushed into feed scans.
    """
    row = (committed_loads(load_runs, stage)
           .agg(F.max_by(F.struct("load_id", "stage_at"), F.col("load_id")).alias("last"))
           .first())
    if row is None or row["last"] is None:
        return None, None
    return row["last"]["load_id"], row["last"]["stage_at"]


def latest_per_key(records: DataFrame, key: str | Sequence[str], values: Sequence[str],
                   order: Sequence[str] = ("load_id", "seq"),
                   extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per key holding ``values`` of the record with the greatest ``order``.

    Each value is its own ``max_by`` over the same ordering, which picks the same
    record (ties in ``order`` are exact copies); as separate aggregates, the ones
    a query does not use are pruned, and so are their columns in the scan.
    ``extra`` adds further named aggregates computed over all records of the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    extra = dict(extra or {})
    ordering = F.struct(*order)
    return (records.groupBy(*keys)
            .agg(*[F.max_by(v, ordering).alias(v) for v in values],
                 *[agg.alias(name) for name, agg in extra.items()]))


def latest_whole_records(records: DataFrame, key: str, values: Sequence[str],
                         order: Sequence[str] = ("load_id", "seq"),
                         extra: Mapping[str, Column] | None = None) -> DataFrame:
    """``latest_per_key`` for callers that use all of ``values``.

    The record is compared and kept once, not once for each value, but no value can be pruned.
    """
    extra = dict(extra or {})
    return (records.groupBy(key)
            .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_latest"),
                 *[agg.alias(name) for name, agg in extra.items()])
            .select(key, *[F.col("_latest").getField(v).alias(v) for v in values], *extra))


def upsert(target: DataFrame, batch: DataFrame, key: str = "id",
           keep_from_target: Sequence[str] = ()) -> DataFrame:
    """Apply ``batch`` (one row per key) to ``target`` as a keyed upsert.

    Batch rows replace target rows in full, NULLs included, except the columns in
    ``keep_from_target``, which keep the stored value when the key already
    exists. Target rows whose key is absent from the batch stay untouched.
    """
    columns = target.columns
    incoming = batch
    if keep_from_target:
        stored = target.select(key, *[F.col(c).alias(f"_old_{c}") for c in keep_from_target])
        incoming = (batch.join(stored, key, "left")
                    .withColumns({c: F.coalesce(F.col(f"_old_{c}"), F.col(c))
                                  for c in keep_from_target})
                    .drop(*[f"_old_{c}" for c in keep_from_target]))
    untouched = target.join(batch.select(key), key, "left_anti")
    return untouched.unionByName(incoming.select(*columns))
