"""The store that lasts: each night adds its own records, failed nights can be repaired.

A stage reads its own feed records and what is stored, writes the changed rows beside the
stored ones and commits them, carts together with their items. Since a row remembers the
record it came from, applying a load again changes nothing, and older records that arrive
later never overwrite newer ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tillroll.operators import audit
from tillroll.operators.flatten import cart_headers, customer_columns, explode_cart_lines, product_columns
from tillroll.operators.merge import (STAGE_TIME, committed_records, latest_committed_load, latest_per_key,
                                      latest_whole_records)
from tillroll.plans import views
from tillroll.schemas import CART_RECORD, PRODUCT_RECORD, TABLES, USER_RECORD
from tillroll.session import ensure_utc, work_dir
from tillroll.sources.bucket_store import BucketStore
from tillroll.sources.tables import Landing

# Stage, its feed and the fields of its records, in the order a night runs them.
STAGES = {"products": ("product_feed", PRODUCT_RECORD), "customers": ("user_feed", USER_RECORD),
          "carts": ("cart_feed", CART_RECORD)}
SET_ASIDE = "feed string, load_id int, seq bigint, id bigint, reason string"
NIGHT_REPORT = "load_id int, table_name string, inserted long, overwritten long, kept long, removed long"


def open_store(spark: SparkSession, root: str) -> BucketStore:
    """The store below ``root`` as earlier runs left it; a new folder gives an empty one."""
    ensure_utc(spark)
    return BucketStore(spark, root, TABLES)


def newest_records(stage: str, records: DataFrame, without: tuple[str, ...] = ()) -> DataFrame:
    """The newest record of each id, with the times at which the id and this record reach the store.

    ``records`` are feed records with an id and the time ``stage_at`` at which they reach the store.
    """
    fields = [name for name in STAGES[stage][1].names if name not in ("id", *without)]
    return latest_whole_records(records, "id", [*fields, "load_id", "seq", "stage_at"],
                                extra={"inserted_at": F.min("stage_at")}).withColumnRenamed("stage_at", "updated_at")


def typed_rows(stage: str, latest: DataFrame) -> DataFrame:
    """Rows of a stage's keyed table from its newest records, with ``load_id`` and ``seq``."""
    if stage == "carts":
        return cart_headers(latest, "inserted_at", "updated_at", "load_id", "seq")
    columns = product_columns() if stage == "products" else customer_columns()
    return latest.select(*columns, "updated_at", "load_id", "seq")


def newest_rows(stage: str, records: DataFrame) -> DataFrame:
    """``typed_rows`` of the ``newest_records``."""
    return typed_rows(stage, newest_records(stage, records, without=("products",)))


def cart_lines(latest: DataFrame, stage_at: Column) -> DataFrame:
    """Cart items from one record of each cart."""
    return explode_cart_lines(latest, keep=()).select(
        "cart_id", "product_id", "quantity", stage_at.alias("inserted_at"), stage_at.alias("updated_at"))


def load_lines(cart_feed: DataFrame, load_id: int, stage_at: Column) -> DataFrame:
    """The cart items of one load: the lines of the last record of each cart."""
    records = cart_feed.where((F.col("load_id") == load_id) & F.col("id").isNotNull())
    return cart_lines(latest_per_key(records, "id", ["products"], order=("seq",)), stage_at)


def append_load(store: BucketStore, landing: Landing, load_id: int) -> list[tuple]:
    """Add one landed load to the store; returns its report rows, none for stages already applied.

    Stages whose commit time is NULL failed that night and are skipped. Records without an id
    are kept in ``set_aside/<stage>/<load>`` below the store's folder.
    """
    run = landing.load_runs.where(F.col("load_id") == load_id)
    times = run.select(*[F.unix_micros(column).alias(stage) for stage, column in STAGE_TIME.items()]).first()
    report = []
    for stage, (feed_name, _) in STAGES.items():
        if times[stage] is None or f"{stage}:{load_id}" in store.tags:
            continue
        stage_at = F.timestamp_micros(F.lit(times[stage]))
        feed = landing.table(feed_name).where(F.col("load_id") == load_id)
        latest = newest_records(stage, feed.where("id IS NOT NULL").withColumn("stage_at", stage_at))
        if stage == "carts":  # found once for both of its tables
            latest = latest.persist(StorageLevel.DISK_ONLY)
        done = [(stage, *store.changes(stage, typed_rows(stage, latest)))]
        if stage == "carts":
            done.append(("cart_items", *store.replacement("cart_items", cart_lines(latest, stage_at), "cart_id")))
            latest.unpersist()
        aside = audit.quarantined_records(feed, landing.load_runs, stage, feed_name)
        aside.write.mode("overwrite").parquet(f"{store.root}/set_aside/{stage}/{load_id}")
        store.commit([entry for _, entry, _ in done], tag=f"{stage}:{load_id}")
        report += [(load_id, name, did["inserted"], did["overwritten"], did["kept"], did["removed"])
                   for name, _, did in done]
        store.compact(stage)
    return report


def append_night_to_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add every landed load that the store doesn't have yet, night by night, and report what changed.

    ``root`` is the folder of a store that earlier runs left; without it a new one is begun.
    The sales views are registered over the stored tables afterwards.
    """
    store, landing = open_store(spark, root or work_dir(spark)), Landing(spark, data_dir)
    loads = [row.load_id for row in landing.load_runs.select("load_id").orderBy("load_id").collect()]
    report = [row for load_id in loads for row in append_load(store, landing, load_id)]
    views.register_store(spark, store)
    return spark.createDataFrame(report, NIGHT_REPORT)


def build_store(store: BucketStore, landing: Landing) -> None:
    """Fill an empty store with all committed loads at once, reading each feed a single time."""
    entries = [store.changes(stage, newest_rows(stage, committed_records(
        landing.table(feed_name), landing.load_runs, stage)))[0] for stage, (feed_name, _) in STAGES.items()]
    load_id, stage_at = latest_committed_load(landing.load_runs, "carts")
    if load_id is not None:
        lines = load_lines(landing.cart_feed, load_id, F.lit(stage_at).cast("timestamp"))
        entries.append(store.replacement("cart_items", lines, "cart_id")[0])
    store.commit(entries)


def repair_store(store: BucketStore, landing: Landing) -> DataFrame:
    """Load the records of failed stages, unless the store has newer ones; one row per id taken.

    Cart items follow only if a repaired cart load is later than all that committed.
    """
    reports, entries = [], []
    for stage, (feed_name, _) in STAGES.items():
        failed = [row.load_id for row in landing.load_runs.where(F.col(STAGE_TIME[stage]).isNull()).select("load_id").collect()]
        feed = landing.table(feed_name).where(F.col("load_id").isin(failed) & F.col("id").isNotNull())
        stored = store.rows(stage).select("id", F.struct("load_id", "seq").alias("stored"))
        newer = (newest_rows(stage, feed.withColumn("stage_at", F.current_timestamp())).join(stored, "id", "left")
                 .where(F.col("stored").isNull() | (F.struct("load_id", "seq") > F.col("stored")))
                 .withColumn("change", F.when(F.col("stored").isNull(), "inserted").otherwise("overwritten")).drop("stored"))
        entry, _ = store.changes(stage, newer)
        entries.append(entry)
        reports.append(store.written(entry["path"], "id long, load_id int, change string")
                       .select(F.lit(stage).alias("table_name"), "id", "load_id", "change"))
        if stage == "carts":
            last = feed.agg(F.max("load_id")).first()[0]
            committed, _ = latest_committed_load(landing.load_runs, stage)
            if last is not None and last > (committed or 0) and f"items:{last}" not in store.tags:
                entries.append(store.replacement("cart_items", load_lines(feed, last, F.current_timestamp()), "cart_id")[0])
    changed = [entry for entry in entries if entry["buckets"] or entry.get("replaces")]
    if changed:
        store.commit(changed, tag=f"items:{last}" if len(entries) > len(STAGES) else None)
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def backfill_failed_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store from the committed loads, then repair it with those that failed."""
    store, landing = open_store(spark, work_dir(spark)), Landing(spark, data_dir)
    build_store(store, landing)
    return repair_store(store, landing)
