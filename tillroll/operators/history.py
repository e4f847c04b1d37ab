"""Change tracking across committed loads: versions, snapshot diffs and arrival times.

Every step first reduces the feed to one record per (id, load) with a
map-side-combined ``max_by``; windows then run per id over its loads, a group
bounded by the number of loads rather than by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import price_cents, strip_space, with_cart_time
from tillroll.operators.flatten import customer_columns
from tillroll.operators.merge import committed_loads, committed_records, latest_per_key
from tillroll.schemas import CUSTOMER_ATTRIBUTES


def per_load_records(feed: DataFrame, load_runs: DataFrame, stage: str,
                     values: Sequence[str]) -> DataFrame:
    """The greatest-``seq`` counting record of each (id, committed load), with ``stage_at``."""
    records = committed_records(feed, load_runs, stage)
    return latest_per_key(records, ["id", "load_id"], list(values) + ["stage_at"],
                          order=("seq",))


def _versions(per_load: DataFrame, compared: Column, columns: Sequence[str]) -> DataFrame:
    """Rows that start a new version: the first load of an id or a change in ``compared``."""
    by_load = Window.partitionBy("id").orderBy("load_id")
    starts = (per_load.withColumn("_cmp", compared)
              .withColumn("_prev", F.lag("_cmp").over(by_load))
              .withColumn("_n", F.row_number().over(by_load))
              .where((F.col("_n") == 1) | ~F.col("_cmp").eqNullSafe(F.col("_prev"))))
    by_start = Window.partitionBy("id").orderBy("load_id")
    return starts.select("id", *columns, F.col("stage_at").alias("valid_from"),
                         F.lead("stage_at").over(by_start).alias("valid_to"))


def product_price_history(product_feed: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Price validity intervals per product; a new version starts when the rounded price changes."""
    per_load = (per_load_records(product_feed, load_runs, "products", ["price"])
                .withColumn("price", price_cents(F.col("price"))))
    return _versions(per_load, F.col("price"), ["price"])


def customer_history(user_feed: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Customer attribute versions; a new one starts when any attribute changes."""
    per_load = per_load_records(user_feed, load_runs, "customers",
                                ["email", "username", "name", "address", "phone"])
    flat = per_load.select(*customer_columns(), "load_id", "stage_at")
    versions = _versions(flat, F.struct(*CUSTOMER_ATTRIBUTES), CUSTOMER_ATTRIBUTES)
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def _indexed_loads(load_runs: DataFrame, stage: str) -> DataFrame:
    # One row per committed load: ordering it needs no partitioning.
    return committed_loads(load_runs, stage).withColumn(
        "idx", F.row_number().over(Window.orderBy("load_id")))


def _snapshots(feed: DataFrame, load_runs: DataFrame, stage: str,
               fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    loads = _indexed_loads(load_runs, stage)
    records = feed.where(F.col("id").isNotNull()).join(loads.select("load_id", "idx"), "load_id")
    snap = latest_per_key(records, ["id", "load_id", "idx"], list(fields), order=("seq",))
    return snap, loads


def _paired_snapshots(feed: DataFrame, load_runs: DataFrame, stage: str,
                      fields: Sequence[str], how: str) -> tuple[DataFrame, DataFrame]:
    """Each id's record in a committed load beside its record in the previous committed load."""
    snap, loads = _snapshots(feed, load_runs, stage, fields)
    cur = snap.select("id", "idx", F.struct(*fields).alias("rec"))
    prev = snap.select("id", (F.col("idx") + 1).alias("idx"), F.struct(*fields).alias("prev"))
    return cur.join(prev, ["id", "idx"], how), loads


def snapshot_diff(feed: DataFrame, load_runs: DataFrame, stage: str, entity: str,
                  fields: Sequence[str]) -> DataFrame:
    """Ids added, removed, changed and unchanged per committed load against the previous one."""
    pairs, loads = _paired_snapshots(feed, load_runs, stage, fields, "full_outer")
    status = (F.when(F.col("prev").isNull(), "added")
              .when(F.col("rec").isNull(), "removed")
              .when(F.col("rec").eqNullSafe(F.col("prev")), "unchanged")
              .otherwise("changed"))
    counts = (pairs.groupBy("idx")
              .agg(*[F.count(F.when(status == s, True)).alias(s)
                     for s in ("added", "removed", "changed", "unchanged")]))
    return (loads.join(counts, "idx", "left")
            .select(F.lit(entity).alias("entity"), "load_id",
                    *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s)
                      for s in ("added", "removed", "changed", "unchanged")]))


def cart_change_log(cart_feed: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Carts whose customer, date text or line list changed since the previous committed load."""
    pairs, loads = _paired_snapshots(cart_feed, load_runs, "carts",
                                     ["userId", "date", "products"], "inner")
    changes = pairs.select(
        F.col("id").alias("cart_id"), "idx",
        (~F.col("rec.userId").eqNullSafe(F.col("prev.userId"))).alias("customer_changed"),
        (~F.col("rec.date").eqNullSafe(F.col("prev.date"))).alias("date_changed"),
        (~F.col("rec.products").eqNullSafe(F.col("prev.products"))).alias("lines_changed"))
    return (changes.where(F.col("customer_changed") | F.col("date_changed")
                          | F.col("lines_changed"))
            .join(F.broadcast(loads.select("idx", "load_id")), "idx")
            .select("cart_id", "load_id", "customer_changed", "date_changed", "lines_changed"))


def cart_last_loads(cart_feed: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per cart id, the greatest committed load holding a counting record of it."""
    records = committed_records(cart_feed, load_runs, "carts")
    return records.groupBy("id").agg(F.max("load_id").alias("last_seen_load"))


def vanished_carts(carts: DataFrame, last_loads: DataFrame, latest_load: int | None) -> DataFrame:
    """Stored carts with no counting record in the latest committed cart load."""
    gone = last_loads.where(F.col("last_seen_load") != F.lit(latest_load)) \
        if latest_load is not None else last_loads
    return (carts.join(gone, "id")
            .select(F.col("id").alias("cart_id"), F.col("last_seen_load").cast("int"),
                    "customer_id", "cart_date"))


def late_arriving_carts(cart_feed: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Carts first delivered by a later committed load with a date before the previous load."""
    records = committed_records(cart_feed, load_runs, "carts")
    first = (records.groupBy("id")
             .agg(F.min_by(F.struct("load_id", "fetched_at", "date"),
                           F.struct(F.col("load_id"), -F.col("seq"))).alias("f"))
             .select(F.col("id").alias("cart_id"), F.col("f.load_id").alias("first_load"),
                     F.col("f.fetched_at").alias("first_seen"), F.col("f.date").alias("date")))
    first = with_cart_time(first, "date", "first_date")
    loads = (_indexed_loads(load_runs, "carts")
             .join(load_runs.select("load_id", "started_at"), "load_id")
             .withColumn("prev_started_at",
                         F.lag("started_at").over(Window.orderBy("load_id")))
             .select(F.col("load_id").alias("first_load"), "idx", "prev_started_at"))
    late = (first.join(F.broadcast(loads), "first_load")
            .where((F.col("idx") > 1) & F.col("first_date").isNotNull()
                   & (F.col("first_date") < F.col("prev_started_at"))))
    delay = F.floor((F.unix_micros("first_seen") - F.unix_micros("first_date"))
                    / F.lit(86_400_000_000)).cast("int")
    return late.select("cart_id", "first_date", "first_seen", delay.alias("delay_days"))


def price_change_alerts(history: DataFrame, high: float = 1.5, low: float = 0.5) -> DataFrame:
    """Versions whose price moved to at least ``high`` or at most ``low`` times the previous one."""
    by_version = Window.partitionBy("id").orderBy("valid_from")
    moves = (history.withColumn("old_price", F.lag("price").over(by_version))
             .where(F.col("old_price").isNotNull() & F.col("price").isNotNull()
                    & (F.col("old_price") > 0))
             .withColumn("change_ratio",
                         (F.col("price") / F.col("old_price")).cast("double")))
    return (moves.where((F.col("change_ratio") >= high) | (F.col("change_ratio") <= low))
            .select("id", "valid_from", "old_price", F.col("price").alias("new_price"),
                    "change_ratio"))


def price_restated_revenue(lines: DataFrame, carts: DataFrame, history: DataFrame) -> DataFrame:
    """Daily revenue at current prices beside revenue at the price valid at cart insertion.

    The validity lookup is an equi-join on product id (a handful of versions per
    product) refined by the interval condition, so no range join is needed.
    """
    inserted = carts.select(F.col("id").alias("cart_id"), "inserted_at")
    versions = history.select(F.col("id").alias("product_id"),
                              F.col("price").alias("then_price"), "valid_from", "valid_to")
    cond = ((F.col("l.product_id") == F.col("v.product_id"))
            & (F.col("v.valid_from") <= F.col("l.inserted_at"))
            & (F.col("v.valid_to").isNull() | (F.col("l.inserted_at") < F.col("v.valid_to"))))
    priced = (lines.join(inserted, "cart_id").alias("l")
              .join(versions.alias("v"), cond, "left")
              .select("l.cart_date", "l.line_revenue", "l.quantity", "v.then_price"))
    return (priced.groupBy(F.to_date("cart_date").alias("sales_date"))
            .agg(F.sum("line_revenue").alias("revenue_current"),
                 F.sum(F.col("then_price") * F.col("quantity")).alias("revenue_then")))


def duplicate_customer_accounts(customers: DataFrame) -> DataFrame:
    """E-mail addresses, ignoring case and outer white space, held by two or more ids."""
    keyed = (customers.where(F.col("email").isNotNull())
             .select(F.lower(strip_space(F.col("email"))).alias("email_key"), "id"))
    return (keyed.groupBy("email_key")
            .agg(F.count_distinct("id").alias("accounts"),
                 F.sort_array(F.collect_set("id")).alias("ids"))
            .where(F.col("accounts") >= 2)
            .select("email_key", "ids", "accounts"))
