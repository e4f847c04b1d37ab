"""Build the four store tables from landed feeds by the nightly load's rules.

* ``products``, ``customers``: keyed upserts of every committed load; the latest
  counting record of an id wins in full and rows missing from later loads stay.
* ``carts``: the same, keeping the first commit time as ``inserted_at``.
* ``cart_items``: replaced as a whole by the lines of the latest committed cart load.

Replaying all committed loads at once is one ``groupBy`` per table, which gives
the same table as applying the loads one after another (see ``tillroll.plans.nightly``
for the stage-by-stage job that writes each version).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.flatten import (cart_headers, customer_columns,
                                        explode_cart_lines, product_columns)
from tillroll.operators.merge import committed_records, latest_committed_load, latest_per_key
from tillroll.schemas import CART_ITEMS, CART_RECORD, PRODUCT_RECORD, USER_RECORD


def _record_fields(schema) -> list[str]:
    return [f.name for f in schema.fields if f.name != "id"]


def build_products(product_feed: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Current product table: the latest committed record of each id, typed."""
    records = committed_records(product_feed, load_runs, "products")
    latest = latest_per_key(records, "id", _record_fields(PRODUCT_RECORD) + ["stage_at"])
    return latest.select(*product_columns(), F.col("stage_at").alias("updated_at"))


def build_customers(user_feed: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Current customer table: the latest committed user record of each id, flattened."""
    records = committed_records(user_feed, load_runs, "customers")
    latest = latest_per_key(records, "id", _record_fields(USER_RECORD) + ["stage_at"])
    return latest.select(*customer_columns(), F.col("stage_at").alias("updated_at"))


def build_carts(cart_feed: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Current cart headers; ``inserted_at`` is the commit time of the first counting load."""
    records = committed_records(cart_feed, load_runs, "carts")
    latest = latest_per_key(records, "id", ["userId", "date", "stage_at"],
                            extra={"inserted_at": F.min("stage_at")})
    return cart_headers(latest.withColumn("updated_at", F.col("stage_at")),
                        "inserted_at", "updated_at")


def latest_load_carts(cart_feed: DataFrame, load_id: int) -> DataFrame:
    """The greatest-``seq`` record of each non-NULL cart id within one load."""
    records = cart_feed.where((F.col("load_id") == F.lit(load_id)) & F.col("id").isNotNull())
    return latest_per_key(records, "id", _record_fields(CART_RECORD), order=("seq",))


def build_cart_items(cart_feed: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Cart items: the lines of the latest committed cart load, stamped with its commit time.

    Lines of earlier loads and of carts absent from that load are gone; with no
    committed cart load the table is empty.
    """
    load_id, stage_at = latest_committed_load(load_runs, "carts")
    if load_id is None:
        return cart_feed.sparkSession.createDataFrame([], CART_ITEMS)
    lines = explode_cart_lines(latest_load_carts(cart_feed, load_id), keep=())
    stamp = F.lit(stage_at).cast("timestamp")
    return lines.select("cart_id", "product_id", "quantity",
                        stamp.alias("inserted_at"), stamp.alias("updated_at"))


class StoreTables:
    """The four store tables as DataFrames, each built on first use."""

    def __init__(self, product_feed: DataFrame, user_feed: DataFrame, cart_feed: DataFrame,
                 load_runs: DataFrame):
        self.product_feed = product_feed
        self.user_feed = user_feed
        self.cart_feed = cart_feed
        self.load_runs = load_runs

    @cached_property
    def products(self) -> DataFrame:
        return build_products(self.product_feed, self.load_runs)

    @cached_property
    def customers(self) -> DataFrame:
        return build_customers(self.user_feed, self.load_runs)

    @cached_property
    def carts(self) -> DataFrame:
        return build_carts(self.cart_feed, self.load_runs)

    @cached_property
    def cart_items(self) -> DataFrame:
        return build_cart_items(self.cart_feed, self.load_runs)
