"""Continuous keyed upserts from feeds read as streams.

Each micro-batch is merged into a versioned table (``TableStore``) inside
``foreachBatch``: a record replaces the stored row of its id only when its
``(load_id, seq)`` is greater, so the final table is the same whatever the
batch boundaries or arrival order. Every publish is tagged with the batch id;
a batch replayed after a restart is recognised and skipped, and the stream's
checkpoint makes it resume after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.flatten import cart_headers, explode_cart_lines, product_columns
from tillroll.operators.merge import committed_loads, committed_records, latest_per_key
from tillroll.schemas import PRODUCT_RECORD
from tillroll.sources.table_store import TableStore

LINEAGE = ["_load_id", "_seq"]


def _fields(schema) -> list[str]:
    return [f.name for f in schema.fields if f.name != "id"]


def keep_greater(current: DataFrame, incoming: DataFrame, key: str = "id",
                 keep_min: tuple[str, ...] = ()) -> DataFrame:
    """Per key, the row with the greatest ``(_load_id, _seq)`` of stored and incoming rows.

    Columns in ``keep_min`` take their least value over both, e.g. a first-insert time.
    """
    both = current.unionByName(incoming)
    values = [c for c in current.columns if c != key]
    return latest_per_key(both, key, values, order=LINEAGE,
                          extra={f"_min_{c}": F.min(c) for c in keep_min}) \
        .withColumns({c: F.col(f"_min_{c}") for c in keep_min}) \
        .drop(*[f"_min_{c}" for c in keep_min]).select(*current.columns)


def product_changes(batch: DataFrame, load_runs: DataFrame) -> DataFrame:
    """A micro-batch of product records as typed rows with their lineage."""
    records = committed_records(batch, load_runs, "products")
    latest = latest_per_key(records, "id", _fields(PRODUCT_RECORD) + ["stage_at", "load_id", "seq"])
    return latest.select(*product_columns(), F.col("stage_at").alias("updated_at"),
                         F.col("load_id").alias("_load_id"), F.col("seq").alias("_seq"))


def cart_changes(batch: DataFrame, load_runs: DataFrame) -> DataFrame:
    """A micro-batch of cart records as header rows with their lineage."""
    records = committed_records(batch, load_runs, "carts")
    latest = latest_per_key(records, "id", ["userId", "date", "stage_at", "load_id", "seq"],
                            extra={"inserted_at": F.min("stage_at")})
    return cart_headers(latest.withColumns({"updated_at": F.col("stage_at"),
                                            "_load_id": F.col("load_id"),
                                            "_seq": F.col("seq")}),
                        "inserted_at", "updated_at", "_load_id", "_seq")


class StreamUpsert:
    """``foreachBatch`` handler merging each micro-batch into one versioned table."""

    def __init__(self, store: TableStore, table: str, schema_of: Callable[[], DataFrame],
                 changes: Callable[[DataFrame], DataFrame], keep_min: tuple[str, ...] = (),
                 after_batch: Callable[[DataFrame, int], dict[str, str]] | None = None):
        self.store = store
        self.table = table
        self.empty = schema_of
        self.changes = changes
        self.keep_min = keep_min
        self.after_batch = after_batch

    def current(self) -> DataFrame:
        if self.table not in self.store.current:
            return self.empty()
        return self.store.spark.read.parquet(self.store.current[self.table])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"{self.table}:{batch_id}"
        if tag in self.applied:
            return
        merged = keep_greater(self.current(), self.changes(batch), keep_min=self.keep_min)
        paths = {self.table: self.store.write(self.table, merged)}
        if self.after_batch is not None:
            paths.update(self.after_batch(batch, batch_id))
        self.store.publish(paths, tag=tag)
        self.applied.add(tag)

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        self.store.recover()
        self.applied = {t for t in self.store.tags() if t.startswith(f"{self.table}:")}
        return (stream.writeStream.foreachBatch(self)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def empty_like(spark: SparkSession, changes: Callable[[DataFrame], DataFrame],
               feed_schema) -> Callable[[], DataFrame]:
    """An empty stored table with the columns ``changes`` produces."""
    return lambda: changes(spark.createDataFrame([], feed_schema)).limit(0)


class CartItemRefresh:
    """Replaces the cart items once a committed cart load has fully arrived.

    Cart records of committed loads are kept per (load, id) with the greatest
    ``seq``. A load is complete once a record of a later load has arrived (feeds
    arrive in fetch order and loads do not overlap) or when the input is
    exhausted (``finish``); then the items become that load's lines.
    """

    def __init__(self, store: TableStore, load_runs: DataFrame):
        self.store = store
        self.load_runs = load_runs

    def _records(self) -> DataFrame | None:
        path = self.store.current.get("cart_load_records")
        return self.store.spark.read.parquet(path) if path else None

    def _items_for(self, records: DataFrame, load_id: int, stage_at) -> DataFrame:
        stamp = F.lit(stage_at).cast("timestamp")
        return (explode_cart_lines(records.where(F.col("load_id") == load_id), keep=())
                .select("cart_id", "product_id", "quantity", stamp.alias("inserted_at"),
                        stamp.alias("updated_at")))

    def __call__(self, batch: DataFrame, batch_id: int, final: bool = False) -> dict[str, str]:
        runs = committed_loads(self.load_runs, "carts")
        fresh = (batch.where(F.col("id").isNotNull()).join(runs.select("load_id"), "load_id")
                 .select("load_id", "id", "seq", "products"))
        stored = self._records()
        combined = fresh if stored is None else stored.unionByName(fresh)
        records = latest_per_key(combined, ["load_id", "id"], ["products", "seq"], order=("seq",))
        paths = {"cart_load_records": self.store.write("cart_load_records", records)}
        if final:  # also a load that delivered no carts, which empties the items
            complete = runs
        else:
            seen = combined.agg(F.max("load_id")).first()[0]
            complete = runs.where(F.col("load_id") < F.lit(seen))
        last = complete.agg(F.max_by(F.struct("load_id", "stage_at"), "load_id")).first()[0]
        if last is not None:
            records = self.store.spark.read.parquet(paths["cart_load_records"])
            paths["cart_items"] = self.store.write(
                "cart_items", self._items_for(records, last["load_id"], last["stage_at"]))
            # Loads before the last complete one can no longer become current.
            paths["cart_load_records"] = self.store.write(
                "cart_load_records", records.where(F.col("load_id") >= last["load_id"]))
        return paths

    def finish(self) -> None:
        """Input exhausted: every committed load has arrived; publish the last one's items, once."""
        last = committed_loads(self.load_runs, "carts").agg(F.max("load_id")).first()[0]
        tag = f"cart_items:load-{last}"
        if tag in self.store.tags():
            return
        empty = self.store.spark.createDataFrame([], "load_id int, id bigint, seq bigint, "
                                                     "products array<struct<productId:bigint,"
                                                     "quantity:int>>")
        self.store.publish(self(empty, -1, final=True), tag=tag)
