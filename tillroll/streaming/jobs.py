"""Streaming jobs over the landed feeds, each run to completion of the available input.

Feeds are read as streams of Parquet files from the landing folder; on a live
landing the same queries run continuously with a processing-time trigger. All
state, checkpoints and outputs live under the shared checkpoint folder.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import with_cart_time
from tillroll.operators import sales
from tillroll.operators.flatten import line_count
from tillroll.schemas import CART_FEED, CART_ITEMS, PRODUCT_FEED
from tillroll.session import ensure_utc, work_dir
from tillroll.sources.table_store import TableStore
from tillroll.sources.tables import read_input
from tillroll.streaming.upserts import (LINEAGE, CartItemRefresh, StreamUpsert, cart_changes,
                                        empty_like, product_changes)


def feed_stream(spark: SparkSession, data_dir: str, feed: str, schema,
                files_per_batch: int | None = None) -> DataFrame:
    """One feed of the landing folder read as a stream.

    The feed is every file or folder named ``<feed>*.parquet``; the files in such a
    folder may have any name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir.rstrip('/')}/{feed}*.parquet")


def _product_upsert(spark: SparkSession, store: TableStore, runs: DataFrame) -> StreamUpsert:
    def changes(batch: DataFrame) -> DataFrame:
        return product_changes(batch, runs)

    return StreamUpsert(store, "products", empty_like(spark, changes, PRODUCT_FEED), changes)


def _cart_upsert(spark: SparkSession, store: TableStore, runs: DataFrame,
                 refresh: CartItemRefresh, after=None) -> StreamUpsert:
    def changes(batch: DataFrame) -> DataFrame:
        return cart_changes(batch, runs)

    def after_batch(batch: DataFrame, batch_id: int) -> dict[str, str]:
        paths = refresh(batch, batch_id)
        if after is not None:
            store.current.update(paths)
            paths.update(after())
        return paths

    return StreamUpsert(store, "carts", empty_like(spark, changes, CART_FEED), changes,
                        keep_min=("inserted_at",), after_batch=after_batch)


def run_product_upserts(spark: SparkSession, data_dir: str, root: str,
                        files_per_batch: int | None = None) -> TableStore:
    """Stream the product feed into ``root``'s product table until the input is exhausted."""
    ensure_utc(spark)
    store = TableStore(spark, f"{root}/store")
    runs = read_input(spark, data_dir, "load_runs")
    query = _product_upsert(spark, store, runs).start(
        feed_stream(spark, data_dir, "product_feed", PRODUCT_FEED, files_per_batch),
        f"{root}/checkpoints/products")
    query.awaitTermination()
    return store.recover()


def run_cart_upserts(spark: SparkSession, data_dir: str, root: str,
                     files_per_batch: int | None = None, after=None) -> TableStore:
    """Stream the cart feed into ``root``'s cart and cart item tables."""
    ensure_utc(spark)
    store = TableStore(spark, f"{root}/store")
    runs = read_input(spark, data_dir, "load_runs")
    refresh = CartItemRefresh(store, runs)
    query = _cart_upsert(spark, store, runs, refresh, after).start(
        feed_stream(spark, data_dir, "cart_feed", CART_FEED, files_per_batch),
        f"{root}/checkpoints/carts")
    query.awaitTermination()
    store.recover()
    refresh.finish()
    return store


def _table(store: TableStore, name: str) -> DataFrame:
    return store.spark.read.parquet(store.current[name]).drop(*LINEAGE)


def stream_product_upserts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Product table maintained from the product feed read as a stream.

    ``root`` holds the stream's tables and checkpoints. A call with the same folder goes
    on where the last one stopped; without it a new folder is taken. The same holds for
    the other streams.
    """
    return _table(run_product_upserts(spark, data_dir, root or work_dir(spark)), "products")


def stream_cart_upserts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Cart headers (and, beside them, the cart items) maintained from the cart stream."""
    return _table(run_cart_upserts(spark, data_dir, root or work_dir(spark)), "carts")


def _appended(stream: DataFrame, root: str, name: str) -> DataFrame:
    """All rows of ``stream`` so far, appended exactly once to a Parquet table under ``root``."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{root}/checkpoints/{name}")
             .trigger(availableNow=True).start(f"{root}/{name}"))
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{root}/{name}")


def stream_dedup_cart_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Cart records with re-delivered copies dropped before anything downstream sees them.

    A copy repeats ``(load_id, seq)``. Files may arrive in any order, so no fetch time
    tells that a key is done with: the state keeps one small key for each record. For
    long feeds set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
    provider, which holds it on disk.
    """
    ensure_utc(spark)
    stream = feed_stream(spark, data_dir, "cart_feed", CART_FEED).dropDuplicates(["load_id", "seq"])
    return _appended(stream, root or work_dir(spark), "cart_records")


class KeyedReplace:
    """``foreachBatch`` handler for update-mode aggregates: updated rows replace stored ones."""

    def __init__(self, store: TableStore, table: str, keys: list[str]):
        self.store, self.table, self.keys = store, table, keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.table in self.store.current:
            stored = self.store.spark.read.parquet(self.store.current[self.table])
            merged = stored.join(batch.select(*self.keys), self.keys, "left_anti") \
                .unionByName(batch)
        else:
            merged = batch
        self.store.publish({self.table: self.store.write(self.table, merged)},
                           tag=f"{self.table}:{batch_id}")


def _run_aggregate(spark: SparkSession, aggregate: DataFrame, table: str,
                   keys: list[str]) -> DataFrame:
    root = work_dir(spark)
    store = TableStore(spark, f"{root}/store")
    query = (aggregate.writeStream.outputMode("update").foreachBatch(KeyedReplace(store, table,
                                                                                  keys))
             .option("checkpointLocation", f"{root}/checkpoints/{table}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    store.recover()
    return spark.read.parquet(store.current[table]) if table in store.current else None


def stream_arrivals_per_minute(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Records, distinct carts and lines arriving per load and minute of fetch time.

    The stream appends one narrow row per record and keeps no state, so records that
    arrive late count like any other. The rows are counted when the result is read.
    """
    ensure_utc(spark)
    arrivals = feed_stream(spark, data_dir, "cart_feed", CART_FEED).select(
        "load_id", F.date_trunc("minute", "fetched_at").alias("window_start"), "id",
        line_count(F.col("products")).cast("bigint").alias("lines"))
    return (_appended(arrivals, root or work_dir(spark), "arrivals").groupBy("load_id", "window_start")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("distinct_carts"),
                 F.sum("lines").alias("lines")))


def stream_daily_sales_watermarked(spark: SparkSession, data_dir: str,
                                   delay: str = "7 days") -> DataFrame:
    """Cart records and carts per cart day, dropping carts dated too long before the newest.

    Event time is the parsed cart date; a cart whose date is more than ``delay``
    behind the latest date seen is late and does not count.
    """
    ensure_utc(spark)
    stream = with_cart_time(feed_stream(spark, data_dir, "cart_feed", CART_FEED), "date",
                            "cart_date").where(F.col("cart_date").isNotNull())
    counts = (stream.withWatermark("cart_date", delay)
              .groupBy(F.window("cart_date", "1 day"))
              .agg(F.count(F.lit(1)).alias("cart_records"),
                   F.approx_count_distinct("id", 0.02).alias("carts_est"))
              .select(F.to_date(F.col("window.start")).alias("sales_date"), "cart_records",
                      "carts_est"))
    result = _run_aggregate(spark, counts, "daily_carts", ["sales_date"])
    return result if result is not None else spark.createDataFrame(
        [], "sales_date date, cart_records bigint, carts_est bigint")


def stream_mart_sales_daily(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily sales mart kept current while the product and cart feeds stream in.

    After every cart micro-batch the mart is recomputed from the current
    streamed tables (current prices restate every day, so it is not additive).
    """
    root = root or work_dir(spark)
    products = run_product_upserts(spark, data_dir, root)
    product_path = products.current["products"]

    def refresh_mart(store: TableStore) -> dict[str, str]:
        items = store.current.get("cart_items")
        if items is None or "carts" not in store.current:
            return {}
        tables = SimpleNamespace(
            products=spark.read.parquet(product_path),
            carts=spark.read.parquet(store.current["carts"]),
            cart_items=spark.read.schema(CART_ITEMS).parquet(items))
        mart = sales.mart_sales_daily(sales.sales_lines(tables))
        return {"mart_sales_daily": store.write("mart_sales_daily", mart)}

    store = TableStore(spark, f"{root}/store")
    carts = run_cart_upserts(spark, data_dir, root, after=lambda: refresh_mart(store))
    store.recover()
    final = refresh_mart(carts)
    carts.publish(final, tag="mart_sales_daily:final")
    return spark.read.parquet(carts.current["mart_sales_daily"])
