"""Streaming jobs: same result as the batch tables whatever the batching, and after restarts."""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import as_bag
from tillroll.plans import store
from tillroll.streaming import jobs


def _land_in_parts(spark, data_dir: str, parts: int) -> str:
    """Copy the landed tables to a new folder, the cart and product feeds split into
    ``parts`` files in fetch order (one micro-batch each)."""
    landing = tempfile.mkdtemp(prefix="tillroll-landing-")
    for name in ("load_runs", "user_feed"):
        pq.write_table(pq.read_table(f"{data_dir}/{name}.parquet"), f"{landing}/{name}.parquet")
    for feed in ("cart_feed", "product_feed"):
        table = pq.read_table(f"{data_dir}/{feed}.parquet").sort_by([("fetched_at", "ascending"),
                                                                      ("seq", "ascending")])
        size = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * size, size), f"{landing}/{feed}_{i:03d}.parquet")
    return landing


@pytest.fixture(scope="module")
def split_landing(spark, data_root):
    return _land_in_parts(spark, f"{data_root}/odd", 4)


def test_product_stream_equals_table(spark, data_root, split_landing):
    root = tempfile.mkdtemp(prefix="tillroll-stream-")
    result = jobs.run_product_upserts(spark, split_landing, root, files_per_batch=1)
    got = spark.read.parquet(result.current["products"]).drop("_load_id", "_seq")
    want = store.products_table(spark, f"{data_root}/odd")
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_cart_stream_equals_tables(spark, data_root, split_landing):
    root = tempfile.mkdtemp(prefix="tillroll-stream-")
    result = jobs.run_cart_upserts(spark, split_landing, root, files_per_batch=1)
    carts = spark.read.parquet(result.current["carts"]).drop("_load_id", "_seq")
    items = spark.read.parquet(result.current["cart_items"])
    original = f"{data_root}/odd"
    assert as_bag(carts.collect()) == as_bag(store.carts_table(spark, original).collect())
    assert as_bag(items.collect()) == as_bag(store.cart_items_table(spark, original).collect())


def test_restart_neither_loses_nor_reapplies(spark, data_root):
    landing = _land_in_parts(spark, f"{data_root}/sf0.001", 3)
    root = tempfile.mkdtemp(prefix="tillroll-stream-")
    first = jobs.run_product_upserts(spark, landing, root, files_per_batch=1)
    versions = first.version
    again = jobs.run_product_upserts(spark, landing, root, files_per_batch=1)
    assert again.version == versions
    got = spark.read.parquet(again.current["products"]).drop("_load_id", "_seq")
    want = store.products_table(spark, f"{data_root}/sf0.001")
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_dedup_keeps_one_row_per_record(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = jobs.stream_dedup_cart_records(spark, data_dir)
    want = spark.read.parquet(f"{data_dir}/cart_feed.parquet").distinct()
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_arrivals_per_minute(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = jobs.stream_arrivals_per_minute(spark, data_dir)
    feed = spark.read.parquet(f"{data_dir}/cart_feed.parquet")
    want = (feed.groupBy("load_id", F.date_trunc("minute", "fetched_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("distinct_carts"),
                 F.sum(F.coalesce(F.size("products"), F.lit(0))).alias("lines")))
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_streamed_mart_equals_batch_mart(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = jobs.stream_mart_sales_daily(spark, data_dir)
    assert as_bag(got.collect()) == as_bag(store.mart_sales_daily(spark, data_dir).collect())


def test_arrivals_match_statement(spark, data_root):
    from tests.oracle import assert_same_rows
    from tillroll.streaming.monitor_sql import STREAM_ARRIVALS_PER_MINUTE_SQL

    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(jobs.stream_arrivals_per_minute(spark, data_dir),
                     STREAM_ARRIVALS_PER_MINUTE_SQL, data_dir)


def _land_in_folders(landing: str, data_dir: str, loads, name: str) -> None:
    """Add the given loads' records to folder tables, one file per load, the newest file first."""
    runs = pq.read_table(f"{data_dir}/load_runs.parquet")
    pq.write_table(runs.filter(pc.is_in(runs["load_id"], pa.array(loads, runs["load_id"].type))),
                   f"{landing}/load_runs.parquet/{name}.parquet")
    for feed in ("cart_feed", "product_feed"):
        table = pq.read_table(f"{data_dir}/{feed}.parquet")
        for load in sorted(loads, reverse=True):
            pq.write_table(table.filter(pc.equal(table["load_id"], load)), f"{landing}/{feed}.parquet/part-{load}.parquet")
            time.sleep(0.01)  # files are taken in order of their time


def test_folder_tables_late_files_and_a_second_run(spark, data_root):
    data_dir, root = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="tillroll-stream-")
    landing = tempfile.mkdtemp(prefix="tillroll-landing-")
    for table in ("load_runs", "cart_feed", "product_feed"):
        os.mkdir(f"{landing}/{table}.parquet")
    pq.write_table(pq.read_table(f"{data_dir}/user_feed.parquet"), f"{landing}/user_feed.parquet")
    loads = sorted(row.load_id for row in spark.read.parquet(f"{data_dir}/load_runs.parquet").collect())
    for name, arrived in (("first", loads[:-2]), ("second", loads[-2:])):
        _land_in_folders(landing, data_dir, arrived, name)
        carts = jobs.run_cart_upserts(spark, landing, root, files_per_batch=1)
        items = spark.read.parquet(carts.current["cart_items"])
        assert as_bag(items.collect()) == as_bag(store.cart_items_table(spark, landing).collect())
        got = spark.read.parquet(carts.current["carts"]).drop("_load_id", "_seq")
        assert as_bag(got.collect()) == as_bag(store.carts_table(spark, landing).collect())
        records = jobs.stream_dedup_cart_records(spark, landing, root)
        feed = spark.read.parquet(f"{landing}/cart_feed.parquet")
        assert as_bag(records.collect()) == as_bag(feed.distinct().collect())
        arrivals = jobs.stream_arrivals_per_minute(spark, landing, root)
        assert arrivals.agg(F.sum("records")).first()[0] == feed.count()


def test_committed_load_without_carts_empties_the_items(spark, data_root):
    data_dir, root = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="tillroll-stream-")
    landing = tempfile.mkdtemp(prefix="tillroll-landing-")
    runs = spark.read.parquet(f"{data_dir}/load_runs.parquet")
    last = runs.where("carts_at IS NOT NULL").agg(F.max("load_id")).first()[0]
    runs.write.parquet(f"{landing}/load_runs.parquet")
    spark.read.parquet(f"{data_dir}/cart_feed.parquet").where(F.col("load_id") < last).write.parquet(
        f"{landing}/cart_feed.parquet")
    result = jobs.run_cart_upserts(spark, landing, root)
    assert spark.read.parquet(result.current["cart_items"]).count() == 0
