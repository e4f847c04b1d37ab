"""The whole nightly job: from API responses to the lasting store and its sales figures.

A run asks for products, users and carts in this order, page by page. A resource counts as
fetched when every one of its requests has a usable answer. The first resource that isn't
stops the run: it and what follows leave their tables as they were.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import body_loads, sales
from tillroll.plans import views
from tillroll.plans.lasting import open_store
from tillroll.session import work_dir
from tillroll.sources import bodies
from tillroll.sources.bucket_store import BucketStore
from tillroll.sources.http import MAX_ATTEMPTS, Transport, fetch_feeds, http_get
from tillroll.sources.tables import read_input

# Resource and the keyed table that it fills, in the order a run asks for them.
RESOURCES = {"products": "products", "users": "customers", "carts": "carts"}
REQUEST = ["load_id", "resource", "page"]
REPORT = ("run_id int, failed_stage string, products long, customers long, carts long, cart_items long, "
          "fact_lines long, revenue decimal(33,2)")


def land_responses(store: BucketStore, responses: DataFrame) -> DataFrame:
    """Write all responses as received, each with its decoded payload and outcome."""
    path = f"{work_dir(store.spark)}/responses"
    known = responses.withColumnsRenamed({"run_id": "load_id", "response_id": "body_id", "received_at": "fetched_at"})
    bodies.decode_bodies(known).write.parquet(path)
    return store.spark.read.parquet(path)


def request_answers(landed: DataFrame) -> DataFrame:
    """Each request with the first attempt that gave an array or an object, null if none did."""
    usable = F.col("outcome").isin("array", "empty_object", "object") & (F.col("attempt") <= MAX_ATTEMPTS)
    return landed.groupBy(*REQUEST).agg(
        F.min(F.when(usable, F.struct("attempt", "body_id", "outcome"))).alias("answer"),
        F.max("fetched_at").alias("fetched_at"))


def _land_records(landed: DataFrame, answers: DataFrame) -> str:
    """Write the records of all answers once, those without an id apart; returns the folder."""
    path = f"{work_dir(landed.sparkSession)}/records"
    chosen = answers.select(F.col("answer.body_id").alias("body_id")).where("body_id IS NOT NULL")
    (bodies.body_records(landed.join(chosen, "body_id", "left_semi"))
     .select("load_id", "resource", F.col("page").cast("long").alias("body_id"), "pos", "record_id", "record",
             F.col("record_id").isNull().alias("set_aside"))
     .write.partitionBy("load_id", "resource", "set_aside").parquet(path))
    return path


def _apply_resource(store: BucketStore, resource: str, records: DataFrame, run_id: int) -> None:
    """Merge one resource's records into its table; carts also replace all cart items."""
    stamped = lambda rows: rows.withColumns({"load_id": F.lit(run_id), "seq": F.lit(0).cast("long")})
    if resource == "carts":
        carts = body_loads.cart_records(records)
        entries = [store.changes("carts", stamped(body_loads.carts_from_records(carts)))[0],
                   store.replacement("cart_items", body_loads.cart_items_from_records(carts, run_id), "cart_id")[0]]
    else:
        typed = body_loads.products_from_records if resource == "products" else body_loads.customers_from_records
        entries = [store.changes(RESOURCES[resource], stamped(typed(records)))[0]]
    store.commit(entries, tag=f"api:{resource}:{run_id}")
    store.compact(RESOURCES[resource])


def load_responses(store: BucketStore, responses: DataFrame) -> DataFrame:
    """Apply the runs of ``responses`` in order; one report row per run, with the sizes after it.

    Runs that the store already has are reported again but not applied again.
    """
    landed = land_responses(store, responses)
    answers = request_answers(landed)
    # One row per run and resource: whether the run may go on is decided here.
    states = {(row.load_id, row.resource): row for row in answers.groupBy("load_id", "resource").agg(
        F.every(F.coalesce(F.col("answer.outcome") != "object", F.lit(False))).alias("fetched"),
        F.max(F.unix_micros("fetched_at")).alias("at")).collect()}
    records = store.spark.read.schema(
        "body_id long, pos int, record_id long, record string, load_id int, resource string, set_aside boolean").parquet(
        _land_records(landed, answers)).where("NOT set_aside")
    report, figures = [], None
    for run_id in sorted({run_id for run_id, _ in states}):
        failed = None
        for resource in RESOURCES:
            state = states.get((run_id, resource))
            if not (state and state.fetched):
                failed = resource
                break
            if f"api:{resource}:{run_id}" not in store.tags:
                own = records.where((F.col("load_id") == run_id) & (F.col("resource") == resource))
                _apply_resource(store, resource, own.withColumn("fetched_at", F.timestamp_micros(F.lit(state.at))), run_id)
                figures = None
        figures = figures or sales.sales_lines(store).agg(
            F.count(F.lit(1)), F.sum("line_revenue").cast("decimal(33,2)")).first()
        sizes = [store.files[name].rows for name in ("products", "customers", "carts", "cart_items")]
        report.append((run_id, failed, *sizes, *figures))
    views.register_store(store.spark, store)
    return store.spark.createDataFrame(report, REPORT)


def load_store_from_api(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run every landed nightly run of the API, into a new store unless ``root`` names one."""
    return load_responses(open_store(spark, root or work_dir(spark)), read_input(spark, data_dir, "api_responses"))


def fetch_and_load(store: BucketStore, requests: DataFrame, transport: Transport = http_get,
                   sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send ``requests`` (run_id, resource, page, url) and load what comes back.

    A failed attempt, or one that doesn't decode, is repeated after growing waits, five attempts in all.
    """
    fetched = fetch_feeds(requests, transport, sleep, key=("run_id", "resource", "page", "url"))
    return load_responses(store, fetched.withColumnRenamed("fetched_at", "received_at")
                          .withColumn("response_id", F.monotonically_increasing_id()))
