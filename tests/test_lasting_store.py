"""The store that lasts: nights, repairs, API runs and restated days."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from tests.oracle import as_bag, assert_same_rows
from tillroll.plans import api_load, lasting, lasting_sql, restatements, store
from tillroll.schemas import INPUTS
from tillroll.session import work_dir
from tillroll.sources.bucket_store import BucketStore
from tillroll.sources.tables import Landing, read_input

TABLES = {"products": store.products_table, "customers": store.customers_table, "carts": store.carts_table,
          "cart_items": store.cart_items_table}


def test_nights_give_the_tables_of_a_full_replay(spark, data_root):
    data_dir, root = f"{data_root}/odd", work_dir(spark)
    assert_same_rows(lasting.append_night_to_store(spark, data_dir, root), lasting_sql.APPEND_NIGHT_TO_STORE_SQL, data_dir)
    kept = lasting.open_store(spark, root)
    for name, job in TABLES.items():
        assert as_bag(kept.table(name).collect()) == as_bag(job(spark, data_dir).collect()), name
    assert lasting.append_night_to_store(spark, data_dir, root).count() == 0
    assert lasting.open_store(spark, root).version == kept.version


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_repair_takes_only_newer_records_and_only_once(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    assert_same_rows(lasting.backfill_failed_stages(spark, data_dir), lasting_sql.BACKFILL_FAILED_STAGES_SQL, data_dir)
    kept, landing = lasting.open_store(spark, work_dir(spark)), Landing(spark, data_dir)
    lasting.build_store(kept, landing)
    repaired = lasting.repair_store(kept, landing).where("table_name = 'carts'").collect()
    stored = {row.id: row.load_id for row in kept.rows("carts").collect()}
    assert all(stored[row.id] == row.load_id for row in repaired)
    assert lasting.repair_store(kept, landing).count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_restated_days(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    assert_same_rows(restatements.dashboard_restatements(spark, data_dir), lasting_sql.DASHBOARD_RESTATEMENTS_SQL, data_dir)


def test_each_load_has_its_carts_found_once(spark):
    carts = spark.createDataFrame([(1, 7, "2024-01-02", [(5, 2)], 1, 1)], "id long, userId long, date string, "
                                  "products array<struct<productId:long,quantity:int>>, load_id int, seq long")
    products = spark.createDataFrame([(5, 1.5, 1, 1)], "id long, price double, load_id int, seq long")
    runs = spark.sql("SELECT 1 AS load_id, timestamp'2024-01-03' AS products_at, timestamp'2024-01-03' AS carts_at")
    changes = restatements.daily_changes(carts, products, runs)
    assert changes._jdf.queryExecution().executedPlan().toString().count("Generate explode(products") == 1
    assert [(r.orders, r.lines, r.units, float(r.revenue)) for r in changes.collect()] == [(1, 1, 2, 3.0)]


def test_only_touched_and_full_buckets_are_written(spark):
    schema = spark.createDataFrame([], "id long, name string").schema
    kept = BucketStore(spark, work_dir(spark), {"things": schema})
    rows = lambda ids, load: spark.createDataFrame([(n, f"{n} of {load}", load, 1) for n in ids],
                                                   "id long, name string, load_id int, seq long")
    first, did = kept.changes("things", rows(range(100), 1))
    assert kept.table("things").count() == 0  # nothing shows before the commit
    kept.commit([first])
    before = {bucket: list(paths) for bucket, paths in kept.files["things"].buckets.items()}
    for load in (2, 3, 4):
        entry, did = kept.changes("things", rows([7, 1000 + load], load))
        assert did == {"inserted": 1, "overwritten": 1, "kept": 98 + load - 1, "removed": 0}
        kept.commit([entry])
    older, _ = kept.changes("things", rows([7], 0))
    kept.commit([older])
    full = kept.compact("things")
    assert full and len(full) < 4
    reopened = BucketStore(spark, kept.root, {"things": schema})
    assert {bucket for bucket, paths in before.items() if reopened.files["things"].buckets[bucket] == paths} >= (
        set(before) - set(full) - {bucket for bucket, paths in kept.files["things"].buckets.items() if len(paths) > 1})
    found = dict(reopened.table("things").collect())
    assert len(found) == reopened.files["things"].rows == 103
    assert found[7] == "7 of 4" and found[8] == "8 of 1"


def test_large_nights_are_written_by_several_tasks(spark, tmp_path):
    at = dt.datetime(2024, 1, 2)
    feeds = {"load_runs": spark.createDataFrame([(1, at, "schedule", at, None, None, None)], INPUTS["load_runs"]),
             "product_feed": spark.range(80_000).selectExpr("id DIV 2 AS id", "uuid() AS title", "1 AS load_id", "id AS seq")}
    for name, rows in feeds.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = BucketStore(spark, work_dir(spark), lasting.TABLES, buckets=1)
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    for name, size in sizes.items():
        spark.conf.set(name, size)
    try:
        assert lasting.append_load(kept, Landing(spark, str(tmp_path)), 1) == [(1, "products", 40_000, 0, 0, 0)]
    finally:
        for name in sizes:
            spark.conf.unset(name)
    aside = spark.read.parquet(f"{kept.root}/set_aside/products/1")
    assert aside.where("reason = 'conflict_superseded' AND seq = 2 * id").count() == aside.count() == 40_000
    assert len(aside.inputFiles()) > 1 and len(kept.table("products").inputFiles()) > 1


def plain_payload(body):
    """The decoded body, or an exception."""
    def whole(text):
        return json.loads(text, parse_constant=lambda name: 1 / 0)
    try:
        value = whole(body)
    except Exception:
        text = body.strip()
        if "Markdown Content:\n" in text:
            text = text.split("Markdown Content:\n", 1)[1].strip()
        value = whole(text[min(at for at in (text.find("["), text.find("{")) if at >= 0):])
    if isinstance(value, dict) and isinstance(value.get("data"), dict) and isinstance(value["data"].get("content"), str):
        try:
            value = whole(value["data"]["content"])
        except Exception:
            pass
    return value


def plain_runs(responses):
    """(run, failed stage, table sizes, fact lines, revenue in cents) by plain Python."""
    requests = defaultdict(list)
    for row in sorted(responses, key=lambda row: (row.attempt, row.response_id)):
        answers = requests[row.run_id, row.resource, row.page]
        if row.status == 200 and row.body is not None:
            try:
                value = plain_payload(row.body)
            except Exception:
                continue
            if isinstance(value, (list, dict)):
                answers.append(value)
    tables, items = {"products": {}, "users": {}, "carts": {}}, []
    for run in sorted({run for run, _, _ in requests}):
        failed = None
        for resource, table in tables.items():
            pages = [answers for (own, name, _), answers in sorted(requests.items()) if (own, name) == (run, resource)]
            if not pages or any(not answers or (isinstance(answers[0], dict) and answers[0]) for answers in pages):
                failed = resource
                break
            new = {record["id"]: record for answers in pages for record in answers[0]
                   if isinstance(record, dict) and isinstance(record.get("id"), int)}
            table.update(new)
            if resource == "carts":
                items = [(cart, line) for cart, record in new.items() for line in record.get("products") or []]
        lines = [(line, tables["products"][line.get("productId")]) for _, line in items
                 if line.get("productId") in tables["products"]]
        worth = [round(product["price"] * 100) * line["quantity"] for line, product in lines
                 if product.get("price") is not None and line.get("quantity") is not None]
        yield run, failed, *map(len, tables.values()), len(items), len(lines), sum(worth) if worth else None


def test_api_runs_stop_at_the_first_resource_that_fails(spark, data_root):
    data_dir = f"{data_root}/odd"
    found = [(*row[:-1], None if row.revenue is None else int(row.revenue * 100))
             for row in api_load.load_store_from_api(spark, data_dir).orderBy("run_id").collect()]
    assert found == list(plain_runs(read_input(spark, data_dir, "api_responses").collect()))
    assert {row[1] for row in found} > {None}


def answer(request, timeout):
    """A made-up API: carts answer at the second attempt, users of run 2 never."""
    if request["resource"] == "users" and request["run_id"] == 2 or request["resource"] == "carts" and request["attempt"] == 1:
        raise TimeoutError
    return 200, {"products": '[{"id": 1, "price": 2.5}]', "users": "{}",
                 "carts": '[{"id": 5, "products": [{"productId": 1, "quantity": 2}]}]'}[request["resource"]]


def test_requests_are_fetched_and_loaded(spark):
    requests = spark.createDataFrame([(run, name, 1, f"http://store.invalid/{name}") for run in (1, 2)
                                      for name in api_load.RESOURCES], "run_id int, resource string, page int, url string")
    kept = lasting.open_store(spark, work_dir(spark))
    found = api_load.fetch_and_load(kept, requests, answer, lambda seconds: None)
    assert [(row.failed_stage, row.carts, row.fact_lines, float(row.revenue)) for row in found.orderBy("run_id").collect()] == [
        (None, 1, 1, 5.0), ("users", 1, 1, 5.0)]
