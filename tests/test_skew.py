"""Lookup joins with hot keys: the rows of a plain join, dealt evenly over the tasks."""

from contextlib import contextmanager
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.oracle import as_bag, assert_same_rows
from tillroll.operators.skew import PIECES_PER_TASK, heavy_keys, join_lookup
from tillroll.plans import store, store_sql


@contextmanager
def settings(spark, **values):
    names = {name.replace("_", "."): value for name, value in values.items()}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(spark):
    with settings(spark, spark_sql_autoBroadcastJoinThreshold="-1", spark_sql_shuffle_partitions="40",
                  spark_sql_adaptive_coalescePartitions_enabled="false"):
        yield


def sales_of(spark, count):
    """A third of the rows belongs to key 7, a sixth has no key, the others have keys of their own."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 == 1, None).otherwise(F.col("id"))
    return spark.range(count).select(key.cast("long").alias("key"), F.col("id").alias("line"))


def test_only_keys_that_fill_a_task_are_heavy(spark):
    found = heavy_keys(sales_of(spark, 60_000), "key", 40).collect()
    assert [row.key for row in found] == [7] and found[0].pieces == pytest.approx(PIECES_PER_TASK * 40 / 3, abs=1)
    assert heavy_keys(sales_of(spark, 0), "key", 40).count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_plain_join_in_even_tasks(spark, no_broadcast, how):
    rows = sales_of(spark, 60_000)
    lookup = spark.range(0, 60_000, 2).union(spark.range(7, 8)).select(F.col("id").alias("key"), (F.col("id") * 2).alias("name"))
    split = join_lookup(rows, lookup, "key", how)
    assert split.columns == ["key", "line", "name"]
    assert as_bag(split.collect()) == as_bag(rows.join(lookup, "key", how).collect())
    tasks = [row["count"] for row in split.groupBy(F.spark_partition_id()).count().collect()]
    assert max(tasks) <= 3 * median(tasks)


def test_other_joins_are_refused(spark):
    with pytest.raises(ValueError):
        join_lookup(sales_of(spark, 1), sales_of(spark, 1), "key", "full")


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_sales_fact_without_broadcasts(spark, no_broadcast, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    assert_same_rows(store.fact_sales_line(spark, data_dir), store_sql.FACT_SALES_LINE_SQL, data_dir)
