"""Sketches and basket mining against brute-force computations on small tables."""

import math
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import approx, sales
from tillroll.plans.store import store_tables


@pytest.fixture(scope="module")
def lines_small(spark, data_root):
    return sales.sales_lines(store_tables(spark, f"{data_root}/sf0.001")).cache()


@pytest.fixture(scope="module")
def lines_medium(spark, data_root):
    return sales.sales_lines(store_tables(spark, f"{data_root}/sf0.01")).cache()


def _baskets(lines):
    per_cart = {}
    for r in lines.select("cart_id", "product_id").collect():
        per_cart.setdefault(r.cart_id, set()).add(r.product_id)
    return list(per_cart.values())


def _frequent(basket_sets, min_count):
    """Apriori by brute force: every itemset held by at least min_count baskets."""
    result = {}
    level = Counter(frozenset([i]) for b in basket_sets for i in b)
    level = {s: c for s, c in level.items() if c >= min_count}
    size = 1
    while level:
        result.update(level)
        size += 1
        items = sorted({i for s in level for i in s})
        candidates = Counter()
        for b in basket_sets:
            kept = sorted(i for i in b if i in items)
            for combo in combinations(kept, size):
                s = frozenset(combo)
                if all(frozenset(sub) in level for sub in combinations(combo, size - 1)):
                    candidates[s] += 1
        level = {s: c for s, c in candidates.items() if c >= min_count}
    return result


def test_distinct_customer_estimates_within_bounds(lines_medium):
    exact = {r[0]: r[1] for r in lines_medium.groupBy(F.to_date("cart_date"))
             .agg(F.count_distinct("customer_id")).collect()}
    for r in approx.approx_distinct_customers_daily(lines_medium).collect():
        assert abs(r.customers_est - exact[r.sales_date]) <= 0.1 * exact[r.sales_date] + 2


def test_distinct_product_estimates_within_bounds(lines_medium):
    exact = {r[0]: r[1] for r in lines_medium.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.count_distinct("product_id")).collect()}
    rows = approx.approx_distinct_products_per_customer(lines_medium).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r.products_est - exact[r.customer_id]) <= 0.1 * exact[r.customer_id] + 2


def test_cart_value_quantiles_within_rank_tolerance(lines_medium):
    carts = sales.cart_value_summary(lines_medium)
    values = {}
    for r in carts.where(F.col("cart_date").isNotNull() & F.col("cart_value").isNotNull()) \
            .select(F.trunc(F.to_date("cart_date"), "month").alias("m"), "cart_value").collect():
        values.setdefault(r.m, []).append(float(r.cart_value))
    for r in approx.approx_cart_value_quantiles(carts).collect():
        ordered = sorted(values[r.month])
        n = len(ordered)
        assert r.carts == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = max(1, math.ceil(q * n) - math.ceil(0.01 * n))
            hi = min(n, math.ceil(q * n) + math.ceil(0.01 * n))
            assert ordered[lo - 1] <= got <= ordered[hi - 1]


def test_heavy_hitters_within_bounds(lines_medium):
    sold = lines_medium.where(F.col("quantity") > 0)
    units = {r[0]: r[1] for r in sold.groupBy("product_id").agg(F.sum("quantity")).collect()}
    total = sum(units.values())
    got = {r.product_id: r.units_est for r in approx.top_products_by_units(lines_medium)
           .collect()}
    for p, u in units.items():
        if u >= 0.01 * total:
            assert p in got
        if u < 0.009 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - units[p]) <= 0.001 * total


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _some_lines(spark):
    return spark.range(60).select(
        (F.col("id") % 20).alias("cart_id"), (F.col("id") % 20 % 7).alias("customer_id"), (F.col("id") % 9).alias("product_id"),
        F.timestamp_seconds(F.col("id") % 20 % 3 * 86400).alias("cart_date"), F.lit(1).alias("quantity"))


def test_one_customer_sketch_for_each_day_not_for_each_cart(spark):
    daily = approx.approx_distinct_customers_daily(_some_lines(spark))
    assert not [step for step in _plan(daily).splitlines() if "cart_id" in step.split("functions")[0] and "approx_count" in step]
    assert {(r.orders, r.customers_est) for r in daily.collect()} == {(7, 7), (6, 6)}


def test_customer_sketches_grow_with_their_products(spark):
    found = approx.approx_distinct_products_per_customer(_some_lines(spark))
    assert "hll_sketch_agg" in _plan(found) and "approx_count_distinct" not in _plan(found)
    assert sum(r.lines for r in found.collect()) == 60
