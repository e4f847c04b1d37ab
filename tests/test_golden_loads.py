"""Three successive loads built by hand, checked against results worked out from the rules.

All records below are made up for the test. Load 1 has NULLs, orphans and a
repeated product; load 2 updates, adds a late product and drops carts; load 3
delivers empty feeds.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import sales
from tillroll.operators.store import StoreTables
from tillroll.schemas import CART_FEED, LOAD_RUNS, PRODUCT_FEED, USER_FEED

T1, T2, T3 = (dt.datetime(2026, 3, d, 2, 0) for d in (1, 2, 3))

PRODUCTS = {
    1: [(1, "Canvas bag", 10.50, "Roomy", "bags", "1.png", (3.9, 120)),
        (2, "Steel ring", 4.0, None, "jewelry", None, None),
        (3, "Mystery box", None, None, None, None, (None, None)),
        (4, "Unsold hat", 7.25, None, "hats", None, None)],
    2: [(1, "Canvas bag", 12.0, None, "bags", None, None),
        (99, "Late lamp", 1.10, None, "home", None, None)],
    3: [],
}
USERS = {
    1: [(1, "ada@example.com", "ada", ("Ada", "Lo"),
         ("Lima", "Elm", 12, "01234-5678", ("-12.05", "-77.04")), "555-0100"),
        (2, None, "bo", None, ("Oslo", None, None, None, ("north", "10.75")), None),
        (3, None, "cy", None, None, None)],
    2: [],
    3: [],
}
CARTS = {
    1: [(1, 1, "2020-03-02T00:00:00.000Z", [(1, 2), (2, 1), (1, 1)]),
        (2, 2, "2020-03-01T23:30:00-05:00", [(2, 3), (99, 5)]),
        (3, 77, "not a date", [(3, 4)]),
        (4, 1, "2020-03-03", []),
        (5, None, "2020-03-03T08:00:00Z", [(1, None)])],
    2: [(2, 1, "2020-03-04T10:00:00Z", [(1, 1), (99, 5)]),
        (6, 3, "2020-03-04T11:00:00Z", [(2, 2)])],
    3: [],
}
FETCHED = {1: T1, 2: T2, 3: T3}


def _feed(spark, records, schema):
    rows = [(*r, load, seq, FETCHED[load]) for load, recs in records.items()
            for seq, r in enumerate(recs)]
    return spark.createDataFrame(rows, schema)


def _tables(spark, last_load):
    runs = spark.createDataFrame(
        [(i, FETCHED[i], "schedule", t, t, t, None)
         for i, t in ((1, T1), (2, T2), (3, T3)) if i <= last_load], LOAD_RUNS)
    keep = {k: v for k, v in PRODUCTS.items() if k <= last_load}
    return StoreTables(_feed(spark, keep, PRODUCT_FEED),
                       _feed(spark, {k: v for k, v in USERS.items() if k <= last_load}, USER_FEED),
                       _feed(spark, {k: v for k, v in CARTS.items() if k <= last_load}, CART_FEED),
                       runs)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("load,sizes", [(1, (4, 3, 5, 7, 6)), (2, (5, 3, 6, 3, 3)),
                                        (3, (5, 3, 6, 0, 0))])
def test_table_sizes(spark, load, sizes):
    t = _tables(spark, load)
    got = (t.products.count(), t.customers.count(), t.carts.count(), t.cart_items.count(),
           sales.sales_fact(t).count())
    assert got == sizes


def test_marts_after_first_load(spark):
    t = _tables(spark, 1)
    lines = sales.sales_lines(t)
    daily = {r.sales_date: (r.orders, r.units_sold, r.revenue)
             for r in sales.mart_sales_daily(lines).collect()}
    assert daily == {dt.date(2020, 3, 2): (2, 7, Decimal("47.50")),
                     dt.date(2020, 3, 3): (1, None, None), None: (1, 4, None)}
    category = {r.category: (r.units_sold, r.revenue)
                for r in sales.mart_sales_by_category(lines).collect()}
    assert category == {"bags": (3, Decimal("31.50")), "jewelry": (4, Decimal("16.00")),
                        None: (4, None)}
    top = {(r.customer_id, r.username): (r.orders, r.total_revenue)
           for r in sales.mart_top_customers(sales.sales_fact(t)).collect()}
    assert top == {(1, "ada"): (1, Decimal("35.50")), (2, "bo"): (1, Decimal("12.00")),
                   (77, None): (1, None), (None, None): (1, None)}
    lines_1_1 = [r for r in sales.sales_fact(t).collect() if r.line_id == "1-1"]
    assert len(lines_1_1) == 2


def test_marts_after_second_load(spark):
    t = _tables(spark, 2)
    lines = sales.sales_lines(t)
    assert _bag(sales.mart_sales_daily(lines)) == [(dt.date(2020, 3, 4), 2, 8, Decimal("25.50"))]
    assert _bag(sales.mart_sales_by_category(lines)) == sorted(
        [("bags", 1, Decimal("12.00")), ("home", 5, Decimal("5.50")),
         ("jewelry", 2, Decimal("8.00"))], key=repr)
    assert _bag(sales.mart_top_customers(sales.sales_fact(t))) == sorted(
        [(1, "ada", 1, Decimal("17.50")), (3, "cy", 1, Decimal("8.00"))], key=repr)


def test_upsert_rules_after_second_load(spark):
    t = _tables(spark, 2)
    products = {r.id: r for r in t.products.collect()}
    assert products[1].price == Decimal("12.00") and products[1].description is None
    assert products[1].rating_rate is None and products[1].updated_at == T2
    assert products[2].updated_at == T1
    carts = {r.id: r for r in t.carts.collect()}
    assert (carts[2].inserted_at, carts[2].updated_at, carts[2].customer_id) == (T1, T2, 1)
    assert (carts[6].inserted_at, carts[6].updated_at) == (T2, T2)
    assert carts[2].cart_date == dt.datetime(2020, 3, 4, 10, 0)
    customers = {r.id: r for r in _tables(spark, 1).customers.collect()}
    assert customers[2].lat is None and customers[2].lng == 10.75
    assert customers[1].lat == -12.05 and customers[3].city is None


def test_cart_times_after_first_load(spark):
    carts = {r.id: r.cart_date for r in _tables(spark, 1).carts.collect()}
    assert carts == {1: dt.datetime(2020, 3, 2), 2: dt.datetime(2020, 3, 2, 4, 30), 3: None,
                     4: dt.datetime(2020, 3, 3), 5: dt.datetime(2020, 3, 3, 8, 0)}
