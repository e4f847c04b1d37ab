"""Store tables, sales fact and marts against their DuckDB statements."""

import pytest

from tests.oracle import assert_same_rows
from tillroll.plans import store, store_sql

CASES = [
    (store.products_table, store_sql.PRODUCTS_TABLE_SQL),
    (store.customers_table, store_sql.CUSTOMERS_TABLE_SQL),
    (store.carts_table, store_sql.CARTS_TABLE_SQL),
    (store.cart_items_table, store_sql.CART_ITEMS_TABLE_SQL),
    (store.fact_sales_line, store_sql.FACT_SALES_LINE_SQL),
    (store.mart_sales_daily, store_sql.MART_SALES_DAILY_SQL),
    (store.mart_sales_by_category, store_sql.MART_SALES_BY_CATEGORY_SQL),
    (store.mart_top_customers, store_sql.MART_TOP_CUSTOMERS_SQL),
    (store.join_cart_items, store_sql.JOIN_CART_ITEMS_SQL),
    (store.join_products, store_sql.JOIN_PRODUCTS_SQL),
    (store.join_customers_left, store_sql.JOIN_CUSTOMERS_LEFT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statement(spark, data_root, dataset, job, sql):
    data_dir = f"{data_root}/{dataset}"
    assert_same_rows(job(spark, data_dir), sql, data_dir)
