"""Feed-level jobs against their DuckDB statements."""

import pytest

from tests.oracle import assert_same_rows
from tillroll.plans import feeds, feeds_sql

CASES = [
    (feeds.flatten_products, feeds_sql.FLATTEN_PRODUCTS_SQL),
    (feeds.flatten_customers, feeds_sql.FLATTEN_CUSTOMERS_SQL),
    (feeds.flatten_carts, feeds_sql.FLATTEN_CARTS_SQL),
    (feeds.explode_cart_items, feeds_sql.EXPLODE_CART_ITEMS_SQL),
    (feeds.cart_date_parsing, feeds_sql.CART_DATE_PARSING_SQL),
    (feeds.coordinate_parsing, feeds_sql.COORDINATE_PARSING_SQL),
    (feeds.load_row_counts, feeds_sql.LOAD_ROW_COUNTS_SQL),
    (feeds.feed_quarantine, feeds_sql.FEED_QUARANTINE_SQL),
    (feeds.feed_quality_report, feeds_sql.FEED_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statement(spark, data_root, dataset, job, sql):
    data_dir = f"{data_root}/{dataset}"
    assert_same_rows(job(spark, data_dir), sql, data_dir)
