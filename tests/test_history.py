"""Change-tracking jobs against their DuckDB statements."""

import pytest

from tests.oracle import assert_same_rows
from tillroll.plans import history, history_sql

CASES = [(getattr(history, name), getattr(history_sql, name.upper() + "_SQL")) for name in [
    "product_price_history", "customer_history", "snapshot_diff_by_load", "cart_change_log",
    "vanished_carts", "late_arriving_carts", "price_change_alerts", "price_restated_revenue",
    "duplicate_customer_accounts", "store_state_at_load", "conform_carts_to_target",
]]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statement(spark, data_root, dataset, job, sql):
    data_dir = f"{data_root}/{dataset}"
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_conform_prefers_customer_id(spark, data_root):
    carts = history.store_tables(spark, f"{data_root}/sf0.001").carts
    both = history.conform_to_target(carts, ["id", "customer_id", "user_id"])
    assert both.columns == ["id", "customer_id", "cart_date", "inserted_at", "updated_at"]


def test_conform_refuses_target_without_customer_column(spark, data_root):
    carts = history.store_tables(spark, f"{data_root}/sf0.001").carts
    with pytest.raises(ValueError):
        history.conform_to_target(carts, ["id", "cart_date"])
