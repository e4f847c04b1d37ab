"""Physical plans: no customer scan where no customer attribute is used, no cartesian
products, no Python evaluation, and filters that reach the Parquet scan."""

import pytest

from tillroll.plans import feeds, history, reports, store

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [store.mart_sales_daily, store.mart_sales_by_category])
def test_marts_without_customer_attributes_skip_users(spark, data_root, capsys, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"), capsys)
    assert "user_feed" not in plan


@pytest.mark.parametrize("job", [
    store.fact_sales_line, store.mart_top_customers, store.cart_items_table, feeds.feed_quality_report,
    reports.customer_repeat_gaps, reports.new_vs_returning_daily, history.snapshot_diff_by_load,
    history.price_restated_revenue, history.late_arriving_carts,
], ids=lambda j: j.__name__)
def test_no_cartesian_products_or_python(spark, data_root, capsys, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"), capsys)
    assert not any(node in plan for node in CROSS_NODES + PYTHON_NODES)


def test_scans_read_only_needed_columns_and_push_load_filters(spark, data_root, capsys):
    plan = _plan(store.mart_sales_daily(spark, f"{data_root}/sf0.01"), capsys)
    assert "description" not in plan and "image" not in plan
    assert "In(load_id" in plan
