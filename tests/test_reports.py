"""Dashboard and analysis jobs against their DuckDB statements."""

import pytest

from tests.oracle import assert_same_rows
from tillroll.plans import reports, reports_sql

CASES = [(getattr(reports, name), getattr(reports_sql, name.upper() + "_SQL")) for name in [
    "top_customers_ranked", "top_products_by_revenue", "daily_sales_by_category",
    "monthly_sales", "sales_by_city", "cart_value_summary", "average_order_value_daily",
    "revenue_running_totals", "customer_purchase_summary", "new_vs_returning_daily",
    "monthly_cohort_retention", "rfm_scores", "category_share_by_month", "customer_geo_grid",
    "cart_size_distribution", "category_price_stats", "revenue_concentration",
    "unsold_products", "customer_repeat_gaps", "sales_by_hour_of_week", "orphan_lines_report",
]]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statement(spark, data_root, dataset, job, sql):
    data_dir = f"{data_root}/{dataset}"
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_audit_sample_is_reproducible_and_about_one_percent(spark, data_root):
    import math

    data_dir = f"{data_root}/sf0.1"
    population = reports.cart_value_summary(spark, data_dir)
    n = population.count()
    first = reports.sample_carts_for_audit(spark, data_dir)
    k = first.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    again = population.repartition(3)
    from tillroll.operators.analytics import sample_carts

    assert sorted(r.cart_id for r in sample_carts(again).collect()) == \
        sorted(r.cart_id for r in first.collect())
    assert first.select("cart_id").distinct().count() == k
