"""Dashboard and analysis jobs over the current sales fact and store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import analytics, sales
from tillroll.plans.store import store_tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_lines(store_tables(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_fact(store_tables(spark, data_dir))


def _cart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cart_value_summary(_lines(spark, data_dir))


def top_customers_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest total revenue."""
    return analytics.top_customers_ranked(sales.mart_top_customers(_fact(spark, data_dir)))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best-selling products by current-price revenue."""
    return analytics.top_products_by_revenue(_lines(spark, data_dir))


def daily_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct carts, units and revenue per day and category."""
    return analytics.daily_sales_by_category(_lines(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts, customers, units and revenue per calendar month."""
    return analytics.monthly_sales(_lines(spark, data_dir))


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts, customers and revenue per customer city."""
    return analytics.sales_by_city(_fact(spark, data_dir))


def cart_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cart totals of lines, products, units and value."""
    return _cart_summary(spark, data_dir)


def average_order_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average cart value and basket size per day."""
    return analytics.average_order_value_daily(_cart_summary(spark, data_dir))


def revenue_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with running and trailing seven-day totals."""
    return analytics.revenue_running_totals(sales.mart_sales_daily(_lines(spark, data_dir)))


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime purchase summary per customer."""
    tables = store_tables(spark, data_dir)
    return analytics.customer_purchase_summary(
        sales.cart_value_summary(sales.sales_lines(tables)), tables.customers)


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning buying customers per day."""
    return analytics.new_vs_returning_daily(_cart_summary(spark, data_dir))


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and their activity in later months."""
    return analytics.monthly_cohort_retention(_cart_summary(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    return analytics.rfm_scores(customer_purchase_summary(spark, data_dir))


def category_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of monthly revenue."""
    return analytics.category_share_by_month(_lines(spark, data_dir))


def customer_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue per one-degree map cell."""
    tables = store_tables(spark, data_dir)
    return analytics.customer_geo_grid(tables.customers,
                                       customer_purchase_summary(spark, data_dir))


def cart_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of basket sizes in fact lines."""
    return analytics.cart_size_distribution(_cart_summary(spark, data_dir))


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current catalogue price statistics per category."""
    return analytics.category_price_stats(store_tables(spark, data_dir).products)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue share by customer rank."""
    return analytics.revenue_concentration(sales.mart_top_customers(_fact(spark, data_dir)))


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products with no current sales line."""
    tables = store_tables(spark, data_dir)
    return analytics.unsold_products(tables.products, sales.sales_lines(tables))


def customer_repeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive dated carts per customer."""
    return analytics.customer_repeat_gaps(_cart_summary(spark, data_dir))


def sales_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts and revenue per ISO weekday and UTC hour."""
    return analytics.sales_by_hour_of_week(_lines(spark, data_dir))


def sample_carts_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent uniform sample of current carts."""
    return analytics.sample_carts(_cart_summary(spark, data_dir))


def orphan_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines that never reach the fact, and lines with unknown customers, by reason."""
    tables = store_tables(spark, data_dir)
    return analytics.orphan_lines(tables.cart_items, tables.products,
                                  sales.sales_lines(tables), tables.customers)
