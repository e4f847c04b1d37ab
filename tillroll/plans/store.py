"""Jobs that rebuild the store tables and the sales views from the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sales
from tillroll.operators.store import StoreTables
from tillroll.session import ensure_utc
from tillroll.sources.tables import Landing


def store_tables(spark: SparkSession, data_dir: str) -> StoreTables:
    """Store tables replayed from every committed load landed in ``data_dir``."""
    ensure_utc(spark)
    landing = Landing(spark, data_dir)
    return StoreTables(landing.product_feed, landing.user_feed, landing.cart_feed,
                       landing.load_runs)


def products_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current product table: keyed upsert of every committed product load."""
    return store_tables(spark, data_dir).products


def customers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customer table: flattened committed user records upserted by id."""
    return store_tables(spark, data_dir).customers


def carts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cart headers with parsed cart time and first insertion time."""
    return store_tables(spark, data_dir).carts


def cart_items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart items of the latest committed cart load."""
    return store_tables(spark, data_dir).cart_items


def fact_sales_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact over the current store tables."""
    return sales.sales_fact(store_tables(spark, data_dir))


def mart_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales mart: distinct carts, units and revenue per UTC day."""
    return sales.mart_sales_daily(sales.sales_lines(store_tables(spark, data_dir)))


def mart_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category mart: units and revenue per category."""
    return sales.mart_sales_by_category(sales.sales_lines(store_tables(spark, data_dir)))


def mart_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer mart: distinct carts and revenue per customer and username."""
    return sales.mart_top_customers(sales.sales_fact(store_tables(spark, data_dir)))


def join_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current items paired with their cart header."""
    return (sales.item_carts(store_tables(spark, data_dir))
            .select("cart_id", "product_id", "quantity", "customer_id", "cart_date"))


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current items with the current product title, category and price."""
    return (sales.item_products(store_tables(spark, data_dir))
            .select("cart_id", "product_id", "quantity", "product_name", "category", "price"))


def join_customers_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart header with username and city, NULL when the customer is unknown."""
    return (sales.cart_customers(store_tables(spark, data_dir))
            .select("cart_id", "customer_id", "username", "city"))
