"""The sales fact and the dashboard marts built on it.

The fact joins current cart items to their cart header and product (inner) and
to the customer (left outer). Carts are joined to customers before they meet the
items because headers are several times smaller than lines, so the wide side is
exchanged only for the cart and product joins. Where customers or products are too
many to broadcast, hot keys (a house account, featured products) are dealt over
several tasks, see ``tillroll.operators.skew``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sales import line_id, line_revenue, sales_date
from tillroll.operators.skew import join_lookup
from tillroll.operators.store import StoreTables

FACT_COLUMNS = ["line_id", "cart_id", "cart_date", "customer_id", "username", "city",
                "product_id", "product_name", "category", "price", "quantity", "line_revenue"]
MONEY_SUM = "decimal(33,2)"


def _items(tables: StoreTables) -> DataFrame:
    return tables.cart_items.select("cart_id", "product_id", "quantity")


def _products(tables: StoreTables) -> DataFrame:
    return tables.products.select(F.col("id").alias("product_id"),
                                  F.col("title").alias("product_name"), "category", "price")


def _carts(tables: StoreTables) -> DataFrame:
    return tables.carts.select(F.col("id").alias("cart_id"), "cart_date", "customer_id")


def cart_customers(tables: StoreTables) -> DataFrame:
    """Every cart header with its customer's username and city (NULL when unknown)."""
    customers = tables.customers.select(F.col("id").alias("customer_id"), "username", "city")
    return join_lookup(_carts(tables), customers, "customer_id", "left")


def item_carts(tables: StoreTables) -> DataFrame:
    """Current items matched to their cart header; unmatched items and empty carts drop out."""
    return _items(tables).join(_carts(tables), "cart_id")


def item_products(tables: StoreTables) -> DataFrame:
    """Current items with their product's current title, category and price."""
    return join_lookup(_items(tables), _products(tables), "product_id")


def sales_lines(tables: StoreTables) -> DataFrame:
    """Fact lines without customer attributes.

    Customer ids are unique in the customer table, so the left join in the fact
    never adds or removes lines: marts that use no customer attribute read this
    instead and skip the customer scan entirely.
    """
    return (join_lookup(item_carts(tables), _products(tables), "product_id", counted=_items(tables))
            .withColumn("line_revenue", line_revenue(F.col("price"), F.col("quantity"))))


def sales_fact(tables: StoreTables) -> DataFrame:
    """The 12-column sales fact: one row per current item whose cart and product exist."""
    lines = join_lookup(_items(tables).join(cart_customers(tables), "cart_id"), _products(tables),
                        "product_id", counted=_items(tables))
    return lines.select(
        line_id(F.col("cart_id"), F.col("product_id")).alias("line_id"),
        "cart_id", "cart_date", "customer_id", "username", "city", "product_id",
        "product_name", "category", "price", "quantity",
        line_revenue(F.col("price"), F.col("quantity")).alias("line_revenue"),
    )


def mart_sales_daily(lines: DataFrame) -> DataFrame:
    """Distinct carts, units and revenue per UTC calendar day of the cart date."""
    return (lines.groupBy(sales_date(F.col("cart_date")).alias("sales_date"))
            .agg(F.count_distinct("cart_id").alias("orders"),
                 F.sum("quantity").alias("units_sold"),
                 F.sum("line_revenue").alias("revenue")))


def mart_sales_by_category(lines: DataFrame) -> DataFrame:
    """Units and revenue per exact category text."""
    return (lines.groupBy("category")
            .agg(F.sum("quantity").alias("units_sold"), F.sum("line_revenue").alias("revenue")))


def mart_top_customers(fact: DataFrame) -> DataFrame:
    """Distinct carts and revenue per (customer_id, username); unranked, every group."""
    return (fact.groupBy("customer_id", "username")
            .agg(F.count_distinct("cart_id").alias("orders"),
                 F.sum("line_revenue").alias("total_revenue")))


def cart_value_summary(lines: DataFrame) -> DataFrame:
    """Per cart: lines, distinct products, units and value, with its customer and date."""
    return (lines.groupBy("cart_id")
            .agg(F.any_value("customer_id").alias("customer_id"),
                 F.any_value("cart_date").alias("cart_date"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("product_id").alias("distinct_products"),
                 F.sum("quantity").alias("units"),
                 F.sum("line_revenue").alias("cart_value"))
            .select("cart_id", "customer_id", "cart_date", "lines", "distinct_products",
                    "units", "cart_value"))
