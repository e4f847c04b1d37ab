"""Expose the sales fact and marts to SQL users by name.

The four store tables are registered as temporary views, and the fact and marts
are defined in SQL text over those names. Spark resolves a SQL-text view when it
is queried, so re-registering the table views after a load is enough for every
fact and mart query to see the new tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.store import StoreTables

# Sales lines without customer attributes; customer ids are unique in the customer
# table, so marts that need no customer attribute read this and skip that join.
SALES_LINES_VIEW = """
CREATE OR REPLACE TEMP VIEW sales_lines AS
SELECT c.id AS cart_id, c.cart_date, c.customer_id, ci.product_id, p.title AS product_name,
       p.category, p.price, ci.quantity, p.price * ci.quantity AS line_revenue
FROM cart_items ci
JOIN carts c ON c.id = ci.cart_id
JOIN products p ON p.id = ci.product_id"""

FACT_SALES_LINE_VIEW = """
CREATE OR REPLACE TEMP VIEW fact_sales_line AS
SELECT concat(CAST(l.cart_id AS STRING), '-', CAST(l.product_id AS STRING)) AS line_id,
       l.cart_id, l.cart_date, l.customer_id, cu.username, cu.city, l.product_id,
       l.product_name, l.category, l.price, l.quantity, l.line_revenue
FROM sales_lines l
LEFT JOIN customers cu ON cu.id = l.customer_id"""

MART_SALES_DAILY_VIEW = """
CREATE OR REPLACE TEMP VIEW mart_sales_daily AS
SELECT to_date(cart_date) AS sales_date, count(DISTINCT cart_id) AS orders,
       sum(quantity) AS units_sold, sum(line_revenue) AS revenue
FROM sales_lines GROUP BY to_date(cart_date)"""

MART_SALES_BY_CATEGORY_VIEW = """
CREATE OR REPLACE TEMP VIEW mart_sales_by_category AS
SELECT category, sum(quantity) AS units_sold, sum(line_revenue) AS revenue
FROM sales_lines GROUP BY category"""

MART_TOP_CUSTOMERS_VIEW = """
CREATE OR REPLACE TEMP VIEW mart_top_customers AS
SELECT customer_id, username, count(DISTINCT cart_id) AS orders,
       sum(line_revenue) AS total_revenue
FROM fact_sales_line GROUP BY customer_id, username"""

SALES_VIEWS = [SALES_LINES_VIEW, FACT_SALES_LINE_VIEW, MART_SALES_DAILY_VIEW,
               MART_SALES_BY_CATEGORY_VIEW, MART_TOP_CUSTOMERS_VIEW]
VIEW_NAMES = ["fact_sales_line", "mart_sales_daily", "mart_sales_by_category",
              "mart_top_customers"]


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """(Re-)register store tables under their names; the sales views follow them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for statement in SALES_VIEWS:
        spark.sql(statement)


def register_store(spark: SparkSession, store: StoreTables) -> None:
    register_tables(spark, {"products": store.products, "customers": store.customers,
                            "carts": store.carts, "cart_items": store.cart_items})


def view_sizes(spark: SparkSession) -> DataFrame:
    """Row count of each registered sales view."""
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}"
        for name in VIEW_NAMES))
