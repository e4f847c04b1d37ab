"""Approximate and bounded-memory aggregates for fast dashboard tiles.

HyperLogLog (``approx_count_distinct``, ``hll_sketch_agg``) and Greenwald-Khanna
(``percentile_approx``) sketches are merged map-side, so a hot customer or
day costs one small sketch per partition, not its rows. Where there are many
groups, as for customers, the sketches are of the kind that grows with its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sales import sales_date, sales_month

# Relative standard deviation of distinct-count estimates: 5 standard errors stay
# inside a 10% band.
DISTINCT_RSD = 0.02
# Base-2 logarithm of a growing sketch's registers; 4096 give an error of 1.6%.
DISTINCT_LG_REGISTERS = 12
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_daily(lines: DataFrame) -> DataFrame:
    """Exact distinct carts and estimated distinct customers per UTC day.

    A cart has one customer. Its lines are reduced to one row first, so that there is
    a sketch per day only, not one per cart.
    """
    carts = (lines.groupBy(sales_date(F.col("cart_date")).alias("sales_date"), "cart_id")
             .agg(F.any_value("customer_id").alias("customer_id")))
    return (carts.groupBy("sales_date")
            .agg(F.count("cart_id").alias("orders"),
                 F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers_est")))


def approx_cart_value_quantiles(carts: DataFrame) -> DataFrame:
    """Exact cart count and approximate median, p90 and p99 cart value per month."""
    valued = carts.where(F.col("cart_date").isNotNull() & F.col("cart_value").isNotNull())
    q = F.percentile_approx(F.col("cart_value").cast("double"), [0.5, 0.9, 0.99],
                            QUANTILE_ACCURACY)
    return (valued.groupBy(sales_month(F.col("cart_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("carts"), q.alias("q"))
            .select("month", "carts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def top_products_by_units(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products whose units are at least ``share`` of all units sold (positive quantities).

    Units per product are summed with map-side partial aggregation: each task
    holds one counter per product it has seen, and only those counters are
    shuffled. The reported units are exact, well inside the allowed error.
    """
    sold = lines.where(F.col("quantity") > 0)
    total = sold.agg(F.sum("quantity")).first()[0] or 0
    per_product = sold.groupBy("product_id").agg(F.sum("quantity").alias("units_est"))
    return per_product.where(F.col("units_est") >= F.lit(share * total)) \
        .select("product_id", F.col("units_est").cast("bigint"))


def approx_distinct_products_per_customer(lines: DataFrame) -> DataFrame:
    """Exact fact lines and estimated distinct products per customer."""
    return (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("product_id", DISTINCT_LG_REGISTERS)).alias("products_est")))
