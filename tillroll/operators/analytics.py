"""Sales reports derived from the fact, the per-cart summary and the store tables.

Customer-level reports reduce to one row per (customer, day) or per customer
with map-side-combined aggregates before any join, so a house account that owns
a large share of all carts never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.sales import iso_weekday, month_index, sales_date, sales_month
from tillroll.operators.ranking import with_global_position

MONEY = "decimal(33,2)"


def _money_sum(col: str) -> Column:
    return F.sum(col).cast(MONEY)


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of a total order with a 1-based ``rank_no``.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    ``n`` rows per partition move.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                      *df.columns)


def top_customers_ranked(top_customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest total revenue."""
    rows = top_customers.where(F.col("customer_id").isNotNull()
                               & F.col("total_revenue").isNotNull())
    return top_n(rows, [F.col("total_revenue").desc(), F.col("customer_id").asc(),
                        F.col("username").asc_nulls_first()], n)


def top_products_by_revenue(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest current-price revenue, with units and carts."""
    per_product = (lines.groupBy("product_id")
                   .agg(F.any_value("product_name").alias("product_name"),
                        F.any_value("category").alias("category"),
                        F.sum("quantity").alias("units"),
                        F.count_distinct("cart_id").alias("carts"),
                        F.sum("line_revenue").alias("revenue"))
                   .where(F.col("revenue").isNotNull()))
    return top_n(per_product, [F.col("revenue").desc(), F.col("product_id").asc()], n)


def daily_sales_by_category(lines: DataFrame) -> DataFrame:
    """Distinct carts, units and revenue per UTC day and category."""
    return (lines.groupBy(sales_date(F.col("cart_date")).alias("sales_date"), "category")
            .agg(F.count_distinct("cart_id").alias("orders"),
                 F.sum("quantity").alias("units_sold"), F.sum("line_revenue").alias("revenue")))


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Carts, customers, units and revenue per UTC month of the cart date."""
    return (lines.groupBy(sales_month(F.col("cart_date")).alias("month"))
            .agg(F.count_distinct("cart_id").alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("quantity").alias("units_sold"), F.sum("line_revenue").alias("revenue")))


def sales_by_city(fact: DataFrame) -> DataFrame:
    """Carts, customers and revenue per stored customer city."""
    return (fact.groupBy("city")
            .agg(F.count_distinct("cart_id").alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("line_revenue").alias("revenue")))


def average_order_value_daily(carts: DataFrame) -> DataFrame:
    """Mean and largest cart value and mean units per UTC day (from the cart summary)."""
    return (carts.groupBy(sales_date(F.col("cart_date")).alias("sales_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(F.col("cart_value").cast("double")).alias("avg_cart_value"),
                 F.avg(F.col("units").cast("double")).alias("avg_units"),
                 F.max("cart_value").alias("max_cart_value")))


def revenue_running_totals(daily: DataFrame) -> DataFrame:
    """Daily revenue with a running total and a trailing seven-calendar-day sum.

    The input has one row per calendar day, a set bounded by the calendar, so
    the ordered windows here run over a few thousand rows at any data size.
    """
    dated = daily.where(F.col("sales_date").isNotNull())
    amount = F.coalesce(F.col("revenue"), F.lit(0))
    day = F.unix_date(F.col("sales_date"))
    running = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week = Window.orderBy(day).rangeBetween(-6, 0)
    return dated.select("sales_date", "revenue",
                        F.sum(amount).over(running).cast(MONEY).alias("running_revenue"),
                        F.sum(amount).over(week).cast(MONEY).alias("revenue_7d"))


def customer_purchase_summary(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime first/last purchase, carts, units, revenue and mean cart value per customer."""
    per_customer = (carts.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.min("cart_date").alias("first_purchase"),
                         F.max("cart_date").alias("last_purchase"),
                         F.count(F.lit(1)).alias("orders"),
                         F.sum("units").alias("units"),
                         _money_sum("cart_value").alias("revenue"),
                         F.avg(F.col("cart_value").cast("double")).alias("avg_cart_value")))
    names = customers.select(F.col("id").alias("customer_id"), "username")
    return (per_customer.join(names, "customer_id", "left")
            .select("customer_id", "username", "first_purchase", "last_purchase", "orders",
                    "units", "revenue", "avg_cart_value"))


def _customer_days(carts: DataFrame) -> DataFrame:
    """One row per (customer, UTC day) with carts, summed value, and the customer's first day."""
    dated = carts.where(F.col("customer_id").isNotNull() & F.col("cart_date").isNotNull())
    days = (dated.groupBy("customer_id", sales_date(F.col("cart_date")).alias("sales_date"))
            .agg(_money_sum("cart_value").alias("value")))
    first = days.groupBy("customer_id").agg(F.min("sales_date").alias("first_day"))
    return days.join(first, "customer_id")


def new_vs_returning_daily(carts: DataFrame) -> DataFrame:
    """Per day, first-time and returning buying customers with their cart value."""
    days = _customer_days(carts)
    is_new = F.col("first_day") == F.col("sales_date")
    return (days.groupBy("sales_date")
            .agg(F.count(F.when(is_new, True)).alias("new_customers"),
                 F.count(F.when(~is_new, True)).alias("returning_customers"),
                 _money_sum(F.when(is_new, F.col("value"))).alias("revenue_new"),
                 _money_sum(F.when(~is_new, F.col("value"))).alias("revenue_returning")))


def monthly_cohort_retention(carts: DataFrame) -> DataFrame:
    """Customers active in each month since their first-purchase month, per cohort."""
    dated = carts.where(F.col("customer_id").isNotNull() & F.col("cart_date").isNotNull())
    months = dated.select("customer_id", sales_month(F.col("cart_date")).alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = (months.join(cohorts, "customer_id")
              .withColumn("months_since",
                          (month_index(F.col("month")) - month_index(F.col("cohort_month")))
                          .cast("int"))
              .groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(sizes, "cohort_month")
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size")))


def rfm_scores(summary: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 best) per customer."""
    rows = summary.where(F.col("last_purchase").isNotNull() & F.col("revenue").isNotNull())
    stats = rows.agg(F.max(F.unix_micros("last_purchase")).alias("ref"),
                     F.count(F.lit(1)).alias("n")).first()
    if stats is None or not stats["n"]:
        return rows.sparkSession.createDataFrame(
            [], "customer_id bigint, recency_days int, frequency bigint, "
                "monetary decimal(33,2), r_score int, f_score int, m_score int")
    ref, n = stats["ref"], stats["n"]
    base = rows.select(
        "customer_id",
        F.floor((F.lit(ref) - F.unix_micros("last_purchase"))
                / F.lit(86_400_000_000)).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"), F.col("revenue").alias("monetary"))

    def score(df: DataFrame, order: list[Column], name: str) -> DataFrame:
        ranked = with_global_position(df, order, position="_i")
        return ranked.withColumn(name, (5 - F.floor(F.col("_i") * 5 / F.lit(n))).cast("int")) \
                     .drop("_i")

    cid = F.col("customer_id").asc()
    scored = score(base, [F.col("recency_days").asc(), cid], "r_score")
    scored = score(scored, [F.col("frequency").desc(), cid], "f_score")
    scored = score(scored, [F.col("monetary").desc(), cid], "m_score")
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def category_share_by_month(lines: DataFrame) -> DataFrame:
    """Each category's revenue and share of its month's revenue."""
    dated = lines.where(F.col("cart_date").isNotNull() & F.col("line_revenue").isNotNull())
    per_cat = (dated.groupBy(sales_month(F.col("cart_date")).alias("month"), "category")
               .agg(F.sum("line_revenue").alias("revenue")))
    totals = per_cat.groupBy("month").agg(F.sum("revenue").alias("_total"))
    return (per_cat.join(totals, "month")
            .select("month", "category", "revenue",
                    F.when(F.col("_total") != 0,
                           F.col("revenue").cast("double") / F.col("_total").cast("double"))
                    .alias("share")))


def customer_geo_grid(customers: DataFrame, summary: DataFrame) -> DataFrame:
    """Customers and revenue per one-degree latitude/longitude cell."""
    located = customers.where(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
                              & ~F.isnan("lat") & ~F.isnan("lng"))
    revenue = summary.select(F.col("customer_id").alias("id"), "revenue")
    return (located.join(revenue, "id", "left")
            .groupBy(F.floor("lat").cast("int").alias("cell_lat"),
                     F.floor("lng").cast("int").alias("cell_lng"))
            .agg(F.count(F.lit(1)).alias("customers"), _money_sum("revenue").alias("revenue")))


def cart_size_distribution(carts: DataFrame) -> DataFrame:
    """Number of carts and their value per basket size in fact lines."""
    return (carts.groupBy("lines")
            .agg(F.count(F.lit(1)).alias("carts"), _money_sum("cart_value").alias("revenue")))


def category_price_stats(products: DataFrame) -> DataFrame:
    """Product count and min/mean/max current price per category."""
    return (products.groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"), F.count("price").alias("priced"),
                 F.min("price").alias("min_price"),
                 F.avg(F.col("price").cast("double")).alias("avg_price"),
                 F.max("price").alias("max_price")))


def revenue_concentration(top_customers: DataFrame) -> DataFrame:
    """Each customer's cumulative share of revenue when ranked by revenue (Pareto view)."""
    rows = top_customers.where(F.col("customer_id").isNotNull() & (F.col("total_revenue") > 0))
    total = rows.agg(F.sum("total_revenue").alias("t")).first()["t"]
    order = [F.col("total_revenue").desc(), F.col("customer_id").asc(),
             F.col("username").asc_nulls_first()]
    ranked = with_global_position(rows.select("customer_id", "username", "total_revenue"),
                                  order, position="_i", running={"_cum": "total_revenue"})
    share = (F.col("_cum").cast("double") / F.lit(float(total)) if total else F.lit(None))
    return ranked.select((F.col("_i") + 1).cast("bigint").alias("rank_no"), "customer_id",
                         "username", "total_revenue", share.cast("double")
                         .alias("cumulative_share"))


def unsold_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products that appear in no current sales line."""
    sold = lines.select(F.col("product_id").alias("id"))
    return products.join(sold, "id", "left_anti").select("id", "title", "category", "price")


def customer_repeat_gaps(carts: DataFrame) -> DataFrame:
    """Count, mean, min and max days between consecutive dated carts per customer.

    Consecutive pairs are found per (customer, UTC day) and, across days, between
    one day's last cart and the next active day's first cart. No task ever
    holds more than one customer-day of carts plus one row per active day.
    """
    dated = (carts.where(F.col("customer_id").isNotNull() & F.col("cart_date").isNotNull())
             .select("customer_id", "cart_id", "cart_date",
                     sales_date(F.col("cart_date")).alias("day")))
    in_day = Window.partitionBy("customer_id", "day").orderBy("cart_date", "cart_id")
    within = (dated.withColumn("_prev", F.lag("cart_date").over(in_day))
              .where(F.col("_prev").isNotNull())
              .select("customer_id", (F.unix_micros("cart_date") - F.unix_micros("_prev"))
                      .alias("gap_us")))
    bounds = (dated.groupBy("customer_id", "day")
              .agg(F.min("cart_date").alias("first"), F.max("cart_date").alias("last")))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    across = (bounds.withColumn("_prev_last", F.lag("last").over(by_day))
              .where(F.col("_prev_last").isNotNull())
              .select("customer_id", (F.unix_micros("first") - F.unix_micros("_prev_last"))
                      .alias("gap_us")))
    days = F.col("gap_us") / F.lit(86_400_000_000.0)
    return (within.unionByName(across).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("gaps"), F.avg(days).alias("avg_gap_days"),
                 F.min(days).alias("min_gap_days"), F.max(days).alias("max_gap_days")))


def sales_by_hour_of_week(lines: DataFrame) -> DataFrame:
    """Distinct carts and revenue per ISO weekday and UTC hour."""
    dated = lines.where(F.col("cart_date").isNotNull())
    return (dated.groupBy(iso_weekday(F.col("cart_date")).alias("weekday"),
                          F.hour("cart_date").cast("int").alias("hour"))
            .agg(F.count_distinct("cart_id").alias("orders"),
                 F.sum("line_revenue").alias("revenue")))


def sample_carts(carts: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each cart independently with probability ``fraction``, reproducibly.

    The uniform draw comes from a 53-bit hash of the cart id and the seed, so the
    same seed picks the same carts however the input is partitioned.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.col("cart_id"), F.lit(seed)), 11) \
        / F.lit(float(1 << 53))
    return carts.where(draw < F.lit(fraction))


def orphan_lines(items: DataFrame, products: DataFrame, lines: DataFrame,
                 customers: DataFrame) -> DataFrame:
    """Current lines that never reach the fact, and fact lines with unknown customers."""
    product_ids = products.select(F.col("id").alias("product_id"))
    customer_ids = customers.select(F.col("id").alias("customer_id"))
    null_product = items.where(F.col("product_id").isNull()).withColumn("reason",
                                                                         F.lit("null_product"))
    unknown_product = (items.where(F.col("product_id").isNotNull())
                       .join(product_ids, "product_id", "left_anti")
                       .withColumn("reason", F.lit("unknown_product")))
    null_customer = (lines.where(F.col("customer_id").isNull())
                     .withColumn("reason", F.lit("null_customer")))
    unknown_customer = (lines.where(F.col("customer_id").isNotNull())
                        .join(customer_ids, "customer_id", "left_anti")
                        .withColumn("reason", F.lit("unknown_customer")))
    cols = ["reason", "cart_id", "quantity"]
    return (null_product.select(cols).unionByName(unknown_product.select(cols))
            .unionByName(null_customer.select(cols)).unionByName(unknown_customer.select(cols))
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("cart_id").alias("carts"),
                 F.sum("quantity").alias("units")))
