"""Which days of the sales dashboard a night's load changed, and from what to what.

The mart isn't computed again for every load. Each group of sales lines counts from the load
that brought it in until a load that replaces it or changes its product's price. These
beginnings and ends, added up per load and day, are the changes of the mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import price_cents
from tillroll.functions.sales import sales_date
from tillroll.operators.flatten import cart_headers
from tillroll.operators.merge import committed_stage_times, latest_per_key
from tillroll.session import ensure_utc
from tillroll.sources.tables import Landing

_NEVER = 2**31 - 1
MONEY = "decimal(33,2)"


def _of_loads(feed: DataFrame, loads: list[int], values: list[str]) -> DataFrame:
    """The last record of each id within each of the given loads."""
    records = feed.where(F.col("load_id").isin(loads) & F.col("id").isNotNull())
    return latest_per_key(records, ["load_id", "id"], values, order=("seq",))


def price_periods(product_feed: DataFrame, loads: list[int]) -> DataFrame:
    """(product_id, price, since, until, first): the loads over which each price of a product held."""
    of_product = Window.partitionBy("id").orderBy("load_id")
    prices = _of_loads(product_feed, loads, ["price"]).select("id", "load_id", price_cents(F.col("price")).alias("price"))
    changed = (prices.withColumns({"before": F.lag("price").over(of_product), "nth": F.row_number().over(of_product)})
               .where((F.col("nth") == 1) | ~F.col("price").eqNullSafe(F.col("before"))))
    return changed.select(F.col("id").alias("product_id"), "price", F.col("load_id").alias("since"),
                          F.coalesce(F.lead("load_id").over(of_product), F.lit(_NEVER)).alias("until"),
                          F.min("load_id").over(Window.partitionBy("id")).alias("first"))


def _begin_and_end(groups: DataFrame, since: Column, until: Column, sums: dict[str, Column]) -> DataFrame:
    """Each group's figures added at its first load and taken away where it ends."""
    figures = lambda at, sign: F.struct(at.alias("load_id"), *[(value * sign).alias(name) for name, value in sums.items()])
    return (groups.select("sales_date", F.explode(F.array(figures(since, 1), figures(until, -1))).alias("change"))
            .select("sales_date", "change.*").where(F.col("load_id") < _NEVER))


def daily_changes(cart_feed: DataFrame, product_feed: DataFrame, load_runs: DataFrame) -> DataFrame:
    """(load_id, sales_date, orders, lines, units, ...): what each load adds to or takes from each day."""
    cart_loads = sorted(committed_stage_times(load_runs, "carts"))
    periods = price_periods(product_feed, sorted(committed_stage_times(load_runs, "products")))
    replaced = F.create_map(*[F.lit(load) for pair in zip(cart_loads, [*cart_loads[1:], _NEVER]) for load in pair]) \
        if cart_loads else F.create_map().cast("map<int,int>")
    carts = cart_headers(_of_loads(cart_feed, cart_loads, ["userId", "date", "products"]), "load_id", "products")
    lines = carts.select("load_id", F.col("id").alias("cart_id"), sales_date(F.col("cart_date")).alias("sales_date"),
                         F.explode("products").alias("line"))
    lines = lines.select("load_id", "cart_id", "sales_date", F.col("line.productId").alias("product_id"),
                         F.col("line.quantity").alias("quantity"))
    # The lines are summed by product and by cart in one pass, since finding each load's carts is most of the work.
    load, day, product, cart = keys = [F.col(name) for name in ("load_id", "sales_date", "product_id", "cart_id")]
    groups = (lines.join(periods.select("product_id", "first").distinct(), "product_id")
              .groupingSets([[load, day, product], [load, day, cart]], *keys)
              .agg(F.grouping("product_id").alias("of_cart"), F.count(F.lit(1)).alias("lines"),
                   F.sum("quantity").alias("units"), F.count("quantity").alias("counted"), F.min("first").alias("first"))
              .withColumn("replaced", F.element_at(replaced, F.col("load_id"))))
    sold = (groups.where("of_cart = 0").drop("first").join(periods, "product_id")
            .where((F.col("since") < F.col("replaced")) & (F.col("until") > F.col("load_id"))))
    zero, units = F.lit(0).cast("long"), F.coalesce("units", F.lit(0))
    figures = _begin_and_end(sold, F.greatest("load_id", "since"), F.least("replaced", "until"), {
        "orders": zero, "lines": F.col("lines"), "units": units, "counted": F.col("counted"),
        "revenue": F.coalesce((F.col("price") * units).cast(MONEY), F.lit(0).cast(MONEY)),
        "priced": F.when(F.col("price").isNotNull(), F.col("counted")).otherwise(zero)})
    # A cart shows from the load by which one of its products is known.
    orders = groups.where("of_cart = 1").where(F.col("first") < F.col("replaced"))
    counts = _begin_and_end(orders, F.greatest("load_id", "first"), F.col("replaced"), {
        "orders": F.lit(1).cast("long"), "lines": zero, "units": zero, "counted": zero,
        "revenue": F.lit(0).cast(MONEY), "priced": zero})
    summed = ["orders", "lines", "units", "counted", "revenue", "priced"]
    return figures.unionByName(counts).groupBy("load_id", "sales_date").agg(*[F.sum(name).alias(name) for name in summed])


def dashboard_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every load and day whose orders, units or revenue changed, with the figures before and after."""
    ensure_utc(spark)
    landing = Landing(spark, data_dir)
    changes = daily_changes(landing.cart_feed, landing.product_feed, landing.load_runs)
    so_far = Window.partitionBy("sales_date").orderBy("load_id")  # one row per load that touched the day
    after = changes.select("load_id", "sales_date", *[
        F.sum(name).over(so_far).alias(name) for name in ("orders", "lines", "units", "counted", "revenue", "priced")])
    shown = {"orders": F.when(F.col("lines") > 0, F.col("orders")), "units": F.when(F.col("counted") > 0, F.col("units")),
             "revenue": F.when(F.col("priced") > 0, F.col("revenue").cast(MONEY))}
    after = after.select("load_id", "sales_date", *[value.alias(f"{name}_after") for name, value in shown.items()])
    pairs = after.select("*", *[F.lag(f"{name}_after").over(so_far).alias(f"{name}_before") for name in shown])
    same = [F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after")) for name in shown]
    return pairs.where(~(same[0] & same[1] & same[2])).select(
        "load_id", "sales_date", *[f"{name}_{when}" for name in shown for when in ("before", "after")])
