"""Jobs that track how the store changed from load to load, and restart points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import history, sales
from tillroll.operators.merge import latest_committed_load
from tillroll.operators.store import StoreTables
from tillroll.plans.store import store_tables
from tillroll.schemas import CART_RECORD, PRODUCT_RECORD, USER_RECORD
from tillroll.session import ensure_utc
from tillroll.sources.tables import Landing


def _landing(spark: SparkSession, data_dir: str) -> Landing:
    ensure_utc(spark)
    return Landing(spark, data_dir)


def _fields(schema) -> list[str]:
    return [f.name for f in schema.fields if f.name != "id"]


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price validity intervals per product across committed loads."""
    landing = _landing(spark, data_dir)
    return history.product_price_history(landing.product_feed, landing.load_runs)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of customer attributes across committed loads."""
    landing = _landing(spark, data_dir)
    return history.customer_history(landing.user_feed, landing.load_runs)


def snapshot_diff_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids added, removed, changed and unchanged per committed load and entity."""
    landing = _landing(spark, data_dir)
    runs = landing.load_runs
    return (history.snapshot_diff(landing.product_feed, runs, "products", "products",
                                  _fields(PRODUCT_RECORD))
            .unionByName(history.snapshot_diff(landing.user_feed, runs, "customers",
                                               "customers", _fields(USER_RECORD)))
            .unionByName(history.snapshot_diff(landing.cart_feed, runs, "carts", "carts",
                                               _fields(CART_RECORD))))


def cart_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts that changed between consecutive committed cart loads."""
    landing = _landing(spark, data_dir)
    return history.cart_change_log(landing.cart_feed, landing.load_runs)


def vanished_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored carts left out of the latest committed cart load."""
    tables = store_tables(spark, data_dir)
    latest, _ = latest_committed_load(tables.load_runs, "carts")
    return history.vanished_carts(tables.carts,
                                  history.cart_last_loads(tables.cart_feed, tables.load_runs),
                                  latest)


def late_arriving_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts first delivered well after their date, restating reported days."""
    landing = _landing(spark, data_dir)
    return history.late_arriving_carts(landing.cart_feed, landing.load_runs)


def price_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large price moves between consecutive product versions."""
    return history.price_change_alerts(product_price_history(spark, data_dir))


def price_restated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue at current prices versus prices valid when carts were first loaded."""
    tables = store_tables(spark, data_dir)
    return history.price_restated_revenue(
        sales.sales_lines(tables), tables.carts,
        history.product_price_history(tables.product_feed, tables.load_runs))


def duplicate_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers sharing one e-mail address once case and outer spaces are ignored."""
    return history.duplicate_customer_accounts(store_tables(spark, data_dir).customers)


def store_state(landing: Landing, last_load: int) -> DataFrame:
    """Ids and last write times of the keyed tables right after load ``last_load`` stopped.

    Only stages that committed in loads up to ``last_load`` are applied, so a
    restart replays the remaining loads on top without applying a stage twice.
    """
    runs = landing.load_runs.where(F.col("load_id") <= F.lit(last_load))
    tables = StoreTables(landing.product_feed, landing.user_feed, landing.cart_feed, runs)
    return (tables.products.select(F.lit("products").alias("table_name"), "id", "updated_at")
            .unionByName(tables.customers.select(F.lit("customers").alias("table_name"), "id",
                                                 "updated_at"))
            .unionByName(tables.carts.select(F.lit("carts").alias("table_name"), "id",
                                             "updated_at")))


def store_state_at_load(spark: SparkSession, data_dir: str, last_load: int = 3) -> DataFrame:
    """Restart point after load 3, the load that stopped in its customers stage."""
    return store_state(_landing(spark, data_dir), last_load)


def conform_to_target(carts: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Name the cart customer column as the target table does, before anything is written.

    A target with ``customer_id`` keeps it (also when it has ``user_id`` too); one
    with only ``user_id`` gets the column renamed; one with neither is refused.
    """
    if "customer_id" in target_columns:
        name = "customer_id"
    elif "user_id" in target_columns:
        name = "user_id"
    else:
        raise ValueError("cart target needs a customer_id or user_id column, has "
                         f"{list(target_columns)}")
    return carts.select("id", F.col("customer_id").alias(name), "cart_date", "inserted_at",
                        "updated_at")


# Columns of a cart table whose customer column is called user_id.
USER_ID_CART_TARGET = ("id", "user_id", "cart_date", "inserted_at", "updated_at")


def conform_carts_to_target(spark: SparkSession, data_dir: str,
                            target_columns: Sequence[str] = USER_ID_CART_TARGET) -> DataFrame:
    """Cart headers shaped for a target whose customer column is ``user_id``."""
    return conform_to_target(store_tables(spark, data_dir).carts, target_columns)
