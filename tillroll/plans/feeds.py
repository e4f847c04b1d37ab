"""Jobs over the landed feeds themselves: flattening, parsing audits and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audit, flatten
from tillroll.session import ensure_utc
from tillroll.sources.tables import Landing


def _landing(spark: SparkSession, data_dir: str) -> Landing:
    ensure_utc(spark)
    return Landing(spark, data_dir)


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product feed record as typed columns, without merging."""
    return flatten.flatten_products(_landing(spark, data_dir).product_feed)


def flatten_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user feed record as the twelve customer columns."""
    return flatten.flatten_customers(_landing(spark, data_dir).user_feed)


def flatten_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart feed record as a header row with parsed time and line count."""
    return flatten.flatten_carts(_landing(spark, data_dir).cart_feed)


def explode_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product line of every cart feed record, with its position."""
    return flatten.explode_cart_lines(_landing(spark, data_dir).cart_feed)


def cart_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cart date texts with their parsed time and frequency."""
    return audit.cart_date_audit(_landing(spark, data_dir).cart_feed)


def coordinate_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct coordinate texts with their converted value and frequency."""
    return audit.coordinate_audit(_landing(spark, data_dir).user_feed)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, copies, NULL ids, distinct and conflicting ids per feed load."""
    landing = _landing(spark, data_dir)
    return (audit.load_row_counts(landing.product_feed, "product_feed")
            .unionByName(audit.load_row_counts(landing.user_feed, "user_feed"))
            .unionByName(audit.load_row_counts(landing.cart_feed, "cart_feed")))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed-load records the merge sets aside, with the reason."""
    landing = _landing(spark, data_dir)
    runs = landing.load_runs
    return (audit.quarantined_records(landing.product_feed, runs, "products", "product_feed")
            .unionByName(audit.quarantined_records(landing.user_feed, runs, "customers",
                                                   "user_feed"))
            .unionByName(audit.quarantined_records(landing.cart_feed, runs, "carts",
                                                   "cart_feed")))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed load, counts of values the store coerces to NULL or drops."""
    landing = _landing(spark, data_dir)
    return (audit.product_quality(landing.product_feed)
            .unionByName(audit.user_quality(landing.user_feed))
            .unionByName(audit.cart_quality(landing.cart_feed)))
