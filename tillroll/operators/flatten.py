"""Flatten nested feed records into the store's typed columns.

A NULL parent struct (``rating``, ``name``, ``address``, ``geolocation``) gives
NULL leaves and keeps the row; nothing here filters or merges records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_coordinate, price_cents, with_cart_time


def product_columns() -> list[Column]:
    """Product record (``PRODUCT_RECORD`` fields) to the product table's attribute columns."""
    return [
        F.col("id"),
        F.col("title"),
        price_cents(F.col("price")).alias("price"),
        F.col("description"),
        F.col("category"),
        F.col("image"),
        F.col("rating.rate").alias("rating_rate"),
        F.col("rating.count").alias("rating_count"),
    ]


def customer_columns() -> list[Column]:
    """User record (``USER_RECORD`` fields) to the customer table's attribute columns."""
    return [
        F.col("id"),
        F.col("email"),
        F.col("username"),
        F.col("name.firstname").alias("first_name"),
        F.col("name.lastname").alias("last_name"),
        F.col("address.city").alias("city"),
        F.col("address.street").alias("street"),
        F.col("address.number").alias("street_number"),
        F.col("address.zipcode").alias("zipcode"),
        parse_coordinate(F.col("address.geolocation.lat")).alias("lat"),
        parse_coordinate(F.col("address.geolocation.long")).alias("lng"),
        F.col("phone"),
    ]


def cart_headers(records: DataFrame, *keep: str) -> DataFrame:
    """Cart records (``CART_RECORD`` fields) to header rows: id, customer_id, cart_date."""
    return (with_cart_time(records, "date", "cart_date")
            .select("id", F.col("userId").alias("customer_id"), "cart_date", *keep))


def line_count(products: Column) -> Column:
    """Number of lines in a cart's ``products`` array; 0 when it is NULL or empty."""
    return F.when(products.isNull(), F.lit(0)).otherwise(F.size(products))


def flatten_products(feed: DataFrame) -> DataFrame:
    """One typed product row per feed record, with its ``load_id`` and ``seq``."""
    return feed.select(*product_columns(), "load_id", "seq")


def flatten_customers(feed: DataFrame) -> DataFrame:
    """One typed customer row per user feed record, with its ``load_id`` and ``seq``."""
    return feed.select(*customer_columns(), "load_id", "seq")


def flatten_carts(feed: DataFrame) -> DataFrame:
    """One header row per cart feed record, keeping carts without lines."""
    counted = feed.withColumn("line_count", line_count(F.col("products")))
    return cart_headers(counted, "line_count", "load_id", "seq")


def explode_cart_lines(feed: DataFrame, keep: tuple[str, ...] = ("load_id", "seq")) -> DataFrame:
    """One row per element of each record's ``products``, with its 0-based position.

    A NULL or empty array gives no rows, a product listed twice gives two rows,
    and NULL ``productId`` or ``quantity`` stay NULL.
    """
    return (feed.select(F.col("id").alias("cart_id"), *keep,
                        F.posexplode("products").alias("line_pos", "line"))
            .select("cart_id", F.col("line_pos").cast("int").alias("line_pos"),
                    F.col("line.productId").alias("product_id"),
                    F.col("line.quantity").alias("quantity"), *keep))
