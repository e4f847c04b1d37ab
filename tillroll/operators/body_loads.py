"""Load store tables straight from decoded response bodies.

Records come from ``array`` bodies only; other bodies are quarantined and do
not stop the load. Records are ordered by (load, fetch time, body, position)
and the last record of an id wins in full; records without an id are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.flatten import cart_headers, customer_columns
from tillroll.operators.merge import latest_per_key
from tillroll.schemas import ADDRESS, NAME, RATING, PRICE

# Record schemas for body text; price stays text so it rounds from the sent number.
PRODUCT_BODY_RECORD = (f"title string, price string, description string, category string, "
                       f"image string, rating {RATING.simpleString()}")
USER_BODY_RECORD = (f"email string, username string, name {NAME.simpleString()}, "
                    f"address {ADDRESS.simpleString()}, phone string")
CART_BODY_RECORD = "userId bigint, date string, products string"
CART_LINES = "array<struct<productId: bigint, quantity: int>>"

ORDER = ("load_id", "fetched_at", "body_id", "pos")


def resource_records(records: DataFrame, resource: str, schema: str) -> DataFrame:
    """Records of one resource with an id, parsed with ``schema`` into top-level columns."""
    return (records.where((F.col("resource") == resource) & F.col("record_id").isNotNull())
            .select(F.col("record_id").alias("id"), *ORDER,
                    F.from_json("record", schema).alias("r"))
            .select("id", *ORDER, "r.*"))


def products_from_records(records: DataFrame) -> DataFrame:
    """Product table from body records: the last record of each id, typed."""
    parsed = resource_records(records, "products", PRODUCT_BODY_RECORD)
    latest = latest_per_key(parsed, "id", ["title", "price", "description", "category",
                                           "image", "rating", "fetched_at"], order=ORDER)
    return latest.select("id", "title", F.col("price").try_cast(PRICE).alias("price"),
                         "description", "category", "image",
                         F.col("rating.rate").alias("rating_rate"),
                         F.col("rating.count").alias("rating_count"),
                         F.col("fetched_at").alias("updated_at"))


def customers_from_records(records: DataFrame) -> DataFrame:
    """Customer table from body records: the last record of each id, flattened."""
    parsed = resource_records(records, "users", USER_BODY_RECORD)
    latest = latest_per_key(parsed, "id", ["email", "username", "name", "address", "phone",
                                           "fetched_at"], order=ORDER)
    return latest.select(*customer_columns(), F.col("fetched_at").alias("updated_at"))


def cart_records(records: DataFrame) -> DataFrame:
    """Cart records with their raw ``products`` text checked and parsed into lines.

    ``lines_ok`` is false when ``products`` is present but is not an array of objects.
    """
    parsed = resource_records(records, "carts", CART_BODY_RECORD)
    raw_items = F.from_json("products", "array<string>")
    objects_only = F.forall(raw_items, lambda x: x.isNotNull() & F.ltrim(x).startswith("{"))
    return parsed.withColumns({
        "lines_ok": F.col("products").isNull() | F.coalesce(objects_only, F.lit(False)),
        "products": F.from_json("products", CART_LINES),
    })


def carts_from_records(carts: DataFrame) -> DataFrame:
    """Cart headers: last record per id; ``inserted_at`` is the fetch time of the first."""
    latest = latest_per_key(carts, "id", ["userId", "date", "fetched_at"], order=ORDER,
                            extra={"inserted_at": F.min_by("fetched_at", F.struct(*ORDER))})
    return cart_headers(latest.withColumn("updated_at", F.col("fetched_at")),
                        "inserted_at", "updated_at")


def cart_items_from_records(carts: DataFrame, load_id: int | None) -> DataFrame:
    """Lines of the winning record of each cart whose winner lies in load ``load_id``."""
    latest = latest_per_key(carts, "id", ["load_id", "products", "fetched_at"], order=ORDER)
    current = latest.where(F.col("load_id") == F.lit(load_id))
    return (current.select(F.col("id").alias("cart_id"), "fetched_at",
                           F.explode("products").alias("line"))
            .select("cart_id", F.col("line.productId").alias("product_id"),
                    F.col("line.quantity").alias("quantity"),
                    F.col("fetched_at").alias("inserted_at"),
                    F.col("fetched_at").alias("updated_at")))
