"""Declared schemas for the landed feeds, the store tables and the sales views.

Feeds are read with these schemas rather than inferred ones, so an empty or
partly missing landing still yields typed, well-formed DataFrames.
"""

from pyspark.sql import types as T

RATING = T.StructType([
    T.StructField("rate", T.DoubleType()),
    T.StructField("count", T.IntegerType()),
])

NAME = T.StructType([
    T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType()),
])

GEOLOCATION = T.StructType([
    T.StructField("lat", T.StringType()),
    T.StructField("long", T.StringType()),
])

ADDRESS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("geolocation", GEOLOCATION),
])

CART_LINE = T.StructType([
    T.StructField("productId", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])

_FEED_TAIL = [
    T.StructField("load_id", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
]

PRODUCT_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("rating", RATING),
])

USER_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", NAME),
    T.StructField("address", ADDRESS),
    T.StructField("phone", T.StringType()),
])

CART_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("products", T.ArrayType(CART_LINE)),
])

PRODUCT_FEED = T.StructType(PRODUCT_RECORD.fields + _FEED_TAIL)
USER_FEED = T.StructType(USER_RECORD.fields + _FEED_TAIL)
CART_FEED = T.StructType(CART_RECORD.fields + _FEED_TAIL)

LOAD_RUNS = T.StructType([
    T.StructField("load_id", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("trigger", T.StringType()),
    T.StructField("products_at", T.TimestampType()),
    T.StructField("customers_at", T.TimestampType()),
    T.StructField("carts_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
])

FEED_BODIES = T.StructType([
    T.StructField("body_id", T.LongType()),
    T.StructField("load_id", T.IntegerType()),
    T.StructField("resource", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.IntegerType()),
    T.StructField("resource", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

# Landed inputs by table name.
INPUTS = {
    "product_feed": PRODUCT_FEED,
    "user_feed": USER_FEED,
    "cart_feed": CART_FEED,
    "load_runs": LOAD_RUNS,
    "feed_bodies": FEED_BODIES,
    "api_responses": API_RESPONSES,
}

PRICE = T.DecimalType(12, 2)

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("rating_rate", T.DoubleType()),
    T.StructField("rating_count", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("street_number", T.IntegerType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("phone", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

CARTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("cart_date", T.TimestampType()),
    T.StructField("inserted_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

CART_ITEMS = T.StructType([
    T.StructField("cart_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("inserted_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Store tables by name.
TABLES = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "carts": CARTS,
    "cart_items": CART_ITEMS,
}

# Attribute columns of each keyed table, in stored order (key and audit columns excluded).
PRODUCT_ATTRIBUTES = ["title", "price", "description", "category", "image",
                      "rating_rate", "rating_count"]
CUSTOMER_ATTRIBUTES = ["email", "username", "first_name", "last_name", "city", "street",
                       "street_number", "zipcode", "lat", "lng", "phone"]
