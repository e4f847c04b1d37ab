"""Feed health: per-load counts, quarantined records and coerced-value checks.

Everything is a grouped aggregate over the feeds, so each load's counts are
combined map-side and only one small row per (load, check) is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_coordinate, with_cart_time
from tillroll.operators.merge import committed_loads


def load_row_counts(feed: DataFrame, feed_name: str) -> DataFrame:
    """Records, exact copies, NULL ids, distinct ids and conflicting ids per load.

    Rows equal in ``(load_id, seq)`` are copies of one record, so distinct rows
    are distinct sequence numbers and an id conflicts when it has two of them.
    """
    per_id = (feed.groupBy("load_id", "id")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("records")))
    return (per_id.groupBy("load_id")
            .agg(F.sum("rows").alias("records"),
                 (F.sum("rows") - F.sum("records")).alias("exact_copies"),
                 F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("rows"))), F.lit(0))
                 .alias("null_ids"),
                 F.count("id").alias("distinct_ids"),
                 F.count(F.when(F.col("id").isNotNull() & (F.col("records") >= 2), True))
                 .alias("conflicting_ids"))
            .select(F.lit(feed_name).alias("feed"), "load_id", "records", "exact_copies",
                    "null_ids", "distinct_ids", "conflicting_ids"))


def quarantined_records(feed: DataFrame, load_runs: DataFrame, stage: str,
                        feed_name: str) -> DataFrame:
    """Committed-load records set aside by the merge, one row per ``(load_id, seq)``.

    ``null_id``: the id is NULL. ``conflict_superseded``: the same load holds a
    record of the same id with a greater ``seq``, which wins.
    """
    records = (feed.join(committed_loads(load_runs, stage).select("load_id"), "load_id")
               .select("load_id", "seq", "id"))
    # Few ids conflict, so only their records are joined and freed of copies.
    conflicts = (records.where(F.col("id").isNotNull()).groupBy("load_id", "id")
                 .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("latest_seq"))
                 .where(F.col("first_seq") < F.col("latest_seq")).drop("first_seq"))
    superseded = (records.join(conflicts, ["load_id", "id"])
                  .where(F.col("seq") < F.col("latest_seq")).select("load_id", "seq", "id").distinct()
                  .withColumn("reason", F.lit("conflict_superseded")))
    null_ids = (records.where(F.col("id").isNull()).distinct()
                .withColumn("reason", F.lit("null_id")))
    return (null_ids.unionByName(superseded)
            .select(F.lit(feed_name).alias("feed"), "load_id", "seq", "id", "reason"))


def _checks(feed_name: str, checks: dict[str, Column], feed: DataFrame) -> DataFrame:
    totals = feed.groupBy("load_id").agg(*[F.sum(c).alias(n) for n, c in checks.items()])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"),
                                           F.col(n).cast("bigint").alias("bad_count"))
                                  for n in checks]))
    return (totals.select("load_id", stacked.alias("c"))
            .select(F.lit(feed_name).alias("feed"), "load_id", "c.check_name", "c.bad_count")
            .where(F.col("bad_count") > 0))


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def product_quality(feed: DataFrame) -> DataFrame:
    return _checks("product_feed", {
        "null_price": _flag(F.col("price").isNull()),
        "null_category": _flag(F.col("category").isNull()),
        "null_rating": _flag(F.col("rating").isNull()),
    }, feed)


def user_quality(feed: DataFrame) -> DataFrame:
    def bad(text: Column) -> Column:
        return _flag(text.isNotNull() & parse_coordinate(text).isNull())
    return _checks("user_feed", {
        "bad_coordinate": bad(F.col("address.geolocation.lat"))
        + bad(F.col("address.geolocation.long")),
        "null_address": _flag(F.col("address").isNull()),
    }, feed)


def cart_quality(feed: DataFrame) -> DataFrame:
    lines = F.coalesce(F.col("products"), F.array())
    parsed = with_cart_time(feed, "date", "_parsed")
    return _checks("cart_feed", {
        "bad_date": _flag(F.col("date").isNotNull() & F.col("_parsed").isNull()),
        "null_date": _flag(F.col("date").isNull()),
        "empty_lines": _flag(F.col("products").isNull() | (F.size(lines) == 0)),
        "bad_quantity": F.size(F.filter(lines, lambda x: x["quantity"].isNull()
                                        | (x["quantity"] < 1))),
        "null_product": F.size(F.filter(lines, lambda x: x["productId"].isNull())),
    }, parsed)


def cart_date_audit(cart_feed: DataFrame) -> DataFrame:
    """Each distinct date text with its parsed UTC time and how often it occurs.

    Texts are counted first and parsed once per distinct value.
    """
    counts = (cart_feed.groupBy(F.col("date").alias("date_text"))
              .agg(F.count(F.lit(1)).alias("occurrences")))
    return with_cart_time(counts, "date_text", "parsed").select("date_text", "parsed",
                                                                 "occurrences")


def coordinate_audit(user_feed: DataFrame) -> DataFrame:
    """Each distinct latitude or longitude text with its converted value and frequency."""
    texts = user_feed.select(F.explode(F.array(F.col("address.geolocation.lat"),
                                               F.col("address.geolocation.long")))
                             .alias("coord_text"))
    return (texts.groupBy("coord_text").agg(F.count(F.lit(1)).alias("occurrences"))
            .select("coord_text", parse_coordinate(F.col("coord_text")).alias("value"),
                    "occurrences"))
