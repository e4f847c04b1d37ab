"""Cart time and coordinate conversions: edge cases and a brute-force check against Python."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_coordinate, with_cart_time

UTC = dt.timezone.utc

TIME_CASES = [
    ("2020-03-02T00:00:00.000Z", dt.datetime(2020, 3, 2)),
    ("2020-03-01T23:30:00-05:00", dt.datetime(2020, 3, 2, 4, 30)),
    ("2020-03-02 10:15", dt.datetime(2020, 3, 2, 10, 15)),
    ("2020-03-02", dt.datetime(2020, 3, 2)),
    ("20200302", dt.datetime(2020, 3, 2)),
    ("2020-W10-1", dt.datetime(2020, 3, 2)),
    ("2026-W53-1", dt.datetime(2026, 12, 28)),
    ("2025-W53-1", None),
    ("2020-W00-1", None),
    ("2020-02-30", None),
    ("2021-02-29", None),
    ("2024-02-29T12:00:00+09:00", dt.datetime(2024, 2, 29, 3, 0)),
    ("2020", None),
    ("10:15:00", None),
    ("2020-03-02T24:00", None),
    ("2020-03-02T10:60", None),
    ("2020-03-02T10:15:60", None),
    ("2020-03-02T10:15:00.1234567Z", dt.datetime(2020, 3, 2, 10, 15, 0, 123456)),
    ("2020-03-02T10:15:00.5", dt.datetime(2020, 3, 2, 10, 15, 0, 500000)),
    ("2020-03-02T10:15+05:00", dt.datetime(2020, 3, 2, 5, 15)),
    ("2020-03-02T10:15:00\n", None),
    ("2020-03-02T10:15:00Z\n", None),
    ("2020-03-02T24:00:00Z", None),
    ("2020-03-02T10:15:60.5Z", None),
    ("2023-02-29T10:15:00Z", None),
    ("0000-01-01T00:00:00Z", None),
    ("1500-02-28T23:59:59.999999Z", dt.datetime(1500, 2, 28, 23, 59, 59, 999999)),
    ("yesterday", None),
    ("not a date", None),
    ("", None),
    (None, None),
]


def test_cart_time_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TIME_CASES)],
                               "i int, date string")
    got = {r.i: r.ts for r in with_cart_time(df, "date", "ts").collect()}
    for i, (text, want) in enumerate(TIME_CASES):
        assert got[i] == want, text


def _python_time(text):
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except (ValueError, AttributeError):
        return None
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return value


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cart_times_agree_with_python_on_landed_texts(spark, data_root, dataset):
    texts = spark.read.parquet(f"{data_root}/{dataset}/cart_feed.parquet").select("date") \
        .distinct()
    for r in with_cart_time(texts, "date", "ts").collect():
        assert r.ts == (_python_time(r.date) if r.date else None), r.date


COORD_CASES = [
    ("-37.3159", -37.3159), (" 1.5 ", 1.5), ("1e3", 1000.0), ("6.4e+01", 64.0),
    ("nan", math.nan), ("-inf", -math.inf), ("Infinity", math.inf), ("+NaN", math.nan),
    ("north", None), ("1d", None), ("0x1p3", None), ("1_000", 1000.0), ("1__0", None),
    ("_1", None), ("5.", 5.0), (".5", 0.5), ("+.5", 0.5), ("", None), ("n/a", None),
    ("—", None), (None, None),
]


def test_coordinate_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(COORD_CASES)],
                               "i int, text string")
    got = {r.i: r.v for r in df.select("i", parse_coordinate(F.col("text")).alias("v")).collect()}
    for i, (text, want) in enumerate(COORD_CASES):
        if want is not None and math.isnan(want):
            assert got[i] is not None and math.isnan(got[i]), text
        else:
            assert got[i] == want, text


def _python_float(text):
    if text is None:
        return None
    try:
        return float(text)
    except ValueError:
        return None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_coordinates_agree_with_python_on_landed_texts(spark, data_root, dataset):
    feed = spark.read.parquet(f"{data_root}/{dataset}/user_feed.parquet")
    texts = feed.select(F.explode(F.array("address.geolocation.lat",
                                          "address.geolocation.long")).alias("t")).distinct()
    for r in texts.select("t", parse_coordinate(F.col("t")).alias("v")).collect():
        want = _python_float(r.t)
        if want is not None and math.isnan(want):
            assert r.v is not None and math.isnan(r.v), r.t
        else:
            assert r.v == want, r.t
