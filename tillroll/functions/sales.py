"""Column expressions of the sales fact: line id, line revenue and calendar buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_id(cart_id: Column, product_id: Column) -> Column:
    """Cart and product ids as decimal text joined by ``-``; NULL if either is NULL."""
    return F.concat(cart_id.cast("string"), F.lit("-"), product_id.cast("string"))


def line_revenue(price: Column, quantity: Column) -> Column:
    """Price times quantity at full precision, no rounding; NULL if either is NULL."""
    return price * quantity


def sales_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(ts)


def sales_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(F.to_date(ts), "month")


def iso_weekday(ts: Column) -> Column:
    """ISO day of week, 1 = Monday .. 7 = Sunday."""
    return ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")


def month_index(d: Column) -> Column:
    """Months since year 0 of a date, for whole-month differences."""
    return F.year(d) * 12 + F.month(d)
