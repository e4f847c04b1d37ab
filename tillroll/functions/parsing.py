"""Lenient text-to-value conversions used when flattening feeds.

All of them are plain Spark column expressions, so they run inside whole-stage
code generation and never leave the JVM. Anything that does not match the
accepted grammar becomes NULL instead of failing the load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import PRICE

# White space removed around coordinate text: ASCII white space plus the other
# characters Python's str.strip() treats as white space.
_SPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# A decimal number: digits with single underscores between them, at most one point,
# at least one digit, and an optional exponent.
_DIGITS = r"[0-9](?:_?[0-9])*"
_NUMBER = (rf"[+-]?(?:{_DIGITS}\.(?:{_DIGITS})?|\.{_DIGITS}|{_DIGITS})"
           rf"(?:[eE][+-]?{_DIGITS})?")
NUMBER_PATTERN = rf"^{_NUMBER}$"
NAN_PATTERN = r"^(?i)[+-]?nan$"
INFINITY_PATTERN = r"^(?i)[+-]?inf(inity)?$"

# Cart time text: a calendar date (YYYY-MM-DD or YYYYMMDD) or an ISO week date
# (YYYY-Www-D), optionally followed by T or a space and HH:MM, HH:MM:SS or
# HH:MM:SS.fraction, optionally followed by Z or a +HH:MM / -HH:MM offset.
CART_TIME_PATTERN = (
    r"^(?:(\d{4})-(\d{2})-(\d{2})|(\d{4})(\d{2})(\d{2})|(\d{4})-W(\d{2})-(\d))"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(?:(Z)|([+-])(\d{2}):(\d{2}))?)?$"
)


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, rf"^{_SPACE}+|{_SPACE}+$", "")


def parse_coordinate(text: Column) -> Column:
    """Coordinate text to double.

    After trimming, an optionally signed decimal or exponent number (underscores
    allowed between digits, so ``1_000`` is 1000) or ``nan``/``inf``/``infinity``
    in any case becomes that double. Words, hex-like text, trailing letters,
    empty text and NULL give NULL.
    """
    t = strip_space(text)
    return (
        F.when(t.rlike(NUMBER_PATTERN),
               F.regexp_replace(t, "_", "").try_cast("double"))
        .when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(t.rlike(INFINITY_PATTERN),
              F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


# The usual form of a cart time, which Spark's own cast reads exactly as the grammar does.
_PLAIN_CART_TIME = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?Z\z"

# Matches any text: the cart time grammar (strictly to the end of the text), or else
# everything, captured as group 18. The replacement rewrites a match into its fields
# separated by "|": calendar year, month, day, week year, week, week day, hour,
# minute, second, fraction, Z, offset sign, offset hours, offset minutes. Text
# outside the grammar leaves the first 13 fields empty and so never parses.
_CART_TIME_ANY = "(?s)" + CART_TIME_PATTERN[:-1] + r"\z|^(.*)\z"
_CART_TIME_FIELDS = "$1$4|$2$5|$3$6|$7|$8|$9|$10|$11|$12|$13|$14|$15|$16|$17|$18"


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL when it is not on the calendar (cheap integer checks only)."""
    first = F.when(month.between(1, 12) & year.between(1, 9999),
                   F.make_date(year, month, F.lit(1)))
    return F.when(day.between(1, 31) & (day <= F.dayofmonth(F.last_day(first))),
                  F.date_add(first, day - 1))


def _iso_week_date(year: Column, week: Column, week_day: Column) -> Column:
    """The date of an ISO week date, or NULL when the week or day does not exist."""
    jan4 = F.when(year.between(1, 9999), F.make_date(year, F.lit(1), F.lit(4)))
    monday = F.date_sub(jan4, (F.dayofweek(jan4) + 5) % 7)
    candidate = F.date_add(monday, (week - 1) * 7 + (week_day - 1))
    return F.when(week.between(1, 53) & week_day.between(1, 7)
                  & (F.weekofyear(candidate) == week), candidate)


def with_cart_time(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the cart date text in column ``text`` as a UTC timestamp.

    Accepts the grammar in ``CART_TIME_PATTERN``; the date must exist on the
    calendar and the time of day must be valid. An offset is removed to give
    UTC and text without one is read as UTC. Fractions beyond microseconds are
    truncated. Anything else gives NULL.

    Text of the usual form is cast. Any other goes through one regular-expression
    rewrite into its fields and the rest is integer arithmetic. Each step is its own
    projection, so every field is computed once per row and the generated code stays small.
    ``df`` must not have columns starting with ``_ct_``.
    """
    fields = F.col("_ct_fields")

    def number(i: int) -> Column:
        item = F.get(fields, i)
        return F.when(item != "", item.cast("int")).otherwise(F.lit(0))

    plain = df.withColumn("_ct_plain", F.col(text).rlike(_PLAIN_CART_TIME))
    split = plain.withColumn("_ct_fields", F.split(F.regexp_replace(
        F.when(~F.col("_ct_plain"), F.col(text)), _CART_TIME_ANY, _CART_TIME_FIELDS), r"\|"))
    numbers = split.withColumns({
        "_ct_week": F.get(fields, 3) != "",
        "_ct_y": number(0), "_ct_m": number(1), "_ct_d": number(2),
        "_ct_wy": number(3), "_ct_w": number(4), "_ct_wd": number(5),
        "_ct_secs": number(6) * 3600 + number(7) * 60 + number(8)
        - F.when(F.get(fields, 11) == "-", -1).otherwise(1)
        * (number(12) * 3600 + number(13) * 60),
        "_ct_us": F.when(F.get(fields, 9) != "",
                         F.rpad(F.substring(F.get(fields, 9), 1, 6), 6, "0").cast("bigint"))
        .otherwise(F.lit(0)),
        "_ct_ok": (number(6) < 24) & (number(7) < 60) & (number(8) < 60)
        & (number(12) < 24) & (number(13) < 60),
    })
    days = numbers.withColumn("_ct_day", F.when(
        F.col("_ct_week"), _iso_week_date(F.col("_ct_wy"), F.col("_ct_w"), F.col("_ct_wd")))
        .otherwise(_calendar_date(F.col("_ct_y"), F.col("_ct_m"), F.col("_ct_d"))))
    epoch_micros = ((F.unix_date("_ct_day").cast("bigint") * 86400 + F.col("_ct_secs"))
                    * 1_000_000 + F.col("_ct_us"))
    parsed = (F.when(F.col("_ct_plain"), F.col(text).try_cast("timestamp"))
              .when(F.col("_ct_day").isNotNull() & F.col("_ct_ok"), F.timestamp_micros(epoch_micros)).alias(out))
    # The result leaves through a one-row generator: a later filter on it cannot be
    # pushed below and re-inline the whole conversion.
    return days.select(*[c for c in df.columns if c != out],
                       F.inline(F.array(F.struct(parsed))))


def price_cents(value: Column) -> Column:
    """Sent price to ``decimal(12,2)``, rounded half up from its shortest decimal text."""
    return value.try_cast(PRICE)
