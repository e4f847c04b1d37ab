"""Shared pieces of the corpus operators: word splitting and written intermediate tables."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import work_dir

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return. ``bytes.split()`` cuts at exactly these.
SPACES = r"[\x20\x09-\x0D]+"
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``benchmark``, ``labels``, ...) of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The written table survives lost executors, is computed once however often it
    is used, and gives the optimizer its real size when it picks a join.
    """
    path = work_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda word: word != "")


def word_blocks(text: bytes, block: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size, so that a huge text is never split at once."""
    start = 0
    while start < len(text):
        end = start + block
        cut = _SPACE.search(text, end) if end < len(text) else None
        end = cut.start() if cut else (end if end >= len(text) else len(text))
        yield text[start:end].split()
        start = end


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later expressions read as a stored value.

    The optimizer may otherwise copy the expression into each use, also into
    lambdas that run once per array element.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def shingle_hashes(word_array: str, size: int) -> Column:
    """One 64-bit hash for each run of ``size`` words; all words together if there are fewer.

    ``word_array`` names a column made by ``computed_once``. No words give no hashes.
    """
    words_column = F.col(word_array)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words_column) - (size - 1)))
    return F.when(F.size(words_column) > 0,
                  F.transform(starts, lambda at: F.xxhash64(F.slice(words_column, at, size)))
                  ).otherwise(F.array().cast("array<bigint>"))
