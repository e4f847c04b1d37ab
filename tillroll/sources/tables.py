"""Typed reads of the landed Parquet inputs.

Each input is read with its declared schema so column pruning and filter
pushdown reach the Parquet scan and no schema inference pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import INPUTS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed input table (``product_feed``, ``load_runs``, ...) from ``data_dir``."""
    return spark.read.schema(INPUTS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Landing:
    """The landed inputs of one store, read lazily from a folder of Parquet tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @property
    def product_feed(self) -> DataFrame:
        return self.table("product_feed")

    @property
    def user_feed(self) -> DataFrame:
        return self.table("user_feed")

    @property
    def cart_feed(self) -> DataFrame:
        return self.table("cart_feed")

    @property
    def load_runs(self) -> DataFrame:
        return self.table("load_runs")

    @property
    def feed_bodies(self) -> DataFrame:
        return self.table("feed_bodies")
