"""Versioned Parquet tables under one shared root folder.

Every write goes to a new folder, never over the version being read, so a plan
that reads a table and writes its next version is safe. A set of new versions
becomes current only when its manifest is written, after all of its writes
succeeded; a failed stage leaves the previous versions current. Manifests are
small Spark-written JSON files, so the root can live on any file system Spark
can write to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("tag", T.StringType()),
])


class TableStore:
    """Published versions of named tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.current: dict[str, str] = {}
        self.version = 0

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new, not yet published version of table ``name``."""
        path = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def write_counted(self, name: str, df: DataFrame) -> tuple[str, int]:
        """``write``, also returning the number of rows written.

        The count is an observed metric of the write itself, so no second pass
        over the data is needed.
        """
        observation = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        path = self.write(name, df.observe(observation, F.count(F.lit(1)).alias("rows")))
        return path, int(observation.get["rows"])

    def recover(self) -> "TableStore":
        """Reload the published versions from the manifests, e.g. after a restart."""
        try:
            latest = (self.manifest().groupBy("table_name")
                      .agg(F.max_by("path", "version").alias("path"),
                           F.max("version").alias("version")).collect())
        except Exception as err:  # no manifest folder yet: nothing was published
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            latest = []
        self.current = {r["table_name"]: r["path"] for r in latest}
        self.version = max([r["version"] for r in latest], default=0)
        return self

    def tags(self) -> set[str]:
        """Tags of every published version (for example applied stream batches)."""
        return {r["tag"] for r in self.manifest().select("tag").distinct().collect()
                if r["tag"] is not None} if self.version else set()

    def publish(self, paths: dict[str, str], tag: str | None = None) -> None:
        """Make the given written versions current together."""
        self.version += 1
        rows = [(self.version, name, path, tag) for name, path in paths.items()]
        (self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("errorifexists")
         .json(f"{self.root}/manifests/{self.version:012d}"))
        self.current.update(paths)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The current version of ``name``; an empty table of ``schema`` before the first."""
        if name not in self.current:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.current[name])

    def manifest(self) -> DataFrame:
        """All published versions, one row per (version, table)."""
        return self.spark.read.schema(_MANIFEST).json(f"{self.root}/manifests/*")

    def current_paths(self) -> DataFrame:
        """The current path of each published table."""
        return (self.manifest().groupBy("table_name")
                .agg(F.max_by("path", "version").alias("path")))
