"""Tables that last from night to night: base files, change files and a log.

Rows of a keyed table lie in buckets by id. A night adds a small file of changed rows to
each bucket that it touches; what is stored stays as it is. Readers take the newest row of
each id, by ``(load_id, seq)``. Buckets that have gathered several files are rewritten into
one, the others are left alone. The log is written last, one entry for everything that
belongs together, so a job that dies on the way leaves the tables as they were.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.merge import latest_per_key, latest_whole_records

STAMP = [T.StructField("load_id", T.IntegerType()), T.StructField("seq", T.LongType())]
_LOG = "version long, tag string, table_name string, path string, replaces string, buckets array<int>, rows long"


@dataclass
class TableFiles:
    """What the log says of one table: the folders behind each bucket, oldest first, and its row count."""

    buckets: dict[int, list[str]] = field(default_factory=lambda: defaultdict(list))
    rows: int = 0


class BucketStore:
    """Keyed and replaceable tables below ``root``, opened as earlier runs left them."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType], buckets: int = 16,
                 keep_first: tuple[str, ...] = ("inserted_at",)):
        self.spark, self.root, self.schemas, self.n_buckets = spark, root.rstrip("/"), schemas, buckets
        self.keep_first = keep_first
        self.files: dict[str, TableFiles] = defaultdict(TableFiles)
        self.tags: set[str] = set()
        self.version = 0
        try:  # one row per commit and table
            log = self.spark.read.schema(_LOG).json(f"{self.root}/log/*").orderBy("version", "table_name").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log = []
        for entry in log:
            self._apply(entry.asDict())

    def _apply(self, entry: dict) -> None:
        files = self.files[entry["table_name"]]
        if entry["replaces"] == "table":
            files.buckets.clear()
        for bucket in entry["buckets"]:
            if entry["replaces"] == "bucket":
                files.buckets[bucket] = []
            files.buckets[bucket].append(entry["path"])
        files.rows = entry["rows"]
        self.version = max(self.version, entry["version"])
        if entry["tag"]:
            self.tags.add(entry["tag"])

    def write(self, name: str, rows: DataFrame, key: str = "id") -> str:
        """Write rows in buckets of ``key`` to a new folder, which no reader sees before a commit.

        Large buckets are written by several tasks, so more rows don't mean longer tasks.
        """
        path = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        bucket = F.pmod(F.xxhash64(key), F.lit(self.n_buckets)).cast("int")
        rows.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        return path

    def written(self, path: str, schema: T.StructType | str) -> DataFrame:
        """The rows of a folder made by ``write``, with their ``bucket``."""
        wanted = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        return self.spark.read.schema(T.StructType([*wanted.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)

    def commit(self, entries: list[dict], tag: str | None = None) -> None:
        """Make written folders part of their tables, all at once.

        An entry names ``table_name``, ``path``, the ``buckets`` it holds, the table's ``rows``
        after it, and whether it ``replaces`` nothing, its buckets or the whole table.
        """
        rows = [{"version": self.version + 1, "tag": tag, "replaces": None, **entry} for entry in entries]
        order = [part.split()[0] for part in _LOG.split(", ")]
        (self.spark.createDataFrame([tuple(row[name] for name in order) for row in rows], _LOG).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/log/{self.version + 1:012d}"))
        for row in rows:
            self._apply(row)

    def changes(self, name: str, rows: DataFrame) -> tuple[dict, dict[str, int]]:
        """Write new versions of rows; returns the entry to commit and what it will do.

        ``rows`` has one row per id, with ``load_id`` and ``seq``. Of the stored table only the
        ids are read, and only in the buckets that the rows fall into.
        """
        path = self.write(name, rows)
        ids = self.written(path, "id long")
        counts = {row.bucket: row["count"] for row in ids.groupBy("bucket").count().collect()}
        incoming, stored = sum(counts.values()), self.files[name].rows
        known = self._folders(name, counts, lambda folders: True)
        overwritten = ids.join(self.spark.read.schema("id long").parquet(*known), "id", "left_semi").count() if known else 0
        entry = {"table_name": name, "path": path, "buckets": sorted(counts), "rows": stored + incoming - overwritten}
        return entry, {"inserted": incoming - overwritten, "overwritten": overwritten, "kept": stored - overwritten,
                       "removed": 0}

    def replacement(self, name: str, rows: DataFrame, key: str) -> tuple[dict, dict[str, int]]:
        """Write all rows of a table anew; returns the entry to commit and what it will do."""
        path = self.write(name, rows, key)
        counts = {row.bucket: row["count"] for row in self.written(path, f"{key} long").groupBy("bucket").count().collect()}
        total = sum(counts.values())
        entry = {"table_name": name, "path": path, "buckets": sorted(counts), "rows": total, "replaces": "table"}
        return entry, {"inserted": total, "overwritten": 0, "kept": 0, "removed": self.files[name].rows}

    def _folders(self, name: str, buckets, wanted) -> list[str]:
        found = self.files[name].buckets
        return [f"{path}/bucket={bucket}" for bucket in sorted(buckets) if bucket in found and wanted(found[bucket])
                for path in found[bucket]]

    def _merged(self, name: str, folders: list[str], latest=latest_per_key) -> DataFrame:
        schema = T.StructType([*self.schemas[name].fields, *STAMP])
        first = [column for column in self.keep_first if column in schema.names]
        rows = self.spark.read.schema(schema).parquet(*folders)
        newest = latest(rows, "id", [column for column in schema.names if column not in ("id", *first)],
                                extra={column: F.min(column) for column in first})
        return newest.select(*schema.names)

    def rows(self, name: str) -> DataFrame:
        """The table with the ``load_id`` and ``seq`` of each row; tables without an id have nulls there.

        Buckets of a single file are read as they are, only the others are merged.
        """
        schema = T.StructType([*self.schemas[name].fields, *STAMP])
        buckets = self.files[name].buckets
        single = self._folders(name, buckets, lambda paths: len(paths) == 1)
        several = self._folders(name, buckets, lambda paths: len(paths) > 1)
        parts = [self.spark.read.schema(schema).parquet(*single)] if single else []
        if several:
            parts.append(self._merged(name, several))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]

    def table(self, name: str) -> DataFrame:
        """The table's own columns."""
        return self.rows(name).select(*self.schemas[name].names)

    def compact(self, name: str, most_files: int = 3) -> list[int]:
        """Rewrite the buckets that have gathered more than ``most_files`` files; returns their numbers."""
        files = self.files[name]
        full = sorted(bucket for bucket, paths in files.buckets.items() if len(paths) > most_files)
        if full:
            folders = self._folders(name, full, lambda paths: True)
            path = self.write(name, self._merged(name, folders, latest_whole_records))
            self.commit([{"table_name": name, "path": path, "buckets": full, "rows": files.rows, "replaces": "bucket"}])
        return full

    # The four store tables, as the sales operators read them.
    products = property(lambda self: self.table("products"))
    customers = property(lambda self: self.table("customers"))
    carts = property(lambda self: self.table("carts"))
    cart_items = property(lambda self: self.table("cart_items"))
