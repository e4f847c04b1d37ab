"""Global order positions and running totals without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
Here rows are range-partitioned on the order keys, numbered within each
partition, and shifted by the row counts (and sums) of the partitions before
them. The partition table has one row per partition, so it is the only thing
broadcast. The numbered rows are checkpointed once, so the counts and the rows
they shift come from the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def with_global_position(df: DataFrame, order: Sequence[Column], position: str = "position",
                         running: dict[str, str] | None = None) -> DataFrame:
    """Add the 0-based ``position`` of each row in ``order`` (a total order).

    ``running`` maps an output name to a numeric column whose running sum, up to
    and including the row, is added as well.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    running = dict(running or {})
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id())
    local_window = (Window.partitionBy("_part").orderBy(*order)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = ranged.withColumns({
        "_local": F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1,
        **{f"_local_{name}": F.sum(F.coalesce(F.col(col), F.lit(0))).over(local_window)
           for name, col in running.items()},
    }).checkpoint(eager=True)

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("_part")
               .agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.sum(F.coalesce(F.col(col), F.lit(0))).alias(f"_sum_{name}")
                      for name, col in running.items()])
               .select("_part",
                       F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_offset"),
                       *[F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0))
                         .alias(f"_offset_{name}") for name in running]))
    shifted = numbered.join(F.broadcast(offsets), "_part").withColumns({
        position: F.col("_row_offset") + F.col("_local"),
        **{name: F.col(f"_offset_{name}") + F.col(f"_local_{name}") for name in running},
    })
    helper = ["_part", "_local", "_row_offset"] + [
        f"_{kind}_{name}" for name in running for kind in ("local", "offset")]
    return shifted.drop(*helper)
