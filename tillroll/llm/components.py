"""Connected components of a link table, wholly in Spark.

Links are rewritten until every node points straight at the smallest node of its
component: a "large star" step links each node's larger neighbours to the smallest
node around it, a "small star" step does so for the smaller ones. The number of
passes grows with the logarithm of the longest chain. Nothing is collected but a
row count and a checksum per pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import materialise


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One pass over ``links`` (node, other), in which node > other in every row."""
    if large:
        around = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    else:
        around = links
    smallest = materialise(around.groupBy("node").agg(F.min("other").alias("low"))
                           .withColumn("low", F.least("node", "low")))
    joined = around.join(smallest, "node")
    if large:
        moved = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), "low")
    else:
        moved = joined.select(F.col("other").alias("node"), "low").union(smallest)
    return materialise(moved.where(F.col("node") != F.col("low")).distinct()
                       .withColumnRenamed("low", "other"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link to a smaller node of its component.

    ``links`` has two integer columns. Roots themselves have no row. Links of a
    node to itself and repeated links do not matter; a link with a null is ignored.
    """
    first, second = links.columns
    current = materialise(links.select(F.greatest(first, second).alias("node"),
                                       F.least(first, second).alias("other"))
                          .where(F.col(first).isNotNull() & F.col(second).isNotNull()
                                 & (F.col(first) != F.col(second))).distinct())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.withColumnRenamed("other", "root")
        seen = state
        current = _star(_star(current, large=True), large=False)
