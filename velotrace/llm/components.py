"""Connected components of a large sparse graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.session import stored


def _towards_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the least of them (the node itself included).

    ``both_ways`` moves the greater neighbours of every node; otherwise the lesser ones move.
    The least neighbour is an aggregate with map-side combine, and the join on it leaves a hub's
    edges spread over tasks, since adaptive execution may split them.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    if both_ways:
        pairs = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    joined = pairs.join(least, "u").withColumn("m", F.least("u", "m"))
    if both_ways:
        moved = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the least node it reaches.

    Each round is written to the shared checkpoint folder.  The rounds end when the edges are
    stars, which is when two rounds have the same edges; their number grows with the logarithm
    of the longest chain.
    """
    def summary(df: DataFrame) -> tuple:
        row = df.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.count_if(F.col("a") < F.col("b"))
        ).first()
        return tuple(row)

    now = stored(spark, edges.select("a", "b").where("a <> b").distinct(), "component-edges")
    before = None
    while True:
        found = summary(now)
        if not found[0] or found == before:
            return now.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        before = found
        now = stored(spark, _towards_least(_towards_least(now, True), False), "component-edges")
