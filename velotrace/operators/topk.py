"""Exact top-k per group in two rounds, so a very large group is never ranked in one task.

Round one ranks within (group, spread bucket) and keeps at most k rows per bucket; the global
top k of a group is always among the union of its buckets' top k.  Round two ranks those
candidates (at most ``spread * k`` per group) within the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    bucket_of: list[str],
    rank_col: str = "rank",
    spread: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each ``group`` under ``order`` (which must be a total
    order on the rows of a group) and number them 1..k in ``rank_col``.

    ``bucket_of`` are columns whose hash spreads a group's rows over ``spread`` buckets.
    """
    b = "_topk_bucket"
    staged = df.withColumn(b, F.pmod(F.hash(*[F.col(c) for c in bucket_of]), F.lit(spread)))
    w1 = Window.partitionBy(*group, b).orderBy(*order)
    cand = staged.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (
        cand.withColumn(rank_col, F.row_number().over(w2))
        .where(F.col(rank_col) <= k)
        .drop(b, "_r1")
    )
