"""Approximate aggregates: cheaper than their exact forms when groups are very large.

Both are mergeable sketches that Spark combines per task before the shuffle, so their memory
per group is fixed however many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrace.operators.reports import rides_of


def approx_distinct_vehicles(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per city, country and day."""
    return staged.groupBy("city", "country", "dd").agg(
        F.approx_count_distinct("sign", rsd=rsd).cast("bigint").alias("vehicles_approx")
    )


def approx_ride_duration_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ride duration per city and day.

    ``percentile_approx`` returns actual durations whose rank error is at most n / accuracy.
    """
    g = rides_of(trips).groupBy("city", "country", "dd").agg(
        F.count("*").alias("rides"),
        F.percentile_approx(
            F.col("time_diff").cast("double"), [0.5, 0.9, 0.99], accuracy
        ).alias("_q"),
    )
    return g.select(
        "city",
        "country",
        "dd",
        "rides",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
