"""Rides for readers who may not see single vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.functions import grid_cell
from velotrace.operators.reports import not_null_island, rides_of
from velotrace.session import stored

CELLS = ["start_cell_lat", "start_cell_lng", "end_cell_lat", "end_cell_lng"]
LEVELS = [["country", "dd", "start_hour", *CELLS], ["country", "dd", *CELLS], ["country", "dd"]]


def open_rides(spark: SparkSession, trips: DataFrame, k: int = 5, cell_deg: float = 0.1) -> tuple[DataFrame, int]:
    """Rides in groups of at least ``k`` vehicles, and the number of rides left out.

    Groups share day, places and hour; rides in smaller groups are grouped again without the hour, then by
    country and day alone.  A ride counts in one group only, and the values that a level lacks are null.
    Rides at (0, 0) take no part.  Every level works on counts per vehicle, never on the rides again.
    """
    rides = not_null_island(not_null_island(rides_of(trips), "start_lat", "start_lng"), "end_lat", "end_lng")
    left = rides.select(
        "country", "dd", "sign",
        F.floor(F.pmod("start_time", F.lit(86400)) / 3600).cast("int").alias("start_hour"),
        *[grid_cell(f"{end}_{axis}", cell_deg).alias(f"{end}_cell_{axis}") for end in ("start", "end") for axis in ("lat", "lng")],
        F.lit(1).alias("rides"), F.col("time_diff").cast("double").alias("seconds"),
    )
    published = None
    for level, keys in enumerate(LEVELS, 1):
        sums = [F.sum("rides").alias("rides"), F.sum("seconds").alias("seconds")]
        left = stored(spark, left.groupBy(*keys, "sign").agg(*sums), "rides-per-vehicle")
        large = stored(spark, left.groupBy(*keys).agg(F.count("*").alias("vehicles"), *sums).where(F.col("vehicles") >= k), "open-groups")
        rows = large.select(
            F.lit(level).alias("level"), "country", "dd",
            *[(F.col(c) if c in keys else F.lit(None)).cast(t).alias(c) for c, t in [("start_hour", "int"), *[(c, "bigint") for c in CELLS]]],
            "rides", (F.col("seconds") / F.col("rides")).alias("avg_duration_s"),
        )
        published = rows if published is None else published.unionByName(rows)
        left = left.join(large.select(*keys), keys, "left_anti")
    return published, left.agg(F.sum("rides")).first()[0] or 0
