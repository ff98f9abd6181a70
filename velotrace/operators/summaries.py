"""Vehicles of any period, answered from one small stored summary per city and day.

A summary is a theta sketch of the vehicle ids seen.  Sketches of several days merge into one, and the
difference of two tells how many vehicles came or went, which plain distinct counts can't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("vehicles", T.BinaryType()),
        T.StructField("dd", T.StringType()),
    ]
)
SKETCH_BITS = 13  # 2**13 ids are kept at most: exact below, about 1% standard error beyond


def daily_vehicles(staged: DataFrame) -> DataFrame:
    """One sketch of the vehicles seen per city, country and day, as rows of SUMMARY_SCHEMA."""
    return staged.groupBy("city", "country", "dd").agg(F.theta_sketch_agg("sign", SKETCH_BITS).alias("vehicles")).select(*SUMMARY_SCHEMA.names)


def _size(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")


def vehicles_by_period(summaries: DataFrame, first: str, last: str, longest: int = 5) -> DataFrame:
    """Vehicles of every period of 1 to ``longest`` days, and of how many came or went since the period before.

    A period counts if it and the equally long one before it lie between ``first`` and ``last``.  There is
    a row per city with pings in either of both.
    """
    day, lengths = F.col("dd").cast("date"), F.sequence(F.lit(1), F.lit(longest))
    # Within n days a day belongs to n periods, and to the time before n others.
    each = summaries.select("*", F.explode(lengths).alias("n")).select("*", F.explode(F.sequence(1 - F.col("n"), F.col("n"))).alias("ahead"))
    each = each.withColumn("first_day", F.date_add(day, F.col("ahead"))).withColumn("now", F.col("ahead") <= 0)
    begin, end = F.date_sub("first_day", F.col("n")), F.date_add("first_day", F.col("n") - 1)
    each = each.where((begin >= F.lit(first).try_cast("date")) & (end <= F.lit(last).try_cast("date")))
    merged = each.groupBy("city", "country", "first_day", "n").agg(
        F.theta_union_agg(F.when(F.col("now"), F.col("vehicles")), SKETCH_BITS).alias("now"),
        F.theta_union_agg(F.when(~F.col("now"), F.col("vehicles")), SKETCH_BITS).alias("before"),
    )
    return merged.select(
        "city", "country", F.col("first_day").cast("string").alias("first_day"), end.cast("string").alias("last_day"),
        _size(F.col("now")).alias("vehicles_approx"),
        _size(F.theta_difference("now", "before")).alias("gained_approx"),
        _size(F.theta_difference("before", "now")).alias("lost_approx"),
    )


CELL_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("points", T.LongType()),
        T.StructField("cell_lat", T.LongType()),
        T.StructField("cell_lng", T.LongType()),
        T.StructField("rides", T.LongType()),
        T.StructField("dd", T.StringType()),
    ]
)
LEFT_OUT = 0.0002  # cells below this share of a day's points are not stored


def daily_cells(endpoints: DataFrame) -> DataFrame:
    """The busier cells of each city, kind and day, with the day's number of points, as CELL_SCHEMA.

    ``endpoints`` has city, country, kind, dd, cell_lat and cell_lng.  A summary has at most 1 / LEFT_OUT
    cells and one row without a cell, which keeps the number of points.  Over any days, a cell lacks at
    most the share LEFT_OUT of their points.
    """
    group = ["city", "country", "kind", "dd"]
    cells = endpoints.groupBy(*group, "cell_lat", "cell_lng").agg(F.count("*").alias("rides"))
    points = cells.groupBy(*group).agg(F.sum("rides").alias("points"))
    busy = cells.join(points, group).where(F.col("rides") >= LEFT_OUT * F.col("points")).withColumn("points", F.lit(0))
    none = F.lit(None).cast("bigint")
    totals = points.withColumns({"cell_lat": none, "cell_lng": none, "rides": none})
    return busy.select(*CELL_SCHEMA.names).unionByName(totals.select(*CELL_SCHEMA.names))


def busiest_by_period(summaries: DataFrame, periods: DataFrame, share: float = 0.002) -> DataFrame:
    """For each of ``periods`` (first_day, last_day, dd: one row per day of it) the cells with at least ``share``
    of a city's points.  Counts and limits are off by at most LEFT_OUT of the points."""
    group = ["city", "country", "first_day", "last_day", "kind"]
    cells = summaries.join(F.broadcast(periods), "dd").groupBy(*group, "cell_lat", "cell_lng").agg(
        F.sum("rides").cast("bigint").alias("rides_approx"), F.sum("points").alias("points")
    )
    totals = cells.where("cell_lat is null").select(*group, F.col("points").alias("total"))
    found = cells.where("cell_lat is not null").drop("points").join(totals, group)
    return found.where(F.col("rides_approx") >= (share - LEFT_OUT) * F.col("total")).drop("total")
