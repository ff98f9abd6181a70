"""Daily fleet and trip metrics.

Both aggregates are plain ``groupBy`` aggregations: Spark combines partial results inside each
task before the shuffle, so a city or day with many rows costs one partial row per task.  The
exact distinct vehicle count is planned as a two-level aggregation keyed by (group, sign); the
shared factory sign is combined map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrace.operators.weather import weather_labels

WEATHER_KEYS = ["dd", "city", "country"]


def trips_with_weather(trips: DataFrame, weather_staging: DataFrame) -> DataFrame:
    """Each trip with the distinct weather labels of its own day, city and country.

    Text is compared exactly.  A trip without weather keeps nulls; one with several distinct
    labels appears once per label.  The weather side has one row per day and city, so it is
    small enough for the optimiser to broadcast once its real size is known.
    """
    return trips.join(weather_labels(weather_staging), on=WEATHER_KEYS, how="left")


def aggregate_trips(enriched_trips: DataFrame) -> DataFrame:
    """Daily trip metrics per city, country, trip type and weather label."""
    g = enriched_trips.groupBy(
        "city", "country", "type", "temperature_avg", "weather_type", "dd", "mm", "yyyy"
    ).agg(
        F.count("sign").cast("int").alias("trips_num"),
        F.count_distinct("sign").cast("int").alias("utilized_vehicles_num"),
        F.avg("time_diff").cast("float").alias("trips_duration_avg"),
        F.min("time_diff").cast("float").alias("trips_duration_min"),
        F.max("time_diff").cast("float").alias("trips_duration_max"),
        F.avg("start_energy").cast("float").alias("start_energy_avg"),
        F.avg("end_energy").cast("float").alias("end_energy_avg"),
    )
    return g.select(
        "city",
        "country",
        "type",
        "trips_num",
        "utilized_vehicles_num",
        "trips_duration_avg",
        "trips_duration_min",
        "trips_duration_max",
        "start_energy_avg",
        "end_energy_avg",
        "temperature_avg",
        "weather_type",
        "dd",
        "mm",
        "yyyy",
    )


def aggregate_base(staged: DataFrame) -> DataFrame:
    """Daily fleet metrics per city and country from staged pings (repeats counted).

    The battery mean is the integer sum divided by the row count, truncated toward zero.
    """
    g = staged.groupBy("city", "country", "dd", "mm", "yyyy").agg(
        F.count_distinct("sign").cast("int").alias("vehicles_num"),
        F.avg("lat").cast("float").alias("lat"),
        F.avg("lng").cast("float").alias("lng"),
        F.sum(F.col("energyLevel").cast("bigint")).alias("_esum"),
        F.count("energyLevel").alias("_ecount"),
        F.min("energyLevel").cast("float").alias("energy_level_min"),
        F.max("energyLevel").cast("float").alias("energy_level_max"),
    )
    return g.select(
        "city",
        "country",
        "vehicles_num",
        "lat",
        "lng",
        F.expr("_esum div _ecount").cast("float").alias("energy_level_avg"),
        "energy_level_min",
        "energy_level_max",
        "dd",
        "mm",
        "yyyy",
    )
