"""Runnable trip jobs over a data folder holding ``scooter_pings`` and ``weather_days``.

Each function takes a session and the folder and returns a lazy DataFrame; nothing is
collected.  All of them start from the staged pings: delivered rows that meet the staging
constraints, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.operators import metrics, staging, trips
from velotrace.sources import tables


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.staged_pings(tables.read_delivered_pings(spark, data_dir))


def all_trips(spark: SparkSession, data_dir: str, rules=trips.TripRules()) -> DataFrame:
    return trips.extract_trips(staged(spark, data_dir), rules)


def ping_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered ping's epoch seconds as a zone-less UTC timestamp and as text."""
    p = tables.read_delivered_pings(spark, data_dir).select("sign", "time")
    return trips.with_time_parsed(p).select("sign", "time", "time_parsed", "time_text")


def ping_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and day, each staged ping's change since the previous ping."""
    d = trips.with_deltas(staged(spark, data_dir))
    return d.select(
        "sign", "dd", "time", "energyLevel", "lat", "lng",
        "time_diff", "energyLevel_diff", "lat_diff", "lng_diff",
    )


def gap_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged ping with the class of the gap before it ('_' for none)."""
    c = trips.classify_gaps(staged(spark, data_dir))
    return c.select("sign", "dd", "time", "energyLevel", "lat", "lng", "type")


def trip_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """All classified trips of every day, as rows of the trips table."""
    return all_trips(spark, data_dir)


def trips_cross_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip extraction with each vehicle's days linked into one series."""
    return trips.extract_trips(staged(spark, data_dir), per_day=False)


def energy_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery levels rescaled to 0-100 against the day's fleet-wide maximum."""
    n = trips.with_energy_normalised(staged(spark, data_dir))
    return n.select("sign", "dd", "time", "energyLevel", "day_max", "energy_norm")


def trips_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip extraction on rescaled battery levels."""
    return trips.extract_trips_normalised(staged(spark, data_dir))


def trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with its same-day weather of its city (null when there is none)."""
    t = metrics.trips_with_weather(
        all_trips(spark, data_dir), tables.read_weather_days(spark, data_dir)
    )
    return t.select(
        "sign", "end_time", "dd", "city", "country", "type", "time_diff",
        "temperature_avg", "weather_type",
    )


def trips_aggregate_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trip metrics for every day, with weather."""
    enriched = metrics.trips_with_weather(
        trips.extract_trips(staged(spark, data_dir)).where(trips.trip_quarantine_reason().isNull()),
        tables.read_weather_days(spark, data_dir),
    )
    return metrics.aggregate_trips(enriched)


def base_aggregate_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fleet metrics for every day."""
    return metrics.aggregate_base(staged(spark, data_dir))


def trips_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rides, charges and maintenance stops each city had per day, and how long."""
    t = all_trips(spark, data_dir)
    return t.groupBy("city", "country", "dd", "type").agg(
        F.count("*").alias("trips"),
        F.avg("time_diff").alias("avg_duration_s"),
    )
