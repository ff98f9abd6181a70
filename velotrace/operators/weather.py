"""The weather table: staged weather reports with a mean temperature and a label.

The mean is the integer midpoint of the daily low and high, truncated toward zero (3 and 12
give 7, -5 and 2 give -1).  The label depends only on that mean: above 7 is 'Very good', above
5 is 'Medium', otherwise 'Bad'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrace import schemas


def temperature_avg(exact: bool = False) -> Column:
    """Integer midpoint of low and high, truncated toward zero (``div`` truncates); with
    ``exact`` the midpoint keeps its half degree."""
    if exact:
        return (F.col("temperature_min") + F.col("temperature_max")) / 2.0
    return F.expr("(temperature_min + temperature_max) div 2")


def weather_type(avg: Column) -> Column:
    return F.when(avg > 7, "Very good").when(avg > 5, "Medium").otherwise("Bad")


def transform_weather(weather_staging: DataFrame, exact: bool = False) -> DataFrame:
    """One weather row per distinct staged row: ``date`` renamed ``dd``, mean and label added.

    Exact repeats collapse; rows that differ in any value are all kept (and reported by the
    duplicate-key check).
    """
    w = weather_staging.select(*schemas.WEATHER_STAGING_COLUMNS).distinct()
    avg = temperature_avg(exact)
    return w.select(
        F.col("date").alias("dd"),
        "city",
        "country",
        "temperature_min",
        "temperature_max",
        avg.cast("float").alias("temperature_avg"),
        "rain",
        "humidity",
        weather_type(avg).alias("weather_type"),
    )


def weather_labels(weather_staging: DataFrame) -> DataFrame:
    """Distinct (dd, city, country, temperature_avg, weather_type) used to enrich trips."""
    return (
        transform_weather(weather_staging)
        .select("dd", "city", "country", "temperature_avg", "weather_type")
        .distinct()
    )


def single_weather_days(weather_staging: DataFrame) -> DataFrame:
    """Days and cities with exactly one distinct weather row, with its values and label."""
    w = weather_staging.select(*schemas.WEATHER_STAGING_COLUMNS).distinct()
    one = w.groupBy("date", "city", "country").agg(
        F.count("*").alias("_n"),
        F.first("temperature_min").alias("temperature_min"),
        F.first("temperature_max").alias("temperature_max"),
        F.first("rain").alias("rain"),
        F.first("humidity").alias("humidity"),
    )
    one = one.where(F.col("_n") == 1).drop("_n")
    avg = temperature_avg()
    return one.select(
        F.col("date").alias("dd"),
        "city",
        "country",
        avg.alias("temperature_avg"),
        "rain",
        "humidity",
        weather_type(avg).alias("weather_type"),
    )
