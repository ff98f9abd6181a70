"""Runnable loads over a data folder holding ``landing_lines`` (delivered text files)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from velotrace.session import fresh_dir
from velotrace.sources import landing, loaders, tables


def parse_landing_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient load of the delivered ping files: every data line with its reason (null when
    good); good lines go to staging under their day, bad lines to quarantine."""
    root = fresh_dir(spark, "landing-pings")
    judged = loaders.ingest_ping_lines(
        spark,
        tables.read_landing_lines(spark, data_dir),
        os.path.join(root, "ping_staging"),
        os.path.join(root, "ping_quarantine"),
    )
    return judged.select("file_path", "line_no", "sign", "dd", "time", "energyLevel", "reason")


def parse_landing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient load of the delivered weather file: every data line with its reason."""
    root = fresh_dir(spark, "landing-weather")
    judged = loaders.ingest_weather_lines(
        spark,
        tables.read_landing_lines(spark, data_dir),
        os.path.join(root, "weather_staging"),
        os.path.join(root, "weather_quarantine"),
    )
    return judged.select(
        "file_path", "line_no", "date", "city", "temperature_min", "temperature_max", "rain",
        "reason",
    )


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: line counts, failures, encoding quirks and days of good rows."""
    return landing.file_inventory(tables.read_landing_lines(spark, data_dir))
