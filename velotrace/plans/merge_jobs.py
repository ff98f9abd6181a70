"""Runnable merges: delivered pings are merged one delivery day at a time into persistent
tables, as a daily job would, and the final table is returned."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.operators import staging, upsert
from velotrace.plans.refresh import file_day_of
from velotrace.session import fresh_dir
from velotrace.sources import tables


def _file_days(staged: DataFrame) -> list[str]:
    """The delivery days present (one value per delivery day)."""
    return sorted(r[0] for r in staged.select(file_day_of().alias("f")).distinct().collect())


def vehicle_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state per vehicle after merging every delivery day's staged pings."""
    path = os.path.join(fresh_dir(spark, "vehicle-state"), "vehicle_state")
    staged = staging.staged_pings(tables.read_delivered_pings(spark, data_dir)).withColumn(
        "_fday", file_day_of()
    ).checkpoint()
    for day in _file_days(staged):
        upsert.merge_vehicle_state(spark, path, staged.where(F.col("_fday") == day))
    return upsert.read_vehicle_state(spark, path)


def staging_ping_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging keyed by (sign, time) after merging every delivery day's staged pings."""
    path = os.path.join(fresh_dir(spark, "staging-upsert"), "ping_staging")
    staged = staging.staged_pings(tables.read_delivered_pings(spark, data_dir)).withColumn(
        "_fday", file_day_of()
    ).checkpoint()
    for day in _file_days(staged):
        upsert.merge_staging(spark, path, staged.where(F.col("_fday") == day).drop("_fday"))
    return upsert.read_staging(spark, path)
