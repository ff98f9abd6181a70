"""Keyed merges into persistent tables.

Both tables are merged one delivery at a time.  A merge unions the stored rows with the new
rows and keeps, per key, the row that wins under a total order; since "largest under a total
order" is associative, commutative and idempotent, the table does not depend on the order of
the merges or on repeats.  The winner is chosen with an aggregation (``max`` of a struct led by
the order), which Spark combines per task before shuffling on the key.

A merge writes its result as a new version beside the stored one and readers switch to it when it
is complete, so a crash loses nothing.  Staging is split by the UTC day of ``time``, and a merge
writes only the days of its new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace import schemas
from velotrace.operators.trips import ORDER
from velotrace.sources import tables

STATE_COLUMNS = ["city", "country", "dd"]


def vehicle_state(pings: DataFrame) -> DataFrame:
    """One row per sign: its last ping under (time, level, lat, lng) and that ping's city,
    country and day."""
    key = F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in STATE_COLUMNS])
    g = pings.groupBy("sign").agg(F.max(key).alias("_s"))
    return g.select(
        "sign",
        F.col("_s.city").alias("city"),
        F.col("_s.country").alias("country"),
        F.col("_s.time").alias("last_time"),
        F.col("_s.energyLevel").alias("energyLevel"),
        F.col("_s.lat").alias("lat"),
        F.col("_s.lng").alias("lng"),
        F.col("_s.dd").alias("last_dd"),
    )


STATE_SCHEMA = (
    "sign string, city string, country string, last_time int, energyLevel int, lat float, "
    "lng float, last_dd string"
)


def read_vehicle_state(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_newest(spark, list(tables.newest(spark, path).values()), STATE_SCHEMA)


def merge_vehicle_state(spark: SparkSession, path: str, pings: DataFrame) -> None:
    """Upsert by sign: the stored state and the new pings compete, the later ping wins."""
    old = read_vehicle_state(spark, path).withColumnsRenamed({"last_time": "time", "last_dd": "dd"})
    merged = vehicle_state(old.unionByName(pings.select(*old.columns)))
    tables.write_version(spark, merged, path)


def latest_readings(pings: DataFrame) -> DataFrame:
    """One row per (sign, time): the row of the latest delivery (largest file, then line).

    Few keys repeat, so rows are dealt by key first: sorting whole input splits would take much
    memory and leave no fewer rows to shuffle.
    """
    cols = schemas.DELIVERED_PING_COLUMNS
    rest = [c for c in cols if c not in ("src_file", "src_line")]
    key = F.struct("src_file", "src_line", *rest)
    g = pings.repartition("sign", "time").groupBy("sign", "time").agg(F.max(key).alias("_w"))
    return g.select(*[F.col(f"_w.{c}").alias(c) if c not in ("sign", "time") else F.col(c)
                      for c in cols])


DAY_OF_TIME = "utc_day"


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    where = tables.newest(spark, path, DAY_OF_TIME).values()
    return tables.read_newest(spark, list(where), schemas.DELIVERED_PINGS_SCHEMA)


def merge_staging(spark: SparkSession, path: str, pings: DataFrame) -> None:
    """Upsert by (sign, time): re-sent and corrected readings replace earlier deliveries."""
    day = F.floor(F.col("time") / 86400)
    new = pings.select(*schemas.DELIVERED_PING_COLUMNS)
    touched = {f"{DAY_OF_TIME}={r[0]}" for r in new.select(day).distinct().collect()}  # calendar days
    stored = tables.newest(spark, path, DAY_OF_TIME)
    old = tables.read_newest(
        spark, [where for name, where in stored.items() if name in touched], schemas.DELIVERED_PINGS_SCHEMA
    )
    merged = latest_readings(old.unionByName(new)).withColumn(DAY_OF_TIME, day)
    tables.write_version(spark, merged, path, DAY_OF_TIME)
