"""Event-time aggregates kept current from delivery files, however late their pings are.

Fleet counts per 15-minute window and the daily fleet metrics are both built from per-vehicle
partials: each micro-batch reduces its own pings to one row per (group, sign) with the ping count
and the sums, minima and maxima of the group's values.  Partials of different batches merge, so a
batch only adds its rows, under its day and batch id, and never reads or rewrites earlier ones.
No watermark is needed and no late ping is dropped: a ping that arrives weeks later still counts
in its own window and day.  Distinct vehicles are exact, since partials keep the sign.

A batch replayed after a failure replaces its own partials, which leaves the result unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrace import schemas
from velotrace.functions import epoch_to_ntz
from velotrace.operators import staging
from velotrace.sources import tables

WINDOW_KEYS = ["city", "country", "window_start_s", "sign"]
DAY_KEYS = ["city", "country", "dd", "mm", "yyyy", "sign"]

WINDOW_SINK = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("window_start_s", T.LongType()),
        T.StructField("window_end_s", T.LongType()),
        T.StructField("sign", T.StringType()),
        T.StructField("pings", T.LongType()),
        T.StructField("dd", T.StringType()),
    ]
)
DAY_SINK = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("mm", T.StringType()),
        T.StructField("yyyy", T.StringType()),
        T.StructField("sign", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("sum_lat", T.DoubleType()),
        T.StructField("sum_lng", T.DoubleType()),
        T.StructField("sum_energy", T.LongType()),
        T.StructField("min_energy", T.IntegerType()),
        T.StructField("max_energy", T.IntegerType()),
        T.StructField("dd", T.StringType()),
    ]
)


def window_partials(pings: DataFrame, minutes: int = 15) -> DataFrame:
    """Per (city, country, aligned UTC window, sign): the number of staged pings."""
    w = F.window(F.timestamp_seconds("time"), f"{minutes} minutes")
    g = staging.staged_pings(pings).groupBy("city", "country", w.alias("w"), "sign").agg(
        F.count("*").alias("pings")
    )
    start = F.unix_seconds(F.col("w.start"))
    return g.select(
        "city",
        "country",
        start.alias("window_start_s"),
        F.unix_seconds(F.col("w.end")).alias("window_end_s"),
        "sign",
        "pings",
        F.date_format(epoch_to_ntz(start), "yyyy-MM-dd").alias("dd"),
    )


def day_partials(pings: DataFrame) -> DataFrame:
    """Per (city, country, day, sign): count, coordinate sums and battery sum, min and max."""
    return staging.staged_pings(pings).groupBy(*DAY_KEYS).agg(
        F.count("*").alias("n"),
        F.sum(F.col("lat").cast("double")).alias("sum_lat"),
        F.sum(F.col("lng").cast("double")).alias("sum_lng"),
        F.sum(F.col("energyLevel").cast("bigint")).alias("sum_energy"),
        F.min("energyLevel").alias("min_energy"),
        F.max("energyLevel").alias("max_energy"),
    )


def store_partials(partials: DataFrame, path: str, schema: T.StructType, batch_id: int) -> None:
    """Add one batch's partials, or put them in place of those an interrupted try has left."""
    (
        tables.conform(partials, schema)
        .withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dd", "batch")
        .parquet(path)
    )


def read_partials(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The partials of all batches; a group can have one row of each batch that touched it."""
    if not tables.exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(stored).parquet(path).drop("batch")


def _start(spark, source_dir, partials, path, schema, checkpoint_dir, on_batch, files_per_batch):
    src = (
        spark.readStream.schema(schemas.DELIVERED_PINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_partials(partials(batch), path, schema, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    return (
        src.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def start_fleet_windows(
    spark, source_dir, root, checkpoint_dir, on_batch=None, minutes=15, files_per_batch=1
):
    """Stream fleet counts per window of ``minutes`` from delivery files into ``root``."""
    return _start(
        spark, source_dir, lambda pings: window_partials(pings, minutes),
        os.path.join(root, "window_partials"), WINDOW_SINK, checkpoint_dir, on_batch, files_per_batch,
    )


def start_daily_fleet(spark, source_dir, root, checkpoint_dir, on_batch=None, files_per_batch=1):
    """Stream the daily fleet metrics from delivery files into ``root``."""
    return _start(
        spark, source_dir, day_partials, os.path.join(root, "day_partials"), DAY_SINK,
        checkpoint_dir, on_batch, files_per_batch,
    )


def fleet_windows(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles and pings per city and window from the sink of :func:`start_fleet_windows`."""
    p = read_partials(spark, os.path.join(root, "window_partials"), WINDOW_SINK)
    merged = p.groupBy(*WINDOW_KEYS, "window_end_s").agg(F.sum("pings").alias("pings"))
    g = merged.groupBy("city", "country", "window_start_s", "window_end_s").agg(
        F.count("*").alias("vehicles"), F.sum("pings").alias("pings")
    )
    return g.select(
        "city",
        "country",
        epoch_to_ntz("window_start_s").alias("window_start"),
        epoch_to_ntz("window_end_s").alias("window_end"),
        "vehicles",
        "pings",
    )


def daily_fleet(spark: SparkSession, root: str) -> DataFrame:
    """The daily fleet metrics from the sink of :func:`start_daily_fleet`."""
    p = read_partials(spark, os.path.join(root, "day_partials"), DAY_SINK)
    merged = p.groupBy(*DAY_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("n", "sum_lat", "sum_lng", "sum_energy")],
        F.min("min_energy").alias("min_energy"),
        F.max("max_energy").alias("max_energy"),
    )
    g = merged.groupBy("city", "country", "dd", "mm", "yyyy").agg(
        F.count("*").cast("int").alias("vehicles_num"),
        F.sum("n").alias("_n"),
        F.sum("sum_lat").alias("_slat"),
        F.sum("sum_lng").alias("_slng"),
        F.sum("sum_energy").alias("_se"),
        F.min("min_energy").cast("float").alias("energy_level_min"),
        F.max("max_energy").cast("float").alias("energy_level_max"),
    )
    return g.select(
        "city",
        "country",
        "vehicles_num",
        (F.col("_slat") / F.col("_n")).cast("float").alias("lat"),
        (F.col("_slng") / F.col("_n")).cast("float").alias("lng"),
        F.expr("_se div _n").cast("float").alias("energy_level_avg"),
        "energy_level_min",
        "energy_level_max",
        "dd",
        "mm",
        "yyyy",
    )
