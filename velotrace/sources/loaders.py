"""All-or-nothing file loads into the staging tables.

A load first judges every line of the delivery (see :mod:`velotrace.sources.landing`) and
only when no line fails does it read the files with Spark's CSV reader under the explicit
schema and replace the staging table (one day for pings, the whole table for weather).  A
failed load leaves the table exactly as it was and returns the failing lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace import schemas
from velotrace.operators import staging
from velotrace.session import stored
from velotrace.sources import landing, paths, tables

PING_CSV = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "mode": "FAILFAST"}
WEATHER_CSV = {"header": "true", "sep": ";", "mode": "FAILFAST"}


def ping_day_folder(files_root: str, day: str) -> str:
    return os.path.join(files_root, "landing", "pings", day)


def load_ping_day(
    spark: SparkSession, lines: DataFrame, files_root: str, day: str, staging_path: str
) -> DataFrame:
    """Load delivery day ``day``: judge its lines, then replace staging day ``day``.

    ``lines`` are the delivered lines (file path, line number, text) of the files found under
    ``files_root``.  Returns the failing lines (file_path, line_no, reason), materialised in
    the shared checkpoint folder so the answer does not change if the files do.
    """
    tables.create_if_absent(spark, staging_path, schemas.PING_STAGING_SCHEMA, partitioned=True)
    folder = f"{landing.PING_FOLDER}{day}/"
    day_lines = lines.where(F.col("file_path").startswith(folder))
    failures = (
        landing.parse_ping_lines(day_lines, day=F.lit(day))
        .where(F.col("reason").isNotNull())
        .select("file_path", "line_no", "reason")
        .checkpoint()
    )
    if failures.limit(1).count() == 0:
        rows = (
            spark.read.schema(schemas.PING_STAGING_SCHEMA)
            .options(**PING_CSV)
            .csv(ping_day_folder(files_root, day))
        )
        tables.replace_days(
            spark, rows, staging_path, schemas.PING_STAGING_SCHEMA, [day]
        )
    return failures


def load_weather_file(
    spark: SparkSession, lines: DataFrame, file_path: str, staging_path: str
) -> DataFrame:
    """Full refresh of weather staging from one semicolon-separated file, all or nothing.

    ``lines`` are the delivered lines of that file.  Returns the failing lines.
    """
    failures = (
        landing.parse_weather_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file_path", "line_no", "reason")
        .checkpoint()
    )
    if failures.limit(1).count() == 0:
        rows = (
            spark.read.schema(schemas.WEATHER_STAGING_SCHEMA)
            .options(**WEATHER_CSV)
            .csv(file_path)
        )
        tables.full_refresh(spark, rows, staging_path, schemas.WEATHER_STAGING_SCHEMA)
    return failures


def load_dated_files(
    spark: SparkSession, root: str, days: list[str], template: str, staging_path: str, quarantine_path: str
) -> DataFrame:
    """Load the ping files of ``days``, found by a path template, and report what each day delivered.

    Rows that meet the staging rules go to staging under their own day, the others to quarantine
    with their reason.  Both tables also keep the delivery day apart, and a load replaces all rows of
    its delivery days, so loading a day again adds and loses nothing.  A day without a file is
    reported and leaves the tables as they are.
    """
    rows = paths.read_dated_pings(spark, root, days, template)
    report = spark.createDataFrame([(day,) for day in sorted(set(days))], "day string")
    if rows is None:
        none = F.lit(0).cast("bigint")
        return report.select(
            "day", F.lit(False).alias("file_found"),
            *[none.alias(c) for c in ("rows_read", "rows_loaded", "rows_rejected", "late_rows")],
        )
    judged = stored(spark, staging.with_reason(rows), "dated-files")
    found = [day for day in sorted(set(days)) if tables.exists(spark, os.path.join(root, paths.render(template, day)))]
    good = judged.where("reason is null").drop("reason").withColumnRenamed("day", "delivered_on")
    bad = judged.where("reason is not null").withColumnRenamed("day", "delivered_on")
    tables.replace_parts(spark, good, staging_path, ["delivered_on", "dd"], found)
    tables.replace_parts(spark, bad, quarantine_path, ["delivered_on"], found)
    passed = F.col("reason").isNull()
    counts = judged.groupBy("day").agg(
        F.count("*").alias("rows_read"),
        F.count_if(passed).alias("rows_loaded"),
        F.count_if(~passed).alias("rows_rejected"),
        F.count_if(passed & (F.col("dd") != F.col("day"))).alias("late_rows"),
    )
    report = report.withColumn("file_found", F.col("day").isin(found))
    return report.join(counts, "day", "left").fillna(0)


def ingest_ping_lines(
    spark: SparkSession, lines: DataFrame, staging_path: str, quarantine_path: str
) -> DataFrame:
    """Lenient load: good lines go to staging under their own day, bad lines to quarantine.

    Both tables are partitioned by day and delivered file, and each run overwrites exactly the
    (day, file) partitions it produces, so loading the same files again adds nothing.  Returns
    the judgement of every data line.
    """
    judged = landing.parse_ping_lines(lines).checkpoint()
    good = judged.where(F.col("reason").isNull()).withColumn("src_file", F.col("file_path"))
    bad = judged.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "reason", F.col("file_path").alias("src_file")
    )
    (
        good.select(*schemas.PING_COLUMNS, "line_no", "src_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dd", "src_file")
        .parquet(staging_path)
    )
    (
        bad.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("src_file")
        .parquet(quarantine_path)
    )
    return judged


def ingest_weather_lines(
    spark: SparkSession, lines: DataFrame, staging_path: str, quarantine_path: str
) -> DataFrame:
    """Lenient weather load: full refresh of staging with the good lines, bad ones quarantined."""
    judged = landing.parse_weather_lines(lines).checkpoint()
    good = judged.where(F.col("reason").isNull())
    tables.full_refresh(spark, good, staging_path, schemas.WEATHER_STAGING_SCHEMA)
    judged.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return judged
