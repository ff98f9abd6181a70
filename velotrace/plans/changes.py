"""Repeated backfills that redo only what a new delivery of the whole history really changed.

Every day's delivered pings have a digest that depends neither on the order of the rows nor on the
files they came in.  It is stored once the day is written.  A later backfill compares digests and rewrites
the days that differ; a day whose trips match other weather only gets new trip aggregates.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from velotrace import schemas
from velotrace.operators import metrics, staging, weather
from velotrace.plans.refresh import WHOLE_TABLES, Warehouse, refresh_days
from velotrace.session import stored
from velotrace.sources import tables

log = logging.getLogger(__name__)

DIGESTS = "_day_digests"
DIGEST_SCHEMA = "dd string, rows bigint, digest decimal(38,0), version int"


def day_digests(delivered: DataFrame) -> DataFrame:
    """(dd, rows, digest) per day: a sum of row hashes, so the order of rows doesn't count but their number does.

    Where a row was read from (``src_file``, ``src_line``) is left out.
    """
    values = [c for c in delivered.columns if c not in ("src_file", "src_line")]
    # Each hash marks nulls by place, which xxhash64 alone skips.
    missing = F.array(*[F.col(c).isNull() for c in values])
    one = F.xxhash64(*values, missing).cast("decimal(38,0)")
    return delivered.groupBy("dd").agg(F.count("*").alias("rows"), F.sum(one).alias("digest"))


def _known_digests(wh: Warehouse) -> DataFrame:
    path = wh.path(DIGESTS)
    if not tables.exists(wh.spark, path):
        return wh.spark.createDataFrame([], "dd string, rows bigint, digest decimal(38,0)")
    found = wh.spark.read.schema(DIGEST_SCHEMA).parquet(path).groupBy("dd")
    return found.agg(F.max_by(F.struct("rows", "digest"), "version").alias("last")).select("dd", "last.*")


def _remember(wh: Warehouse, digests: DataFrame) -> None:
    path, version = wh.path(DIGESTS), 0
    if tables.exists(wh.spark, path):
        version = (wh.spark.read.schema(DIGEST_SCHEMA).parquet(path).agg(F.max("version")).first()[0] or 0) + 1
    digests.select("dd", "rows", "digest", F.lit(version).alias("version")).write.mode("append").parquet(path)


def _days_with_other_weather(wh: Warehouse, weather_days: DataFrame) -> list[str]:
    """Days with a stored trip that matches other weather labels than those it was aggregated with."""
    old, new = (weather.weather_labels(w) for w in (wh.read("weather_staging"), weather_days))
    changed = old.exceptAll(new).unionByName(new.exceptAll(old)).select(*metrics.WEATHER_KEYS).distinct()
    affected = wh.read("trips_table").join(changed, metrics.WEATHER_KEYS, "left_semi").select("dd").distinct()
    return sorted(r["dd"] for r in affected.collect())


def repeat_backfill(spark: SparkSession, delivered: DataFrame, weather_days: DataFrame, root: str) -> DataFrame:
    """Bring all tables under ``root`` up to a new delivery of the whole history.

    Returns one row per delivered day: dd, pings_changed, weather_changed, and for a day with changed pings
    the rows staged and rejected and the trips written (0 for the others).  The first run changes every
    day.  Days that the delivery no longer holds are emptied, without a row in the result.  The counts of
    staged and rejected rows are observed while the day is written, not read again.  Digests are stored last,
    and weather tables after what depends on them: a run that stops finds the same days again.
    """
    wh = Warehouse(spark, root)
    wh.ensure()
    now = stored(spark, day_digests(delivered), "day-digests")
    known = _known_digests(wh).withColumnsRenamed({"rows": "old_rows", "digest": "old_digest"})
    same = F.col("rows").eqNullSafe(F.col("old_rows")) & F.col("digest").eqNullSafe(F.col("old_digest"))
    judged = now.where("dd is not null").join(known.where("old_rows > 0"), "dd", "full").select("dd", "rows", same.alias("same")).collect()
    changed = sorted(r["dd"] for r in judged if not r["same"])

    observed = Observation("staging")
    counts = {}
    if changed:
        state = staging.with_reason(delivered.where(F.col("dd").isin(changed)))
        sums = [
            F.count_if((F.col("dd") == day) & (F.col("reason").isNull() if name == "staged" else F.col("reason").isNotNull())).alias(f"{name} {day}")
            for day in changed for name in ("staged", "rejected")
        ]
        wh.mark_many([(t, d) for t in ("ping_staging", "trips_table", "trips_aggregate", "base_aggregate") for d in changed], "start")
        # The judged rows are written once; both tables are made from what was written.
        rows = stored(spark, state.observe(observed, *sums), "judged-pings")
        counts = observed.get
        rejected = rows.where("reason is not null").select(*schemas.PING_QUARANTINE_SCHEMA.names).dropDuplicates(["src_file", "src_line"])
        tables.replace_days(spark, rejected, wh.path("ping_quarantine"), schemas.PING_QUARANTINE_SCHEMA, changed)
        tables.replace_days(spark, rows.where("reason is null"), wh.path("ping_staging"), schemas.PING_STAGING_SCHEMA, changed)
        wh.mark("ping_staging", changed, "done")
        refresh_days(spark, None, None, root, changed, run_gate=False, only=("trips_table", "base_aggregate"))
    reweathered = _days_with_other_weather(wh, weather_days)
    stale = sorted({*changed, *reweathered})
    if stale:
        wh.mark("trips_aggregate", stale, "start")
        enriched = metrics.trips_with_weather(wh.read("trips_table", stale), weather_days)
        tables.replace_days(spark, metrics.aggregate_trips(enriched), wh.path("trips_aggregate"), schemas.TRIPS_AGGREGATE_SCHEMA, stale)
        wh.mark("trips_aggregate", stale, "done")
    refresh_days(spark, None, weather_days, root, [], run_gate=False, only=WHOLE_TABLES)
    trips = {r["dd"]: r["count"] for r in wh.read("trips_table", changed).groupBy("dd").count().collect()} if changed else {}
    if changed:
        gone = [r["dd"] for r in judged if r["rows"] is None]
        emptied = spark.createDataFrame([(d, 0, None) for d in gone], "dd string, rows bigint, digest decimal(38,0)")
        _remember(wh, now.where(F.col("dd").isin(changed)).unionByName(emptied))

    report = []
    for day in sorted(r["dd"] for r in judged if r["rows"] is not None):
        staged, refused = (counts.get(f"{name} {day}", 0) for name in ("staged", "rejected"))
        report.append((day, day in changed, day in reweathered, staged, refused, trips.get(day, 0)))
        if day in changed:
            log.info("%s: %d pings staged, %d rejected, %d trips", day, staged, refused, trips.get(day, 0))
    return spark.createDataFrame(
        report, "dd string, pings_changed boolean, weather_changed boolean, staged bigint, rejected bigint, trips bigint"
    )
