"""The daily job, date-range backfills, restarts and late-day recomputation.

The job keeps six tables under one root folder (plus two quarantine tables and a completion
log):

* ``ping_staging`` and ``weather_staging``: the delivered rows that meet the staging rules;
* ``trips_table`` and ``weather``: derived trips and the labelled weather;
* ``trips_aggregate`` and ``base_aggregate``: the two daily metric tables.

Per-day tables are partitioned by ``dd`` and replaced one day at a time, so a re-run of a day
is idempotent and other days are untouched.  Because ``dd`` is part of every series key and
every grouping key, a backfill of many days is one pass over the range and equals running the
daily job for each day in turn.

Before a run rewrites its days, it appends a 'start' event per table and day to a completion
log, and a 'done' event after each table's days are written.  A day counts as complete only
when the latest event of every table for it is 'done'; a restart finishes every other day, so a
stopped run never leaves a half-written day behind that readers would take as complete.  Of such a
day it redoes the tables that aren't done and those made from them.
:meth:`Warehouse.read_complete` leaves such days out.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
import time
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrace import schemas
from velotrace.operators import metrics, staging, trips, weather
from velotrace.operators.quality import row_counts, require_non_empty
from velotrace.operators.reports import weather_duplicate_keys
from velotrace.operators.series import busy_slices
from velotrace.session import stored
from velotrace.sources import tables

log = logging.getLogger(__name__)

LOG = "_completed"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("dd", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("at_ns", T.LongType()),
    ]
)
PER_DAY_ORDER = ["ping_staging", "trips_table", "trips_aggregate", "base_aggregate"]
WHOLE_TABLES = ["weather_staging", "weather"]

StepHook = Callable[[str, list[str]], None]


class Warehouse:
    """Paths of the job's tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def read(self, name: str, days: list[str] | None = None) -> DataFrame:
        schema = {
            **schemas.TABLE_SCHEMAS,
            "ping_quarantine": schemas.PING_QUARANTINE_SCHEMA,
            "trips_quarantine": schemas.TRIP_QUARANTINE_SCHEMA,
        }[name]
        return tables.read_table(self.spark, self.path(name), schema, days)

    def read_complete(self, name: str, days: list[str] | None = None) -> DataFrame:
        """A per-day table without the days that a run has begun to rewrite and not finished.

        This is what readers should use while a job may be running or was stopped: a day appears once all
        tables that the run writes for it are done.
        """
        unfinished = self._last_events().where("event = 'start' and dd is not null").select("dd").distinct()
        return self.read(name, days).join(unfinished, "dd", "left_anti").select(*self.read(name).columns)

    def ensure(self) -> None:
        for name, schema in schemas.TABLE_SCHEMAS.items():
            tables.create_if_absent(
                self.spark, self.path(name), schema, name in schemas.DAY_PARTITIONED
            )
        tables.create_if_absent(
            self.spark, self.path("ping_quarantine"), schemas.PING_QUARANTINE_SCHEMA, True
        )
        tables.create_if_absent(
            self.spark, self.path("trips_quarantine"), schemas.TRIP_QUARANTINE_SCHEMA, True
        )
        tables.create_if_absent(self.spark, self.path(LOG), LOG_SCHEMA, False)

    def mark(self, table: str | list[str], days: list[str | None], event: str) -> None:
        """Append 'start' before tables' days are rewritten and 'done' after (one small write)."""
        names = [table] if isinstance(table, str) else table
        self.mark_many([(t, d) for t in names for d in days], event)

    def mark_many(self, pairs: list[tuple[str, str | None]], event: str) -> None:
        at = time.time_ns()
        rows = [(t, d, event, at) for t, d in pairs]
        self.spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(self.path(LOG))

    def completed(self) -> list[tuple[str, str | None]]:
        """(table, day) pairs whose latest log event is 'done' (one row per table and day)."""
        return [(r["table_name"], r["dd"]) for r in self._last_events().where("event = 'done'").collect()]

    def _last_events(self) -> DataFrame:
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.path(LOG))
        return log.groupBy("table_name", "dd").agg(
            F.max_by("event", F.struct("at_ns", F.col("event") == "start")).alias("event")
        )


def day_range(first: str, last: str) -> list[str]:
    d0, d1 = _dt.date.fromisoformat(first), _dt.date.fromisoformat(last)
    return [(d0 + _dt.timedelta(days=i)).isoformat() for i in range((d1 - d0).days + 1)]


def _noop(table: str, days: list[str]) -> None:
    return None


def refresh_days(
    spark: SparkSession,
    delivered: DataFrame | None,
    weather_days: DataFrame | None,
    root: str,
    days: list[str],
    rules: trips.TripRules = trips.TripRules(),
    on_step: StepHook = _noop,
    run_gate: bool = True,
    normalize_energy: bool = False,
    only: Collection[str] = tuple(schemas.TABLE_ORDER),
) -> DataFrame:
    """Run the daily job for ``days`` in one pass; returns (table_name, rows_for_day).

    ``only`` names the tables to write, for a job that needs some of them; what they are made
    from must be among them or written before.  Deliveries that no named table needs may be None.

    ``rules`` are the trip thresholds; with ``normalize_energy`` battery levels are rescaled
    to 0-100 against each day's fleet maximum before trips are derived.

    Steps, in order: stage pings (rejected rows to quarantine), full refresh of weather
    staging, trips (trips breaking the trips table's rules to quarantine), weather, trip
    aggregate, base aggregate, and the non-empty gate last.  ``on_step`` is called after each
    table is written, with the table name and the days written.
    """
    wh = Warehouse(spark, root)
    wh.ensure()
    days = sorted(set(days))

    wh.mark_many(
        [(t, d) for t in PER_DAY_ORDER if t in only for d in days]
        + [(t, None) for t in WHOLE_TABLES if t in only],
        "start",
    )

    if "ping_staging" in only:
        day_rows = delivered.where(F.col("dd").isin(days))
        # Read twice (quarantine and staging); a narrow scan and filter is cheaper to repeat than to
        # materialise the whole day.
        judged = staging.with_reason(day_rows)
        tables.replace_days(
            spark,
            judged.where(F.col("reason").isNotNull())
            .select("src_file", "src_line", "sign", "dd", "reason")
            .dropDuplicates(["src_file", "src_line"]),
            wh.path("ping_quarantine"),
            schemas.PING_QUARANTINE_SCHEMA,
            days,
        )
        tables.replace_days(
            spark,
            judged.where(F.col("reason").isNull()),
            wh.path("ping_staging"),
            schemas.PING_STAGING_SCHEMA,
            days,
        )
        wh.mark("ping_staging", days, "done")
        on_step("ping_staging", days)

    if "weather_staging" in only:
        tables.full_refresh(spark, weather_days, wh.path("weather_staging"), schemas.WEATHER_STAGING_SCHEMA)
        wh.mark("weather_staging", [None], "done")
        on_step("weather_staging", [])

    if "trips_table" in only:
        staged = wh.read("ping_staging", days)
        derive = trips.extract_trips_normalised if normalize_energy else trips.extract_trips
        # One vehicle id may hold a large share of the pings: cut its series by load, not only by the clock.
        busy = stored(spark, busy_slices(staged, trips.series_keys()), "busy-slices")
        derived = derive(staged, rules, busy=busy).withColumn(
            "reason", trips.trip_quarantine_reason()
        ).checkpoint()
        tables.replace_days(
            spark,
            derived.where(F.col("reason").isNotNull()),
            wh.path("trips_quarantine"),
            schemas.TRIP_QUARANTINE_SCHEMA,
            days,
        )
        tables.replace_days(
            spark,
            derived.where(F.col("reason").isNull()),
            wh.path("trips_table"),
            schemas.TRIPS_SCHEMA,
            days,
        )
        wh.mark("trips_table", days, "done")
        on_step("trips_table", days)

    if "weather" in only:
        weather_staging = wh.read("weather_staging")
        conflicting = (
            weather_duplicate_keys(weather_staging).where(F.col("distinct_rows") > 1)
        )
        for r in conflicting.toLocalIterator():
            log.warning(
                "weather key %s %s %s has %d distinct rows", r["date"], r["city"], r["country"],
                r["distinct_rows"],
            )
        tables.full_refresh(
            spark,
            weather.transform_weather(weather_staging).checkpoint(),
            wh.path("weather"),
            schemas.WEATHER_SCHEMA,
        )
        wh.mark("weather", [None], "done")
        on_step("weather", [])

    if "trips_aggregate" in only:
        enriched = metrics.trips_with_weather(
            wh.read("trips_table", days), wh.read("weather_staging")
        )
        tables.replace_days(
            spark,
            metrics.aggregate_trips(enriched),
            wh.path("trips_aggregate"),
            schemas.TRIPS_AGGREGATE_SCHEMA,
            days,
        )
        wh.mark("trips_aggregate", days, "done")
        on_step("trips_aggregate", days)

    if "base_aggregate" in only:
        tables.replace_days(
            spark,
            metrics.aggregate_base(wh.read("ping_staging", days)),
            wh.path("base_aggregate"),
            schemas.BASE_AGGREGATE_SCHEMA,
            days,
        )
        wh.mark("base_aggregate", days, "done")
        on_step("base_aggregate", days)

    if run_gate:
        require_non_empty(row_counts(spark, wh))
    return rows_for_days(spark, wh, days)


def rows_for_days(spark: SparkSession, wh: Warehouse, days: list[str]) -> DataFrame:
    """Rows per table for ``days`` (whole-table tables report all their rows)."""
    parts = []
    for name in schemas.TABLE_ORDER:
        df = wh.read(name)
        if name in schemas.DAY_PARTITIONED:
            df = df.where(F.col("dd").isin(days))
        parts.append(df.agg(F.count("*").alias("rows_for_day")).select(
            F.lit(name).alias("table_name"), "rows_for_day"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incomplete_days(spark: SparkSession, root: str, days: list[str]) -> list[str]:
    """Days of the range that miss a completion row in any per-day table, or all days when a
    whole-table step is missing."""
    wh = Warehouse(spark, root)
    if not tables.exists(spark, wh.path(LOG)):
        return list(days)
    done = wh.completed()
    whole = {t for t, d in done if d is None}
    if any(t not in whole for t in WHOLE_TABLES):
        return list(days)
    per = {(t, d) for t, d in done if d is not None}
    return [d for d in days if any((t, d) not in per for t in PER_DAY_ORDER)]


def unfinished_tables(spark: SparkSession, root: str, days: list[str]) -> dict[tuple[str, ...], list[str]]:
    """What a stopped run has left to do: the per-day tables to write, with the days that need just these.

    A table made from an unfinished one is written again as well.
    """
    wh = Warehouse(spark, root)
    done = set(wh.completed()) if tables.exists(spark, wh.path(LOG)) else set()
    no_weather = any((t, None) not in done for t in WHOLE_TABLES)
    found = {}
    for day in days:
        todo = {t for t in PER_DAY_ORDER if (t, day) not in done}
        if "ping_staging" in todo:
            todo.update(PER_DAY_ORDER)
        if "trips_table" in todo or no_weather:
            todo.add("trips_aggregate")
        if todo:
            found.setdefault(tuple(t for t in PER_DAY_ORDER if t in todo), []).append(day)
    return found


def backfill(
    spark: SparkSession,
    delivered: DataFrame,
    weather_days: DataFrame,
    root: str,
    first: str,
    last: str,
    rules: trips.TripRules = trips.TripRules(),
    on_step: StepHook = _noop,
    resume: bool = False,
    normalize_energy: bool = False,
) -> DataFrame:
    """The daily job for every day from ``first`` to ``last`` in one run.

    With ``resume`` the run first reads the completion log and writes only what a stopped run
    over the same deliveries and with the same settings left undone, see :func:`unfinished_tables`.
    Returns the trip aggregate rows of the range.
    """
    days = day_range(first, last)
    todo = unfinished_tables(spark, root, days) if resume else {tuple(PER_DAY_ORDER): days}
    for names, part in todo.items():
        refresh_days(
            spark, delivered, weather_days, root, part, rules, on_step,
            run_gate=False, normalize_energy=normalize_energy, only=(*names, *WHOLE_TABLES),
        )
    wh = Warehouse(spark, root)
    require_non_empty(row_counts(spark, wh))
    return wh.read_complete("trips_aggregate", days)


def correct_weather(spark: SparkSession, weather_days: DataFrame, root: str) -> DataFrame:
    """Take a new weather file into tables written with an older one.

    Rewrites the trip aggregates of the days on which a trip's weather label changed, then both
    weather tables, and returns the rewritten aggregate rows.  The weather tables come last: a run
    that stops before them finds the same days again.
    """
    wh = Warehouse(spark, root)
    keys = metrics.WEATHER_KEYS
    old, new = (weather.weather_labels(w) for w in (wh.read("weather_staging"), weather_days))
    changed = old.exceptAll(new).unionByName(new.exceptAll(old)).select(*keys).distinct()
    affected = wh.read("trips_table").join(changed, keys, "left_semi").select("dd").distinct()
    days = sorted(r["dd"] for r in affected.collect())
    if days:
        wh.mark("trips_aggregate", days, "start")
        enriched = metrics.trips_with_weather(wh.read("trips_table", days), weather_days)
        tables.replace_days(
            spark, metrics.aggregate_trips(enriched), wh.path("trips_aggregate"), schemas.TRIPS_AGGREGATE_SCHEMA, days
        )
        wh.mark("trips_aggregate", days, "done")
    refresh_days(spark, None, weather_days, root, [], run_gate=False, only=WHOLE_TABLES)
    return wh.read("trips_aggregate", days)


def reconcile(spark: SparkSession, delivered: DataFrame, root: str) -> DataFrame:
    """Account for every delivered ping and derived trip in the written tables, per day.

    A day is balanced when no row was lost or doubled on the way.  A trip whose day and city have
    weather reports with different means counts once for each in the aggregates, which shows here.
    """
    wh = Warehouse(spark, root)
    judged = staging.with_reason(delivered)
    one = F.lit(1)
    counted = {
        "delivered": (judged, one),
        "staged": (wh.read("ping_staging"), one),
        "rejected": (judged.where("reason is not null"), one),
        "trips_derived": (trips.extract_trips(staging.staged_pings(delivered)), one),
        "trips_stored": (wh.read("trips_table"), one),
        "trips_rejected": (wh.read("trips_quarantine"), one),
        "trips_aggregated": (wh.read("trips_aggregate"), F.col("trips_num")),
    }
    counts = None
    for name, (rows, weight) in counted.items():
        part = rows.groupBy("dd").agg(F.sum(weight).cast("bigint").alias("rows")).select("dd", F.lit(name).alias("name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    wide = counts.groupBy("dd").agg(
        *[F.coalesce(F.sum(F.when(F.col("name") == name, F.col("rows"))), F.lit(0)).alias(name) for name in counted]
    )
    return wide.withColumn(
        "balanced",
        F.expr(
            "delivered = staged + rejected and trips_derived = trips_stored + trips_rejected"
            " and trips_aggregated = trips_stored"
        ),
    )


def table_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table and day; whole-table tables report a null day and their total."""
    wh = Warehouse(spark, root)
    parts = []
    for name in schemas.TABLE_ORDER:
        df = wh.read(name)
        if name in schemas.DAY_PARTITIONED:
            g = df.groupBy("dd").agg(F.count("*").alias("row_count"))
        else:
            g = df.agg(F.count("*").alias("row_count")).select(
                F.lit(None).cast("string").alias("dd"), "row_count"
            )
        parts.append(g.select(F.lit(name).alias("table_name"), "dd", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_day_of(col: str = "src_file"):
    return F.regexp_extract(F.col(col), r"landing/pings/(\d{4}-\d{2}-\d{2})/", 1)


def recompute_late_days(
    spark: SparkSession,
    delivered: DataFrame,
    weather_days: DataFrame,
    root: str,
    file_day: str,
    rules: trips.TripRules = trips.TripRules(),
    normalize_energy: bool = False,
) -> DataFrame:
    """After the files of delivery day ``file_day`` arrive, rewrite only the days they touch.

    ``delivered`` holds every delivered row so far (files up to and including ``file_day``).
    Affected days are the distinct ``dd`` of the new files' rows; each is rebuilt from all rows
    delivered for it, which equals a full rebuild.  ``normalize_energy`` must be the setting that the
    tables were written with.  Returns (dd, new_rows).
    """
    upto = delivered.where(file_day_of() <= file_day)
    new = upto.where(file_day_of() == file_day)
    affected = new.groupBy("dd").agg(F.count("*").alias("new_rows")).checkpoint()
    days = sorted(r["dd"] for r in affected.select("dd").collect())
    if days:
        refresh_days(
            spark, upto, weather_days, root, days, rules, normalize_energy=normalize_energy
        )
    return affected
