"""Taking one vehicle out of the written tables without rebuilding their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace import schemas
from velotrace.operators import metrics, trips
from velotrace.operators.city_models import FACTORY_SIGN
from velotrace.plans.refresh import PER_DAY_ORDER, Warehouse
from velotrace.session import stored
from velotrace.sources import tables


def erase_vehicle(
    spark: SparkSession,
    root: str,
    sign: str = FACTORY_SIGN,
    rules: trips.TripRules = trips.TripRules(),
    normalize_energy: bool = False,
) -> DataFrame:
    """Remove the vehicle ``sign`` from all tables under ``root`` and bring the aggregates of its days up to date.

    Ids are compared exactly, and days without the vehicle keep their files.  Returns the fleet metrics of
    the days on which it had staged pings; none for an id that doesn't occur.  Its staged pings go last:
    after a stopped run, another one finds the same days.  ``rules`` and ``normalize_energy`` must be those
    that the tables were written with; on rescaled battery levels the day's maximum may have been this
    vehicle's, so all trips of its days are derived again.  Deliveries are not touched.
    """
    wh = Warehouse(spark, root)
    others = ~F.col("sign").eqNullSafe(F.lit(sign))

    def days_in(name: str) -> list[str]:
        return sorted(r["dd"] for r in wh.read(name).where(~others).select("dd").distinct().collect())

    def replace(name: str, rows: DataFrame, schema, days: list[str]) -> None:
        tables.replace_days(spark, rows, wh.path(name), schema, days)
        if name in PER_DAY_ORDER:
            wh.mark(name, days, "done")

    rejected_days, days = days_in("ping_quarantine"), days_in("ping_staging")
    if rejected_days:
        kept = stored(spark, wh.read("ping_quarantine", rejected_days).where(others), "kept-rejected")
        replace("ping_quarantine", kept, schemas.PING_QUARANTINE_SCHEMA, rejected_days)
    if days:
        wh.mark(PER_DAY_ORDER, days, "start")
        # Not stored apart: a day's old files stay until its new ones are complete.
        pings = wh.read("ping_staging", days).where(others)
        if normalize_energy:
            derived = trips.extract_trips_normalised(pings, rules).withColumn("reason", trips.trip_quarantine_reason())
        else:
            good = wh.read("trips_table", days).withColumn("reason", F.lit(None).cast("string"))
            derived = good.unionByName(wh.read("trips_quarantine", days)).where(others)
        derived = stored(spark, derived, "kept-trips")
        replace("trips_quarantine", derived.where("reason is not null"), schemas.TRIP_QUARANTINE_SCHEMA, days)
        replace("trips_table", derived.where("reason is null"), schemas.TRIPS_SCHEMA, days)
        enriched = metrics.trips_with_weather(wh.read("trips_table", days), wh.read("weather_staging"))
        replace("trips_aggregate", metrics.aggregate_trips(enriched), schemas.TRIPS_AGGREGATE_SCHEMA, days)
        replace("base_aggregate", metrics.aggregate_base(pings), schemas.BASE_AGGREGATE_SCHEMA, days)
        replace("ping_staging", pings, schemas.PING_STAGING_SCHEMA, days)
    return wh.read("base_aggregate", days)
