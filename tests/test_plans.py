"""Physical plans: the shapes that keep the jobs cheap at scale."""

import os
import tempfile

from velotrace import schemas
from velotrace.operators import reports, upsert
from velotrace.plans import refresh, trip_jobs
from velotrace.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return plan_text(df)


def test_trip_extraction_shuffles_rows_once_and_spreads_hot_vehicles(spark, sf0001):
    df = trip_jobs.trip_extraction(spark, sf0001)
    df.explain("formatted")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    # One exchange of the ping rows (keyed by day, vehicle and time slice) and two of slice tails.
    assert len(exchanges) == 3
    assert sum("_slice" in e for e in exchanges) == 2


def test_day_reads_are_partition_pruned(spark, sf0001):
    root = tempfile.mkdtemp(prefix="plan-")
    pings = tables.read_delivered_pings(spark, sf0001)
    wx = tables.read_weather_days(spark, sf0001)
    refresh.refresh_days(spark, pings, wx, root, ["2024-05-07"])
    day = tables.read_table(spark, os.path.join(root, "trips_table"), schemas.TRIPS_SCHEMA, ["2024-05-07"])
    text = plan_text(day)
    assert "PartitionFilters: [isnotnull(dd" in text and "2024-05-07" in text


def test_weather_join_is_broadcast(spark, sf0001):
    text = final_plan(trip_jobs.trips_with_weather(spark, sf0001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_rows_are_dealt_before_copies_are_compared(spark, sf001):
    """No aggregation runs over whole input splits, whose rows it would hold in memory."""
    pings = tables.read_delivered_pings(spark, sf001)
    for df in (reports.dedup_pings(pings), upsert.latest_readings(pings)):
        plan = plan_text(df)
        assert "Aggregate" not in plan[plan.index("Exchange"):] and plan.count("Exchange") == 1


def test_days_are_written_without_sorting_all_rows(spark):
    """Rows of three days in one split: each goes to its day's file as it comes."""
    path = tempfile.mkdtemp(prefix="days-")
    rows = spark.range(30).selectExpr("id", "concat('2024-05-0', 1 + id % 3) AS dd").coalesce(1)
    days = ["2024-05-01", "2024-05-02", "2024-05-03"]
    tables.replace_days(spark, rows, path, rows.schema, days)
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    written = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p and path in p and "Range" in p]
    assert len(written) == 1 and "Sort" not in written[0]
    assert {r.id: r.dd for r in tables.read_table(spark, path, rows.schema).collect()} == {i: days[i % 3] for i in range(30)}
