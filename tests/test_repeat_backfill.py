"""A repeated backfill: days are found by content, and the tables equal those of a full one."""

import tempfile

import pytest
from pyspark.sql import functions as F

from velotrace import schemas
from velotrace.plans import changes, refresh
from velotrace.sources import tables

PER_DAY = [*refresh.PER_DAY_ORDER, "ping_quarantine", "trips_quarantine"]


def contents(spark, root):
    wh = refresh.Warehouse(spark, root)
    names = [*schemas.TABLE_ORDER, "ping_quarantine", "trips_quarantine"]
    return {n: sorted(map(repr, wh.read(n).collect())) for n in names}


@pytest.fixture(scope="module")
def runs(spark, sf0001):
    pings, wx = tables.read_delivered_pings(spark, sf0001), tables.read_weather_days(spark, sf0001)
    root, full = tempfile.mkdtemp(prefix="repeat-"), tempfile.mkdtemp(prefix="full-")
    # Made-up earlier history: an afternoon is missing, a day is doubled, one day existed only then.
    afternoon = (F.col("dd") == "2024-05-09") & (F.col("time") % 86400 >= 43200)
    extra = pings.where("dd = '2024-05-10'").withColumn("dd", F.lit("2024-05-01"))
    earlier = pings.where(~afternoon).unionByName(pings.where("dd = '2024-05-11'")).unionByName(extra)
    old = wx.withColumn("temperature_max", F.col("temperature_max") + F.when(F.col("date") == "2024-05-13", 20).otherwise(0))
    first = changes.repeat_backfill(spark, earlier, old, root).collect()
    wh = refresh.Warehouse(spark, root)
    files = {(n, d): tables.day_files(spark, wh.path(n), d) for n in PER_DAY for d in ("2024-05-08", "2024-05-13")}
    second = changes.repeat_backfill(spark, pings.repartition(7, "time"), wx, root).collect()
    rewritten = {k for k, names in files.items() if names != tables.day_files(spark, wh.path(k[0]), k[1])}
    third = changes.repeat_backfill(spark, pings, wx, root).collect()
    days = sorted(r["dd"] for r in pings.select("dd").distinct().collect())
    refresh.backfill(spark, pings, wx, full, days[0], days[-1])
    return first, second, third, rewritten, contents(spark, root), contents(spark, full)


def test_only_changed_days_are_redone(runs):
    first, second, third, rewritten, *_ = runs
    assert all(r.pings_changed for r in first)
    assert {r.dd for r in second if r.pings_changed} == {"2024-05-09", "2024-05-11"}
    assert {r.dd for r in second if r.weather_changed} == {"2024-05-13"}
    assert all(r.staged > 0 if r.pings_changed else (r.staged, r.rejected, r.trips) == (0, 0, 0) for r in second)
    assert not any(r.pings_changed or r.weather_changed for r in third)
    assert rewritten == {("trips_aggregate", "2024-05-13")}


def test_tables_equal_a_full_backfill(runs):
    assert runs[4] == runs[5]


def test_digest_counts_copies_and_nulls_but_not_order(spark):
    def digest(rows):
        return [tuple(r) for r in changes.day_digests(spark.createDataFrame(rows, "dd string, a string, b string, src_line int")).collect()]

    assert digest([("d", "x", None, 1), ("d", "y", "z", 2)]) == digest([("d", "y", "z", 9), ("d", "x", None, 8)])
    assert digest([("d", "x", None, 1)]) != digest([("d", None, "x", 1)])
    assert digest([("d", "x", "y", 1)]) != digest([("d", "x", "y", 1)] * 2)
