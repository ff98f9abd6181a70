"""Day jobs on days without trips, damaged tables, checkpoint folders and fallback spreads."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from velotrace.operators.models import FEATURES, vehicle_anomaly_scores
from velotrace.operators.series import with_last_marker
from velotrace.plans import refresh
from velotrace.session import fresh_dir
from velotrace.sources import tables


@pytest.fixture(scope="module")
def still_day(spark, sf001):
    """A copy of the tables in which every vehicle has a single ping."""
    root = fresh_dir(spark, "still-day")
    pings = spark.read.parquet(f"{sf001}/scooter_pings.parquet").where("dd = '2024-05-08' and length(sign) <= 10")
    pings.dropDuplicates(["sign"]).write.parquet(f"{root}/scooter_pings.parquet")
    spark.read.parquet(f"{sf001}/weather_days.parquet").write.parquet(f"{root}/weather_days.parquet")
    return root


def test_normalised_backfill_stays_normalised(spark, sf001):
    delivered, weather = tables.read_delivered_pings(spark, sf001), tables.read_weather_days(spark, sf001)
    days = ["2024-05-08", "2024-05-09"]
    one, two = fresh_dir(spark, "daily"), fresh_dir(spark, "range")
    for day in days:
        refresh.refresh_days(spark, delivered, weather, one, [day], normalize_energy=True)
    refresh.backfill(spark, delivered, weather, two, *days, normalize_energy=True)
    a, b = (refresh.Warehouse(spark, r).read("trips_table") for r in (one, two))
    assert a.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_rows_of_other_days_fail_the_write(spark):
    from velotrace import schemas

    df = spark.createDataFrame([("2024-05-09",)], "dd string")
    df = df.select(*[(F.col("dd") if f.name == "dd" else F.lit(None).cast(f.dataType).alias(f.name)) for f in schemas.TRIPS_SCHEMA])
    with pytest.raises(ValueError, match="not requested"):
        tables.replace_days(spark, df, f"{fresh_dir(spark, 'days')}/t", schemas.TRIPS_SCHEMA, ["2024-05-08"])


def test_repeated_rows_share_the_last_marker(spark):
    rows = [("a", 10, 1), ("a", 10, 0), ("a", 20, 0)]
    for given in (rows, rows[::-1]):
        df = spark.createDataFrame(given, "k string, time int, mark int")
        got = with_last_marker(df, ["k"], ["time"], F.col("mark") == 1, F.col("time"), "last")
        assert [r["last"] for r in got.collect()] == [10, 10, 10]


def test_impossible_moves_alone_score_high(spark, sf001, monkeypatch):
    from velotrace.operators import models

    rows = [(f"v{i}", 1.0, 120.0, 0.9 if i == 0 else 0.0, 10.0, 10, 1) for i in range(50)]
    features = spark.createDataFrame(rows, f"sign string, {', '.join(f'{c} double' for c in FEATURES)}, gaps int, days int")
    monkeypatch.setattr(models, "vehicle_features", lambda staged: features)
    top = vehicle_anomaly_scores(None).orderBy(F.desc("score")).first()
    assert top["sign"] == "v0" and top["score"] > 3 and top["top_feature"] == "fast_moves_share"
