"""Streams over delivery files equal their batch definitions, also with late rows and a stop
and restart part way (all rows made up)."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from velotrace import schemas
from velotrace.operators import metrics, trips
from velotrace.plans.refresh import file_day_of
from velotrace.streaming import  windows

T0 = 1714953600  # 2024-05-06 00:00:00 UTC


def made_up_deliveries(spark, root):
    """Three delivery files; the third carries rows of the first day (late by two days)."""
    rnd = random.Random(11)
    files = {0: [], 1: [], 2: []}
    for sign in ["HOT", "A", "B", "C"]:
        t = T0 + rnd.randrange(600)
        e = 90
        while t < T0 + 3 * 86400:
            t += rnd.choice([120, 120, 120, 200, 900, 20000])
            e = max(0, min(100, e + rnd.choice([0, 0, -1, -5, 12])))
            day = (t - T0) // 86400
            if day > 2:
                break
            dd = f"2024-05-0{6 + day}"
            f = 2 if (day == 0 and rnd.random() < 0.1) else day
            files[f].append(("C", "DE", 48.0 + rnd.choice([0, 0.001, 0.01]), 9.0, "m", sign, "c",
                             e, "E", None, None, None, t, "2024", "2024-05", dd, "escooter",
                             f"landing/pings/2024-05-0{6 + f}/feed.csv", len(files[f]) + 2))
    all_rows = []
    for i, rows in files.items():
        out = os.path.join(root, f"delivery-{i}")
        spark.createDataFrame(rows, schemas.DELIVERED_PINGS_SCHEMA).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            os.utime(os.path.join(out, name), (1_000_000 + i, 1_000_000 + i))
        all_rows += rows
    return spark.createDataFrame(all_rows, schemas.DELIVERED_PINGS_SCHEMA)


class Stop(RuntimeError):
    pass


def run_with_restart(start):
    def stop_first(batch_id):
        if batch_id == 0:
            raise Stop()

    q = start(stop_first)
    with pytest.raises(Exception):
        q.awaitTermination()
    start(None).awaitTermination()


@pytest.fixture(scope="module")
def source(spark):
    root = tempfile.mkdtemp(prefix="stream-src-")
    return root, made_up_deliveries(spark, root)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_window_counts_equal_batch(spark, source):
    src, pings = source
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    run_with_restart(lambda hook: windows.start_fleet_windows(spark, src, out, ck, on_batch=hook))
    w = (F.floor(F.col("time") / 900) * 900).cast("bigint")
    want = pings.groupBy("city", "country", w.alias("s")).agg(
        F.count_distinct("sign").alias("vehicles"), F.count("*").alias("pings")
    )
    got = windows.fleet_windows(spark, out).select(
        "city", "country", F.unix_seconds(F.col("window_start").cast("timestamp")).alias("s"),
        "vehicles", "pings",
    )
    assert same(got, want)


def test_daily_fleet_equals_batch(spark, source):
    src, pings = source
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    run_with_restart(lambda hook: windows.start_daily_fleet(spark, src, out, ck, on_batch=hook))
    assert same(windows.daily_fleet(spark, out), metrics.aggregate_base(pings))


def test_pings_count_however_late_they_arrive(spark):
    """The third of four deliveries is 60 days older than the others; two files make a batch."""
    src, out, ck = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    for i, day in enumerate([0, 1, -60, 1]):
        t = T0 + day * 86400
        dd = "2024-03-07" if day == -60 else f"2024-05-0{6 + day}"
        rows = [("C", "DE", 48.0, 9.0, "m", sign, "c", 50 + i, "E", None, None, None, t + 60 * k, dd[:4], dd[:7], dd,
                 "escooter", f"landing/pings/{i}/feed.csv", k + 2) for k, sign in enumerate("AAB")]
        path = os.path.join(src, f"delivery-{i}")
        spark.createDataFrame(rows, schemas.DELIVERED_PINGS_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))
    pings = spark.read.schema(schemas.DELIVERED_PINGS_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    run_with_restart(lambda hook: windows.start_daily_fleet(spark, src, out, ck, on_batch=hook, files_per_batch=2))
    assert same(windows.daily_fleet(spark, out), metrics.aggregate_base(pings))
    run_with_restart(lambda hook: windows.start_fleet_windows(spark, src, out, ck + "-w", on_batch=hook))
    counts = windows.fleet_windows(spark, out).selectExpr("to_date(window_start) AS day", "vehicles", "pings").collect()
    assert sorted((str(r.day), r.vehicles, r.pings) for r in counts) == [
        ("2024-03-07", 2, 3), ("2024-05-06", 2, 3), ("2024-05-07", 2, 6)
    ]
