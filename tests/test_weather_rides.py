"""Ride durations per weather label checked against exact percentiles (sf0.1)."""

import os

import numpy as np

from velotrace.operators import reports
from velotrace.plans import trip_jobs
from velotrace.sources import tables


def test_durations_by_weather(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    staged = trip_jobs.staged(spark, d)
    trips = trip_jobs.trip_extraction(spark, d)
    wx = tables.read_weather_days(spark, d)
    got = reports.ride_duration_by_weather(staged, trips, wx).collect()
    assert got
    single = {(r["dd"], r["city"], r["country"]): r["weather_type"]
              for r in reports.single_weather_days(wx).collect()}
    groups = {}
    for r in trips.where("type = 'ride'").select("dd", "city", "country", "time_diff").collect():
        key = (r["dd"], r["city"], r["country"])
        if key in single:
            groups.setdefault((r["city"], r["country"], single[key]), []).append(r["time_diff"])
    assert {(r["city"], r["country"], r["weather_type"]) for r in got} == set(groups)
    for r in got:
        v = np.sort(np.array(groups[(r["city"], r["country"], r["weather_type"])]))
        n = len(v)
        assert r["rides"] == n and abs(r["avg_duration_s"] - v.mean()) < 1e-6 * max(1, v.mean())
        for col, q in (("p25_s", 0.25), ("p50_s", 0.5), ("p75_s", 0.75)):
            rank = np.searchsorted(v, r[col], side="right")
            assert r[col] in v and abs(rank - q * n) <= max(1, 0.01 * n) + 1
