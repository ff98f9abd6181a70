"""Approximate aggregates stay within their stated error against exact answers (sf0.1)."""

import os

import pytest
from pyspark.sql import functions as F

from velotrace.operators import approx, spatial
from velotrace.plans import trip_jobs


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_distinct_vehicles_error(spark, sf01):
    staged = trip_jobs.staged(spark, sf01)
    est = approx.approx_distinct_vehicles(staged)
    exact = staged.groupBy("city", "country", "dd").agg(F.count_distinct("sign").alias("e"))
    rows = est.join(exact, ["city", "country", "dd"]).collect()
    assert len(rows) == exact.count()
    errs = [abs(r["vehicles_approx"] - r["e"]) / r["e"] for r in rows]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_duration_quantile_ranks(spark, sf01):
    trips = trip_jobs.trip_extraction(spark, sf01)
    q = {(r["city"], r["country"], r["dd"]): r for r in approx.approx_ride_duration_quantiles(trips).collect()}
    rides = trips.where("type = 'ride'").groupBy("city", "country", "dd").agg(
        F.sort_array(F.collect_list(F.col("time_diff").cast("double"))).alias("d")
    )
    for r in rides.collect():
        got = q[(r["city"], r["country"], r["dd"])]
        d, n = r["d"], len(r["d"])
        assert got["rides"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[col]
            lo = sum(x < v for x in d) + 1
            hi = sum(x <= v for x in d)
            tol = max(1, 0.01 * n)
            assert v in d and (lo - tol <= p * n <= hi + tol), (col, v, lo, hi, p * n)


def test_heavy_cells_bounds(spark, sf01):
    trips = trip_jobs.trip_extraction(spark, sf01)
    counts = spatial.cell_counts(trips)
    totals = counts.groupBy("city", "country", "kind").agg(F.sum("rides").alias("n"))
    exact = counts.join(totals, ["city", "country", "kind"]).collect()
    got = {
        (r["city"], r["country"], r["kind"], r["cell_lat"], r["cell_lng"]): r["rides_approx"]
        for r in spatial.heavy_endpoint_cells(trips).collect()
    }
    for r in exact:
        key = (r["city"], r["country"], r["kind"], r["cell_lat"], r["cell_lng"])
        if r["rides"] >= 0.01 * r["n"]:
            assert key in got and abs(got[key] - r["rides"]) <= 0.001 * r["n"]
        if r["rides"] < 0.009 * r["n"]:
            assert key not in got
