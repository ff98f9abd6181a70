"""Published rides and maintenance-free runs on small made-up trips."""

import math

from velotrace.operators import publishing, workshop

RIDE = "type string, country string, dd string, sign string, start_time int, time_diff float, start_lat float, start_lng float, end_lat float, end_lng float"


def ride(sign, hour=8, lat=50.05, dd="d1"):
    return ("ride", "PL", dd, sign, hour * 3600, 600.0, lat, 19.05, lat, 19.05)


def test_small_groups_are_coarsened_or_withheld(spark):
    rows = [ride(f"a{i}") for i in range(3)] * 2  # three vehicles at eight
    rows += [ride("b1", 9), ride("b2", 9)]  # only both hours together have five
    rows += [ride(f"c{i}", lat=51.05 + i) for i in range(3)]  # three places of one vehicle each
    rows += [ride("d", dd="d2")] * 9  # many rides, one vehicle
    rows += [ride(f"z{i}", lat=0.0)[:6] + (0.0, 0.0, 1.0, 1.0) for i in range(9)]
    found, withheld = publishing.open_rides(spark, spark.createDataFrame(rows, RIDE))
    assert [(r.level, r.dd, r.start_hour, r.rides, r.avg_duration_s) for r in found.collect()] == [(2, "d1", None, 8, 600.0)]
    assert withheld == 3 + 9
    found, withheld = publishing.open_rides(spark, spark.createDataFrame(rows, RIDE), k=3)
    assert sorted((r.level, r.rides) for r in found.collect()) == [(1, 6), (3, 5)] and withheld == 9
    assert publishing.open_rides(spark, spark.createDataFrame([], RIDE))[1] == 0


def test_unfinished_runs_count_until_the_last_ping(spark):
    h = 3600
    stops = [("a", "m", 0, 1 * h), ("a", "m", 11 * h, 20 * h), ("b", "m", 0, 2 * h), ("c", "m", 0, 1 * h), ("c", "m", 5 * h, 30 * h), ("x", None, 0, h)]
    trips = spark.createDataFrame([("maintenance", *s) for s in stops], "type string, sign string, model string, start_time int, end_time int")
    staged = spark.createDataFrame([("a", 20 * h), ("b", 9 * h + 5), ("c", 30 * h), ("x", 99 * h)], "sign string, time int")
    rows = workshop.time_to_maintenance(staged, trips).orderBy("hours").collect()
    # Runs of 10 (ended), 0, 7, 4 (ended) and 0 hours.
    assert [(r.model, r.hours, r.at_risk, r.stops) for r in rows] == [("m", 4, 3, 1), ("m", 10, 1, 1)]
    assert math.isclose(rows[0].share_running, 2 / 3) and rows[1].share_running == 0
