"""Hand-built cases on both sides of every threshold, and brute-force checks of the sliced
series logic.  All rows here are made up for the tests."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from velotrace import schemas
from velotrace.operators import metrics, reports, trips, weather
from velotrace.operators.series import with_last_marker, with_previous

T0 = 1614556800  # 2021-03-01 00:00:00 UTC

# sign, offset, lat, lng, energy, expected type
G1 = [
    ("A", 0, 48.7750, 9.1800, 90, "_"),
    ("A", 120, 48.7750, 9.1800, 90, "_"),
    ("A", 720, 48.7800, 9.1850, 84, "ride"),
    ("A", 869, 48.7900, 9.1850, 83, "_"),
    ("A", 1019, 48.7900, 9.1860, 83, "ride"),
    ("A", 1619, 48.7903, 9.1863, 80, "_"),
    ("B", 0, 48.7700, 9.1700, 20, "_"),
    ("B", 3600, 48.7700, 9.1700, 30, "charge"),
    ("B", 4200, 48.7800, 9.1700, 39, "_"),
    ("B", 22199, 48.7600, 9.1700, 100, "charge"),
    ("B", 40199, 48.7500, 9.1600, 70, "maintenance"),
    ("C", 86100, 48.7700, 9.1800, 50, "_"),
    ("C", 87000, 48.7800, 9.1900, 45, "_"),
    ("D", 1000, 48.7700, 9.1800, 60, "_"),
    ("D", 1900, 48.7690, 9.1800, 58, "ride"),
]


def ping_rows(rows):
    out = []
    for sign, off, lat, lng, e, *_ in rows:
        t = T0 + off
        day = "2021-03-01" if off < 86400 else "2021-03-02"
        out.append(
            ("Stuttgart", "DE", lat, lng, "m", sign, "c", e, "ELECTRIC", "x", "mf", "pv", t,
             day[:4], day[:7], day, "escooter")
        )
    return out


@pytest.fixture(scope="module")
def g1(spark):
    return spark.createDataFrame(ping_rows(G1), schemas.PING_STAGING_SCHEMA)


def test_gap_classification_rules(g1):
    got = {
        (r["sign"], r["time"] - T0): r["type"]
        for r in trips.classify_gaps(g1).select("sign", "time", "type").collect()
    }
    assert got == {(s, o): t for s, o, *_, t in G1}


def test_first_ride_columns(g1):
    t = trips.extract_trips(g1).where("sign = 'A' AND type = 'ride'").orderBy("end_time").first()
    assert t["start_time"] == 1614556920 and t["end_time"] == 1614557520
    assert t["time_diff"] == 600 and t["start_energy"] == 90 and t["end_energy"] == 84
    assert t["energyLevel_diff"] == -6 and t["time_parsed"] == "2021-03-01 00:12:00"


def test_trip_invariants(spark, sf0001):
    from velotrace.plans import trip_jobs

    t = trip_jobs.trip_extraction(spark, sf0001)
    bad = t.where(
        (F.col("end_time") - F.col("start_time") != F.col("time_diff"))
        | (F.abs(F.col("end_energy") - F.col("start_energy") - F.col("energyLevel_diff")) > 1e-6)
    )
    assert bad.count() == 0


def test_gap_across_midnight_only_without_day_cut(g1):
    cut = trips.extract_trips(g1).where("sign = 'C'").count()
    linked = trips.extract_trips(g1, per_day=False).where("sign = 'C'").collect()
    assert cut == 0
    assert [r["type"] for r in linked] == ["ride"] and linked[0]["dd"] == "2021-03-02"


def test_weather_labels(spark):
    rows = [
        ("2021-03-01", "S", "DE", 3, 12, 0.0, 50),
        ("2021-03-02", "S", "DE", 4, 12, 0.0, 50),
        ("2021-03-03", "S", "DE", 2, 9, 0.0, 50),
        ("2021-03-04", "S", "DE", 2, 10, 0.0, 50),
        ("2021-03-05", "S", "DE", -5, 2, 0.0, 50),
        ("2021-03-05", "S", "DE", -5, 2, 0.0, 50),
    ]
    w = weather.transform_weather(spark.createDataFrame(rows, schemas.WEATHER_STAGING_SCHEMA))
    got = {r["dd"]: (r["temperature_avg"], r["weather_type"]) for r in w.collect()}
    assert w.count() == 5
    assert got == {
        "2021-03-01": (7.0, "Medium"),
        "2021-03-02": (8.0, "Very good"),
        "2021-03-03": (5.0, "Bad"),
        "2021-03-04": (6.0, "Medium"),
        "2021-03-05": (-1.0, "Bad"),
    }


def test_aggregates_of_golden_day(spark, g1):
    wx = spark.createDataFrame(
        [("2021-03-01", "Stuttgart", "DE", 3, 12, 0.0, 50)], schemas.WEATHER_STAGING_SCHEMA
    )
    t = trips.extract_trips(g1)
    agg = metrics.aggregate_trips(metrics.trips_with_weather(t, wx)).where("dd = '2021-03-01'")
    got = {r["type"]: r for r in agg.collect()}
    assert got["charge"]["trips_num"] == 2 and got["charge"]["trips_duration_avg"] == 10799.5
    assert got["charge"]["start_energy_avg"] == 29.5 and got["charge"]["end_energy_avg"] == 65
    assert got["maintenance"]["trips_num"] == 1 and got["maintenance"]["start_energy_avg"] == 100
    assert got["ride"]["trips_num"] == 3 and got["ride"]["utilized_vehicles_num"] == 2
    assert got["ride"]["trips_duration_min"] == 150 and got["ride"]["trips_duration_max"] == 900
    assert abs(got["ride"]["start_energy_avg"] - 77.6667) < 1e-3
    assert all(r["temperature_avg"] == 7 and r["weather_type"] == "Medium" for r in got.values())
    base = metrics.aggregate_base(g1).where("dd = '2021-03-01'").first()
    assert base["vehicles_num"] == 4 and base["energy_level_avg"] == 66
    assert base["energy_level_min"] == 20 and base["energy_level_max"] == 100


def test_normalisation_half_even(spark):
    rows = [(lvl,) for lvl in (0, 5, 15, 23, 80)]
    df = spark.createDataFrame(rows, "energyLevel int").withColumn("day_max", F.lit(80))
    got = [r[0] for r in df.select(trips.normalised("energyLevel")).collect()]
    assert got == [0.0, 6.2, 18.8, 28.7, 100.0]
    zero = spark.createDataFrame([(0,)], "energyLevel int").withColumn("day_max", F.lit(0))
    assert zero.select(trips.normalised("energyLevel")).first()[0] is None


def random_series(spark, seed, n=3000, hot_share=0.4):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sign = "HOT" if rnd.random() < hot_share else f"V{rnd.randrange(20)}"
        t = rnd.randrange(0, 2 * 86400)
        if rnd.random() < 0.05 and rows:
            t = rows[-1][2]  # a tie on time
        rows.append((sign, f"d{t // 86400}", t, rnd.randrange(101), rnd.random(), rnd.random()))
    if rows:
        rows.append(rows[0])  # an exact repeat
    return spark.createDataFrame(rows, "sign string, dd string, time int, e int, lat double, lng double")


@pytest.mark.parametrize("slice_seconds", [1, 97, 3600, 100000])
def test_sliced_previous_equals_plain_lag(spark, slice_seconds):
    df = random_series(spark, slice_seconds).repartition(7)
    order = ["time", "e", "lat", "lng"]
    got = with_previous(df, ["dd", "sign"], order, slice_seconds=slice_seconds)
    w = Window.partitionBy("dd", "sign").orderBy(*order)
    want = df.withColumn("prev", F.lag(F.struct(*order)).over(w))
    cols = ["sign", "dd", *order, "prev"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_sliced_running_marker_equals_plain_window(spark):
    df = random_series(spark, 5).withColumn("m", F.col("e") > 80)
    order = ["time", "e", "lat", "lng"]
    got = with_last_marker(df, ["sign"], order, F.col("m"), F.col("time"), "last", slice_seconds=500)
    w = Window.partitionBy("sign").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("last", F.max(F.when(F.col("m"), F.col("time"))).over(w))
    cols = ["sign", *order, "last"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_trips_do_not_depend_on_partitioning(spark, sf0001):
    from velotrace.plans import trip_jobs

    staged = trip_jobs.staged(spark, sf0001)
    a = trips.extract_trips(staged)
    b = trips.extract_trips(staged.repartition(13, "time"), slice_seconds=600)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cadence_median_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for s in range(6):
        t = 0
        for _ in range(rnd.randrange(1, 40)):
            t += rnd.choice([0, 60, 120, 150, 300, 4000])
            rows.append(("C", "DE", 1.0, 1.0, "m", f"S{s}", "c", 50, "E", None, None, None, t,
                         "2024", "2024-05", "2024-05-06", None))
    df = spark.createDataFrame(rows, schemas.PING_STAGING_SCHEMA)
    got = {r["sign"]: r for r in reports.cadence_stats(df).collect()}
    for s in {r[5] for r in rows}:
        times = sorted(r[12] for r in rows if r[5] == s)
        gaps = sorted(b - a for a, b in zip(times, times[1:]))
        if not gaps:
            assert s not in got
            continue
        assert got[s]["gaps"] == len(gaps)
        assert got[s]["median_gap"] == gaps[(len(gaps) + 1) // 2 - 1]
        assert got[s]["min_gap"] == gaps[0] and got[s]["max_gap"] == gaps[-1]


def test_visibility_sessions_brute_force(spark):
    rows = ping_rows(G1)
    df = spark.createDataFrame(rows, schemas.PING_STAGING_SCHEMA)
    got = sorted((r["sign"], r["session_start"] - T0, r["pings"])
                 for r in reports.visibility_sessions(df).collect())
    want = []
    for sign in sorted({r[5] for r in rows}):
        for day in sorted({r[15] for r in rows if r[5] == sign}):
            ts = sorted(r[12] for r in rows if r[5] == sign and r[15] == day)
            start, n = ts[0], 1
            for a, b in zip(ts, ts[1:]):
                if b - a >= 150:
                    want.append((sign, start - T0, n))
                    start, n = b, 1
                else:
                    n += 1
            want.append((sign, start - T0, n))
    assert got == sorted(want)


def test_shared_sign_is_split_by_plate_code(spark):
    from velotrace.operators import devices

    rows = []
    for i in range(40):
        code, lat = ("P1", 48.70) if i % 2 == 0 else ("P2", 48.80)
        rows.append(("C", "DE", lat, 9.0, "m", "XX", code, 50, "E", None, None, None,
                     T0 + 60 * i, "2021", "2021-03", "2021-03-01", None, "f", i))
    rows.append(("C", "DE", 48.7001, 9.0, "m", "XX", None, 50, "E", None, None, None,
                 T0 + 61, "2021", "2021-03", "2021-03-01", None, "f", 99))
    df = spark.createDataFrame(rows, schemas.DELIVERED_PINGS_SCHEMA)
    split = {r["src_line"]: r["device"] for r in devices.split_devices(df).collect()}
    assert split[0] == "XX/P1" and split[1] == "XX/P2" and split[99] == "XX/P1"
    summary = {r["device"]: r for r in devices.device_summary(df).collect()}
    assert summary["XX/P1"]["pings"] == 21 and summary["XX/P1"]["fast_moves_share_device"] == 0
    assert summary["XX/P2"]["fast_moves_share_shared"] > 0.9


def test_pings_without_code_go_to_the_nearest_device(spark):
    """As a comparison with all devices finds it, near and far, at the date line and at the pole; all positions made up."""
    import math

    from velotrace.operators import devices

    def metres(a, b):
        p, q = math.radians(a[0]), math.radians(b[0])
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))

    rnd = random.Random(3)
    places = [(48.7, 9.0), (48.7, 9.0), (0.0, 179.99), (0.0, -179.99), (89.98, 20.0)]

    def near(place):
        return max(-90.0, min(90.0, place[0] + rnd.uniform(-0.03, 0.03))), max(-180.0, min(180.0, place[1] + rnd.uniform(-0.03, 0.03)))

    def row(pos, code, second, line):
        return ("C", "DE", *pos, "m", "XX", code, 50, "E", None, None, None, T0 + second, "2021", "2021-03", "2021-03-01", None, "f", line)

    homes = {f"P{i}": near(places[i % 5]) for i in range(60)}
    rows = [row(pos, code, 1, i) for i, (code, pos) in enumerate(homes.items())]
    rows += [row(near(rnd.choice([*places, (48.9, 9.3)])), None, rnd.choice([2, 7200]), 100 + i) for i in range(200)]
    df = spark.createDataFrame(rows, schemas.DELIVERED_PINGS_SCHEMA)
    split = devices.split_devices(df)
    got = split.where("code is null").collect()
    assert len(got) == 200 and {r["assigned"] for r in got} == {"hour", "day"}
    at = {r["code"]: (r["lat"], r["lng"]) for r in df.where("code is not null").collect()}
    for r in got:
        here = (r["lat"], r["lng"])
        assert metres(here, at[r["device"][3:]]) <= min(metres(here, pos) for pos in at.values()) + 1e-3
    # Candidates are compared within a row, not as one row for each ping and device.
    assert "min(struct" not in split._jdf.queryExecution().optimizedPlan().toString()
