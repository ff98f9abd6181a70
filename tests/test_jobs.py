"""Writes, daily jobs, loads and iterative reports.  Rows built here are made up for the tests."""

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from velotrace import schemas
from velotrace.operators import spatial
from velotrace.operators.models import _fit_city
from velotrace.operators.topk import top_k
from velotrace.plans import refresh
from velotrace.sources import landing, loaders, tables


def new_dir():
    return tempfile.mkdtemp(prefix="velotrace-test-")


def test_replace_days_semantics(spark):
    path = os.path.join(new_dir(), "t")
    schema = "v int, dd string"
    s = spark.createDataFrame([], schema).schema
    a = spark.createDataFrame([(1, "d1"), (2, "d2"), (3, "d3")], schema)
    tables.replace_days(spark, a, path, s, ["d1", "d2", "d3"])
    tables.replace_days(spark, a.where("dd = 'd2'"), path, s, ["d2"])
    assert sorted(tables.read_table(spark, path, s).collect()) == sorted(a.collect())
    tables.replace_days(spark, a.limit(0), path, s, ["d2"])
    assert sorted(r["dd"] for r in tables.read_table(spark, path, s).collect()) == ["d1", "d3"]
    with pytest.raises(ValueError):
        tables.replace_days(spark, a, path, s, ["d1"])


def test_daily_run_is_idempotent_and_backfill_equals_daily_runs(spark, sf0001):
    pings = tables.read_delivered_pings(spark, sf0001)
    wx = tables.read_weather_days(spark, sf0001)
    days = refresh.day_range("2024-05-06", "2024-05-08")
    daily, once = new_dir(), new_dir()
    for d in days:
        refresh.refresh_days(spark, pings, wx, daily, [d])
    refresh.refresh_days(spark, pings, wx, daily, [days[1]])
    refresh.backfill(spark, pings, wx, once, days[0], days[-1])
    for name in schemas.TABLE_ORDER:
        a = refresh.Warehouse(spark, daily).read(name)
        b = refresh.Warehouse(spark, once).read(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_restart_redoes_incomplete_days(spark, sf0001):
    pings = tables.read_delivered_pings(spark, sf0001)
    wx = tables.read_weather_days(spark, sf0001)
    root, clean = new_dir(), new_dir()

    def stop(table, days):
        if table == "trips_aggregate":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        refresh.backfill(spark, pings, wx, root, "2024-05-06", "2024-05-07", on_step=stop)
    assert refresh.incomplete_days(spark, root, ["2024-05-06", "2024-05-07"])
    wh = refresh.Warehouse(spark, root)
    assert wh.read("ping_staging").count() and wh.read_complete("ping_staging").isEmpty()
    refresh.backfill(spark, pings, wx, root, "2024-05-06", "2024-05-07", resume=True)
    refresh.backfill(spark, pings, wx, clean, "2024-05-06", "2024-05-07")
    assert refresh.incomplete_days(spark, root, ["2024-05-06", "2024-05-07"]) == []
    a, b = refresh.table_day_counts(spark, root), refresh.table_day_counts(spark, clean)
    assert sorted(a.collect()) == sorted(b.collect())


def test_restart_keeps_the_tables_that_are_done(spark, sf0001):
    pings = tables.read_delivered_pings(spark, sf0001)
    wx = tables.read_weather_days(spark, sf0001)
    root, clean = new_dir(), new_dir()
    span = ("2024-05-06", "2024-05-07")

    def stop(table, days):
        if table == "trips_table":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        refresh.backfill(spark, pings, wx, root, *span, on_step=stop)
    wh, other = refresh.Warehouse(spark, root), refresh.Warehouse(spark, clean)
    files = {t: tables.day_files(spark, wh.path(t), span[1]) for t in ("ping_staging", "trips_table")}
    refresh.backfill(spark, pings, wx, root, *span, resume=True)
    assert files == {t: tables.day_files(spark, wh.path(t), span[1]) for t in files}
    refresh.backfill(spark, pings, wx, clean, *span)
    for name in schemas.TABLE_ORDER:
        a, b = wh.read(name), other.read(name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    # A day whose staged pings aren't done is written anew as a whole.
    wh.mark("ping_staging", [span[0]], "start")
    assert refresh.unfinished_tables(spark, root, list(span)) == {tuple(refresh.PER_DAY_ORDER): [span[0]]}


def write_lines(spark, root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines))
    rows = [(rel, i + 1, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.LANDING_LINES_SCHEMA)


HEADER = ",".join(schemas.PING_COLUMNS)
GOOD = 'Obertal,DE,51.2,9.4,M12,GL0000001,92TD,38,ELECTRIC,"a ""quoted"", text",N,lumo,1715810769,2024,2024-05,2024-05-16,escooter'


def test_ping_load_is_all_or_nothing(spark):
    root, staging = new_dir(), os.path.join(new_dir(), "staging")
    rel = "landing/pings/2024-05-16/feed-1.csv"
    ok = write_lines(spark, root, rel, ["\ufeff" + HEADER + "\r", GOOD + "\r", ""])
    assert loaders.load_ping_day(spark, ok, root, "2024-05-16", staging).count() == 0
    rows = tables.read_table(spark, staging, schemas.PING_STAGING_SCHEMA).collect()
    assert len(rows) == 1 and rows[0]["lastActivity"] == 'a "quoted", text'

    root2 = new_dir()
    bad_lines = [HEADER, GOOD, GOOD.replace(",38,", ",n/a,"), "Obertal,DE,51.2", GOOD.replace("2024-05-16,", "2024-05-15,")]
    bad = write_lines(spark, root2, rel, bad_lines)
    fails = loaders.load_ping_day(spark, bad, root2, "2024-05-16", staging)
    assert sorted((r["line_no"], r["reason"]) for r in fails.collect()) == [
        (3, "type"), (4, "fields"), (5, "day")
    ]
    assert len(tables.read_table(spark, staging, schemas.PING_STAGING_SCHEMA).collect()) == 1


def test_weather_lines(spark):
    lines = spark.createDataFrame(
        [
            ("landing/weather/w.csv", 1, "date;city;country;temperature_min;temperature_max;rain;humidity"),
            ("landing/weather/w.csv", 2, "2024-05-06;A;DE;3;14;0;63"),
            ("landing/weather/w.csv", 3, "2024-05-09;A;DE;7;;0,5;81"),
            ("landing/weather/w.csv", 4, "2024-05-09;A;DE;7;9;0,5;81"),
            ("landing/weather/w.csv", 5, "2024-05-09;A;DE;7;9"),
            ("landing/weather/w.csv", 6, ""),
        ],
        schemas.LANDING_LINES_SCHEMA,
    )
    got = {r["line_no"]: r["reason"] for r in landing.parse_weather_lines(lines).collect()}
    assert got == {2: None, 3: "null", 4: "type", 5: "fields"}


def test_top_k_brute_force(spark):
    rnd = random.Random(1)
    rows = [(rnd.randrange(3), rnd.randrange(50), rnd.randrange(6)) for _ in range(600)]
    df = spark.createDataFrame(rows, "g int, cell int, n int").distinct()
    got = top_k(df, ["g"], [F.col("n").desc(), F.col("cell")], 5, bucket_of=["cell"], spread=4)
    got = sorted((r["g"], r["rank"], r["cell"]) for r in got.collect())
    want = []
    for g in {r[0] for r in df.collect()}:
        cand = sorted({(r[2], r[1]) for r in df.collect() if r[0] == g}, key=lambda x: (-x[0], x[1]))
        want += [(g, i + 1, c) for i, (n, c) in enumerate(cand[:5])]
    assert got == sorted(want)


def ride_rows(points):
    """Rides whose both endpoints are the given cell centres (lat, lng)."""
    rows = []
    for i, (lat, lng) in enumerate(points):
        rows.append({"city": "C", "country": "DE", "type": "ride", "start_lat": lat, "start_lng": lng,
                     "end_lat": lat, "end_lng": lng, "end_time": i, "sign": "S"})
    return rows


def test_zones_are_connected_components(spark):
    cells = [(0, 0), (0, 1), (1, 2), (5, 5), (7, 7), (7, 8), (8, 9), (20, 0)]
    pts = []
    for a, b in cells:
        pts += [((a + 0.5) * 0.001, (b + 0.5) * 0.001)] * 10
    df = spark.createDataFrame(ride_rows(pts))
    got = {(r["cell_lat"], r["cell_lng"]): (r["zone_lat"], r["zone_lng"])
           for r in spatial.endpoint_zones(df, min_points=20).collect()}
    assert got == {
        (0, 0): (0, 0), (0, 1): (0, 0), (1, 2): (0, 0), (5, 5): (5, 5),
        (7, 7): (7, 7), (7, 8): (7, 7), (8, 9): (7, 7), (20, 0): (20, 0),
    }


def kmeans_reference(points, k, iterations):
    pts = np.array(points, dtype=float)
    c = pts[:k].copy()
    for _ in range(iterations):
        d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        for j in range(len(c)):
            if (a == j).any():
                c[j] = pts[a == j].mean(0)
    d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    return c, np.bincount(d.argmin(1), minlength=len(c))


def test_kmeans_matches_reference(spark):
    rnd = random.Random(7)
    pts = [(48 + rnd.random() * 0.05, 9 + rnd.random() * 0.05) for _ in range(200)]
    rows = [{"city": "C", "country": "DE", "type": "charge", "end_lat": a, "end_lng": b,
             "end_time": i, "sign": "S"} for i, (a, b) in enumerate(pts)]
    df = spark.createDataFrame(rows).withColumn("end_lat", F.col("end_lat").cast("float")).withColumn(
        "end_lng", F.col("end_lng").cast("float"))
    f32 = [(float(np.float32(a)), float(np.float32(b))) for a, b in pts]
    c, n = kmeans_reference(f32, 5, 20)
    got = sorted(spatial.charge_spot_clusters(df).collect(), key=lambda r: r["cluster"])
    for r in got:
        assert abs(r["center_lat"] - c[r["cluster"]][0]) < 1e-9
        assert abs(r["center_lng"] - c[r["cluster"]][1]) < 1e-9
        assert r["charges"] == n[r["cluster"]]


def test_least_squares_matches_numpy():
    import pandas as pd

    rnd = np.random.default_rng(0)
    n = 12
    pdf = pd.DataFrame({"city": "C", "country": "DE", "t": rnd.normal(10, 3, n),
                        "r": rnd.random(n), "h": rnd.normal(60, 10, n)})
    pdf["y"] = 3 + 2 * pdf["t"] - pdf["r"] + 0.1 * pdf["h"] + rnd.normal(0, 0.1, n)
    out = _fit_city(pdf).iloc[0]
    x = np.column_stack([np.ones(n), pdf["t"], pdf["r"], pdf["h"]])
    beta = np.linalg.lstsq(x, pdf["y"], rcond=None)[0]
    assert np.allclose([out.intercept, out.b_temperature, out.b_rain, out.b_humidity], beta)
    assert 0.9 < out.r2 <= 1
    assert _fit_city(pdf.head(4)).iloc[0].intercept is None


def test_late_files_recompute_equals_full_rebuild(spark, sf0001):
    pings = tables.read_delivered_pings(spark, sf0001)
    wx = tables.read_weather_days(spark, sf0001)
    last = pings.agg(F.max(refresh.file_day_of())).first()[0]
    earlier = pings.where(refresh.file_day_of() < last)
    incremental, full = new_dir(), new_dir()
    refresh.refresh_days(
        spark, earlier, wx, incremental, [r[0] for r in earlier.select("dd").distinct().collect()]
    )
    touched = refresh.recompute_late_days(spark, pings, wx, incremental, last).collect()
    assert touched and all(r["new_rows"] > 0 for r in touched)
    refresh.refresh_days(spark, pings, wx, full, [r[0] for r in pings.select("dd").distinct().collect()])
    for name in schemas.TABLE_ORDER:
        a = refresh.Warehouse(spark, incremental).read(name)
        b = refresh.Warehouse(spark, full).read(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_dated_files_load_by_position_and_repeat(spark):
    from velotrace.sources import loaders, paths

    template = "{year}/feed-{date}.csv"
    assert paths.render(template, "2021-03-01") == "2021/feed-2021-03-01.csv"
    root, out = new_dir(), new_dir()
    first, later = (
        GOOD.replace("2024-05-16", day).replace("2024-05", day[:7]).replace(",2024,", f",{day[:4]},")
        for day in ("2021-03-01", "2021-03-02")
    )
    os.makedirs(f"{root}/2021")

    def deliver(day, *lines):
        with open(f"{root}/2021/feed-{day}.csv", "w", encoding="utf-8") as fh:
            fh.write("\n".join([",".join(reversed(HEADER.split(","))), *lines]) + "\n")

    deliver("2021-03-01", first, first)
    deliver("2021-03-02", later, first, "," + later.split(",", 1)[1])
    days = ["2021-03-01", "2021-03-02", "2021-03-03"]

    def load(some):
        got = loaders.load_dated_files(spark, root, some, template, f"{out}/staging", f"{out}/rejected")
        staged = tables.read_table(spark, f"{out}/staging", schemas.PING_STAGING_SCHEMA)
        return sorted(tuple(r) for r in got.collect()), sorted(r["dd"] for r in staged.collect())

    report = [(days[0], True, 2, 2, 0, 0), (days[1], True, 3, 2, 1, 1), (days[2], False, 0, 0, 0, 0)]
    dates = [days[0]] * 3 + [days[1]]
    assert load(days) == (report, dates)
    assert load(days[1:]) == (report[1:], dates)
    assert spark.read.parquet(f"{out}/rejected").count() == 1
    deliver("2021-03-02", later)  # a corrected file without the late row
    assert load(days[1:])[1] == [days[0]] * 2 + [days[1]]


def test_staging_merges_write_touched_days_only(spark, sf0001):
    from velotrace.operators import staging, upsert

    pings = staging.staged_pings(tables.read_delivered_pings(spark, sf0001))
    one, two = new_dir(), new_dir()
    parts = [pings.where(f"dd {test} '2024-05-10'") for test in ("<", ">=")]
    for part in parts:
        upsert.merge_staging(spark, one, part)
    kept = tables.newest(spark, one, upsert.DAY_OF_TIME)
    assert {where.split("/")[-2] for where in kept.values()} == {"v000000001", "v000000002"}
    for part in (*parts[::-1], parts[0]):
        upsert.merge_staging(spark, two, part)
    a, b = upsert.read_staging(spark, one), upsert.read_staging(spark, two)
    assert a.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    # A version whose write was cut off does not count.
    os.makedirs(f"{one}/v000000003/{upsert.DAY_OF_TIME}=19850")
    assert tables.newest(spark, one, upsert.DAY_OF_TIME) == kept


def test_normalise_with_lower_bound(spark):
    from velotrace.operators import trips

    df = spark.createDataFrame([(10,), (55,), (100,)], "v int").withColumn("hi", F.lit(100))
    got = [r[0] for r in df.select(trips.normalised("v", min_value=10, max_col="hi")).collect()]
    assert got == [0.0, 50.0, 100.0]
