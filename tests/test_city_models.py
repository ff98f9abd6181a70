"""Fitted models against direct solutions, on delivered pings and on made-up numbers."""

from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from velotrace.operators import city_models
from velotrace.operators.reports import rides_of
from velotrace.plans import report_jobs, trip_jobs


def test_drift_equals_dense_solution(spark, sf001):
    flows = defaultdict(lambda: defaultdict(int))
    for r in rides_of(trip_jobs.all_trips(spark, sf001)).collect():
        if (r.start_lat, r.start_lng) != (0, 0) and (r.end_lat, r.end_lng) != (0, 0):
            a, b = (tuple(int(np.floor(v / 0.01)) for v in p) for p in ((r.start_lat, r.start_lng), (r.end_lat, r.end_lng)))
            flows[r.city, r.country][a, b] += 1
    want = {}
    for city, pairs in flows.items():
        cells = sorted({c for pair in pairs for c in pair})
        at = {c: i for i, c in enumerate(cells)}
        rides = np.zeros((len(cells), len(cells)))
        for (a, b), n in pairs.items():
            rides[at[a], at[b]] = n
        leaving = rides.sum(axis=1)
        start = leaving / leaving.sum()
        step = 0.8 * np.divide(rides, leaving[:, None], out=np.zeros_like(rides), where=leaving[:, None] > 0)
        step += np.outer(1 - step.sum(axis=1), start)
        system = np.vstack([step.T - np.eye(len(cells)), np.ones(len(cells))])
        share = np.linalg.lstsq(system, np.array([0.0] * len(cells) + [1.0]), rcond=None)[0]
        want |= {(*city, *c): (start[i], share[i]) for c, i in at.items()}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in report_jobs.fleet_drift(spark, sf001).collect()}
    assert got.keys() == want.keys() and all(np.allclose(got[k], want[k], atol=1e-9) for k in want)
    with pytest.raises(ValueError):
        city_models.fleet_drift(trip_jobs.all_trips(spark, sf001), moved=1.0)


def test_limits_recover_known_gaps(spark):
    """Made-up vehicles with gaps of about 2 minutes, 20 minutes and 7 hours; a second city has few."""
    rng = np.random.default_rng(2)
    rows = []
    for v in range(300):
        time = 0
        for _ in range(20):
            time += int(np.exp(rng.normal(*[(np.log(120), 0.1), (np.log(1_200), 0.4), (np.log(25_000), 0.2)][rng.choice(3, p=[0.8, 0.17, 0.03])])))
            rows.append(("C" if v else "D", "DE", 1.0, 2.0, f"v{v}", 50, time, "d"))
    pings = spark.createDataFrame(rows, "city string, country string, lat float, lng float, sign string, energyLevel int, time int, dd string")
    found = {r.city: r for r in city_models.gap_limits(pings).collect()}
    assert 150 < found["C"].ride_limit_s < 500 and 4_000 < found["C"].maintenance_limit_s < 18_000
    assert (found["D"].gaps, found["D"].ride_limit_s, found["D"].maintenance_limit_s) == (19, None, None)


def test_histogram_fit_equals_fit_of_single_gaps(spark, sf001):
    found = {(r.city, r.country): r for r in report_jobs.gap_limits_fit(spark, sf001).collect()}
    deltas = city_models.with_deltas(trip_jobs.staged(spark, sf001)).where("time_diff >= 1 and sign <> 'XX0000000'")
    gaps = defaultdict(list)
    for r in deltas.select("city", "country", "time_diff").collect():
        gaps[r.city, r.country].append(r.time_diff)
    assert found.keys() == gaps.keys()
    for city, values in gaps.items():
        assert found[city].gaps == len(values)
        if len(values) < 1_000:
            assert found[city].ride_limit_s is None
            continue
        weight, mean, deviation = city_models.fit_gaps(np.array(values), np.ones(len(values)))
        density = lambda s, k: weight[k] / deviation[k] * np.exp(-((np.log(s) - mean[k]) ** 2) / (2 * deviation[k] ** 2))
        limit = next((s for s in range(int(np.exp(mean[0])) + 1, 86_401) if density(s, 1) >= density(s, 0)), None)
        assert found[city].ride_limit_s == limit


def test_chance_equals_all_orders():
    rng = np.random.default_rng(4)
    rides, weather = rng.poisson(20, 9).astype(float), np.column_stack([rng.normal(size=9), np.arange(9.0), np.ones(9)])
    found = city_models.chance_of(rides, weather)
    orders = np.array(list(permutations(range(9))))
    for i in (0, 1):
        r = [abs(np.corrcoef(rides, weather[:, i])[0, 1]), np.abs(((rides - rides.mean())[orders] @ (weather[:, i] - weather[:, i].mean())) / (9 * rides.std() * weather[:, i].std()))]
        assert abs(found[i] - (r[1] >= r[0] - 1e-9).mean()) < 0.01
    assert (city_models.chance_of(rides[:2], weather[:2, :2]) == 1).all()


def test_significance_adds_to_the_correlations(spark, sf001):
    plain = {r.city: r for r in report_jobs.weather_correlation(spark, sf001).collect()}
    found = report_jobs.weather_correlation_significance(spark, sf001).collect()
    assert len(found) == len(plain)
    for r in found:
        for name in city_models.WEATHER:
            value, chance = r[f"r_{name}"], r[f"p_{name}"]
            assert value == pytest.approx(plain[r.city][f"r_{name}"]) and (chance is None) == (value is None)
            assert chance is None or 0 < chance <= 1
