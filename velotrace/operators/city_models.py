"""Models fitted per city: where the fleet drifts, which gaps separate rides, what the weather explains.

Spark first reduces the pings to a table whose size a city's map or calendar bounds, whatever the number
of pings: ride counts between grid cells, a histogram of gap lengths in seconds, or one row a day.
The numeric part then runs once per city, in parallel over cities, on these tables.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrace.operators.reports import ride_od_matrix, rides_of, weather_correlation, weather_points
from velotrace.operators.trips import with_deltas
from velotrace.shipping import ship_with_tasks

ship_with_tasks(__name__)

FACTORY_SIGN = "XX0000000"  # vehicle id of unconfigured trackers
DAY_SECONDS = 86_400
SHUFFLES = 40_000
WEATHER = {"temperature": "temperature_avg", "rain": "rain", "humidity": "humidity"}


def long_run_shares(starts: np.ndarray, ends: np.ndarray, rides: np.ndarray, cells: int, moved: float) -> tuple[np.ndarray, np.ndarray]:
    """Each cell's share of ride starts, and its share of the fleet once no step changes it.

    A step multiplies the shares with the sparse matrix of rides and deals out the rest by start share.
    Differences shrink by the factor ``moved`` a step, so some hundred steps reach double precision.
    """
    leaving = np.bincount(starts, rides, cells)
    start_share = leaving / leaving.sum()
    taken = moved * rides / leaving[starts]
    now = start_share
    for _ in range(10_000):
        ridden = np.bincount(ends, taken * now[starts], cells)
        after = ridden + (1 - ridden.sum()) * start_share
        if np.abs(after - now).max() < 1e-16:
            break
        now = after
    return start_share, after / after.sum()


def fleet_drift(trips: DataFrame, moved: float = 0.8, cell_deg: float = 0.01) -> DataFrame:
    """Long-run share of each city's vehicles per cell if ``moved`` of them are moved by riders in each step.

    The others are collected and put out again where rides start.  Rides from or to (0, 0) don't count.
    """
    if not 0 <= moved < 1:
        raise ValueError("without collected vehicles there may be no single solution")
    real = rides_of(trips).where("not (start_lat = 0 and start_lng = 0) and not (end_lat = 0 and end_lng = 0)")

    def solve(flows: pd.DataFrame) -> pd.DataFrame:
        places = np.concatenate([flows[["start_cell_lat", "start_cell_lng"]].to_numpy(), flows[["end_cell_lat", "end_cell_lng"]].to_numpy()])
        cells, at = np.unique(places, axis=0, return_inverse=True)
        at = at.reshape(2, -1)
        order = np.lexsort(at)
        shares = long_run_shares(at[0][order], at[1][order], flows["rides"].to_numpy(float)[order], len(cells), moved)
        return pd.DataFrame({
            "city": flows["city"].iloc[0], "country": flows["country"].iloc[0], "cell_lat": cells[:, 0], "cell_lng": cells[:, 1],
            "start_share": shares[0], "long_run_share": shares[1],
        })

    return ride_od_matrix(real, cell_deg).groupBy("city", "country").applyInPandas(
        solve, "city string, country string, cell_lat bigint, cell_lng bigint, start_share double, long_run_share double"
    )


def fit_gaps(gaps: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, means and deviations of three normal distributions of ln(gap), by expectation-maximisation."""
    x = np.log(gaps)[:, None]
    weight, mean, deviation = np.full(3, 1 / 3), np.log([120.0, 900.0, 30_000.0]), np.full(3, 0.5)
    for _ in range(rounds):
        log_density = np.log(np.maximum(weight, 1e-300)) - np.log(deviation) - (x - mean) ** 2 / (2 * deviation**2)
        part = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        part *= counts[:, None] / part.sum(axis=1, keepdims=True)
        total = np.maximum(part.sum(axis=0), 1e-300)
        weight, mean = total / counts.sum(), (part * x).sum(axis=0) / total
        deviation = np.maximum(np.sqrt((part * (x - mean) ** 2).sum(axis=0) / total), 0.01)
    return weight, mean, deviation


def _first_second(weight: np.ndarray, mean: np.ndarray, deviation: np.ndarray, i: int) -> float:
    """The first whole second above the centre of distribution i from which the next one prevails."""
    seconds = np.arange(np.floor(np.exp(mean[i])) + 1, DAY_SECONDS + 1)
    own, other = (
        np.log(max(weight[k], 1e-300)) - np.log(deviation[k]) - (np.log(seconds) - mean[k]) ** 2 / (2 * deviation[k] ** 2) for k in (i, i + 1)
    )
    found = np.flatnonzero(other >= own)
    return float(seconds[found[0]]) if len(found) else np.nan


def gap_limits(staged: DataFrame, fewest_gaps: int = 1_000) -> DataFrame:
    """Per city the gap lengths from which a silent vehicle was more likely ridden, and then in maintenance.

    Cities with fewer than ``fewest_gaps`` gaps have no limits.
    """
    seconds = with_deltas(staged).where(F.col("time_diff") >= 1).where(F.col("sign") != FACTORY_SIGN)
    histogram = seconds.groupBy("city", "country", "time_diff").count()

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("time_diff")
        total, limits = int(rows["count"].sum()), [np.nan, np.nan]
        if total >= fewest_gaps:
            model = fit_gaps(rows["time_diff"].to_numpy(float), rows["count"].to_numpy(float))
            limits = [_first_second(*model, i) for i in (0, 1)]
        return pd.DataFrame({
            "city": rows["city"].iloc[:1], "country": rows["country"].iloc[:1], "gaps": total, "ride_limit_s": limits[0], "maintenance_limit_s": limits[1],
        })

    fitted = histogram.groupBy("city", "country").applyInPandas(
        fit, "city string, country string, gaps bigint, ride_limit_s double, maintenance_limit_s double"
    )
    return fitted.select("city", "country", "gaps", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("ride_limit_s", "maintenance_limit_s")])


def chance_of(rides: np.ndarray, weather: np.ndarray, shuffles: int = SHUFFLES) -> np.ndarray:
    """How often shuffled ``rides`` correlate with each column of ``weather`` at least as strongly as they do.

    All orders are tried where they are at most ``shuffles``; otherwise as many random ones, always the same.
    """
    n = len(rides)
    if n <= 12 and factorial(n) <= max(shuffles, 1):
        orders = np.array(list(permutations(range(n))))
    else:
        orders = np.random.default_rng(1).permuted(np.tile(np.arange(n), (shuffles, 1)), axis=1)
    y, x = rides - rides.mean(), weather - weather.mean(axis=0)
    size = np.sqrt((y**2).sum() * (x**2).sum(axis=0))
    size = np.where(size > 0, size, np.nan)
    return (np.abs(y[orders] @ x / size) >= np.abs(y @ x / size) - 1e-9).mean(axis=0)


def weather_significance(staged: DataFrame, trips: DataFrame, weather_staging: DataFrame) -> DataFrame:
    """The correlations of daily rides with the weather, each with its chance to arise from shuffled days."""
    values = [F.col(c).cast("double").alias(name) for name, c in WEATHER.items()]
    points = weather_points(staged, trips, weather_staging).select("city", "country", "dd", F.col("rides").cast("double").alias("rides"), *values)

    def test(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("dd")
        chance = chance_of(days["rides"].to_numpy(), days[list(WEATHER)].to_numpy())
        return pd.DataFrame([[days["city"].iloc[0], days["country"].iloc[0], *chance]])

    tested = points.groupBy("city", "country").applyInPandas(
        test, "city string, country string, " + ", ".join(f"p_{name} double" for name in WEATHER)
    )
    both = weather_correlation(staged, trips, weather_staging).join(tested, ["city", "country"])
    each = [c for name in WEATHER for c in (F.col(f"r_{name}"), F.when(F.col(f"r_{name}").isNotNull(), F.col(f"p_{name}")).alias(f"p_{name}"))]
    return both.select("city", "country", "days", *each)
