"""Learned models over fleet data: a weather demand regression and vehicle anomaly scores.

Both fit their parameters from aggregates computed by Spark.  The regression fits one small
least-squares problem per city, whose rows are that city's days (bounded by the calendar),
with ``applyInPandas``; the anomaly model learns robust per-feature centres and spreads across
the fleet with exact aggregates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrace.operators.reports import weather_points
from velotrace.operators.trips import with_deltas
from velotrace.functions import haversine_m
from velotrace.shipping import ship_with_tasks

FORECAST_SCHEMA = (
    "city string, country string, days bigint, intercept double, b_temperature double, "
    "b_rain double, b_humidity double, r2 double"
)


def _fit_city(pdf: pd.DataFrame) -> pd.DataFrame:
    n = len(pdf)
    out = {
        "city": [pdf["city"].iloc[0]],
        "country": [pdf["country"].iloc[0]],
        "days": [n],
        "intercept": [None],
        "b_temperature": [None],
        "b_rain": [None],
        "b_humidity": [None],
        "r2": [None],
    }
    if n >= 5:
        x = np.column_stack(
            [
                np.ones(n),
                pdf["t"].to_numpy(float),
                pdf["r"].to_numpy(float),
                pdf["h"].to_numpy(float),
            ]
        )
        y = pdf["y"].to_numpy(float)
        if np.linalg.matrix_rank(x) == x.shape[1]:
            beta, *_ = np.linalg.lstsq(x, y, rcond=None)
            resid = y - x @ beta
            sst = float(((y - y.mean()) ** 2).sum())
            out.update(
                intercept=[float(beta[0])],
                b_temperature=[float(beta[1])],
                b_rain=[float(beta[2])],
                b_humidity=[float(beta[3])],
                r2=[1.0 - float(resid @ resid) / sst if sst > 0 else None],
            )
    return pd.DataFrame(out)


def ride_demand_forecast(staged: DataFrame, trips: DataFrame, weather_staging: DataFrame):
    """Per city: ordinary least squares of daily rides on temperature, rain and humidity."""
    pts = weather_points(staged, trips, weather_staging).select(
        "city",
        "country",
        F.col("rides").cast("double").alias("y"),
        F.col("temperature_avg").cast("double").alias("t"),
        F.col("rain").cast("double").alias("r"),
        F.col("humidity").cast("double").alias("h"),
    )
    return pts.groupBy("city", "country").applyInPandas(_fit_city, FORECAST_SCHEMA)


FEATURES = ["drain_per_hour", "median_gap_s", "fast_moves_share", "pings_per_day"]


def vehicle_features(staged: DataFrame, max_speed_kmh: float = 45.0) -> DataFrame:
    """Per vehicle: battery drain per visible hour, typical ping gap, share of implausibly
    fast moves between consecutive pings, and pings per active day."""
    d = with_deltas(staged).where(F.col("time_diff").isNotNull())
    dist = haversine_m("prev.lat", "prev.lng", "lat", "lng")
    fast = (F.col("time_diff") > 0) & (dist / F.col("time_diff") * 3.6 > max_speed_kmh)
    g = d.groupBy("sign").agg(
        F.sum(F.when(F.col("energyLevel_diff") < 0, -F.col("energyLevel_diff"))).alias("_drain"),
        F.sum(F.when(F.col("time_diff") < 3600, F.col("time_diff"))).alias("_seen_s"),
        F.percentile_approx("time_diff", 0.5, 10_000).alias("median_gap_s"),
        F.avg(fast.cast("double")).alias("fast_moves_share"),
        F.count("*").alias("gaps"),
        F.count_distinct("dd").alias("days"),
    )
    return g.select(
        "sign",
        F.coalesce(F.try_divide(F.col("_drain"), F.col("_seen_s") / 3600.0), F.lit(0.0)).alias(
            "drain_per_hour"
        ),
        F.col("median_gap_s").cast("double"),
        "fast_moves_share",
        (F.col("gaps") / F.col("days")).alias("pings_per_day"),
        "gaps",
        "days",
    )


def vehicle_anomaly_scores(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Score each vehicle by how far its features lie from the fleet's typical values.

    The model learns, per feature, the fleet median and the median absolute deviation
    (approximate quantile sketches over one row per vehicle, merged across tasks); these eight
    numbers are the fitted parameters.  A vehicle's score is its largest robust z-score, and
    ``top_feature`` names the feature responsible.
    """
    f = vehicle_features(staged).checkpoint()
    med = f.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in FEATURES]).first()
    dev = f.select(*[F.abs(F.col(c) - F.lit(med[c])).alias(c) for c in FEATURES])
    mad = dev.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in FEATURES]).first()
    mean = dev.agg(*[F.avg(c).alias(c) for c in FEATURES]).first()
    # Where over half of the fleet has the same value, the mean deviation tells the spread.
    spread = {c: mad[c] * 1.4826 if mad[c] else (mean[c] or 0.0) * 1.2533 for c in FEATURES}
    zs = [
        F.struct(
            F.coalesce(
                F.try_divide(F.abs(F.col(c) - F.lit(med[c])), F.lit(spread[c])),
                F.lit(0.0),
            ).alias("z"),
            F.lit(c).alias("feature"),
        )
        for c in FEATURES
    ]
    top = F.array_max(F.array(*zs))
    return f.select(
        "sign",
        *FEATURES,
        top["z"].alias("score"),
        top["feature"].alias("top_feature"),
    )


ship_with_tasks(__name__)
