"""How long vehicles run between maintenance stops, to plan workshop capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrace.operators.city_models import FACTORY_SIGN


def time_to_maintenance(staged: DataFrame, trips: DataFrame, leave_out: str = FACTORY_SIGN) -> DataFrame:
    """Share of each model's vehicles still running after so many hours without a maintenance stop.

    A run starts when a stop ends and lasts until the vehicle's next stop.  Vehicles still running count
    until their last ping, so that young fleets don't look short-lived.  ``trips`` are linked across
    midnight; ``leave_out`` is an id that many trackers share.  The windows hold one vehicle's stops, each
    hours long, or one model's whole hours.
    """
    stops = trips.where((F.col("type") == "maintenance") & (F.col("sign") != leave_out))
    next_stop = F.lead("start_time").over(Window.partitionBy("sign").orderBy("end_time"))
    last = staged.where(F.col("sign") != leave_out).groupBy("sign").agg(F.max("time").alias("last_seen"))
    runs = stops.select("sign", "model", "end_time", next_stop.alias("next_stop")).join(last, "sign")
    seconds = F.coalesce("next_stop", "last_seen") - F.col("end_time")
    lengths = runs.groupBy("model", F.floor(seconds / 3600).alias("hours")).agg(
        F.count("*").alias("runs"), F.count("next_stop").alias("stops")
    )
    as_long = Window.partitionBy("model").orderBy(F.desc("hours"))
    up_to = Window.partitionBy("model").orderBy("hours")
    ended = lengths.withColumn("at_risk", F.sum("runs").over(as_long)).where("stops > 0")
    return ended.select(
        "model", "hours", "at_risk", "stops",
        F.product(1 - F.col("stops") / F.col("at_risk")).over(up_to).alias("share_running"),
    )
