"""Separating trackers that report under one shared factory sign.

Unconfigured trackers report the factory-default sign, so their pings interleave in one series
and their positions jump from device to device; trips derived from that series are wrong.  Each
ping still carries its vehicle's plate ``code``.  A sign is shared when its pings carry more than
one distinct code; its devices are then (sign, code).  A ping of a shared sign without a code is
given to the device whose mean position in the same sign, day and UTC hour lies nearest (all of
that hour's devices are candidates), or over the whole day when the hour has none.

The split is a handful of aggregations and joins keyed by sign, day and hour, so the hot sign
is spread over many groups.  A ping without a code meets the centres around it as one array, so
pairs of pings and devices are never rows.  Trips are then derived per device with the usual rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrace.functions import haversine_m, hour_of_day
from velotrace.operators.trips import extract_trips, with_deltas

CELL_DEGREES = 0.01


def shared_signs(staged: DataFrame) -> DataFrame:
    """Signs whose pings carry more than one distinct plate code, with that number."""
    return (
        staged.where(F.col("code").isNotNull())
        .groupBy("sign")
        .agg(F.count_distinct("code").alias("codes"))
        .where(F.col("codes") > 1)
    )


def _closest(centres: str) -> Column:
    """The centre nearest to a ping, as (metres, device)."""
    return F.array_min(
        F.transform(centres, lambda c: F.struct(haversine_m("lat", "lng", c["lat"], c["lng"]).alias("m"), c["device"].alias("device")))
    )


def _sure_metres() -> Column:
    """No centre outside a ping's own and the eight neighbouring cells is as near as this; null where cells can't tell."""
    lat = F.least(F.abs("lat").cast("double") + 2 * CELL_DEGREES, F.lit(90.0))
    width = haversine_m(lat, F.lit(0.0), lat, F.lit(CELL_DEGREES))
    return F.when((F.abs("lat") <= 90) & (F.abs("lng") <= 180 - 2 * CELL_DEGREES), 0.999 * width)


def fill_nearest(pings: DataFrame, coded: DataFrame, keys: list[str]) -> DataFrame:
    """Give pings without a ``device`` the one whose mean position within ``keys`` lies nearest, if there is any.

    Most find it among the centres of the cells around them; only the others are compared with all centres.
    """
    def cell(col: str) -> Column:
        return F.floor(F.col(col).cast("double") / CELL_DEGREES)

    centres = coded.groupBy(*keys, "device").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
    centres = centres.select(*keys, cell("lat").alias("_y"), cell("lng").alias("_x"), F.struct("lat", "lng", "device").alias("_c"))
    around = centres
    for c in ("_y", "_x"):
        around = around.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    near = around.groupBy(*keys, "_y", "_x").agg(F.collect_list("_c").alias("_near"))
    every = centres.groupBy(*keys).agg(F.collect_list("_c").alias("_every"))

    rows = pings.withColumn("_y", cell("lat")).withColumn("_x", cell("lng")).join(near, [*keys, "_y", "_x"], "left")
    rows = rows.withColumn("_best", F.when(F.col("device").isNull(), _closest("_near"))).drop("_near", "_y", "_x")
    sure = F.when(F.col("_best.m") < _sure_metres(), F.col("_best.device"))
    rows = rows.withColumn("device", F.coalesce("device", sure)).drop("_best").join(every, keys, "left")
    return rows.withColumn("device", F.coalesce("device", _closest("_every")["device"])).drop("_every")


def split_devices(staged: DataFrame) -> DataFrame:
    """Staged pings with ``device``: the sign itself, or sign/code for a shared sign.

    Adds ``assigned`` ('code', 'hour', 'day' or 'own') telling how the device was chosen.
    """
    shared = shared_signs(staged).select("sign", F.lit(True).alias("_shared"))
    p = staged.join(shared, "sign", "left").withColumn("hour", hour_of_day("time"))
    own = p.where(F.col("_shared").isNull()).withColumn("device", F.col("sign")).withColumn(
        "assigned", F.lit("own")
    )
    sp = p.where(F.col("_shared"))
    coded = sp.where(F.col("code").isNotNull()).withColumn(
        "device", F.concat_ws("/", "sign", "code")
    ).withColumn("assigned", F.lit("code"))
    loose = sp.where(F.col("code").isNull()).withColumn("device", F.lit(None).cast("string"))
    loose = fill_nearest(loose, coded, ["sign", "dd", "hour"]).withColumn(
        "assigned", F.when(F.col("device").isNotNull(), "hour")
    )
    loose = fill_nearest(loose, coded, ["sign", "dd"]).withColumn(
        "assigned", F.coalesce("assigned", F.when(F.col("device").isNotNull(), "day"), F.lit("none"))
    ).withColumn("device", F.coalesce("device", "sign"))
    cols = [c for c in own.columns if c not in ("_shared",)]
    return own.select(*cols).unionByName(coded.select(*cols)).unionByName(loose.select(*cols))


def device_summary(staged: DataFrame, max_speed_kmh: float = 45.0) -> DataFrame:
    """Per device of a shared sign: pings, how they were assigned, span, trips derived on the
    device's own series and the share of impossible moves before and after the split."""
    split = split_devices(staged).where(F.col("assigned") != "own").checkpoint()

    def fast_share(df: DataFrame, key: str) -> DataFrame:
        d = with_deltas(df.withColumn("sign", F.col(key))).where(F.col("time_diff") > 0)
        dist = haversine_m("prev.lat", "prev.lng", "lat", "lng")
        return d.groupBy("sign").agg(
            F.avg((dist / F.col("time_diff") * 3.6 > max_speed_kmh).cast("double")).alias("share")
        )

    before = fast_share(split, "sign").select(
        F.col("sign").alias("_s"), F.col("share").alias("fast_moves_share_shared")
    )
    after = fast_share(split, "device").select(
        F.col("sign").alias("device"), F.col("share").alias("fast_moves_share_device")
    )
    t = extract_trips(split.withColumn("sign", F.col("device"))).groupBy(
        F.col("sign").alias("device")
    ).agg(
        F.count_if(F.col("type") == "ride").alias("rides"),
        F.count_if(F.col("type") == "charge").alias("charges"),
        F.count_if(F.col("type") == "maintenance").alias("maintenances"),
    )
    g = split.groupBy("sign", "device").agg(
        F.count("*").alias("pings"),
        F.count_if(F.col("assigned") != "code").alias("assigned_by_position"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.mode("city").alias("city"),
    )
    return (
        g.join(t, "device", "left")
        .join(after, "device", "left")
        .join(before, g["sign"] == before["_s"], "left")
        .select(
            "sign",
            "device",
            "city",
            "pings",
            "assigned_by_position",
            "first_time",
            "last_time",
            F.coalesce("rides", F.lit(0)).alias("rides"),
            F.coalesce("charges", F.lit(0)).alias("charges"),
            F.coalesce("maintenances", F.lit(0)).alias("maintenances"),
            "fast_moves_share_shared",
            "fast_moves_share_device",
        )
    )
