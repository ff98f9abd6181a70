"""Reports for sizing, charging and placing the fleet, and totals for dashboards.

Windows run only over rows that are already aggregated: seconds of a city's day, clock hours of a
zone, or the totals of one city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrace.functions import grid_cell
from velotrace.operators.reports import not_null_island, ride_distance, rides_of
from velotrace.operators.weather import transform_weather


def battery_drain_by_temperature(trips: DataFrame, weather_staging: DataFrame, band: int = 5) -> DataFrame:
    """Battery used per ride minute per city and temperature band of ``band`` degrees.

    ``band_low`` is null for rides whose day and city have no weather report or reports that
    disagree on the mean temperature.  Rides with an impossible battery level are left out.
    """
    reports = transform_weather(weather_staging).groupBy("dd", "city", "country").agg(
        F.min("temperature_avg").alias("low"),
        F.max("temperature_avg").alias("high"),
        F.count_if(F.col("temperature_avg").isNull()).alias("unknown"),
    )
    agreed = reports.where("low = high and unknown = 0").select(
        "dd", "city", "country", (F.floor(F.col("low") / band) * band).cast("int").alias("band_low")
    )
    rides = rides_of(trips).where("start_energy between 0 and 100 and end_energy between 0 and 100")
    used = rides.groupBy("city", "country", "dd").agg(
        F.count("*").alias("rides"), F.sum("time_diff").alias("seconds"), F.sum("energyLevel_diff").alias("gained")
    )
    return (
        used.join(agreed, ["dd", "city", "country"], "left")
        .groupBy("city", "country", "band_low")
        .agg(
            F.sum("rides").alias("rides"),
            (F.sum("seconds") / 60).alias("ride_minutes"),
            (F.lit(0.0) - F.sum("gained")).alias("energy_used"),
        )
        .withColumn("energy_per_minute", F.col("energy_used") / F.col("ride_minutes"))
    )


def battery_cycles(trips: DataFrame, least_gain: float = 10) -> DataFrame:
    """What each vehicle delivers between two recharges: rides, minutes, distance and battery used.

    A recharge is a charge or maintenance stop that gains ``least_gain`` points or more.  ``trips``
    are linked across midnight.  The windows hold one vehicle's trips, of which there are at most
    576 a day however many pings share its sign, since a trip lasts at least 150 seconds.
    """
    recharge = F.col("type").isin("charge", "maintenance") & (F.col("energyLevel_diff") >= least_gain)
    vehicle = Window.partitionBy("sign")
    numbered = trips.withColumn("recharges", F.count_if(recharge).over(vehicle)).withColumn(
        "cycle",
        F.count_if(recharge).over(vehicle.orderBy("end_time").rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
    )
    cycles = ride_distance(numbered).groupBy("sign", "cycle", "recharges").agg(
        F.count("*").alias("rides"),
        (F.sum("time_diff") / 60).alias("ride_minutes"),
        (F.sum("distance_m") / 1000).alias("ride_km"),
        (F.lit(0.0) - F.sum("energyLevel_diff")).alias("energy_used"),
    )
    return cycles.select(
        "sign", "cycle", "rides", "ride_minutes", "ride_km", "energy_used",
        F.try_divide("ride_km", "energy_used").alias("km_per_point"),
        ((F.col("cycle") > 0) & (F.col("cycle") < F.col("recharges"))).alias("complete"),
    )


def peak_concurrent_rides(trips: DataFrame) -> DataFrame:
    """The most rides under way in one second per city and day, when first and for how long.

    A ride counts from its start up to, but not including, its end.
    """
    place = ["city", "country", "dd"]
    changes = rides_of(trips).select(
        *place,
        F.inline(
            F.array(
                F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
                F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")),
            )
        ),
    )
    seconds = changes.groupBy(*place, "at").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy(*place).orderBy("at")
    levels = seconds.select(
        *place, "at", F.sum("change").over(in_order).alias("rides"), (F.lead("at").over(in_order) - F.col("at")).alias("lasts")
    )
    levels = levels.groupBy(*place, "rides").agg(F.min("at").alias("first"), F.sum("lasts").alias("seconds"))
    peak = levels.groupBy(*place).agg(F.max(F.struct("rides", "first", "seconds")).alias("peak"))
    return peak.select(
        *place,
        F.col("peak.rides").alias("peak_rides"),
        F.col("peak.first").alias("peak_time"),
        F.col("peak.seconds").alias("peak_seconds"),
    )


def zone_stockouts(staged: DataFrame, trips: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Clock hours without any vehicle in the zones where people start rides.

    The hours run from that of the first to that of the last staged ping of the whole table.
    """
    def cell(lat: str, lng: str) -> list:
        return [grid_cell(lat, cell_deg).alias("cell_lat"), grid_cell(lng, cell_deg).alias("cell_lng")]

    hour = F.floor(F.col("time") / 3600)
    first, last = staged.agg(F.min(hour), F.max(hour)).first()
    starts = not_null_island(rides_of(trips), "start_lat", "start_lng")
    starts = starts.groupBy(*cell("start_lat", "start_lng")).agg(F.count("*").alias("ride_starts"))
    seen = staged.select(*cell("lat", "lng"), hour.alias("hour")).distinct()
    before = F.lag("hour", 1).over(Window.partitionBy("cell_lat", "cell_lng").orderBy("hour"))
    seen = seen.withColumn("empty_before", F.col("hour") - F.coalesce(before, F.lit(first) - 1) - 1)
    zones = seen.groupBy("cell_lat", "cell_lng").agg(
        F.count("*").alias("served"),
        F.greatest(F.max("empty_before"), F.lit(last) - F.max("hour")).alias("longest_empty_hours"),
    )
    hours = F.lit(last) - F.lit(first) + 1
    return starts.join(zones, ["cell_lat", "cell_lng"]).select(
        "cell_lat",
        "cell_lng",
        "ride_starts",
        hours.cast("bigint").alias("hours"),
        (hours - F.col("served")).cast("bigint").alias("empty_hours"),
        F.col("longest_empty_hours").cast("bigint").alias("longest_empty_hours"),
    )


def dashboard_totals(trips: DataFrame) -> DataFrame:
    """Trip numbers and durations per city, country or everywhere, per type or all, per day or
    over all days; what a level leaves out is null.

    Spellings of a city that differ in case or outer spaces are one city, shown as most of its
    trips write it.
    """
    named = trips.withColumn("name", F.trim("city")).withColumn("city", F.lower("name"))
    levels = [
        [*place, *kind, *day]
        for place in (["country", "city"], ["country"], [])
        for kind in (["type"], [])
        for day in (["dd"], [])
    ]
    totals = named.groupingSets(levels, "country", "city", "type", "dd").agg(
        F.mode("name", True).alias("name"),
        F.count("*").alias("trips"),
        F.count_distinct("sign").alias("vehicles"),
        F.avg("time_diff").alias("avg_duration_s"),
        F.min("time_diff").cast("double").alias("min_duration_s"),
        F.max("time_diff").cast("double").alias("max_duration_s"),
    )
    overall = F.when(F.col("city").isNotNull() & F.col("type").isNull() & F.col("dd").isNull(), F.col("name"))
    name = F.max(overall).over(Window.partitionBy("country", "city"))
    return totals.withColumn("city", name).drop("name")
