"""Fleet reports built from staged pings and derived trips.

Every report is a composition of projections, aggregations and small joins.  Aggregations are
combined inside each task before they shuffle, and the only windows run over already
aggregated rows whose number per group is bounded by the calendar or by distinct values (days
per city, distinct gap lengths per vehicle-day), never over raw pings of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrace import schemas
from velotrace.functions import grid_cell, haversine_m, hour_of_day
from velotrace.operators.series import with_last_marker
from velotrace.operators.trips import ORDER, with_deltas
from velotrace.operators.weather import single_weather_days

FILE_DAY = r"landing/pings/(\d{4}-\d{2}-\d{2})/"


def rides_of(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("type") == "ride")


def not_null_island(df: DataFrame, lat: str = "lat", lng: str = "lng") -> DataFrame:
    return df.where(~((F.col(lat) == 0) & (F.col(lng) == 0)))


# ----- delivery and data-quality reports ---------------------------------------------------


def file_day(col: str = "src_file"):
    return F.regexp_extract(F.col(col), FILE_DAY, 1)


def late_pings(delivered: DataFrame) -> DataFrame:
    """Rows delivered in a file of another day than their own, per file and day."""
    d = delivered.withColumn("_fday", file_day()).where(F.col("dd") != F.col("_fday"))
    return d.groupBy("src_file", "dd").agg(
        F.count("*").alias("rows"),
        F.count_distinct("sign").alias("signs"),
        F.datediff(F.to_date(F.first("_fday")), F.to_date("dd")).cast("int").alias("lag_days"),
    )


def duplicate_pings(delivered: DataFrame) -> DataFrame:
    """Vehicle-second keys reported more than once: exact re-sends vs conflicting readings."""
    allcols = F.struct(*[F.col(c) for c in schemas.DELIVERED_PING_COLUMNS])
    g = (
        delivered.where(F.col("sign").isNotNull())
        .groupBy("sign", "time")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(allcols).alias("distinct_rows"),
            F.sort_array(F.collect_set("energyLevel")).alias("energy_levels"),
        )
    )
    return g.where(F.col("rows") > 1)


def dedup_pings(delivered: DataFrame) -> DataFrame:
    """One copy of every distinct delivered row (all columns compared).

    Few rows have a copy, so they are dealt by their line first: a task then compares its share of
    a shuffle instead of filling its memory with the rows of a whole input split.
    """
    return delivered.select(*schemas.DELIVERED_PING_COLUMNS).repartition("src_file", "src_line").distinct()


def invalid_energy(delivered: DataFrame) -> DataFrame:
    """Delivered lines whose battery level is missing or outside 0-100."""
    e = F.col("energyLevel")
    return (
        delivered.where(e.isNull() | (e < 0) | (e > 100))
        .select("src_file", "src_line", "sign", "dd", "time", "energyLevel")
        .dropDuplicates(["src_file", "src_line"])
    )


def coordinate_outliers(staged: DataFrame, max_deg: float = 0.5) -> DataFrame:
    """Staged pings at (0, 0) ('zero') or more than ``max_deg`` from their city's centre."""
    centres = (
        not_null_island(staged)
        .groupBy("city", "country")
        .agg(F.avg("lat").alias("_clat"), F.avg("lng").alias("_clng"))
    )
    # One row per city, so the pings stay where they are.
    p = staged.join(F.broadcast(centres), on=["city", "country"], how="left")
    zero = (F.col("lat") == 0) & (F.col("lng") == 0)
    far = (F.abs(F.col("lat").cast("double") - F.col("_clat")) > max_deg) | (
        F.abs(F.col("lng").cast("double") - F.col("_clng")) > max_deg
    )
    kind = F.when(zero, "zero").when(far, "far")
    return (
        p.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("src_file", "src_line", "sign", "city", "lat", "lng", "kind")
        .dropDuplicates(["src_file", "src_line"])
    )


def weather_duplicate_keys(weather_staging: DataFrame) -> DataFrame:
    """Weather keys (date, city, country) with more than one row."""
    values = F.struct("temperature_min", "temperature_max", "rain", "humidity")
    g = weather_staging.groupBy("date", "city", "country").agg(
        F.count("*").alias("rows"), F.count_distinct(values).alias("distinct_rows")
    )
    return g.where(F.col("rows") > 1)


# ----- ping series reports ------------------------------------------------------------------


def gap_bucket():
    td = F.col("time_diff")
    return (
        F.when(td < 150, "0-149")
        .when(td < 600, "150-599")
        .when(td < 3600, "600-3599")
        .when(td < 18000, "3600-17999")
        .otherwise("18000+")
    )


def gap_histogram(staged: DataFrame) -> DataFrame:
    """Counts of gaps between consecutive pings per city, day and length bucket."""
    d = with_deltas(staged).where(F.col("time_diff").isNotNull())
    return (
        d.withColumn("bucket", gap_bucket())
        .groupBy("city", "country", "dd", "bucket")
        .agg(F.count("*").alias("gaps"), F.count_distinct("sign").alias("vehicles"))
    )


def cadence_stats(staged: DataFrame) -> DataFrame:
    """Per vehicle and day: number of gaps, smallest, lower median and largest gap.

    The exact lower median comes from a frequency table of gap lengths: gaps are whole seconds
    within one day, so a vehicle-day has at most 86,400 distinct lengths however many pings it
    sends.  A running count over that table finds the first length whose cumulative count
    reaches (n + 1) div 2.
    """
    d = with_deltas(staged).where(F.col("time_diff").isNotNull())
    freq = d.groupBy("sign", "dd", "time_diff").agg(F.count("*").alias("_n"))
    w = Window.partitionBy("sign", "dd").orderBy("time_diff").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    wt = Window.partitionBy("sign", "dd")
    f = (
        freq.withColumn("_cum", F.sum("_n").over(w))
        .withColumn("gaps", F.sum("_n").over(wt))
        .withColumn("_k", F.expr("(gaps + 1) div 2"))
    )
    return f.groupBy("sign", "dd").agg(
        F.first("gaps").alias("gaps"),
        F.min("time_diff").alias("min_gap"),
        F.min(F.when(F.col("_cum") >= F.col("_k"), F.col("time_diff"))).alias("median_gap"),
        F.max("time_diff").alias("max_gap"),
    )


def visibility_sessions(staged: DataFrame, min_gap: int = 150) -> DataFrame:
    """Runs of pings per vehicle and day without a gap of ``min_gap`` seconds or more."""
    d = with_deltas(staged, keep_slice=True).drop("prev")
    start = F.col("time_diff").isNull() | (F.col("time_diff") >= min_gap)
    s = with_last_marker(
        d, ["dd", "sign"], ORDER, marker=start, value=F.col("time"), out="session_start"
    )
    o = F.struct(*[F.col(c) for c in ORDER])
    return s.groupBy("sign", "dd", "session_start").agg(
        F.max("time").alias("session_end"),
        F.count("*").alias("pings"),
        F.min(o)["energyLevel"].alias("start_energy"),
        F.max(o)["energyLevel"].alias("end_energy"),
    )


def last_ping_per_day(staged: DataFrame) -> DataFrame:
    """Final state of each vehicle-day: its last ping in (time, level, lat, lng) order.

    A max over a struct led by the order columns: an aggregation with map-side combine
    rather than a window over each vehicle-day.
    """
    o = F.struct(*[F.col(c) for c in ORDER], "city", "country")
    g = staged.groupBy("sign", "dd").agg(F.max(o).alias("_last"))
    return g.select(
        "sign",
        "dd",
        F.col("_last.city").alias("city"),
        F.col("_last.country").alias("country"),
        F.col("_last.time").alias("last_time"),
        F.col("_last.energyLevel").alias("energyLevel"),
        F.col("_last.lat").alias("lat"),
        F.col("_last.lng").alias("lng"),
    )


def low_battery(staged: DataFrame, threshold: int = 20) -> DataFrame:
    """Vehicle-days whose last ping shows a battery level below ``threshold``."""
    return last_ping_per_day(staged).where(F.col("energyLevel") < threshold)


def stuck_vehicles(staged: DataFrame, min_days: int = 2, tolerance: float = 0.0005) -> DataFrame:
    """Vehicles seen on at least ``min_days`` days whose position never moved."""
    p = not_null_island(staged)
    g = p.groupBy("sign").agg(
        F.count_distinct("dd").alias("days"),
        F.count("*").alias("pings"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        (F.max("lat").cast("double") - F.min("lat").cast("double")).alias("_dlat"),
        (F.max("lng").cast("double") - F.min("lng").cast("double")).alias("_dlng"),
    )
    stuck = g.where(
        (F.col("days") >= min_days) & (F.col("_dlat") < tolerance) & (F.col("_dlng") < tolerance)
    )
    cities = (
        p.groupBy("sign", "city")
        .agg(F.count("*").alias("_n"))
        .groupBy("sign")
        .agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col("city"))).alias("_top"))
    )
    return stuck.join(cities, "sign").select(
        "sign", F.col("_top.city").alias("city"), "days", "pings", "first_time", "last_time"
    )


def fleet_availability(staged: DataFrame) -> DataFrame:
    """Visible vehicles, ping volume and mean battery per city, day and UTC hour."""
    return (
        staged.withColumn("hour", hour_of_day("time"))
        .groupBy("city", "country", "dd", "hour")
        .agg(
            F.count_distinct("sign").alias("vehicles"),
            F.count("*").alias("pings"),
            F.avg("energyLevel").alias("avg_energy"),
        )
    )


def parking_density(staged: DataFrame, cell_deg: float = 0.001) -> DataFrame:
    """Distinct vehicles and pings per grid cell and UTC hour."""
    return (
        not_null_island(staged)
        .withColumn("hour", hour_of_day("time"))
        .withColumn("cell_lat", grid_cell("lat", cell_deg))
        .withColumn("cell_lng", grid_cell("lng", cell_deg))
        .groupBy("city", "country", "dd", "hour", "cell_lat", "cell_lng")
        .agg(F.count_distinct("sign").alias("vehicles"), F.count("*").alias("pings"))
    )


# ----- trip reports -------------------------------------------------------------------------


def hourly_ride_demand(trips: DataFrame) -> DataFrame:
    """Rides per city, day and UTC start hour, with vehicles used and mean duration."""
    return (
        rides_of(trips)
        .withColumn("hour", hour_of_day("start_time"))
        .groupBy("city", "country", "dd", "hour")
        .agg(
            F.count("*").alias("rides"),
            F.count_distinct("sign").alias("vehicles"),
            F.avg("time_diff").alias("avg_duration_s"),
        )
    )


def vehicle_daily_utilization(staged: DataFrame, trips: DataFrame) -> DataFrame:
    """Per vehicle and day: pings, visible span, trips of each type and riding share."""
    p = staged.groupBy("sign", "dd").agg(
        F.count("*").alias("pings"),
        F.min("time").alias("first_ping"),
        F.max("time").alias("last_ping"),
    )
    t = trips.groupBy("sign", "dd").agg(
        F.count_if(F.col("type") == "ride").alias("rides"),
        F.count_if(F.col("type") == "charge").alias("charges"),
        F.count_if(F.col("type") == "maintenance").alias("maintenances"),
        F.sum(F.when(F.col("type") == "ride", F.col("time_diff"))).cast("bigint").alias("_rs"),
    )
    j = p.join(t, ["sign", "dd"], "left")
    ride_s = F.coalesce(F.col("_rs"), F.lit(0)).cast("bigint")
    return j.select(
        "sign",
        "dd",
        "pings",
        "first_ping",
        "last_ping",
        F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
        F.coalesce("charges", F.lit(0)).cast("bigint").alias("charges"),
        F.coalesce("maintenances", F.lit(0)).cast("bigint").alias("maintenances"),
        ride_s.alias("ride_seconds"),
        (ride_s / F.lit(86400.0)).alias("rented_share"),
    )


def energy_per_ride_minute(trips: DataFrame) -> DataFrame:
    """Battery used per minute of riding, per vehicle model (null models grouped)."""
    g = rides_of(trips).groupBy("model").agg(
        F.count("*").alias("rides"),
        (F.sum(F.col("time_diff").cast("double")) / 60.0).alias("ride_minutes"),
        (-F.sum(F.col("energyLevel_diff").cast("double"))).alias("energy_used"),
    )
    return g.withColumn("energy_per_minute", F.try_divide("energy_used", "ride_minutes"))


def ride_od_matrix(trips: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Rides between origin and destination grid cells per city."""
    r = rides_of(trips)
    return r.groupBy(
        "city",
        "country",
        grid_cell("start_lat", cell_deg).alias("start_cell_lat"),
        grid_cell("start_lng", cell_deg).alias("start_cell_lng"),
        grid_cell("end_lat", cell_deg).alias("end_cell_lat"),
        grid_cell("end_lng", cell_deg).alias("end_cell_lng"),
    ).agg(F.count("*").alias("rides"), F.avg("time_diff").alias("avg_duration_s"))


def ride_distance(trips: DataFrame) -> DataFrame:
    return rides_of(trips).withColumn(
        "distance_m", haversine_m("start_lat", "start_lng", "end_lat", "end_lng")
    )


def ride_distance_stats(trips: DataFrame) -> DataFrame:
    """Straight-line ride distances per city and day: total, mean and longest."""
    return (
        ride_distance(trips)
        .groupBy("city", "country", "dd")
        .agg(
            F.count("*").alias("rides"),
            (F.sum("distance_m") / 1000.0).alias("total_km"),
            F.avg("distance_m").alias("avg_m"),
            F.max("distance_m").alias("max_m"),
        )
    )


def ride_speed_outliers(trips: DataFrame, limit_kmh: float = 45.0) -> DataFrame:
    """Rides whose straight-line speed exceeds ``limit_kmh``."""
    r = ride_distance(trips).withColumn(
        "speed_kmh", F.col("distance_m") / F.col("time_diff").cast("double") * 3.6
    )
    return r.where(F.col("speed_kmh") > limit_kmh).select(
        "sign", "end_time", "dd", "city", "distance_m", "speed_kmh"
    )


def cell_net_flow(trips: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Ride ends minus ride starts per grid cell and day."""
    r = rides_of(trips)
    pts = r.select(
        "city",
        "country",
        "dd",
        F.inline(
            F.array(
                F.struct(
                    F.lit(1).alias("s"),
                    grid_cell("start_lat", cell_deg).alias("cell_lat"),
                    grid_cell("start_lng", cell_deg).alias("cell_lng"),
                ),
                F.struct(
                    F.lit(0).alias("s"),
                    grid_cell("end_lat", cell_deg).alias("cell_lat"),
                    grid_cell("end_lng", cell_deg).alias("cell_lng"),
                ),
            )
        ),
    )
    g = pts.groupBy("city", "country", "dd", "cell_lat", "cell_lng").agg(
        F.count_if(F.col("s") == 1).alias("starts"), F.count_if(F.col("s") == 0).alias("ends")
    )
    return g.withColumn("net", F.col("ends") - F.col("starts"))


def maintenance_frequency(staged: DataFrame, trips: DataFrame) -> DataFrame:
    """Per vehicle: days seen, maintenance stops, their total time and the latest end."""
    days = staged.groupBy("sign").agg(F.count_distinct("dd").alias("days"))
    m = (
        trips.where(F.col("type") == "maintenance")
        .groupBy("sign")
        .agg(
            F.count("*").alias("maintenances"),
            F.sum("time_diff").cast("bigint").alias("maintenance_seconds"),
            F.max("end_time").alias("last_maintenance_end"),
        )
    )
    j = days.join(m, "sign", "left")
    return j.select(
        "sign",
        "days",
        F.coalesce("maintenances", F.lit(0)).cast("bigint").alias("maintenances"),
        F.coalesce("maintenance_seconds", F.lit(0)).cast("bigint").alias("maintenance_seconds"),
        "last_maintenance_end",
    )


def provider_model_breakdown(trips: DataFrame) -> DataFrame:
    """Trips by provider, manufacturer, model and type over the whole period."""
    return trips.groupBy("provider", "manufacturer", "model", "type").agg(
        F.count("*").alias("trips"),
        F.count_distinct("sign").alias("vehicles"),
        F.avg("time_diff").alias("avg_duration_s"),
        F.avg("energyLevel_diff").alias("avg_energy_change"),
    )


def monthly_trip_rollup(trips: DataFrame) -> DataFrame:
    """Monthly trip metrics per city, country and type (vehicles distinct over the month)."""
    return trips.groupBy("city", "country", "type", "mm").agg(
        F.count_distinct("dd").alias("days"),
        F.count("*").alias("trips"),
        F.count_distinct("sign").alias("vehicles"),
        F.avg("time_diff").alias("avg_duration_s"),
        F.sum(F.col("time_diff").cast("double")).alias("total_duration_s"),
    )


def rides_per_city_day(staged: DataFrame, trips: DataFrame) -> DataFrame:
    """Every (dd, city, country) with staged pings and its ride count (0 when none)."""
    days = staged.select("dd", "city", "country").distinct()
    rides = rides_of(trips).groupBy("dd", "city", "country").agg(F.count("*").alias("_r"))
    return days.join(rides, ["dd", "city", "country"], "left").withColumn(
        "rides", F.coalesce("_r", F.lit(0)).cast("bigint")
    ).drop("_r")


def rolling_7day_rides(staged: DataFrame, trips: DataFrame) -> DataFrame:
    """Daily rides per city with the total of the trailing seven calendar days."""
    d = rides_per_city_day(staged, trips).withColumn(
        "_day", F.unix_date(F.to_date("dd"))
    )
    w = Window.partitionBy("city", "country").orderBy("_day").rangeBetween(-6, 0)
    return d.withColumn("rides_7d", F.sum("rides").over(w)).select(
        "city", "country", "dd", "rides", "rides_7d"
    )


def weather_points(staged: DataFrame, trips: DataFrame, weather_staging: DataFrame) -> DataFrame:
    """City-days with staged pings and exactly one distinct weather row: rides and weather."""
    return rides_per_city_day(staged, trips).join(
        single_weather_days(weather_staging), ["dd", "city", "country"], "inner"
    )


def weather_correlation(staged: DataFrame, trips: DataFrame, weather_staging: DataFrame):
    """Pearson correlation of daily rides with temperature, rain and humidity, per city."""
    pts = weather_points(staged, trips, weather_staging).select(
        "city",
        "country",
        F.col("rides").cast("double").alias("y"),
        F.col("temperature_avg").cast("double").alias("t"),
        F.col("rain").cast("double").alias("r"),
        F.col("humidity").cast("double").alias("h"),
    )

    def r(x):
        return F.try_divide(F.covar_samp("y", x), F.stddev_samp("y") * F.stddev_samp(x))

    g = pts.groupBy("city", "country").agg(
        F.count("*").alias("days"),
        r("t").alias("r_temperature"),
        r("r").alias("r_rain"),
        r("h").alias("r_humidity"),
    )
    many = F.col("days") >= 2
    return g.select(
        "city",
        "country",
        "days",
        *[F.when(many, F.col(c)).alias(c) for c in ("r_temperature", "r_rain", "r_humidity")],
    )


def weather_type_ride_rates(staged: DataFrame, trips: DataFrame, weather_staging: DataFrame):
    """Rides per visible vehicle under each weather label."""
    vehicles = staged.groupBy("dd", "city", "country").agg(
        F.count_distinct("sign").alias("vehicles")
    )
    pts = weather_points(staged, trips, weather_staging).join(
        vehicles, ["dd", "city", "country"], "inner"
    )
    g = pts.groupBy("weather_type").agg(
        F.count("*").alias("city_days"),
        F.sum("rides").cast("bigint").alias("rides"),
        F.sum("vehicles").cast("bigint").alias("vehicles"),
    )
    return g.withColumn("rides_per_vehicle", F.try_divide(F.col("rides"), F.col("vehicles")))


def charge_session_stats(trips: DataFrame) -> DataFrame:
    """Charge stops per city and day: count, battery gained, mean duration and gain per hour."""
    c = trips.where(F.col("type") == "charge")
    g = c.groupBy("city", "country", "dd").agg(
        F.count("*").alias("charges"),
        F.count_distinct("sign").alias("vehicles"),
        F.sum(F.col("energyLevel_diff").cast("double")).alias("energy_gained"),
        F.avg(F.col("energyLevel_diff").cast("double")).alias("avg_gain"),
        F.avg(F.col("time_diff").cast("double")).alias("avg_duration_s"),
        F.sum(F.col("time_diff").cast("double")).alias("_s"),
    )
    return g.withColumn(
        "gain_per_hour", F.try_divide(F.col("energy_gained"), F.col("_s") / 3600.0)
    ).drop("_s")


def idle_vehicle_days(staged: DataFrame, trips: DataFrame, min_span_s: int = 21600) -> DataFrame:
    """Vehicle-days visible for at least ``min_span_s`` seconds without a single ride: the
    candidates for moving to a busier spot.  City and country are those of the day's last
    ping."""
    last = last_ping_per_day(staged).select("sign", "dd", "city", "country")
    p = staged.groupBy("sign", "dd").agg(
        F.count("*").alias("pings"), F.min("time").alias("first_ping"), F.max("time").alias("last_ping")
    )
    rides = rides_of(trips).select("sign", "dd").distinct()
    idle = (
        p.withColumn("span_s", F.col("last_ping") - F.col("first_ping"))
        .where(F.col("span_s") >= min_span_s)
        .join(rides, ["sign", "dd"], "left_anti")
    )
    return idle.join(last, ["sign", "dd"]).select(
        "sign", "dd", "city", "country", "pings", "first_ping", "last_ping", "span_s"
    )


def ride_duration_by_weather(
    staged: DataFrame, trips: DataFrame, weather_staging: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Ride durations per city and weather label: rides, mean and approximate quartiles.

    Rides are matched to the single distinct weather row of their day and city (days with
    conflicting or missing weather are left out, as in the correlation analysis).
    """
    wx = single_weather_days(weather_staging).select("dd", "city", "country", "weather_type")
    r = rides_of(trips).join(wx, ["dd", "city", "country"], "inner")
    g = r.groupBy("city", "country", "weather_type").agg(
        F.count("*").alias("rides"),
        F.count_distinct("dd").alias("days"),
        F.avg(F.col("time_diff").cast("double")).alias("avg_duration_s"),
        F.percentile_approx(F.col("time_diff").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select(
        "city", "country", "weather_type", "rides", "days", "avg_duration_s",
        F.col("_q")[0].alias("p25_s"), F.col("_q")[1].alias("p50_s"), F.col("_q")[2].alias("p75_s"),
    )
