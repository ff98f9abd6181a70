"""Runnable reports over a data folder holding ``scooter_pings`` and ``weather_days``.

Each function takes a session and the folder and returns a lazy DataFrame.  Iterative reports
checkpoint into the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from velotrace.operators import (
    approx, city_models, devices, fleet, models, publishing, rebalancing, reports, spatial, staging, summaries, trips, workshop,
)
from velotrace.plans.trip_jobs import all_trips, staged
from velotrace.session import checkpoint_root, fresh_dir, stored
from velotrace.sources import tables

log = logging.getLogger(__name__)


def _delivered(spark, data_dir):
    return tables.read_delivered_pings(spark, data_dir)


def _weather(spark, data_dir):
    return tables.read_weather_days(spark, data_dir)


def quarantine_bad_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of delivered lines that break a staging constraint, with the first broken
    rule; the other rows go to staging unchanged."""
    delivered = _delivered(spark, data_dir)
    stored(spark, staging.staged_pings(delivered), "ping_staging")
    return stored(spark, staging.rejected_pings(delivered), "ping_quarantine")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging column: nulls and values over the declared byte width."""
    return staging.constraint_violations(_delivered(spark, data_dir))


def weather_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather keys reported more than once."""
    return reports.weather_duplicate_keys(_weather(spark, data_dir))


def late_pings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings delivered in a file of another day than their own."""
    return reports.late_pings(_delivered(spark, data_dir))


def duplicate_pings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-second keys reported more than once."""
    return reports.duplicate_pings(_delivered(spark, data_dir))


def ping_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pings without exact re-sends."""
    return reports.dedup_pings(_delivered(spark, data_dir))


def invalid_energy_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery readings that are missing or outside 0-100."""
    return reports.invalid_energy(_delivered(spark, data_dir))


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings at (0, 0) or far from their city's centre."""
    return reports.coordinate_outliers(staged(spark, data_dir))


def frequent_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest ride start and end cells per city."""
    return spatial.frequent_endpoints(all_trips(spark, data_dir))


def approx_top_endpoint_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells holding at least 1% of a city's ride starts or ends."""
    return spatial.heavy_endpoint_cells(all_trips(spark, data_dir))


def endpoint_cell_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy ride-endpoint cells grouped into connected hot zones."""
    checkpoint_root(spark)
    return spatial.endpoint_zones(all_trips(spark, data_dir))


def charge_spot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means spots where charged vehicles reappear, per city."""
    checkpoint_root(spark)
    return spatial.charge_spot_clusters(all_trips(spark, data_dir))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily rides with temperature, rain and humidity per city."""
    return reports.weather_correlation(
        staged(spark, data_dir), all_trips(spark, data_dir), _weather(spark, data_dir)
    )


def ride_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city least-squares model of daily rides on weather."""
    return models.ride_demand_forecast(
        staged(spark, data_dir), all_trips(spark, data_dir), _weather(spark, data_dir)
    )


def weather_type_ride_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per visible vehicle under each weather label."""
    return reports.weather_type_ride_rates(
        staged(spark, data_dir), all_trips(spark, data_dir), _weather(spark, data_dir)
    )


def hourly_ride_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per city, day and start hour."""
    return reports.hourly_ride_demand(all_trips(spark, data_dir))


def vehicle_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and day: pings, span, trips and riding share."""
    return reports.vehicle_daily_utilization(staged(spark, data_dir), all_trips(spark, data_dir))


def fleet_availability_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible vehicles, pings and mean battery per city and hour."""
    return reports.fleet_availability(staged(spark, data_dir))


def low_battery_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-days ending below 20% battery."""
    return reports.low_battery(staged(spark, data_dir))


def energy_per_ride_minute_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery used per minute of riding, per model."""
    return reports.energy_per_ride_minute(all_trips(spark, data_dir))


def ride_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides between 0.01-degree origin and destination cells."""
    return reports.ride_od_matrix(all_trips(spark, data_dir))


def ride_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line ride distances per city and day."""
    return reports.ride_distance_stats(all_trips(spark, data_dir))


def ride_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides faster than 45 km/h in a straight line."""
    return reports.ride_speed_outliers(all_trips(spark, data_dir))


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride ends minus starts per cell and day."""
    return reports.cell_net_flow(all_trips(spark, data_dir))


def ping_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap length distribution per city and day."""
    return reports.gap_histogram(staged(spark, data_dir))


def ping_cadence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and day: gap count, min, lower median and max."""
    return reports.cadence_stats(staged(spark, data_dir))


def stuck_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles seen on several days that never moved."""
    return reports.stuck_vehicles(staged(spark, data_dir))


def maintenance_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: maintenance stops, their total time and the latest."""
    return reports.maintenance_frequency(staged(spark, data_dir), all_trips(spark, data_dir))


def rolling_7day_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rides per city with the trailing seven-day total."""
    return reports.rolling_7day_rides(staged(spark, data_dir), all_trips(spark, data_dir))


def provider_model_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by provider, manufacturer, model and type."""
    return reports.provider_model_breakdown(all_trips(spark, data_dir))


def parking_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vehicles per 0.001-degree cell and hour."""
    return reports.parking_density(staged(spark, data_dir))


def monthly_trip_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trip metrics per city and type."""
    return reports.monthly_trip_rollup(all_trips(spark, data_dir))


def visibility_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of continuous visibility per vehicle and day."""
    return reports.visibility_sessions(staged(spark, data_dir))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per city and day."""
    return approx.approx_distinct_vehicles(staged(spark, data_dir))


def approx_ride_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ride duration percentiles per city and day."""
    return approx.approx_ride_duration_quantiles(all_trips(spark, data_dir))


def vehicle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust anomaly score per vehicle from drain, cadence and move features."""
    checkpoint_root(spark)
    return models.vehicle_anomaly_scores(staged(spark, data_dir))


def shared_sign_device_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices found behind shared factory signs, with their trips and move plausibility."""
    checkpoint_root(spark)
    return devices.device_summary(staged(spark, data_dir))


def charge_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge stops per city and day with battery gained and gain per hour."""
    return reports.charge_session_stats(all_trips(spark, data_dir))


def idle_vehicle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-days visible for six hours or more without a ride."""
    return reports.idle_vehicle_days(staged(spark, data_dir), all_trips(spark, data_dir))


def ride_duration_by_weather_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride durations per city under each weather label."""
    return reports.ride_duration_by_weather(
        staged(spark, data_dir), all_trips(spark, data_dir), _weather(spark, data_dir)
    )


def battery_drain_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery used per ride minute per city and five-degree temperature band."""
    return fleet.battery_drain_by_temperature(all_trips(spark, data_dir), _weather(spark, data_dir))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most vehicles rented at the same moment per city and day."""
    return fleet.peak_concurrent_rides(all_trips(spark, data_dir))


def zone_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours without a vehicle in the zones where rides start."""
    return fleet.zone_stockouts(staged(spark, data_dir), all_trips(spark, data_dir))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip numbers and durations at every level of place, type and time."""
    return fleet.dashboard_totals(all_trips(spark, data_dir))


def battery_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, distance and battery used between two recharges of a vehicle, to find worn batteries."""
    sound = staged(spark, data_dir).where("energyLevel between 0 and 100 and not (lat = 0 and lng = 0)")
    return fleet.battery_cycles(trips.extract_trips(sound, per_day=False))


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles to drive back each day, from cells that rides filled to the nearest they emptied."""
    return rebalancing.rebalancing_plan(all_trips(spark, data_dir))


def vehicles_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles of any period and their change since the period before, from stored daily summaries."""
    path = f"{fresh_dir(spark, 'summaries')}/daily_vehicles"
    pings = staged(spark, data_dir)
    days = sorted(r["dd"] for r in pings.select("dd").distinct().collect())
    tables.replace_days(spark, summaries.daily_vehicles(pings), path, summaries.SUMMARY_SCHEMA, days)
    stored_days = tables.read_table(spark, path, summaries.SUMMARY_SCHEMA)
    return summaries.vehicles_by_period(stored_days, min(days, default=""), max(days, default=""))


def busiest_cells_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest ride start and end cells of every period, from stored daily summaries."""
    path = f"{fresh_dir(spark, 'summaries')}/daily_cells"
    rides = stored(spark, spatial.endpoints(all_trips(spark, data_dir), 0.01, also=("dd",)), "endpoints")
    days = sorted(r["dd"] for r in rides.select("dd").distinct().collect())
    tables.replace_days(spark, summaries.daily_cells(rides), path, summaries.CELL_SCHEMA, days)
    each = [(a, b, d) for i, a in enumerate(days) for j, b in enumerate(days[i:], i) for d in days[i : j + 1]]
    periods = spark.createDataFrame(each, "first_day string, last_day string, dd string")
    return summaries.busiest_by_period(tables.read_table(spark, path, summaries.CELL_SCHEMA), periods)


def fleet_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where vehicles pile up in the long run if mostly the riders move them."""
    return city_models.fleet_drift(all_trips(spark, data_dir))


def gap_limits_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested ride and maintenance limits per city, from the lengths of its gaps."""
    return city_models.gap_limits(staged(spark, data_dir))


def weather_correlation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of daily rides with the weather and how likely chance alone gives them."""
    return city_models.weather_significance(staged(spark, data_dir), all_trips(spark, data_dir), _weather(spark, data_dir))


def time_to_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each model's vehicles still running after so many hours without a maintenance stop."""
    pings = staged(spark, data_dir)
    return workshop.time_to_maintenance(pings, trips.extract_trips(pings, per_day=False))


def open_ride_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table of rides for the public, in groups of at least five vehicles."""
    published, withheld = publishing.open_rides(spark, all_trips(spark, data_dir))
    log.info("%d rides withheld", withheld)
    return stored(spark, published, "open-rides")
