"""Declared table layouts.

Each table is described once, as a list of columns with their Spark type, whether the column is
required (not null) and, for text, the largest width in UTF-8 bytes.  Readers use the derived
``StructType`` so that no schema is ever inferred, and the quality checks use the same lists to
find rows that break the declaration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    required: bool = False
    width: int | None = None


def struct(cols: list[Col]) -> T.StructType:
    return T.StructType([T.StructField(c.name, c.dtype, True) for c in cols])


S, I, L, F, D = T.StringType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()

# Staging layout of one ping, in file order.  Widths are the declared byte limits.
PING_STAGING = [
    Col("city", S, True, 50),
    Col("country", S, True, 50),
    Col("lat", F, True),
    Col("lng", F, True),
    Col("model", S, False, 10),
    Col("sign", S, True, 10),
    Col("code", S, False, 10),
    Col("energyLevel", I, True),
    Col("energyType", S, False, 10),
    Col("lastActivity", S, False, 50),
    Col("manufacturer", S, False, 10),
    Col("provider", S, False, 10),
    Col("time", I, True),
    Col("yyyy", S, True, 4),
    Col("mm", S, True, 7),
    Col("dd", S, True, 10),
    Col("category", S, False, 20),
]
PING_COLUMNS = [c.name for c in PING_STAGING]

# Delivered pings carry where each row was read.
PING_SOURCE = [Col("src_file", S, True), Col("src_line", L, True)]
DELIVERED_PINGS = PING_STAGING + PING_SOURCE
DELIVERED_PING_COLUMNS = [c.name for c in DELIVERED_PINGS]

# Weather staging, in file order.  All seven fields are required.
WEATHER_STAGING = [
    Col("date", S, True, 10),
    Col("city", S, True, 50),
    Col("country", S, True, 50),
    Col("temperature_min", I, True),
    Col("temperature_max", I, True),
    Col("rain", F, True),
    Col("humidity", I, True),
]
WEATHER_STAGING_COLUMNS = [c.name for c in WEATHER_STAGING]

# The trips table: one classified gap, columns sorted by name.
TRIPS = [
    Col("category", S, True, 15),
    Col("city", S, True, 25),
    Col("code", S, False, 15),
    Col("country", S, True, 25),
    Col("dd", S, True, 10),
    Col("end_energy", F, True),
    Col("end_lat", F, True),
    Col("end_lng", F, True),
    Col("end_time", I, True),
    Col("energyLevel_diff", F, True),
    Col("energyType", S, True, 10),
    Col("lastActivity", S),
    Col("manufacturer", S, False, 10),
    Col("mm", S, True, 7),
    Col("model", S, False, 10),
    Col("provider", S, False, 10),
    Col("sign", S, True, 15),
    Col("start_energy", F, True),
    Col("start_lat", F, True),
    Col("start_lng", F, True),
    Col("start_time", I, True),
    Col("time_diff", F, True),
    Col("time_parsed", S),
    Col("type", S, True, 25),
    Col("yyyy", S, True, 4),
]
TRIP_COLUMNS = [c.name for c in TRIPS]

WEATHER = [
    Col("dd", S, True, 10),
    Col("city", S, True, 50),
    Col("country", S, True, 50),
    Col("temperature_min", I),
    Col("temperature_max", I),
    Col("temperature_avg", F),
    Col("rain", F),
    Col("humidity", I),
    Col("weather_type", S, False, 25),
]
WEATHER_COLUMNS = [c.name for c in WEATHER]

TRIPS_AGGREGATE = [
    Col("city", S, True, 25),
    Col("country", S, True, 25),
    Col("type", S, True, 25),
    Col("trips_num", I, True),
    Col("utilized_vehicles_num", I, True),
    Col("trips_duration_avg", F),
    Col("trips_duration_min", F),
    Col("trips_duration_max", F),
    Col("start_energy_avg", F),
    Col("end_energy_avg", F),
    Col("temperature_avg", F),
    Col("weather_type", S, False, 25),
    Col("dd", S, True, 10),
    Col("mm", S, True, 7),
    Col("yyyy", S, True, 4),
]
TRIPS_AGGREGATE_COLUMNS = [c.name for c in TRIPS_AGGREGATE]

BASE_AGGREGATE = [
    Col("city", S, True, 25),
    Col("country", S, True, 25),
    Col("vehicles_num", I, True),
    Col("lat", F),
    Col("lng", F),
    Col("energy_level_avg", F),
    Col("energy_level_min", F),
    Col("energy_level_max", F),
    Col("dd", S, True, 10),
    Col("mm", S, True, 7),
    Col("yyyy", S, True, 4),
]
BASE_AGGREGATE_COLUMNS = [c.name for c in BASE_AGGREGATE]

LANDING_LINES = [Col("file_path", S, True), Col("line_no", L, True), Col("line", S, True)]
WEATHER_DAYS = WEATHER_STAGING

PING_STAGING_SCHEMA = struct(PING_STAGING)
DELIVERED_PINGS_SCHEMA = struct(DELIVERED_PINGS)
WEATHER_STAGING_SCHEMA = struct(WEATHER_STAGING)
TRIPS_SCHEMA = struct(TRIPS)
WEATHER_SCHEMA = struct(WEATHER)
TRIPS_AGGREGATE_SCHEMA = struct(TRIPS_AGGREGATE)
BASE_AGGREGATE_SCHEMA = struct(BASE_AGGREGATE)
LANDING_LINES_SCHEMA = struct(LANDING_LINES)

# Quarantine rows: where a rejected row came from and why.
PING_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", S),
        T.StructField("src_line", L),
        T.StructField("sign", S),
        T.StructField("dd", S),
        T.StructField("reason", S),
    ]
)
TRIP_QUARANTINE_SCHEMA = T.StructType(TRIPS_SCHEMA.fields + [T.StructField("reason", S)])
LINE_FAILURE_SCHEMA = T.StructType(
    [T.StructField("file_path", S), T.StructField("line_no", L), T.StructField("reason", S)]
)

# The six tables of the daily job, in the order the non-empty gate checks them.
TABLE_ORDER = [
    "ping_staging",
    "weather_staging",
    "trips_table",
    "weather",
    "trips_aggregate",
    "base_aggregate",
]
TABLE_SCHEMAS = {
    "ping_staging": PING_STAGING_SCHEMA,
    "weather_staging": WEATHER_STAGING_SCHEMA,
    "trips_table": TRIPS_SCHEMA,
    "weather": WEATHER_SCHEMA,
    "trips_aggregate": TRIPS_AGGREGATE_SCHEMA,
    "base_aggregate": BASE_AGGREGATE_SCHEMA,
}
# Tables replaced one day at a time; the others are rebuilt whole.
DAY_PARTITIONED = {"ping_staging", "trips_table", "trips_aggregate", "base_aggregate"}
