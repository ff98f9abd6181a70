"""Trip inference from gaps in each vehicle's ping series.

A vehicle that is rented, charging or being serviced sends no pings, so trips show up as gaps
between consecutive pings of one vehicle.  Each gap is compared with the rules below (the first
matching rule wins) and a classified gap becomes one trip whose start is the earlier ping and
whose end is the later one:

1. ``maintenance``: the gap lasts at least ``maintenance_threshold`` seconds;
2. ``ride``: it lasts at least ``min_gap`` seconds, the position moved by at least ``min_move``
   degrees on either axis and the battery did not gain;
3. ``charge``: it lasts at least ``min_gap`` seconds and the battery gained at least
   ``charge_threshold``.

The series is cut per vehicle (``sign``) and day (``dd``) by default, so a gap across midnight is
not a trip; ``per_day=False`` links the days.  Pings are ordered by time, battery level,
latitude and longitude, so exact repeats follow their twin with zero differences.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrace import schemas
from velotrace.functions import epoch_to_ntz, epoch_to_text, round_half_even
from velotrace.operators.series import DEFAULT_SLICE_SECONDS, with_previous

ORDER = ["time", "energyLevel", "lat", "lng"]


@dataclass(frozen=True)
class TripRules:
    """Thresholds of the gap classification (defaults are the deployed settings)."""

    maintenance_threshold: int = 18000
    charge_threshold: float = 10
    min_gap: int = 150
    min_move: float = 0.0005


def series_keys(per_day: bool = True) -> list[str]:
    return ["dd", "sign"] if per_day else ["sign"]


def with_time_parsed(pings: DataFrame) -> DataFrame:
    """Add the zone-less timestamp ``time_parsed`` and its UTC text ``time_text``."""
    return pings.withColumn("time_parsed", epoch_to_ntz("time")).withColumn(
        "time_text", epoch_to_text("time")
    )


def with_deltas(
    pings: DataFrame,
    per_day: bool = True,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    energy: Callable[[str], Column] | None = None,
    keep_slice: bool = False,
    busy: DataFrame | None = None,
) -> DataFrame:
    """Add the previous ping's order values (``prev``) and the four differences in double.

    ``energy`` optionally replaces the battery value whose difference is taken (normalised
    energies); the order still uses the raw level.
    """
    df = with_previous(
        pings, series_keys(per_day), ORDER, slice_seconds=slice_seconds, keep_slice=keep_slice, busy=busy
    )
    if energy is None:
        cur_e = F.col("energyLevel").cast("double")
        prev_e = F.col("prev.energyLevel").cast("double")
    else:
        cur_e, prev_e = energy("energyLevel"), energy("prev.energyLevel")
    return (
        df.withColumn("time_diff", F.col("time").cast("double") - F.col("prev.time").cast("double"))
        .withColumn("energy_value", cur_e)
        .withColumn("prev_energy_value", prev_e)
        .withColumn("energyLevel_diff", cur_e - prev_e)
        .withColumn("lat_diff", F.col("lat").cast("double") - F.col("prev.lat").cast("double"))
        .withColumn("lng_diff", F.col("lng").cast("double") - F.col("prev.lng").cast("double"))
    )


def gap_type(rules: TripRules = TripRules()) -> Column:
    """The first matching rule for a ping's preceding gap; '_' when none (or no gap)."""
    td, ed = F.col("time_diff"), F.col("energyLevel_diff")
    moved = (F.abs("lat_diff") >= rules.min_move) | (F.abs("lng_diff") >= rules.min_move)
    return (
        F.when(td >= rules.maintenance_threshold, "maintenance")
        .when((td >= rules.min_gap) & moved & (ed <= 0), "ride")
        .when((td >= rules.min_gap) & (ed >= rules.charge_threshold), "charge")
        .otherwise("_")
    )


def classify_gaps(
    pings: DataFrame,
    rules: TripRules = TripRules(),
    per_day: bool = True,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    energy: Callable[[str], Column] | None = None,
    busy: DataFrame | None = None,
) -> DataFrame:
    """Every ping with its differences and the ``type`` of the gap before it."""
    return with_deltas(pings, per_day, slice_seconds, energy, busy=busy).withColumn("type", gap_type(rules))


def trips_from_gaps(classified: DataFrame) -> DataFrame:
    """Classified gaps as rows of the trips table (25 columns, sorted by name)."""
    t = classified.where(F.col("type") != "_")
    f = "float"
    cols = {
        "end_time": F.col("time"),
        "end_lat": F.col("lat"),
        "end_lng": F.col("lng"),
        "end_energy": F.col("energy_value").cast(f),
        "start_time": F.col("prev.time"),
        "start_lat": F.col("prev.lat"),
        "start_lng": F.col("prev.lng"),
        "start_energy": F.col("prev_energy_value").cast(f),
        "time_diff": F.col("time_diff").cast(f),
        "energyLevel_diff": F.col("energyLevel_diff").cast(f),
        "time_parsed": epoch_to_text("time"),
    }
    out = []
    for field in schemas.TRIPS_SCHEMA.fields:
        expr = cols.get(field.name, F.col(field.name))
        out.append(expr.cast(field.dataType).alias(field.name))
    return t.select(*out)


def extract_trips(
    staged: DataFrame,
    rules: TripRules = TripRules(),
    per_day: bool = True,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    busy: DataFrame | None = None,
) -> DataFrame:
    """All classified trips of the staged pings, as rows of the trips table."""
    return trips_from_gaps(classify_gaps(staged, rules, per_day, slice_seconds, busy=busy))


def day_maximum(staged: DataFrame) -> DataFrame:
    """Largest battery level per day over the whole fleet (one row per day).

    One row per calendar day, so the result is always small enough to broadcast.  An aggregation
    rather than a window over ``dd``: partial maxima are combined per task and
    only one value per day is shuffled, so a large day never lands in one task.
    """
    return staged.groupBy("dd").agg(F.max("energyLevel").alias("day_max"))


def normalised(col: str | Column, min_value: float = 0.0, max_col: str = "day_max") -> Column:
    """``col`` rescaled to 0-100 between ``min_value`` and ``max_col``, one decimal, halves
    to even, without clamping.

    Computed as ((value - min) / (max - min)) * 100 in double, in that order; an empty range
    gives null.
    """
    lvl = F.col(col) if isinstance(col, str) else col
    lo = F.lit(float(min_value))
    ratio = F.try_divide(lvl.cast("double") - lo, F.col(max_col).cast("double") - lo)
    return round_half_even(ratio * F.lit(100.0), 1)


def with_energy_normalised(staged: DataFrame) -> DataFrame:
    """Each staged ping with its day's maximum and the rescaled level ``energy_norm``."""
    df = staged.join(F.broadcast(day_maximum(staged)), on="dd", how="inner")
    return df.withColumn("energy_norm", normalised("energyLevel"))


def extract_trips_normalised(
    staged: DataFrame,
    rules: TripRules = TripRules(),
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    busy: DataFrame | None = None,
) -> DataFrame:
    """Trip extraction on rescaled energies: differences, thresholds and stored energies are
    on the 0-100 scale of the day's fleet maximum; the order keeps the raw level."""
    df = staged.join(F.broadcast(day_maximum(staged)), on="dd", how="inner")
    return trips_from_gaps(
        classify_gaps(df, rules, per_day=True, slice_seconds=slice_seconds, energy=normalised, busy=busy)
    )


def trip_quarantine_reason() -> Column:
    """First broken rule of the trips table's declaration, or null for a writable trip."""
    return (
        F.when(F.col("category").isNull(), "null_category")
        .when(F.col("energyType").isNull(), "null_energyType")
        .when(F.octet_length("category") > 15, "width_category")
        .when(F.octet_length("city") > 25, "width_city")
        .when(F.octet_length("country") > 25, "width_country")
        # Only rescaled levels can be missing: a day whose fleet maximum is 0 has no scale.
        .when(F.col("start_energy").isNull() | F.col("end_energy").isNull(), "null_energy")
    )
