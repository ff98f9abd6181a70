"""Column expressions.

All of them stay inside Spark's code generation (no Python UDF) and none depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used for straight-line ride distances, in metres.
EARTH_RADIUS_M = 6_371_000.0


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_to_ntz(col: str | Column) -> Column:
    """Epoch seconds as a zone-less timestamp showing UTC wall-clock time.

    ``timestamp_seconds`` would give a zoned instant whose wall-clock reading follows the
    session zone; adding seconds to the zone-less epoch does not.
    """
    c = _c(col)
    return F.timestamp_add("SECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_to_text(col: str | Column) -> Column:
    """Epoch seconds as UTC text ``YYYY-MM-DD HH:MM:SS``."""
    return epoch_to_ntz(col).cast("string")


def hour_of_day(col: str | Column) -> Column:
    """UTC hour 0-23 of epoch seconds."""
    return (F.pmod(_c(col), F.lit(86400)) / 3600).cast("int")


def round_half_even(col: str | Column, decimals: int = 1) -> Column:
    """Round a double to ``decimals`` places with halves to even.

    Scales, rounds to the nearest integer with ``rint`` (ties to even) and scales back, which
    is how array libraries round binary doubles; ``F.round`` would round halves up.
    """
    scale = float(10**decimals)
    return F.rint(_c(col).cast("double") * scale) / scale


def grid_cell(col: str | Column, cell_deg: float) -> Column:
    """Index of the grid cell holding a coordinate: floor(value / cell size), in double."""
    return F.floor(_c(col).cast("double") / F.lit(cell_deg)).cast("bigint")


def haversine_m(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1).cast("double")), F.radians(_c(lat2).cast("double"))
    dphi = p2 - p1
    dlmb = F.radians(_c(lng2).cast("double")) - F.radians(_c(lng1).cast("double"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def utf8_bytes(col: str | Column) -> Column:
    """Length of a text in UTF-8 bytes (declared widths are byte limits)."""
    return F.octet_length(_c(col))
