"""Column expressions shared by the operators: time, rounding, geometry and text checks."""

from velotrace.functions.columns import (
    epoch_to_ntz,
    epoch_to_text,
    grid_cell,
    haversine_m,
    hour_of_day,
    round_half_even,
    utf8_bytes,
)

__all__ = [
    "epoch_to_ntz",
    "epoch_to_text",
    "grid_cell",
    "haversine_m",
    "hour_of_day",
    "round_half_even",
    "utf8_bytes",
]
