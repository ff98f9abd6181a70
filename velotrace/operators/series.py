"""Previous-row lookups over per-vehicle time series that stay balanced under skew.

A plain ``lag`` over ``Window.partitionBy(vehicle, day)`` sorts each vehicle-day inside one
task.  That is fine for ordinary vehicles (a few hundred pings a day) but a shared factory id
can hold a large share of all rows, and its window would then run in a single task.

Here the series is cut into fixed time slices (``slice_seconds``).  The window runs per
(key, slice), so no task sees more than one slice of one key.  The first row of a slice takes
its predecessor from the last row of the nearest earlier non-empty slice of the same key; those
slice tails are a small table (at most ``86400 / slice_seconds`` rows per key and day) that is
computed by a map-side-combined aggregation and joined back on (key, slice).  The result is
exactly the ``lag`` over the whole key, because the order starts with the time column that
defines the slices.

A key may be so busy that even one slice is too long.  :func:`busy_slices` counts the rows of each slice
and cuts the crowded ones again, at quantiles of their own times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SLICE_SECONDS = 3600
DEFAULT_SLICE_ROWS = 1_000_000


def _clock_slice(time_col: str, slice_seconds: int) -> Column:
    return F.floor(F.col(time_col) / F.lit(slice_seconds))


def busy_slices(
    df: DataFrame,
    keys: list[str],
    time_col: str = "time",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    slice_rows: int = DEFAULT_SLICE_ROWS,
) -> DataFrame:
    """Where to cut the time slices that hold more than ``slice_rows`` rows of one key.

    One row per such slice: the keys, the slice and ``starts``, the times at which its parts begin.  A
    part holds at most ``slice_rows`` rows and those of one more second.  Most data have no such slice;
    otherwise there are at most as many parts as ``slice_rows`` fits twice into the rows, so the
    result is small enough to broadcast.  It costs a count with map-side combine, so callers
    compute it once for a run and store it.
    """
    rows = df.select(*keys, time_col, _clock_slice(time_col, slice_seconds).alias("slice"))
    crowded = rows.groupBy(*keys, "slice").agg(F.count("*").alias("rows")).where(F.col("rows") > slice_rows)
    same = [rows[k].eqNullSafe(crowded[k]) for k in [*keys, "slice"]]
    seconds = rows.join(F.broadcast(crowded), same, "left_semi").groupBy(*keys, "slice", time_col).count()
    until = Window.partitionBy(*keys, "slice").orderBy(time_col)
    part = F.floor((F.sum("count").over(until) - 1) / slice_rows)
    starts = seconds.select(*keys, "slice", F.col(time_col).alias("at"), part.alias("part"))
    starts = starts.groupBy(*keys, "slice", "part").agg(F.min("at").alias("at"))
    return starts.groupBy(*keys, "slice").agg(F.sort_array(F.collect_list("at")).alias("starts"))


def _with_slice(df: DataFrame, keys: list[str], time_col: str, slice_seconds: int, busy: DataFrame | None) -> DataFrame:
    """Add ``_slice``: where a row stands among its key's slices, as a number that grows with time."""
    clock = _clock_slice(time_col, slice_seconds)
    if busy is None:
        return df.withColumn("_slice", clock)
    named = busy.select(F.struct(*keys, "slice").alias("_busy"), F.col("starts").alias("_starts"))
    same = clock == F.col("_busy.slice")
    for k in keys:
        same = same & df[k].eqNullSafe(F.col(f"_busy.{k}"))
    began = F.array_max(F.filter("_starts", lambda s: s <= F.col(time_col)))
    # Slices are named by their first second, so that parts and whole slices share one order.
    start = F.coalesce(began, clock * slice_seconds).cast("bigint")
    return df.join(F.broadcast(named), same, "left").withColumn("_slice", start).drop("_busy", "_starts")


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    time_col: str = "time",
    out: str = "prev",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    keep_slice: bool = False,
    busy: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: a struct of the ``order`` columns of the previous row within ``keys``.

    Rows are ordered by ``order``, whose first column must be ``time_col``.  Rows that tie on
    every order column are interchangeable, so the result does not depend on how such ties are
    broken.  ``out`` is null on the first row of each key.  With ``keep_slice`` the slice
    column ``_slice`` stays, so a following sliced step can reuse the rows' partitioning.
    ``busy`` holds the cuts of :func:`busy_slices` for the same keys and ``slice_seconds``.
    """
    if order[0] != time_col:
        raise ValueError("the order must start with the slicing time column")
    sl, cur, inner, tail = "_slice", "_cur", "_inner_prev", "_tail_prev"
    base = _with_slice(df, keys, time_col, slice_seconds, busy).withColumn(cur, F.struct(*[F.col(c) for c in order]))
    w_slice = Window.partitionBy(*keys, sl).orderBy(*order)
    within = base.withColumn(inner, F.lag(cur).over(w_slice))

    tails = base.groupBy(*keys, sl).agg(F.max(cur).alias("_last"))
    w_keys = Window.partitionBy(*keys).orderBy(sl)
    tails = tails.select(*keys, sl, F.lag("_last").over(w_keys).alias(tail))

    joined = within.join(tails, on=[*keys, sl], how="left")
    joined = joined.withColumn(out, F.coalesce(F.col(inner), F.col(tail))).drop(cur, inner, tail)
    return joined if keep_slice else joined.drop(sl)


def with_last_marker(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    marker: Column,
    value: Column,
    out: str,
    time_col: str = "time",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Add ``out``: ``value`` of the latest row at or before each row (in ``order``) where
    ``marker`` is true, within ``keys``.  ``value`` must not decrease along the order (for
    example the time of the marked row), so the latest marked row holds the largest value.

    Same slicing as :func:`with_previous`: a running maximum within (key, slice) plus the
    carried maximum of all earlier slices of the key.
    """
    if order[0] != time_col:
        raise ValueError("the order must start with the slicing time column")
    sl, mv, inner, carry = "_slice", "_marked_value", "_inner_max", "_carry_max"
    # A slice column left by an earlier sliced step is reused (same slices, same partitioning).
    base = df if sl in df.columns else df.withColumn(
        sl, F.floor(F.col(time_col) / F.lit(slice_seconds))
    )
    base = base.withColumn(mv, F.when(marker, value))
    w_run = (
        Window.partitionBy(*keys, sl)
        .orderBy(*order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)  # ties share one value
    )
    within = base.withColumn(inner, F.max(mv).over(w_run))

    per_slice = base.groupBy(*keys, sl).agg(F.max(mv).alias("_slice_max"))
    w_before = Window.partitionBy(*keys).orderBy(sl).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(*keys, sl, F.max("_slice_max").over(w_before).alias(carry))

    joined = within.join(carried, on=[*keys, sl], how="left")
    return joined.withColumn(out, F.coalesce(F.col(inner), F.col(carry))).drop(
        sl, mv, inner, carry
    )
