"""Staging constraints on delivered pings.

The staging layout declares which columns are required and how wide each text may be in UTF-8
bytes.  A delivered row that breaks a constraint is rejected with the first broken rule
('null' before 'width'); every other row is a staged ping, repeats kept.  Both checks are one
projection, so they run inside the scan's code-generated stage without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrace import schemas
from velotrace.functions import utf8_bytes


def _any(conds):
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def rejection_reason(cols: list[schemas.Col] = schemas.PING_STAGING):
    """The first broken staging rule of a row, or null when the row passes."""
    null_rule = _any([F.col(c.name).isNull() for c in cols if c.required])
    width_rule = _any(
        [F.coalesce(utf8_bytes(c.name) > c.width, F.lit(False)) for c in cols if c.width]
    )
    return F.when(null_rule, "null").when(width_rule, "width")


def with_reason(pings: DataFrame) -> DataFrame:
    return pings.withColumn("reason", rejection_reason())


def staged_pings(delivered: DataFrame) -> DataFrame:
    """Delivered pings that meet the staging constraints, unchanged and with repeats."""
    return delivered.where(rejection_reason().isNull())


def rejected_pings(delivered: DataFrame) -> DataFrame:
    """One row per rejected delivered line (file and line), with its sign, day and reason.

    Repeated rows share their file and line, so they collapse to one row; the distinct is a
    shuffle on the line key only, which no single value can dominate.
    """
    return (
        with_reason(delivered)
        .where(F.col("reason").isNotNull())
        .select("src_file", "src_line", "sign", "dd", "reason")
        .dropDuplicates(["src_file", "src_line"])
    )


def constraint_violations(delivered: DataFrame) -> DataFrame:
    """Per staging column: declared rules, null count and count over the byte width.

    All 34 counters are computed in a single aggregation (partial counts per task, one tiny
    final merge), then unpivoted into one row per column.
    """
    aggs = []
    for c in schemas.PING_STAGING:
        aggs.append(F.count_if(F.col(c.name).isNull()).alias(f"{c.name}__nulls"))
        if c.width:
            aggs.append(F.count_if(utf8_bytes(c.name) > c.width).alias(f"{c.name}__over"))
    counts = delivered.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c.name).alias("column_name"),
            F.lit(c.required).alias("required"),
            F.col(f"{c.name}__nulls").cast("bigint").alias("nulls"),
            F.lit(c.width).cast("int").alias("max_bytes"),
            (F.col(f"{c.name}__over") if c.width else F.lit(0)).cast("bigint").alias("over_width"),
        )
        for c in schemas.PING_STAGING
    ]
    return counts.select(F.inline(F.array(*rows)))
