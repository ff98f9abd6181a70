"""Daily source files named by a path template.

A template such as ``landing/pings/{date}/*.csv`` is filled per requested day with
the year (``YYYY``), month (``MM``) and date (``YYYY-MM-DD``), giving one path per day.  The path may
be a file or a folder of files.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace import schemas
from velotrace.sources import records, tables


def render(template: str, day: str) -> str:
    d = _dt.date.fromisoformat(day)
    return template.format(year=d.strftime("%Y"), month=d.strftime("%m"), date=d.strftime("%Y-%m-%d"))


def read_dated_pings(spark: SparkSession, root: str, days: list[str], template: str) -> DataFrame | None:
    """The comma-separated ping files of ``days`` under the 17-column staging schema, each row with the
    ``day`` of its file; None when no day has a file.

    Columns count by position, whatever the header says.  Empty fields are null, and so are values
    that are not of their column's type.
    """
    text = ", ".join(f"c{i} string" for i in range(len(schemas.PING_COLUMNS)))
    every = None
    for day in sorted(set(days)):
        path = os.path.join(root, render(template, day))
        if tables.exists(spark, path):
            rows = records.read_csv(spark, path, text)
            rows = tables.by_position(rows, schemas.PING_STAGING_SCHEMA).withColumn("day", F.lit(day))
            every = rows if every is None else every.unionByName(rows)
    return every
