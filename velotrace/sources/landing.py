"""Parsing delivered text files line by line.

Delivered files arrive as lines with their file path and 1-based line number.  Line 1 is the
header; a leading byte-order mark, trailing carriage returns and empty lines are ignored.  Every
other line is judged on its own, so one bad line never hides the others, and the work is a
projection over the lines (no shuffle) that scales with the number of lines.

Ping files are comma-separated with the 17 staging columns; a field holding a comma or quote
is quoted with doubled quotes, and an empty field means null.  The weather file is
semicolon-separated with seven required columns.  A line fails with the first reason in this
order: 'fields' (wrong number of fields), 'type' (a number that does not parse as its type),
'null' (a required field empty), 'width' (a text over its declared UTF-8 byte width) and, for
pings, 'day' (the row's ``dd`` is not the delivery day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrace import schemas

PING_FOLDER = "landing/pings/"
WEATHER_FOLDER = "landing/weather/"
# Split on commas that are followed by an even number of quotes, i.e. outside quoted fields.
CSV_COMMA = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
INT_TEXT = r"^[+-]?[0-9]+$"
FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DECIMAL_POINT_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
BOM = "\ufeff"
# The CSV dialect of ping files: quoted fields double their quotes; an empty field is null.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def clean_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (without BOM and trailing carriage return), ``crlf`` and ``is_data``."""
    no_cr = F.regexp_replace("line", "\r$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(no_cr, "^" + BOM, "")).otherwise(no_cr)
    return (
        lines.withColumn("text", text)
        .withColumn("crlf", F.col("line").endswith("\r"))
        .withColumn("is_data", (F.col("line_no") != 1) & (F.col("text") != ""))
    )


def folder_day(col: str = "file_path") -> Column:
    return F.regexp_extract(F.col(col), r"landing/pings/(\d{4}-\d{2}-\d{2})/", 1)


def _csv_fields(col: str) -> Column:
    """The number of comma-separated fields; only lines with quotes need the slow pattern."""
    text = F.col(col)
    commas = F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))
    return F.when(text.contains('"'), F.size(F.split(text, CSV_COMMA, -1))).otherwise(commas + 1)


def _field(i: int) -> Column:
    """The i-th (0-based) split field, null when the line has fewer fields."""
    return F.try_element_at(F.col("_raw"), F.lit(i + 1))


def parse_ping_lines(lines: DataFrame, day: Column | None = None) -> DataFrame:
    """Judge every data line of ping files.

    ``day`` is the delivery day each line is compared with; by default the date in the file's
    folder.  Output: file_path, line_no, reason (null for a good line) and the 17 typed
    columns (null for a failing line).
    """
    df = clean_lines(lines.where(F.col("file_path").startswith(PING_FOLDER))).where("is_data")
    names = schemas.PING_COLUMNS
    as_text = ", ".join(f"`{n}` string" for n in names)
    df = df.select(
        "file_path",
        "line_no",
        _csv_fields("text").alias("_n"),
        F.from_csv(F.col("text"), as_text, CSV_OPTIONS).alias("_f"),
    ).select("file_path", "line_no", "_n", "_f.*")
    numeric_ok = []
    for c in schemas.PING_STAGING:
        v = F.col(c.name)
        if isinstance(c.dtype, T.IntegerType):
            numeric_ok.append(v.isNull() | (v.rlike(INT_TEXT) & v.try_cast("int").isNotNull()))
        elif isinstance(c.dtype, T.FloatType):
            numeric_ok.append(v.isNull() | v.rlike(FLOAT_TEXT))
    type_ok = numeric_ok[0]
    for cond in numeric_ok[1:]:
        type_ok = type_ok & cond
    null_bad = F.lit(False)
    width_bad = F.lit(False)
    for c in schemas.PING_STAGING:
        if c.required:
            null_bad = null_bad | F.col(c.name).isNull()
        if c.width:
            width_bad = width_bad | F.coalesce(F.octet_length(c.name) > c.width, F.lit(False))
    want_day = folder_day() if day is None else day
    reason = (
        F.when(F.col("_n") != len(names), "fields")
        .when(~type_ok, "type")
        .when(null_bad, "null")
        .when(width_bad, "width")
        .when(F.col("dd") != want_day, "day")
    )
    df = df.withColumn("reason", reason)
    good = F.col("reason").isNull()
    typed = [
        F.when(good, F.col(c.name).try_cast(c.dtype)).alias(c.name) for c in schemas.PING_STAGING
    ]
    return df.select("file_path", "line_no", "reason", *typed)


def parse_weather_lines(lines: DataFrame) -> DataFrame:
    """Judge every data line of weather files.

    Output: file_path, line_no, reason (null for a good line) and the seven typed columns
    (null for a failing line).  Rain must use a decimal point; a decimal comma is a 'type'
    failure.
    """
    df = clean_lines(lines.where(F.col("file_path").startswith(WEATHER_FOLDER))).where("is_data")
    df = df.withColumn("_raw", F.split(F.col("text"), ";", -1)).withColumn("_n", F.size("_raw"))
    names = schemas.WEATHER_STAGING_COLUMNS
    df = df.select(
        "file_path", "line_no", "_n", *[_field(i).alias(n) for i, n in enumerate(names)]
    )
    any_empty = F.lit(False)
    for n in names:
        any_empty = any_empty | F.coalesce(F.col(n) == "", F.lit(True))

    def int_ok(n):
        v = F.col(n)
        return (v == "") | (v.rlike(INT_TEXT) & v.try_cast("int").isNotNull())

    type_ok = (
        int_ok("temperature_min")
        & int_ok("temperature_max")
        & int_ok("humidity")
        & ((F.col("rain") == "") | F.col("rain").rlike(DECIMAL_POINT_TEXT))
    )
    width_bad = (
        (F.octet_length("date") > 10)
        | (F.octet_length("city") > 50)
        | (F.octet_length("country") > 50)
    )
    reason = (
        F.when(F.col("_n") != len(names), "fields")
        .when(any_empty, "null")
        .when(~type_ok, "type")
        .when(width_bad, "width")
    )
    df = df.withColumn("reason", reason)
    good = F.col("reason").isNull()
    typed = [
        F.when(good, F.col(c.name).try_cast(c.dtype)).alias(c.name) for c in schemas.WEATHER_STAGING
    ]
    return df.select("file_path", "line_no", "reason", *typed)


def file_inventory(lines: DataFrame) -> DataFrame:
    """Per delivered file: line counts, failures, encoding quirks and the days of good rows."""
    cl = clean_lines(lines)
    per_file = cl.groupBy("file_path").agg(
        F.count("*").alias("lines"),
        F.count_if("is_data").alias("data_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("line").startswith(BOM))).alias("has_bom"),
        F.max(F.col("crlf")).alias("crlf"),
    )
    pings = parse_ping_lines(lines).select("file_path", "reason", F.col("dd").alias("day"))
    weather = parse_weather_lines(lines).select("file_path", "reason", F.col("date").alias("day"))
    judged = pings.unionByName(weather).groupBy("file_path").agg(
        F.count_if(F.col("reason").isNotNull()).alias("failed_lines"),
        F.sort_array(F.collect_set(F.when(F.col("reason").isNull(), F.col("day")))).alias("days"),
    )
    out = per_file.join(judged, "file_path", "left")
    return out.select(
        "file_path",
        "lines",
        "data_lines",
        F.coalesce("failed_lines", F.lit(0)).cast("bigint").alias("failed_lines"),
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
        "crlf",
        F.coalesce("days", F.array().cast("array<string>")).alias("days"),
    )
