"""Comma-separated files whose quoted values may hold line breaks, read by many tasks each.

Spark's reader gives a file to a single task as soon as values may hold line breaks.  Here the lines
are looked at first.  Where none ends inside a quoted value, every line is a record, and Spark reads
the files in splits.  Otherwise lines are joined to records: each line tells where it ends if it
begins outside a quoted value, and if it begins inside one.  Following these from line to line within
a split, and from split to split, tells where each record begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotrace.session import stored

OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "lineSep": "\n"}

# Whole fields, then a quoted value that is still open.  Doubled quotes are taken out before.
OPEN_VALUE = r'^(?:(?:"[^"]*+"[^,]*+|[^",][^,]*+)?+,)*+"[^"]*+$'
BLANKS = r"^[\x00-\x20]+$"


def _ends_inside(begins_inside: bool):
    """Whether a line ends inside a quoted value."""
    text = F.replace("value", F.lit('""'), F.lit(""))
    text = F.concat(F.lit('"'), text) if begins_inside else text
    return F.when(F.col("value").contains('"'), text.rlike(OPEN_VALUE)).otherwise(begins_inside)


def read_csv(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The records of the file or folder ``path``, without the files' headers, as text ``columns``."""
    lines = spark.read.option("lineSep", "\n").text(path)
    # Lines of blanks are records too, but Spark's line by line reader leaves them out.
    if lines.where(_ends_inside(False) | F.col("value").rlike(BLANKS)).limit(1).count() == 0:
        return spark.read.schema(columns).options(header="true", **OPTIONS).csv(path)
    record = F.from_csv("record", columns, {**OPTIONS, "multiLine": "true"})
    return joined_records(spark, lines).select(record.alias("r")).select("r.*")


def joined_records(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The records that the ``lines`` of text files make up, without the files' headers."""
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split")]
    # Stored, since splits and numbers could differ if the files were read again.
    lines = stored(spark, lines.select("value", *place, F.monotonically_increasing_id().alias("at")), "lines")
    so_far = Window.partitionBy("file", "split").orderBy("at")
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)

    # A line ends where the last line with only one possible end did, but for the lines since that swap both.
    ends = lines.withColumns({"a": _ends_inside(False).cast("int"), "b": _ends_inside(True).cast("int")})
    ends = ends.withColumn("swaps", F.sum(F.expr("int(a > b)")).over(so_far))
    ends = ends.withColumn("known", F.last(F.expr("if(a = b, (a + swaps) % 2, null)"), True).over(so_far))
    splits = ends.groupBy("file", "split").agg(F.max_by("swaps", "at").alias("s"), F.max_by("known", "at").alias("k"))
    splits = splits.withColumn("before", F.coalesce(F.sum("s").over(earlier), F.lit(0)))
    known = F.coalesce(F.last(F.expr("(k + before) % 2"), True).over(earlier), F.lit(0))
    splits = splits.select("file", "split", ((known + F.col("before")) % 2).alias("begins"))
    ends = ends.join(splits, ["file", "split"]).withColumn("open", F.expr("(coalesce(known, begins) + swaps) % 2 = 1"))
    ends = ends.withColumn("goes_on", F.coalesce(F.lag("open").over(so_far), F.expr("begins = 1")))

    # Lines that go on from an earlier split belong to the last record begun before.
    ends = ends.withColumn("first", F.last(F.expr("if(goes_on, null, at)"), True).over(so_far))
    begun = ends.groupBy("file", "split").agg(F.max("first").alias("last"))
    begun = begun.select("file", "split", F.last("last", True).over(earlier).alias("last"))
    ends = ends.join(begun, ["file", "split"]).withColumn("first", F.coalesce("first", "last"))

    texts = F.sort_array(F.collect_list(F.struct("split", "at", "value"))).alias("lines")
    several = ends.where("goes_on or open").groupBy("first").agg(texts, F.every("open").alias("unclosed"))
    # A value that is never closed takes in the file's last line break.
    record = F.concat(F.array_join("lines.value", "\n"), F.when(F.col("unclosed"), "\n").otherwise(""))
    several = several.select("first", record.alias("record"))
    single = ends.where("not goes_on and not open and value != ''").select("first", F.col("value").alias("record"))
    headers = lines.where("value != ''").groupBy("file").agg(F.min_by("at", F.struct("split", "at")).alias("first"))
    return single.unionByName(several).join(headers, "first", "left_anti").select("record")
