"""Reading the delivered tables and writing the job's own tables.

All reads use an explicit schema (partition discovery would otherwise turn the text day ``dd``
into a date).  Writes follow three patterns:

* ``create_if_absent`` writes an empty table with the declared schema;
* ``replace_days`` replaces whole days of a table partitioned by ``dd`` and leaves other days
  untouched, also when a requested day now has no rows;
* ``full_refresh`` replaces a whole unpartitioned table.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrace import schemas

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_delivered_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered pings: 17 staging columns plus the file and line each row was read from."""
    return spark.read.schema(schemas.DELIVERED_PINGS_SCHEMA).parquet(
        table_path(data_dir, "scooter_pings")
    )


def read_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather reports split into columns: one row per reported day and city."""
    return spark.read.schema(schemas.WEATHER_STAGING_SCHEMA).parquet(
        table_path(data_dir, "weather_days")
    )


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of delivered text files, with their file path and 1-based line number."""
    return spark.read.schema(schemas.LANDING_LINES_SCHEMA).parquet(
        table_path(data_dir, "landing_lines")
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished: Spark's commit leaves a ``_SUCCESS`` marker."""
    return exists(spark, os.path.join(path, "_SUCCESS"))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none when it is missing."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def write_version(spark: SparkSession, df: DataFrame, path: str, part: str | None = None) -> None:
    """Write ``df`` beside the earlier versions of the table in ``path``.

    Readers see it only once its write is complete, so a crash leaves the version before it in
    place.  With ``part`` a version may hold some values of that column only; the others stay as
    older versions have them.  Old versions are kept until whoever owns the table deletes them.
    """
    last = max((int(name[1:]) for name in folders(spark, path)), default=0)
    rows = df.write.partitionBy(part) if part else df.write
    rows.parquet(os.path.join(path, f"v{last + 1:09d}"))


def newest(spark: SparkSession, path: str, part: str | None = None) -> dict[str, str]:
    """The folder that holds the newest complete rows of each value of ``part``, by its name
    (without ``part``: of the whole table, by an empty name)."""
    found = {}
    for version in folders(spark, path):
        where = os.path.join(path, version)
        if is_complete(spark, where):
            found |= {p: os.path.join(where, p) for p in folders(spark, where)} if part else {"": where}
    return found


def read_newest(spark: SparkSession, where: list[str], schema: T.StructType | str) -> DataFrame:
    """The rows of folders found by :func:`newest`; an empty table when there are none."""
    if not where:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*where)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Take a table's columns by position as those of ``schema``, cast to its types.

    A value that is not of its column's type becomes null.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    named = df.toDF(*schema.names)
    return named.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def create_if_absent(
    spark: SparkSession, path: str, schema: T.StructType, partitioned: bool
) -> None:
    """Create an empty table with the declared schema unless the path already holds one."""
    if exists(spark, path):
        return
    empty = spark.createDataFrame([], schema)
    w = empty.write.mode("ignore")
    if partitioned:
        w = w.partitionBy("dd")
    w.parquet(path)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, days: list[str] | None = None
) -> DataFrame:
    """Read a table written by this library; ``days`` prunes the ``dd`` partitions."""
    df = spark.read.schema(schema).parquet(path)
    if days is not None:
        df = df.where(F.col("dd").isin(list(days)))
    return df.select(*schema.names)


def files_in(spark: SparkSession, folder: str) -> set[str]:
    """Names of the data files in a partition's folder (a metadata listing)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return set()
    names = {str(st.getPath().getName()) for st in fs.listStatus(jpath)}
    return {name for name in names if not name.startswith((".", "_"))}


def day_files(spark: SparkSession, path: str, day: str) -> set[str]:
    return files_in(spark, os.path.join(path, f"dd={day}"))


@contextmanager
def many_open_files(spark: SparkSession):
    """Let a task that writes partitions keep the files of up to ``OPEN_FILES`` of them open at once.

    Otherwise Spark sorts all rows of an input split by partition first, which fills a task's memory
    and spills to disk.  Only rows of further partitions are still sorted.
    """
    before = spark.conf.get(WRITERS)
    spark.conf.set(WRITERS, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(WRITERS, before)


def overwrite_parts(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace the partitions of the table in ``path`` that ``df`` has rows for; all others stay."""
    with many_open_files(df.sparkSession):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def replace_days(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    schema: T.StructType,
    days: list[str],
) -> None:
    """Replace the given days of a ``dd``-partitioned table with the rows of ``df``.

    A row of a day that was not requested fails the write with a ValueError and leaves the table
    as it was.  A dynamic overwrite replaces exactly the days that received rows; a requested day
    whose partition still holds only its old files afterwards received none, and is overwritten
    with an empty partition (found by listing, not by a second pass over the data).
    """
    days = sorted(set(days))
    create_if_absent(spark, path, schema, partitioned=True)
    out = conform(df, schema)
    message = "row of a day that was not requested"
    stray = F.raise_error(F.concat(F.lit(f"{message}: "), F.coalesce("dd", F.lit("null"))))
    out = out.withColumn("dd", F.when(F.col("dd").isin(days), F.col("dd")).otherwise(stray))
    before = {d: day_files(spark, path, d) for d in days}
    # No repartition by day: a hot day would land in one task.  Each task writes its own
    # files per day instead.
    try:
        overwrite_parts(out, path, ["dd"])
    except PySparkException as error:
        if message in str(error):
            raise ValueError(f"{path}: {message}") from error
        raise
    empty_schema = T.StructType([f for f in schema.fields if f.name != "dd"])
    for d in days:
        if before[d] and before[d] == day_files(spark, path, d):
            (
                spark.createDataFrame([], empty_schema)
                .write.mode("overwrite")
                .parquet(os.path.join(path, f"dd={d}"))
            )


def replace_parts(spark: SparkSession, df: DataFrame, path: str, by: list[str], values: list[str]) -> None:
    """Replace all rows whose first partition column ``by[0]`` has one of ``values``.

    ``df`` holds the new rows.  Partitions below such a value that receive none are emptied.
    """
    def files() -> dict[str, set[str]]:
        found = {}
        for value in values:
            top = os.path.join(path, f"{by[0]}={value}")
            for below in folders(spark, top) if len(by) > 1 else [""]:
                found[os.path.join(top, below)] = files_in(spark, os.path.join(top, below))
        return found

    before = files()
    overwrite_parts(df, path, by)
    now = files()
    rest = T.StructType([f for f in df.schema.fields if f.name not in by])
    for part, names in before.items():
        if names and names == now[part]:
            spark.createDataFrame([], rest).write.mode("overwrite").parquet(part)


def full_refresh(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> None:
    """Replace the whole table with ``df`` under the declared schema."""
    conform(df, schema).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
