"""Session helpers: building a session and finding the shared folders a job may write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "velotrace",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs rely on.

    The session time zone is pinned to UTC only for display; every time computation in the
    library is zone-independent.  Adaptive execution stays on so that small joins become
    broadcasts after their real size is known and skewed shuffle partitions are split.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a folder every executor can reach).  Only
    in local mode, where the machine's own disk is the shared disk, does the library choose a
    folder itself when the setting is missing; later calls return the same one.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root and sc.getCheckpointDir() is None:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="velotrace-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root or sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run's tables.

    Spark's own file system creates it, so a path without a scheme means the same store here as
    in Spark's readers and writers.
    """
    path = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not fs.mkdirs(jpath):
        raise OSError(f"cannot create {path}")
    return path


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a frame as Parquet into a fresh shared folder and read it back.

    This cuts the lineage: what follows never recomputes the frame, also after executors are lost.
    """
    path = f"{fresh_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
