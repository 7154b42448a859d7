"""Spark session and table helpers shared by every job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC clock, adaptive execution with skew-join
#: splitting, Arrow batches bounded in bytes as well as rows (a batch of long
#: genome sequences must not reach gigabytes in a Python worker), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(256 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "genowatch",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """The path of table ``<root>/<name>.parquet`` for a stream to read, be it one file or a folder of files.

    A stream takes a single file only by a pattern, so this is one that matches the table alone.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write below this folder, so
    on a cluster it must be shared storage. Raises when it is not set.
    """
    sc = spark.sparkContext
    value = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage")
    return value.rstrip("/")


def fresh_subdir(root: str, prefix: str) -> str:
    """A new, unique folder name below ``root`` for one run's output."""
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder below the checkpoint folder and read them from there.

    Like a checkpoint, but compressed by columns: several times smaller for tables of many short rows.
    """
    folder = fresh_subdir(checkpoint_root(rows.sparkSession), name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let every query of this block delete its shuffled rows when it ends, instead of whenever memory is next cleaned.

    For steps that store their results: a DataFrame made in the block should be executed once.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (such as a staging folder); nothing else may be passed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
