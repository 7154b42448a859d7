"""File listings as tables: ``(path, parent, name, length, modification_time)``."""

from __future__ import annotations

import fnmatch
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import storage


def with_path_parts(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``folder`` (path without its last component), ``parent`` and ``name``."""
    p = F.col(path_col)
    return df.withColumn("folder", F.regexp_extract(p, r"^(.*)/[^/]*$", 1)) \
        .withColumn("name", F.regexp_extract(p, r"([^/]*)$", 1)) \
        .withColumn("parent", F.regexp_extract(F.col("folder"), r"([^/]*)$", 1))


def _entries(batches: Iterable[pa.RecordBatch], glob: str | None) -> Iterator[pa.RecordBatch]:
    """Files and folders directly in each folder; hidden ones, whose names start with '.', are left out."""
    for batch in batches:
        for folder in batch.column(0).to_pylist():
            fs, inner = storage.resolve(folder)
            # a folder may vanish while its parent is being listed
            found = [e for e in fs.get_file_info(pafs.FileSelector(inner, allow_not_found=True))
                     if not e.base_name.startswith(".")
                     and (e.type == pafs.FileType.Directory or glob is None or fnmatch.fnmatchcase(e.base_name, glob))]
            yield pa.RecordBatch.from_arrays([
                pa.array([storage.join(folder, e.base_name) for e in found], pa.string()),
                pa.array([e.type == pafs.FileType.Directory for e in found], pa.bool_()),
                pa.array([e.size for e in found], pa.int64()),
                pa.array([e.mtime_ns and e.mtime_ns // 1000 for e in found], pa.int64())], ["path", "is_folder", "length", "micros"])


def list_files(spark: SparkSession, root: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """List all files under ``root``, empty ones included, without reading their contents.

    Tasks list the folders of one depth side by side, then those below, so the
    listing never passes through the driver. ``glob`` selects by file name.
    """
    root = root.removeprefix("file:")
    if not storage.exists(root):
        raise FileNotFoundError(root)
    folders = spark.createDataFrame([(root,)], "path string")
    levels = []
    while not levels or recursive and not folders.isEmpty():
        tasks = spark.sparkContext.defaultParallelism
        levels.append(folders.repartition(tasks, "path").mapInArrow(
            lambda batches: _entries(batches, glob),
            "path string, is_folder boolean, length long, micros long").checkpoint())
        folders = levels[-1].filter("is_folder").select("path")
    files = reduce(DataFrame.unionByName, levels).filter(~F.col("is_folder")) \
        .withColumn("modification_time", F.timestamp_micros("micros"))
    return with_path_parts(files).select("path", "parent", "name", "length", "modification_time")
