"""Files with fixed headers that workflow platforms and reviewers expect.

Rows are sorted where the order is part of the format. Every function writes a
folder of text files below ``path``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ..session import checkpoint_root, fresh_subdir
from .files import tsv_options, write_tsv

#: Columns of the version report and their headers.
VERSION_REPORT = {
    "variable_name": "Variable Name", "dataset_name": "Dataset Name", "latest_tag": "Latest Tag",
    "current_tag": "Current Tag", "needs_update": "Needs Update"}


def write_entity_table(rows: DataFrame, path: str, key: str = "specimen_id") -> None:
    """A TSV whose key column is headed ``entity:<key>``, as table imports need it."""
    write_tsv(rows.select(key, *[c for c in rows.columns if c != key]), path, rename={key: f"entity:{key}"})


def write_set_membership(rows: DataFrame, path: str) -> None:
    """A TSV of set names and their specimens (``set_id``, ``specimen_id``)."""
    write_tsv(rows.select("set_id", "specimen_id"), path,
              rename={"set_id": "membership:specimen_set_id", "specimen_id": "specimen"})


def write_version_report(rows: DataFrame, path: str) -> None:
    """A headed CSV of pinned datasets for each configuration, in folders ``config_path=<path>``."""
    named = rows.select("config_path", *[rows[c].alias(header) for c, header in VERSION_REPORT.items()])
    named.repartition("config_path").sortWithinPartitions("config_path", "Variable Name").write \
        .partitionBy("config_path").options(**tsv_options() | {"sep": ","}).csv(path)


def write_change_lists(rows: DataFrame, path: str) -> None:
    """A TSV of interface edits, each list (task, dependent, namespace, action) together and sorted by name."""
    write_tsv(rows, path, order_by=["target", "dependent", "namespace", "action", "name"])


def kept_and_written(result: DataFrame, name: str, write: Callable[[DataFrame, str], object]) -> DataFrame:
    """Evaluate ``result`` once, write it to a new folder below the session's checkpoint folder, and return it."""
    kept = result.checkpoint()
    write(kept, fresh_subdir(checkpoint_root(result.sparkSession), name))
    return kept
