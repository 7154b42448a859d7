"""Column-level table operators: rename, keep, drop, fill and map every cell.

Names are matched exactly (case-sensitively) in Python, never through Spark's
case-insensitive resolution, so ``County`` and ``county`` stay two columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def positional(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """``df`` with columns renamed ``_c0, _c1, ...`` by position, and the original names.

    Names that differ only in case (``County`` and ``county``) are ambiguous to
    Spark's resolver; positional names make every column addressable.
    """
    names = list(df.columns)
    return df.toDF(*[f"_c{i}" for i in range(len(names))]), names


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all mapped columns at once; absent names are ignored.

    Raises when a rename would leave two columns of one name.
    """
    names = [mapping.get(c, c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"renaming would duplicate columns: {dupes}")
    return df.toDF(*names)


def keep_columns(df: DataFrame, allowed: Iterable[str], extra: Sequence[str] = ()) -> DataFrame:
    """Keep the allowed columns that exist, in input order, then ``extra`` columns."""
    allowed = set(allowed)
    pos, names = positional(df)
    kept = [i for i, c in enumerate(names) if c in allowed and c not in extra]
    tail = [names.index(c) for c in extra]
    return pos.select(*[F.col(f"_c{i}").alias(names[i]) for i in kept + tail])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by exact name."""
    names = set(names)
    pos, cols = positional(df)
    return pos.select(*[F.col(f"_c{i}").alias(c) for i, c in enumerate(cols) if c not in names])


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Append constant columns."""
    return df.select("*", *[F.lit(v).alias(k) for k, v in values.items()])


def string_columns(df: DataFrame, skip: Iterable[str] = ()) -> list[str]:
    skip = set(skip)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]


def map_string_cells(df: DataFrame, fn: Callable[[Column], Column], skip: Iterable[str] = (),
                     only: Iterable[str] | None = None) -> DataFrame:
    """Apply ``fn`` to every string column (or to ``only``) in one projection."""
    targets = set(only) if only is not None else set(string_columns(df, skip))
    targets -= set(skip)
    pos, names = positional(df)
    return pos.select(*[(fn(F.col(f"_c{i}")) if c in targets else F.col(f"_c{i}")).alias(c)
                        for i, c in enumerate(names)])


def fill_missing(df: DataFrame, value: str, skip: Iterable[str] = ()) -> DataFrame:
    """Replace null in every string column with ``value``."""
    return map_string_cells(df, lambda c: F.coalesce(c, F.lit(value)), skip=skip)


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> None:
    """Raise when any of ``names`` is not a column of ``df``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")
