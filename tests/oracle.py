"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def assert_matches(df, sql: str, root: str, columns: list[str] | None = None) -> None:
    con = duck_connection(root)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck = Counter(tuple(_norm(x) for x in row) for row in rel.fetchall())
    if columns is not None:
        assert duck_cols == columns, f"SQL columns {duck_cols} != {columns}"
    assert df.columns == duck_cols, f"Spark columns {df.columns} != SQL columns {duck_cols}"
    got = spark_rows(df)
    if got != duck:
        only_spark = list((got - duck).items())[:5]
        only_duck = list((duck - got).items())[:5]
        raise AssertionError(
            f"results differ: {sum(got.values())} Spark rows, {sum(duck.values())} SQL rows\n"
            f"only in Spark: {only_spark}\nonly in SQL: {only_duck}")
