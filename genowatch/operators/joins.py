"""Keyed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def upsert_entities(current: DataFrame, updates: DataFrame, key: str,
                    present_col: str = "_present") -> DataFrame:
    """Merge ``updates`` into ``current`` by ``key``.

    New keys are added; for existing keys each column supplied by ``updates``
    is overwritten, and columns only ``current`` has are kept. ``updates`` must
    hold at most one row per key. One full outer join, no driver-side work.
    """
    upd_cols = [c for c in updates.columns if c != key]
    cur_cols = [c for c in current.columns if c != key]
    u = updates.select(F.col(key), *[F.col(c).alias(f"_u_{c}") for c in upd_cols],
                       F.lit(True).alias(present_col))
    c = current.select(F.col(key), *[F.col(x).alias(f"_c_{x}") for x in cur_cols])
    joined = c.join(u, key, "full_outer")
    has_update = F.coalesce(F.col(present_col), F.lit(False))
    out = [F.col(key)]
    for col in cur_cols:
        if col in upd_cols:
            out.append(F.when(has_update, F.col(f"_u_{col}")).otherwise(F.col(f"_c_{col}")).alias(col))
        else:
            out.append(F.col(f"_c_{col}").alias(col))
    for col in upd_cols:
        if col not in cur_cols:
            out.append(F.col(f"_u_{col}").alias(col))
    return joined.select(*out)
