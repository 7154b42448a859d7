"""Order-dependent operators: first wins, last wins, positions, chunks, top-n.

The source tables carry explicit order columns (``delivery_id``/``line_no``,
``record_no`` ...). These operators make "the first row wins" style rules exact
without a single-partition window over the data: first/last wins is an
aggregate with map-side partial aggregation, so a key that holds a third of
all rows is reduced inside every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of monotonically_increasing_id that hold the row index within a partition.
_ROW_BITS = 33


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _fix_partitions(tagged: DataFrame) -> DataFrame:
    """Checkpoint range-partitioned, tagged rows into the session's checkpoint folder.

    Spark samples range bounds with a seed that changes between executions,
    so two reads of the same range-partitioned plan may split rows
    differently; the order operators read their tagged rows twice (for
    per-partition totals and for the rows), so the rows are written once
    first. The folder must be shared storage on a cluster.
    """
    from ..session import checkpoint_root

    root = checkpoint_root(tagged.sparkSession)
    sc = tagged.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return tagged.checkpoint(eager=True)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               descending: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the least ``order`` (greatest if ``descending``).

    Implemented as ``min_by``/``max_by`` of the whole row, which Spark evaluates
    with a partial aggregate in each map task, so hot keys never pile up in one
    task. Column order is kept.
    """
    payload = [c for c in df.columns if c not in keys]
    by = F.struct(*_cols(order))
    row = F.struct(*[F.col(c) for c in payload])
    pick = F.max_by(row, by) if descending else F.min_by(row, by)
    out = df.groupBy(*keys).agg(pick.alias("_row"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in payload]) \
        .select(*df.columns)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (dictionary overwrite)."""
    return keep_first(df, keys, order, descending=True)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Up to ``n`` rows per group, ranked from 1 in ``order``.

    A ``row_number() <= n`` filter lets Spark insert a partial group limit in
    every map task before the shuffle, so a group's input is cut to ``n`` rows
    per task however large it is.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def row_position(df: DataFrame, order: Sequence[str | Column], pos_col: str = "pos",
                 num_partitions: int | None = None) -> DataFrame:
    """Dense zero-based position of each row in ``order``, without a global window.

    Rows are range-partitioned and sorted on ``order``; each row's index within
    its partition is added to the total count of all earlier partitions. The
    per-partition counts form a table with one row per partition, so the
    broadcast is bounded by the partition count, not by the data. The tagged
    rows are checkpointed into the session's ``spark.checkpoint.dir`` (which
    must be set) so that both uses see the same partitions and the positions
    stay fixed when a task is retried.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *_cols(order)).sortWithinPartitions(*_cols(order))
    tagged = _fix_partitions(ordered.withColumn("_pid", F.spark_partition_id())
                             .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long")).select("_pid", "_offset")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return tagged.join(F.broadcast(offsets), "_pid") \
        .withColumn(pos_col, (F.col("_offset") + local).cast("long")) \
        .drop("_pid", "_mid", "_offset")


def running_aggregate(df: DataFrame, order: Sequence[str | Column], value: str, out: str,
                      how: str = "sum", inclusive: bool = True,
                      num_partitions: int | None = None) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` in ``order``, without a global window.

    ``order`` must be a total order (no two rows equal in it). Rows are
    range-partitioned on ``order``; a window per range partition gives each
    row the aggregate of the earlier rows of its partition, and the totals of
    all earlier partitions (a table with one row per partition, broadcast) are
    folded in. With ``inclusive`` the row's own value counts; without it the
    first row gets null. Like ``row_position`` the partitioned rows are
    checkpointed into the session's checkpoint folder, so both uses see the
    same partitions.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = _fix_partitions(df.repartitionByRange(n, *_cols(order)).withColumn("_pid", F.spark_partition_id()))
    upto = 0 if inclusive else -1
    local = tagged.withColumn(
        "_local", agg(value).over(Window.partitionBy("_pid").orderBy(*_cols(order))
                                  .rowsBetween(Window.unboundedPreceding, upto)))
    totals = tagged.groupBy("_pid").agg(agg(value).alias("_total"))
    carry = totals.select("_pid", agg("_total").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    if how == "sum":
        both_null = F.col("_local").isNull() & F.col("_carry").isNull()
        combined = F.when(both_null, F.lit(None)).otherwise(
            F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0)))
    else:
        combined = F.greatest(F.col("_local"), F.col("_carry"))
    return local.join(F.broadcast(carry), "_pid").withColumn(out, combined).drop("_pid", "_local", "_carry")


def assign_chunks(df: DataFrame, size: int, pos_col: str = "pos", chunk_col: str = "chunk") -> DataFrame:
    """Consecutive chunks of ``size`` positions, numbered from 1."""
    if size < 1:
        raise ValueError("chunk size must be at least 1")
    return df.withColumn(chunk_col, (F.floor(F.col(pos_col) / F.lit(size)) + 1).cast("long"))


def occurrence_number(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                      col: str = "occurrence", num_partitions: int | None = None) -> DataFrame:
    """1 for the first row of each key in ``order``, 2 for the second, and so on.

    ``keys`` plus ``order`` must be a total order. Rows are range-partitioned
    on keys then order, so the rows of a key that holds a large share of the
    data are spread over several partitions instead of one task. Each row is
    numbered within its (partition, key) group, and the count of the key's rows
    in earlier partitions is added; that carry table has one row per
    (partition, key), and a key spans at most all partitions.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full = [*_cols(keys), *_cols(order)]
    tagged = _fix_partitions(df.repartitionByRange(n, *full).withColumn("_pid", F.spark_partition_id()))
    local = tagged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_pid", *keys).orderBy(*_cols(order))))
    counts = tagged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_c"))
    carry = counts.select(
        F.col("_pid").alias("_cpid"), *[F.col(k).alias(f"_ck{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_c").over(Window.partitionBy(*keys).orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_carry"))
    cond = [F.col("_pid") == F.col("_cpid")] + [F.col(k).eqNullSafe(F.col(f"_ck{i}")) for i, k in enumerate(keys)]
    joined = local.join(carry, cond)
    return joined.select(*df.columns, (F.col("_local") + F.col("_carry")).cast("long").alias(col))
