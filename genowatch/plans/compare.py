"""Cell-by-cell comparison of workflow result tables.

A validation run compares a workflow's result table against a reference run.
Only the result columns that matter for validation are compared; rows pair by
position (the default) or by sample name. The output is a long table of
masked cells (one row per row and column), from which the per-column
difference counts and value counts are aggregates.

``qc_results`` holds many comparisons at once: ``comparison_id`` identifies
the pair of tables and ``side`` (``left``/``right``) the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import occurrence_number
from ..session import read_table, stored
from ..sinks.exchange import kept_and_written

# Result columns whose values are numbers: '1' equals '1.0'.
NUMERIC_COLUMNS = (
    "assembly_length_unambiguous", "assembly_mean_coverage", "kraken_human", "kraken_human_dehosted",
    "kraken_sc2", "kraken_sc2_dehosted", "meanbaseq_trim", "meanmapq_trim", "number_Degenerate",
    "number_N", "number_Total", "percent_reference_coverage", "vadr_num_alerts",
    "primer_trimmed_read_percent",
)
# Result columns compared as exact text.
TEXT_COLUMNS = (
    "assembly_method", "nextclade_aa_dels", "nextclade_aa_subs", "nextclade_clade", "pango_lineage",
    "pangolin_conflicts", "pangolin_notes", "primer_bed_name", "seq_platform", "validation_set",
)
COMPARED_COLUMNS = NUMERIC_COLUMNS + TEXT_COLUMNS
MATCH = "EXACT_MATCH"
# A plain decimal number (optional sign, fraction and exponent; no spaces).
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def cells_equal(a: F.Column, b: F.Column, numeric: bool) -> F.Column:
    """Equality of two cells whose nulls are already ''."""
    same_text = a == b
    if not numeric:
        return same_text
    da = F.when(a.rlike(DECIMAL_PATTERN), a.try_cast("double"))
    db = F.when(b.rlike(DECIMAL_PATTERN), b.try_cast("double"))
    finite = da.isNotNull() & db.isNotNull() & ~F.isnan(da) & ~F.isnan(db) & \
        (F.abs(da) < F.lit(float("inf"))) & (F.abs(db) < F.lit(float("inf")))
    return F.when(finite, da == db).otherwise(same_text)


def masked_cells(paired: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 numeric: Sequence[str]) -> DataFrame:
    """One row per paired row and compared column: ``column_name``, masked ``self``/``other``, ``is_diff``.

    The paired row is first exploded into plain ``(column_name, left, right)``
    cells and the equality rule is applied once per cell, so the generated code
    stays small however many columns are compared.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.coalesce(F.col(f"_l_{c}"), F.lit("")).alias("_a"),
                               F.coalesce(F.col(f"_r_{c}"), F.lit("")).alias("_b")) for c in columns])
    long = paired.select(*keys, F.inline(pairs))
    num_cols = [c for c in columns if c in numeric]
    is_num = F.col("column_name").isin(*num_cols) if num_cols else F.lit(False)
    a, b = F.col("_a"), F.col("_b")
    eq = F.when(is_num, cells_equal(a, b, True)).otherwise(cells_equal(a, b, False))
    return long.select(*keys, "column_name",
                       F.when(eq, F.lit(MATCH)).otherwise(a).alias("self"),
                       F.when(eq, F.lit(MATCH)).otherwise(b).alias("other"),
                       (~eq).alias("is_diff"))


def _side(df: DataFrame, side: str, prefix: str, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    return df.filter(F.col("side") == side).select(
        *keys, *[F.col(c).alias(f"{prefix}{c}") for c in columns])


def side_counts(qc: DataFrame) -> DataFrame:
    """Rows per side of every comparison."""
    return qc.groupBy("comparison_id").agg(
        F.count_if(F.col("side") == "left").cast("long").alias("left_rows"),
        F.count_if(F.col("side") == "right").cast("long").alias("right_rows"))


def _cells_by_position(qc: DataFrame, columns: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """Masked cells of every comparison, its sides paired by position."""
    keys = ["comparison_id", "row_pos"]
    left = _side(qc, "left", "_l_", columns, keys)
    right = _side(qc, "right", "_r_", columns, keys)
    return masked_cells(left.join(right, keys, "inner"), keys, columns, numeric)


def compare_tables_by_position(qc: DataFrame, columns: Sequence[str] = COMPARED_COLUMNS,
                               numeric: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Masked cells of every comparison whose sides have equal row counts, paired by position.

    The IDs of these comparisons are stored first, below the session's checkpoint
    folder. Spark then knows their size, and while they are few it selects their
    rows as it reads them instead of shuffling both sides once more.
    """
    aligned = side_counts(qc).filter(F.col("left_rows") == F.col("right_rows")).select("comparison_id")
    selected = qc.join(stored(aligned, "aligned-comparisons"), "comparison_id", "left_semi")
    return _cells_by_position(selected, columns, numeric)


def compare_tables_by_key(qc: DataFrame, columns: Sequence[str] = COMPARED_COLUMNS,
                          numeric: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Masked cells with rows paired by sample name (nth occurrence with nth occurrence)."""
    occ = occurrence_number(qc, ["comparison_id", "side", "samplename"], ["row_pos"])
    keys = ["comparison_id", "samplename", "occurrence"]
    left = _side(occ, "left", "_l_", columns, keys).withColumn("_in_l", F.lit(True))
    right = _side(occ, "right", "_r_", columns, keys).withColumn("_in_r", F.lit(True))
    joined = left.join(right, keys, "full_outer")
    both = joined.filter(F.col("_in_l") & F.col("_in_r"))
    matched = masked_cells(both, keys, columns, numeric).withColumn("matched", F.lit(True))
    one_side = joined.filter(F.col("_in_l").isNull() | F.col("_in_r").isNull()).select(
        *keys,
        F.lit(None).cast("string").alias("column_name"),
        F.when(F.col("_in_l"), F.col("samplename")).alias("self"),
        F.when(F.col("_in_r"), F.col("samplename")).alias("other"),
        F.lit(True).alias("is_diff"),
        F.lit(False).alias("matched"))
    return matched.unionByName(one_side)


def compare_diff_counts(cells: DataFrame) -> DataFrame:
    """Differing cells per comparison and column (zeros included)."""
    return cells.groupBy("comparison_id", "column_name").agg(
        F.count_if("is_diff").cast("long").alias("n_diffs"))


def compare_value_counts(cells: DataFrame) -> DataFrame:
    """Cells per comparison, column, side and masked value."""
    long = cells.select("comparison_id", "column_name", F.inline(F.array(
        F.struct(F.lit("self").alias("side"), F.col("self").alias("value")),
        F.struct(F.lit("other").alias("side"), F.col("other").alias("value")))))
    return long.groupBy("comparison_id", "column_name", "side", "value").agg(
        F.count(F.lit(1)).cast("long").alias("n"))


def compare_row_count_check(qc: DataFrame) -> DataFrame:
    """Row counts per side, whether they align, and whether the right side is a reordering."""
    counts = side_counts(qc).withColumn("aligned", F.col("left_rows") == F.col("right_rows"))
    names = qc.groupBy("comparison_id", "samplename").agg(
        F.count_if(F.col("side") == "left").alias("_l"), F.count_if(F.col("side") == "right").alias("_r")) \
        .groupBy("comparison_id").agg(F.bool_and(F.col("_l") == F.col("_r")).alias("_same_names"))
    left = qc.filter(F.col("side") == "left").select("comparison_id", "row_pos", F.col("samplename").alias("_ln"))
    right = qc.filter(F.col("side") == "right").select("comparison_id", "row_pos", F.col("samplename").alias("_rn"))
    moved = left.join(right, ["comparison_id", "row_pos"]).groupBy("comparison_id").agg(
        F.bool_or(~F.col("_ln").eqNullSafe(F.col("_rn"))).alias("_moved"))
    out = counts.join(names, "comparison_id", "left").join(moved, "comparison_id", "left")
    reordered = F.col("aligned") & F.coalesce(F.col("_same_names"), F.lit(False)) & \
        F.coalesce(F.col("_moved"), F.lit(False))
    return out.select("comparison_id", "left_rows", "right_rows", "aligned", reordered.alias("reordered"))


def compare_summary_by_column(cells: DataFrame) -> DataFrame:
    """Share of differing cells per column across all aligned comparisons."""
    per = cells.groupBy("comparison_id", "column_name").agg(
        F.count(F.lit(1)).alias("_cells"), F.count_if("is_diff").alias("n_diffs"))
    return per.groupBy("column_name").agg(
        F.sum("_cells").cast("long").alias("n_cells"),
        F.sum("n_diffs").cast("long").alias("n_diffs"),
        (F.sum("n_diffs") / F.sum("_cells")).alias("diff_rate"),
        F.count_if(F.col("n_diffs") > 0).cast("long").alias("n_comparisons_with_diff"))


def masked_wide(cells: DataFrame, columns: Sequence[str] = COMPARED_COLUMNS) -> DataFrame:
    """One row per compared row, one struct column (self, other) per compared column."""
    key = [c for c in cells.columns if c not in ("column_name", "self", "other", "is_diff", "matched")]
    return cells.filter(F.col("column_name").isNotNull()).groupBy(*key).pivot("column_name", list(columns)).agg(
        F.first(F.struct("self", "other")))


def write_comparisons(cells: DataFrame, path: str) -> None:
    """Write ``masked``, ``diff_counts`` and ``value_counts`` below ``path``, with a folder for each comparison.

    Rows of a comparison come together first, or every task would write a file
    for every comparison. Rebalancing still splits a comparison that is large.
    """
    for name, table in (("masked", masked_wide(cells)), ("diff_counts", compare_diff_counts(cells)),
                        ("value_counts", compare_value_counts(cells))):
        table.hint("rebalance", F.col("comparison_id")).write.partitionBy("comparison_id").parquet(f"{path}/{name}")


@dataclass
class TableComparison:
    """Result of comparing two tables: masked cells, counts and the dropped-column check."""

    cells: DataFrame
    diff_counts: DataFrame
    value_counts: DataFrame
    same_dropped_columns: bool
    dropped_left: list[str]
    dropped_right: list[str]

    def masked_wide(self) -> DataFrame:
        """One row per compared row, one struct column (self, other) per compared column."""
        return masked_wide(self.cells, [r.column_name for r in self.diff_counts.select("column_name").collect()])


def compare_tables(left: DataFrame, right: DataFrame, key: str | None = None,
                   columns: Sequence[str] = COMPARED_COLUMNS, numeric: Sequence[str] = NUMERIC_COLUMNS,
                   order: str = "row_pos") -> TableComparison:
    """Compare two result tables; rows pair by position (``order``) or by ``key``.

    Positional pairing requires equal row counts and raises otherwise. Columns
    outside ``columns`` are dropped on both sides; whether both sides dropped
    the same ordered list of columns is reported.
    """
    one_sided = [c for c in columns if (c in left.columns) != (c in right.columns)]
    if one_sided:
        raise ValueError(f"only one table has these compared columns: {', '.join(one_sided)}")
    kept = [c for c in columns if c in left.columns]
    dropped_l = [c for c in left.columns if c not in columns and c != order]
    dropped_r = [c for c in right.columns if c not in columns and c != order]
    if key is None:
        n_l, n_r = left.count(), right.count()
        if n_l != n_r:
            raise ValueError(f"cannot pair by position: {n_l} rows against {n_r}")
    stacked = left.select(F.lit(0).alias("comparison_id"), F.lit("left").alias("side"),
                          F.col(order).alias("row_pos"),
                          (F.col(key) if key else F.lit(None).cast("string")).alias("samplename"),
                          *[F.col(c).cast("string") for c in kept]) \
        .unionByName(right.select(F.lit(0).alias("comparison_id"), F.lit("right").alias("side"),
                                  F.col(order).alias("row_pos"),
                                  (F.col(key) if key else F.lit(None).cast("string")).alias("samplename"),
                                  *[F.col(c).cast("string") for c in kept]))
    cells = (compare_tables_by_key(stacked, kept, numeric) if key
             else _cells_by_position(stacked, kept, numeric)).drop("comparison_id")
    diff = cells.filter(F.col("column_name").isNotNull()).groupBy("column_name").agg(
        F.count_if("is_diff").cast("long").alias("n_diffs"))
    values = compare_value_counts(cells.filter(F.col("column_name").isNotNull())
                                  .withColumn("comparison_id", F.lit(0))).drop("comparison_id")
    return TableComparison(cells, diff, values, dropped_l == dropped_r, dropped_l, dropped_r)


# --- jobs over a folder of tables -------------------------------------------

def _paired_cells(spark: SparkSession, root: str) -> DataFrame:
    return compare_tables_by_position(read_table(spark, root, "qc_results"))


def compare_tables_by_position_job(spark: SparkSession, root: str) -> DataFrame:
    """The masked cells of all comparisons; wide tables and counts are written below the checkpoint folder."""
    return kept_and_written(_paired_cells(spark, root), "comparisons", write_comparisons)


def compare_tables_by_key_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_tables_by_key(read_table(spark, root, "qc_results"))


def compare_diff_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_diff_counts(_paired_cells(spark, root))


def compare_value_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_value_counts(_paired_cells(spark, root))


def compare_row_count_check_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_row_count_check(read_table(spark, root, "qc_results"))


def compare_summary_by_column_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_summary_by_column(_paired_cells(spark, root))


# --- reference SQL (DuckDB dialect) ------------------------------------------

def _eq_sql(c: str) -> str:
    a, b = f"coalesce(l.{c}, '')", f"coalesce(r.{c}, '')"
    if c not in NUMERIC_COLUMNS:
        return f"({a} = {b})"
    pat = "'^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$'"
    da = f"(CASE WHEN regexp_matches({a}, {pat}) THEN TRY_CAST({a} AS DOUBLE) END)"
    db = f"(CASE WHEN regexp_matches({b}, {pat}) THEN TRY_CAST({b} AS DOUBLE) END)"
    return (f"(CASE WHEN isfinite({da}) AND isfinite({db}) THEN {da} = {db} ELSE {a} = {b} END)")


def _cells_sql(join_keys: str, select_keys: str) -> str:
    parts = []
    for c in COMPARED_COLUMNS:
        eq = _eq_sql(c)
        parts.append(f"SELECT {select_keys}, '{c}' AS column_name, "
                     f"CASE WHEN {eq} THEN 'EXACT_MATCH' ELSE coalesce(l.{c}, '') END AS self, "
                     f"CASE WHEN {eq} THEN 'EXACT_MATCH' ELSE coalesce(r.{c}, '') END AS other, "
                     f"NOT {eq} AS is_diff FROM {join_keys}")
    return "\nUNION ALL\n".join(parts)


COMPARE_TABLES_BY_POSITION_SQL = f"""
WITH a AS (SELECT comparison_id FROM qc_results GROUP BY 1
           HAVING count_if(side = 'left') = count_if(side = 'right')),
lt AS (SELECT * FROM qc_results WHERE side = 'left' AND comparison_id IN (SELECT comparison_id FROM a)),
rt AS (SELECT * FROM qc_results WHERE side = 'right' AND comparison_id IN (SELECT comparison_id FROM a))
{_cells_sql("lt l JOIN rt r ON l.comparison_id = r.comparison_id AND l.row_pos = r.row_pos",
            "l.comparison_id, l.row_pos")}
"""

COMPARE_DIFF_COUNTS_SQL = f"""
SELECT comparison_id, column_name, count_if(is_diff)::BIGINT AS n_diffs
FROM ({COMPARE_TABLES_BY_POSITION_SQL}) GROUP BY ALL
"""

COMPARE_VALUE_COUNTS_SQL = f"""
WITH c AS ({COMPARE_TABLES_BY_POSITION_SQL}),
v AS (SELECT comparison_id, column_name, 'self' AS side, self AS value FROM c
      UNION ALL SELECT comparison_id, column_name, 'other', other FROM c)
SELECT comparison_id, column_name, side, value, count(*)::BIGINT AS n FROM v GROUP BY ALL
"""

COMPARE_SUMMARY_BY_COLUMN_SQL = f"""
WITH c AS ({COMPARE_TABLES_BY_POSITION_SQL}),
p AS (SELECT comparison_id, column_name, count(*) AS cells, count_if(is_diff) AS diffs FROM c GROUP BY ALL)
SELECT column_name, sum(cells)::BIGINT AS n_cells, sum(diffs)::BIGINT AS n_diffs,
       sum(diffs) / sum(cells) AS diff_rate, count_if(diffs > 0)::BIGINT AS n_comparisons_with_diff
FROM p GROUP BY column_name
"""

COMPARE_ROW_COUNT_CHECK_SQL = """
WITH c AS (SELECT comparison_id, count_if(side = 'left')::BIGINT AS left_rows,
                  count_if(side = 'right')::BIGINT AS right_rows FROM qc_results GROUP BY 1),
n AS (SELECT comparison_id, bool_and(l = r) AS same FROM
        (SELECT comparison_id, samplename, count_if(side = 'left') AS l, count_if(side = 'right') AS r
         FROM qc_results GROUP BY ALL) GROUP BY 1),
m AS (SELECT l.comparison_id, bool_or(l.samplename IS DISTINCT FROM r.samplename) AS moved
      FROM qc_results l JOIN qc_results r ON l.comparison_id = r.comparison_id AND l.row_pos = r.row_pos
      WHERE l.side = 'left' AND r.side = 'right' GROUP BY 1)
SELECT c.comparison_id, left_rows, right_rows, left_rows = right_rows AS aligned,
       (left_rows = right_rows) AND coalesce(n.same, false) AND coalesce(m.moved, false) AS reordered
FROM c LEFT JOIN n USING (comparison_id) LEFT JOIN m USING (comparison_id)
"""

COMPARE_TABLES_BY_KEY_SQL = f"""
WITH o AS (SELECT *, (row_number() OVER (PARTITION BY comparison_id, side, samplename ORDER BY row_pos))::BIGINT
                  AS occurrence FROM qc_results),
lt AS (SELECT * FROM o WHERE side = 'left'), rt AS (SELECT * FROM o WHERE side = 'right')
{_cells_sql("lt l JOIN rt r ON l.comparison_id = r.comparison_id AND l.samplename = r.samplename "
            "AND l.occurrence = r.occurrence", "l.comparison_id, l.samplename, l.occurrence").replace(
    " AS is_diff FROM", " AS is_diff, true AS matched FROM")}
UNION ALL
SELECT comparison_id, samplename, occurrence, NULL, samplename, NULL, true, false FROM lt
WHERE NOT EXISTS (SELECT 1 FROM rt WHERE rt.comparison_id = lt.comparison_id AND rt.samplename = lt.samplename
                  AND rt.occurrence = lt.occurrence)
UNION ALL
SELECT comparison_id, samplename, occurrence, NULL, NULL, samplename, true, false FROM rt
WHERE NOT EXISTS (SELECT 1 FROM lt WHERE rt.comparison_id = lt.comparison_id AND rt.samplename = lt.samplename
                  AND rt.occurrence = lt.occurrence)
"""
