"""Golden cases for table comparison, catalog curation and drift audits.

Sample names, accessions, dataset paths and workflow files are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from datasets import sf_dir
from genowatch.operators.ordering import assign_chunks, row_position
from genowatch.plans import catalog, compare


def result_table(spark, rows):
    return spark.createDataFrame(rows, "row_pos long, samplename string, number_N string, pango_lineage string, "
                                       "extra string")


def test_compare_by_position_fixture(spark):
    left = result_table(spark, [(0, "s0", "1", "B.1", "x"), (1, "s1", "2", None, "y"), (2, "s2", "5", "BA.2", "z")])
    right = result_table(spark, [(0, "s0", "1.0", "B.1", "q"), (1, "s1", "3", None, "y"), (2, "s2", "5", None, "z")])
    res = compare.compare_tables(left, right)
    cells = {(r.row_pos, r.column_name): (r.self, r.other, r.is_diff) for r in res.cells.collect()}
    assert cells[(0, "number_N")] == ("EXACT_MATCH", "EXACT_MATCH", False)
    assert cells[(1, "number_N")] == ("2", "3", True)
    assert cells[(2, "pango_lineage")] == ("BA.2", "", True)
    assert cells[(1, "pango_lineage")] == ("EXACT_MATCH", "EXACT_MATCH", False)
    assert {r.column_name: r.n_diffs for r in res.diff_counts.collect()} == {"number_N": 1, "pango_lineage": 1}
    values = {(r.column_name, r.side, r.value): r.n for r in res.value_counts.collect()}
    assert values[("number_N", "self", "EXACT_MATCH")] == 2 and values[("pango_lineage", "other", "")] == 1
    assert res.same_dropped_columns and res.dropped_left == ["samplename", "extra"]


def test_comparisons_are_written(spark, scratch_dir):
    left = result_table(spark, [(0, "s0", "1", "B.1", "x"), (1, "s1", "2", None, "y")])
    right = result_table(spark, [(0, "s0", "1.0", "B.1", "q"), (1, "s1", "3", None, "y")])
    result = compare.compare_tables(left, right)
    wide = {r.row_pos: r.asDict() for r in result.masked_wide().groupBy("row_pos").agg(
        F.max("number_N").alias("number_N")).collect()}
    assert tuple(wide[1]["number_N"]) == ("2", "3") and tuple(wide[0]["number_N"]) == ("EXACT_MATCH", "EXACT_MATCH")
    cells = result.cells.withColumn("comparison_id", F.lit(7))
    compare.write_comparisons(cells, scratch_dir + "/out")
    assert spark.read.parquet(scratch_dir + "/out/diff_counts").filter("column_name = 'number_N'").collect() == [
        ("number_N", 1, 7)]
    masked = spark.read.parquet(scratch_dir + "/out/masked")
    assert masked.filter("number_N.other = '3'").select("row_pos", "comparison_id").collect() == [(1, 7)]
    assert spark.read.parquet(scratch_dir + "/out/value_counts").filter("value = '3'").count() == 1


def test_written_files_grow_with_comparisons_only(spark, scratch_dir):
    rows = spark.range(400).select((F.col("id") % 3).alias("comparison_id"), F.col("id").alias("row_pos"), F.lit("number_N").alias("column_name"),
                                   F.lit("1").alias("self"), F.col("id").cast("string").alias("other"), F.lit(True).alias("is_diff"))
    # small partitions stay apart, as those of large tables do
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        compare.write_comparisons(rows, scratch_dir + "/out")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for name, n_rows in (("masked", 400), ("diff_counts", 3), ("value_counts", 403)):
        written = spark.read.parquet(f"{scratch_dir}/out/{name}")
        assert written.count() == n_rows and len(written.inputFiles()) == 3


def test_compare_unequal_counts_and_keys(spark):
    left = result_table(spark, [(0, "s0", "1", "B.1", "x"), (1, "s1", "2", "B.2", "x")])
    right = result_table(spark, [(0, "s1", "2", "B.2", "x"), (1, "s0", "1", "B.1", "x"), (2, "s9", "1", "B", "x")])
    with pytest.raises(ValueError):
        compare.compare_tables(left, right)
    res = compare.compare_tables(left, right, key="samplename")
    rows = res.cells.collect()
    assert not [r for r in rows if r.matched and r.is_diff]
    unmatched = [(r.samplename, r.self, r.other) for r in rows if not r.matched]
    assert unmatched == [("s9", None, "s9")]


def test_table_compared_with_itself_has_no_differences(spark):
    qc = spark.read.parquet(sf_dir("sf0.001") + "/qc_results.parquet")
    left = qc.filter("side = 'left'")
    mirrored = left.unionByName(left.withColumn("side", F.lit("right")))
    cells = compare.compare_tables_by_position(mirrored)
    assert cells.filter("is_diff").count() == 0
    checks = compare.compare_row_count_check(mirrored).collect()
    assert all(r.aligned and not r.reordered for r in checks)


CATALOG_COLS = ["accession", "species", "family", "source_db", "completeness", "segment", "lineage", "line_no"]


def catalog_rows(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CATALOG_COLS[:-1]) + ", line_no long")


def test_sides_are_shuffled_only_to_pair_their_rows(spark):
    rows = [(1, "left", 0, "1"), (1, "right", 0, "1.0"), (1, "left", 1, None), (1, "right", 1, "x"),
            (2, "left", 0, "1"), (2, "right", 0, "1"), (2, "right", 1, "1"),  # one row more on the right
            (3, "left", 0, "a"), (3, "left", 0, "a"), (3, "right", 0, "b"), (3, "right", 0, "b"),
            (None, "left", 0, "1"), (None, "right", 0, "1")]
    qc = spark.createDataFrame(rows, "comparison_id long, side string, row_pos long, number_N string")
    cells = compare.compare_tables_by_position(qc, ["number_N"], ["number_N"])
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(comparison_id" in plan
    assert all("row_pos" in line for line in plan.splitlines() if "Exchange hashpartitioning" in line)
    assert sorted(tuple(r) for r in cells.collect()) == [
        (1, 0, "number_N", "EXACT_MATCH", "EXACT_MATCH", False), (1, 1, "number_N", "", "x", True),
        *[(3, 0, "number_N", "a", "b", True)] * 4]
    assert compare.compare_tables_by_position(qc.filter("comparison_id = 2"), ["number_N"]).count() == 0


def test_catalog_routes_fixture(spark):
    df = catalog_rows(spark, [
        ("V1", "Other", "Other", "GenBank", "complete", None, None, 1),
        ("V2", "Other", "Other", "RefSeq", "complete", None, None, 2),
        ("V3", "Other", "Other", "RefSeq", "complete", "L", None, 3),
        ("V4", "Other", "Hantaviridae", "RefSeq", "complete", None, None, 4),
        ("V5", "Other", "Other", "GenBank", "complete", "NA", None, 5),
        ("V6", "Other", "Other", "GenBank", "Complete", None, None, 6),
        ("V7", "Betacoronavirus pandemicum", "Other", "GenBank", "complete", None, "BA.2.1", 7),
        ("V8", None, None, None, "complete", None, None, 8),
    ])
    routes = {r.accession: r.route for r in catalog.classify_catalog_accessions(df).collect()}
    assert routes == {"V1": "direct", "V2": "excluded", "V3": "segmented", "V4": "segmented", "V5": "segmented",
                      "V6": "excluded", "V7": "excluded", "V8": "direct"}


def test_lineage_roots_and_representatives(spark):
    df = catalog_rows(spark, [
        ("A3", "x", "f", "GenBank", "complete", None, "B.1", 1), ("A1", "x", "f", "GenBank", "complete", None, "B.1.1", 2),
        ("A2", "x", "f", "GenBank", "partial", None, "BA.2.1", 3), ("A4", "x", "f", "GenBank", "complete", None, "BA.5", 4),
        ("A5", "x", "f", "GenBank", "complete", None, "XBB", 5), ("A6", "x", "f", "GenBank", "complete", None, "A", 6),
    ])
    roots = {r.root: r.n_lineages for r in catalog.lineage_roots(df).collect()}
    assert roots == {"B": 2, "BA": 2, "XBB": 1, "A": 1}
    reps = {(r.root, r.rank): r.accession for r in catalog.lineage_representatives(df, n=2).collect()}
    assert reps == {("B", 1): "A1", ("B", 2): "A3", ("BA", 1): "A4", ("XBB", 1): "A5", ("A", 1): "A6"}


def test_chunks_and_positions(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in (4, 2, 5, 1, 3)], "accession string")
    pos = assign_chunks(row_position(df, ["accession"]), 2).orderBy("pos").collect()
    assert [(r.accession, r.pos, r.chunk) for r in pos] == [
        ("id1", 0, 1), ("id2", 1, 1), ("id3", 2, 2), ("id4", 3, 2), ("id5", 4, 3)]
    big = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    got = row_position(big.repartition(13), ["k"], num_partitions=11).collect()
    assert sorted((r.pos, r.k) for r in got) == [(i, f"k{i:05d}") for i in range(5000)]


def test_taxon_map_assembly_wins(spark):
    df = catalog_rows(spark, [("V1", "x", "f", "GenBank", "complete", None, None, 1),
                              ("V2", "x", "Orthomyxoviridae", "GenBank", "complete", "4", None, 2)])
    reports = spark.createDataFrame([
        ("V1", "virus", ("first", 1), None, 1), ("V1", "virus", ("later", 1), None, 2),
        ("V1", "assembly", ("assembly name", 1), None, 3), ("V2", "gene", None, [("GCA_1",), ("GCF_9",)], 4),
        ("GCA_1", "assembly", ("segmented one", 2), None, 5), ("V2", "gene", None, [("gcf_2",)], 6),
    ], "accession string, report_kind string, organism struct<organism_name string, tax_id long>, "
       "annotations array<struct<assembly_accession string>>, line_no long")
    seg = {r.assembly_accession: r.n_segments for r in catalog.segments_to_assemblies(df, reports).collect()}
    assert seg == {"GCA_1": 1}
    taxa = {r.accession: r.taxon for r in catalog.accession_taxon_map(df, reports).collect()}
    assert taxa == {"V1": "assembly name", "GCA_1": "segmented one"}
