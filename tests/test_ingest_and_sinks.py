"""Streaming ingest, sinks and plan-shape checks.

Deliveries, specimens and sequences below are made up for the tests.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from datasets import sf_dir
from genowatch.plans import specimens

META_COLS = ["strain", "date", "location", "age", "pangolin_lineage", "date_submitted", "delivery_id", "line_no"]
META_SCHEMA = ", ".join(f"{c} string" for c in META_COLS[:-2]) + ", delivery_id long, line_no long"
REC_SCHEMA = "header string, sequence_text string, file_name string, delivery_id long, record_no long"


def member_tables(spark):
    meta = spark.createDataFrame([
        ("s1", "2021-01-01", "Alder", "10", "B.1", "2021-01-05", 1, 1),
        ("s1", "2021-01-01", "Alder", "20", "B.1", "2021-01-05", 1, 2),
        ("s2", "2021-01-02", "Birch", "40", "B.2", "2021-01-06", 1, 3),
        ("s1", "2021-02-01", "Alder", "30", "B.3", "2021-02-05", 2, 1),
        ("s3", "2021-02-02", "Cedar", "50", "B.1", "2021-02-06", 2, 2),
        ("s4", "2021-03-02", "Cedar", "60", "B.4", "2021-03-06", 3, 1),
    ], META_SCHEMA)
    recs = spark.createDataFrame([
        ("s1", "AC\n", "x.fasta", 1, 1), ("s2", "GG\n", "x.fasta", 1, 2), ("s3", "TT\n", "y.fasta", 2, 1),
        ("s9", "CC\n", "y.fasta", 2, 2), ("s4", "AA\n", "z.fasta", 3, 1),
    ], REC_SCHEMA)
    return meta, recs


def arrivals(spark, rows):
    return spark.createDataFrame(rows, "path string, name string, length long, modification_time timestamp, "
                                       "delivery_id long")


def event(name, minute, delivery):
    return (f"inbox/{name}", name, 100, dt.datetime(2024, 1, 1, 0, minute), delivery)


def write_events(spark, folder, rows, part):
    arrivals(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{part}"))


def _inbox(spark, scratch_dir, ev):
    folder = os.path.join(scratch_dir, "inbox-set")
    ev.coalesce(1).write.mode("overwrite").parquet(folder)
    return folder


def _table_folders(spark, root):
    """The tables that the ingest jobs read, each a folder of several files."""
    meta, recs = member_tables(spark)
    events = arrivals(spark, [event(f"gisaid_auspice_input_{k}.tar", k, k) for k in (1, 2, 3)])
    for name, rows in {"deliveries": events, "specimen_metadata": meta, "sequence_records": recs}.items():
        rows.repartition(3).write.parquet(f"{root}/{name}.parquet")


def test_approximate_distinct_counts(spark):
    raw = spark.read.parquet(sf_dir("sf0.01") + "/specimen_metadata.parquet")
    approx = specimens.approx_distinct_specimens_by_county_month(raw)
    month = F.when(F.length("date") >= 7, F.translate(F.substring("date", 1, 7), "_", "-"))
    exact = raw.groupBy(F.col("location").alias("county"), month.alias("month")) \
        .agg(F.count_distinct("strain").alias("exact"))
    both = approx.join(exact, [approx.county.eqNullSafe(exact.county), approx.month.eqNullSafe(exact.month)])
    for r in both.collect():
        if r.exact < 100:
            assert r.approx_strains == r.exact
        else:
            assert abs(r.approx_strains - r.exact) <= 0.05 * r.exact
    big = spark.range(0, 20000).select(F.lit("x").alias("location"), F.lit("2021-01-01").alias("date"),
                                       F.concat(F.lit("s"), F.col("id").cast("string")).alias("strain"))
    est = specimens.approx_distinct_specimens_by_county_month(big).first().approx_strains
    assert abs(est - 20000) <= 1000


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pruning_and_partial_aggregation(spark):
    df = specimens.cleanse_specimen_metadata_job(spark, sf_dir("sf0.001"))
    plan = _plan(df)
    assert "partial_min_by" in plan
    scan = specimens.county_age_bin_counts_job(spark, sf_dir("sf0.001"))
    text = scan._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in text and "title" not in text.split("ReadSchema")[1].split("\n")[0]
