"""Golden cases for specimen and vendor cleansing, worked out by hand.

All specimen names, labs and places below are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from genowatch.plans import specimens, vendor
from genowatch.plans.profiles import BOTH, ISLAND, PARTNER

RAW_COLS = ["strain", "virus", "gisaid_epi_isl", "date", "location", "age", "pangolin_lineage",
            "authors", "date_submitted", "vendor", "title", "delivery_id", "line_no"]
SCHEMA = ", ".join(f"{c} string" for c in RAW_COLS[:-2]) + ", delivery_id long, line_no long"


def raw_rows(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(strain=None, virus="ncov", gisaid_epi_isl="EPI_1", date="2021-03-04", location="Alder",
                    age="30", pangolin_lineage="B.1", authors="Doe", date_submitted="2021-03-10",
                    vendor="LabCo", title="t", delivery_id=1, line_no=i + 1)
        base.update(r)
        full.append(tuple(base[c] for c in RAW_COLS))
    return spark.createDataFrame(full, SCHEMA)


AGES = [
    ("0", "0", "0-4"), ("0-4", "4", "0-4"), ("4.9", "4", "0-4"), ("5-17", "5", "5-17"), ("17", "17", "5-17"),
    ("18-49", "18", "18-49"), ("49 years", "49", "18-49"), ("50-64", "50", "50-64"), ("64", "64", "50-64"),
    ("65", "65", "65<"), ("123", "123", "65<"), ("124", "124", "unknown"), ("-1", "-1", "unknown"),
    ("151", "unknown", "unknown"), ("65+", "unknown", "unknown"), ("5d", "unknown", "unknown"),
    ("6 months", "unknown", "unknown"), (None, "unknown", "unknown"), (" 7 ", "7", "5-17"),
    ("1e2", "100", "65<"), ("NaN", "unknown", "unknown"), ("", "unknown", "unknown"), ("130", "130", "unknown"),
]


def test_age_parsing_and_bins(spark):
    df = raw_rows(spark, [dict(strain=f"s{i}", age=a) for i, (a, _, _) in enumerate(AGES)])
    got = {r.specimen_id: (r.age, r.age_bins) for r in specimens.cleanse_specimen_metadata(df).collect()}
    for i, (_, age, band) in enumerate(AGES):
        assert got[f"s{i}"] == (age, band), AGES[i]
    per_row = {r.line_no: (r.raw_age, r.age, r.age_bins) for r in specimens.specimen_age_bins(df).collect()}
    for i, (raw, age, band) in enumerate(AGES):
        assert per_row[i + 1] == (raw, age, band)


def test_ids_profiles_and_scrubbing(spark):
    df = raw_rows(spark, [
        dict(strain="hCoV-19/USA/CA-LAB-7/2021", authors="Doe,Unknown Lab", date="2021_03_04"),
        dict(strain="hCoV-19/USA/TX-9/2021", date="2021-03"),
        dict(strain="hCoV-19/USA/PR-CVL-1/2021", date=None),
        dict(strain="a/b", age="10"),
        dict(strain="a_b", age="20"),
        dict(strain="x|y\nz", authors="line\nbreak"),
    ])
    default = {r.specimen_id: r for r in specimens.cleanse_specimen_metadata(df).collect()}
    assert "hCoV-19_USA_CA-LAB-7_2021" in default
    row = default["hCoV-19_USA_CA-LAB-7_2021"]
    assert row.authors == "Doe unknown Lab" and row.collection_date == "2021-03-04"
    assert default["hCoV-19_USA_TX-9_2021"].collection_date == "2021-03"
    assert default["hCoV-19_USA_PR-CVL-1_2021"].collection_date == "unknown"
    assert default["a_b"].age == "10"  # first row wins after cleaning
    assert default["x_y z"].authors == "line break"
    partner = {r.specimen_id for r in specimens.cleanse_specimen_metadata(df, PARTNER).collect()}
    assert {"LAB-7", "hCoV-19_USA_TX-9"} <= partner
    island = specimens.cleanse_specimen_metadata(df, ISLAND)
    assert "pango_lineage" not in island.columns
    assert not [r for r in island.collect() if "PR-CVL" in r.specimen_id]
    both = specimens.cleanse_specimen_metadata(df, BOTH)
    assert both.columns == island.columns
    assert "LAB-7" in {r.specimen_id for r in both.collect()}


def test_output_columns_and_missing_strains(spark):
    df = raw_rows(spark, [dict(strain=None), dict(strain="NA", age="3"), dict(strain="ok")])
    out = specimens.cleanse_specimen_metadata(df)
    assert out.columns[0] == "specimen_id" and out.columns[-1] == "age_bins"
    assert "sequencing_lab" not in out.columns and "title" not in out.columns
    ids = sorted(r.specimen_id for r in out.collect())
    assert ids == ["ok", "unknown"]
    unknown = [r for r in out.collect() if r.specimen_id == "unknown"][0]
    assert unknown.age == "30"  # the first missing-strain row wins


def test_required_columns(spark):
    df = raw_rows(spark, [dict(strain="a")]).drop("date_submitted")
    with pytest.raises(ValueError):
        specimens.cleanse_specimen_metadata(df)


def test_collisions_and_validation(spark):
    df = raw_rows(spark, [
        dict(strain="a/b"), dict(strain="a_b"), dict(strain="a_b"), dict(strain="c"), dict(strain="c"),
        dict(strain=None, date="2021-02-30"), dict(strain="d", date="2021-03-04", date_submitted="2021-03-01"),
        dict(strain="e", age="65+", date="2021_13"),
    ])
    col = {r.specimen_id: (r.n_strains, r.n_rows, r.kept_strain) for r in specimens.specimen_id_collisions(df).collect()}
    assert col == {"a_b": (2, 3, "a/b")}
    reasons = {r.line_no: list(r.reasons) for r in specimens.specimen_row_validation(df).collect()}
    assert reasons[1] == []
    assert reasons[6] == ["missing_strain", "bad_date"]
    assert reasons[7] == ["submitted_before_collection"]
    assert reasons[8] == ["bad_date", "bad_age"]
    assert specimens.quarantine_rows(df).count() == 3


def test_dashboard_records(spark):
    rows = [("s1", "Alder", "Birch", "S:A1B|N:C2D", "UNKNOWN", "Uneven pairs: 3, 4", "n/a", 'say "hi"')]
    df = spark.createDataFrame(rows, "specimen_id string, County string, county string, nextclade_aa_subs string, "
                                     "sex string, reads string, host string, note2 string")
    rec = json.loads(specimens.dashboard_records(df).first().record)
    assert list(rec) == ["specimen_id", "county", "nextclade_aa_subs", "sex", "reads", "host", "note2", "notes"]
    assert rec == {"specimen_id": "s1", "county": "Birch", "nextclade_aa_subs": "S:A1B,N:C2D", "sex": "",
                   "reads": "", "host": "n/a", "note2": 'say "hi"', "notes": ""}


def test_vendor_cleansing(spark):
    zips = spark.createDataFrame([("00101", "Alder", 1), ("00102", "Birch", 2), ("00102", "Cedar", 3)],
                                 "zip_code string, county string, line_no long")
    raw = spark.createDataFrame([
        ("v1", "3/4/2021", "00101-1234", "LA", "Lab,Inc", "EPI1", "20A", "B.1", "b1.csv", 1),
        ("v2", "2021_03_04", "00102", "LA", "A/B", "EPI2", "20B", "B.2", "b1.csv", 2),
        ("v3", None, "99999", "LA", "Unknown", "EPI3", "20C", "B.3", "b1.csv", 3),
        ("v4", "2021-03-04", None, "LA", "X", "EPI4", "20D", "B.4", "b1.csv", 4),
        ("v4", "2021-03-04", None, "LA", "X", "EPI4", "20D", "B.4", "b2.csv", 1),
    ], "vendor_accession string, collection_date string, zip string, state string, vendor string, "
       "GISAID_accession string, clade_Nextclade_clade string, lineage_PANGO_lineage string, "
       "batch_file string, line_no long")
    out = vendor.cleanse_vendor_metadata(raw, zips)
    assert out.columns == ["specimen_id", "collection_date", "zip", "state", "sequencing_lab", "gisaid_accession",
                           "nextclade_clade", "pango_lineage", "county", "batch_file", "line_no"]
    got = {(r.batch_file, r.line_no): (r.zip, r.county, r.collection_date, r.sequencing_lab) for r in out.collect()}
    assert got[("b1.csv", 1)] == ("00101-1234", "Alder", "3-4-2021", "Lab_Inc")
    assert got[("b1.csv", 2)] == ("00102", "Cedar", "2021-03-04", "A_B")
    assert got[("b1.csv", 3)] == ("99999", "unknown", "unknown", "unknown")
    assert got[("b1.csv", 4)] == ("unknown", "unknown", "2021-03-04", "X")
    assert out.count() == 5
    quality = {r.zip: r.status for r in vendor.vendor_zip_quality(raw, zips).collect()}
    assert quality == {"00101-1234": "ok", "00102": "ok", "99999": "unmatched", None: "missing"}
    lookup = {r.zip_code: (r.county, r.n_rows) for r in vendor.zip_county_lookup(zips).collect()}
    assert lookup == {"00101": ("Alder", 1), "00102": ("Cedar", 2)}


def test_result_does_not_depend_on_partitioning(spark):
    df = raw_rows(spark, [dict(strain=f"s{i % 7}", age=str(i)) for i in range(60)])
    one = sorted(specimens.cleanse_specimen_metadata(df.coalesce(1)).collect())
    many = sorted(specimens.cleanse_specimen_metadata(df.repartition(7, F.rand(3))).collect())
    assert one == many
