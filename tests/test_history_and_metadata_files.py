"""Change log, export history, metadata files and lineage growth. All specimens and files are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from datasets import sf_dir
from genowatch.plans.growth import fit_growth, lineage_growth_rates
from genowatch.session import read_table
from genowatch.sources import metadata_files


def test_records_of_quoted_files():
    split = metadata_files.split_records
    assert split('a\tb\r\n\r\n"x\ty\n""z"""\tn\n\t\n"q"r\t"') is None
    assert split('a\tb\r\n\r\n"x\ty\n""z"""\tn\r\n\t\n"q"r\t5"\n""\nlast\t') == [["a", "b"], ['x\ty\n"z"', "n"], ["", ""], ["qr", '5"'], [""], ["last", ""]]
    assert split("") == split("\n\r\n") == [] and split('"a""b') is None and split("a") == [["a"]]


def test_metadata_files_load_and_quarantine(spark, scratch_dir):
    header = "age\tdate\tstrain\tnote\tdate_submitted\tstrain"
    texts = {"good": f'{header}\n5\t2021\ts1\tx\t2022\tother\nNA\t"N/A"\ts2\n1\t2\t3\t4\t5\t6\t7\n\n7\t\t"s ""3"""\t\tU\t\n', "no_age": "strain\tdate\tdate_submitted\na\tb\tc\n", "open": f'{header}\n"5\t', "empty": "", "null": None}
    rows = metadata_files.load_metadata_files(spark.createDataFrame(list(texts.items()), "file_path string, text string"), scratch_dir + "/load")
    assert rows.columns == ["file_path", "row_no", *metadata_files.METADATA_COLUMNS]
    assert sorted(tuple(r) for r in rows.select("row_no", "strain", "age", "date", "date_submitted", "virus").collect()) == [
        (1, "s1", "5", "2021", "2022", None), (2, "s2", None, None, None, None), (4, 's "3"', "7", None, "U", None)]
    bad = spark.read.parquet(scratch_dir + "/load/quarantine").collect()
    assert {(r.file_path, r.row_no, r.reason) for r in bad} == {("good", 3, "too_many_fields"), ("no_age", None, "missing_column"), ("open", None, "open_quote"), ("empty", None, "missing_column"), ("null", None, "missing_column")}


def test_delivered_metadata_files_equal_the_csv_module(spark):
    import csv
    import io

    root = sf_dir("sf0.01")
    files = {r.file_path: r.text for r in read_table(spark, root, "metadata_files").collect()}
    want = {p: len([r for r in csv.reader(io.StringIO(t, newline=""), delimiter="\t") if r]) - 1 for p, t in files.items()}
    counts = {r.file_path: r["count"] for r in metadata_files.read_metadata_texts(read_table(spark, root, "metadata_files")).filter("row_no is not null").groupBy("file_path").count().collect()}
    assert counts and all(want[p] == n for p, n in counts.items())


def test_growth_equals_a_known_fit(spark):
    own, total = np.array([[0., 10, 20, 40], [5, 0, 0, 0], [3, 3, 3, 3], [0, 0, 2, 9]]), np.array([[50., 60, 60, 80], [5, 9, 9, 9], [3, 3, 3, 3], [9, 9, 9, 9]])
    slope, error, share = fit_growth(own, total)
    assert np.isnan(slope).tolist() == [False, True, True, True]
    x = np.arange(4) - 3.0
    p = 1 / (1 + np.exp(-(np.log(share[0] / (1 - share[0])) + slope[0] * x)))
    assert abs((own[0] - total[0] * p).sum()) < 1e-6 and abs(((own[0] - total[0] * p) * x).sum()) < 1e-6
    w = total[0] * p * (1 - p)
    assert abs(error[0] - np.linalg.inv([[w.sum(), (w * x).sum()], [(w * x).sum(), (w * x * x).sum()]])[1, 1] ** 0.5) < 1e-9
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(weeks=k) for k in (0, 1, 3)]
    rows = [(weeks[0], "A", 5), (weeks[0], "B", 1), (weeks[1], "A", 3), (weeks[1], "B", 4), (weeks[2], "B", 2), (weeks[2], "unknown", 9)]
    found = {(r.week_start, r.pango_lineage): r for r in lineage_growth_rates(spark.createDataFrame(rows, "week_start date, pango_lineage string, n_specimens long"), 3).collect()}
    assert {k: (r.n_specimens, r.n_total) for k, r in found.items()} == {(weeks[0], "A"): (5, 6), (weeks[0], "B"): (1, 6), (weeks[1], "A"): (8, 13), (weeks[1], "B"): (5, 13), (weeks[2], "A"): (3, 9), (weeks[2], "B"): (6, 9)}
    assert found[weeks[0], "A"].growth_factor is None and abs(found[weeks[1], "B"].growth_factor - (4 / 3) / (1 / 5)) < 1e-6
