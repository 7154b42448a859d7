"""Files with fixed headers, and pointer rows merged into an entity table. All specimens are made up for the tests."""

import glob

from genowatch.operators.joins import upsert_entities
from genowatch.sinks import exchange


def lines(path: str) -> list[str]:
    found = []
    for name in sorted(glob.glob(f"{path}/**/part-*", recursive=True)):
        with open(name) as file:
            found += file.read().splitlines()
    return found


def test_headers_and_order(spark, scratch_dir):
    pointers = spark.createDataFrame([("gs://b/s1.fasta", "s1")], "assembly_fasta string, specimen_id string").coalesce(1)
    exchange.write_entity_table(pointers, f"{scratch_dir}/entities")
    assert lines(f"{scratch_dir}/entities") == ["entity:specimen_id\tassembly_fasta", "s1\tgs://b/s1.fasta"]
    exchange.write_set_membership(spark.createDataFrame([("t-set", "s1")], "set_id string, specimen_id string").coalesce(1), f"{scratch_dir}/sets")
    assert lines(f"{scratch_dir}/sets") == ["membership:specimen_set_id\tspecimen", "t-set\ts1"]
    pins = spark.createDataFrame([("a/b.wdl", f"v{n}", "x,y", "2", None, "Yes") for n in (2, 1)],
                                 "config_path string, variable_name string, dataset_name string, latest_tag string, current_tag string, needs_update string")
    exchange.write_version_report(pins, f"{scratch_dir}/versions")
    assert lines(f"{scratch_dir}/versions") == [
        "Variable Name,Dataset Name,Latest Tag,Current Tag,Needs Update", 'v1,"x,y",2,,Yes', 'v2,"x,y",2,,Yes']
    edits = spark.createDataFrame([("t", "d", "n", "remove", name, "e") for name in "cab"],
                                  "target string, dependent string, namespace string, action string, name string, expr string")
    exchange.write_change_lists(edits, f"{scratch_dir}/edits")
    assert [line.split("\t")[4] for line in lines(f"{scratch_dir}/edits") if not line.startswith("target")] == ["a", "b", "c"]


def test_upsert_overwrites_given_columns_only(spark):
    current = spark.createDataFrame([("a", "1", "x"), ("b", "2", "y")], "k string, n string, kept string")
    updates = spark.createDataFrame([("b", None, "new"), ("c", "3", "new")], "k string, n string, more string")
    assert sorted(upsert_entities(current, updates, "k").collect()) == [
        ("a", "1", "x", None), ("b", None, "y", "new"), ("c", "3", None, "new")]
