"""Running aggregates without a global window, checked against a plain Python scan."""

import random

import pytest
from pyspark.sql import functions as F

from genowatch.operators.ordering import running_aggregate


@pytest.mark.parametrize("how,inclusive", [("sum", True), ("sum", False), ("max", True), ("max", False)])
def test_running_aggregate_matches_scan(spark, how, inclusive):
    rng = random.Random(5)
    keys = list(range(3000))
    rng.shuffle(keys)
    values = {k: (None if rng.random() < 0.1 else rng.randint(-50, 1000)) for k in keys}
    df = spark.createDataFrame([(k, values[k]) for k in keys], "k long, v long").repartition(9)
    got = {r.k: r.out for r in running_aggregate(df, ["k"], "v", "out", how, inclusive, num_partitions=7).collect()}
    acc = None
    want = {}
    for k in sorted(keys):
        v = values[k]
        if inclusive and v is not None:
            acc = v if acc is None else (acc + v if how == "sum" else max(acc, v))
        want[k] = acc
        if not inclusive and v is not None:
            acc = v if acc is None else (acc + v if how == "sum" else max(acc, v))
    assert got == want


def test_running_max_of_timestamps_over_two_keys(spark):
    rows = [(1, "b", "2024-01-03"), (1, "a", "2024-01-05"), (2, "a", "2024-01-01"), (3, "c", "2024-01-04")]
    df = spark.createDataFrame(rows, "d long, p string, t string").withColumn("t", F.to_timestamp("t"))
    got = {(r.d, r.p): r.m for r in running_aggregate(df, ["d", "p"], "t", "m", "max", inclusive=False).collect()}
    assert got[(1, "a")] is None
    assert str(got[(1, "b")]) == "2024-01-05 00:00:00"
    assert str(got[(3, "c")]) == "2024-01-05 00:00:00"


def test_occurrence_number_splits_a_hot_key(spark):
    from genowatch.operators.ordering import occurrence_number

    rng = random.Random(9)
    rows = [("hot" if rng.random() < 0.4 else (None if rng.random() < 0.05 else f"k{rng.randint(0, 50)}"),
             rng.choice(["l", "r"]), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "name string, side string, pos long").repartition(5)
    got = {r.pos: r.occurrence for r in
           occurrence_number(df, ["name", "side"], ["pos"], num_partitions=9).collect()}
    seen = {}
    want = {}
    for name, side, pos in sorted(rows, key=lambda r: r[2]):
        seen[(name, side)] = seen.get((name, side), 0) + 1
        want[pos] = seen[(name, side)]
    assert got == want


def test_order_operators_need_a_checkpoint_folder():
    from genowatch.operators.ordering import _fix_partitions

    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        def getCheckpointDir(self):
            return None

        def getConf(self):
            return Conf()

    class Session:
        sparkContext = Context()

    class Frame:
        sparkSession = Session()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        _fix_partitions(Frame())
