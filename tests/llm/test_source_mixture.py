"""Source mixture: targets by a plain version, totals near them, whole epochs and equal reruns."""

import collections
import random

from pyspark.sql import functions as F

from genowatch.llm.source_mixture import SOURCE_WEIGHTS, mix_sources


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: SOURCE_WEIGHTS[k % len(SOURCE_WEIGHTS)] for k, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        free = total - sum(3 * sizes[s] for s in full)
        shares = {s: 3 * sizes[s] if s in full else free * weight[s] / sum(w for n, w in weight.items() if n not in full) for s in names}
        above = {s for s in names if shares[s] > 3 * sizes[s]}
        if not above:
            return shares
        full |= above


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, size string")


def test_sources_come_near_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, "word " * rng.randrange(1, 40), rng.choice(["web"] * 20 + ["b", "ab", "\U0001f600", "￮", None, ""])) for i in range(1500)]
    rows += [(2000, None, "web"), (2001, "", "empty"), (2002, " \t\n", "web"), (2003, "a\x0bb\x1cc d", "b"), rows[0], rows[0]]
    found = mix_sources(documents(spark, rows).repartition(7)).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    sizes, source_of = collections.Counter(), {}
    for i, text, source in rows:
        sizes[source] += len([w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w])
        source_of[i] = source
    targets, taken = plain_targets(sizes), collections.Counter()
    for r in found:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and abs(r.target - targets[source]) < 1e-6 * max(1, r.target)
        epochs = r.target // r.source_size if r.source_size else 0
        assert r.taken in (r["size"] * epochs, r["size"] * (epochs + 1)) and r.taken <= 3 * r["size"]
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 20 for s in sizes)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix_sources(documents(spark, rows[::-1]).repartition(2)).collect()))


def test_better_documents_are_taken_more_often(spark):
    rows = [(i, "one two three four five six seven eight nine ten", "a") for i in range(3000)] + [(9000 + i, "z " * 10, "b") for i in range(100)]
    weight = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    found = mix_sources(documents(spark, rows), (1, 20), weight).filter("doc_id < 3000").groupBy(F.col("doc_id") % 2).agg(F.sum("taken")).orderBy(F.col("doc_id") % 2).collect()
    even, uneven = (r[1] for r in found)
    one_epoch = 3000 * 5
    assert even + uneven > 2 * one_epoch * 0.9 and even > uneven


def test_no_documents(spark):
    assert mix_sources(documents(spark, [])).collect() == []
    assert [tuple(r) for r in mix_sources(documents(spark, [(1, None, None)])).collect()] == [(1, 0, 0, 0.0, 0)]
