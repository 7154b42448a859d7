"""Character rewrites and counts agree with Spark's translate on random text."""

import random

from pyspark.sql import functions as F

from genowatch.functions.text import count_chars, replace_chars

ALPHABET = "ACGTacgtNn\r\n,/|_-]^[\\ xé"


def test_replace_and_count_match_translate(spark):
    rng = random.Random(4)
    texts = [None, ""] + ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    cases = [("\r\n", ""), ("\n,", "  "), ("/|", "__"), ("_", "-"), ("ab", "ba"), ("]^", "x"), ("aa", "bc")]
    cols = [replace_chars("t", chars, to).alias(f"r{i}") for i, (chars, to) in enumerate(cases)]
    cols += [F.translate("t", chars, to).alias(f"e{i}") for i, (chars, to) in enumerate(cases)]
    sets = ["Nn", "ACGTacgt", "]^-[\\", "é"]
    cols += [count_chars("t", chars).alias(f"c{i}") for i, chars in enumerate(sets)]
    for row in df.select("t", *cols).collect():
        for i in range(len(cases)):
            assert row[f"r{i}"] == row[f"e{i}"], (row.t, cases[i])
        for i, chars in enumerate(sets):
            want = None if row.t is None else sum(ch in chars for ch in row.t)
            assert row[f"c{i}"] == want, (row.t, chars)
