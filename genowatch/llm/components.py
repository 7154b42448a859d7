"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the least node around: the larger ones, or the smaller ones and the node itself."""
    both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    if larger:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return joined.select("b", "m").union(least.select("a", "m")).filter("b != m").toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every ``node`` of ``links`` (two columns of one type) to the least node it reaches, ``root``.

    Links are rewritten by alternating large and small stars until nothing
    changes; every node then points at its root. Each round writes its links to
    the session's checkpoint folder, so the plan stays short. Nodes without a
    link to another node are not returned, nor are the roots themselves.
    """
    links = links.toDF("a", "b").filter("a != b").distinct().checkpoint()
    seen = None
    while True:
        links = _stars(_stars(links, larger=True), larger=False).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.toDF("node", "root")
        seen = state
