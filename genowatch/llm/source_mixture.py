"""Mix sources of documents to target weights by weighted sampling without replacement.

Every source has a weight; together they share the size of the whole corpus, but
none may exceed ``MOST_EPOCHS`` times its own size, and what that leaves over is
shared again. A source's documents are all taken as often as the target holds
whole epochs. For the rest each document draws an exponential key, divided by
its quality weight; in the order of these keys documents are taken until the
prefix sum of their sizes comes nearest to what is left of the target.

Keys come from hashes of the documents, so reruns agree. Prefix sums run over
ranges of (source, key), so a source may hold any share of the rows. Everything
is built-in column functions. Null texts have size 0; a null source is a source
of its own, the last. Documents of size 0 are never taken. Equal rows count one
after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.operators.ordering import row_position, running_aggregate
from genowatch.session import read_table

#: Sources in order have these weights, over and over.
SOURCE_WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
#: Up to this many sources are broadcast to the documents.
_BROADCAST_SOURCES = 100_000
_WORD = r"[^\x20\x09-\x0D]+"
_PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}+[,.;:!?]?(?![^\x20\x09-\x0D])"


def text_size(text: Column) -> Column:
    """The number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def quality_weight(text: Column) -> Column:
    """From 0.05 to 1: grows with the square of the share of words that are only letters, with one mark after them at most."""
    share = F.regexp_count(text, F.lit(_PLAIN_WORD)) / F.greatest(text_size(text), F.lit(1))
    return F.coalesce(0.05 + 0.95 * share * share, F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Add ``place`` (from 0), ``weight`` and ``target`` to ``source`` and ``source_size``.

    ``target`` is the least of ``MOST_EPOCHS`` times the size and the weight
    times a level; the level rises until all targets add up to all sizes.
    """
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("place", F.lit(len(weights))).cast("int"))
    placed = row_position(sizes, [F.col("source").asc_nulls_last()], "place").withColumn("weight", weight).checkpoint()
    most = MOST_EPOCHS * F.col("source_size")
    whole, level = placed.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while True:
        full = most <= F.col("weight") * level
        held, free = placed.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (whole - (held or 0)) / free if free else level
        if higher <= level:
            return placed.withColumn("target", F.least(most.cast("double"), F.col("weight") * level))
        level = higher


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, quality: Column | None = None) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` of its source and the words ``taken``.

    ``quality`` is a positive weight of each document, by default ``quality_weight`` of its text.
    """
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "source", "text"), 11) + 0.5) / F.lit(float(1 << 53))
    rows = documents.select("doc_id", "source", text_size(F.col("text")).alias("size"), (-F.log(draw) / (quality_weight(F.col("text")) if quality is None else quality)).alias("key")).checkpoint()
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    sources = running_aggregate(sources, ["place"], "source_size", "before", inclusive=False).checkpoint()
    named = sources.withColumnRenamed("source", "_source")
    if sources.count() <= _BROADCAST_SOURCES:
        named = F.broadcast(named)
    placed = rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source", "weight")
    summed = running_aggregate(placed, ["place", "key", "doc_id", "size"], "size", "until")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    middle = F.col("until") - F.coalesce("before", F.lit(0)) - F.col("size") / 2
    again = (middle <= F.col("target") - epochs * F.col("source_size")).cast("bigint")
    return summed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.least(epochs + again, F.lit(MOST_EPOCHS))).cast("bigint").alias("taken"))


def source_mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(read_table(spark, folder, "documents"))
