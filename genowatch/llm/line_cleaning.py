"""Clean documents line by line, then reject those that lose too much text.

Everything is built-in column functions: a line goes when punctuation and
symbols crowd it, when it is a navigation bar, or when it is boilerplate. A
document is rejected when it is too short, when repeated passages make up too
much of it, or when the removed lines held too much of its text.

Null texts are empty and rejected for being short. Words are runs of characters
without white space; positions in a text are never cut off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.session import read_table

SPACE = r"[ \t-\r]+"
_SPACE_CHARS = " \t\n\x0b\f\r"
#: A document needs this many words, and at most this share of them in repeated windows.
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW_WORDS = 20, 30, 8
#: A line of several words fails when this share of its characters is punctuation or symbols.
MOST_PUNCTUATION_PERCENT = 12
#: Separators that make a line a navigation bar: three, or two between entries of at most 25 characters.
NAVIGATION = r"\s[|»·](?:[^|»·]*+[|»·]){2}|^\s*[^|»·]{1,25}\s[|»·]\s[^|»·]{1,25}\s[|»·]\s[^|»·]{1,25}$"
BOILERPLATE = r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|accept cookies|enable javascript|click here|subscribe to our newsletter|sign in|log in to)\b"
#: A document is rejected when cleaning removes more than this share of its characters.
MOST_REMOVED_PERCENT = 20


def line_passes(line: Column) -> Column:
    """Whether a line is free of crowded punctuation, navigation and boilerplate."""
    marks = F.length(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\s]+", ""))
    crowded = (100 * marks > MOST_PUNCTUATION_PERCENT * F.length(line)) & line.rlike(r"^\s*(?:\S+\s+){4}\S")
    return ~(crowded | line.rlike(NAVIGATION) | line.rlike(BOILERPLATE))


def _repeated_words(windows: Column) -> Column:
    """Words covered by the window positions in ``windows``, an ascending array."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))

    def add(seen: Column, at: Column) -> Column:
        end = at + WINDOW_WORDS
        return F.struct(end.alias("end"), (seen["words"] + end - F.greatest(seen["end"], at)).alias("words"))

    return F.aggregate(windows, start, add, lambda seen: seen["words"])


def _joined_hashes(hashes: str, step: int) -> Column:
    """Hash each element with the one ``step`` places on; doubling the steps from 1 to 4 gives windows of eight."""
    left = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, left), F.slice(hashes, step + 1, left), lambda a, b: F.xxhash64(a, b))


def clean_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``clean_text``, the counts behind the rules, ``base_failed`` and ``kept`` of every document."""
    trimmed = F.btrim("text", F.lit(_SPACE_CHARS))
    no_longs = F.array().cast("array<bigint>")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = texts.select("doc_id", "text", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE)).alias("words"), F.split("text", "\n").alias("lines"))
    measured = split.select(
        "doc_id", "text", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.filter("lines", lambda line: F.btrim(line, F.lit(_SPACE_CHARS)) != "").alias("full_lines"),
        F.array_join(F.filter("lines", line_passes), "\n").alias("clean_text"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    windowed = measured.withColumn("windows", F.when(F.size("hashes") >= WINDOW_WORDS, F.col("hashes")).otherwise(no_longs))
    for step in (1, 2, 4):
        windowed = windowed.withColumn("windows", _joined_hashes("windows", step))
    placed = F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    ordered = windowed.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    again = F.filter("placed", lambda p, k: p["window"].eqNullSafe(F.get("placed", k - 1)["window"]) | p["window"].eqNullSafe(F.get("placed", k + 1)["window"]))
    counted = ordered.withColumn("n_repeat_words", F.coalesce(_repeated_words(F.sort_array(again["at"])), F.lit(0)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    removed = F.length("text") - F.length("clean_text")
    return counted.select("doc_id", F.col("n_words").cast("bigint"), F.col("word_chars").cast("bigint"), F.col("n_symbols").cast("bigint"),
                          (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("bigint").alias("n_dup_lines"), F.col("n_repeat_words").cast("bigint"),
                          failed.alias("base_failed"), (~failed & (100 * removed <= MOST_REMOVED_PERCENT * F.length("text"))).alias("kept"), "clean_text")


def line_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return clean_lines(read_table(spark, folder, "documents")).drop("clean_text")
