"""String column expressions used by the cleansing and export jobs.

Everything here returns a Column built from Spark's built-in functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a metadata delivery uses for "no value". These are the default
# missing-value words of the pandas CSV reader the feeds were designed for.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Dashboard values that mean "not reported" and are exported as empty strings.
SENTINEL_VALUES = ("NA", "N/A", "Unknown", "unknown", "UNKNOWN", "required_for_submission")
# A dashboard value containing this text is exported as an empty string.
SENTINEL_SUBSTRING = "Uneven pairs:"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_chars(c: Column | str, chars: str, to: str) -> Column:
    """Like ``translate``: each character of ``chars`` becomes the one at the same place in ``to``,
    or is removed when ``to`` is shorter.

    Spark's ``translate`` looks every character up in a map; a chain of plain
    ``replace`` calls (a byte search per character) is several times faster on
    long text such as sequences and author lists. When a target character is
    itself replaced, the chain would differ from a simultaneous mapping, so
    ``translate`` is used instead.
    """
    c = col_of(c)
    if set(to) & set(chars) or len(set(chars)) != len(chars):
        return F.translate(c, chars, to)
    for i, ch in enumerate(chars):
        c = F.replace(c, F.lit(ch), F.lit(to[i] if i < len(to) else ""))
    return c


def count_chars(c: Column | str, chars: str) -> Column:
    """How many characters of ``c`` are among ``chars``.

    Up to two characters are removed with ``replace``; larger sets with one
    regular expression that removes whole runs at once.
    """
    c = col_of(c)
    if len(chars) <= 2:
        kept = replace_chars(c, chars, "")
    else:
        kept = F.regexp_replace(c, "[" + "".join("\\" + ch if ch in "\\]^-[" else ch for ch in chars) + "]+", "")
    return F.length(c) - F.length(kept)


def null_if_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null when the cell is null or exactly one of the missing-value words."""
    c = col_of(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def sanitize_id(c: Column | str) -> Column:
    """Turn every slash and pipe into an underscore."""
    return replace_chars(c, "/|", "__")


def strip_id_affixes(c: Column | str, text: str, n: int = 5) -> Column:
    """Remove every occurrence of ``text``, then always drop the last ``n`` characters.

    A value of ``n`` characters or fewer becomes the empty string; null stays null.
    """
    removed = F.replace(col_of(c), F.lit(text), F.lit(""))
    return drop_last_chars(removed, n)


def drop_last_chars(c: Column, n: int) -> Column:
    """``c`` without its last ``n`` characters; empty when it is that short; null stays null."""
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.length(c) > n, c.substr(F.lit(1), F.length(c) - n))
            .otherwise(F.lit("")))


def scrub_specimen_text(c: Column | str) -> Column:
    """Specimen-feed scrubbing: line feed and comma to space, 'Unknown' to 'unknown'."""
    c = replace_chars(c, "\n,", "  ")
    return F.replace(c, F.lit("Unknown"), F.lit("unknown"))


def scrub_vendor_text(c: Column | str) -> Column:
    """Vendor-feed scrubbing: line feed to space, slash and comma to '_', 'Unknown' to 'unknown'."""
    c = replace_chars(c, "\n/,", " __")
    return F.replace(c, F.lit("Unknown"), F.lit("unknown"))


def normalize_date_text(c: Column | str) -> Column:
    """Turn underscores into hyphens, without parsing the date."""
    return replace_chars(c, "_", "-")


def swap_list_delimiter(c: Column | str) -> Column:
    """Turn pipes into commas in a delimited mutation list."""
    return replace_chars(c, "|", ",")


def blank_sentinels(c: Column | str, values: Iterable[str] = SENTINEL_VALUES,
                    contains: str = SENTINEL_SUBSTRING) -> Column:
    """Empty string for 'not reported' sentinels, otherwise the value itself."""
    c = col_of(c)
    hit = c.isin(list(values)) | F.coalesce(c.contains(contains), F.lit(False))
    return F.when(hit, F.lit("")).otherwise(c)


def is_iso_date(c: Column | str) -> Column:
    """True when the text is exactly ``YYYY-MM-DD`` and a valid calendar date."""
    c = col_of(c)
    return F.coalesce(c.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
                      F.lit(False))


def iso_date(c: Column | str) -> Column:
    """The date of an exact ``YYYY-MM-DD`` text, else null."""
    c = col_of(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def base_zip(c: Column | str) -> Column:
    """The ZIP text before its first hyphen."""
    return F.substring_index(col_of(c), "-", 1)
