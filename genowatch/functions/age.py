"""Age parsing and surveillance age bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Age-range texts a feed may send instead of a number, and the age each stands for.
AGE_RANGE_VALUES = {"0-4": "4", "5-17": "5", "18-49": "18", "50-64": "50"}

# Surveillance age bins: inclusive lower and upper age, and label. Anything
# outside them (negative, above 123, unparsable) is 'unknown'.
AGE_BINS = ((0, 4, "0-4"), (5, 17, "5-17"), (18, 49, "18-49"), (50, 64, "50-64"), (65, 123, "65<"))

# The number a failed parse stands for; an age of exactly this is 'unknown'.
UNKNOWN_AGE = 151

# A decimal number with optional sign, fraction and exponent, with optional
# surrounding white space; group 1 is the number itself.
NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def age_number(c: Column | str) -> Column:
    """Integer age (truncated toward zero) of a scrubbed age text, or null.

    ' years' is removed, the four range texts map to fixed ages, any other text
    must be a finite decimal number. Null when unparsable, out of range or
    exactly 151. Each intermediate value is referenced once, so the expression
    stays small however it is nested.
    """
    text = F.replace(col_of(c), F.lit(" years"), F.lit(""))
    ranges = F.create_map(*[F.lit(x) for pair in AGE_RANGE_VALUES.items() for x in pair])
    mapped = F.coalesce(ranges[text], text)
    number = F.regexp_extract(mapped, NUMBER_PATTERN, 1).try_cast("double")
    whole = number.try_cast("long")
    return F.nullif(whole, F.lit(UNKNOWN_AGE))


def age_text(number: Column) -> Column:
    """The age as text, 'unknown' when it is null."""
    return F.coalesce(number.cast("string"), F.lit("unknown"))


def bin_age(number: Column) -> Column:
    """Right-closed surveillance bin label of an integer age; 'unknown' otherwise."""
    out = None
    for low, high, label in AGE_BINS:
        cond = number.between(low, high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit("unknown"))
