"""Text rules the corpus operators share, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab and the ASCII line breaks.
SPACES = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def unit_hash(*columns: Column, seed: int = 0) -> Column:
    """A repeatable number strictly between 0 and 1 for the given values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def with_computed(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    The optimizer may copy an expression into every place that uses its column,
    and inside a lambda function that means once per array element.  A
    one-element ``inline`` keeps the value in the row instead.
    """
    return frame.select("*", F.inline(F.array(F.struct(
        *[column.alias(name) for name, column in columns.items()]))))
