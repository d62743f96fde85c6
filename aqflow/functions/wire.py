"""Column expressions for wire lines: splitting, timestamps, numbers, joining.

A wire line is ``country, city, date_utc, value[, location[, latitude[,
longitude]]]`` separated by tabs.  Everything here is a built-in Spark
expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date_utc accepted by the feed: date, T, hours and minutes, optional seconds
# with an optional fraction, then Z or an offset, then an optional zone name.
# Group 1 is the date-time up to minutes, group 2 the seconds with their colon.
ISO_TIMESTAMP = (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(?:(:\d{2})(?:\.\d+)?)?"
                 r"(?:Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?\z")

# The same with the letters T and Z in either case.
ISO_TIMESTAMP_ANY_CASE = ISO_TIMESTAMP.replace("T", "[Tt]").replace("Z", "[Zz]")

# A finite decimal number with optional sign, fraction and exponent, and
# optional white space around it.  Group 1 is the number itself.
DECIMAL = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

_INF = float("inf")


def split_fields(line: Column) -> Column:
    """Split on tabs after dropping trailing empty fields; a null line has none."""
    return F.split(F.rtrim(F.coalesce(line, F.lit("")), F.lit("\t")), "\t")


def field(fields: Column, index: int) -> Column:
    """0-based field, null when the line is shorter."""
    return F.get(fields, index)


def wire_timestamp(text: Column, any_case: bool = False) -> Column:
    """date_utc text to a zone-less timestamp cut to whole seconds.

    The offset or zone is dropped without conversion, so 10:00-05:00 gives
    10:00.  Null when the text breaks the pattern or names no real date/time.  ``any_case`` also accepts a lower-case t or z.
    """
    # Once the pattern matches, the first 16 characters are the date-time up
    # to minutes and a colon at position 17 starts the seconds.
    minutes = F.substring(text, 1, 16)
    seconds = F.when(F.substring(text, 17, 1) == ":", F.substring(text, 17, 3)).otherwise(
        F.lit(":00"))
    local = F.concat(F.upper(minutes) if any_case else minutes, seconds)
    return F.when(text.rlike(ISO_TIMESTAMP_ANY_CASE if any_case else ISO_TIMESTAMP), local.try_cast("timestamp_ntz"))


def finite_number(text: Column) -> Column:
    """Text to a double when it is a finite decimal number, else null."""
    # Casting trims the surrounding white space the pattern allows.
    number = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return F.when(F.abs(number) < F.lit(_INF), number)


def clean_field(text: Column) -> Column:
    """Field text safe for a wire line: tabs and line breaks become a space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t\r\n]", " ")


def wire_line(*fields: Column) -> Column:
    """Join fields with tabs, missing ones as empty text."""
    return F.concat_ws("\t", *[clean_field(f) for f in fields])
