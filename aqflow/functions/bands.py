"""Health bands of the air-quality index and the total order of readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Health bands by inclusive upper bound, from 0: the index legend.
AQI_BANDS = [
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"),
    (300, "Very Unhealthy"),
    (500, "Hazardous"),
]


def aqi_band(value: Column) -> Column:
    """Band label for a value on the index scale; null below 0, above 500 or null."""
    expr = None
    for bound, label in AQI_BANDS:
        cond = value <= F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(value >= F.lit(0.0), expr.otherwise(F.lit(None)))


# The US index of 2020 for fine dust: concentrations in tenths of a microgram, and the
# part of the index that each range covers.
PM25_INDEX = [
    (0, 120, 0, 50),
    (121, 354, 51, 100),
    (355, 554, 101, 150),
    (555, 1504, 151, 200),
    (1505, 2504, 201, 300),
    (2505, 5004, 301, 500),
]


def pm25_index(mean: Column) -> Column:
    """Air-quality index of a mean PM2.5 concentration; null above the scale.

    The mean is rounded to six decimals, so that the order of summing doesn't matter,
    and cut to one.  From there on the arithmetic is in whole numbers; halves round up.
    """
    tenths = F.floor(mean.try_cast("decimal(20,6)") * 10).cast("bigint")
    index = F.lit(None).cast("int")
    for low, high, first, last in reversed(PM25_INDEX):
        width = high - low
        scaled = 2 * (last - first) * (tenths - low) + width
        index = F.when(tenths <= high, (first + F.floor(scaled / (2 * width))).cast("int")).otherwise(index)
    return F.when(tenths <= PM25_INDEX[-1][1], index)


# Ties on value are broken by these fields, ascending with nulls last.
TIE_FIELDS = ["country", "city", "timestamp", "location", "latitude", "longitude"]


def highest_first() -> list[Column]:
    return [F.desc("value")] + [F.asc_nulls_last(c) for c in TIE_FIELDS]


def lowest_first() -> list[Column]:
    return [F.asc("value")] + [F.asc_nulls_last(c) for c in TIE_FIELDS]
