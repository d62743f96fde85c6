"""Approximate summaries with stated error bounds.

Each uses a mergeable sketch or a map-side-combined count, so the work per
group stays bounded however many rows a hot city or country holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx keeps rank error within n / accuracy.
PERCENTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_city_percentiles(readings: DataFrame) -> DataFrame:
    """Exact count and approximate median and 95th percentile per city."""
    q = F.percentile_approx("value", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (readings.groupBy("country", "city")
            .agg(F.count("*").alias("readings"), q.alias("_q"))
            .select("country", "city", "readings",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def approx_distinct_stations(readings: DataFrame) -> DataFrame:
    """Estimated distinct (city, location) pairs per country and day."""
    return (readings.groupBy("country", "day")
            .agg(F.approx_count_distinct(F.struct("city", "location"), DISTINCT_RSD)
                 .alias("stations")))


def approx_heavy_cities(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Cities holding at least ``share`` of all readings, with their counts.

    Counts per city are combined map-side and are exact, which is within any
    approximation bound.  The per-city counts are kept in memory so the input is
    read once; the total is one scalar summed from them.
    """
    counts = (readings.groupBy("country", "city").agg(F.count("*").alias("approx_count"))
              .persist())
    total = counts.agg(F.sum("approx_count")).first()[0] or 0
    return counts.where(F.col("approx_count") >= F.lit(share * total))
