"""Report mode and dashboard data as single jobs.

``run_reports`` loads the stored readings named in a key file and produces
the five fixed reports as one tagged result.  ``dashboard_data`` produces the
dashboard's two series for one day: the day's readings with their health
band, and the ten previous days' maxima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow.functions.bands import highest_first
from aqflow.operators import reports, series
from aqflow.schemas import READING_FIELDS
from aqflow.sources.store import lookup_keys, read_key_file, valued

REPORT_COLUMNS = ["report", "position", *READING_FIELDS, "avg_value"]
_TYPES = {"position": "int", "latitude": "double", "longitude": "double", "value": "double",
          "timestamp": "timestamp_ntz", "avg_value": "double"}


def _tagged(df: DataFrame, name: str) -> DataFrame:
    cols: list[Column] = [F.lit(name).alias("report")]
    for c in REPORT_COLUMNS[1:]:
        source = F.col(c) if c in df.columns else F.lit(None)
        cols.append(source.cast(_TYPES.get(c, "string")).alias(c))
    return df.select(*cols)


def run_reports(spark: SparkSession, stored: DataFrame, keys: DataFrame | str, since: str,
                country: str, city: str, location: str, prune_days: bool = False) -> DataFrame:
    """The five reports over the rows named by ``keys`` (a key file path or frame).

    A missing key file fails the job.  Arguments become typed literals or
    bound SQL parameters; nothing is spliced into query text.  ``prune_days``
    applies to the day-partitioned table (see ``lookup_keys``).
    """
    if isinstance(keys, str):
        keys = read_key_file(spark, keys)
    chosen = valued(lookup_keys(stored, keys, prune_days)).persist()
    located = reports.with_position(
        reports.location_readings(chosen, location, since), highest_first())
    parts = [
        _tagged(reports.top_polluted(chosen), "top_polluted"),
        _tagged(reports.cleanest_in_country(chosen, country), "cleanest_in_country"),
        _tagged(reports.average_since(chosen, since), "average_since"),
        _tagged(reports.city_values(chosen, city, since), "city_values"),
        _tagged(located, "location_readings"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def dashboard_data(readings: DataFrame, day: str, days: int = 10) -> DataFrame:
    """The live series of ``day`` with bands, and the history of the days before."""
    live = series.with_aqi_band(series.day_series(readings, day)).select(
        F.lit("live").alias("series"), F.lit(None).cast("date").alias("day"),
        "timestamp", "latitude", "longitude", "value", "band",
        F.lit(None).cast("double").alias("max_value"))
    history = series.trailing_history(readings, day, days).select(
        F.lit("history").alias("series"), "day",
        F.lit(None).cast("timestamp_ntz").alias("timestamp"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("string").alias("band"), "max_value")
    return live.unionByName(history)
