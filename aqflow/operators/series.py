"""Dashboard series and daily summaries: maxima, histories, bands, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqflow.functions.bands import aqi_band
from aqflow.operators.ingest import latest_by


STATION = ["country", "city", "location"]


def _floored_max() -> F.Column:
    # The dashboard starts its maximum at zero, so empty or all-negative days
    # show 0.0.
    return F.greatest(F.max("value"), F.lit(0.0)).alias("max_value")


def daily_max(readings: DataFrame, day: str | None = None) -> DataFrame:
    """Highest value of each day across all places, never below zero.

    Every day is computed in one pass; ``day`` restricts the result to one
    calendar day (and a day-partitioned table to one partition).
    """
    if day is not None:
        readings = readings.where(F.col("day") == F.lit(day).cast("date"))
    return readings.groupBy("day").agg(_floored_max())


def city_daily_max(readings: DataFrame) -> DataFrame:
    """Highest value per country, city and day, never below zero."""
    return readings.groupBy("country", "city", "day").agg(_floored_max())


def _window_days(as_of: str, days: int):
    end = F.date_sub(F.lit(as_of).cast("date"), 1)
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    return start, end


def trailing_history(readings: DataFrame, as_of: str, days: int = 10) -> DataFrame:
    """Exactly ``days`` rows: the maxima of the days before ``as_of``, newest first.

    The readings are cut to the window and reduced to one row per day before
    the calendar join, so the joined side holds at most ``days`` rows.
    """
    start, end = _window_days(as_of, days)
    maxima = daily_max(readings.where(F.col("day").between(start, end)))
    calendar = readings.sparkSession.range(1, days + 1).select(
        F.date_sub(F.lit(as_of).cast("date"), F.col("id").cast("int")).alias("day"))
    return (calendar.join(F.broadcast(maxima), "day", "left")
            .select("day", F.coalesce("max_value", F.lit(0.0)).alias("max_value"))
            .orderBy(F.desc("day")))


def place_history(readings: DataFrame, place: list[str], as_of: str, days: int = 10) -> DataFrame:
    """For every place with any reading: ``days`` zero-filled daily maxima.

    ``place`` has the columns that tell places apart: a city's or a station's.
    """
    start, end = _window_days(as_of, days)
    calendar = readings.select(*place).distinct().select(
        *place, F.explode(F.sequence(end, start, F.expr("INTERVAL -1 DAY"))).alias("day"))
    maxima = readings.where(F.col("day").between(start, end)).groupBy(*place, "day").agg(_floored_max())
    return (calendar.join(maxima, [*place, "day"], "left")
            .select(*place, "day",
                    F.coalesce("max_value", F.lit(0.0)).alias("max_value")))


def city_trailing_history(readings: DataFrame, as_of: str, days: int = 10) -> DataFrame:
    """Zero-filled daily maxima of every city."""
    return place_history(readings, ["country", "city"], as_of, days)


def station_trailing_history(readings: DataFrame, as_of: str, days: int = 10) -> DataFrame:
    """Zero-filled daily maxima of every station."""
    return place_history(readings, STATION, as_of, days)


def day_series(readings: DataFrame, day: str, country: str | None = None,
               city: str | None = None, with_location: bool = False) -> DataFrame:
    """One calendar day's readings as a time series, optionally for one place."""
    cond = F.col("day") == F.lit(day).cast("date")
    if country is not None:
        cond = cond & (F.col("country") == F.lit(country))
    if city is not None:
        cond = cond & (F.col("city") == F.lit(city))
    cols = ["timestamp"] + (["location"] if with_location else []) + [
        "latitude", "longitude", "value"]
    return readings.where(cond).select(*cols).orderBy("timestamp")


def with_aqi_band(readings: DataFrame) -> DataFrame:
    return readings.withColumn("band", aqi_band(F.col("value")))


def band_counts_daily(readings: DataFrame) -> DataFrame:
    """Readings per day and health band; unbanded readings under a null band."""
    return (with_aqi_band(readings).groupBy("day", "band")
            .agg(F.count("*").alias("readings")))


def station_latest(readings: DataFrame) -> DataFrame:
    """The latest reading of every station (country, city, location), banded."""
    latest = latest_by(
        readings.select("country", "city", "location", "timestamp", "value",
                        "latitude", "longitude", "row_key"),
        ["country", "city", "location"],
        [F.col("timestamp"), F.col("row_key")])
    return with_aqi_band(latest).select(
        "country", "city", "location", "timestamp", "value", "latitude", "longitude", "band")


def stale_stations(readings: DataFrame, at: str, hours: float = 24) -> DataFrame:
    """Stations (country, city, location) silent for more than ``hours`` at a given time.

    Readings after ``at`` don't count; a station without an earlier one isn't listed.
    """
    moment = F.lit(at).cast("timestamp_ntz")
    last = readings.where(F.col("timestamp") <= moment).groupBy("country", "city", "location").agg(
        F.max("timestamp").alias("last_reading"))
    seconds = F.timestamp_diff("SECOND", F.col("last_reading"), moment)
    return last.withColumn("silent_hours", seconds / 3600.0).where(F.col("silent_hours") > hours)


def hourly_city_average(readings: DataFrame) -> DataFrame:
    """Mean, maximum and count per country, city and hour."""
    hour = F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")
    return (readings.withColumn("hour", hour)
            .groupBy("country", "city", "hour")
            .agg(F.avg(F.col("value")).alias("avg_value"),
                 F.max("value").alias("max_value"),
                 F.count("*").alias("readings")))


def country_coverage(readings: DataFrame) -> DataFrame:
    """Per country and day: distinct stations, distinct cities, readings.

    Readings are counted per station, stations per city, and cities per country,
    so each step hands on far fewer rows than it reads.  A station without a
    name or city, and a city without a name, aren't counted as one.
    """
    stations = (readings.groupBy("country", "day", "city", "location")
                .agg(F.count("*").alias("readings")))
    cities = (stations.groupBy("country", "day", "city")
              .agg(F.count("location").alias("stations"), F.sum("readings").alias("readings")))
    return (cities.groupBy("country", "day")
            .agg(F.coalesce(F.sum(F.when(F.col("city").isNotNull(), F.col("stations"))),
                            F.lit(0)).alias("stations"),
                 F.count("city").alias("cities"),
                 F.sum("readings").alias("readings")))


def hourly_band_transitions(readings: DataFrame) -> DataFrame:
    """Hours in which a station's health band changes from the reading before.

    Readings follow each other by timestamp, then row_key; those without a band
    don't count.  Each hour is reduced to its first and last band first, so a busy
    station is spread over many tasks, and only one row an hour is put in order
    to carry the last band on to the next hour with readings.
    """
    hour = F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")
    banded = with_aqi_band(readings).where("band is not null").select(
        *STATION, hour.alias("hour"), F.struct("timestamp", "row_key").alias("at"), "band")
    inside = Window.partitionBy(*STATION, "hour").orderBy("at")
    hours = banded.withColumn("before", F.lag("band").over(inside)).groupBy(*STATION, "hour").agg(
        F.count_if(F.col("band") != F.col("before")).alias("inner"),
        F.min_by("band", "at").alias("first_band"), F.max_by("band", "at").alias("to_band"))
    earlier = F.lag("to_band").over(Window.partitionBy(*STATION).orderBy("hour"))
    carried = hours.withColumn("from_band", F.coalesce(earlier, "first_band"))
    return carried.withColumn("changes", F.col("inner") + (
        F.col("from_band") != F.col("first_band")).cast("bigint")).where("changes > 0").select(
        *STATION, "hour", "changes", "from_band", "to_band")
