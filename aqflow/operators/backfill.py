"""Backfill-page summaries: distinct readings across refetches and their stats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow.functions.bands import aqi_band, pm25_index
from aqflow.functions.wire import finite_number, wire_timestamp
from aqflow.schemas import API_CSV_FIELDS


def api_reading_dedup(records: DataFrame) -> DataFrame:
    """One row per distinct reading (all ten fields equal as text), with fetch count.

    Refetched pages and the shared end point of adjacent one-day slices repeat
    records; grouping on the full content removes them with a map-side
    combine.
    """
    return records.groupBy(*API_CSV_FIELDS).agg(F.count("*").alias("fetches"))


def usable_readings(distinct_readings: DataFrame) -> DataFrame:
    """Readings with a valid time and a finite value ``v``, with their ``day`` and ``time``."""
    typed = distinct_readings.withColumns(
        {"time": wire_timestamp(F.col("utc")), "v": finite_number(F.col("value"))})
    return typed.where("time is not null and v is not null").withColumn("day", F.to_date("time"))


def parameter_daily_summary(distinct_readings: DataFrame) -> DataFrame:
    """Per pollutant, unit and day: count, mean and maximum of distinct readings."""
    return (usable_readings(distinct_readings)
            .groupBy("parameter", "unit", "day")
            .agg(F.count("*").alias("readings"), F.avg(F.col("v")).alias("avg_value"),
                 F.max("v").alias("max_value")))


STATION = ["country", "city", "location"]
# Hours that the current index looks back on.
NOWCAST_HOURS = 12


def pm25_readings(distinct_readings: DataFrame) -> DataFrame:
    """Usable PM2.5 readings in micrograms, none below zero."""
    return usable_readings(distinct_readings).where(
        (F.col("parameter") == "pm25") & (F.col("unit") == "µg/m³") & (F.col("v") >= 0))


def with_pm25_index(means: DataFrame, mean: str) -> DataFrame:
    """Add the index of a mean concentration and its health band."""
    return means.withColumn("index", pm25_index(F.col(mean))).withColumn("band", aqi_band(F.col("index")))


def pm25_daily_index(distinct_readings: DataFrame) -> DataFrame:
    """Air-quality index of every station and day from its mean PM2.5 concentration."""
    means = pm25_readings(distinct_readings).groupBy(*STATION, "day").agg(
        F.count("*").alias("readings"), F.avg("v").alias("avg_value"))
    return with_pm25_index(means, "avg_value")


def pm25_nowcast(distinct_readings: DataFrame) -> DataFrame:
    """Current index per station and hour: recent hours weigh more when the air changes fast.

    An hour's mean counts for itself and the eleven hours after it, so every hour
    gathers at most twelve values, however many readings its station has.  Hours need
    means in at least two of the latest three.
    """
    means = pm25_readings(distinct_readings).groupBy(
        *STATION, F.date_trunc("hour", F.col("time")).cast("timestamp_ntz").alias("measured")).agg(
        F.avg("v").alias("mean"))
    ages = F.explode(F.sequence(F.lit(0), F.lit(NOWCAST_HOURS - 1))).alias("age")
    seen = means.select("*", ages).withColumn(
        "hour", F.col("measured") + F.make_dt_interval(hours=F.col("age")))
    recent = seen.groupBy(*STATION, "hour").agg(
        F.count("*").cast("int").alias("hours"), F.count_if(F.col("age") < 3).alias("latest"),
        F.min("mean").alias("low"), F.max("mean").alias("high"),
        F.sort_array(F.collect_list(F.struct("age", "mean"))).alias("means")).where("latest >= 2")
    weight = F.when(F.col("high") == 0, 1.0).otherwise(F.greatest(F.col("low") / F.col("high"), F.lit(0.5)))
    zero = F.lit(0.0)
    total = F.aggregate("means", zero, lambda sum_, m: sum_ + F.pow("weight", m.age) * m.mean)
    weights = F.aggregate("means", zero, lambda sum_, m: sum_ + F.pow("weight", m.age))
    return with_pm25_index(recent.withColumn("weight", weight).withColumn("nowcast", total / weights),
                           "nowcast").select(*STATION, "hour", "hours", "nowcast", "index", "band")
