"""The five fixed reports and their per-country and per-day variants.

Reports read stored readings with a numeric value.  Time cut-offs compare
typed timestamps strictly; they also restrict ``day`` so that a day-partitioned
table is pruned, which a timestamp filter alone would not do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqflow.functions.bands import highest_first, lowest_first
from aqflow.schemas import READING_FIELDS


def _after(since: str):
    cut = F.lit(since).cast("timestamp_ntz")
    return (F.col("timestamp") > cut) & (F.col("day") >= F.to_date(cut))


def _ranked_top(readings: DataFrame, order, k: int) -> DataFrame:
    # Sort-and-limit plans as TakeOrderedAndProject: each task keeps its own
    # k best rows, so no full sort or shuffle of the input happens.
    top = readings.select(*READING_FIELDS).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                      *READING_FIELDS)


def with_position(rows: DataFrame, order) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without gathering them in one task.

    The rows are range-partitioned by the sort; each partition's rows get
    their index inside it, and a running total of the partition sizes (one
    row per partition) turns that into a global position.  The sorted rows
    are kept in memory so both passes see the same partitioning.
    """
    ordered = (rows.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_id", F.monotonically_increasing_id())
               .persist())
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    starts = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"))
    # monotonically_increasing_id keeps the partition id in the upper bits.
    index = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = ordered.join(F.broadcast(starts), "_part")
    return (numbered.withColumn("position", (F.col("_start") + index + 1).cast("int"))
            .drop("_part", "_id", "_start")
            .orderBy("position"))


def top_polluted(readings: DataFrame, k: int = 5) -> DataFrame:
    """The k highest readings overall, ties in a fixed total order."""
    return _ranked_top(readings, highest_first(), k)


def cleanest_in_country(readings: DataFrame, country: str, k: int = 5) -> DataFrame:
    """The k lowest readings of one country (exact match), sentinels included."""
    return _ranked_top(readings.where(F.col("country") == F.lit(country)), lowest_first(), k)


def country_top_polluted(readings: DataFrame, k: int = 5) -> DataFrame:
    """The k highest readings within each country.

    The rank filter becomes a per-task group limit before the shuffle, so a
    country holding most rows sends only k rows per task.
    """
    w = Window.partitionBy("country").orderBy(*highest_first())
    return (readings.select(*READING_FIELDS)
            .withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("position", *READING_FIELDS))


def average_since(readings: DataFrame, since: str) -> DataFrame:
    """Mean value per country, city and exact timestamp after ``since``."""
    return (readings.where(_after(since))
            .groupBy("country", "city", "timestamp")
            .agg(F.avg(F.col("value")).alias("avg_value")))


def city_daily_average(readings: DataFrame, since: str) -> DataFrame:
    """Mean value and count per country, city and calendar day after ``since``."""
    return (readings.where(_after(since))
            .groupBy("country", "city", "day")
            .agg(F.avg(F.col("value")).alias("avg_value"),
                 F.count("*").alias("readings")))


def city_values(readings: DataFrame, city: str, since: str) -> DataFrame:
    """Only the values of one city (any country) after ``since``, highest first."""
    return (readings.where((F.col("city") == F.lit(city)) & _after(since))
            .select("value").orderBy(F.desc("value")))


def location_readings(readings: DataFrame, location: str, since: str) -> DataFrame:
    """All fields of one station's readings after ``since``, highest first."""
    return (readings.where((F.col("location") == F.lit(location)) & _after(since))
            .select(*READING_FIELDS).orderBy(*highest_first()))


def sql_view(spark: SparkSession, stored: DataFrame, name: str = "air_quality") -> DataFrame:
    """Register the seven typed fields, in report order, as a temp view."""
    view = stored.select(*READING_FIELDS)
    view.createOrReplaceTempView(name)
    return spark.table(name)


# Report statements over the air_quality view; arguments are bound, never
# spliced into the text.
TOP_POLLUTED_STATEMENT = """
SELECT * FROM air_quality WHERE value IS NOT NULL
ORDER BY value DESC, country NULLS LAST, city NULLS LAST, timestamp NULLS LAST,
         location NULLS LAST, latitude NULLS LAST, longitude NULLS LAST
LIMIT 5"""

AVERAGE_SINCE_STATEMENT = """
SELECT country, city, timestamp, avg(value) AS avg_value FROM air_quality
WHERE value IS NOT NULL AND timestamp > CAST(:since AS TIMESTAMP_NTZ)
GROUP BY country, city, timestamp"""

CITY_VALUES_STATEMENT = """
SELECT value FROM air_quality
WHERE value IS NOT NULL AND city = :city AND timestamp > CAST(:since AS TIMESTAMP_NTZ)
ORDER BY value DESC"""


def run_statement(spark: SparkSession, statement: str, **args) -> DataFrame:
    """Run a report statement over the registered view with bound arguments."""
    return spark.sql(statement, args=args)
