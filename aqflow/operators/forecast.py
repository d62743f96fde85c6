"""Next-day peak forecast per city from its daily maxima.

For every place the daily maxima of the last ``window`` days of its history
are fitted with a least-squares line (Spark's ``regr_*`` aggregates); the
forecast for the day after its last reading day is the line's value there,
shrunk half-way toward the window mean to damp noisy trends, and floored at
zero like every maximum the dashboard shows.  A place with a single day
forecasts that day's maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqflow.operators.series import city_daily_max

WINDOW_DAYS = 7
TREND_WEIGHT = 0.5


def next_day_peak_forecast(readings: DataFrame, window: int = WINDOW_DAYS,
                           trend_weight: float = TREND_WEIGHT,
                           before: str | None = None) -> DataFrame:
    """Forecast of each place's next-day maximum.

    ``before`` restricts the history to days before a date, which lets a test
    hold out the last day and measure the error.
    """
    daily = city_daily_max(readings)
    if before is not None:
        daily = daily.where(F.col("day") < F.lit(before).cast("date"))
    place = Window.partitionBy("country", "city")
    x = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")).cast("double")
    recent = (daily.withColumn("last_day", F.max("day").over(place))
              .where(F.col("day") > F.date_sub(F.col("last_day"), window))
              .withColumn("x", x))
    fit = (recent.groupBy("country", "city", "last_day")
           .agg(F.count("*").alias("history_days"),
                F.avg("max_value").alias("recent_mean"),
                F.regr_slope("max_value", "x").alias("trend_per_day"),
                F.regr_intercept("max_value", "x").alias("_b")))
    x_next = F.datediff(F.date_add("last_day", 1), F.lit("1970-01-01").cast("date"))
    line = F.col("_b") + F.col("trend_per_day") * x_next
    blended = F.when(F.col("trend_per_day").isNull(), F.col("recent_mean")).otherwise(
        F.lit(trend_weight) * line + F.lit(1 - trend_weight) * F.col("recent_mean"))
    return fit.select(
        "country", "city", "last_day",
        F.date_add("last_day", 1).alias("forecast_day"),
        F.greatest(blended, F.lit(0.0)).alias("forecast_max"),
        "history_days", "recent_mean", "trend_per_day")
