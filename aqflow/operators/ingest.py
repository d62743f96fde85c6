"""Ingest steps: judge lines, parse readings, key them, keep the last write.

All steps are plain DataFrame transformations, so the batch jobs and the
streaming queries share them unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqflow.functions.keys import broker_order, row_key, station_row_key
from aqflow.functions.wire import field, finite_number, split_fields, wire_timestamp
from aqflow.schemas import READING_FIELDS

REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_TIMESTAMP = "bad_timestamp"
REASON_BAD_VALUE = "bad_value"


def judge_lines(lines: DataFrame, line: str = "line", any_case: bool = False) -> DataFrame:
    """Parse every line and add ``reason``: null when the line is accepted.

    Adds the seven reading fields.  A line needs four fields after trailing
    empty ones are dropped, a date_utc that passes the timestamp rule and a
    finite numeric value; the reasons are tested in that order.  ``any_case`` is
    that of the timestamp rule.
    """
    fields = F.col("_fields")
    reason = (F.when(F.size(fields) < 4, F.lit(REASON_TOO_FEW_FIELDS))
              .when(F.col("timestamp").isNull(), F.lit(REASON_BAD_TIMESTAMP))
              .when(F.col("value").isNull(), F.lit(REASON_BAD_VALUE)))
    judged = (lines
              .withColumn("_fields", split_fields(F.col(line)))
              .withColumn("country", field(fields, 0))
              .withColumn("city", field(fields, 1))
              .withColumn("location", F.coalesce(field(fields, 4), F.lit("")))
              .withColumn("latitude", finite_number(field(fields, 5)))
              .withColumn("longitude", finite_number(field(fields, 6)))
              .withColumn("value", finite_number(field(fields, 3)))
              .withColumn("timestamp", wire_timestamp(field(fields, 2), any_case))
              .withColumn("reason", reason)
              .drop("_fields"))
    # Emit each judged row through a one-element generator.  A later filter on
    # the reason then stays above it instead of being rewritten into a copy of
    # the whole parse, so every line is parsed once.
    return judged.select(F.inline(F.array(F.struct(*judged.columns))))


def accepted(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).drop("reason")


def rejected(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull())


def topic_lines(records: DataFrame) -> DataFrame:
    """Broker records as text lines with the fields that order writes."""
    return records.select(
        "partition", "offset", F.col("timestamp").alias("arrival"),
        F.col("value").cast("string").alias("line"))


def parse_readings(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Well-formed lines as typed readings, with the columns in ``keep``."""
    keep = keep or []
    return accepted(judge_lines(lines)).select(*keep, *READING_FIELDS)


def reject_malformed(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines that cannot be parsed, each with its reason."""
    keep = keep or []
    return rejected(judge_lines(lines)).select(*keep, "line", "reason")


def with_row_key(readings: DataFrame, by_station: bool = False) -> DataFrame:
    """Add the storage key and the reading's day."""
    if by_station:
        key = station_row_key(F.col("country"), F.col("city"), F.col("location"),
                              F.col("timestamp"))
    else:
        key = row_key(F.col("country"), F.col("city"), F.col("timestamp"))
    return readings.withColumn("row_key", key).withColumn("day", F.to_date("timestamp"))


def with_broker_order(readings: DataFrame) -> DataFrame:
    """Write order of topic readings: (broker timestamp, partition, offset)."""
    return readings.withColumn(
        "write_order", broker_order(F.col("arrival"), F.col("partition"), F.col("offset")))


def keyed_topic_readings(records: DataFrame, by_station: bool = False) -> DataFrame:
    """Accepted topic readings with key, day and write order."""
    readings = parse_readings(topic_lines(records), keep=["partition", "offset", "arrival"])
    return with_broker_order(with_row_key(readings, by_station=by_station))


def latest_per_key(keyed: DataFrame, order: str = "write_order",
                   key: str | list[str] = "row_key") -> DataFrame:
    """Keep, for each key, the row with the greatest ``order``.

    A max over a struct led by the order column is an ordinary aggregate, so
    Spark combines it map-side before the shuffle: a key holding a third of
    all rows costs one partial row per task, not one giant group.
    """
    keys = [key] if isinstance(key, str) else key
    others = [c for c in keyed.columns if c not in (*keys, order)]
    packed = F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in others]))
    return (keyed.groupBy(*keys).agg(packed.alias("_w"))
            .select(*keys, F.col("_w._o").alias(order), *[F.col(f"_w.{c}").alias(c) for c in others]))


def latest_by(keyed: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per group of ``keys``, the row greatest by the ``order`` columns."""
    others = [c for c in keyed.columns if c not in keys]
    packed = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                            *[F.col(c) for c in others]))
    return (keyed.groupBy(*keys).agg(packed.alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others]))
