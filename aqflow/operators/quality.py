"""Data-quality reports on the feeds: collisions, rejects, lag and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow.functions.keys import key_part
from aqflow.operators.ingest import judge_lines, latest_per_key, with_row_key
from aqflow.schemas import READING_FIELDS


def key_collision_report(keyed: DataFrame) -> DataFrame:
    """Keys written by at least two distinct (city, location) pairs.

    These are the readings the default key loses: only the last write of each
    key survives an upsert.
    """
    return (keyed.groupBy("row_key")
            .agg(F.count("*").alias("writes"),
                 F.count_distinct("city", "location").alias("stations"),
                 F.array_sort(F.collect_set("value")).alias("values"))
            .where(F.col("stations") >= 2))


def city_name_collisions(cities: DataFrame) -> DataFrame:
    """City spellings that differ only by spaces, per country.

    ``cities`` holds ``country`` and ``city`` from any number of sources; the
    spellings are deduplicated before grouping, so a hot city costs one row
    per spelling.
    """
    spellings = (cities.select("country", "city").distinct()
                 .withColumn("key_city", key_part(F.col("city"))))
    return (spellings.groupBy("country", "key_city")
            .agg(F.array_sort(F.collect_list("city")).alias("spellings"))
            .where(F.size("spellings") >= 2))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected lines per source, reason and UTC arrival day."""
    return (rejects.withColumn("arrival_day", F.to_date("arrival"))
            .groupBy("source", "reason", "arrival_day")
            .agg(F.count("*").alias("rejects")))


def late_arrival_profile(readings: DataFrame) -> DataFrame:
    """Per UTC arrival day: readings, readings for an earlier day, the largest lag.

    The reading's zone-less timestamp is read as UTC.  A reading stamped after
    its arrival counts as no lag.
    """
    arrival = F.col("arrival").cast("timestamp_ntz")
    # Jobs run with a UTC session, so the cast reads the reading time as UTC.
    lag_micros = F.unix_micros(F.col("arrival")) - F.unix_micros(
        F.col("timestamp").cast("timestamp"))
    return (readings
            .withColumn("arrival_day", F.to_date(arrival))
            .groupBy("arrival_day")
            .agg(F.count("*").alias("readings"),
                 F.count(F.when(F.to_date("timestamp") < F.col("arrival_day"), 1))
                 .alias("late_readings"),
                 (F.max(F.greatest(lag_micros, F.lit(0))) / F.lit(3600e6))
                 .alias("max_lag_hours")))


def duplicate_delivery_report(notifications: DataFrame) -> DataFrame:
    """Notifications whose message_id occurs in more than one delivered row."""
    return (notifications.groupBy("message_id")
            .agg(F.count("*").alias("deliveries"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.min("payload").alias("_pmin"), F.max("payload").alias("_pmax"))
            .where(F.col("deliveries") > 1)
            .select("message_id", "deliveries", "first_received", "last_received",
                    (F.col("_pmin") == F.col("_pmax")).alias("same_payload")))


def producer_retry_duplicates(records: DataFrame) -> DataFrame:
    """Message values carried by more than one record, with the first copy."""
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (records.groupBy("value")
            .agg(F.count("*").alias("copies"), first.alias("_first"))
            .where(F.col("copies") > 1)
            .select(F.col("value").cast("string").alias("line"), "copies",
                    F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset")))


def backfill_refetch_plan(responses: DataFrame) -> DataFrame:
    """Requested slices and pages with no successful fetch, with the last attempt."""
    slice_cols = ["country", "parameter", "date_from", "date_to", "page"]
    last = F.max(F.struct("fetched_at", "request_id", "status"))
    return (responses.groupBy(*slice_cols)
            .agg(F.count("*").alias("attempts"),
                 F.count(F.when(F.col("status") == 200, 1)).alias("_ok"),
                 last.alias("_last"))
            .where(F.col("_ok") == 0)
            .select(*slice_cols, "attempts",
                    F.col("_last.status").alias("last_status"),
                    F.col("_last.fetched_at").alias("last_fetched")))


def differing_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows that a table lacks or holds with another content.

    Both are unique on ``row_key``.  Adds ``status`` (``missing`` or ``different``) and
    ``stored_value``.  The seven reading fields are compared, a null being equal to
    null only.
    """
    held = stored.select("row_key", F.struct(*READING_FIELDS).alias("held"))
    same = F.lit(True)
    for name in READING_FIELDS:
        same = same & F.col(name).eqNullSafe(F.col(f"held.{name}"))
    return (rows.join(held, "row_key", "left")
            .withColumn("status", F.when(F.col("held").isNull(), "missing").when(~same, "different"))
            .where(F.col("status").isNotNull())
            .withColumn("stored_value", F.col("held.value")).drop("held"))


def reconcile_feeds(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Delivered readings that the keyed table lacks or holds with another content.

    ``lines`` are those of all feeds; the latest write of each key counts.
    """
    delivered = latest_per_key(with_row_key(judge_lines(lines)).where("reason is null"))
    return differing_rows(delivered, stored).select(
        "row_key", "status", "source", F.col("write_order.arrival").alias("arrival"), "value", "stored_value")
