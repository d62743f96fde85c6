"""Streaming jobs over a folder of feed tables, each run until the feed is drained.

The feed tables stand in for the live sources: the topic table has the Kafka
source's schema and the landed-lines table holds what the file watcher reads.
Each job starts the same streaming query a deployment would run, with an
``availableNow`` trigger instead of the five-second one, waits for it, and
returns the resulting table.  Checkpoints and outputs go to the session's
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow.operators.lines import broker_lines, file_lines
from aqflow.operators.quality import differing_rows
from aqflow.operators.reports import top_polluted
from aqflow.plans.build import replay_quarantine
from aqflow.plans.jobs import SERIES_DAY, migrated_table, with_utc
from aqflow.schemas import STORED_COLUMNS
from aqflow.session import scratch_dir
from aqflow.sources.store import read_store
from aqflow.sources.tables import read_table, stream_table
from aqflow.streaming import ingest as live
from aqflow.streaming.sources import topic_stream_lines

DRAIN = {"availableNow": True}


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _broker_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(with_utc(spark), folder, "broker_records")


def _landed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(with_utc(spark), folder, "landed_lines")


def _ingest(spark: SparkSession, lines: DataFrame, table: str, name: str,
            on_batch=None) -> None:
    work = scratch_dir(spark, name)
    _run(live.start_ingest(lines, table, f"{work}/checkpoint", f"{work}/quarantine",
                           trigger=DRAIN, on_batch=on_batch))


def _ingest_into_store(spark: SparkSession, folder: str, lines: DataFrame, name: str,
                       preview: int = 0) -> DataFrame:
    """The migrated table after a stream has added its batches."""
    table, work = migrated_table(spark, folder, f"{name}-store"), scratch_dir(spark, name)
    _drain_into(lines, table, work, preview)
    return read_store(spark, table).select(*STORED_COLUMNS)


def _drain_into(lines: DataFrame, table: str, work: str, preview: int = 0) -> None:
    """Run the ingest until the feed is drained; its checkpoint and quarantine lie in ``work``."""
    _run(live.start_ingest(lines, table, f"{work}/checkpoint", f"{work}/quarantine",
                           trigger=DRAIN, preview=preview))


def kafka_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "topic-lines")
    lines = topic_stream_lines(_broker_stream(spark, folder))
    _run(live.start_file_sink(lines, f"{work}/out", f"{work}/checkpoint", trigger=DRAIN))
    return spark.read.parquet(f"{work}/out")


def file_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "file-lines")
    lines = _landed_stream(spark, folder).select("path", "modified", "line_no", "line")
    _run(live.start_file_sink(lines, f"{work}/out", f"{work}/checkpoint", trigger=DRAIN))
    return spark.read.parquet(f"{work}/out")


def kafka_stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_into_store(spark, folder, broker_lines(_broker_stream(spark, folder)), "topic-ingest")


def file_stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_into_store(spark, folder, file_lines(_landed_stream(spark, folder)), "file-ingest",
                           preview=10)


def stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = (broker_lines(_broker_stream(spark, folder))
             .unionByName(file_lines(_landed_stream(spark, folder))))
    return _ingest_into_store(spark, folder, lines, "merged-ingest")


def quarantine_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic, then take in what a parser that ignores case accepts in addition."""
    table, work = migrated_table(spark, folder, "replayed-store"), scratch_dir(spark, "replay")
    _drain_into(broker_lines(_broker_stream(spark, folder)), table, work)
    replay_quarantine(spark, f"{work}/quarantine", table, any_case=True)
    return read_store(spark, table).select(*STORED_COLUMNS)


def topic_resume_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that change when the topic ingest goes on after a stop.

    The second run continues from the checkpoint of the first.  Records that the topic
    still holds from before are the same ones in the same order, so they change nothing.
    """
    table, work = migrated_table(spark, folder, "resumed-store"), scratch_dir(spark, "resumed")
    _drain_into(broker_lines(_broker_stream(spark, folder)), table, work)
    before = read_store(spark, table)
    resumed = stream_table(spark, folder, "broker_records", later="broker_records_later")
    _drain_into(broker_lines(resumed), table, work)
    changed = differing_rows(read_store(spark, table), before)
    change = F.when(F.col("status") == "missing", "inserted").otherwise("updated")
    return changed.select("row_key", change.alias("change"), *[c for c in STORED_COLUMNS if c != "row_key"],
                          F.col("stored_value").alias("old_value"))


def live_series_rollover_job(spark: SparkSession, folder: str) -> DataFrame:
    """The closing series of every day that the topic has reached."""
    work = scratch_dir(spark, "daily-series")
    _run(live.start_daily_series(broker_lines(_broker_stream(spark, folder)), f"{work}/table",
                                 f"{work}/checkpoint", trigger=DRAIN))
    today = read_table(spark, folder, "broker_records").agg(F.to_date(F.max("timestamp"))).first()[0]
    return read_store(spark, f"{work}/table").where(F.col("day") <= F.lit(today)).select(
        "row_key", "day", "timestamp", "latitude", "longitude", "value")


def streaming_reject_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    from aqflow.operators.ingest import judge_lines
    work = scratch_dir(spark, "reject-quarantine")
    records = _broker_stream(spark, folder)
    judged = judge_lines(records.select(
        "partition", "offset", F.col("timestamp").alias("arrival"),
        F.col("value").cast("string").alias("line")))
    rejects = judged.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "arrival", "line", "reason")
    _run(live.start_file_sink(rejects, f"{work}/out", f"{work}/checkpoint", trigger=DRAIN))
    return spark.read.parquet(f"{work}/out")


def push_feed_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    from aqflow.sinks.text import read_landed, wire_lines
    from aqflow.sources.notifications import filter_countries, flatten_notifications
    work = scratch_dir(spark, "push-feed")
    notes = stream_table(with_utc(spark), folder, "notifications")
    lines = wire_lines(filter_countries(flatten_notifications(notes), ["US"]))
    _run(live.start_file_sink(lines.select("line", "country", "city"), f"{work}/landing",
                              f"{work}/checkpoint", fmt="text",
                              partition_by=["country", "city"], trigger=DRAIN))
    return read_landed(spark, f"{work}/landing")


def _views_after_topic(spark: SparkSession, folder: str, name: str, view: str) -> str:
    """Stream the topic into a fresh table and keep one day view current."""
    work = scratch_dir(spark, name)
    table, views = f"{work}/table", f"{work}/views"
    _ingest(spark, broker_lines(_broker_stream(spark, folder)), table, name,
            on_batch=live.view_refresher(table, views, (view,)))
    return views


def streaming_daily_max_job(spark: SparkSession, folder: str) -> DataFrame:
    views = _views_after_topic(spark, folder, "daily-max-views", "daily_max")
    return live.read_view(spark, views, "daily_max").select("day", "max_value")


def streaming_band_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    views = _views_after_topic(spark, folder, "band-views", "band_counts")
    return live.read_view(spark, views, "band_counts").select("day", "band", "readings")


def streaming_hourly_city_average_job(spark: SparkSession, folder: str) -> DataFrame:
    views = _views_after_topic(spark, folder, "hourly-views", "hourly_city_average")
    return live.read_view(spark, views, "hourly_city_average").select(
        "country", "city", "hour", "avg_value", "max_value", "readings")


def streaming_top_polluted_job(spark: SparkSession, folder: str) -> DataFrame:
    views = _views_after_topic(spark, folder, "top-views", "day_top")
    return top_polluted(live.read_view(spark, views, "day_top"))


def live_series_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "live-series")
    lines = broker_lines(_broker_stream(spark, folder))
    _run(live.start_live_series(lines, SERIES_DAY, f"{work}/table", f"{work}/checkpoint",
                                trigger=DRAIN))
    return live.live_points(spark, f"{work}/table")
