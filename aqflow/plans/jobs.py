"""Jobs over a folder of feed tables: one function per question, ``(spark, folder)``.

``folder`` holds the feed tables as Parquet files: ``broker_records`` (the
topic), ``landed_lines`` (lines of landed text files), ``notifications``,
``api_responses``, ``keyed_store`` (the old text store) and ``key_list``.
Each job reads what it needs and returns a lazy DataFrame; sink jobs write
their output first under the session's shared folder and return what they
wrote.  Fixed arguments (cut-offs, cities, days) are the defaults of the
underlying operators' callers and are stated here once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow.functions.wire import finite_number
from aqflow.operators import ingest, reports, series
from aqflow.operators.approx import (
    approx_city_percentiles, approx_distinct_stations, approx_heavy_cities,
)
from aqflow.operators.backfill import (
    api_reading_dedup, parameter_daily_summary, pm25_daily_index, pm25_nowcast,
)
from aqflow.operators.forecast import next_day_peak_forecast
from aqflow.operators.lines import broker_lines, file_lines, notification_lines, page_lines
from aqflow.operators.quality import (
    backfill_refetch_plan, city_name_collisions, duplicate_delivery_report,
    key_collision_report, late_arrival_profile, producer_retry_duplicates, reconcile_feeds,
    reject_summary,
)
from aqflow.plans.archive import archive_objects
from aqflow.plans.build import (
    add_hourly_writes, apply_daily_batches, fill_station_gaps, ingest_lines, migrate_store,
    publish_pages,
)
from aqflow.plans.reporting import dashboard_data, run_reports
from aqflow.schemas import READING_FIELDS, STORED_COLUMNS
from aqflow.session import scratch_dir, use_utc
from aqflow.sinks.kafka import encode_messages
from aqflow.sinks.store import compact
from aqflow.sinks.text import export_keys, land_lines, read_landed, wire_lines
from aqflow.sources.api import api_backfill, csv_records, csv_scan
from aqflow.sources.notifications import FEED_COUNTRIES, filter_countries, flatten_notifications
from aqflow.sources.store import lookup_keys, prefix_scan, read_store, table_scan, valued
from aqflow.sources.tables import read_table

# Fixed arguments of the standard reports and series.
SINCE = "2025-04-15 12:00:00"
REPORT_MODE_SINCE = "2015-01-01 00:00:01"
COUNTRY = "US"
CITY = "Lunmere"
LOCATION = "LNM HARBOR 4TH"
SERIES_DAY = "2025-04-29"
AS_OF = "2025-04-30"
HISTORY_DAYS = 10
KEY_PREFIX = "US|Lunmere|202504"
UPSERT_BATCH_FROM = "2025-04-20 00:00:00"


def with_utc(spark: SparkSession) -> SparkSession:
    """The session with its time zone pinned to UTC, as every job needs."""
    return use_utc(spark)


def stored(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table, typed."""
    return table_scan(read_table(with_utc(spark), folder, "keyed_store"))


def stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed stored rows with a numeric value: the input of every report."""
    return valued(stored(spark, folder))


def topic_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.topic_lines(read_table(with_utc(spark), folder, "broker_records"))


def topic_readings(spark: SparkSession, folder: str, by_station: bool = False) -> DataFrame:
    """Accepted topic readings with key, day and write order."""
    return ingest.keyed_topic_readings(read_table(with_utc(spark), folder, "broker_records"),
                                       by_station=by_station)


# --- parsing and keys -------------------------------------------------------

def parse_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_readings(topic_lines(spark, folder), keep=["partition", "offset"])


def reject_malformed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejects to a quarantine table of this run and return what it holds."""
    quarantine = f"{scratch_dir(spark, 'rejected-lines')}/rejects"
    ingest.reject_malformed(topic_lines(spark, folder), keep=["partition", "offset"]).write.parquet(
        quarantine)
    return spark.read.parquet(quarantine)


def with_row_key_job(spark: SparkSession, folder: str) -> DataFrame:
    keyed = ingest.with_row_key(parse_readings_job(spark, folder))
    return keyed.select("partition", "offset", "row_key", "day")


def latest_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    latest = ingest.latest_per_key(topic_readings(spark, folder))
    return latest.select("row_key", "partition", "offset", *READING_FIELDS)


def _latest_topic_readings(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.latest_per_key(topic_readings(spark, folder))


# --- reports ----------------------------------------------------------------

def table_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return stored(spark, folder)


def top_polluted_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_polluted(stored_readings(spark, folder))


def cleanest_in_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cleanest_in_country(stored_readings(spark, folder), COUNTRY)


def country_top_polluted_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_top_polluted(stored_readings(spark, folder))


def average_since_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_since(stored_readings(spark, folder), SINCE)


def city_daily_average_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_daily_average(stored_readings(spark, folder), SINCE)


def city_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_values(stored_readings(spark, folder), CITY, SINCE)


def location_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.location_readings(stored_readings(spark, folder), LOCATION, SINCE)


def sql_view_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sql_view(spark, stored(spark, folder))


# --- series -----------------------------------------------------------------

def daily_max_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.daily_max(stored_readings(spark, folder))


def city_daily_max_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.city_daily_max(stored_readings(spark, folder))


def trailing_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.trailing_history(stored_readings(spark, folder), AS_OF, HISTORY_DAYS)


def city_trailing_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.city_trailing_history(stored_readings(spark, folder), AS_OF, HISTORY_DAYS)


def day_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.day_series(stored_readings(spark, folder), SERIES_DAY)


def city_day_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.day_series(stored_readings(spark, folder), SERIES_DAY, COUNTRY, CITY,
                             with_location=True)


def with_aqi_band_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.with_aqi_band(stored(spark, folder)).select("row_key", "value", "band")


def band_counts_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.band_counts_daily(stored_readings(spark, folder))


def station_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.station_latest(stored_readings(spark, folder))


def stale_stations_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.stale_stations(stored_readings(spark, folder), "2025-04-30 00:00:00")


def station_daily_max_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.station_trailing_history(stored_readings(spark, folder), AS_OF, HISTORY_DAYS)


def hourly_band_transitions_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.hourly_band_transitions(stored(spark, folder))


def country_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.country_coverage(stored_readings(spark, folder))


def hourly_city_average_job(spark: SparkSession, folder: str) -> DataFrame:
    return series.hourly_city_average(_latest_topic_readings(spark, folder))


# --- keyed-table access -----------------------------------------------------

def prefix_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return prefix_scan(stored(spark, folder), KEY_PREFIX)


def lookup_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_keys(stored(spark, folder), read_table(spark, folder, "key_list"))


def stored_junk_values_job(spark: SparkSession, folder: str) -> DataFrame:
    text = read_table(with_utc(spark), folder, "keyed_store")
    return text.where(finite_number(F.col("value")).isNull()).select("row_key", "value")


# --- data quality -----------------------------------------------------------

def key_collision_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return key_collision_report(topic_readings(spark, folder))


def _accepted_cities(spark: SparkSession, folder: str) -> DataFrame:
    lines = (broker_lines(read_table(with_utc(spark), folder, "broker_records"))
             .unionByName(file_lines(read_table(spark, folder, "landed_lines"))))
    parsed = ingest.accepted(ingest.judge_lines(lines)).select("country", "city")
    return parsed.unionByName(read_table(spark, folder, "keyed_store").select("country", "city"))


def city_name_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return city_name_collisions(_accepted_cities(spark, folder))


def reject_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = (broker_lines(read_table(with_utc(spark), folder, "broker_records"))
             .unionByName(file_lines(read_table(spark, folder, "landed_lines"))))
    rejects = ingest.rejected(ingest.judge_lines(lines)).select(
        "source", F.col("write_order.arrival").cast("timestamp_ntz").alias("arrival"), "reason")
    return reject_summary(rejects)


def feed_store_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the topic and the landing folder delivered and the stored table lacks."""
    lines = (broker_lines(read_table(with_utc(spark), folder, "broker_records"))
             .unionByName(file_lines(read_table(spark, folder, "landed_lines"))))
    return reconcile_feeds(lines, stored(spark, folder))


def late_arrival_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    readings = ingest.parse_readings(topic_lines(spark, folder), keep=["arrival"])
    return late_arrival_profile(readings)


def duplicate_delivery_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_delivery_report(read_table(with_utc(spark), folder, "notifications"))


def producer_retry_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return producer_retry_duplicates(read_table(with_utc(spark), folder, "broker_records"))


def backfill_refetch_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    return backfill_refetch_plan(read_table(with_utc(spark), folder, "api_responses"))


# --- backfill pages ---------------------------------------------------------

BACKFILL_COUNTRY = "US"
BACKFILL_PARAMETER = "pm25"
BACKFILL_FROM = "2025-03-02T00:00:00"
BACKFILL_TO = "2025-03-04T00:00:00"
PUBLISH_FROM = "2025-03-01T00:00:00"
PUBLISH_TO = "2025-04-01T00:00:00"


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(with_utc(spark), folder, "api_responses")


def csv_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return csv_scan(_responses(spark, folder))


def api_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    return api_backfill(_responses(spark, folder), BACKFILL_COUNTRY, BACKFILL_PARAMETER,
                        BACKFILL_FROM, BACKFILL_TO)


def api_reading_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    return api_reading_dedup(csv_records(_responses(spark, folder)))


def parameter_daily_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return parameter_daily_summary(api_reading_dedup_job(spark, folder))


def pm25_daily_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return pm25_daily_index(api_reading_dedup_job(spark, folder))


def pm25_nowcast_job(spark: SparkSession, folder: str) -> DataFrame:
    return pm25_nowcast(api_reading_dedup_job(spark, folder))


def kafka_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages for the topic, one per CSV record; sending needs a broker."""
    return encode_messages(csv_scan(_responses(spark, folder)), keep=["request_id", "row_no"])


def api_backfill_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill selection as topic messages: value text and topic."""
    wire = api_backfill(_responses(spark, folder), BACKFILL_COUNTRY, BACKFILL_PARAMETER,
                        PUBLISH_FROM, PUBLISH_TO)
    return encode_messages(wire).select(F.col("value").cast("string").alias("value"), "topic")


# --- notifications ----------------------------------------------------------

def _notifications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(with_utc(spark), folder, "notifications")


def flatten_notifications_job(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_notifications(_notifications(spark, folder))


def filter_countries_us_job(spark: SparkSession, folder: str) -> DataFrame:
    return filter_countries(flatten_notifications_job(spark, folder), ["US"])


def filter_countries_list_job(spark: SparkSession, folder: str) -> DataFrame:
    return filter_countries(flatten_notifications_job(spark, folder), FEED_COUNTRIES)


def land_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land every flattened record as a text line; return what was landed."""
    target = scratch_dir(spark, "landing")
    land_lines(wire_lines(flatten_notifications_job(spark, folder)), target)
    return read_landed(spark, target)


def landing_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all landed objects in one ordered archive per day."""
    objects = read_table(with_utc(spark), folder, "landed_objects")
    return archive_objects(objects, scratch_dir(spark, "landing-archive"), scratch_dir(spark, "sorted-lines"))


def push_feed_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The push feed in batch: flatten, keep US, land lines by country and city."""
    target = scratch_dir(spark, "push-landing")
    land_lines(wire_lines(filter_countries_us_job(spark, folder)), target)
    return read_landed(spark, target)


# --- the keyed table --------------------------------------------------------

def migrated_table(spark: SparkSession, folder: str, name: str) -> str:
    """Migrate the folder's text store into a new typed table; return its path."""
    path = scratch_dir(spark, name)
    migrate_store(spark, read_table(with_utc(spark), folder, "keyed_store"), path)
    return path


def _final_table(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path).select(*STORED_COLUMNS)


def store_migration_job(spark: SparkSession, folder: str) -> DataFrame:
    return _final_table(spark, migrated_table(spark, folder, "migrated-store"))


def export_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_dir(spark, "keys")
    export_keys(read_table(with_utc(spark), folder, "keyed_store"), target)
    return spark.read.text(target).select(F.col("value").alias("row_key")).orderBy("row_key")


def upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """One batch, the topic's records from a cut-off on, merged into the table."""
    table = migrated_table(spark, folder, "upsert-store")
    records = read_table(spark, folder, "broker_records").where(
        F.col("timestamp") >= F.lit(UPSERT_BATCH_FROM).cast("timestamp"))
    ingest_lines(spark, broker_lines(records), table)
    return _final_table(spark, table)


def station_keyed_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The topic upserted into a fresh table keyed by station as well."""
    table = scratch_dir(spark, "station-store")
    ingest_lines(spark, broker_lines(read_table(with_utc(spark), folder, "broker_records")),
                 table, by_station=True)
    return _final_table(spark, table)


def api_backfill_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    table = migrated_table(spark, folder, "backfill-store")
    ingest_lines(spark, page_lines(_responses(spark, folder)), table,
                 quarantine=scratch_dir(spark, "backfill-quarantine"))
    return _final_table(spark, table)


def station_gap_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill readings added for the hours that stations miss in the table."""
    table = migrated_table(spark, folder, "filled-store")
    return fill_station_gaps(spark, page_lines(_responses(spark, folder)), table).select(*STORED_COLUMNS)


def end_to_end_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed into one table under one last-write-wins order.

    Push-feed lines are landed as files first, as the live feed does; the
    landed copy is what the file watcher would pick up later, while this
    build ingests the records with their delivery order directly.  Backfill
    records are published as topic messages and ingested from these.
    """
    table = migrated_table(spark, folder, "full-store")
    land_lines(wire_lines(filter_countries_us_job(spark, folder)),
               scratch_dir(spark, "full-landing"))
    lines = (broker_lines(read_table(spark, folder, "broker_records"))
             .unionByName(file_lines(read_table(spark, folder, "landed_lines")))
             .unionByName(notification_lines(_notifications(spark, folder)))
             .unionByName(publish_pages(_responses(spark, folder), scratch_dir(spark, "full-outbox"))))
    ingest_lines(spark, lines, table, quarantine=scratch_dir(spark, "full-quarantine"))
    return _final_table(spark, table)


def upsert_batch_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    table = migrated_table(spark, folder, "batched-store")
    return apply_daily_batches(spark, topic_readings(spark, folder), table,
                               scratch_dir(spark, "daily-batches"))


def store_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly writes to the migrated table, compacted into its stored days."""
    table = migrated_table(spark, folder, "compacted-store")
    add_hourly_writes(topic_readings(spark, folder), table)
    compact(spark, table)
    return _final_table(spark, table)


# --- approximate summaries and forecast ------------------------------------

def approx_city_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_city_percentiles(stored_readings(spark, folder))


def approx_distinct_stations_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_stations(stored_readings(spark, folder))


def approx_heavy_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_cities(parse_readings_job(spark, folder))


def next_day_peak_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return next_day_peak_forecast(stored_readings(spark, folder))


# --- report mode and dashboard ---------------------------------------------

def sql_report_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five reports over the stored rows the key list names."""
    return run_reports(spark, stored(spark, folder), read_table(spark, folder, "key_list"),
                       REPORT_MODE_SINCE, COUNTRY, CITY, LOCATION)


def dashboard_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard_data(stored_readings(spark, folder), SERIES_DAY, HISTORY_DAYS)
