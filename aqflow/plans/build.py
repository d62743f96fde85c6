"""Building and maintaining the keyed table.

* ``migrate_store``      the old all-text table into the typed day-partitioned one
* ``ingest_lines``       judge lines of any feed, quarantine rejects, upsert the rest
* ``apply_daily_batches`` replay a feed as daily batches and report each upsert
* ``add_hourly_writes``  one write per arrival hour, to be compacted later
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqflow.functions.keys import SOURCE_RANKS, page_order
from aqflow.operators.ingest import judge_lines, latest_per_key, with_row_key
from aqflow.operators.lines import csv_scan_fields
from aqflow.schemas import STORE
from aqflow.sinks.kafka import encode_messages, kafka_publish
from aqflow.sinks.quarantine import POSITION, mark_accepted, read_quarantine, write_quarantine
from aqflow.sinks.store import add_writes, conform_store, upsert, write_table
from aqflow.sources.api import csv_records
from aqflow.sources.store import STORE_FIELDS, read_store, table_scan, with_stored_order


def migrate_store(spark: SparkSession, text_store: DataFrame, path: str) -> DataFrame:
    """Convert the text store into the typed table at ``path``; rerunning changes nothing.

    The text store is unique on ``row_key``, so the rows of a new table are written
    as they are, without a shuffle on the key.  In a table that exists, newer writes stay.
    """
    write_table(spark, with_stored_order(table_scan(text_store)), path)
    return read_store(spark, path)


def keyed_lines(lines: DataFrame, by_station: bool = False) -> DataFrame:
    """Judged lines with key and day; ``reason`` is null for accepted ones."""
    return with_row_key(judge_lines(lines), by_station=by_station)


def ingest_lines(spark: SparkSession, lines: DataFrame, table: str,
                 quarantine: str | None = None, batch_id: int = 0,
                 by_station: bool = False, merge: bool = True) -> list:
    """Judge ``lines`` (source, line, write_order), quarantine rejects, upsert the rest.

    The judged batch is cached while it feeds both outputs.  Without ``merge`` the
    readings are only added to the table's pending writes, which readers see and
    ``compact`` merges later.  Returns the days touched; an empty batch touches none.
    """
    judged = keyed_lines(lines, by_station).persist()
    try:
        if quarantine is not None:
            write_quarantine(judged.where(F.col("reason").isNotNull()), quarantine, batch_id)
        good = judged.where(F.col("reason").isNull()).select(*STORE_FIELDS)
        return upsert(spark, good, table) if merge else list(add_writes(latest_per_key(good), table))
    finally:
        judged.unpersist()


def publish_pages(responses: DataFrame, outbox: str, servers: str | None = None) -> DataFrame:
    """Publish the records of API pages as topic messages; return them as lines.

    The encoded messages are written to ``outbox`` first and sent from there if brokers
    are given, so a repeated send carries the same messages.  The lines come from what
    was written, with the order in which the pages were fetched.
    """
    wire = csv_scan_fields(csv_records(responses))
    encode_messages(wire, keep=["fetched_at", "request_id", "row_no"]).write.parquet(outbox)
    messages = responses.sparkSession.read.parquet(outbox)
    if servers:
        kafka_publish(messages, servers)
    return messages.select(
        F.lit("page").alias("source"), F.col("value").cast("string").alias("line"),
        page_order(F.col("fetched_at"), F.col("request_id"), F.col("row_no")).alias("write_order"))


def replay_quarantine(spark: SparkSession, quarantine: str, table: str, any_case: bool = False) -> list:
    """Judge quarantined lines again under the present parser and upsert those now accepted.

    They keep the place in the write order that they arrived at, so they replace
    older writes of their keys and never newer ones.  Lines still rejected stay in
    quarantine.  Accepted ones leave it after the upsert; if the job dies in
    between, the next replay upserts them again, which changes nothing.  Returns
    the days touched.
    """
    rank = F.create_map(*[F.lit(part) for pair in SOURCE_RANKS.items() for part in pair])
    rejects = read_quarantine(spark, quarantine).select(*POSITION, "line").withColumn("write_order", F.struct(
        "arrival", rank[F.col("source")].alias("source"), "n1", "s1", "n2"))
    accepted = with_row_key(judge_lines(rejects, any_case=any_case).where("reason is null")).persist()
    try:
        days = upsert(spark, accepted, table)
        if days:
            mark_accepted(accepted, quarantine)
        return days
    finally:
        accepted.unpersist()


def fill_station_gaps(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Add readings for the hours in which the table holds nothing from their station.

    A station is (country, city, location).  A reading is left out if its key is
    stored, even for another station.  Returns the rows added; no stored row changes.
    """
    hour = F.date_trunc("hour", F.col("timestamp")).alias("hour")
    station = ["country", "city", "location"]
    stored = read_store(spark, table)
    covered = stored.select(*station, hour).distinct()
    new = (keyed_lines(lines).where("reason is null").withColumn("hour", hour)
           .join(covered, [*station, "hour"], "left_anti")
           .join(stored.select("row_key"), "row_key", "left_anti"))
    # The frame above goes on reading the table as it was.
    added = latest_per_key(new.select(*STORE_FIELDS)).select(STORE_FIELDS)
    upsert(spark, added, table)
    return added


def apply_daily_batches(spark: SparkSession, keyed: DataFrame, table: str,
                        staging: str) -> DataFrame:
    """Upsert keyed readings as one batch per UTC arrival day, in day order.

    ``keyed`` holds accepted readings with ``row_key``, ``day``,
    ``write_order`` and ``arrival``.  They are staged once under ``staging``,
    partitioned by batch day, so each batch reads only its own folder.  Each
    batch is written before the next starts and rewrites only its reading
    days.  Returns one row per batch: records, distinct keys, keys inserted
    and replaced, days touched, and the table size after the batch.

    Key presence only grows, so the statistics follow from one pass: a key
    is inserted by the first batch that carries it unless the table already
    held it, and replaced by every other batch that carries it.
    """
    batch_day = F.to_date(F.col("arrival").cast("timestamp_ntz"))
    (conform_store(keyed.withColumn("batch_day", batch_day), extra=("batch_day",))
     .hint("rebalance", "batch_day")
     .write.mode("overwrite").partitionBy("batch_day").parquet(staging))
    staged = spark.read.schema(
        T.StructType(STORE.fields + [T.StructField("batch_day", T.DateType())])).parquet(staging)

    stored_keys = read_store(spark, table).select("row_key", F.lit(True).alias("_stored"))
    # One row per batch and key; a key has one day, which its timestamp gives.
    written = (staged.groupBy("batch_day", "row_key")
               .agg(F.count("*").alias("_records"), F.first("day").alias("day")))
    first = written.groupBy("row_key").agg(F.min("batch_day").alias("_first"))
    flagged = (written.join(first, "row_key").join(stored_keys, "row_key", "left")
               .withColumn("_new", (F.col("batch_day") == F.col("_first"))
                           & F.col("_stored").isNull()))
    per_batch = (flagged.groupBy("batch_day")
                 .agg(F.sum("_records").alias("records"),
                      F.count("*").alias("keys"),
                      F.count_if("_new").alias("inserted"),
                      F.count_distinct("day").alias("_days"))
                 .orderBy("batch_day").collect())
    table_rows = read_store(spark, table).count()

    stats = []
    for row in per_batch:
        batch = staged.where(F.col("batch_day") == F.lit(row["batch_day"])).drop("batch_day")
        upsert(spark, batch, table)
        table_rows += row["inserted"]
        stats.append((row["batch_day"], row["records"], row["keys"], row["inserted"],
                      row["keys"] - row["inserted"], row["_days"], table_rows))
    return spark.createDataFrame(
        stats, "batch_day date, records bigint, keys bigint, inserted bigint, "
               "replaced bigint, days_touched bigint, table_rows bigint")


def add_hourly_writes(keyed: DataFrame, path: str) -> None:
    """Add keyed readings to the table as one write per UTC arrival hour.

    One job writes all of them.  ``compact`` takes them into the stored days.
    """
    add_writes(keyed, path, F.date_format(F.col("arrival").cast("timestamp_ntz"), "yyyyMMddHH"))
