"""Every feed as one shape: ``source``, ``line`` and ``write_order``.

The topic, landed files, push notifications and API pages all become wire
lines with the order of their write, so one parser, one quarantine and one
upsert serve them all, and lines of different feeds can be unioned into a
single last-write-wins order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqflow.functions.keys import broker_order, file_order, notification_order, page_order
from aqflow.functions.wire import wire_line
from aqflow.schemas import API_CSV_FIELDS, WIRE_FIELDS
from aqflow.sources.api import WIRE_POSITIONS, csv_records
from aqflow.sources.notifications import ACTIVE_COUNTRIES, filter_countries, flatten_notifications

LINE_COLUMNS = ["source", "line", "write_order"]


def broker_lines(records: DataFrame) -> DataFrame:
    return records.select(
        F.lit("broker").alias("source"), F.col("value").cast("string").alias("line"),
        broker_order(F.col("timestamp"), F.col("partition"), F.col("offset")).alias("write_order"))


def file_lines(landed: DataFrame) -> DataFrame:
    """Lines of landed files; those without a ``line_no`` keep their ``block`` for one."""
    numbered = "line_no" in landed.columns
    line_no = F.col("line_no") if numbered else F.lit(None)
    return landed.select(
        F.lit("file").alias("source"), "line",
        file_order(F.col("modified"), F.col("path"), line_no).alias("write_order"),
        *([] if numbered else ["block"]))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Complete the write order of raw file lines by their 1-based number in the file.

    Lines are counted for each ``block``, the part of a file that one task read.  The
    running total over a file's earlier blocks gives the number of its first line.
    ``at`` must rise from line to line in a block, and ``lines`` be persisted, so that
    both passes see the same blocks.  Lines of other feeds have no block and stay.
    """
    files = lines.where("block is not null").withColumn("path", F.col("write_order.s1"))
    blocks = files.groupBy("path", "block").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0))
                                             - F.col("first") + 1).alias("shift"))
    numbered = files.join(starts, ["path", "block"]).withColumn(
        "write_order", F.col("write_order").withField("n2", F.col("at") + F.col("shift")))
    return lines.where("block is null").select(LINE_COLUMNS).unionByName(numbered.select(LINE_COLUMNS))


def notification_lines(notifications: DataFrame, countries=tuple(ACTIVE_COUNTRIES)) -> DataFrame:
    flat = filter_countries(flatten_notifications(notifications), countries)
    return flat.select(
        F.lit("notification").alias("source"),
        wire_line(*[F.col(c) for c in WIRE_FIELDS]).alias("line"),
        notification_order(F.col("received_at"), F.col("message_id"),
                           F.col("record_index")).alias("write_order"))


def page_lines(responses: DataFrame) -> DataFrame:
    records = csv_records(responses)
    picked = csv_scan_fields(records)
    return picked.select(
        F.lit("page").alias("source"),
        wire_line(*[F.col(c) for c in WIRE_FIELDS]).alias("line"),
        page_order(F.col("fetched_at"), F.col("request_id"), F.col("row_no")).alias("write_order"))


def csv_scan_fields(records: DataFrame) -> DataFrame:
    """Wire fields of parsed CSV records, keeping request, row and fetch time."""
    picked = [F.col(API_CSV_FIELDS[p]).alias(w) for p, w in zip(WIRE_POSITIONS, WIRE_FIELDS)]
    return records.select("request_id", "row_no", "fetched_at", *picked)

