"""Writes that must not replace or hide each other, and strict input rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aqflow.functions.wire import wire_timestamp
from aqflow.operators.reports import average_since
from aqflow.plans.build import add_hourly_writes, ingest_lines, keyed_lines
from aqflow.sinks.quarantine import read_quarantine
from aqflow.sinks.store import compact
from aqflow.sources.notifications import flatten_notifications
from aqflow.sources.store import prefix_scan, read_store
from aqflow.streaming.ingest import read_view

ARRIVAL = dt.datetime(2025, 3, 1, 12, 30)


def lines(spark, *texts):
    """Lines as the broker feed delivers them; the offset is the position."""
    from aqflow.operators.lines import broker_lines
    rows = [(None, bytearray(text.encode()), "AQ", 0, at, ARRIVAL, 0) for at, text in enumerate(texts)]
    return broker_lines(spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int"))


def test_late_write_into_a_compacted_hour_is_read(spark, workdir):
    for number, city in enumerate(("Ansby", "Borum"), 1):
        keyed = keyed_lines(lines(spark, f"US\t{city}\t2025-03-01T10:00:00Z\t5")).withColumn(
            "arrival", F.lit(ARRIVAL))
        add_hourly_writes(keyed, workdir)
        assert read_store(spark, workdir).count() == number
        assert compact(spark, workdir) == {dt.date(2025, 3, 1)}
        assert read_store(spark, workdir).count() == number
    assert compact(spark, workdir) == set()


def test_two_runs_keep_both_quarantines(spark, workdir):
    for text in ("too\tshort", "US\tAnsby\tnot a time\t5"):
        ingest_lines(spark, lines(spark, text), f"{workdir}/table", f"{workdir}/rejects")
    reasons = {row["reason"] for row in read_quarantine(spark, f"{workdir}/rejects").collect()}
    assert reasons == {"too_few_fields", "bad_timestamp"}


def test_means_keep_small_values(spark):
    rows = [("US", "Ansby", dt.datetime(2025, 3, 2), value) for value in (1e-12, 3e-12)]
    rows.append(("US", "Borum", dt.datetime(2025, 3, 2), 0.12345678901234))
    readings = spark.createDataFrame(
        rows, "country string, city string, timestamp timestamp_ntz, value double").withColumn(
        "day", F.to_date("timestamp"))
    means = {r["city"]: r["avg_value"] for r in average_since(readings, "2025-03-01").collect()}
    assert abs(means["Ansby"] - 2e-12) < 1e-24
    assert means["Borum"] == 0.12345678901234


def test_only_whole_valid_envelopes_count(spark):
    good = '{"Records":[{"Sns":{"MessageAttributes":{"country":{"Type":"String","Value":"US"}}}}]}'
    payloads = [good, good + " rest", good + "," + good, good + good, good.replace('"', "'"), None]
    frame = spark.createDataFrame([(str(at), ARRIVAL, text) for at, text in enumerate(payloads)],
                                  "message_id string, received_at timestamp, payload string")
    assert [row["message_id"] for row in flatten_notifications(frame).collect()] == ["0"]


def test_timestamp_with_line_feed_is_rejected(spark):
    texts = spark.createDataFrame([("2025-03-01T10:00Z",), ("2025-03-01T10:00Z\n",)], "text string")
    assert [row[0] is None for row in texts.select(wire_timestamp(F.col("text"))).collect()] == [
        False, True]


def test_prefix_with_a_station_like_a_date(spark):
    rows = spark.createDataFrame([("US|Ansby|2025MainSt|20240101-000000-000", dt.date(2024, 1, 1))],
                                 "row_key string, day date")
    for time_part in (None, 4):
        assert prefix_scan(rows, "US|Ansby|2025", time_part).count() == 1


def test_view_without_readings_is_empty(spark, workdir):
    assert read_view(spark, workdir, "daily_max").count() == 0
