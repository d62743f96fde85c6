"""Streaming equals batch: restarts, late corrections, nested files, exactly-once sinks."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from aqflow import schemas
from aqflow.operators.lines import broker_lines, file_lines
from aqflow.plans import stream_jobs
from aqflow.plans.build import ingest_lines
from aqflow.sinks.quarantine import read_quarantine
from aqflow.sinks.store import compact
from aqflow.sources.store import read_store
from aqflow.streaming import ingest as live
from aqflow.streaming.sources import file_stream

DRAIN = {"availableNow": True}
T = "\t"


def _records(rows):
    """Topic records: (partition, offset, arrival, line)."""
    return [(None, line.encode("utf-8"), "AQ", p, o, arrival, 0) for p, o, arrival, line in rows]


A = dt.datetime
FIRST = [
    (0, 0, A(2020, 2, 1, 0, 0, 1), T.join(["US", "Detroit", "2020-01-31T10:00:00Z", "10", "A"])),
    (0, 1, A(2020, 2, 1, 0, 0, 2), T.join(["US", "Detroit", "2020-01-31T11:00:00Z", "900", "A"])),
    (1, 0, A(2020, 2, 1, 0, 0, 3), T.join(["US", "Los Angeles", "2020-01-31T11:00:00Z", "30"])),
    (1, 1, A(2020, 2, 1, 0, 0, 4), T.join(["US", "Detroit", "2020-01-31T12:00:00Z", "abc"])),
]
SECOND = [
    # A correction lowering the day's maximum, a late reading, a new spelling, a reject.
    (0, 2, A(2020, 2, 2, 0, 0, 1), T.join(["US", "Detroit", "2020-01-31T11:00:00Z", "20", "B"])),
    (0, 3, A(2020, 2, 2, 0, 0, 2), T.join(["US", "Detroit", "2019-06-01T00:00:00Z", "5", "A"])),
    (1, 2, A(2020, 2, 2, 0, 0, 3), T.join(["US", "LosAngeles", "2020-01-31T11:00:00Z", "35"])),
    (1, 3, A(2020, 2, 2, 0, 0, 4), "US\tDetroit"),
]


def _write_topic_file(spark, folder, name, rows):
    (spark.createDataFrame(_records(rows), schemas.KAFKA)
     .coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}"))


def _topic_stream(spark, folder):
    return spark.readStream.schema(schemas.KAFKA).option("recursiveFileLookup", "true").parquet(
        folder)


def _table(spark, path):
    return sorted((r["row_key"], r["city"], r["location"], r["value"])
                  for r in read_store(spark, path).collect())


def test_ingest_restart_equals_batch(spark, workdir):
    topic = f"{workdir}/topic"
    table, views = f"{workdir}/table", f"{workdir}/views"
    checkpoint, quarantine = f"{workdir}/checkpoint", f"{workdir}/quarantine"
    _write_topic_file(spark, topic, "one", FIRST)

    def run():
        lines = broker_lines(_topic_stream(spark, topic))
        query = live.start_ingest(lines, table, checkpoint, quarantine, trigger=DRAIN,
                                  on_batch=live.view_refresher(table, views))
        query.awaitTermination()
        assert query.exception() is None

    run()
    assert dict((k, v) for k, _, _, v in _table(spark, table))[
        "US|Detroit|20200131-110000-000"] == 900.0
    _write_topic_file(spark, topic, "two", SECOND)
    run()
    run()  # a restart with nothing new changes nothing

    batch_table = f"{workdir}/batch"
    every = spark.createDataFrame(_records(FIRST + SECOND), schemas.KAFKA)
    ingest_lines(spark, broker_lines(every), batch_table)
    assert _table(spark, table) == _table(spark, batch_table)
    assert ("US|LosAngeles|20200131-110000-000", "LosAngeles", "", 35.0) in _table(spark, table)

    rejects = read_quarantine(spark, quarantine).collect()
    assert sorted((r["n1"], r["n2"], r["reason"]) for r in rejects) == [
        (1, 1, "bad_value"), (1, 3, "too_few_fields")]

    maxima = {r["day"]: r["max_value"] for r in live.read_view(spark, views, "daily_max").collect()}
    assert maxima[dt.date(2020, 1, 31)] == 35.0  # the 900 was corrected to 20
    assert maxima[dt.date(2019, 6, 1)] == 5.0


def test_live_series_keeps_latest_point(spark, workdir):
    topic = f"{workdir}/topic"
    _write_topic_file(spark, topic, "one", FIRST)
    lines = broker_lines(_topic_stream(spark, topic))

    def run():
        query = live.start_live_series(lines, "2020-01-31", f"{workdir}/series",
                                       f"{workdir}/checkpoint", trigger=DRAIN)
        query.awaitTermination()
        assert query.exception() is None

    run()
    _write_topic_file(spark, topic, "two", SECOND)
    run()
    points = {r["row_key"]: r["value"]
              for r in live.live_points(spark, f"{workdir}/series").collect()}
    assert points == {"US|Detroit|20200131-100000-000": 10.0,
                      "US|Detroit|20200131-110000-000": 20.0,
                      "US|LosAngeles|20200131-110000-000": 35.0}


def test_files_split_over_tasks_keep_their_line_numbers(spark, workdir):
    """Nested, blank and unended lines; one file is read in many blocks."""
    landing = f"{workdir}/landing"
    os.makedirs(f"{landing}/country=US/city=Detroit")
    long = [f"US\tLine {at}" + "x" * (at % 50) if at % 7 else "" for at in range(2000)]
    files = {"US-Detroit-20200131": ["line one", "", "line one"], "long.txt": long, "empty": [],
             "country=US/city=Detroit/part-0.txt": ["Ünïcode  kept ", "last line without end"]}
    for name, lines in files.items():
        with open(f"{landing}/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + ("\n" if lines and "part" not in name else ""))
    topic = f"{workdir}/topic"
    _write_topic_file(spark, topic, "one", FIRST)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        files_and_topic = broker_lines(_topic_stream(spark, topic)).unionByName(
            file_lines(file_stream(spark, landing)), allowMissingColumns=True)
        live.start_ingest(files_and_topic, f"{workdir}/table", f"{workdir}/checkpoint", f"{workdir}/quarantine",
                          trigger=DRAIN).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rejects = read_quarantine(spark, f"{workdir}/quarantine").collect()
    got = sorted((os.path.basename(r["s1"]), r["n2"], r["line"]) for r in rejects if r["source"] == "file")
    assert got == sorted((os.path.basename(name), at + 1, line)
                         for name, lines in files.items() for at, line in enumerate(lines))
    assert len(_table(spark, f"{workdir}/table")) == 3


def test_compaction_between_batches_changes_nothing(spark, workdir):
    topic, table = f"{workdir}/topic", f"{workdir}/table"
    _write_topic_file(spark, topic, "one", FIRST)

    def run():
        query = live.start_ingest(broker_lines(_topic_stream(spark, topic)), table,
                                  f"{workdir}/checkpoint", trigger=DRAIN)
        query.awaitTermination()
        assert query.exception() is None

    run()
    compact(spark, table)
    _write_topic_file(spark, topic, "two", SECOND)
    run()
    batch_table = f"{workdir}/batch"
    ingest_lines(spark, broker_lines(spark.createDataFrame(_records(FIRST + SECOND),
                                                           schemas.KAFKA)), batch_table)
    assert _table(spark, table) == _table(spark, batch_table)
    compact(spark, table)
    assert _table(spark, table) == _table(spark, batch_table)


def _notification_rows(ids, country="US"):
    import json
    out = []
    for i in ids:
        payload = json.dumps({"Records": [{"Sns": {"MessageAttributes": {
            "country": {"Value": country}, "city": {"Value": "Detroit"},
            "date_utc": {"Value": f"2020-01-15T10:00:{i:02d}Z"}, "value": {"Value": str(i)},
            "location": {"Value": "A"}}}}]})
        out.append((f"m{i}", A(2020, 1, 15, 10, 1, i), payload))
    return out


def test_push_feed_restart_neither_loses_nor_repeats(spark, workdir):
    from aqflow.sinks.text import read_landed, wire_lines
    from aqflow.sources.notifications import filter_countries, flatten_notifications
    feed, landing, checkpoint = f"{workdir}/feed", f"{workdir}/landing", f"{workdir}/ckpt"
    schema = "message_id string, received_at timestamp, payload string"

    def deliver(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{feed}/{name}")

    def run():
        notes = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(feed)
        lines = wire_lines(filter_countries(flatten_notifications(notes), ["US"]))
        query = live.start_file_sink(lines.select("line", "country", "city"), landing,
                                     checkpoint, fmt="text", partition_by=["country", "city"],
                                     trigger=DRAIN)
        query.awaitTermination()

    first = _notification_rows([1, 2]) + _notification_rows([3], country="GB")
    second = _notification_rows([4]) + _notification_rows([1])  # a redelivery of m1
    deliver("one", first)
    run()
    deliver("two", second)
    run()
    run()
    landed = sorted(r["line"] for r in read_landed(spark, landing).collect())
    assert len(landed) == 4
    assert landed.count(landed[0]) == 2  # m1 delivered twice, landed twice
    assert all(line.startswith("US\tDetroit\t") for line in landed)


def test_reject_quarantine_once_across_restarts(spark, workdir):
    from aqflow.operators.ingest import judge_lines
    topic, out, checkpoint = f"{workdir}/topic", f"{workdir}/quarantine", f"{workdir}/ckpt"

    def run():
        records = _topic_stream(spark, topic)
        judged = judge_lines(records.select(
            "partition", "offset", F.col("timestamp").alias("arrival"),
            F.col("value").cast("string").alias("line")))
        rejects = judged.where(F.col("reason").isNotNull()).select(
            "partition", "offset", "arrival", "line", "reason")
        query = live.start_file_sink(rejects, out, checkpoint, trigger=DRAIN)
        query.awaitTermination()

    _write_topic_file(spark, topic, "one", FIRST)
    run()
    _write_topic_file(spark, topic, "two", SECOND)
    run()
    run()
    got = sorted((r["partition"], r["offset"], r["reason"])
                 for r in spark.read.parquet(out).collect())
    assert got == [(1, 1, "bad_value"), (1, 3, "too_few_fields")]


def test_file_stream_reads_tables_of_several_files(spark, workdir):
    lines = [(f"landing/{at}", A(2020, 2, 1), 1, f"line {at}") for at in range(5)]
    spark.createDataFrame(lines, schemas.LANDED_LINES).repartition(3).write.parquet(
        f"{workdir}/landed_lines.parquet")
    found = stream_jobs.file_stream_job(spark, workdir)
    assert sorted(r["line"] for r in found.collect()) == [line for *_, line in lines]


def test_topic_stream_reads_tables_of_several_files(spark, workdir):
    spark.createDataFrame(_records(FIRST), schemas.KAFKA).repartition(3).write.parquet(
        f"{workdir}/broker_records.parquet")
    found = stream_jobs.kafka_stream_job(spark, workdir)
    assert sorted((r["partition"], r["offset"], r["line"]) for r in found.collect()) == [
        (p, o, line) for p, o, _, line in FIRST]


def test_push_feed_reads_tables_of_several_files(spark, workdir):
    notes = [(*row, *[None] * (len(schemas.NOTIFICATIONS) - 3)) for row in _notification_rows([1, 2, 3])]
    spark.createDataFrame(notes, schemas.NOTIFICATIONS).repartition(3).write.parquet(
        f"{workdir}/notifications.parquet")
    assert stream_jobs.push_feed_stream_job(spark, workdir).count() == 3


def test_rejects_of_tables_of_several_files(spark, workdir):
    spark.createDataFrame(_records(FIRST + SECOND), schemas.KAFKA).repartition(3).write.parquet(
        f"{workdir}/broker_records.parquet")
    found = stream_jobs.streaming_reject_quarantine_job(spark, workdir)
    assert sorted((r["partition"], r["offset"], r["reason"]) for r in found.collect()) == [
        (1, 1, "bad_value"), (1, 3, "too_few_fields")]
