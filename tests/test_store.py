"""The keyed table: upserts, replays, day isolation, migration, batches, compaction."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from aqflow.functions.keys import write_order
from aqflow.operators.ingest import with_row_key
from aqflow.plans.build import add_hourly_writes, apply_daily_batches, migrate_store
from aqflow.sinks import store
from aqflow.sinks.store import add_writes, compact, unused_folders, upsert
from aqflow.sources.store import read_store, store_state
from aqflow.sources.tables import read_table

D = dt.datetime
BATCH_1 = [
    (1, "Detroit", "A", D(2020, 1, 15, 10, 0, 0), 10.0),
    (2, "Detroit", "B", D(2020, 1, 15, 10, 0, 0), 20.0),
    (3, "Los Angeles", "C", D(2020, 1, 14, 9, 0, 0), 90.0),
    (4, "Detroit", "A", D(2020, 1, 12, 8, 0, 0), -999.0),
]
BATCH_2 = [
    (5, "LosAngeles", "C", D(2020, 1, 14, 9, 0, 0), 35.0),
    (6, "Detroit", "A", D(2019, 6, 1, 0, 0, 0), 5.0),
]


def _batch(spark, rows):
    df = spark.createDataFrame(
        [("US", city, loc, None, None, value, ts, seq) for seq, city, loc, ts, value in rows],
        "country string, city string, location string, latitude double, longitude double, "
        "value double, timestamp timestamp_ntz, seq long")
    arrival = F.lit("2020-02-01 00:00:00").cast("timestamp")
    return with_row_key(df).withColumn("write_order", write_order(arrival, 0, n2=F.col("seq")))


def _table(spark, path):
    return {r["row_key"]: (r["city"], r["location"], r["value"])
            for r in read_store(spark, path).collect()}


def test_upsert_last_write_wins_and_days_untouched(spark, workdir):
    path = f"{workdir}/store"
    upsert(spark, _batch(spark, BATCH_1), path)
    before = store_state(spark, path).current
    upsert(spark, _batch(spark, BATCH_2), path)
    after = store_state(spark, path).current
    assert _table(spark, path) == {
        "US|Detroit|20200115-100000-000": ("Detroit", "B", 20.0),
        "US|LosAngeles|20200114-090000-000": ("LosAngeles", "C", 35.0),
        "US|Detroit|20200112-080000-000": ("Detroit", "A", -999.0),
        "US|Detroit|20190601-000000-000": ("Detroit", "A", 5.0),
    }
    # Batch 2 touched 2020-01-14 and 2019-06-01 only.
    assert {day for day in after if after[day] != before.get(day)} == {
        dt.date(2020, 1, 14), dt.date(2019, 6, 1)}
    # Replaying batch 2, or batch 1 after it, changes nothing.
    upsert(spark, _batch(spark, BATCH_2), path)
    upsert(spark, _batch(spark, BATCH_1), path)
    assert len(_table(spark, path)) == 4
    assert _table(spark, path)["US|LosAngeles|20200114-090000-000"][2] == 35.0


def test_upsert_creates_table_and_ignores_empty_batch(spark, workdir):
    path = f"{workdir}/fresh"
    assert read_store(spark, path).count() == 0
    assert upsert(spark, _batch(spark, BATCH_1).limit(0), path) == []
    assert read_store(spark, path).count() == 0


def test_migration_rerun_changes_nothing(spark, data_root, workdir):
    folder = f"{data_root}/sf0.001"
    text = read_table(spark, folder, "keyed_store")
    path = f"{workdir}/migrated"
    migrate_store(spark, text, path)
    migrate_store(spark, text, path)
    table = read_store(spark, path)
    assert table.count() == text.count()
    assert table.select("row_key").distinct().count() == text.count()


def _brute_force_batches(rows, stored_keys):
    """Sequential dict upserts: rows are (batch_day, order, row_key, day)."""
    table = set(stored_keys)
    out = []
    for batch_day in sorted({r[0] for r in rows}):
        batch = [r for r in rows if r[0] == batch_day]
        keys = {r[2] for r in batch}
        replaced = len(keys & table)
        table |= keys
        out.append((batch_day, len(batch), len(keys), len(keys) - replaced, replaced,
                    len({r[3] for r in batch}), len(table)))
    return out


def _topic_rows(spark):
    """Readings over three arrival days: repeated keys, a late reading, a stored key."""
    A = dt.datetime
    rows = [
        # arrival, partition, offset, city, reading time, value
        (A(2020, 2, 1, 1), 0, 1, "Detroit", A(2020, 1, 31, 23, 0, 0), 1.0),
        (A(2020, 2, 1, 2), 0, 2, "Detroit", A(2020, 1, 31, 23, 0, 0), 2.0),
        (A(2020, 2, 1, 3), 1, 1, "Los Angeles", A(2020, 2, 1, 2, 0, 0), 3.0),
        (A(2020, 2, 2, 1), 1, 2, "LosAngeles", A(2020, 2, 1, 2, 0, 0), 4.0),
        (A(2020, 2, 2, 2), 0, 3, "Detroit", A(2019, 6, 1, 0, 0, 0), 5.0),
        (A(2020, 2, 2, 3), 0, 4, "Detroit", A(2020, 1, 15, 10, 0, 0), 6.0),
        (A(2020, 2, 3, 1), 1, 3, "Detroit", A(2020, 1, 31, 23, 0, 0), 7.0),
        (A(2020, 2, 3, 1), 1, 3, "Detroit", A(2020, 1, 31, 23, 0, 0), 7.0),
    ]
    df = spark.createDataFrame(
        [(a, p, o, "US", c, "", None, None, v, t) for a, p, o, c, t, v in rows],
        "arrival timestamp, partition int, offset long, country string, city string, "
        "location string, latitude double, longitude double, value double, "
        "timestamp timestamp_ntz")
    from aqflow.operators.ingest import with_broker_order
    return with_broker_order(with_row_key(df))


def test_daily_batches_match_sequential_replay(spark, workdir):
    path = f"{workdir}/batched"
    upsert(spark, _batch(spark, BATCH_1), path)
    stored_keys = [r["row_key"] for r in read_store(spark, path).collect()]
    keyed = _topic_rows(spark)
    stats = sorted(tuple(r) for r in apply_daily_batches(
        spark, keyed, path, f"{workdir}/staging").collect())
    rows = [(r["batch_day"], None, r["row_key"], r["day"]) for r in keyed.select(
        F.to_date(F.col("arrival").cast("timestamp_ntz")).alias("batch_day"),
        "row_key", "day").collect()]
    assert stats == _brute_force_batches(rows, stored_keys)
    final = _table(spark, path)
    assert len(final) == stats[-1][-1]
    assert final["US|Detroit|20200131-230000-000"][2] == 7.0
    assert final["US|LosAngeles|20200201-020000-000"] == ("LosAngeles", "", 4.0)
    assert final["US|Detroit|20200115-100000-000"][2] == 6.0


def test_replaced_days_are_not_read(spark, workdir):
    """Reading costs the same after many upserts as after one."""
    path = f"{workdir}/table"
    for _ in range(3):
        upsert(spark, _batch(spark, BATCH_1), path)
    replaced = [row["folder"] for row in unused_folders(spark, path).collect() if "/data/" in row["folder"]]
    files = read_store(spark, path).inputFiles()
    assert replaced and files
    assert not [file for file in files if any(folder in file for folder in replaced)]


def _rows(spark, path):
    return sorted((tuple(r) for r in read_store(spark, path).collect()), key=repr)


def test_compaction_equals_single_upsert(spark, workdir):
    path, direct = f"{workdir}/hourly", f"{workdir}/direct"
    keyed = _topic_rows(spark)
    upsert(spark, _batch(spark, BATCH_1), path)
    add_hourly_writes(keyed, path)
    before = _rows(spark, path)
    compact(spark, path)
    upsert(spark, _batch(spark, BATCH_1), direct)
    upsert(spark, keyed.drop("partition", "offset", "arrival"), direct)
    assert before == _rows(spark, path) == _rows(spark, direct)
    assert compact(spark, path) == set()


def test_two_compactions_at_once_keep_every_write(spark, workdir, monkeypatch):
    path = f"{workdir}/table"
    add_writes(_batch(spark, BATCH_1), path)
    early = store_state(spark, path)
    add_writes(_batch(spark, BATCH_2), path)
    expected = _rows(spark, path)
    compact(spark, path)
    # The other one started before the second write and ends last.
    monkeypatch.setattr(store, "store_state", lambda *_: early)
    compact(spark, path)
    monkeypatch.undo()
    assert _rows(spark, path) == expected
    assert not store_state(spark, path).pending


@pytest.mark.parametrize("step", [add_writes, lambda rows, path: compact(rows.sparkSession, path)])
def test_a_job_that_dies_before_its_log_entry_changes_nothing(spark, workdir, monkeypatch, step):
    path = f"{workdir}/table"
    add_writes(_batch(spark, BATCH_1), path)
    before = _rows(spark, path)

    def die(*_):
        raise InterruptedError

    monkeypatch.setattr(store, "_log", die)
    with pytest.raises(InterruptedError):
        step(_batch(spark, BATCH_2), path)
    monkeypatch.undo()
    assert _rows(spark, path) == before
    upsert(spark, _batch(spark, BATCH_2), path)
    assert len(_rows(spark, path)) == 4


def test_unused_folders_can_be_deleted(spark, workdir):
    path = f"{workdir}/table"
    for batch in (BATCH_1, BATCH_2):
        upsert(spark, _batch(spark, batch), path)
    add_writes(_batch(spark, [(7, "Detroit", "A", D(2020, 1, 15, 11), 1.0)]), path)
    expected = _rows(spark, path)
    unused = [r["folder"] for r in unused_folders(spark, path).collect()]
    assert len(unused) == 3 and all(os.path.isdir(folder) for folder in unused)
    for folder in unused:
        shutil.rmtree(folder)
    assert _rows(spark, path) == expected
    compact(spark, path)
    assert _rows(spark, path) == expected


def test_rows_without_a_day_are_kept(spark, workdir):
    path = f"{workdir}/table"
    undated = _batch(spark, BATCH_1).withColumn("day", F.lit(None).cast("date"))
    store.write_table(spark, undated.where("location = 'C'"), path)
    assert len(_rows(spark, path)) == 1
    add_writes(undated, path)
    assert len(_rows(spark, path)) == 3
    upsert(spark, _batch(spark, BATCH_1), path)
    assert len(_rows(spark, path)) == 6
