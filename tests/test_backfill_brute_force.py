"""Backfill-page queries against a brute force in plain Python and DuckDB.

Pages are parsed with Python's csv module here, independently of the job
code; the resulting wire lines are judged and merged with the SQL rules in
``aqflow.plans.sql`` where a keyed table is the result.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re
from collections import Counter

import duckdb
import pandas as pd
import pytest

from aqflow.plans import jobs
from aqflow.plans.sql import STORED, _judge_lines

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(?::(\d{2})(?:\.\d+)?)?"
                 r"(?:Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$")
NUM = re.compile(r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*$")


def _utc(text):
    m = ISO.match(text)
    if not m:
        return None
    try:
        return dt.datetime.fromisoformat(m.group(1) + ":" + (m.group(2) or "00"))
    except ValueError:
        return None


def _records(pages):
    """(request_id, fetched_at, row_no, ten fields) of every status-200 data record."""
    out = []
    for p in pages.itertuples():
        if p.status != 200:
            continue
        rows = [r for r in csv.reader(io.StringIO(p.body, newline="")) if r]
        for row_no, rec in enumerate(rows[1:], start=1):
            rec = (rec + [""] * 10)[:10]
            out.append((p.request_id, p.fetched_at, row_no, *rec))
    return out


def _clean(text):
    return re.sub(r"[\t\r\n]", " ", text)


@pytest.fixture(scope="module")
def pages(data_root):
    return pd.read_parquet(f"{data_root}/sf0.01/api_responses.parquet")


def test_csv_scan(spark, data_root, pages):
    expected = sorted((r[0], r[2], r[5], r[4], r[6], r[9], r[3], r[11], r[12])
                      for r in _records(pages))
    got = sorted(tuple(r) for r in jobs.csv_scan_job(spark, f"{data_root}/sf0.01").collect())
    assert got == expected


def test_api_backfill(spark, data_root, pages):
    lo, hi = dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 4)
    expected = sorted((r[5], r[4], r[6], r[9], r[3], r[11], r[12]) for r in _records(pages)
                      if r[5] == "US" and r[8] == "pm25" and _utc(r[6]) is not None
                      and lo <= _utc(r[6]) <= hi)
    got = sorted(tuple(r) for r in jobs.api_backfill_job(spark, f"{data_root}/sf0.01").collect())
    assert got == expected and got


def test_publish_messages(spark, data_root, pages):
    lo, hi = dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1)
    expected = sorted("\t".join(_clean(x) for x in (r[5], r[4], r[6], r[9], r[3], r[11], r[12]))
                      for r in _records(pages)
                      if r[5] == "US" and r[8] == "pm25" and _utc(r[6]) is not None
                      and lo <= _utc(r[6]) <= hi)
    got = jobs.api_backfill_publish_job(spark, f"{data_root}/sf0.01").collect()
    assert sorted(r["value"] for r in got) == expected
    assert {r["topic"] for r in got} == {"AQ"}
    encoded = jobs.kafka_publish_job(spark, f"{data_root}/sf0.01").collect()
    assert len(encoded) == len(_records(pages))
    assert all(r["key"] is None for r in encoded)


def test_dedup_and_daily_summary(spark, data_root, pages):
    counts = Counter(tuple(r[3:]) for r in _records(pages))
    got = {tuple(r[:10]): r["fetches"]
           for r in jobs.api_reading_dedup_job(spark, f"{data_root}/sf0.01").collect()}
    assert got == dict(counts)
    groups = {}
    for rec in counts:
        ts = _utc(rec[3])
        if ts is None or not NUM.match(rec[6]):
            continue
        value = float(rec[6])
        if not math.isfinite(value):
            continue
        groups.setdefault((rec[5], rec[7], ts.date()), []).append(value)
    summary = {(r["parameter"], r["unit"], r["day"]): (r["readings"], r["avg_value"],
                                                        r["max_value"])
               for r in jobs.parameter_daily_summary_job(spark, f"{data_root}/sf0.01").collect()}
    assert set(summary) == set(groups)
    for k, vals in groups.items():
        n, avg, mx = summary[k]
        assert n == len(vals) and mx == max(vals)
        assert abs(avg - sum(vals) / len(vals)) <= 1e-9 * max(1.0, abs(avg))


def test_backfill_ingest(spark, data_root, pages):
    folder = f"{data_root}/sf0.01"
    lines = pd.DataFrame(
        [(r[1], 3, r[0], "", r[2],
          "\t".join(_clean(x) for x in (r[5], r[4], r[6], r[9], r[3], r[11], r[12])))
         for r in _records(pages)],
        columns=["arrival", "src", "n1", "s1", "n2", "line"])
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("page_lines", lines)
    con.execute(f"CREATE VIEW keyed_store AS SELECT * FROM '{folder}/keyed_store.parquet'")
    statement = f"""WITH {STORED}, {_judge_lines('page_lines').strip()}
SELECT row_key, country, city, location, latitude, longitude, value, "timestamp", day FROM ll
UNION ALL SELECT * FROM stored WHERE row_key NOT IN (SELECT row_key FROM ll)"""
    expected = sorted(tuple(r) for r in con.execute(statement).fetchall())
    got = sorted(tuple(r) for r in jobs.api_backfill_ingest_job(spark, folder).collect())
    assert len(got) == len(expected)
    assert got == expected


def test_end_to_end_build(spark, data_root):
    from aqflow.plans.sql import _BROKER_LINES, _FILE_LINES, _FLAT, _WIRE_LINE
    folder = f"{data_root}/sf0.001"
    pages = pd.read_parquet(f"{folder}/api_responses.parquet")
    page_lines = pd.DataFrame(
        [(r[1], 3, r[0], "", r[2],
          "\t".join(_clean(x) for x in (r[5], r[4], r[6], r[9], r[3], r[11], r[12])))
         for r in _records(pages)],
        columns=["arrival", "src", "n1", "s1", "n2", "line"])
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("page_lines", page_lines)
    for name in ("keyed_store", "broker_records", "landed_lines", "notifications"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    statement = f"""WITH {STORED}, {_BROKER_LINES}, {_FILE_LINES}, {_FLAT},
note_lines AS (
  SELECT received_at AS arrival, 2 AS src, CAST(0 AS BIGINT) AS n1, message_id AS s1,
         CAST(record_index AS BIGINT) AS n2, {_WIRE_LINE} AS line FROM flat
  WHERE country = 'US'),
every_line AS (
  SELECT arrival, src, n1, s1, n2, line FROM broker_lines
  UNION ALL SELECT arrival, src, n1, s1, n2, line FROM file_lines
  UNION ALL SELECT arrival, src, n1, s1, n2, line FROM note_lines
  UNION ALL SELECT arrival, src, n1, s1, n2, line FROM page_lines),
{_judge_lines('every_line').strip()}
SELECT row_key, country, city, location, latitude, longitude, value, "timestamp", day FROM ll
UNION ALL SELECT * FROM stored WHERE row_key NOT IN (SELECT row_key FROM ll)"""
    expected = sorted(tuple(r) for r in con.execute(statement).fetchall())
    got = sorted(tuple(r) for r in jobs.end_to_end_build_job(spark, folder).collect())
    assert len(got) == len(expected)
    assert got == expected


def test_gap_fill(spark, data_root, workdir):
    """Added rows equal plain SQL; no stored row changes, and a second run adds nothing."""
    from aqflow.operators.lines import page_lines
    from aqflow.plans.build import fill_station_gaps, migrate_store
    from aqflow.sources.store import read_store
    from aqflow.sources.tables import read_table
    folder = f"{data_root}/sf0.01"
    lines = page_lines(read_table(spark, folder, "api_responses"))
    migrate_store(spark, read_table(spark, folder, "keyed_store"), workdir)
    before = {tuple(r) for r in read_store(spark, workdir).collect()}
    added = {tuple(r) for r in fill_station_gaps(spark, lines, workdir).collect()}
    assert {tuple(r) for r in read_store(spark, workdir).collect()} == before | added
    assert len(added) > 0 and fill_station_gaps(spark, lines, workdir).count() == 0

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = lines.select("line", "write_order.*").withColumnRenamed("source", "src").toPandas()
    con.register("page_lines", rows)
    con.execute(f"CREATE VIEW keyed_store AS SELECT * FROM '{folder}/keyed_store.parquet'")
    statement = f"""WITH {STORED}, {_judge_lines('page_lines').strip()},
held AS (SELECT country, city, location, date_trunc('hour', "timestamp") AS hour FROM stored),
filling AS (
  SELECT * FROM lk WHERE row_key NOT IN (SELECT row_key FROM stored) AND
  (country, city, location, date_trunc('hour', "timestamp")) NOT IN (SELECT * FROM held WHERE hour IS NOT NULL))
SELECT row_key, location, value FROM filling
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY arrival DESC, n1 DESC, n2 DESC) = 1"""
    assert sorted((r[0], r[3], r[6]) for r in added) == sorted(con.execute(statement).fetchall())
