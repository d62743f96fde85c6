"""Every job with an SQL restatement returns the same rows as DuckDB.

The statements in ``aqflow.plans.sql`` are written independently in plain
SQL; both sides run over the same Parquet tables.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from aqflow.plans import jobs, stream_jobs
from aqflow.plans.sql import sql_restatements

STATEMENTS = sql_restatements()
FOLDERS = ["sf0.001", "odd"]
# Sequential many-batch jobs run on the smallest folder only.
SEQUENTIAL = {"upsert_batch_stats", "store_compaction"}


def _job(name):
    return getattr(jobs, f"{name}_job", None) or getattr(stream_jobs, f"{name}_job")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for name in FOLDERS:
        folder = f"{data_root}/{name}"
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
        cons[name] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_root, duck, folder, name):
    if folder != "sf0.001" and name in SEQUENTIAL:
        pytest.skip("sequential batch job: checked on the smallest folder")
    expected = _rows(duck[folder].execute(STATEMENTS[name]).fetchall())
    got = _rows(_job(name)(spark, f"{data_root}/{folder}").collect())
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("name", ["top_polluted", "location_readings", "city_values",
                                  "day_series", "prefix_scan", "export_keys"])
def test_ordered_jobs_keep_order(spark, data_root, duck, name):
    """Ordered results come back in the statement's order (sort keys compared)."""
    folder = "sf0.001"
    expected = duck[folder].execute(STATEMENTS[name]).fetchall()
    got = _job(name)(spark, f"{data_root}/{folder}").collect()
    key = {"top_polluted": lambda r: r[0], "location_readings": lambda r: -r[5],
           "city_values": lambda r: -r[0], "day_series": lambda r: r[0],
           "prefix_scan": lambda r: r[0], "export_keys": lambda r: r[0]}[name]
    assert [key(tuple(r)) for r in got] == [key(tuple(r)) for r in expected]
