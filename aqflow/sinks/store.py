"""The keyed table: unique on row_key, readable while several jobs write to it.

Every row carries ``write_order``, the order of the write that put it there, and
the table shows the greatest per key.  Applying a batch twice, or batches out of
order, gives the same table.

    data/version=<name>/day=<day>/   a day's stored rows, as a compaction left them
    writes/folder=<name>/            the rows of one write
    log/                             one small file for every write and version

No file is ever replaced.  Rows count once the log has an entry for them, which is
written last, so a job that dies at any step leaves the table as it was, and its
repetition adds what is missing.  A compaction takes in the writes that the log
shows when it starts and writes a new version of the days that they touch.  Writes
that arrive meanwhile stay pending.  Two compactions at once do no harm: both hold
every write they name, and readers take the version that holds more.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow import schemas
from aqflow.operators.ingest import latest_per_key
from aqflow.sources.store import (STORE_FIELDS, STORE_LOG, day_folder, read_pending, read_versions,
                                  store_state)


def conform_store(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The physical columns of the keyed table, in order, plus ``extra`` ones."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                         for f in schemas.STORE.fields], *extra)


def _log(spark: SparkSession, path: str, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, STORE_LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")


def _write_version(spark: SparkSession, rows: DataFrame, path: str, days: set[dt.date | None] | None,
                   writes: list[str], taken_in: int) -> set[dt.date | None]:
    """Write day files and log them as the current ones.

    The rebalance hint spreads the days over tasks by hash and lets adaptive
    execution split a day too large for one task and merge tiny ones.  Files are
    sorted by key, so key lookups and prefix scans skip row groups by their
    min/max statistics.
    """
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
    folder = f"{path}/data/version={version}"
    (conform_store(rows).hint("rebalance", "day").sortWithinPartitions("day", "row_key")
     .write.partitionBy("day").parquet(folder))
    if days is None:
        days = {r["day"] for r in spark.read.schema(schemas.STORE).parquet(folder)
                .select("day").distinct().collect()}
    _log(spark, path, [(None, version, list(days), writes, taken_in)])
    return days


def add_writes(keyed: DataFrame, path: str, label: Column | str = "write") -> set[dt.date | None]:
    """Add keyed readings to the table without touching stored rows; return their days.

    ``keyed`` holds the reading fields, ``row_key``, ``day`` and ``write_order``.
    Rows with the same ``label`` share a folder.  No two calls share one, so a
    repeated batch can't be taken for one that a compaction has taken in already.
    """
    spark, run = keyed.sparkSession, f"run={uuid.uuid4().hex[:12]}"
    label = F.lit(label) if isinstance(label, str) else label
    (conform_store(keyed.withColumn("folder", label), extra=("folder",))
     .hint("rebalance", "folder").sortWithinPartitions("folder", "day", "row_key")
     .write.partitionBy("folder").parquet(f"{path}/writes/{run}"))
    days: dict[str, set[dt.date | None]] = {}
    for row in spark.read.schema("day date, folder string").parquet(
            f"{path}/writes/{run}").distinct().collect():
        days.setdefault(f"{run}/folder={row['folder']}", set()).add(row["day"])
    if not days:
        return set()
    _log(spark, path, [(folder, None, list(found), None, None) for folder, found in days.items()])
    return set().union(*days.values())


def compact(spark: SparkSession, path: str) -> set[dt.date | None]:
    """Take all pending writes into a new version of the days they touch; return these days."""
    state = store_state(spark, path)
    if not state.pending:
        return set()
    days = state.pending_days()
    merged = latest_per_key(read_versions(spark, path, state, days).unionByName(
        read_pending(spark, path, state)), key=["day", "row_key"])
    return _write_version(spark, merged, path, days, list(state.pending),
                          len(state.taken_in) + len(state.pending))


def upsert(spark: SparkSession, batch: DataFrame, path: str) -> list[dt.date | None]:
    """Merge keyed readings into the table at ``path``, which is created if absent.

    New keys are inserted; a key already stored takes all fields of the batch's latest
    write if that is newer.  Only days with new writes are written again.  Returns these
    days; an empty batch has none.
    """
    return list(compact(spark, path)) if add_writes(batch, path) else []


def write_table(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Start a table with rows that are unique on ``row_key``; one that exists is merged with them."""
    state = store_state(spark, path)
    if state.versions or state.pending:
        upsert(spark, rows, path)
    else:
        _write_version(spark, rows, path, None, [], 0)


def unused_folders(spark: SparkSession, path: str) -> DataFrame:
    """Folders (folder) that no new reader opens: writes taken in and replaced days.

    They can be deleted once the readers and compactions that run now have ended.
    """
    state = store_state(spark, path)
    writes = [(f"{path}/writes/{folder}",) for folder in sorted(state.taken_in)]
    replaced = [(day_folder(path, version, day),)
                for version, days in state.versions.items() for day in days if state.current[day] != version]
    return spark.createDataFrame(writes + sorted(replaced), "folder string")
