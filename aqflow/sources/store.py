"""Readers for the keyed table.

Two physical forms exist.  The old store keeps every cell as text, one row per
key; ``table_scan`` types it.  The new store is a folder of Parquet files with
a log (see ``aqflow.sinks.store``); ``read_store`` reads it back.  Both give
the same user columns, so every report takes either.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow import schemas
from aqflow.functions.keys import stored_order
from aqflow.functions.wire import finite_number
from aqflow.operators.ingest import latest_per_key
from aqflow.sources.tables import read_or_empty

STORED = schemas.STORED_COLUMNS
STORE_FIELDS = [f.name for f in schemas.STORE.fields]

# One entry for each write (its folder and the days it has rows of) and for each version
# (the days it holds, the writes it took in, and how many the table had taken in by then).
STORE_LOG = ("folder string, version string, days array<date>, writes array<string>, taken_in bigint")


def table_scan(text_store: DataFrame) -> DataFrame:
    """Type the text store: numbers as doubles or null, the timestamp, and its day.

    Junk values become null but their rows are kept; ``N/A`` or empty
    coordinates become null.
    """
    ts = F.col("timestamp").try_cast("timestamp_ntz")
    return text_store.select(
        "row_key", "country", "city", "location",
        finite_number(F.col("latitude")).alias("latitude"),
        finite_number(F.col("longitude")).alias("longitude"),
        finite_number(F.col("value")).alias("value"),
        ts.alias("timestamp"),
        F.to_date(ts).alias("day"),
    )


def with_stored_order(stored: DataFrame) -> DataFrame:
    """Add the write order of existing rows, older than any new write."""
    return stored.withColumn("write_order", stored_order())


class StoreState(NamedTuple):
    """What the table's log says: which files are current."""

    versions: dict[str, set[dt.date | None]]  # the days that each version holds
    current: dict[dt.date | None, str]        # the version to read for each day
    taken_in: set[str]                        # writes that versions hold
    pending: dict[str, set[dt.date | None]]   # days of each write that no version holds

    def pending_days(self) -> set[dt.date | None]:
        return set().union(*self.pending.values())


def store_state(spark: SparkSession, path: str) -> StoreState:
    """Read the table's log: one small row for every write and version.

    Of two versions of a day, the one that had more writes to take in is current;
    every version holds all writes that an earlier one took in.
    """
    log = read_or_empty(spark, STORE_LOG, f"{path}/log").collect()
    versions = sorted((e for e in log if e["version"]), key=lambda e: (e["taken_in"], e["version"]))
    current = {day: entry["version"] for entry in versions for day in entry["days"]}
    taken_in = {folder for entry in versions for folder in entry["writes"]}
    return StoreState({e["version"]: set(e["days"]) for e in versions}, current, taken_in,
                      {e["folder"]: set(e["days"]) for e in log if e["folder"] and e["folder"] not in taken_in})


def on_days(days: set[dt.date | None]) -> Column:
    """Whether a row's day is among the given ones; never null."""
    return F.when(F.col("day").isNull(), None in days).otherwise(
        F.col("day").isin([day for day in days if day is not None]))


def day_folder(path: str, version: str, day: dt.date | None) -> str:
    """Where a version has its rows of a day."""
    return f"{path}/data/version={version}/day={day or '__HIVE_DEFAULT_PARTITION__'}"


def read_versions(spark: SparkSession, path: str, state: StoreState,
                  days: set[dt.date | None] | None = None) -> DataFrame:
    """The current version of every day, or of the given ones.

    Only their folders are listed, so older versions and other days cost nothing.
    """
    folders = [day_folder(path, version, day) for day, version in state.current.items()
               if days is None or day in days]
    if not folders:
        return spark.createDataFrame([], schemas.STORE)
    return (spark.read.schema(schemas.STORE).option("basePath", f"{path}/data")
            .parquet(*sorted(folders)).select(STORE_FIELDS))


def read_pending(spark: SparkSession, path: str, state: StoreState) -> DataFrame:
    """Rows of the writes that no version holds."""
    return (spark.read.schema(schemas.STORE).option("basePath", f"{path}/writes")
            .parquet(*[f"{path}/writes/{folder}" for folder in sorted(state.pending)]).select(STORE_FIELDS))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The keyed table as of now, with its write-order column; empty if there is none.

    Days without new writes are read as they are.  On the others, each key's last
    write is found among the stored rows and the new ones.  Either way a filter on
    ``day`` reaches the scan, and files that other jobs write meanwhile are not read.
    """
    state = store_state(spark, path)
    stored = read_versions(spark, path, state)
    if not state.pending:
        return stored
    changed = on_days(state.pending_days())
    merged = latest_per_key(stored.where(changed).unionByName(read_pending(spark, path, state)),
                            key=["day", "row_key"])
    return stored.where(~changed).unionByName(merged.select(STORE_FIELDS))


def stored_view(store: DataFrame) -> DataFrame:
    """User columns of a stored frame, dropping bookkeeping."""
    return store.select(*STORED)


def valued(stored: DataFrame) -> DataFrame:
    """Rows whose value is a number: what the reports read."""
    return stored.where(F.col("value").isNotNull())


def prefix_day_bounds(prefix: str, time_part: int = 3) -> tuple[str, str] | None:
    """``yyyyMMdd`` bounds implied by a prefix that reaches into the key's time.

    ``US|Lunmere|202504`` can only match keys of April 2025; a prefix that
    stops inside a name (``US|Lun``) implies nothing.
    """
    parts = prefix.split("|")
    if len(parts) != time_part:
        return None
    digits = parts[-1]
    if not digits or not digits.isdigit() or len(digits) > 8:
        return None
    return (digits + "00000000")[:8], (digits + "99999999")[:8]


def prefix_scan(stored: DataFrame, prefix: str, time_part: int | None = None) -> DataFrame:
    """Rows whose key starts with ``prefix``, compared literally, in key order.

    ``startswith`` is pushed to the Parquet scan, and files sorted by key
    skip row groups outside the prefix.  ``time_part`` says which part of the
    key holds the time: 3 in a table keyed by city, 4 in one keyed by station.
    With it, a prefix that reaches into the date also restricts the scan of a
    day-partitioned table to the days it can match.
    """
    rows = stored.where(F.col("row_key").startswith(prefix))
    bounds = prefix_day_bounds(prefix, time_part) if time_part else None
    if bounds is not None:
        rows = rows.where(F.date_format("day", "yyyyMMdd").between(*bounds))
    return rows.orderBy("row_key")


def read_key_file(spark: SparkSession, path: str) -> DataFrame:
    """A text file with one key per line; fails when the file is missing."""
    return spark.read.text(path).select(F.col("value").alias("row_key"))


def key_day(row_key: Column) -> Column:
    """The reading day a key names: the ``yyyyMMdd`` of its time part."""
    return F.try_to_date(F.regexp_extract(row_key, r"\|(\d{8})-\d{6}-\d{3}$", 1), "yyyyMMdd")


def lookup_keys(stored: DataFrame, keys: DataFrame, prune_days: bool = False) -> DataFrame:
    """Stored rows named by at least one key line, each once.

    A line matches only when it equals the key exactly; unknown keys are
    skipped.  Keys are deduplicated first (combined map-side, so a key named
    millions of times costs one row per task), and the semi join emits each
    stored row at most once.  Adaptive execution broadcasts the key side only
    when its measured size is small.

    ``prune_days`` is for the day-partitioned table, where a key's day is the
    day of its reading by construction: the distinct days the keys name
    (bounded by the calendar) restrict the scan to those partitions.
    """
    wanted = keys.select("row_key").distinct()
    if prune_days:
        days = [r["day"] for r in wanted.select(key_day(F.col("row_key")).alias("day"))
                .where(F.col("day").isNotNull()).distinct().collect()]
        stored = stored.where(F.col("day").isin(days))
    return stored.join(wanted, "row_key", "left_semi")
