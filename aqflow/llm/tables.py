"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow.session import scratch_dir

# A table of ids or numbers with up to this many rows (some 16 MB a column) is sent to the
# other side of a join; for a larger one both sides are shuffled.
SENT_ROWS = 2_000_000

# While a table is written.  Its shuffle files go as soon as it is there, instead of
# staying on the executors' disks until their frames are collected as garbage.  Rows with
# long texts go to Python in small batches, so that a task needs little memory for them.
WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
           "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps survive lost executors without computing it again, and Spark
    knows its true size: a join sends a small table to the other side and
    shuffles both when it is large.
    """
    spark, folder = frame.sparkSession, scratch_dir(frame.sparkSession, name)
    before = {key: spark.conf.get(key, None) for key in WRITING}
    try:
        for key, value in WRITING.items():
            spark.conf.set(key, value)
        frame.write.parquet(folder)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.schema(frame.schema).parquet(folder)


def sent_if_small(rows: DataFrame) -> DataFrame:
    """A written table of ids or numbers, marked to be sent to the other side of a join if it is small."""
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows
