"""The quarantine: rejected lines with their source, position and reason."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqflow.sources.tables import read_or_empty

QUARANTINE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("n1", T.LongType()),
    T.StructField("s1", T.StringType()),
    T.StructField("n2", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("run", T.StringType()),
    T.StructField("batch", T.LongType()),
])

# Where a line stands in its feed; a line delivered twice has one position.
POSITION = ["source", "arrival", "n1", "s1", "n2"]
# Positions of lines that were accepted later.  Readers of the quarantine's own
# folders skip names that start with an underscore.
ACCEPTED = "_accepted"


def run_id(spark: SparkSession) -> str:
    """Names the run that writes: a streaming query's id, which its checkpoint keeps
    over restarts, or a new one for a batch job."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or uuid.uuid4().hex


def quarantine_rows(rejects: DataFrame, batch_id: int, run: str) -> DataFrame:
    """Rejects from ``judge_lines`` output carrying ``source`` and ``write_order``."""
    return rejects.select(
        "source", F.col("write_order.arrival").alias("arrival"),
        F.col("write_order.n1").alias("n1"), F.col("write_order.s1").alias("s1"),
        F.col("write_order.n2").alias("n2"), "line", "reason",
        F.lit(run).alias("run"), F.lit(batch_id).cast("bigint").alias("batch"))


def write_quarantine(rejects: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rejects into a folder of its run and batch.

    Dynamic partition overwrite makes a replayed batch replace its own
    folder, so each reject is stored once even after a restart; other runs'
    rejects are never touched.
    """
    (quarantine_rows(rejects, batch_id, run_id(rejects.sparkSession))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run", "batch").parquet(path))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected lines, without those that a later parser has accepted."""
    accepted = read_or_empty(spark, T.StructType([QUARANTINE[c] for c in POSITION]), f"{path}/{ACCEPTED}")
    return read_or_empty(spark, QUARANTINE, path).join(accepted, POSITION, "left_anti").select(QUARANTINE.names)


def mark_accepted(lines: DataFrame, path: str) -> None:
    """Take lines out of the quarantine by their position in the feeds."""
    lines.select(POSITION).write.mode("append").parquet(f"{path}/{ACCEPTED}")
