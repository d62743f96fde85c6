"""Streaming sources: the broker topic and the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow.sinks.kafka import MAX_REQUEST_BYTES, TOPIC


def kafka_stream(spark: SparkSession, servers: str, topic: str = TOPIC,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to one topic from the earliest offset.

    Consumed offsets are recorded in the query's checkpoint, so a restart
    resumes where the last committed micro-batch ended.
    ``max_offsets_per_trigger`` bounds a micro-batch, the first one above all,
    which otherwise takes the whole topic.  Needs the
    spark-sql-kafka package on the classpath.
    """
    limit = {"maxOffsetsPerTrigger": max_offsets_per_trigger} if max_offsets_per_trigger else {}
    return (spark.readStream.format("kafka").options(**limit)
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
            .option("kafka.max.partition.fetch.bytes", MAX_REQUEST_BYTES)
            .load())


def topic_stream_lines(records: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Records of one topic as (partition, offset, timestamp, line); the key is ignored."""
    return (records.where(F.col("topic") == F.lit(topic))
            .select("partition", "offset", "timestamp",
                    F.col("value").cast("string").alias("line")))


def file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Every line of every file under ``landing``, nested folders included.

    Returns path, modified, block and line.  ``block`` is where the part of the file
    begins that one task reads, so large files are spread over many tasks;
    ``aqflow.operators.lines.with_line_numbers`` turns it into line numbers in each
    micro-batch.  Files already present are taken on the first run, and the checkpoint
    records which files were read.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"))
