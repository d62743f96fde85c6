"""Topic messages: seven-field wire lines without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow.functions.wire import wire_line
from aqflow.schemas import WIRE_FIELDS

TOPIC = "AQ"
# Largest request the producer may send, in bytes.
MAX_REQUEST_BYTES = 100_000_000


def encode_messages(wire: DataFrame, topic: str = TOPIC,
                    keep: list[str] | None = None) -> DataFrame:
    """One message per wire record: null key, UTF-8 line as value, the topic.

    Exactly seven fields are written; embedded tabs and line breaks become a
    space so the consumer's split sees the same fields.
    """
    keep = keep or []
    line = wire_line(*[F.col(c) for c in WIRE_FIELDS])
    return wire.select(*keep, F.lit(None).cast("binary").alias("key"),
                       F.encode(line, "UTF-8").alias("value"),
                       F.lit(topic).alias("topic"))


def kafka_publish(messages: DataFrame, servers: str) -> None:
    """Publish encoded messages with Spark's Kafka sink.

    The sink fails the job when a send fails, so a partial publish is never
    reported as success.  It needs the spark-sql-kafka package on the
    classpath.
    """
    (messages.select("key", "value", "topic")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("kafka.max.request.size", MAX_REQUEST_BYTES)
     .option("kafka.acks", "all")
     .save())
