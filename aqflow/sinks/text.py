"""Text sinks: landing wire lines by country and city, exporting keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow.functions.wire import wire_line
from aqflow.schemas import WIRE_FIELDS


def wire_lines(wire: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Seven wire fields joined by tabs, with the country and city folder values.

    Missing fields become empty text; tabs and line breaks inside a field
    become one space, so every line stays one seven-field line.
    """
    keep = keep or []
    return wire.select(*keep, F.col("country"), F.col("city"),
                       wire_line(*[F.col(c) for c in WIRE_FIELDS]).alias("line"))


def land_lines(lines: DataFrame, path: str) -> None:
    """Append lines as text files in ``country=<c>/city=<c>/`` folders.

    Lines are brought together by city first, so a city gets a file or a few,
    not one from every task.

    Append mode gives every task's file a unique name, so no landed file ever
    replaces another.
    """
    (lines.select("line", "country", "city").hint("rebalance", "country", "city")
     .write.mode("append").partitionBy("country", "city").text(path))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Lines landed by ``land_lines`` with their folder values as text.

    The schema names the folder columns as strings, so values are never
    inferred as numbers; an empty value is stored as Hive's default partition
    and read back as empty text.
    """
    landed = spark.read.schema("value string, country string, city string").text(path)
    return landed.select(F.coalesce(F.col("country"), F.lit("")).alias("country"),
                         F.coalesce(F.col("city"), F.lit("")).alias("city"),
                         F.col("value").alias("line"))


def export_keys(stored: DataFrame, path: str) -> None:
    """Write every row key, one per line, in byte order of the keys.

    A range-partitioned sort writes part files whose names follow key order,
    so reading the folder in file-name order gives the keys in order.
    """
    stored.select("row_key").orderBy("row_key").write.mode("overwrite").text(path)
