"""Batch and streaming readers for the raw feed tables.

Each feed table is named after its feed inside a folder, as one Parquet file or as a
folder of several.  A stream finds either by a path pattern: Spark's file stream
source takes a plain path for a folder, and finds no files in folders below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from aqflow import schemas

FEED_SCHEMAS: dict[str, T.StructType] = {
    "broker_records": schemas.KAFKA,
    "broker_records_later": schemas.KAFKA,
    "landed_lines": schemas.LANDED_LINES,
    "landed_objects": schemas.LANDED_OBJECTS,
    "notifications": schemas.NOTIFICATIONS,
    "api_responses": schemas.API_RESPONSES,
    "keyed_store": schemas.TEXT_STORE,
    "key_list": schemas.KEY_LIST,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed table as a batch DataFrame with its fixed schema."""
    schema = FEED_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, schema: T.StructType | str, path: str) -> DataFrame:
    """A table that jobs append to; empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None, later: str = "") -> DataFrame:
    """One feed table as a streaming DataFrame with its fixed schema.

    ``later`` names a table of the same feed that arrived after it: a query that
    has read the first one goes on with the other.
    """
    names = f"{name},{later}" if later else name
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, f"{{{names}}}"))
