"""Merge many small landed objects into ordered text archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One character for every byte, so any bytes pass through text functions unchanged.
BYTES = "ISO-8859-1"
BYTE_ORDER_MARK = "\u00ef\u00bb\u00bf"


def object_lines(objects: DataFrame) -> DataFrame:
    """Lines (path, modified, line_no, line) of whole objects, as bytes.

    LF, CRLF or CR ends a line.  A line end at the very end opens no further line, a
    byte order mark at the start belongs to none, and an empty object has none.
    """
    text = F.regexp_replace(F.decode("content", BYTES), f"^{BYTE_ORDER_MARK}", "")
    bodies = objects.select("path", "modified", text.alias("text")).where("text <> ''")
    lines = F.split(F.regexp_replace("text", r"(\r\n|\n|\r)\z", ""), r"\r\n|\n|\r")
    return bodies.select("path", "modified", F.posexplode(lines).alias("at", "line")).select(
        "path", "modified", (F.col("at") + 1).alias("line_no"), F.encode("line", BYTES).alias("line"))


def archive_objects(objects: DataFrame, archive: str, work: str) -> DataFrame:
    """Write all lines to one text folder per day, in the order of their write.

    Returns day, position and line.  The order is that of (modified, path, line); it is
    sorted by ranges, so a busy day is spread over tasks, and becomes a few large
    files.  ``work`` is a new folder for the sorted lines.  A position is the place in
    its range plus the sizes of the day's earlier ranges.
    """
    spark = objects.sparkSession
    (object_lines(objects).withColumn("day", F.to_date("modified")).orderBy("day", "modified", "path", "line_no")
     .select("day", "line", F.monotonically_increasing_id().alias("at")).write.parquet(work))
    task = F.shiftright("at", 33).alias("task")  # the upper bits of an id are the task's number
    ordered = spark.read.schema("day date, line binary, at bigint").parquet(work).select("*", task)
    ranges = ordered.groupBy("day", "task").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("day").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("day", "task", (F.coalesce(F.sum("lines").over(earlier), F.lit(0))
                                           - F.col("first") + 1).alias("shift"))
    # One row for each task and day.
    lines = ordered.join(F.broadcast(starts), ["day", "task"]).select(
        "day", (F.col("at") + F.col("shift")).alias("position"), "line")
    (lines.orderBy("day", "position").select("day", F.col("line").cast("string").alias("line"))
     .write.partitionBy("day").text(archive))
    return lines
