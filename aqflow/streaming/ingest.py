"""Streaming ingest into the keyed table, and views kept current with it.

Each micro-batch of lines (``source``, ``line``, ``write_order``) is judged,
its rejects are quarantined and its accepted readings are added to the keyed
table (``aqflow.sinks.store``).  Because the table shows the
greatest write order per key, the final table does not depend on how records
fall into micro-batches, and a micro-batch replayed after a restart changes
nothing.  There is no watermark: a late reading is keyed by its own time and
always accepted.

Views derived from the table (daily maxima, band counts, hourly averages,
per-day top readings) are refreshed after each batch for the days it
touched only, by dynamic partition overwrite, so a correction that lowers a
value is reflected exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from aqflow.functions.bands import aqi_band, highest_first
from aqflow.operators.ingest import latest_per_key
from aqflow.operators.lines import with_line_numbers
from aqflow.plans.build import ingest_lines, keyed_lines
from aqflow.schemas import READING_FIELDS, STORE
from aqflow.sinks.store import add_writes, upsert
from aqflow.sources.store import STORE_FIELDS, read_store

TRIGGER_EVERY = "5 seconds"

BatchHook = Callable[[SparkSession, list, int], None]


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": TRIGGER_EVERY}))


def start_ingest(lines: DataFrame, table: str, checkpoint: str, quarantine: str | None = None,
                 trigger: dict | None = None, preview: int = 0, by_station: bool = False,
                 on_batch: BatchHook | None = None, name: str | None = None,
                 merge: bool = False) -> StreamingQuery:
    """Start the ingest query over a stream of lines; several may feed one table.

    Each micro-batch is a write of its own: it costs what it received, however many
    days it touches, and readers see it at once.  Run ``aqflow.sinks.store.compact``
    from time to time, or pass ``merge`` to compact after every batch.

    ``trigger`` defaults to a micro-batch every five seconds; pass
    ``{"availableNow": True}`` to drain what is there and stop.  ``preview``
    prints that many raw lines of each batch.  ``on_batch`` runs after each
    batch with the days it touched.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        if preview:
            batch.select("line").show(preview, truncate=False)
        raw = None
        if "block" in batch.columns:
            raw = batch.withColumn("at", F.monotonically_increasing_id()).persist()
            batch = with_line_numbers(raw)
        days = ingest_lines(spark, batch, table, quarantine, batch_id, by_station, merge)
        if raw is not None:
            raw.unpersist()
        if on_batch is not None:
            on_batch(spark, days, batch_id)

    writer = (lines.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


# --- views refreshed per touched day ----------------------------------------

def _day_views(store: DataFrame) -> dict[str, DataFrame]:
    readings = store.where(F.col("value").isNotNull())
    hour = F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")
    return {
        "daily_max": readings.groupBy("day").agg(
            F.greatest(F.max("value"), F.lit(0.0)).alias("max_value")),
        "band_counts": readings.withColumn("band", aqi_band(F.col("value")))
        .groupBy("day", "band").agg(F.count("*").alias("readings")),
        "hourly_city_average": readings.withColumn("hour", hour)
        .groupBy("day", "country", "city", "hour")
        .agg(F.avg(F.col("value")).alias("avg_value"), F.max("value").alias("max_value"),
             F.count("*").alias("readings")),
        "day_top": _day_top(readings),
    }


def _day_top(readings: DataFrame, k: int = 5) -> DataFrame:
    # The overall top k is always inside the union of every day's top k.
    from pyspark.sql import Window
    w = Window.partitionBy("day").orderBy(*highest_first())
    return (readings.select("day", *READING_FIELDS)
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= k).drop("_rank"))


VIEW_NAMES = ("daily_max", "band_counts", "hourly_city_average", "day_top")


def view_refresher(table: str, views: str, names: tuple[str, ...] = VIEW_NAMES) -> BatchHook:
    """A batch hook that rewrites the named views' partitions for the touched days."""

    def refresh(spark: SparkSession, days: list, batch_id: int) -> None:
        if not days:
            return
        touched = [d for d in days if d is not None]
        store = read_store(spark, table).where(F.col("day").isin(touched)).persist()
        try:
            for name, frame in _day_views(store).items():
                if name not in names:
                    continue
                # A day's view rows are few; rebalancing gives about one file
                # per day.
                (frame.hint("rebalance", "day")
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("day").parquet(f"{views}/{name}"))
        finally:
            store.unpersist()

    return refresh


def read_view(spark: SparkSession, views: str, name: str) -> DataFrame:
    """A view's rows; none while no reading has been accepted."""
    try:
        view = spark.read.parquet(f"{views}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return _day_views(spark.createDataFrame([], STORE))[name]
    return view.withColumn("day", F.col("day").cast("date"))


# --- the live series --------------------------------------------------------

def start_daily_series(lines: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the series of the running day current, and go on with the next at midnight.

    A day's series closes when its date ends (UTC, by arrival), so a write counts if it
    arrives by then.  That depends on the write alone.  The query needs no state for
    it: closed days get no more writes, and their series stay in the table as they
    were.  Each micro-batch adds the points that it changes (``read_store`` shows the
    series, ``compact`` merges them).
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        arrived = F.to_date("write_order.arrival")
        in_time = keyed_lines(batch).where(F.col("reason").isNull() & (arrived <= F.col("day")))
        add_writes(latest_per_key(in_time.select(STORE_FIELDS)), table)

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_live_series(lines: DataFrame, day: str, table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep one day's series current: the latest write of each key on ``day``.

    A stateful aggregation holds one entry per key of that day and emits, in
    update mode, only the points that changed; each batch of changed points
    is upserted into a small table keyed like the main one, so corrections
    replace earlier points.  Start one query per day.
    """
    keyed = keyed_lines(lines).where(
        F.col("reason").isNull() & (F.col("day") == F.lit(day).cast("date")))
    fields = [*READING_FIELDS, "day"]
    latest = (keyed.groupBy("row_key")
              .agg(F.max(F.struct("write_order", *fields)).alias("_w"))
              .select("row_key", "_w.write_order", *[f"_w.{c}" for c in fields]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            upsert(batch.sparkSession, batch, table)

    writer = (latest.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def live_points(spark: SparkSession, table: str) -> DataFrame:
    return read_store(spark, table).select("row_key", "timestamp", "latitude", "longitude",
                                           "value")


# --- append-only file sinks -------------------------------------------------

def start_file_sink(frame: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to files with exactly-once output.

    The file sink commits each batch in its own metadata log, so readers of
    ``path`` never see a half-written or replayed batch twice.
    """
    writer = (frame.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start()
