"""Intermediate tables."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from aqflow.llm.tables import WRITING, written


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = {files.apply(at).getName() for at in range(files.size())}
    return {name for name in names if name.startswith("shuffle_")}


def test_written_tables_leave_no_shuffle_files(spark):
    settings, before = {key: spark.conf.get(key) for key in WRITING}, shuffle_files(spark)
    table = written(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "counts")
    assert sorted(row["count"] for row in table.collect()) == [142] + [143] * 6
    until = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert {key: spark.conf.get(key) for key in WRITING} == settings


def test_long_rows_go_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield batch.assign(rows=len(batch))[["rows"]]

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 20_000).alias("text"))
    assert written(texts.mapInPandas(sizes, "rows long"), "batches").agg(F.max("rows")).first()[0] < 1000
