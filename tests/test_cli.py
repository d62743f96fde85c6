"""The command-line modes that need no broker: migrate, compact, export-keys, report."""

from __future__ import annotations

from pyspark.sql import functions as F

from aqflow.cli import run
from aqflow.plans.build import ingest_lines
from aqflow.sources.store import read_store


def test_migrate_export_and_report(spark, data_root, workdir):
    folder = f"{data_root}/sf0.001"
    table = f"{workdir}/table"
    run(["migrate", "--text-store", f"{folder}/keyed_store.parquet", "--table", table], spark)
    assert read_store(spark, table).count() == spark.read.parquet(
        f"{folder}/keyed_store.parquet").count()
    run(["export-keys", "--table", table, "--output", f"{workdir}/keys"], spark)
    keys = [r["value"] for r in spark.read.text(f"{workdir}/keys").collect()]
    assert keys == sorted(keys) and len(keys) == read_store(spark, table).count()
    run(["report", "--table", table, "--keys", f"{workdir}/keys", "--city", "Lunmere",
         "--location", "LNM HARBOR 4TH", "--output", f"{workdir}/report"], spark)
    reports = {r["report"] for r in spark.read.parquet(f"{workdir}/report").collect()}
    assert {"top_polluted", "cleanest_in_country", "average_since", "city_values",
            "location_readings"} <= reports


def test_readers_see_writes_before_and_after_compaction(spark, data_root, workdir):
    table = f"{workdir}/table"
    run(["migrate", "--text-store", f"{data_root}/sf0.001/keyed_store.parquet", "--table", table],
        spark)
    stored = read_store(spark, table).count()
    # A made-up reading of a city that no table holds.
    line = "US\tNowhere Test\t2025-03-05T10:00:00.000Z\t7.5\tNT 1\t1.0\t2.0"
    order = read_store(spark, table).select(F.max("write_order").alias("write_order"))
    lines = order.select(F.lit("file").alias("source"), F.lit(line).alias("line"), "write_order")
    ingest_lines(spark, lines, table, merge=False)
    for step in ("before", "after"):
        run(["export-keys", "--table", table, "--output", f"{workdir}/{step}"], spark)
        keys = [r["value"] for r in spark.read.text(f"{workdir}/{step}").collect()]
        assert len(keys) == stored + 1 and "US|NowhereTest|20250305-100000-000" in keys
        run(["compact", "--table", table], spark)


def test_unused_prints_compacted_writes(spark, data_root, workdir, capsys):
    text = spark.read.parquet(f"{data_root}/sf0.001/keyed_store.parquet").limit(5)
    text.write.parquet(f"{workdir}/text")
    for _ in range(2):  # the second run merges its rows with the first one's
        run(["migrate", "--text-store", f"{workdir}/text", "--table", f"{workdir}/table"], spark)
    run(["unused", "--table", f"{workdir}/table"], spark)
    assert f"{workdir}/table/writes/run=" in capsys.readouterr().out
