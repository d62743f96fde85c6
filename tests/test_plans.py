"""Plan shape: pushed filters, pruned partitions and columns, no Python in hot paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aqflow.operators import reports, series
from aqflow.plans import jobs
from aqflow.plans.build import migrate_store
from aqflow.sinks.store import add_writes
from aqflow.sources.store import prefix_scan, read_store, valued
from aqflow.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def store(spark, data_root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("plans") / "store")
    migrate_store(spark, read_table(spark, f"{data_root}/sf0.001", "keyed_store"), path)
    return path


def test_prefix_scan_pushes_prefix_to_parquet(spark, store, capsys):
    plan = _plan(prefix_scan(read_store(spark, store), "US|Lunmere|202504"), capsys)
    assert "StringStartsWith(row_key,US|Lunmere|202504)" in plan


def test_cutoff_reports_prune_day_partitions(spark, store, capsys):
    readings = valued(read_store(spark, store))
    plan = _plan(reports.average_since(readings, "2025-04-15 12:00:00"), capsys)
    assert "PartitionFilters: [isnotnull(day" in plan and ">= 2025-04-15" in plan


def test_day_series_reads_one_day(spark, store, capsys):
    plan = _plan(series.day_series(valued(read_store(spark, store)), "2025-04-29"), capsys)
    assert "PartitionFilters" in plan and "(day#" in plan and "= 2025-04-29" in plan


def test_day_filter_reaches_the_scan_while_writes_are_pending(spark, data_root, workdir, capsys):
    text = read_table(spark, f"{data_root}/sf0.001", "keyed_store")
    migrate_store(spark, text, workdir)
    late = read_store(spark, workdir).where("day >= '2025-04-28'").withColumn("value", F.lit(1.0))
    add_writes(late, workdir)
    plan = _plan(read_store(spark, workdir).where("day = '2025-04-29'"), capsys)
    scans = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert len(scans) == 2 and all("= 2025-04-29" in line for line in scans)
    assert "EqualTo(day,2025-04-29)" in plan


def test_top_k_is_not_a_full_sort(spark, data_root, capsys):
    plan = _plan(jobs.top_polluted_job(spark, f"{data_root}/sf0.001"), capsys)
    assert "TakeOrderedAndProject" in plan


def test_daily_max_reads_only_needed_columns(spark, data_root, capsys):
    plan = _plan(jobs.daily_max_job(spark, f"{data_root}/sf0.001"), capsys)
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and "row_key" not in read_schema[0] and "location" not in read_schema[0]


@pytest.mark.parametrize("name", ["parse_readings", "latest_per_key", "top_polluted",
                                  "average_since", "hourly_city_average", "key_collision_report",
                                  "flatten_notifications", "station_latest", "lookup_keys"])
def test_no_python_in_plan(spark, data_root, capsys, name):
    df = getattr(jobs, f"{name}_job")(spark, f"{data_root}/sf0.001")
    df.collect()  # so the adaptive plan shown is the final one
    plan = _plan(df, capsys)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "[codegen id" in plan


def test_latest_per_key_combines_before_shuffle(spark, data_root, capsys):
    plan = _plan(jobs.latest_per_key_job(spark, f"{data_root}/sf0.001"), capsys)
    # A partial aggregate runs before the exchange on row_key.
    assert plan.count("SortAggregate (") + plan.count("HashAggregate (") >= 2
    assert "Window" not in plan


def test_country_top_limits_before_shuffle(spark, data_root, capsys):
    plan = _plan(jobs.country_top_polluted_job(spark, f"{data_root}/sf0.001"), capsys)
    assert "WindowGroupLimit" in plan


def test_lookup_is_a_semi_join(spark, store, data_root, capsys):
    from aqflow.sources.store import lookup_keys
    keys = read_table(spark, f"{data_root}/sf0.001", "key_list")
    plan = _plan(lookup_keys(read_store(spark, store), keys), capsys)
    assert "LeftSemi" in plan


def test_key_lookup_prunes_days_on_the_partitioned_table(spark, store, data_root, capsys):
    from aqflow.sources.store import lookup_keys
    keys = read_table(spark, f"{data_root}/sf0.001", "key_list")
    pruned = lookup_keys(read_store(spark, store), keys, prune_days=True)
    plain = lookup_keys(read_store(spark, store), keys)
    assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, plain.collect()))
    plan = _plan(pruned, capsys)
    assert "PartitionFilters: [day#" in plan and "INSET" in plan


def test_prefix_into_the_date_prunes_days(spark, store, capsys):
    from aqflow.sources.store import prefix_day_bounds
    assert prefix_day_bounds("US|Lunmere|202504") == ("20250400", "20250499")
    assert prefix_day_bounds("US|Lun") is None
    assert prefix_day_bounds("US|Lunmere|") is None
    table = read_store(spark, store)
    pruned = prefix_scan(table, "US|Lunmere|202504", time_part=3)
    assert pruned.collect() == prefix_scan(table, "US|Lunmere|202504").collect()
    plan = _plan(pruned, capsys)
    assert "PartitionFilters: [isnotnull(day" in plan and "date_format(cast(day" in plan
