"""Reports and series on small hand-built readings: edges, ties and bands."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aqflow.functions.bands import aqi_band
from aqflow.operators import reports, series
from aqflow.plans.reporting import dashboard_data, run_reports

D = dt.datetime
# seq, city, location, timestamp, value: the first upsert batch, before dedup,
# plus the second batch's readings; every row is in the US.
ROWS = [
    (1, "Detroit", "A", D(2020, 1, 15, 10, 0, 0), 10.0),
    (2, "Detroit", "B", D(2020, 1, 15, 10, 0, 0), 20.0),
    (3, "Los Angeles", "C", D(2020, 1, 14, 9, 0, 0), 90.0),
    (4, "Detroit", "A", D(2020, 1, 12, 8, 0, 0), -999.0),
    (5, "LosAngeles", "C", D(2020, 1, 14, 9, 0, 0), 35.0),
    (6, "Detroit", "A", D(2019, 6, 1, 0, 0, 0), 5.0),
]


def _readings(spark, rows=ROWS):
    df = spark.createDataFrame(
        [("US", c, loc, None, None, v, ts, f"US|{c.replace(' ', '')}|{seq}")
         for seq, c, loc, ts, v in rows],
        "country string, city string, location string, latitude double, longitude double, "
        "value double, timestamp timestamp_ntz, row_key string")
    return df.withColumn("day", F.to_date("timestamp"))


def test_trailing_history_zero_fills(spark):
    stored = _readings(spark, [r for r in ROWS if r[0] in (2, 4, 5, 6)])
    got = [(r["day"], r["max_value"]) for r in
           series.trailing_history(stored, "2020-01-15", 3).collect()]
    assert got == [(dt.date(2020, 1, 14), 35.0), (dt.date(2020, 1, 13), 0.0),
                   (dt.date(2020, 1, 12), 0.0)]


def test_average_since_groups_exact_timestamp(spark):
    batch_one = _readings(spark, ROWS[:4])
    got = reports.average_since(batch_one, "2020-01-15 00:00:00").collect()
    assert [(r["city"], r["avg_value"]) for r in got] == [("Detroit", 15.0)]


def test_cutoff_is_strict(spark):
    stored = _readings(spark, [r for r in ROWS if r[0] in (2, 4, 5, 6)])
    assert reports.city_values(stored, "Detroit", "2020-01-15 10:00:00").count() == 0
    assert [r["value"] for r in reports.city_values(
        stored, "Detroit", "2020-01-15 09:59:59").collect()] == [20.0]


@pytest.mark.parametrize("value,band", [
    (0.0, "Good"), (50.0, "Good"), (50.5, "Moderate"), (100.0, "Moderate"),
    (150.0, "Unhealthy for Sensitive Groups"), (200.0, "Unhealthy"), (300.0, "Very Unhealthy"),
    (500.0, "Hazardous"), (-1.0, None), (500.01, None), (None, None)])
def test_band_edges(spark, value, band):
    df = spark.createDataFrame([(value,)], "value double")
    assert df.select(aqi_band(F.col("value")).alias("b")).first()["b"] == band


def test_top_and_cleanest_break_ties_in_total_order(spark):
    tied = [(i, city, "L", D(2020, 1, 1, 0, 0, i), 7.0)
            for i, city in enumerate(["Zeta", "Alpha", "Mu", "Beta", "Gamma", "Delta"])]
    top = [r["city"] for r in reports.top_polluted(_readings(spark, tied)).collect()]
    assert top == ["Alpha", "Beta", "Delta", "Gamma", "Mu"]
    low = reports.cleanest_in_country(_readings(spark, ROWS), "US").collect()
    assert [r["position"] for r in low] == [1, 2, 3, 4, 5]
    assert low[0]["value"] == -999.0
    assert reports.cleanest_in_country(_readings(spark, ROWS), "us").count() == 0


def test_positions_are_consecutive(spark):
    rows = spark.range(0, 5000).select(
        F.lit("US").alias("country"), F.lit("X").alias("city"),
        (F.col("id") % 97).cast("double").alias("value"), F.col("id").alias("n"))
    numbered = reports.with_position(rows.repartition(7), [F.desc("value"), F.asc("n")])
    got = numbered.collect()
    assert [r["position"] for r in got] == list(range(1, 5001))
    values = [r["value"] for r in got]
    assert values == sorted(values, reverse=True)


def test_bound_statement_survives_quotes(spark):
    stored = _readings(spark, [(1, "O'Hare", "A", D(2020, 1, 15, 10, 0, 0), 10.0)])
    reports.sql_view(spark, stored)
    got = reports.run_statement(spark, reports.CITY_VALUES_STATEMENT, city="O'Hare",
                                since="2020-01-01 00:00:00").collect()
    assert [r["value"] for r in got] == [10.0]


def test_report_mode_fails_without_key_file(spark, workdir):
    from pyspark.errors import AnalysisException
    with pytest.raises(AnalysisException):
        run_reports(spark, _readings(spark), f"{workdir}/missing-keys.txt",
                    "2015-01-01 00:00:01", "US", "Detroit", "A").collect()


def test_report_mode_reads_key_file(spark, workdir):
    keys = f"{workdir}/keys.txt"
    with open(keys, "w", encoding="utf-8") as f:
        f.write("US|Detroit|2\nUS|Detroit|2\n US|Detroit|1\n\nUS|Nowhere|9\n")
    got = run_reports(spark, _readings(spark), keys, "2015-01-01 00:00:01", "US", "Detroit",
                      "B").collect()
    tops = [r for r in got if r["report"] == "top_polluted"]
    assert [(r["position"], r["value"]) for r in tops] == [(1, 20.0)]
    assert {r["report"] for r in got} == {"top_polluted", "cleanest_in_country",
                                          "average_since", "city_values", "location_readings"}


def test_dashboard_has_ten_history_rows(spark):
    got = dashboard_data(_readings(spark), "2020-01-15").collect()
    history = [r for r in got if r["series"] == "history"]
    live = [r for r in got if r["series"] == "live"]
    assert len(history) == 10 and history[0]["day"] == dt.date(2020, 1, 14)
    assert sorted(r["value"] for r in live) == [10.0, 20.0]
    assert all(r["band"] == "Good" for r in live)


def test_stale_stations(spark):
    import datetime as dt

    from aqflow.operators.series import stale_stations
    day = dt.datetime(2025, 4, 29)
    rows = [("US", "Ansby", "", day), ("US", "Ansby", "A", day - dt.timedelta(minutes=30)),
            ("US", "Borum", "B", day - dt.timedelta(days=9)), ("US", "Borum", "B", day),
            ("US", "Corby", "C", day + dt.timedelta(days=2))]
    readings = spark.createDataFrame(
        rows, "country string, city string, location string, timestamp timestamp_ntz")
    found = stale_stations(readings, "2025-04-30 00:00:00", 24).collect()
    assert [(r["location"], r["silent_hours"]) for r in found] == [("A", 24.5)]


def test_country_coverage_by_hand(spark):
    """Made-up readings; unnamed stations and cities aren't counted as one."""
    from aqflow.operators.series import country_coverage
    rows = [("US", 1, "A", "x"), ("US", 1, "A", "x"), ("US", 1, "A", "y"), ("US", 1, "B", "x"),
            ("US", 1, "B", None), ("US", 1, None, "x"), ("US", 2, None, None), ("FR", 1, "A", "x")]
    found = country_coverage(spark.createDataFrame(
        rows, "country string, day int, city string, location string")).collect()
    assert {tuple(row) for row in found} == {
        ("US", 1, 3, 2, 6), ("US", 2, 0, 0, 1), ("FR", 1, 1, 1, 1)}
