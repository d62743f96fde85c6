"""Air-quality index from PM2.5 backfill, by hand-written rows and plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from aqflow.functions.bands import PM25_INDEX, pm25_index
from aqflow.operators.backfill import pm25_daily_index, pm25_nowcast
from aqflow.plans import jobs

FIELDS = ("location string, city string, country string, utc string, local string, parameter string, "
          "value string, unit string, latitude string, longitude string")


def readings(spark, *rows):
    """Made-up distinct readings of one city: (station, utc, value[, parameter[, unit]])."""
    return spark.createDataFrame(
        [(row[0], "Ansby", "US", row[1], "", *(row[3:4] or ["pm25"]), row[2], *(row[4:5] or ["µg/m³"]), "", "")
         for row in rows], FIELDS)


def index(mean):
    """The index in exact fractions."""
    if mean > 1e6:
        return None
    cut = Decimal(repr(mean)).quantize(Decimal("0.000001"), ROUND_HALF_UP).quantize(Decimal("0.1"), ROUND_DOWN)
    for low, high, first, last in PM25_INDEX:
        if cut * 10 <= high:
            return int(first + Fraction(last - first) * (Fraction(cut) * 10 - low) / (high - low) + Fraction(1, 2))
    return None


@pytest.mark.parametrize("mean, expected", [
    (0.0, 0), (0.6, 3), (12.05, 50), (12.1, 51), (35.4, 100), (35.49, 100), (35.5, 101), (55.4, 150), (150.5, 201),
    (250.4, 300), (500.4, 500), (500.49, 500), (500.5, None), (1e300, None), (12.0999996, 51), (0.0999994, 0)])
def test_index_of_a_mean(spark, mean, expected):
    assert spark.range(1).select(pm25_index(F.lit(mean))).first()[0] == expected == index(mean)


def test_daily_index(spark):
    rows = readings(
        spark, ("A", "2025-03-01T10:00:00Z", "0.5"), ("A", "2025-03-01T23:30:00-05:00", " 0.7 "),
        ("A", "2025-03-02T00:00:00Z", "600"), ("", "2025-03-01T10:00:00Z", "35.5"),
        ("A", "2025-03-01T11:00:00Z", "-1"), ("A", "2025-03-01T11:00:00Z", "abc"), ("A", "no time", "9"),
        ("A", "2025-03-01T11:00:00Z", "9", "pm10"), ("A", "2025-03-01T11:00:00Z", "9", "pm25", "ppm"))
    got = {(r.location, r.day.day): (r.readings, round(r.avg_value, 9), r["index"], r.band)
           for r in pm25_daily_index(rows).collect()}
    assert got == {("A", 1): (2, 0.6, 3, "Good"), ("A", 2): (1, 600.0, None, None),
                   ("", 1): (1, 35.5, 101, "Unhealthy for Sensitive Groups")}


def test_nowcast_rows(spark):
    """Two hours with 40 and 10: the weight is at least one half; the gap after them still has a row."""
    rows = readings(spark, ("A", "2025-03-01T10:10:00Z", "30"), ("A", "2025-03-01T10:50:00Z", "50"),
                    ("A", "2025-03-01T11:00:00Z", "10"), ("B", "2025-03-01T10:00:00Z", "5"))
    got = {(r.location, r.hour.hour): (r.hours, r.nowcast) for r in pm25_nowcast(rows).collect()}
    assert got == {("A", 11): (2, pytest.approx((10 + 40 / 2) / 1.5)),
                   ("A", 12): (2, pytest.approx((10 / 2 + 40 / 4) / 0.75))}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nowcast_and_index_equal_plain_python(spark, data_root, folder):
    distinct = jobs.api_reading_dedup_job(spark, f"{data_root}/{folder}")
    hourly, daily = defaultdict(list), defaultdict(list)
    from aqflow.operators.backfill import pm25_readings
    for r in pm25_readings(distinct).collect():
        station = (r.country, r.city, r.location)
        hourly[station, r.time.replace(minute=0, second=0)].append(r.v)
        daily[station, r.day].append(r.v)
    got = {((r.country, r.city, r.location), r.day): r["index"]
           for r in jobs.pm25_daily_index_job(spark, f"{data_root}/{folder}").collect()}
    assert got == {key: index(sum(values) / len(values)) for key, values in daily.items()}

    means = {key: sum(values) / len(values) for key, values in hourly.items()}
    expected = {}
    for station, start in means:
        for later in range(12):
            hour = start + dt.timedelta(hours=later)
            seen = [(age, means[station, hour - dt.timedelta(hours=age)]) for age in range(12)
                    if (station, hour - dt.timedelta(hours=age)) in means]
            if sum(age < 3 for age, _ in seen) >= 2:
                low, high = min(m for _, m in seen), max(m for _, m in seen)
                w = max(0.5, low / high) if high else 1.0
                expected[station, hour] = (len(seen), sum(w ** a * m for a, m in seen) / sum(w ** a for a, _ in seen))
    rows = jobs.pm25_nowcast_job(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        hours, nowcast = expected[(r.country, r.city, r.location), r.hour]
        assert (r.hours, r.nowcast) == (hours, pytest.approx(nowcast))
        assert r["index"] == index(r.nowcast)
