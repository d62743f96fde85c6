"""Approximate summaries within their bounds, and the forecast against a brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np

from aqflow.operators.approx import approx_city_percentiles, approx_distinct_stations, \
    approx_heavy_cities
from aqflow.operators.forecast import next_day_peak_forecast
from aqflow.plans import jobs


def _readings(spark, data_root):
    return jobs.stored_readings(spark, f"{data_root}/sf0.01")


def test_percentiles_within_rank_bound(spark, data_root):
    readings = _readings(spark, data_root)
    values = defaultdict(list)
    for r in readings.select("country", "city", "value").collect():
        values[(r["country"], r["city"])].append(r["value"])
    got = approx_city_percentiles(readings).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r["country"], r["city"])])
        n = len(vals)
        assert r["readings"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "the estimate is one of the values"
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_distinct_stations_within_five_percent(spark, data_root):
    readings = _readings(spark, data_root)
    exact = defaultdict(set)
    for r in readings.select("country", "day", "city", "location").collect():
        exact[(r["country"], r["day"])].add((r["city"], r["location"]))
    got = approx_distinct_stations(readings).collect()
    assert len(got) == len(exact)
    for r in got:
        n = len(exact[(r["country"], r["day"])])
        assert abs(r["stations"] - n) <= 0.05 * n


def test_heavy_cities_match_brute_force(spark, data_root):
    readings = jobs.parse_readings_job(spark, f"{data_root}/sf0.001")
    counts = defaultdict(int)
    rows = readings.select("country", "city").collect()
    for r in rows:
        counts[(r["country"], r["city"])] += 1
    total = len(rows)
    got = {(r["country"], r["city"]): r["approx_count"]
           for r in approx_heavy_cities(readings).collect()}
    must = {k for k, c in counts.items() if c >= 0.01 * total}
    may = {k for k, c in counts.items() if c >= 0.009 * total}
    assert must <= set(got) <= may
    for k, c in got.items():
        assert abs(c - counts[k]) <= 0.001 * total


def _brute_force_forecast(daily, window=7, weight=0.5):
    """Same forecast in numpy from {(place): {day: max}}."""
    out = {}
    for place, days in daily.items():
        last = max(days)
        recent = {d: m for d, m in days.items() if d > last - dt.timedelta(days=window)}
        xs = np.array([(d - dt.date(1970, 1, 1)).days for d in recent], dtype=float)
        ys = np.array(list(recent.values()))
        mean = ys.mean()
        if len(xs) < 2 or np.all(xs == xs[0]):
            value = mean
        else:
            slope, intercept = np.polyfit(xs, ys, 1)
            nxt = (last + dt.timedelta(days=1) - dt.date(1970, 1, 1)).days
            value = weight * (intercept + slope * nxt) + (1 - weight) * mean
        out[place] = (last + dt.timedelta(days=1), max(value, 0.0))
    return out


def test_forecast_matches_brute_force_and_holds_out(spark, data_root):
    readings = _readings(spark, data_root)
    daily = defaultdict(dict)
    for r in readings.groupBy("country", "city", "day").agg({"value": "max"}).collect():
        daily[(r["country"], r["city"])][r["day"]] = max(r["max(value)"], 0.0)
    expected = _brute_force_forecast(daily)
    got = {(r["country"], r["city"]): (r["forecast_day"], r["forecast_max"])
           for r in next_day_peak_forecast(readings).collect()}
    assert set(got) == set(expected)
    for place, (day, value) in got.items():
        assert day == expected[place][0]
        assert abs(value - expected[place][1]) <= 1e-6 * max(1.0, abs(value))

    # Held out: forecasting each place's last day from the days before it.
    last_day = max(max(days) for days in daily.values())
    held = {(r["country"], r["city"]): r["forecast_max"]
            for r in next_day_peak_forecast(readings, before=str(last_day)).collect()
            if r["forecast_day"] == last_day}
    actual = {p: days[last_day] for p, days in daily.items() if last_day in days}
    common = set(held) & set(actual)
    assert common
    errors = [abs(held[p] - actual[p]) for p in common]
    assert all(np.isfinite(errors))
