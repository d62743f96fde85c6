"""Backfill CSV pages, push notifications, landing and topic messages."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
from aqflow.sinks.text import land_lines, read_landed, wire_lines
from aqflow.sources.notifications import FEED_COUNTRIES, filter_countries, flatten_notifications

HEADER = "location,city,country,utc,local,parameter,value,unit,latitude,longitude"
BODY = "\n".join([
    HEADER,
    "DET POLICE 4TH,Detroit,US,2020-01-15T10:00:00.000Z,2020-01-15T05:00:00-05:00,pm25,12.5,"
    "ug/m3,42.3,-83.1",
    '"Pier ""B""","Portland, OR",US,2020-01-16T10:00:00.000Z,2020-01-16T02:00:00-08:00,pm10,'
    '30,ug/m3,,',
    "Camden,London,GB,2020-02-02T00:00:00.000Z,2020-02-02T00:00:00+00:00,pm25,9,ug/m3,51.5,-0.1",
    '"Two\nlines",Detroit,US,2020-01-31T23:59:59.500Z,x,pm25,1,ug/m3,1,2',
]) + "\n"
FETCHED = dt.datetime(2020, 3, 1, 12, 0, 0)


def _responses(spark):
    rows = [
        (1, "US", "pm25", "", "", 1, FETCHED, 200, BODY),
        (2, "US", "pm25", "", "", 2, FETCHED, 200, HEADER + "\n"),
        (3, "US", "pm25", "", "", 3, FETCHED, 429, "Too Many Requests"),
    ]
    return spark.createDataFrame(rows, "request_id bigint, country string, parameter string, "
                                       "date_from string, date_to string, page int, "
                                       "fetched_at timestamp, status int, body string")


def _envelope(records):
    return json.dumps({"Records": [
        {"Sns": {"MessageAttributes": {k: {"Type": "String", "Value": v}
                                       for k, v in attrs.items()}}}
        for attrs in records]})


def _notifications(spark):
    full = {"country": "US", "city": "Detroit", "date_utc": "2020-01-15T10:00:00.000Z",
            "value": "12.5", "location": "DET POLICE 4TH", "latitude": "42.3",
            "longitude": "-83.1", "parameter": "pm25"}
    missing = {k: v for k, v in full.items() if k != "latitude"}
    nulled = json.dumps({"Records": [{"Sns": {"MessageAttributes": {
        "country": {"Value": "US"}, "city": {"Value": None}}}}]})
    rows = [
        ("m1", FETCHED, _envelope([full])),
        ("m2", FETCHED, _envelope([dict(full, country="GB"), dict(full, country="us")])),
        ("m3", FETCHED, _envelope([missing, dict(full, city="Tab\tCity")])),
        ("m4", FETCHED, '{"Records": [{"Sns": '),  # truncated on purpose
        ("m5", FETCHED, nulled),
        ("m1", FETCHED, _envelope([full])),
    ]
    return spark.createDataFrame(rows, "message_id string, received_at timestamp, payload string")


def test_flatten_every_record(spark):
    flat = flatten_notifications(_notifications(spark)).collect()
    assert len(flat) == 7
    by_id = {}
    for r in flat:
        by_id.setdefault(r["message_id"], []).append(r)
    assert sorted(r["record_index"] for r in by_id["m2"]) == [0, 1]
    assert "m4" not in by_id
    m3 = sorted(by_id["m3"], key=lambda r: r["record_index"])
    assert m3[0]["latitude"] == "" and m3[0]["longitude"] == "-83.1"
    assert by_id["m5"][0]["city"] == "" and by_id["m5"][0]["value"] == ""


def test_country_filters_are_exact(spark):
    flat = flatten_notifications(_notifications(spark))
    us = [r["country"] for r in filter_countries(flat, ["US"]).collect()]
    assert us and set(us) == {"US"}
    listed = {r["country"] for r in filter_countries(flat, FEED_COUNTRIES).collect()}
    assert listed == {"US", "GB"}


def test_landing_round_trip(spark, workdir):
    lines = wire_lines(flatten_notifications(_notifications(spark)))
    expected = sorted((r["country"], r["city"], r["line"]) for r in lines.collect())
    land_lines(lines, f"{workdir}/landing")
    got = sorted(tuple(r) for r in read_landed(spark, f"{workdir}/landing").collect())
    assert got == expected
    tab_city = [line for _, _, line in got if "Tab City" in line]
    assert tab_city and tab_city[0].count("\t") == 6
    # Appending again adds files without replacing any.
    land_lines(lines, f"{workdir}/landing")
    assert read_landed(spark, f"{workdir}/landing").count() == 2 * len(expected)
