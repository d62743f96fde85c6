"""Wire-line parsing: golden lines, reasons, and round-trip properties."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aqflow.functions.wire import wire_line
from aqflow.operators.ingest import judge_lines, with_row_key

T = "\t"

# Golden lines: (line, expected timestamp or reason, expected value).
GOLDEN = [
    (T.join(["US", "Detroit", "2020-01-15T10:00:00.000Z", "12.5", "DET POLICE 4TH", "42.3",
             "-83.1"]), dt.datetime(2020, 1, 15, 10, 0, 0), 12.5),
    (T.join(["US", "Los Angeles", "2020-01-15T10:00:07.999Z", "80", "Main St", "34.1",
             "-118.2", "-118.2"]), dt.datetime(2020, 1, 15, 10, 0, 7), 80.0),
    (T.join(["US", "Fairfield", "2020-01-15T10:00:00-05:00", "7"]),
     dt.datetime(2020, 1, 15, 10, 0, 0), 7.0),
    (T.join(["GB", "London", "2020-01-15T10:00Z", "-999", "Camden"]),
     dt.datetime(2020, 1, 15, 10, 0, 0), -999.0),
    (T.join(["FR", "Paris", "2020-01-15T10:00:00+01:00[Europe/Paris]", "1e2", "", "48.9"]),
     dt.datetime(2020, 1, 15, 10, 0, 0), 100.0),
    (T.join(["US", "", "2020-01-15T11:00:00Z", "3"]), dt.datetime(2020, 1, 15, 11, 0, 0), 3.0),
    (T.join(["US", "Detroit", "2020-01-15T10:00:00Z"]), "too_few_fields", None),
    (T.join(["US", "Detroit", "2020-01-15T10:00:00Z", "", ""]), "too_few_fields", None),
    ("", "too_few_fields", None),
    (T.join(["US", "Detroit", "2020-01-15T10:00:00", "5"]), "bad_timestamp", None),
    (T.join(["US", "Detroit", "2020-02-30T10:00:00Z", "5"]), "bad_timestamp", None),
    (T.join(["US", "Detroit", "2020-01-15t10:00:00z", "5"]), "bad_timestamp", None),
    (T.join(["US", "Detroit", "2020-01-15 10:00:00Z", "5"]), "bad_timestamp", None),
    (T.join(["US", "Detroit", "2020-01-15T12:00:00Z", "abc"]), "bad_value", None),
    (T.join(["US", "Detroit", "2020-01-15T13:00:00Z", "", "Main St"]), "bad_value", None),
    (T.join(["US", "Detroit", "2020-01-15T14:00:00Z", "NaN"]), "bad_value", None),
    (T.join(["US", "Detroit", "2020-01-15T14:00:00Z", "Infinity"]), "bad_value", None),
    (T.join(["US", "Detroit", "2020-01-15T14:00:00Z", "12,5"]), "bad_value", None),
    (T.join(["US", "Detroit", "2020-01-15T14:00:00Z", " 7.5 "]),
     dt.datetime(2020, 1, 15, 14, 0, 0), 7.5),
]


def _judge(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    return {r["i"]: r for r in judge_lines(df).collect()}


def test_golden_lines(spark):
    got = _judge(spark, [g[0] for g in GOLDEN])
    for i, (_, expected, value) in enumerate(GOLDEN):
        row = got[i]
        if isinstance(expected, str):
            assert row["reason"] == expected, GOLDEN[i][0]
        else:
            assert row["reason"] is None, GOLDEN[i][0]
            assert row["timestamp"] == expected
            assert row["value"] == value


def test_null_line_has_too_few_fields(spark):
    df = spark.createDataFrame([(0, None)], "i int, line string")
    assert judge_lines(df).first()["reason"] == "too_few_fields"


def test_fields_and_defaults(spark):
    got = _judge(spark, [GOLDEN[0][0], GOLDEN[2][0], GOLDEN[4][0]])
    first = got[0]
    assert (first["country"], first["city"], first["location"]) == ("US", "Detroit",
                                                                    "DET POLICE 4TH")
    assert (first["latitude"], first["longitude"]) == (42.3, -83.1)
    four = got[1]
    assert four["location"] == "" and four["latitude"] is None and four["longitude"] is None
    paris = got[2]
    assert paris["location"] == "" and paris["latitude"] == 48.9 and paris["longitude"] is None


def test_row_key_removes_spaces_only(spark):
    df = spark.createDataFrame(
        [("US", "Los Angeles", dt.datetime(2020, 1, 14, 9, 0, 0)),
         ("US", "LosAngeles", dt.datetime(2020, 1, 14, 9, 0, 0)),
         ("ES", "Cádiz Bay", dt.datetime(2020, 1, 14, 9, 0, 5))],
        "country string, city string, timestamp timestamp_ntz")
    keys = [r["row_key"] for r in with_row_key(df).orderBy("city").collect()]
    assert keys == ["ES|CádizBay|20200114-090005-000", "US|LosAngeles|20200114-090000-000",
                    "US|LosAngeles|20200114-090000-000"]


_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"),
                max_size=12)


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(st.tuples(
    st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ", min_size=1, max_size=3), _text,
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)),
    st.floats(allow_nan=False, allow_infinity=False, width=32), _text), min_size=1,
    max_size=8))
def test_encode_then_parse_round_trip(spark, rows):
    """Wire fields joined by the encoder parse back to the same reading."""
    data = [(c, city, ts.replace(microsecond=0).isoformat() + "Z", repr(float(v)), loc)
            for c, city, ts, v, loc in rows]
    df = spark.createDataFrame(data, "country string, city string, date_utc string, "
                                     "value string, location string")
    encoded = df.select(wire_line(*[F.col(c) for c in
                                    ["country", "city", "date_utc", "value", "location"]])
                        .alias("line"), "country", "city", "location", "value")
    judged = judge_lines(encoded.select("line", F.col("country").alias("c0"),
                                        F.col("city").alias("c1"),
                                        F.col("location").alias("c4"),
                                        F.col("value").alias("v"))).collect()
    for r in judged:
        clean_city = r["c1"].replace("\t", " ").replace("\r", " ").replace("\n", " ")
        clean_loc = r["c4"].replace("\t", " ").replace("\r", " ").replace("\n", " ")
        assert r["reason"] is None
        assert r["country"] == r["c0"]
        assert r["city"] == clean_city
        assert r["location"] == clean_loc
        assert r["value"] == float(r["v"])


def test_accepted_plus_rejected_is_everything(spark, data_root):
    from aqflow.plans import jobs
    folder = f"{data_root}/sf0.001"
    total = spark.read.parquet(f"{folder}/broker_records.parquet").count()
    accepted = jobs.parse_readings_job(spark, folder).count()
    rejected = jobs.reject_malformed_job(spark, folder).count()
    assert accepted + rejected == total
