"""Archives of landed objects against splitting the bytes in plain Python."""

from __future__ import annotations

import datetime as dt
import re
from itertools import groupby

import pandas as pd
import pytest

from aqflow.plans.archive import archive_objects
from aqflow.schemas import LANDED_OBJECTS
from aqflow.sources.tables import read_table


def split(content):
    content = bytes(content).removeprefix(b"\xef\xbb\xbf")
    lines = re.split(rb"\r\n|\n|\r", content)
    return (lines[:-1] if lines[-1] == b"" else lines) if content else []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_archive_keeps_every_byte_in_order(spark, data_root, workdir, folder):
    objects = read_table(spark, f"{data_root}/{folder}", "landed_objects")
    lines = archive_objects(objects.repartition(5), f"{workdir}/archive", f"{workdir}/work")
    table = pd.read_parquet(f"{data_root}/{folder}/landed_objects.parquet")
    table["bytes"] = table["path"].str.encode("utf-8")
    expected = {}
    for row in table.sort_values(["modified", "bytes"]).itertuples():
        expected.setdefault(row.modified.date(), []).extend(split(row.content))
    got = sorted((r["day"], r["position"], bytes(r["line"])) for r in lines.collect())
    assert got == [(day, at + 1, line) for day in sorted(expected) for at, line in enumerate(expected[day])]
    day = max(expected, key=lambda d: len(expected[d]))
    written = spark.read.format("binaryFile").load(f"{workdir}/archive/day={day}").orderBy("path").collect()
    assert b"".join(bytes(f["content"]) for f in written) == b"".join(line + b"\n" for line in expected[day])


def test_odd_objects(spark, workdir):
    contents = [b"", b"\xef\xbb\xbf", b"\n", b"a\r\rb\r\n\n", b"\xef\xbb\xbfx\xc3", b"\xe2\x80\xa8\xc2\x85", None]
    rows = [(f"p{at}", dt.datetime(2025, 3, 1), content) for at, content in enumerate(contents)]
    lines = archive_objects(spark.createDataFrame(rows, LANDED_OBJECTS), f"{workdir}/archive", f"{workdir}/work")
    assert [bytes(r["line"]) for r in lines.orderBy("position").collect()] == [
        line for content in contents for line in split(content or b"")]
