"""Fetching pages in slices of time, from made-up files, and reading exported CSV files."""

from __future__ import annotations

import pytest
from pyspark.errors import PythonException
from aqflow.sources.measurements_api import fetch_pages, page_url, time_slices

HEADER = "location,city,country,utc,local,parameter,value,unit,latitude,longitude\n"


def record(station, utc, value):
    return f'"{station}",Ansby,US,{utc},{utc},pm25,{value},µg/m³,1.5,2.5\n'


def test_slices_cover_the_time_once():
    slices = time_slices("2025-03-01T00:00:00", "2025-03-03T00:00:00", 24)
    assert [(s.date_from, s.date_to) for s in slices] == [
        ("2025-03-01T00:00:00", "2025-03-01T23:59:59"), ("2025-03-02T00:00:00", "2025-03-02T23:59:59"),
        ("2025-03-03T00:00:00", "2025-03-03T00:00:00")]
    assert [(s.date_from, s.date_to) for s in time_slices("", "2025-03-03T00:00:00", 24)] == [
        ("", "2025-03-03T00:00:00")]


def test_empty_filters_are_left_out():
    assert page_url("https://host/v1", {"country": "US", "parameter": "", "page": 1}) == "https://host/v1?country=US&page=1"


@pytest.fixture
def pages(workdir):
    """Two days: the first has a full page and a short one, the second a short one."""
    files = {"2025-03-01T00:00:00-1": [record("A", "2025-03-01T00:00:00Z", 1), record("B, \"\"x\"\"\nC", "2025-03-01T05:00:00Z", 2)],
             "2025-03-01T00:00:00-2": [record("A", "2025-03-01T23:59:59Z", 3)],
             "2025-03-02T00:00:00-1": [record("A", "2025-03-02T00:00:00Z", 4)]}
    for name, records in files.items():
        with open(f"{workdir}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(HEADER + "".join(records))
    return f"file://{workdir}/{{date_from}}-{{page}}.csv"


def test_a_missing_page_fails_the_job(spark, pages):
    with pytest.raises(PythonException):
        fetch_pages(spark, pages, date_from="2025-03-01T00:00:00", date_to="2025-03-05T00:00:00", page_size=2).collect()
