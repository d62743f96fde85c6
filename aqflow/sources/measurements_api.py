"""Fetch historical measurements from the API, one Spark task for each slice of time."""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections.abc import Iterator
from urllib.parse import quote, urlencode
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from aqflow.schemas import API_RESPONSES

TIME_FORMAT = "%Y-%m-%dT%H:%M:%S"


class TimeSlice(InputPartition):
    """The part of the wanted time that one task fetches; empty bounds are open."""

    def __init__(self, number: int, date_from: str, date_to: str):
        self.number, self.date_from, self.date_to = number, date_from, date_to


def time_slices(date_from: str, date_to: str, hours: float) -> list[TimeSlice]:
    """Slices that cover the time from one bound to the other, both included, once.

    The API includes readings exactly on either bound, so a slice ends a second
    before the next one starts.  A time that is open on one side is one slice.
    """
    if not (date_from and date_to):
        return [TimeSlice(0, date_from, date_to)]
    start, end = (dt.datetime.strptime(text, TIME_FORMAT) for text in (date_from, date_to))
    step, slices = dt.timedelta(hours=hours), []
    while start <= end:
        last = min(start + step - dt.timedelta(seconds=1), end)
        slices.append(TimeSlice(len(slices), start.strftime(TIME_FORMAT), last.strftime(TIME_FORMAT)))
        start += step
    return slices


def page_url(url: str, filters: dict[str, str | int]) -> str:
    """The address of one page.

    Names in braces are filled in; without any, the filters become the query string,
    in which empty ones are left out.
    """
    if "{" in url:
        return url.format(**{name: quote(str(value), safe="") for name, value in filters.items()})
    return f"{url}?{urlencode({name: value for name, value in filters.items() if value != ''})}"


class MeasurementsReader(DataSourceReader):
    """Reads page after page of a slice until one isn't full."""

    def __init__(self, options: dict[str, str]):
        self.options = options

    def partitions(self) -> list[TimeSlice]:
        return time_slices(self.options.get("date_from", ""), self.options.get("date_to", ""),
                           float(self.options.get("slice_hours", 24)))

    def read(self, partition: TimeSlice) -> Iterator[tuple]:
        country, parameter = self.options.get("country", ""), self.options.get("parameter", "")
        page_size, page = int(self.options.get("page_size", 10_000)), 0
        full = True
        while full:
            page += 1
            address = page_url(self.options["url"], {
                "country": country, "parameter": parameter, "date_from": partition.date_from,
                "date_to": partition.date_to, "page": page, "limit": page_size, "format": "csv"})
            # An error status or a page that can't be read fails the task, and in the end the job.
            with urlopen(address, timeout=120) as response:
                body = response.read().decode("utf-8")
            yield (partition.number << 32 | page, country, parameter, partition.date_from, partition.date_to,
                   page, dt.datetime.now(dt.timezone.utc), 200, body)
            full = sum(1 for record in csv.reader(io.StringIO(body, newline="")) if record) > page_size


class MeasurementsApi(DataSource):
    """Spark data source ``measurements_api``; options as in ``fetch_pages``."""

    @classmethod
    def name(cls) -> str:
        return "measurements_api"

    def schema(self) -> StructType:
        return API_RESPONSES

    def reader(self, schema: StructType) -> MeasurementsReader:
        return MeasurementsReader(dict(self.options))


def fetch_pages(spark: SparkSession, url: str, country: str = "", parameter: str = "", date_from: str = "",
                date_to: str = "", slice_hours: float = 24, page_size: int = 10_000) -> DataFrame:
    """Pages of measurements as CSV text, in the shape that ``api_backfill`` reads.

    Empty filters are omitted.  With both dates (``yyyy-mm-ddThh:mm:ss``, included) the
    time is cut into slices that are fetched in parallel.  Write the result before using
    it more than once, or it is fetched each time.
    """
    spark.dataSource.register(MeasurementsApi)
    return spark.read.format("measurements_api").options(
        url=url, country=country, parameter=parameter, date_from=date_from, date_to=date_to,
        slice_hours=slice_hours, page_size=page_size).load()
