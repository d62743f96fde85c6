"""Storage keys and write order.

The default key is country, city and the reading's second, spaces removed from
the names.  Two stations of one city reporting in the same second therefore
share a key, as do ``Ash Hollow`` and ``AshHollow``; ``station_row_key`` adds
the location to keep stations apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aqflow.schemas import WRITE_ORDER

KEY_TIME_FORMAT = "yyyyMMdd-HHmmss-SSS"


def key_part(text: Column) -> Column:
    """A name as it appears in a key: every U+0020 space removed."""
    return F.translate(F.coalesce(text, F.lit("")), " ", "")


def row_key(country: Column, city: Column, timestamp: Column) -> Column:
    return F.concat_ws("|", key_part(country), key_part(city),
                       F.date_format(timestamp, KEY_TIME_FORMAT))


def station_row_key(country: Column, city: Column, location: Column,
                    timestamp: Column) -> Column:
    return F.concat_ws("|", key_part(country), key_part(city), key_part(location),
                       F.date_format(timestamp, KEY_TIME_FORMAT))


# Rank of each source when arrival times are equal.
SOURCE_STORED = -1
SOURCE_BROKER = 0
SOURCE_FILE = 1
SOURCE_NOTIFICATION = 2
SOURCE_PAGE = 3
SOURCE_RANKS = {"broker": SOURCE_BROKER, "file": SOURCE_FILE, "notification": SOURCE_NOTIFICATION,
                "page": SOURCE_PAGE}

_OLDEST = "1900-01-01 00:00:00"


def write_order(arrival: Column, source: int, n1: Column | None = None,
                s1: Column | None = None, n2: Column | None = None) -> Column:
    """Struct that sorts writes: later arrival, then source rank, then position."""
    order = F.struct(
        arrival.cast("timestamp").alias("arrival"),
        F.lit(source).cast("int").alias("source"),
        (n1 if n1 is not None else F.lit(0)).cast("bigint").alias("n1"),
        (s1 if s1 is not None else F.lit("")).cast("string").alias("s1"),
        (n2 if n2 is not None else F.lit(0)).cast("bigint").alias("n2"),
    )
    return order.cast(WRITE_ORDER)


def stored_order() -> Column:
    """Write order of rows already in the table: older than any new write."""
    return write_order(F.lit(_OLDEST).cast("timestamp"), SOURCE_STORED)


def broker_order(timestamp: Column, partition: Column, offset: Column) -> Column:
    return write_order(timestamp, SOURCE_BROKER, n1=partition, n2=offset)


def file_order(modified: Column, path: Column, line_no: Column) -> Column:
    return write_order(modified, SOURCE_FILE, s1=path, n2=line_no)


def notification_order(received_at: Column, message_id: Column, record_index: Column) -> Column:
    return write_order(received_at, SOURCE_NOTIFICATION, s1=message_id, n2=record_index)


def page_order(fetched_at: Column, request_id: Column, row_no: Column) -> Column:
    return write_order(fetched_at, SOURCE_PAGE, n1=request_id, n2=row_no)
