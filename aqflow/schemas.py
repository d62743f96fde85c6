"""Fixed schemas of the raw feeds, the keyed table and the shared frames.

Nothing is inferred from data: every reader states its schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of a reading, in the order reports expose them.
READING_FIELDS = ["country", "city", "location", "latitude", "longitude", "value", "timestamp"]

# The seven wire fields, in the order of a tab-separated wire line.
WIRE_FIELDS = ["country", "city", "date_utc", "value", "location", "latitude", "longitude"]

# Columns of the keyed table as users see it.
STORED_COLUMNS = ["row_key", "country", "city", "location", "latitude", "longitude",
                  "value", "timestamp", "day"]

# Order of a write: arrival time, source rank, then the source's own position.
# n1/s1/n2 hold (partition, "", offset) for the topic, (0, path, line_no) for
# files, (0, message_id, record_index) for notifications and
# (request_id, "", row_no) for API pages.  Stored rows are older than any.
WRITE_ORDER = T.StructType([
    T.StructField("arrival", T.TimestampType()),
    T.StructField("source", T.IntegerType()),
    T.StructField("n1", T.LongType()),
    T.StructField("s1", T.StringType()),
    T.StructField("n2", T.LongType()),
])

READING = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

# Physical schema of the keyed table: reading fields, key, write order, day.
STORE = T.StructType(
    [T.StructField("row_key", T.StringType())]
    + list(READING.fields)
    + [T.StructField("write_order", WRITE_ORDER),
       T.StructField("day", T.DateType())]
)

# Spark's Kafka source schema; the topic table has the same shape.
KAFKA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LANDED_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

LANDED_OBJECTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

NOTIFICATIONS = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("date_from", T.StringType()),
    T.StructField("date_to", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The old keyed table: every cell is text.
TEXT_STORE = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["row_key", "country", "city", "location", "latitude", "longitude",
                 "value", "timestamp"]
])

KEY_LIST = T.StructType([T.StructField("row_key", T.StringType())])

# Header of a measurements API CSV page, in column order.
API_CSV_FIELDS = ["location", "city", "country", "utc", "local", "parameter", "value",
                  "unit", "latitude", "longitude"]

# Envelope of a push notification, as far as it is read.
NOTIFICATION_ENVELOPE = T.StructType([
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("Sns", T.StructType([
            T.StructField("MessageAttributes", T.MapType(
                T.StringType(),
                T.StructType([T.StructField("Value", T.StringType())]))),
        ])),
    ]))),
])
