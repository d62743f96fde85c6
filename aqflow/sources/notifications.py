"""Push notifications: flatten envelopes into wire fields, filter countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqflow.schemas import NOTIFICATION_ENVELOPE, WIRE_FIELDS

# Countries the push feed defines; its active filter keeps only "US".
FEED_COUNTRIES = ["CN", "IN", "US", "ES", "FR", "PL", "TW", "GB", "CZ", "CL", "NL", "AU",
                  "CA", "PT", "SK", "TH"]
ACTIVE_COUNTRIES = ["US"]


def flatten_notifications(notifications: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of every envelope, with the seven wire fields as text.

    A payload that is not valid JSON or has no ``Records`` array gives no rows.
    A missing attribute or a null ``Value`` gives an empty string; the fields
    are then judged by the line parser like any other feed.
    """
    keep = keep if keep is not None else ["message_id", "received_at"]
    # In an array, text after the object or a second object shows up as an error
    # or a second element; on its own the parser would stop after the first.
    found = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), T.ArrayType(
        NOTIFICATION_ENVELOPE), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    envelope = F.when(F.size(found) == 1, F.get(found, F.lit(0)))
    records = (notifications
               .select(*keep, F.posexplode(envelope["Records"]).alias("record_index", "_r")))
    attrs = F.col("_r.Sns.MessageAttributes")
    return records.select(
        *keep, F.col("record_index").cast("int").alias("record_index"),
        *[F.coalesce(F.try_element_at(attrs, F.lit(name))["Value"], F.lit("")).alias(name)
          for name in WIRE_FIELDS])


def filter_countries(flat: DataFrame, countries=tuple(ACTIVE_COUNTRIES)) -> DataFrame:
    """Keep records whose country is listed: exact, case-sensitive, untrimmed."""
    return flat.where(F.col("country").isin(*countries))
