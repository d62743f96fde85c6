"""Independent SQL statements of what the jobs in ``jobs`` return.

Each constant is a standalone DuckDB query over the feed tables registered as
views under their own names (``broker_records``, ``keyed_store``, ...).  They
restate the rules from scratch, row by row in plain SQL, so that tests can
compare the Spark plans with a second, separately written answer.
"""

from __future__ import annotations

# Finite decimal number with optional white space; group 1 is the number.
_NUM = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
# Accepted date_utc; group 1 up to minutes, group 2 the seconds.
_ISO = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(?:(:\d{2})(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$"


def _mean(expr: str) -> str:
    return f"avg({expr})"


def _num(expr: str) -> str:
    return (f"(CASE WHEN regexp_matches({expr}, '{_NUM}') AND "
            f"isfinite(TRY_CAST(regexp_extract({expr}, '{_NUM}', 1) AS DOUBLE)) "
            f"THEN TRY_CAST(regexp_extract({expr}, '{_NUM}', 1) AS DOUBLE) END)")


def _iso(expr: str) -> str:
    return (f"(CASE WHEN regexp_matches({expr}, '{_ISO}') THEN TRY_CAST("
            f"regexp_extract({expr}, '{_ISO}', 1) || "
            f"coalesce(nullif(regexp_extract({expr}, '{_ISO}', 2), ''), ':00') AS TIMESTAMP) END)")


STORED = f"""
stored AS (
  SELECT row_key, country, city, location,
         {_num('latitude')} AS latitude, {_num('longitude')} AS longitude,
         {_num('value')} AS value,
         TRY_CAST("timestamp" AS TIMESTAMP) AS "timestamp",
         CAST(TRY_CAST("timestamp" AS TIMESTAMP) AS DATE) AS day
  FROM keyed_store),
readings AS (SELECT * FROM stored WHERE value IS NOT NULL)"""

JUDGED = f"""
split AS (
  SELECT "partition", "offset", "timestamp" AS arrival, decode(value) AS line,
         string_split(regexp_replace(decode(value), '\\t+$', ''), chr(9)) AS a
  FROM broker_records),
fields AS (
  SELECT *, {_iso('a[3]')} AS ts, {_num('a[4]')} AS num FROM split),
judged AS (
  SELECT "partition", "offset", arrival, line,
         CASE WHEN len(a) < 4 THEN 'too_few_fields'
              WHEN ts IS NULL THEN 'bad_timestamp'
              WHEN num IS NULL THEN 'bad_value' END AS reason,
         a[1] AS country, a[2] AS city, coalesce(a[5], '') AS location,
         {_num('a[6]')} AS latitude, {_num('a[7]')} AS longitude,
         num AS value, ts AS "timestamp"
  FROM fields),
parsed AS (SELECT * FROM judged WHERE reason IS NULL),
keyed AS (
  SELECT *, replace(country, ' ', '') || '|' || replace(city, ' ', '') || '|'
            || strftime("timestamp", '%Y%m%d-%H%M%S') || '-000' AS row_key,
         CAST("timestamp" AS DATE) AS day
  FROM parsed),
latest AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY row_key
                             ORDER BY arrival DESC, "partition" DESC, "offset" DESC) = 1)"""

_TIES = ("country ASC NULLS LAST, city ASC NULLS LAST, \"timestamp\" ASC NULLS LAST, "
         "location ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST")
_SEVEN = 'country, city, location, latitude, longitude, value, "timestamp"'
_BAND = """CASE WHEN value < 0 OR value > 500 OR value IS NULL THEN NULL
     WHEN value <= 50 THEN 'Good' WHEN value <= 100 THEN 'Moderate'
     WHEN value <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN value <= 200 THEN 'Unhealthy'
     WHEN value <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END"""

TABLE_SCAN_SQL = f"WITH {STORED} SELECT * FROM stored"

SQL_VIEW_SQL = f"WITH {STORED} SELECT {_SEVEN} FROM stored"

STORED_JUNK_VALUES_SQL = f"SELECT row_key, value FROM keyed_store WHERE {_num('value')} IS NULL"

TOP_POLLUTED_SQL = f"""WITH {STORED}
SELECT CAST(row_number() OVER (ORDER BY value DESC, {_TIES}) AS INTEGER) AS position, {_SEVEN}
FROM readings ORDER BY value DESC, {_TIES} LIMIT 5"""

CLEANEST_IN_COUNTRY_SQL = f"""WITH {STORED}
SELECT CAST(row_number() OVER (ORDER BY value ASC, {_TIES}) AS INTEGER) AS position, {_SEVEN}
FROM readings WHERE country = 'US' ORDER BY value ASC, {_TIES} LIMIT 5"""

COUNTRY_TOP_POLLUTED_SQL = f"""WITH {STORED}
SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY country ORDER BY value DESC, {_TIES}) AS INTEGER)
         AS position, {_SEVEN} FROM readings) WHERE position <= 5"""

AVERAGE_SINCE_SQL = f"""WITH {STORED}
SELECT country, city, "timestamp", {_mean('value')} AS avg_value FROM readings
WHERE "timestamp" > TIMESTAMP '2025-04-15 12:00:00' GROUP BY country, city, "timestamp" """

CITY_DAILY_AVERAGE_SQL = f"""WITH {STORED}
SELECT country, city, day, {_mean('value')} AS avg_value, count(*) AS readings FROM readings
WHERE "timestamp" > TIMESTAMP '2025-04-15 12:00:00' GROUP BY country, city, day"""

CITY_VALUES_SQL = f"""WITH {STORED}
SELECT value FROM readings
WHERE city = 'Lunmere' AND "timestamp" > TIMESTAMP '2025-04-15 12:00:00' ORDER BY value DESC"""

LOCATION_READINGS_SQL = f"""WITH {STORED}
SELECT {_SEVEN} FROM readings
WHERE location = 'LNM HARBOR 4TH' AND "timestamp" > TIMESTAMP '2025-04-15 12:00:00'
ORDER BY value DESC, {_TIES}"""

DAILY_MAX_SQL = f"""WITH {STORED}
SELECT day, greatest(max(value), 0.0) AS max_value FROM readings GROUP BY day"""

CITY_DAILY_MAX_SQL = f"""WITH {STORED}
SELECT country, city, day, greatest(max(value), 0.0) AS max_value FROM readings
GROUP BY country, city, day"""

TRAILING_HISTORY_SQL = f"""WITH {STORED},
cal AS (SELECT CAST(DATE '2025-04-30' - CAST(i AS INTEGER) AS DATE) AS day FROM range(1, 11) t(i)),
m AS (SELECT day, max(value) AS mx FROM readings GROUP BY day)
SELECT cal.day, greatest(coalesce(m.mx, 0.0), 0.0) AS max_value
FROM cal LEFT JOIN m ON cal.day = m.day ORDER BY cal.day DESC"""

CITY_TRAILING_HISTORY_SQL = f"""WITH {STORED},
cal AS (SELECT CAST(DATE '2025-04-30' - CAST(i AS INTEGER) AS DATE) AS day FROM range(1, 11) t(i)),
places AS (SELECT DISTINCT country, city FROM readings),
m AS (SELECT country, city, day, max(value) AS mx FROM readings GROUP BY country, city, day)
SELECT p.country, p.city, cal.day, greatest(coalesce(m.mx, 0.0), 0.0) AS max_value
FROM places p CROSS JOIN cal
LEFT JOIN m ON m.country = p.country AND m.city = p.city AND m.day = cal.day"""

DAY_SERIES_SQL = f"""WITH {STORED}
SELECT "timestamp", latitude, longitude, value FROM readings
WHERE day = DATE '2025-04-29' ORDER BY "timestamp" """

CITY_DAY_SERIES_SQL = f"""WITH {STORED}
SELECT "timestamp", location, latitude, longitude, value FROM readings
WHERE day = DATE '2025-04-29' AND country = 'US' AND city = 'Lunmere' ORDER BY "timestamp" """

WITH_AQI_BAND_SQL = f"""WITH {STORED} SELECT row_key, value, {_BAND} AS band FROM stored"""

BAND_COUNTS_DAILY_SQL = f"""WITH {STORED}
SELECT day, {_BAND} AS band, count(*) AS readings FROM readings GROUP BY ALL"""

STATION_LATEST_SQL = f"""WITH {STORED}
SELECT country, city, location, "timestamp", value, latitude, longitude, {_BAND} AS band
FROM readings
QUALIFY row_number() OVER (PARTITION BY country, city, location ORDER BY "timestamp" DESC) = 1"""

COUNTRY_COVERAGE_SQL = f"""WITH {STORED}
SELECT country, day, count(DISTINCT (city, location)) AS stations,
       count(DISTINCT city) AS cities, count(*) AS readings
FROM readings GROUP BY country, day"""

PREFIX_SCAN_SQL = f"""WITH {STORED}
SELECT * FROM stored WHERE starts_with(row_key, 'US|Lunmere|202504') ORDER BY row_key"""

LOOKUP_KEYS_SQL = f"""WITH {STORED}
SELECT * FROM stored WHERE row_key IN (SELECT row_key FROM key_list)"""

EXPORT_KEYS_SQL = "SELECT row_key FROM keyed_store ORDER BY row_key"

PARSE_READINGS_SQL = f"""WITH {JUDGED}
SELECT "partition", "offset", country, city, location, latitude, longitude, value, "timestamp"
FROM parsed"""

REJECT_MALFORMED_SQL = f"""WITH {JUDGED}
SELECT "partition", "offset", line, reason FROM judged WHERE reason IS NOT NULL"""

WITH_ROW_KEY_SQL = f"""WITH {JUDGED} SELECT "partition", "offset", row_key, day FROM keyed"""

LATEST_PER_KEY_SQL = f"""WITH {JUDGED}
SELECT row_key, "partition", "offset", country, city, location, latitude, longitude, value,
       "timestamp" FROM latest"""

HOURLY_CITY_AVERAGE_SQL = f"""WITH {JUDGED}
SELECT country, city, date_trunc('hour', "timestamp") AS hour, {_mean('value')} AS avg_value,
       max(value) AS max_value, count(*) AS readings
FROM latest GROUP BY ALL"""

KEY_COLLISION_REPORT_SQL = f"""WITH {JUDGED}
SELECT row_key, count(*) AS writes, count(DISTINCT (city, location)) AS stations,
       list_sort(list(DISTINCT value)) AS "values"
FROM keyed GROUP BY row_key HAVING count(DISTINCT (city, location)) >= 2"""

LATE_ARRIVAL_PROFILE_SQL = f"""WITH {JUDGED},
p AS (SELECT CAST(timezone('UTC', arrival) AS TIMESTAMP) AS arr, "timestamp" AS ev FROM parsed)
SELECT CAST(arr AS DATE) AS arrival_day, count(*) AS readings,
       count(*) FILTER (WHERE CAST(ev AS DATE) < CAST(arr AS DATE)) AS late_readings,
       max(greatest(epoch_us(arr) - epoch_us(ev), 0)) / 3600e6 AS max_lag_hours
FROM p GROUP BY 1"""

UPSERT_SQL = f"""WITH {STORED}, {JUDGED.strip()},
batch AS (
  SELECT * FROM keyed WHERE arrival >= TIMESTAMPTZ '2025-04-20 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY row_key
                             ORDER BY arrival DESC, "partition" DESC, "offset" DESC) = 1)
SELECT row_key, country, city, location, latitude, longitude, value, "timestamp", day FROM batch
UNION ALL
SELECT * FROM stored WHERE row_key NOT IN (SELECT row_key FROM batch)"""

KAFKA_STREAM_INGEST_SQL = f"""WITH {STORED}, {JUDGED.strip()}
SELECT row_key, country, city, location, latitude, longitude, value, "timestamp", day FROM latest
UNION ALL
SELECT * FROM stored WHERE row_key NOT IN (SELECT row_key FROM latest)"""

PRODUCER_RETRY_DUPLICATES_SQL = """
SELECT decode(value) AS line, count(*) AS copies,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM broker_records GROUP BY value HAVING count(*) > 1"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT message_id, count(*) AS deliveries, min(received_at) AS first_received,
       max(received_at) AS last_received, count(DISTINCT payload) = 1 AS same_payload
FROM notifications GROUP BY message_id HAVING count(*) > 1"""

BACKFILL_REFETCH_PLAN_SQL = """
SELECT country, parameter, date_from, date_to, page, count(*) AS attempts,
       arg_max(status, (fetched_at, request_id)) AS last_status, max(fetched_at) AS last_fetched
FROM api_responses GROUP BY country, parameter, date_from, date_to, page
HAVING count(*) FILTER (WHERE status = 200) = 0"""

STORE_MIGRATION_SQL = TABLE_SCAN_SQL



def _judge_lines(lines: str) -> str:
    """CTEs judging a ``lines`` CTE (arrival, src, n1, s1, n2, line, ...) into ``lk``."""
    return f"""
ls AS (SELECT *, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS a FROM {lines}),
lf AS (SELECT *, {_iso('a[3]')} AS ts, {_num('a[4]')} AS num FROM ls),
lj AS (
  SELECT * EXCLUDE (a, ts, num),
         CASE WHEN len(a) < 4 THEN 'too_few_fields' WHEN ts IS NULL THEN 'bad_timestamp'
              WHEN num IS NULL THEN 'bad_value' END AS reason,
         a[1] AS country, a[2] AS city, coalesce(a[5], '') AS location,
         {_num('a[6]')} AS latitude, {_num('a[7]')} AS longitude, num AS value,
         ts AS "timestamp" FROM lf),
lk AS (
  SELECT *, replace(country, ' ', '') || '|' || replace(city, ' ', '') || '|'
            || strftime("timestamp", '%Y%m%d-%H%M%S') || '-000' AS row_key,
         CAST("timestamp" AS DATE) AS day
  FROM lj WHERE reason IS NULL),
ll AS (
  SELECT * FROM lk
  QUALIFY row_number() OVER (PARTITION BY row_key
                             ORDER BY arrival DESC, src DESC, n1 DESC, s1 DESC, n2 DESC) = 1)"""


_BROKER_LINES = """broker_lines AS (
  SELECT "timestamp" AS arrival, 0 AS src, CAST("partition" AS BIGINT) AS n1, '' AS s1,
         "offset" AS n2, decode(value) AS line, 'broker' AS source FROM broker_records)"""
_FILE_LINES = """file_lines AS (
  SELECT modified AS arrival, 1 AS src, CAST(0 AS BIGINT) AS n1, path AS s1,
         CAST(line_no AS BIGINT) AS n2, line, 'file' AS source FROM landed_lines)"""
_STORED_COLS = 'row_key, country, city, location, latitude, longitude, value, "timestamp", day'


def _merged_with_store(lines_ctes: str, lines: str) -> str:
    return f"""WITH {STORED}, {lines_ctes}, {_judge_lines(lines).strip()}
SELECT {_STORED_COLS} FROM ll
UNION ALL
SELECT * FROM stored WHERE row_key NOT IN (SELECT row_key FROM ll)"""


FILE_STREAM_INGEST_SQL = _merged_with_store(_FILE_LINES, "file_lines")

STREAM_INGEST_SQL = _merged_with_store(
    f"{_BROKER_LINES}, {_FILE_LINES}, both_lines AS "
    "(SELECT * FROM broker_lines UNION ALL SELECT * FROM file_lines)", "both_lines")

STORE_COMPACTION_SQL = KAFKA_STREAM_INGEST_SQL

STATION_KEYED_UPSERT_SQL = f"""WITH {JUDGED},
sk AS (
  SELECT *, replace(country, ' ', '') || '|' || replace(city, ' ', '') || '|'
            || replace(location, ' ', '') || '|'
            || strftime("timestamp", '%Y%m%d-%H%M%S') || '-000' AS skey FROM parsed)
SELECT skey AS row_key, country, city, location, latitude, longitude, value, "timestamp",
       CAST("timestamp" AS DATE) AS day
FROM sk QUALIFY row_number() OVER (PARTITION BY skey
                                   ORDER BY arrival DESC, "partition" DESC, "offset" DESC) = 1"""

REJECT_SUMMARY_SQL = f"""WITH {_BROKER_LINES}, {_FILE_LINES},
both_lines AS (SELECT * FROM broker_lines UNION ALL SELECT * FROM file_lines),
ls AS (SELECT *, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS a FROM both_lines),
lj AS (
  SELECT source, CAST(timezone('UTC', arrival) AS DATE) AS arrival_day,
         CASE WHEN len(a) < 4 THEN 'too_few_fields' WHEN {_iso('a[3]')} IS NULL
              THEN 'bad_timestamp' WHEN {_num('a[4]')} IS NULL THEN 'bad_value' END AS reason
  FROM ls)
SELECT source, reason, arrival_day, count(*) AS rejects FROM lj WHERE reason IS NOT NULL
GROUP BY ALL"""

CITY_NAME_COLLISIONS_SQL = f"""WITH {_BROKER_LINES}, {_FILE_LINES},
both_lines AS (SELECT * FROM broker_lines UNION ALL SELECT * FROM file_lines),
{_judge_lines('both_lines').strip()},
cities AS (SELECT country, city FROM lj WHERE reason IS NULL
           UNION SELECT country, city FROM keyed_store)
SELECT country, replace(city, ' ', '') AS key_city, list_sort(list(DISTINCT city)) AS spellings
FROM cities GROUP BY 1, 2 HAVING count(DISTINCT city) >= 2"""

_FLAT = """flat AS (
  SELECT message_id, received_at, CAST(i AS INTEGER) AS record_index,
         coalesce(json_extract_string(payload, '$.Records[' || i || '].Sns.MessageAttributes.country.Value'), '') AS country,
         coalesce(json_extract_string(payload, '$.Records[' || i || '].Sns.MessageAttributes.city.Value'), '') AS city,
         coalesce(json_extract_string(payload, '$.Records[' || i || '].Sns.MessageAttributes.date_utc.Value'), '') AS date_utc,
         coalesce(json_extract_string(payload, '$.Records[' || i || '].Sns.MessageAttributes.value.Value'), '') AS value,
         coalesce(json_extract_string(payload, '$.Records[' || i || '].Sns.MessageAttributes.location.Value'), '') AS location,
         coalesce(json_extract_string(payload, '$.Records[' || i || '].Sns.MessageAttributes.latitude.Value'), '') AS latitude,
         coalesce(json_extract_string(payload, '$.Records[' || i || '].Sns.MessageAttributes.longitude.Value'), '') AS longitude
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload, '$.Records') AS BIGINT))) AS i
        FROM (SELECT * FROM notifications WHERE json_valid(payload))))"""


def _clean(col: str) -> str:
    return f"regexp_replace({col}, '[\\t\\r\\n]', ' ', 'g')"


_WIRE_LINE = " || chr(9) || ".join(_clean(c) for c in
                                   ["country", "city", "date_utc", "value", "location",
                                    "latitude", "longitude"])

FLATTEN_NOTIFICATIONS_SQL = f"WITH {_FLAT} SELECT * FROM flat"

FILTER_COUNTRIES_US_SQL = f"WITH {_FLAT} SELECT * FROM flat WHERE country = 'US'"

FILTER_COUNTRIES_LIST_SQL = f"""WITH {_FLAT} SELECT * FROM flat WHERE country IN
('CN', 'IN', 'US', 'ES', 'FR', 'PL', 'TW', 'GB', 'CZ', 'CL', 'NL', 'AU', 'CA', 'PT', 'SK', 'TH')"""

LAND_LINES_SQL = f"WITH {_FLAT} SELECT country, city, {_WIRE_LINE} AS line FROM flat"

PUSH_FEED_LANDING_SQL = (f"WITH {_FLAT} SELECT country, city, {_WIRE_LINE} AS line FROM flat "
                         "WHERE country = 'US'")

PUSH_FEED_STREAM_SQL = PUSH_FEED_LANDING_SQL

KAFKA_STREAM_SQL = """SELECT "partition", "offset", "timestamp", decode(value) AS line
FROM broker_records WHERE topic = 'AQ'"""

FILE_STREAM_SQL = "SELECT path, modified, line_no, line FROM landed_lines"

STREAMING_REJECT_QUARANTINE_SQL = f"""WITH {JUDGED}
SELECT "partition", "offset", arrival, line, reason FROM judged WHERE reason IS NOT NULL"""

STREAMING_DAILY_MAX_SQL = f"""WITH {JUDGED}
SELECT day, greatest(max(value), 0.0) AS max_value FROM latest GROUP BY day"""

STREAMING_BAND_COUNTS_SQL = f"""WITH {JUDGED}
SELECT day, {_BAND} AS band, count(*) AS readings FROM latest GROUP BY ALL"""

STREAMING_HOURLY_CITY_AVERAGE_SQL = HOURLY_CITY_AVERAGE_SQL

STREAMING_TOP_POLLUTED_SQL = f"""WITH {JUDGED}
SELECT CAST(row_number() OVER (ORDER BY value DESC, {_TIES}) AS INTEGER) AS position, {_SEVEN}
FROM latest ORDER BY value DESC, {_TIES} LIMIT 5"""

LIVE_SERIES_SQL = f"""WITH {JUDGED}
SELECT row_key, "timestamp", latitude, longitude, value FROM latest
WHERE day = DATE '2025-04-29'"""

DASHBOARD_REFRESH_SQL = f"""WITH {STORED},
cal AS (SELECT CAST(DATE '2025-04-29' - CAST(i AS INTEGER) AS DATE) AS day FROM range(1, 11) t(i)),
m AS (SELECT day, max(value) AS mx FROM readings GROUP BY day)
SELECT 'live' AS series, CAST(NULL AS DATE) AS day, "timestamp", latitude, longitude, value,
       {_BAND} AS band, CAST(NULL AS DOUBLE) AS max_value
FROM readings WHERE day = DATE '2025-04-29'
UNION ALL
SELECT 'history', cal.day, NULL, NULL, NULL, NULL, NULL, greatest(coalesce(m.mx, 0.0), 0.0)
FROM cal LEFT JOIN m ON cal.day = m.day"""

SQL_REPORT_RUN_SQL = f"""WITH {STORED},
chosen AS (SELECT * FROM readings WHERE row_key IN (SELECT row_key FROM key_list)),
after AS (SELECT * FROM chosen WHERE "timestamp" > TIMESTAMP '2015-01-01 00:00:01')
(SELECT 'top_polluted' AS report,
        CAST(row_number() OVER (ORDER BY value DESC, {_TIES}) AS INTEGER) AS position,
        {_SEVEN}, CAST(NULL AS DOUBLE) AS avg_value
 FROM chosen ORDER BY value DESC, {_TIES} LIMIT 5)
UNION ALL
(SELECT 'cleanest_in_country',
        CAST(row_number() OVER (ORDER BY value ASC, {_TIES}) AS INTEGER), {_SEVEN}, NULL
 FROM chosen WHERE country = 'US' ORDER BY value ASC, {_TIES} LIMIT 5)
UNION ALL
SELECT 'average_since', NULL, country, city, NULL, NULL, NULL, NULL, "timestamp", {_mean('value')}
FROM after GROUP BY country, city, "timestamp"
UNION ALL
SELECT 'city_values', NULL, NULL, NULL, NULL, NULL, NULL, value, NULL, NULL
FROM after WHERE city = 'Lunmere'
UNION ALL
SELECT 'location_readings',
       CAST(row_number() OVER (ORDER BY value DESC, {_TIES}) AS INTEGER), {_SEVEN}, NULL
FROM after WHERE location = 'LNM HARBOR 4TH'"""

UPSERT_BATCH_STATS_SQL = f"""WITH {STORED}, {JUDGED.strip()},
kb AS (SELECT *, CAST(timezone('UTC', arrival) AS DATE) AS batch_day FROM keyed),
firsts AS (SELECT row_key, min(batch_day) AS first_day FROM kb GROUP BY row_key),
flagged AS (
  SELECT kb.*, (kb.batch_day = f.first_day AND kb.row_key NOT IN (SELECT row_key FROM stored))
         AS is_new
  FROM kb JOIN firsts f USING (row_key)),
per AS (
  SELECT batch_day, count(*) AS records, count(DISTINCT row_key) AS keys,
         count(DISTINCT row_key) FILTER (WHERE is_new) AS inserted,
         count(DISTINCT day) AS days_touched
  FROM flagged GROUP BY batch_day)
SELECT batch_day, records, keys, inserted, keys - inserted AS replaced, days_touched,
       (SELECT count(*) FROM stored) + sum(inserted) OVER (ORDER BY batch_day) AS table_rows
FROM per"""


# The whole topic under a parser that takes the letters of a date_utc in either case.
QUARANTINE_REPLAY_SQL = KAFKA_STREAM_INGEST_SQL.replace(_iso("a[3]"), _iso("upper(a[3])"))

_DIFFERS = " OR ".join(f'd.{c} IS DISTINCT FROM s.{c}' for c in _SEVEN.split(", "))

FEED_STORE_RECONCILIATION_SQL = f"""WITH {STORED}, {_BROKER_LINES}, {_FILE_LINES},
both_lines AS (SELECT * FROM broker_lines UNION ALL SELECT * FROM file_lines),
{_judge_lines("both_lines").strip()}
SELECT row_key, CASE WHEN s.row_key IS NULL THEN 'missing' ELSE 'different' END AS status,
       d.source, d.arrival, d.value, s.value AS stored_value
FROM ll d LEFT JOIN stored s USING (row_key) WHERE s.row_key IS NULL OR {_DIFFERS}"""

STATION_DAILY_MAX_SQL = f"""WITH {STORED},
cal AS (SELECT CAST(DATE '2025-04-30' - CAST(i AS INTEGER) AS DATE) AS day FROM range(1, 11) t(i)),
places AS (SELECT DISTINCT country, city, location FROM readings),
m AS (SELECT country, city, location, day, max(value) AS mx FROM readings GROUP BY ALL)
SELECT p.country, p.city, p.location, cal.day, greatest(coalesce(m.mx, 0.0), 0.0) AS max_value
FROM places p CROSS JOIN cal
LEFT JOIN m ON m.country = p.country AND m.city = p.city AND m.location = p.location AND m.day = cal.day"""

HOURLY_BAND_TRANSITIONS_SQL = f"""WITH {STORED},
banded AS (SELECT *, {_BAND} AS band FROM stored),
paired AS (
  SELECT *, date_trunc('hour', "timestamp") AS hour,
         lag(band) OVER (PARTITION BY country, city, location ORDER BY "timestamp", row_key) AS old
  FROM banded WHERE band IS NOT NULL)
SELECT country, city, location, hour, count(*) AS changes,
       arg_min(old, ("timestamp", row_key)) AS from_band, arg_max(band, ("timestamp", row_key)) AS to_band
FROM paired WHERE band <> old GROUP BY ALL"""

TOPIC_RESUME_CHANGES_SQL = f"""WITH {STORED}, {_BROKER_LINES},
consumed AS (SELECT "partition" AS p, max("offset") AS o FROM broker_records GROUP BY ALL),
resumed AS (
  SELECT * FROM broker_lines UNION ALL
  SELECT "timestamp", 0, CAST("partition" AS BIGINT), '', "offset", decode(value), 'broker'
  FROM broker_records_later LEFT JOIN consumed ON p = "partition" WHERE o IS NULL OR "offset" > o),
{_judge_lines("resumed").strip()},
first_run AS ({{first_run}}),
later AS (SELECT {_STORED_COLS} FROM ll UNION ALL
          SELECT * FROM stored WHERE row_key NOT IN (SELECT row_key FROM ll))
SELECT row_key, CASE WHEN s.row_key IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       d.* EXCLUDE (row_key), s.value AS old_value
FROM later d LEFT JOIN first_run s USING (row_key)
WHERE s.row_key IS NULL OR {_DIFFERS}""".replace("{first_run}", KAFKA_STREAM_INGEST_SQL)


LIVE_SERIES_ROLLOVER_SQL = f"""WITH {JUDGED.strip()}
SELECT row_key, day, "timestamp", latitude, longitude, value FROM keyed
WHERE CAST(timezone('UTC', arrival) AS DATE) <= day
  AND day <= (SELECT CAST(timezone('UTC', max("timestamp")) AS DATE) FROM broker_records)
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY arrival DESC, "partition" DESC, "offset" DESC) = 1"""


def sql_restatements() -> dict[str, str]:
    """Statement per job name, for the tests."""
    return {
        "table_scan": TABLE_SCAN_SQL,
        "sql_view": SQL_VIEW_SQL,
        "stored_junk_values": STORED_JUNK_VALUES_SQL,
        "top_polluted": TOP_POLLUTED_SQL,
        "cleanest_in_country": CLEANEST_IN_COUNTRY_SQL,
        "country_top_polluted": COUNTRY_TOP_POLLUTED_SQL,
        "average_since": AVERAGE_SINCE_SQL,
        "city_daily_average": CITY_DAILY_AVERAGE_SQL,
        "city_values": CITY_VALUES_SQL,
        "location_readings": LOCATION_READINGS_SQL,
        "daily_max": DAILY_MAX_SQL,
        "city_daily_max": CITY_DAILY_MAX_SQL,
        "trailing_history": TRAILING_HISTORY_SQL,
        "city_trailing_history": CITY_TRAILING_HISTORY_SQL,
        "day_series": DAY_SERIES_SQL,
        "city_day_series": CITY_DAY_SERIES_SQL,
        "with_aqi_band": WITH_AQI_BAND_SQL,
        "band_counts_daily": BAND_COUNTS_DAILY_SQL,
        "station_latest": STATION_LATEST_SQL,
        "country_coverage": COUNTRY_COVERAGE_SQL,
        "prefix_scan": PREFIX_SCAN_SQL,
        "lookup_keys": LOOKUP_KEYS_SQL,
        "export_keys": EXPORT_KEYS_SQL,
        "parse_readings": PARSE_READINGS_SQL,
        "reject_malformed": REJECT_MALFORMED_SQL,
        "with_row_key": WITH_ROW_KEY_SQL,
        "latest_per_key": LATEST_PER_KEY_SQL,
        "hourly_city_average": HOURLY_CITY_AVERAGE_SQL,
        "key_collision_report": KEY_COLLISION_REPORT_SQL,
        "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
        "upsert": UPSERT_SQL,
        "kafka_stream_ingest": KAFKA_STREAM_INGEST_SQL,
        "producer_retry_duplicates": PRODUCER_RETRY_DUPLICATES_SQL,
        "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
        "backfill_refetch_plan": BACKFILL_REFETCH_PLAN_SQL,
        "store_migration": STORE_MIGRATION_SQL,
        "file_stream_ingest": FILE_STREAM_INGEST_SQL,
        "stream_ingest": STREAM_INGEST_SQL,
        "store_compaction": STORE_COMPACTION_SQL,
        "station_keyed_upsert": STATION_KEYED_UPSERT_SQL,
        "reject_summary": REJECT_SUMMARY_SQL,
        "city_name_collisions": CITY_NAME_COLLISIONS_SQL,
        "flatten_notifications": FLATTEN_NOTIFICATIONS_SQL,
        "filter_countries_us": FILTER_COUNTRIES_US_SQL,
        "filter_countries_list": FILTER_COUNTRIES_LIST_SQL,
        "land_lines": LAND_LINES_SQL,
        "push_feed_landing": PUSH_FEED_LANDING_SQL,
        "push_feed_stream": PUSH_FEED_STREAM_SQL,
        "kafka_stream": KAFKA_STREAM_SQL,
        "file_stream": FILE_STREAM_SQL,
        "streaming_reject_quarantine": STREAMING_REJECT_QUARANTINE_SQL,
        "streaming_daily_max": STREAMING_DAILY_MAX_SQL,
        "streaming_band_counts": STREAMING_BAND_COUNTS_SQL,
        "streaming_hourly_city_average": STREAMING_HOURLY_CITY_AVERAGE_SQL,
        "streaming_top_polluted": STREAMING_TOP_POLLUTED_SQL,
        "live_series": LIVE_SERIES_SQL,
        "dashboard_refresh": DASHBOARD_REFRESH_SQL,
        "sql_report_run": SQL_REPORT_RUN_SQL,
        "upsert_batch_stats": UPSERT_BATCH_STATS_SQL,
        "live_series_rollover": LIVE_SERIES_ROLLOVER_SQL,
        "quarantine_replay": QUARANTINE_REPLAY_SQL,
        "feed_store_reconciliation": FEED_STORE_RECONCILIATION_SQL,
        "station_daily_max": STATION_DAILY_MAX_SQL,
        "hourly_band_transitions": HOURLY_BAND_TRANSITIONS_SQL,
        "topic_resume_changes": TOPIC_RESUME_CHANGES_SQL,
    }
