"""Reports for operators over the stored messages, each with its reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logloom.functions import predicates as P
from logloom.operators import stats as ST
from logloom.operators import timeline as TL
from logloom.sources.tables import read_table

MESSAGES = "log_messages"


def error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten messages before each critical one, to find the causes of failures in bulk."""
    return TL.error_context(read_table(spark, data_dir, MESSAGES))


def silent_hosts(spark: SparkSession, data_dir: str,
                 now: dt.datetime = dt.datetime(2024, 3, 31)) -> DataFrame:
    """Hosts that logged nothing for more than a day, since a broken sender reports nothing."""
    return TL.host_silences(read_table(spark, data_dir, MESSAGES), now)


def message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store condensed into kinds of message, to spot new ones among many lines."""
    return TL.message_patterns(read_table(spark, data_dir, MESSAGES))


def daily_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten sharpest rises of a kind of message, for trouble that no single message shows."""
    return TL.daily_surges(read_table(spark, data_dir, MESSAGES))


def failure_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of message that come in the hour before critical ones, to use them as early warnings."""
    return TL.failure_precursors(read_table(spark, data_dir, MESSAGES))


def proximity_repeated_words(spark: SparkSession, data_dir: str, words: str = "at Session at",
                             field: str = "full_message", slop: int = 6) -> DataFrame:
    """``id`` of messages with the words near each other, each occurrence at its own position."""
    return read_table(spark, data_dir, MESSAGES).filter(P.near(field, words, slop)).select("id")


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hosts, severities and days fill the store, with subtotals, to decide on retention."""
    return ST.storage_usage(read_table(spark, data_dir, MESSAGES))


ERROR_CONTEXT_SQL = """
WITH numbered AS (
  SELECT id, level, timestamp, lower(host) AS host,
         row_number() OVER (PARTITION BY lower(host) ORDER BY timestamp, id) AS place
  FROM log_messages
  WHERE host <> '' AND timestamp <> TIMESTAMPTZ '1970-01-01 00:00:00+00')
SELECT e.id AS error_id, CAST(e.place - c.place AS INTEGER) AS steps_back, c.id AS context_id,
       CAST(trunc(epoch(e.timestamp) - epoch(c.timestamp)) AS BIGINT) AS seconds_before
FROM numbered e JOIN numbered c ON e.host = c.host AND c.place BETWEEN e.place - 10 AND e.place - 1
WHERE e.level BETWEEN 0 AND 2
"""

SILENT_HOSTS_SQL = """
WITH following AS (
  SELECT lower(host) AS host, timestamp AS silent_from,
         lead(timestamp) OVER (PARTITION BY lower(host) ORDER BY timestamp) AS silent_until
  FROM log_messages
  WHERE host <> '' AND timestamp <> TIMESTAMPTZ '1970-01-01 00:00:00+00'
    AND timestamp <= TIMESTAMPTZ '2024-03-31 00:00:00+00')
SELECT * FROM following
WHERE coalesce(silent_until, TIMESTAMPTZ '2024-03-31 00:00:00+00') - silent_from > INTERVAL 24 HOUR
"""

MESSAGE_PATTERNS_SQL = r"""
SELECT regexp_replace(short_message, '\p{Nd}+', '#', 'g') AS pattern, count(*) AS messages,
       count(DISTINCT nullif(lower(host), '')) AS hosts, min(level) AS worst_level,
       min(timestamp) FILTER (timestamp <> TIMESTAMPTZ '1970-01-01 00:00:00+00') AS first_seen,
       max(timestamp) FILTER (timestamp <> TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_seen,
       first(id ORDER BY timestamp DESC, id) AS latest_id
FROM log_messages GROUP BY 1
"""

DAILY_SURGES_SQL = r"""
WITH hours AS (
  SELECT regexp_replace(short_message, '\p{Nd}+', '#', 'g') AS pattern,
         date_trunc('hour', timestamp) AS hour_start, count(*) AS messages
  FROM log_messages WHERE timestamp <> TIMESTAMPTZ '1970-01-01 00:00:00+00' GROUP BY ALL),
compared AS (
  SELECT h.pattern, h.hour_start, h.messages, coalesce(sum(b.messages), 0) AS earlier
  FROM hours h LEFT JOIN hours b ON h.pattern = b.pattern
   AND date_diff('hour', b.hour_start, h.hour_start) IN (24, 48, 72, 96, 120, 144, 168)
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(hour_start AS DATE) AS day, row_number() OVER (
    PARTITION BY CAST(hour_start AS DATE) ORDER BY 7 * messages - earlier DESC, pattern, hour_start) AS rank
  FROM compared WHERE 7 * messages > earlier)
SELECT day, CAST(rank AS INTEGER) AS rank, pattern, hour_start, messages, CAST(earlier AS DOUBLE) / 7 AS usual
FROM ranked WHERE rank <= 10
"""

FAILURE_PRECURSORS_SQL = r"""
WITH rows AS (
  SELECT row_number() OVER () AS n, lower(host) AS host, timestamp, coalesce(level BETWEEN 0 AND 2, false) AS critical,
         regexp_replace(short_message, '\p{Nd}+', '#', 'g') AS pattern
  FROM log_messages WHERE host <> '' AND timestamp <> TIMESTAMPTZ '1970-01-01 00:00:00+00'),
totals AS (
  SELECT pattern, count(*) AS messages, count(*) FILTER (critical) AS failures FROM rows GROUP BY pattern)
SELECT c.pattern AS failure, w.pattern AS warning, any_value(f.failures) AS failures,
       count(DISTINCT c.n) AS preceded, any_value(t.messages) AS warnings, count(DISTINCT w.n) AS followed
FROM rows c JOIN rows w ON c.host = w.host AND w.timestamp < c.timestamp
 AND w.timestamp >= c.timestamp - INTERVAL 3600 SECOND
JOIN totals f ON f.pattern = c.pattern JOIN totals t ON t.pattern = w.pattern
WHERE c.critical GROUP BY c.pattern, w.pattern
"""

STORAGE_USAGE_SQL = """
WITH sized AS (
  SELECT lower(host) AS host, level, day,
         coalesce(strlen(host), 0) + coalesce(strlen(short_message), 0) + coalesce(strlen(full_message), 0)
         + coalesce(strlen(facility), 0) + coalesce(strlen(file), 0) + coalesce(strlen(extra), 0) AS size
  FROM log_messages)
SELECT CAST(3 - (grouping(host) + grouping(level) + grouping(day)) AS INTEGER) AS depth, host, level, day,
       count(*) AS messages, CAST(coalesce(sum(size), 0) AS BIGINT) AS text_bytes
FROM sized GROUP BY ROLLUP (host, level, day)
"""
