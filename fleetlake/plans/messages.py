"""Batch jobs over the retained running-bus topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import messages as m
from fleetlake.plans.json_sql import json_int, json_text
from fleetlake.session import FLEET_ZONE
from fleetlake.sources import tables as t


def message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Message keys as text and the JSON payload each value carries."""
    return m.message_decode(t.position_messages(spark, root))


def running_message_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed sign, number and count per message, with a validity flag."""
    return m.running_message_parse(t.position_messages(spark, root))


def local_time_shift(spark: SparkSession, root: str, zone: str = FLEET_ZONE) -> DataFrame:
    """Each message instant with its wall-clock time in the fleet zone."""
    return m.local_time_shift(t.position_messages(spark, root), zone)


def message_validity_summary(spark: SparkSession, root: str, zone: str = FLEET_ZONE) -> DataFrame:
    """Per local hour: messages, decodable and undecodable, null and single-encoded."""
    return m.message_validity_summary(t.position_messages(spark, root), zone)


def message_encode(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows with the message value the producer would send for them."""
    return m.message_encode(t.running_counts(spark, root))


# Reference SQL (DuckDB dialect) over the landed tables.

_DECODED = """
WITH m AS (
  SELECT *, try(decode(value)) AS text FROM position_messages),
d AS (
  SELECT *,
    CASE WHEN text IS NOT NULL AND json_valid(text) THEN
      CASE WHEN json_type(text) = 'VARCHAR' THEN json_extract_string(text, '$')
           WHEN json_type(text) IN ('OBJECT', 'ARRAY') THEN text END END AS payload
  FROM m),
p AS (
  SELECT *,
    CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_valid,
    CASE WHEN text IS NOT NULL AND json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS once_encoded
  FROM d)"""

DECODED_MESSAGES_SQL = _DECODED + """
SELECT "partition", "offset", try(decode(key)) AS key_text, payload FROM p"""

PARSED_MESSAGES_SQL = _DECODED + f"""
SELECT "partition", "offset",
       CASE WHEN is_valid THEN {json_text('payload', 'c')} END AS c,
       CASE WHEN is_valid THEN {json_int('payload', 'cl')} END AS cl,
       CASE WHEN is_valid THEN {json_int('payload', 'qv')} END AS qv,
       is_valid
FROM p"""

LOCAL_TIMES_SQL = f"""
SELECT "partition", "offset", timezone('UTC', timestamp) AS timestamp,
       timezone('{FLEET_ZONE}', timestamp) AS local_time
FROM position_messages"""

HOURLY_VALIDITY_SQL = _DECODED + f"""
SELECT date_trunc('hour', timezone('{FLEET_ZONE}', timestamp)) AS hour_start,
       count(*) AS messages, count(*) FILTER (WHERE is_valid) AS valid, count(*) FILTER (WHERE NOT is_valid) AS invalid,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(*) FILTER (WHERE once_encoded) AS once_encoded
FROM p GROUP BY 1"""

LATEST_HOUR_BACKFILL_SQL = _DECODED + f""",
local AS (SELECT *, timezone('{FLEET_ZONE}', timestamp) AS local_time FROM p),
target AS (SELECT date_trunc('hour', max(local_time)) AS h FROM local)
SELECT CASE WHEN is_valid THEN {json_text('payload', 'c')} END AS line_name,
       CAST(CASE WHEN is_valid THEN {json_int('payload', 'cl')} END AS BIGINT) AS line_number,
       CAST(CASE WHEN is_valid THEN {json_int('payload', 'qv')} END AS BIGINT) AS qtd_running_buses,
       local_time AS timestamp,
       strftime(h, '%Y') AS year, strftime(h, '%m') AS month, strftime(h, '%d') AS day, strftime(h, '%H') AS hour
FROM local, target WHERE date_trunc('hour', local_time) = h"""
