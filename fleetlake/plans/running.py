"""Jobs over the hourly lake of running-bus counts and the served running model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import lake_stats, running
from fleetlake.sources import tables as t


def _inputs(spark: SparkSession, root: str):
    return t.running_counts(spark, root), t.line_catalog(spark, root), t.fleet_regions(spark, root)


def running_buses_current(spark: SparkSession, root: str) -> DataFrame:
    """Buses running per line in the latest snapshot, with operator and region (the served model)."""
    return running.running_buses_current(*_inputs(spark, root))


def running_history_enriched(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Every snapshot, or those in ``[start, end)``, enriched with operator and region."""
    return running.running_history(*_inputs(spark, root), start=start, end=end)


def region_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines and buses running per region, one point per snapshot."""
    return running.region_running_totals(running.running_history(*_inputs(spark, root)))


def company_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines and buses running per operator in the latest snapshot."""
    return running.company_running_totals(running_buses_current(spark, root))


def uncatalogued_running_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the latest snapshot that the served model drops, with the reason."""
    return running.uncatalogued_running_lines(*_inputs(spark, root))


def latest_snapshot_time(spark: SparkSession, root: str) -> DataFrame:
    """The time of the latest snapshot in the lake."""
    return running.latest_snapshot_time(t.running_counts(spark, root))


def latest_snapshot_filter(spark: SparkSession, root: str) -> DataFrame:
    """All lake rows of the latest snapshot, unchanged."""
    return running.latest_snapshot_filter(t.running_counts(spark, root))


def typed_projection(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows projected to the model's columns and 64-bit integer types."""
    return running.typed_projection(t.running_counts(spark, root))


def catalog_join(spark: SparkSession, root: str) -> DataFrame:
    """Every lake row paired with each catalog row of its sign and number."""
    facts = running.typed_projection(t.running_counts(spark, root))
    return running.catalog_join(facts, t.line_catalog(spark, root)).select(
        "line_name", "line_number", "qtd_running_buses", "timestamp", "company_name", "region_id")


def region_join(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows with their region's name and colour."""
    return running.region_join(t.line_catalog(spark, root), t.fleet_regions(spark, root)).select(
        "line_sign_name", "line_number", "company_name", "region_id", "region_name", "region_color")


def line_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per line and local hour: snapshots, rows, peak and mean buses running."""
    return lake_stats.line_hourly_activity(t.running_counts(spark, root))


def line_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per line ever running: last snapshot seen, its bus count and snapshots seen."""
    return lake_stats.line_last_seen(t.running_counts(spark, root))


def snapshot_gaps(spark: SparkSession, root: str, min_gap_seconds: float = 300.0) -> DataFrame:
    """Holes longer than five minutes in the lake's snapshot series."""
    return lake_stats.snapshot_gaps(t.running_counts(spark, root), min_gap_seconds)


def lake_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot with whole-row repeats: rows, distinct rows and the surplus."""
    return lake_stats.lake_duplicate_rows(t.running_counts(spark, root))


def lake_partition_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows filed under a folder hour other than their timestamp's hour."""
    return lake_stats.lake_partition_mismatch(t.running_counts(spark, root))


def hour_partition_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct snapshot time with its zero-padded local folder values."""
    return lake_stats.hour_partition_columns(t.running_counts(spark, root))


def running_count_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of buses running per line."""
    return lake_stats.running_count_quantiles(t.running_counts(spark, root))


def hourly_snapshot_coverage(spark: SparkSession, root: str, cadence_seconds: int = 120) -> DataFrame:
    """Snapshots landed per local hour against the trigger cadence, with rows and lines."""
    return lake_stats.hourly_snapshot_coverage(t.running_counts(spark, root), cadence_seconds)


def line_daily_profile(spark: SparkSession, root: str) -> DataFrame:
    """The typical day of each line: per hour of day, days seen, snapshots, mean and peak buses."""
    return lake_stats.line_daily_profile(t.running_counts(spark, root))


# Reference SQL (DuckDB dialect) stating each result straight from the landed tables.

_MODEL_JOIN = """
FROM running_counts r
JOIN line_catalog c ON c.line_sign_name = r.line_name AND c.line_number = r.line_number
JOIN fleet_regions g ON g.region_id = c.region_id"""

LATEST_MODEL_SQL = f"""
SELECT r.line_name, r.line_number, c.company_name, c.region_id, g.region_name, g.region_color,
       r.qtd_running_buses, r.timestamp {_MODEL_JOIN}
WHERE r.timestamp = (SELECT max(timestamp) FROM running_counts)"""

ENRICHED_HISTORY_SQL = f"""
SELECT r.line_name, r.line_number, c.company_name, c.region_id, g.region_name, g.region_color,
       r.qtd_running_buses, r.timestamp {_MODEL_JOIN}"""

REGION_TOTALS_SQL = f"""
SELECT r.timestamp, c.region_id, g.region_name,
       count(DISTINCT r.line_name || chr(1) || CAST(r.line_number AS VARCHAR)) AS lines,
       sum(r.qtd_running_buses) AS buses {_MODEL_JOIN}
GROUP BY 1, 2, 3"""

COMPANY_TOTALS_SQL = f"""
SELECT c.company_name,
       count(DISTINCT r.line_name || chr(1) || CAST(r.line_number AS VARCHAR)) AS lines,
       sum(r.qtd_running_buses) AS buses {_MODEL_JOIN}
WHERE r.timestamp = (SELECT max(timestamp) FROM running_counts)
GROUP BY 1"""

DROPPED_LATEST_LINES_SQL = """
WITH latest AS (
  SELECT line_name, line_number, sum(qtd_running_buses) AS buses FROM running_counts
  WHERE timestamp = (SELECT max(timestamp) FROM running_counts)
    AND line_name IS NOT NULL AND line_number IS NOT NULL
  GROUP BY 1, 2),
cat AS (
  SELECT c.line_sign_name, c.line_number, bool_or(g.region_id IS NOT NULL) AS has_region
  FROM line_catalog c LEFT JOIN fleet_regions g ON g.region_id = c.region_id GROUP BY 1, 2)
SELECT l.line_name, l.line_number,
       CASE WHEN cat.line_sign_name IS NULL THEN 'not_in_catalog' ELSE 'no_region' END AS reason, l.buses
FROM latest l LEFT JOIN cat ON cat.line_sign_name = l.line_name AND cat.line_number = l.line_number
WHERE cat.line_sign_name IS NULL OR NOT cat.has_region"""

LATEST_TIME_SQL = "SELECT max(timestamp) AS latest_timestamp FROM running_counts"

LATEST_ROWS_SQL = """
SELECT * FROM running_counts WHERE timestamp = (SELECT max(timestamp) FROM running_counts)"""

MODEL_COLUMNS_SQL = "SELECT line_name, line_number, qtd_running_buses, timestamp FROM running_counts"

CATALOG_PAIRS_SQL = """
SELECT r.line_name, r.line_number, r.qtd_running_buses, r.timestamp, c.company_name, c.region_id
FROM running_counts r
JOIN line_catalog c ON c.line_sign_name = r.line_name AND c.line_number = r.line_number"""

CATALOG_REGIONS_SQL = """
SELECT c.line_sign_name, c.line_number, c.company_name, c.region_id, g.region_name, g.region_color
FROM line_catalog c JOIN fleet_regions g ON g.region_id = c.region_id"""

HOURLY_ACTIVITY_SQL = """
SELECT line_name, line_number, date_trunc('hour', timestamp) AS hour_start,
       count(DISTINCT timestamp) AS snapshots, count(*) AS rows,
       max(qtd_running_buses) AS buses_max, avg(qtd_running_buses) AS buses_avg
FROM running_counts WHERE line_name IS NOT NULL AND line_number IS NOT NULL
GROUP BY 1, 2, 3"""

LAST_SEEN_SQL = """
WITH r AS (SELECT * FROM running_counts WHERE line_name IS NOT NULL AND line_number IS NOT NULL),
last AS (SELECT line_name, line_number, max(timestamp) AS last_timestamp,
                count(DISTINCT timestamp) AS snapshots FROM r GROUP BY 1, 2)
SELECT l.line_name, l.line_number, l.last_timestamp,
       (SELECT max(r.qtd_running_buses) FROM r WHERE r.line_name = l.line_name
          AND r.line_number = l.line_number AND r.timestamp = l.last_timestamp) AS last_qtd,
       l.snapshots
FROM last l"""

SNAPSHOT_GAPS_SQL = """
WITH t AS (SELECT DISTINCT timestamp FROM running_counts WHERE timestamp IS NOT NULL),
p AS (SELECT lag(timestamp) OVER (ORDER BY timestamp) AS gap_start, timestamp AS gap_end FROM t)
SELECT gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 1000000.0 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND date_diff('microsecond', gap_start, gap_end) > 300000000"""

DUPLICATE_ROWS_SQL = """
WITH g AS (SELECT line_name, line_number, qtd_running_buses, timestamp, year, month, day, hour,
                  count(*) AS n FROM running_counts GROUP BY ALL)
SELECT timestamp, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows
FROM g GROUP BY timestamp HAVING sum(n) > count(*)"""

MISFILED_ROWS_SQL = """
SELECT timestamp, year, month, day, hour, count(*) AS rows FROM running_counts
WHERE year IS DISTINCT FROM strftime(timestamp, '%Y') OR month IS DISTINCT FROM strftime(timestamp, '%m')
   OR day IS DISTINCT FROM strftime(timestamp, '%d') OR hour IS DISTINCT FROM strftime(timestamp, '%H')
GROUP BY ALL"""

SNAPSHOT_COVERAGE_SQL = """
WITH r AS (SELECT *, date_trunc('hour', timestamp) AS hour_start FROM running_counts WHERE timestamp IS NOT NULL)
SELECT hour_start, count(DISTINCT timestamp) AS snapshots, 30 AS expected_snapshots,
       count(DISTINCT timestamp) / 30.0 AS coverage, count(*) AS rows,
       count(DISTINCT CASE WHEN line_name IS NOT NULL AND line_number IS NOT NULL
                           THEN line_name || chr(1) || CAST(line_number AS VARCHAR) END) AS lines
FROM r GROUP BY 1"""

DAILY_PROFILE_SQL = """
SELECT line_name, line_number, CAST(hour(timestamp) AS INTEGER) AS hour_of_day,
       count(DISTINCT CAST(timestamp AS DATE)) AS days, count(DISTINCT timestamp) AS snapshots,
       avg(qtd_running_buses) AS buses_avg, max(qtd_running_buses) AS buses_max
FROM running_counts WHERE line_name IS NOT NULL AND line_number IS NOT NULL
GROUP BY 1, 2, 3"""

HOUR_FOLDERS_SQL = """
SELECT DISTINCT timestamp, strftime(timestamp, '%Y') AS year, strftime(timestamp, '%m') AS month,
       strftime(timestamp, '%d') AS day, strftime(timestamp, '%H') AS hour FROM running_counts"""
