"""Data-quality jobs over the lake and the published models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import quality as q
from fleetlake.plans.garage import GARAGE_MODEL_SQL, garage_region_rollup
from fleetlake.plans.running import LATEST_MODEL_SQL, running_buses_current
from fleetlake.sources import tables as t


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every lake column, with the table's row count."""
    return q.check_not_null(t.running_counts(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Region colours outside the accepted list, with their row counts."""
    return q.check_accepted_values(t.fleet_regions(spark, root), "region_color", q.ACCEPTED_REGION_COLORS)


def running_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Column rules of the served running model, graded pass, warn or error."""
    return q.evaluate_rules(running_buses_current(spark, root), q.RUNNING_MODEL_RULES, "running")


def garage_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Not-null rules of the garage model, graded pass or warn."""
    return q.evaluate_rules(garage_region_rollup(spark, root), q.GARAGE_MODEL_RULES, "garage")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every rule of the running and garage models, graded in one report."""
    return running_model_quality(spark, root).unionByName(garage_model_quality(spark, root))


# Reference SQL (DuckDB dialect) over the landed tables.

LAKE_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, count(*) AS rows "
    f"FROM running_counts"
    for c in ["line_name", "line_number", "qtd_running_buses", "timestamp", "year", "month", "day", "hour"])

UNKNOWN_COLORS_SQL = """
SELECT region_color AS value, count(*) AS failing_rows FROM fleet_regions
WHERE region_color IS NOT NULL
  AND region_color NOT IN ('green', 'dark-blue', 'yellow', 'red', 'light-blue', 'brown', 'orange', 'gray')
GROUP BY 1"""

_RULE_COLUMNS = ["line_name", "line_number", "company_name", "region_id", "region_name", "region_color",
                 "qtd_running_buses", "timestamp"]

RUNNING_RULES_SQL = "WITH model AS (" + LATEST_MODEL_SQL + ")\n" + "\nUNION ALL ".join(
    [f"SELECT 'running' AS model, '{c}' AS \"column\", 'not_null' AS rule, "
     f"'{'error' if c == 'region_color' else 'warn'}' AS severity, count(*) FILTER (WHERE \"{c}\" IS NULL) AS failing_rows "
     f"FROM model" for c in _RULE_COLUMNS]
    + ["SELECT 'running', 'region_color', 'accepted_values', 'warn', count(*) FILTER (WHERE region_color IS NOT NULL "
       "AND region_color NOT IN ('green', 'dark-blue', 'yellow', 'red', 'light-blue', 'brown', 'orange', 'gray')) "
       "FROM model"])

GARAGE_RULES_SQL = GARAGE_MODEL_SQL.replace("\nSELECT l.company_name,", "\n, model AS (SELECT l.company_name,", 1) \
    + ")\n" + "\nUNION ALL ".join(
        f"SELECT 'garage' AS model, '{c}' AS \"column\", 'not_null' AS rule, 'warn' AS severity, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS failing_rows FROM model"
        for c in ["company_name", "agg_code_company_code", "agg_region_name", "agg_region_color",
                  "total_stopped_buses", "timestamp"])


def _graded(sql: str) -> str:
    return ("SELECT model, \"column\", rule, severity, failing_rows, "
            "CASE WHEN failing_rows = 0 THEN 'pass' ELSE severity END AS status FROM (" + sql + ")")


RUNNING_QUALITY_SQL = _graded(RUNNING_RULES_SQL)
GARAGE_QUALITY_SQL = _graded(GARAGE_RULES_SQL)
QUALITY_REPORT_SQL = RUNNING_QUALITY_SQL + "\nUNION ALL\n" + GARAGE_QUALITY_SQL
