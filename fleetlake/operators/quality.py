"""Data-quality rules for the published models, evaluated in one scan per model.

Each rule is a ``count_if`` inside a single aggregation over the model, the
result is unpivoted to one row per rule and graded: ``pass`` when no row
fails, else the rule's severity (``warn`` or ``error``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Region colours the dashboard knows, matched exactly (case and blanks count).
ACCEPTED_REGION_COLORS = ["green", "dark-blue", "yellow", "red", "light-blue", "brown", "orange", "gray"]

REPORT_COLUMNS = ["model", "column", "rule", "severity", "failing_rows", "status"]


@dataclass(frozen=True)
class Rule:
    column: str
    rule: str  # "not_null" or "accepted_values"
    severity: str = "warn"
    values: tuple[str, ...] = ()

    def failing(self) -> F.Column:
        c = F.col(self.column)
        if self.rule == "not_null":
            return c.isNull()
        if self.rule == "accepted_values":
            return c.isNotNull() & ~c.isin(list(self.values))
        raise ValueError(f"unknown rule {self.rule}")


RUNNING_MODEL_RULES = [
    Rule("line_name", "not_null"),
    Rule("line_number", "not_null"),
    Rule("company_name", "not_null"),
    Rule("region_id", "not_null"),
    Rule("region_name", "not_null"),
    Rule("region_color", "not_null", "error"),
    Rule("region_color", "accepted_values", "warn", tuple(ACCEPTED_REGION_COLORS)),
    Rule("qtd_running_buses", "not_null"),
    Rule("timestamp", "not_null"),
]

LANDED_ROW_RULES = [Rule(c, "not_null") for c in ["line_name", "line_number", "qtd_running_buses"]]
"""What every landed message should hold; an undecodable one fails all three."""

GARAGE_MODEL_RULES = [
    Rule(c, "not_null") for c in
    ["company_name", "agg_code_company_code", "agg_region_name", "agg_region_color",
     "total_stopped_buses", "timestamp"]
]


def evaluate_rules(model: DataFrame, rules: list[Rule], model_name: str) -> DataFrame:
    """One graded row per rule, all counted in a single pass over ``model``."""
    aggs = [F.count_if(r.failing()).alias(f"r{i}") for i, r in enumerate(rules)]
    counts = model.agg(*aggs)
    stack = ", ".join(
        f"'{r.column}', '{r.rule}', '{r.severity}', r{i}" for i, r in enumerate(rules))
    rows = counts.selectExpr(f"stack({len(rules)}, {stack}) as (column, rule, severity, failing_rows)")
    return rows.select(
        F.lit(model_name).alias("model"), "column", "rule", "severity",
        F.coalesce(F.col("failing_rows"), F.lit(0)).cast("long").alias("failing_rows"),
        F.when(F.coalesce(F.col("failing_rows"), F.lit(0)) == 0, F.lit("pass"))
        .otherwise(F.col("severity")).alias("status"),
    )


def observe_rules(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, Observation]:
    """``df``, and the failing rows of each rule (``r0``, ``r1``, ...), counted when an action runs over it."""
    counted = Observation()
    return df.observe(counted, *[F.count_if(r.failing()).alias(f"r{i}") for i, r in enumerate(rules)]), counted


def check_not_null(df: DataFrame) -> DataFrame:
    """Null count of every column, with the table's row count, in one scan."""
    cols = df.columns
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column, null_rows)", "rows").select(
        "column", F.col("null_rows").cast("long"), F.col("rows").cast("long"))


def check_accepted_values(df: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """Distinct values outside ``accepted`` with their row counts; nulls pass."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(accepted))
            .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("failing_rows")))
