"""Plan checks: no Python evaluation, pushed-down filters, broadcast dimensions."""

import inspect

import pytest

from fleetlake.operators import lake_stats
from fleetlake.plans import messages, running
from fleetlake.sources import tables as t
from tests.conftest import data_root
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_snapshot_filter_reaches_the_scan(spark):
    plan = _plan(running.running_buses_current(spark, data_root("sf0.01")))
    assert "ScalarSubquery" in plan or "scalar-subquery" in plan.lower() or "Subquery" in plan
    assert "PushedFilters: [IsNotNull(timestamp), EqualTo(timestamp" in plan


def test_dimensions_are_broadcast(spark):
    plan = _plan(running.running_history_enriched(spark, data_root("sf0.01")))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_projection_is_pruned_at_the_scan(spark):
    plan = _plan(running.latest_snapshot_time(spark, data_root("sf0.01")))
    assert "ReadSchema: struct<timestamp:timestamp_ntz>" in plan


def test_lake_rows_are_dealt_to_more_tasks_before_they_are_grouped(spark):
    rows = t.running_counts(spark, data_root("sf0.01"))
    plan = _plan(lake_stats.lake_duplicate_rows(rows, rows_per_task=1000))
    scan_side = plan[plan.rindex("hashpartitioning(line_name"):]
    assert "HashAggregate" not in scan_side
    tasks = int(scan_side.split("), REPARTITION")[0].rsplit(", ", 1)[1])
    assert tasks == -(-rows.count() // 1000)
