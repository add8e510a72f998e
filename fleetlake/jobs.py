"""Registry of the end-to-end jobs by name, for command-line and scheduled runs."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans import catalog, garage, lake, messages, positions, quality, running, service, streams

_MODULES = [running, catalog, positions, garage, messages, quality, lake, service, streams]
_HELPERS = {"latest_folder", "land_lake", "publish_catalog", "ingest_topic", "standing_hour"}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job of ``fleetlake.plans`` taking ``(spark, root, ...)``, keyed by function name."""
    jobs: dict[str, Callable[..., DataFrame]] = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def run_job(spark: SparkSession, name: str, root: str, **params) -> DataFrame:
    jobs = available_jobs()
    if name not in jobs:
        raise KeyError(f"unknown job {name!r}; known: {', '.join(sorted(jobs))}")
    return jobs[name](spark, root, **params)
