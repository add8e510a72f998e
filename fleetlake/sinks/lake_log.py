"""An hourly lake with a log, so that an hour can be rewritten while a stream keeps landing.

Each write has a folder of its own, ``data/write=<id>``, with hour folders inside.  Its
hours count once an entry in ``log`` adds them, and stop counting once a later entry
removes them.  An entry is one small file that appears whole or not at all: readers see an
hour before or after a change, never in between, and a write that broke off never shows.

Entries have names.  A name can be taken once, so a stream that names its entries
by batch lands a replayed batch once.  No file is ever changed or deleted; what no
longer counts is listed by ``unused_hours`` for the storage's own clean-up.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import schemas as S
from fleetlake.functions.time import hour_predicate
from fleetlake.operators.quality import Rule, observe_rules

SUMMARY = "summary-"
"""Starts the names of entries that repeat what earlier entries say, and name those, so that readers can skip them."""


class LakeLog:
    """The log of the lake at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        path, store = self._path(f"log/{name}".rstrip("/"))
        return store.exists(path)

    def _names(self) -> list[str]:
        path, store = self._path("log")
        names = [f.getPath().getName() for f in store.listStatus(path)] if store.exists(path) else []
        return [n for n in names if not n.startswith((".", "_"))]

    def _read(self, names: list[str]) -> list[tuple[str, str]]:
        """``(what, value)`` of every line in these entries."""
        if not names:
            return []
        lines = self.spark.read.schema("what string, value string").json([f"{self.root}/log/{n}" for n in names])
        return [tuple(r) for r in lines.collect()]

    def state(self) -> tuple[set[str], list[str]]:
        """The hour folders that count, below ``data``, and the entries that say so."""
        names = self._names()
        summaries = self._read([n for n in names if n.startswith(SUMMARY)])
        covered = {value for what, value in summaries if what == "covers"}
        current = [n for n in names if n not in covered]
        lines = self._read(current)
        removed = {value for what, value in lines if what == "remove"}
        return {value for what, value in lines if what == "add"} - removed, current

    def commit(self, name: str, **facts) -> bool:
        """Add an entry of facts, such as ``add=[folder, ...]``; False if its name is taken."""
        if self.exists(name):
            return False
        lines = [json.dumps({"what": what, "value": value}) + "\n" for what, values in facts.items() for value in values]
        draft, store = self._path(f"log/_{uuid.uuid4().hex}")
        out = store.create(draft, False)
        out.write(bytearray("".join(lines).encode()))
        out.close()
        return store.rename(draft, self._path(f"log/{name}")[0])

    def write(self, rows: DataFrame) -> list[str]:
        """Write rows below their hour folders, few files an hour, and return these folders; none counts yet."""
        write = f"write=w{uuid.uuid4().hex}"
        # Spark sizes the tasks of the write by its data; the session of a stream has that switched off.
        with setting(rows.sparkSession, "spark.sql.adaptive.enabled", "true"):
            (rows.select(*S.RUNNING_LAKE.fieldNames()).hint("rebalance", *S.HOUR_FOLDERS)
             .write.partitionBy(*S.HOUR_FOLDERS).parquet(f"{self.root}/data/{write}"))
        pattern, store = self._path("/".join(["data", write, *(f"{c}=*" for c in S.HOUR_FOLDERS)]))
        return [str(f.getPath()).rpartition("/data/")[2] for f in store.globStatus(pattern) or []]

    def read(self, folders: set[str] | list[str]) -> DataFrame:
        """The rows of some hour folders; only these are listed."""
        if not folders:
            return self.spark.createDataFrame([], S.RUNNING_LAKE)
        base = f"{self.root}/data"
        # Folders are listed in tasks; one for each of them would take longer than the listing.
        tasks = 4 * self.spark.sparkContext.defaultParallelism
        with setting(self.spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks)):
            rows = self.spark.read.schema(S.RUNNING_LAKE).option("basePath", base).parquet(*(f"{base}/{f}" for f in sorted(folders)))
        return rows.select(*S.RUNNING_LAKE.fieldNames())


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Use another value of a setting for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def folder_hour(folder: str) -> tuple[str, ...]:
    """Year, month, day and hour of an hour folder."""
    return tuple(part.partition("=")[2] for part in folder.split("/")[-len(S.HOUR_FOLDERS):])


def append_rows(rows: DataFrame, lake_root: str, name: str | None = None, rules: list[Rule] | None = None) -> None:
    """Land rows in the lake; nothing happens if an entry ``name`` has landed before.

    ``rules`` are counted while the rows are written, and their results stand in the same entry.
    """
    log = LakeLog(rows.sparkSession, lake_root)
    name = name or f"append-{uuid.uuid4().hex}"
    if log.exists(name):
        return
    failing = None
    if rules:
        rows, failing = observe_rules(rows, rules)
    if folders := log.write(rows):
        counts = [json.dumps([r.column, r.rule, r.severity, failing.get[f"r{i}"]]) for i, r in enumerate(rules or [])]
        log.commit(name, add=folders, failing=counts)


def landing_quality(spark: SparkSession, lake_root: str) -> DataFrame:
    """How each landed batch met the rules it was landed with: one graded row per entry and rule."""
    log = LakeLog(spark, lake_root)
    if not log.exists():
        return spark.createDataFrame([], "entry string, column string, rule string, severity string, failing_rows long, status string")
    fact = F.from_json("value", "array<string>")
    counted = (spark.read.schema("what string, value string").json(f"{log.root}/log").where("what = 'failing'")
               .select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("entry"), fact.alias("f")))
    failing = F.col("f")[3].cast("long")
    return counted.select("entry", F.col("f")[0].alias("column"), F.col("f")[1].alias("rule"), F.col("f")[2].alias("severity"),
                          failing.alias("failing_rows"), F.when(failing == 0, "pass").otherwise(F.col("f")[2]).alias("status"))


def read_logged_lake(spark: SparkSession, lake_root: str, as_of: tuple[str, str, str, str] | None = None) -> DataFrame:
    """All rows that count, or those of one hour, whose folders alone are listed."""
    log = LakeLog(spark, lake_root)
    folders = log.state()[0]
    if as_of:
        return log.read([f for f in folders if folder_hour(f) == tuple(as_of)]).where(hour_predicate(as_of))
    return log.read(folders)


def rewrite(log: LakeLog, rows: DataFrame | None, remove: set[str], kind: str) -> None:
    """Put ``rows`` in the place of hour folders; what lands in these hours meanwhile stays.

    One job at a time may rewrite a lake.  If another one took a folder away since, this one fails
    and leaves the lake as it is.
    """
    add = log.write(rows) if rows is not None else []
    if gone := remove - log.state()[0]:
        raise RuntimeError(f"another job has rewritten {len(gone)} hour folders of {log.root}; run this one again")
    log.commit(f"{kind}-{uuid.uuid4().hex}", add=add, remove=sorted(remove))


def replace_hour(rows: DataFrame, lake_root: str, as_of: tuple[str, str, str, str]) -> None:
    """Replace one hour of the lake by ``rows``, all of that hour; a stream may land rows meanwhile."""
    log = LakeLog(rows.sparkSession, lake_root)
    rewrite(log, rows, {f for f in log.state()[0] if folder_hour(f) == tuple(as_of)}, "replace")


def wall_clock_hour(folder: str) -> datetime | None:
    """The hour of a folder as a time; None for rows without a time."""
    try:
        return datetime(*map(int, folder_hour(folder)))
    except ValueError:
        return None


def maintain_lake(spark: SparkSession, lake_root: str, keep_days: int = 30) -> None:
    """Merge the writes of each hour that is over and drop hours more than ``keep_days`` before the newest one.

    Both take effect in one entry.  A run that breaks off changes nothing, and one that
    finds nothing to do adds no entry.  Afterwards readers take the log from a summary.
    """
    log = LakeLog(spark, lake_root)
    folders, entries = log.state()
    hours: dict[datetime, set[str]] = {}
    for folder in folders:
        if (hour := wall_clock_hour(folder)) is not None:
            hours.setdefault(hour, set()).add(folder)
    if not hours:
        return
    newest = max(hours)
    expired = {f for hour, found in hours.items() if hour < newest - timedelta(days=keep_days) for f in found}
    split = {f for hour, found in hours.items() if hour != newest and len(found) > 1 for f in found} - expired
    if expired or split:
        rewrite(log, log.read(split) if split else None, expired | split, "maintain")
        folders, entries = log.state()
    if len(entries) > 1:
        log.commit(f"{SUMMARY}{uuid.uuid4().hex}", add=sorted(folders), covers=sorted(entries))


def unused_hours(spark: SparkSession, lake_root: str) -> list[str]:
    """Hour folders that no longer count or never did, such as merged, expired and broken-off writes.

    A reader that started before a change may still need its old folders, and a write that is
    under way isn't logged yet, so leave a day before removing any.
    """
    log = LakeLog(spark, lake_root)
    used = log.state()[0]
    pattern, store = log._path("/".join(["data", "write=*", *(f"{c}=*" for c in S.HOUR_FOLDERS)]))
    found = {str(f.getPath()).rpartition("/data/")[2] for f in store.globStatus(pattern) or []}
    return sorted(found - used)


def hour_versions(spark: SparkSession, lake_root: str) -> DataFrame:
    """Each hour with the number of its folders and a hash of their names, which changes with its content."""
    rows = [(*folder_hour(f), f) for f in LakeLog(spark, lake_root).state()[0]]
    named = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (*S.HOUR_FOLDERS, "folder")))
    return named.groupBy(*S.HOUR_FOLDERS).agg(F.count(F.lit(1)).alias("files"), F.bit_xor(F.xxhash64("folder")).alias("state"))
