"""The lake's log: hours are rewritten, merged and dropped while a stream keeps landing."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlake import schemas as S
from fleetlake.plans import lake
from fleetlake.plans.streams import ingest_topic
from fleetlake.sinks import lake_log
from fleetlake.sinks.files import read_hour_lake
from fleetlake.sources import tables as t
from tests.conftest import assert_same_rows, data_root

NOON = datetime(2026, 3, 5, 12)


def rows_at(spark, *hours, count=1):
    """Made-up lake rows, one for each hour counted from noon."""
    rows = []
    for hour in hours:
        at = NOON + timedelta(hours=hour)
        rows.append(("a", 1, count, at, *at.strftime("%Y %m %d %H").split()))
    return spark.createDataFrame(rows, S.RUNNING_LAKE)


def counts(df):
    return sorted((r.timestamp, r.qtd_running_buses) for r in df.collect())


def test_an_hour_is_rewritten_while_the_stream_keeps_landing(spark):
    root = data_root("odd")
    work = tempfile.mkdtemp(prefix="run-rewrite-")
    topic, target, checkpoint = f"{work}/topic", f"{work}/lake", f"{work}/checkpoint"
    messages = t.position_messages(spark, root)
    late = F.pmod("offset", F.lit(2)) == 0
    messages.where(~late).coalesce(1).write.parquet(topic)
    ingest_topic(spark, topic, target, checkpoint, clock="message")
    before = read_hour_lake(spark, target)
    hours = before.groupBy(*S.HOUR_FOLDERS).count().orderBy(F.desc("count")).first()[:4]
    others = [r for r in before.collect() if tuple(r[4:]) != hours]

    fixed = lake.lake_hour_backfill(spark, root, as_of=hours, lake_root=target)
    assert fixed.count() == lake.lake_hour_backfill(spark, root, as_of=hours).count() > 0
    assert_same_rows(read_hour_lake(spark, target).collect(), others + fixed.collect())

    # The last batch is landed again, as if the job had died before its checkpoint was written.
    commits = os.path.join(checkpoint, "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    ingest_topic(spark, topic, target, checkpoint, clock="message")
    assert_same_rows(read_hour_lake(spark, target).collect(), others + fixed.collect())

    messages.where(late).coalesce(1).write.mode("append").parquet(topic)
    ingest_topic(spark, topic, target, checkpoint, clock="message")
    assert read_hour_lake(spark, target).count() == len(others) + fixed.count() + messages.where(late).count()


def test_rows_landing_during_a_rewrite_stay(spark, tmp_path):
    root = str(tmp_path / "lake")
    lake_log.append_rows(rows_at(spark, 0, 1), root)
    log = lake_log.LakeLog(spark, root)
    seen = {f for f in log.state()[0] if lake_log.folder_hour(f)[3] == "12"}
    lake_log.append_rows(rows_at(spark, 0, count=7), root)
    lake_log.rewrite(log, rows_at(spark, 0, count=5), seen, "replace")
    assert counts(read_hour_lake(spark, root)) == [(NOON, 5), (NOON, 7), (NOON + timedelta(hours=1), 1)]
    with pytest.raises(RuntimeError, match="another job"):  # its view of the lake is out of date
        lake_log.rewrite(log, rows_at(spark, 0, count=6), seen, "replace")
    assert counts(read_hour_lake(spark, root, as_of=("2026", "03", "05", "12"))) == [(NOON, 5), (NOON, 7)]


def test_maintenance_merges_past_hours_and_drops_old_ones(spark, tmp_path):
    root = str(tmp_path / "lake")
    for count in range(3):
        lake_log.append_rows(rows_at(spark, 0, 1, -24 * 30, -24 * 30 + 1, count=count), root)
    lake_log.append_rows(rows_at(spark), root)  # a batch without rows
    kept = [r for r in read_hour_lake(spark, root).collect() if r.timestamp > NOON - timedelta(days=30)]
    # A run that broke off before its entry leaves files that don't count.
    lake_log.LakeLog(spark, root).write(rows_at(spark, 0, count=99))
    lake_log.maintain_lake(spark, root)
    assert_same_rows(read_hour_lake(spark, root).collect(), kept)
    log = lake_log.LakeLog(spark, root)
    folders, entries = log.state()
    assert sorted(lake_log.folder_hour(f)[3] for f in folders) == ["12", "13", "13", "13", "13"]  # the newest hour may still grow
    assert len(entries) == 1 and len(lake_log.unused_hours(spark, root)) == 3 + 3 + 3 + 1
    names = set(os.listdir(f"{root}/log"))
    lake_log.maintain_lake(spark, root)
    assert set(os.listdir(f"{root}/log")) == names
    lake_log.append_rows(rows_at(spark, 2, count=4), root)
    lake_log.maintain_lake(spark, root)
    # With a newer hour, one more is over and one more is too old.
    assert read_hour_lake(spark, root).count() == len(kept) + 1 - 3 and len(log.state()[0]) == 3


def test_batches_are_graded_while_they_land(spark):
    root = data_root("odd")
    work = tempfile.mkdtemp(prefix="run-graded-")
    ingest_topic(spark, f"{root}/{{position_messages}}.parquet", f"{work}/lake", f"{work}/checkpoint")
    landed = read_hour_lake(spark, f"{work}/lake")
    got = {r.column: (r.failing_rows, r.status) for r in lake_log.landing_quality(spark, f"{work}/lake").collect()}
    want = {c: landed.where(F.col(c).isNull()).count() for c in ("line_name", "line_number", "qtd_running_buses")}
    assert got == {c: (n, "warn" if n else "pass") for c, n in want.items()} and want["line_name"]
    assert lake_log.landing_quality(spark, f"{work}/none").count() == 0
