"""Column functions: accent folding, local time, encoding round trips."""

import tempfile
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.__main__ import main
from fleetlake.functions.text import fold_accents, fold_accents_lower
from fleetlake.functions.time import hour_folders, local_wall_clock, utc_wall_clock, wall_clock_instant
from fleetlake.operators.lake_stats import snapshot_gaps
from fleetlake.session import cluster_conf
from tests import brute_force as ref
from tests.conftest import data_root


def test_fold_examples(spark):
    df = spark.createDataFrame([("PÇA. CÓRREGO FUNDO",), ("Straße Æsir Øst",), ("abc 123",), (None,)], "s string")
    got = [tuple(r) for r in df.select(fold_accents("s"), fold_accents_lower("s")).collect()]
    assert got == [("PCA. CORREGO FUNDO", "pca. corrego fundo"), ("Strasse AEsir Ost", "strasse aesir ost"),
                   ("abc 123", "abc 123"), (None, None)]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x17F), max_size=12),
                min_size=1, max_size=20))
def test_fold_matches_python_and_is_idempotent(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "s string")
    rows = df.select("s", fold_accents("s").alias("f"), fold_accents(fold_accents("s")).alias("ff")).collect()
    for r in rows:
        assert r.f == ref.fold(r.s)
        assert r.ff == r.f


def test_local_time_keeps_both_instants_of_a_repeated_hour(spark):
    df = spark.createDataFrame([("2019-02-17 01:30:00",), ("2019-02-17 02:30:00",), ("2026-03-04 10:00:00.123456",)],
                               "s string").select(F.col("s").cast("timestamp").alias("ts"))
    got = [r.lt for r in df.select(local_wall_clock("ts", "America/Sao_Paulo").alias("lt")).collect()]
    assert got == [datetime(2019, 2, 16, 23, 30), datetime(2019, 2, 16, 23, 30), datetime(2026, 3, 4, 7, 0, 0, 123456)]


def test_hour_folders_are_zero_padded(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 4, 7, 5, 0, 100000),)], "ts timestamp_ntz")
    assert tuple(df.select(*hour_folders("ts")).first()) == ("2026", "03", "04", "07")


def test_cluster_conf_scales_partitions_with_input():
    small = cluster_conf(10 * 1024 ** 3, executors=2)
    large = cluster_conf(100 * 1024 ** 4)
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert int(large["spark.sql.shuffle.partitions"]) == 819200
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert "spark.sql.streaming.stateStore.providerClass" not in large
    assert "RocksDB" in cluster_conf(1, rocksdb_state=True)["spark.sql.streaming.stateStore.providerClass"]


def test_command_line_lists_and_runs_jobs(spark, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "running_buses_current" in listed and "quality_report" in listed
    out = tempfile.mkdtemp(prefix="run-cli-") + "/totals"
    assert main(["run", "company_running_totals", "--root", data_root("sf0.01"), "--output", out,
                 "--format", "json"]) == 0
    assert spark.read.json(out).count() == spark.read.json(out).select("company_name").distinct().count() > 0


def test_wall_clock_conversions_ignore_the_session_zone(spark):
    df = spark.createDataFrame([("2019-02-17 01:30:00",), ("2026-03-08 02:30:00",)], "s string").select(
        F.to_timestamp_ntz("s").alias("wall"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            inst = df.select(wall_clock_instant("wall").alias("i"))
            results.append([tuple(r) for r in inst.select(
                utc_wall_clock("i").alias("back"),
                local_wall_clock("i", "America/Sao_Paulo").alias("local")).collect()])
        assert results[0] == results[1] == results[2]
        assert [r[0] for r in results[0]] == [datetime(2019, 2, 17, 1, 30), datetime(2026, 3, 8, 2, 30)]
        assert [r[1] for r in results[0]] == [datetime(2019, 2, 16, 23, 30), datetime(2026, 3, 7, 23, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_snapshot_gaps_ignore_the_session_zone(spark):
    # Made-up snapshot times around the 2026-03-08 daylight-saving start of America/Los_Angeles.
    times = ["2026-03-08 01:58:00", "2026-03-08 02:30:00", "2026-03-08 03:10:00"]
    lake = spark.createDataFrame([(s,) for s in times], "s string").select(F.to_timestamp_ntz("s").alias("timestamp"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = sorted(r.gap_seconds for r in snapshot_gaps(lake).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1920.0, 2400.0]
