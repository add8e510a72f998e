"""Raw garage responses counted as they arrive, and what the counting streams do to their state."""

import json
import tempfile
import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fleetlake import schemas as S
from fleetlake.operators.garage import company_directory_flatten
from fleetlake.plans import garage, streams
from fleetlake.sources import tables as t
from fleetlake.streaming.sinks import batch_folder_writer
from tests.conftest import assert_same_rows, data_root

NINE = datetime(2026, 3, 10, 9)
RESPONSE = "response_id long, company_reference_code int, fetched_at timestamp, body string"
DOCUMENT = "response_id long, fetched_at timestamp, body string"


def directory_document(i, minute, name, areas=(1,)):
    """A made-up directory document that lists operator 10."""
    entries = [{"a": a, "e": [{"a": a, "c": 10, "n": name}, {"a": a, "c": 10, "n": name}]} for a in areas]
    return i, NINE + timedelta(minutes=minute), json.dumps({"hr": "06:00", "v": 3, "e": entries})


def response(i, minute, body):
    return i, 10, NINE + timedelta(minutes=minute), body if isinstance(body, str) else json.dumps(body)


def test_live_counts_add_up_to_the_batch_counts(spark):
    root = data_root("sf0.01")
    last = t.operator_directory(spark, root).agg(F.max("fetched_at")).first()[0]
    live = streams.garage_attach_live(spark, root).where(F.col("fetched_at") >= F.lit(last))
    per_minute = (live.groupBy(*S.COMPANY.fieldNames(), F.date_trunc("minute", "fetched_at").alias("timestamp"))
                  .agg(F.sum("total_stopped_buses").alias("total_stopped_buses")).where("total_stopped_buses > 0"))
    batch = garage.stopped_bus_count(spark, root).where(F.col("timestamp") > F.lit(last))
    assert batch.count()
    assert_same_rows(per_minute.where(F.col("timestamp") > F.lit(last)).select(*batch.columns).collect(), batch.collect())


def test_only_arrays_list_operators(spark):
    # Made-up directory: "x" is a string that looks like a list.
    body = json.dumps({"x": '[{"a":9,"e":[{"a":9,"c":9,"n":"no"}]}]', "e": [{"a": 1, "e": [{"a": 1, "c": 2, "n": "yes"}]}], "n": None})
    rows = spark.createDataFrame([(1, NINE, body), (2, NINE, "[]"), (3, NINE, None)], DOCUMENT)
    assert [r.company_name for r in company_directory_flatten(rows).collect()] == ["yes"]


def test_longer_history_makes_more_slices(spark, tmp_path):
    for days in (1, 10):
        rows = spark.range(100 * days).select((F.lit(NINE) + F.make_dt_interval(mins="id")).alias("timestamp"))
        sizes = []
        path = str(tmp_path / f"feed-{days}")
        streams.play_in_order(rows, "timestamp", path, lambda: sizes.append(spark.read.parquet(path).count()), 50)
        new = [b - a for a, b in zip([0, *sizes], sizes)]
        assert len(new) == 2 * days and max(new) < 75 and sizes[-1] == 100 * days


def test_history_is_read_as_often_for_many_slices_as_for_few(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(i):
        read.add(1)
        return i

    rows = spark.range(1000).select((F.lit(NINE) + F.make_dt_interval(mins="id")).alias("timestamp"),
                                    seen("id").alias("i"))
    path, latest = str(tmp_path / "feed"), []
    streams.play_in_order(rows, "timestamp", path, lambda: latest.append(spark.read.parquet(path).agg(F.max("i"), F.count("i")).first()), 50)
    assert len(latest) == 20 and latest[-1][1] == 1000
    assert all(top == n - 1 for top, n in latest)  # each slice goes on where the one before ended
    assert read.value <= 3000


def test_a_moment_with_most_rows_is_fed_in_slices_too(spark, tmp_path):
    rows = spark.range(1000).select(F.when(F.col("id") % 10 > 0, F.lit(NINE)).alias("timestamp"), "id")
    path, sizes = str(tmp_path / "feed"), []
    streams.play_in_order(rows, "timestamp", path, lambda: sizes.append(spark.read.parquet(path).count()), 100)
    assert max(b - a for a, b in zip([0, *sizes], sizes)) < 200
    assert spark.read.parquet(path).distinct().count() == sizes[-1] == 1000


def same_in_slices(spark, monkeypatch, job):
    whole = job(spark, data_root("sf0.001")).collect()
    monkeypatch.setattr(streams, "SLICE_MESSAGES", 15)
    assert whole
    assert_same_rows(job(spark, data_root("sf0.001")).collect(), whole)


def test_tumbling_counts_are_the_same_in_slices(spark, monkeypatch):
    same_in_slices(spark, monkeypatch, streams.stream_tumbling_count)


def test_closed_groups_are_the_same_in_slices(spark, monkeypatch):
    same_in_slices(spark, monkeypatch, streams.stream_watermark)


def test_hourly_counts_are_the_same_in_slices(spark, monkeypatch):
    same_in_slices(spark, monkeypatch, streams.garage_parked_counts)


def test_each_hour_folder_of_a_batch_gets_one_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stateful stream
    counts = session.range(0, 4000, 1, 8).select((F.col("id") % 5).cast("string").alias("hour"), "id")
    batch_folder_writer(str(tmp_path), ["hour"])(counts, 3)
    assert spark.read.parquet(str(tmp_path)).count() == 4000
    assert len(list(tmp_path.glob("hour=*/batch_id=3/*.parquet"))) == 5
