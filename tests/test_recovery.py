"""Ingestion survives a crash between writing a batch and committing it."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.plans.streams import ingest_topic
from fleetlake.session import FLEET_ZONE
from fleetlake.sinks.files import read_hour_lake
from fleetlake.sources import tables as t
from fleetlake.sources.messages import message_stream
from fleetlake.streaming.ingest import start_running_ingest
from fleetlake.streaming.sinks import batch_folder_writer, latest_per_key
from tests.conftest import data_root


def test_replayed_batch_lands_once(spark):
    root = data_root("odd")
    work = tempfile.mkdtemp(prefix="run-replay-")
    topic, lake, checkpoint = f"{work}/topic", f"{work}/lake", f"{work}/checkpoint"
    messages = t.position_messages(spark, root)
    half = F.pmod(F.col("offset"), F.lit(2)) == 0
    messages.where(half).coalesce(1).write.parquet(topic)
    ingest_topic(spark, topic, lake, checkpoint, clock="message")
    messages.where(~half).coalesce(1).write.mode("append").parquet(topic)
    ingest_topic(spark, topic, lake, checkpoint, clock="message")

    # Forget that the last batch was committed, as if the job died right after writing it.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    ingest_topic(spark, topic, lake, checkpoint, clock="message")

    landed = read_hour_lake(spark, lake)
    assert landed.count() == messages.count()
    clean = f"{work}/clean"
    ingest_topic(spark, topic, f"{clean}/lake", f"{clean}/checkpoint", clock="message")
    once = read_hour_lake(spark, f"{clean}/lake")
    assert landed.exceptAll(once).count() == 0 and once.exceptAll(landed).count() == 0


def test_message_clock_is_local_time_of_each_message(spark):
    root = data_root("odd")
    work = tempfile.mkdtemp(prefix="run-clock-")
    messages = t.position_messages(spark, root)
    messages.coalesce(1).write.parquet(f"{work}/topic")
    ingest_topic(spark, f"{work}/topic", f"{work}/lake", f"{work}/checkpoint", clock="message")
    landed = read_hour_lake(spark, f"{work}/lake")
    want = messages.select(F.convert_timezone(F.lit("UTC"), F.lit("America/Sao_Paulo"),
                                              F.col("timestamp").cast("timestamp_ntz")).alias("timestamp"))
    assert landed.select("timestamp").exceptAll(want).count() == 0
    assert want.exceptAll(landed.select("timestamp")).count() == 0


def test_batch_folder_writer_replaces_a_replayed_batch(spark):
    root = tempfile.mkdtemp(prefix="run-batches-") + "/counts"
    write = batch_folder_writer(root, ["hour"])
    # Made-up emitted counts for two batches; batch 1 is written twice, as after a crash.
    b0 = spark.createDataFrame([("k1", 1, "10"), ("k2", 5, "10")], "key string, total long, hour string")
    b1 = spark.createDataFrame([("k1", 2, "10")], "key string, total long, hour string")
    b1_replay = spark.createDataFrame([("k1", 3, "10"), ("k3", 7, "11")], "key string, total long, hour string")
    write(b0, 0)
    write(b1, 1)
    write(b1_replay, 1)
    write(spark.createDataFrame([], b0.schema), 2)
    got = {r.key: r.total for r in latest_per_key(spark, root, ["key"], ["total"]).collect()}
    assert got == {"k1": 3, "k2": 5, "k3": 7}
    assert not any("batch_id=2" in d for _, dirs, _ in os.walk(root) for d in dirs)


def test_a_stream_without_batches_reads_back_empty(spark):
    missing = tempfile.mkdtemp(prefix="run-none-") + "/never-written"
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("total", T.LongType())])
    assert latest_per_key(spark, missing, ["key"], ["total"], empty_schema=schema).count() == 0


def test_ingest_on_a_processing_time_trigger(spark):
    root = data_root("odd")
    work = tempfile.mkdtemp(prefix="run-trigger-")
    t.position_messages(spark, root).coalesce(1).write.parquet(f"{work}/topic")
    stream = message_stream(spark, path=f"{work}/topic")
    q = start_running_ingest(stream, f"{work}/lake", f"{work}/checkpoint", zone=FLEET_ZONE,
                             trigger={"processingTime": "1 second"})
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    landed = read_hour_lake(spark, f"{work}/lake")
    assert landed.count() == t.position_messages(spark, root).count()
    assert landed.select("timestamp").distinct().count() == 1
