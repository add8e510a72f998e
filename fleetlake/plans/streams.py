"""Streaming jobs, run to completion with an ``availableNow`` trigger and read back.

In production the same queries run on the two-minute processing-time
trigger against a live topic; here each run uses fresh sink and checkpoint
folders below the shared folder, processes everything available and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake import schemas as S
from fleetlake.functions.time import hour_folders
from fleetlake.operators import garage as g
from fleetlake.sinks.files import read_hour_lake
from fleetlake.sinks.lake_log import landing_quality
from fleetlake.sinks.messages import publish_messages
from fleetlake.session import FLEET_ZONE, scratch_path
from fleetlake.sources import tables as t
from fleetlake.sources.messages import file_stream_path, message_stream, table_stream
from fleetlake.streaming import garage as gs
from fleetlake.streaming import ingest
from fleetlake.streaming.progress import BatchLog
from fleetlake.streaming.sinks import (
    AVAILABLE_NOW, apply_trigger, batch_folder_writer, console_sink as start_console, latest_per_key,
    read_batch_folders, run_to_completion, start_topic_sink, state_on_disk,
)
from fleetlake.streaming.windows import window_counts_stream

ROLLUP = T.StructType([
    T.StructField("company_reference_code", T.IntegerType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("total_stopped_buses", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("areas", T.ArrayType(T.IntegerType())),
])

WINDOW_COUNT = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("line_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("buses", T.LongType()),
])

COUNT_KEYS = ["code_area_operation", "company_reference_code", "company_name", "timestamp"]
COUNT_VALUES = ["total_stopped_buses"]


def _topic(root: str) -> str:
    return file_stream_path(root, t.POSITION_MESSAGES)


def message_stream_source(spark: SparkSession, root: str) -> DataFrame:
    """The running-bus topic read as a stream from its earliest record, landed and read back."""
    work = scratch_path(spark, "topic-copy")
    stream = message_stream(spark, path=_topic(root), starting_offsets="earliest")
    q = (stream.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(**AVAILABLE_NOW).start())
    run_to_completion(q)
    return spark.read.schema(S.MESSAGE).parquet(f"{work}/out")


def message_stream_sink(spark: SparkSession, root: str, topic: str = "fleet.positions.copy") -> DataFrame:
    """Copy the running-bus topic to a second topic unchanged (append mode, own checkpoint)."""
    work = scratch_path(spark, "topic-sink")
    stream = message_stream(spark, path=_topic(root))
    q = start_topic_sink(stream, topic, f"{work}/checkpoint", path=f"{work}/topic", trigger=AVAILABLE_NOW)
    run_to_completion(q)
    return spark.read.parquet(f"{work}/topic").select("key", "value")


def ingest_topic(spark: SparkSession, topic_path: str, lake_root: str, checkpoint: str, *,
                 clock: str = "processing", zone: str = FLEET_ZONE, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> None:
    """Land a message topic in the hourly lake and wait until everything available is in."""
    stream = message_stream(spark, path=topic_path, max_files_per_trigger=max_files_per_trigger)
    q = ingest.start_running_ingest(stream, lake_root, checkpoint, zone=zone,
                                    clock=clock,
                                    trigger=trigger or AVAILABLE_NOW)
    run_to_completion(q)


def running_buses_ingest(spark: SparkSession, root: str, clock: str = "processing") -> DataFrame:
    """Every running-bus message landed once as a typed row in the hourly lake, read back."""
    work = scratch_path(spark, "ingest")
    ingest_topic(spark, _topic(root), f"{work}/lake", f"{work}/checkpoint", clock=clock)
    return read_hour_lake(spark, f"{work}/lake")


def landed_batch_quality(spark: SparkSession, root: str) -> DataFrame:
    """The rules for landed messages, graded per batch while ingestion writes it."""
    work = scratch_path(spark, "graded-ingest")
    ingest_topic(spark, _topic(root), f"{work}/lake", f"{work}/checkpoint")
    return landing_quality(spark, f"{work}/lake").drop("entry")


def snapshot_stamp(spark: SparkSession, root: str, clock: str = "processing") -> DataFrame:
    """Parsed messages stamped with their micro-batch's processing time (or their own time)."""
    work = scratch_path(spark, "stamp")
    stream = message_stream(spark, path=_topic(root))
    rows = ingest.stamped_messages(stream, clock)
    q = (rows.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(**AVAILABLE_NOW).start())
    run_to_completion(q)
    return spark.read.parquet(f"{work}/out")


def hourly_lake_sink(spark: SparkSession, root: str) -> DataFrame:
    """Running counts re-landed as a stream under the hour folders of their own timestamps."""
    work = scratch_path(spark, "hourly-sink")
    stream = table_stream(spark, file_stream_path(root, t.RUNNING_COUNTS), S.RUNNING_LAKE)
    rows = stream.select(*S.LAKE_DATA_COLUMNS, *hour_folders("timestamp"))
    q = ingest.start_lake_sink(rows, f"{work}/lake", f"{work}/checkpoint", trigger=AVAILABLE_NOW)
    run_to_completion(q)
    return read_hour_lake(spark, f"{work}/lake")


SLICE_ROWS = 2_000_000
"""Lake rows that a stateful stream gets at a time when it is fed with landed history."""

SLICE_MESSAGES = 100_000
"""As ``SLICE_ROWS``, for garage messages, each of which lists a whole garage.

Starting the stream and saving its state takes seconds for every slice, however few messages it has."""

SLICE_FILES = 16
"""Files that a slice comes in, so that many tasks read it."""


def play_in_order(rows: DataFrame, time: str, path: str, advance, slice_rows: int) -> None:
    """Feed ``rows`` to a stream over ``path`` in order of ``time``, about ``slice_rows`` at once.

    A stateful stream closes groups as time moves on, so history has to reach it
    as a live feed would: each slice is written in parallel, then ``advance`` runs
    the query over it and stops.  The checkpoint carries the state to the next
    slice.  Longer history makes more slices, not larger ones, and one pass parts
    it into a folder for each, so that no slice reads the others again.
    """
    slices = -(-rows.count() // slice_rows)
    if slices <= 1:
        rows.write.mode("append").parquet(path)
        return advance()
    # The hash spreads the many rows of one moment over tasks; a moment that two slices share is not late in the second.
    parted = rows.repartitionByRange(slices * SLICE_FILES, F.col(time), F.xxhash64(*rows.columns))
    (parted.withColumn("_slice", F.floor(F.spark_partition_id() / SLICE_FILES).cast("int"))
     .write.partitionBy("_slice").parquet(f"{path}-slices"))
    every = rows.sparkSession.read.parquet(f"{path}-slices")
    for k in range(slices):
        every.where(F.col("_slice") == k).drop("_slice").write.mode("append").parquet(path)
        advance()


def _garage_topic(spark: SparkSession, root: str, work: str) -> DataFrame:
    """The garage messages (record time = response fetch time), published to a file topic."""
    companies = g.latest_directory(t.operator_directory(spark, root))
    records = g.garage_feed_publish(t.garage_snapshots(spark, root), companies)
    path = f"{work}/topic-garage"
    publish_messages(records.select("key", "value", F.col("fetched_at").alias("timestamp")),
                     "fleet.garage", path=path)
    return spark.read.parquet(path)


def _run_count_stream(spark: SparkSession, root: str, work: str, rollup=None, hourly: bool = False) -> str:
    sink, feed = f"{work}/counts", f"{work}/feed"

    def advance() -> None:
        counts = gs.stopped_bus_count_stream(message_stream(spark, path=feed))
        if hourly:
            counts = gs.with_local_hour_folders(counts, FLEET_ZONE)
        writer = (counts.writeStream.outputMode("update")
                  .foreachBatch(batch_folder_writer(sink, list(S.HOUR_FOLDERS) if hourly else [], rollup=rollup))
                  .option("checkpointLocation", f"{work}/checkpoint"))
        run_to_completion(apply_trigger(writer, AVAILABLE_NOW).start())

    play_in_order(_garage_topic(spark, root, work), "timestamp", feed, advance, SLICE_MESSAGES)
    return sink


def stream_tumbling_count(spark: SparkSession, root: str) -> DataFrame:
    """Parked vehicle entries per snapshot, area and operator from a stateful update-mode stream."""
    work = scratch_path(spark, "garage-count")
    sink = _run_count_stream(spark, root, work)
    return _read_counts(spark, sink)


def _read_counts(spark: SparkSession, sink: str) -> DataFrame:
    out = latest_per_key(spark, sink, COUNT_KEYS, COUNT_VALUES, empty_schema=S.GARAGE_COUNT)
    return out.select(*S.GARAGE_COUNT.fieldNames())


def garage_parked_counts(spark: SparkSession, root: str) -> DataFrame:
    """The garage pipeline: directory + responses -> messages -> stateful count -> hourly folders."""
    work = scratch_path(spark, "garage-lake")
    sink = _run_count_stream(spark, root, work, hourly=True)
    return _read_counts(spark, sink)


def aggregate_lake_sink(spark: SparkSession, root: str) -> DataFrame:
    """Update-mode garage counts written per batch under hourly folders, read back latest per key."""
    return garage_parked_counts(spark, root)


def stream_batch_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Each emitted batch of garage counts rolled up to one row per operator and total."""
    work = scratch_path(spark, "garage-rollup")
    sink = _run_count_stream(spark, root, work, rollup=gs.rollup_batch)
    keys = ["company_reference_code", "company_name", "timestamp"]
    out = latest_per_key(spark, sink, keys, ["total_stopped_buses", "areas"], empty_schema=ROLLUP)
    return out.select("company_reference_code", "company_name", "total_stopped_buses", "timestamp", "areas")


def stream_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Garage counts emitted in append mode: a group is written only once the two-minute
    watermark has passed it, after which its state is evicted and late rows are dropped."""
    work = scratch_path(spark, "garage-append")
    feed = f"{work}/feed"

    def advance() -> None:
        counts = gs.stopped_bus_count_stream(message_stream(spark, path=feed))
        run_to_completion(counts.writeStream.outputMode("append").format("parquet").option("path", f"{work}/out")
                          .option("checkpointLocation", f"{work}/checkpoint").trigger(**AVAILABLE_NOW).start())

    play_in_order(_garage_topic(spark, root, work), "timestamp", feed, advance, SLICE_MESSAGES)
    return spark.read.schema(S.GARAGE_COUNT).parquet(f"{work}/out")


def stream_state_report(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch of the garage count: rows read, groups open and closed, and rows that came too late."""
    log = BatchLog()
    spark.streams.addListener(log)
    work = scratch_path(spark, "garage-state")
    feed = f"{work}/feed"

    def advance() -> None:
        q = (gs.stopped_bus_count_stream(message_stream(spark, path=feed)).writeStream.outputMode("update")
             .foreachBatch(batch_folder_writer(f"{work}/counts", []))
             .option("checkpointLocation", f"{work}/checkpoint").trigger(**AVAILABLE_NOW).start())
        run_to_completion(q)
        log.wait_for(q)

    try:
        play_in_order(_garage_topic(spark, root, work), "timestamp", feed, advance, SLICE_MESSAGES)
    finally:
        spark.streams.removeListener(log)
    return log.table(spark).drop("query")


def garage_attach_live(spark: SparkSession, root: str) -> DataFrame:
    """Parked vehicles per raw garage response and directory entry of its operator, counted as responses arrive."""
    work = scratch_path(spark, "garage-attach")
    responses = table_stream(spark, file_stream_path(root, t.GARAGE_SNAPSHOTS), t.garage_snapshots(spark, root).schema)
    run_to_completion(gs.start_garage_attach(responses, t.table_path(root, t.OPERATOR_DIRECTORY), f"{work}/counts",
                                             f"{work}/checkpoint", AVAILABLE_NOW))
    return gs.read_attached(spark, f"{work}/counts")


def _play_window_counts(spark: SparkSession, root: str, work: str, modes: list[str], slice_rows: int) -> None:
    """Count the lake's windows in a stream for each output mode, and write what it emits below ``work``."""
    counts = t.running_counts(spark, root).where(F.col("timestamp").isNotNull()).select(*S.LAKE_DATA_COLUMNS)

    def advance() -> None:
        for mode in modes:
            stream = table_stream(spark, f"{work}/feed", counts.schema)
            writer = (window_counts_stream(stream).writeStream.outputMode(mode)
                      .foreachBatch(batch_folder_writer(f"{work}/{mode}", []))
                      .option("checkpointLocation", f"{work}/checkpoint-{mode}"))
            run_to_completion(apply_trigger(writer, AVAILABLE_NOW).start())

    play_in_order(counts, "timestamp", f"{work}/feed", advance, slice_rows)


def stream_window_count(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows and buses per line in two-minute tumbling windows of a stream."""
    work = scratch_path(spark, "window-count")
    _play_window_counts(spark, root, work, ["update"], SLICE_ROWS)
    keys = ["window_start", "line_name", "line_number"]
    return latest_per_key(spark, f"{work}/update", keys, ["window_end", "rows", "buses"],
                          empty_schema=WINDOW_COUNT).select(
        "window_start", "window_end", "line_name", "line_number", "rows", "buses")


def stream_output_modes(spark: SparkSession, root: str) -> DataFrame:
    """The windowed running count emitted in append, update and complete mode.

    Returns, per mode, how many rows the sink received and how many distinct
    windows they cover: append holds back windows the watermark has not
    closed, update re-emits changed groups, complete re-emits everything.
    Complete mode never closes a window, so slices don't bound its state, and
    each one writes the whole history again: it gets the history in two at most,
    and keeps its state on disk.
    """
    closing, whole = scratch_path(spark, "modes-closing"), scratch_path(spark, "modes-complete")
    _play_window_counts(spark, root, closing, ["append", "update"], SLICE_ROWS)
    half = -(-t.running_counts(spark, root).count() // 2)
    with state_on_disk(spark):
        _play_window_counts(spark, root, whole, ["complete"], max(SLICE_ROWS, half))
    results = []
    for mode, work in [("append", closing), ("update", closing), ("complete", whole)]:
        emitted = read_batch_folders(spark, f"{work}/{mode}", WINDOW_COUNT)
        results.append(emitted.agg(F.lit(mode).alias("mode"), F.count(F.lit(1)).alias("rows_emitted"),
                                   F.countDistinct("window_start").alias("windows")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def console_sink(spark: SparkSession, root: str) -> DataFrame:
    """Print per-line running totals of the lake stream to the console in complete mode.

    Returns the same totals computed in batch, for comparison with what was printed.
    """
    work = scratch_path(spark, "console")
    stream = table_stream(spark, file_stream_path(root, t.RUNNING_COUNTS), S.RUNNING_LAKE)
    totals = stream.groupBy("line_name", "line_number").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qtd_running_buses").alias("buses"))
    run_to_completion(start_console(totals, "complete", AVAILABLE_NOW, f"{work}/checkpoint"))
    return t.running_counts(spark, root).groupBy("line_name", "line_number").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qtd_running_buses").alias("buses"))


def stream_checkpoint_resume(spark: SparkSession, root: str, rounds: int = 3) -> DataFrame:
    """Ingest the topic in rounds, stopping after each and restarting on the same checkpoint.

    The last restart finds nothing new.  No message is lost or landed twice.
    """
    work = scratch_path(spark, "resume")
    topic, lake, checkpoint = f"{work}/topic", f"{work}/lake", f"{work}/checkpoint"
    records = t.position_messages(spark, root)
    part = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(rounds))
    for r in range(rounds):
        records.where(part == r).write.mode("append").parquet(topic)
        ingest_topic(spark, topic, lake, checkpoint)
    ingest_topic(spark, topic, lake, checkpoint)
    return read_hour_lake(spark, lake)


# Reference SQL (DuckDB dialect) over the landed tables.

MESSAGE_RECORDS_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', timestamp) AS timestamp, timestampType
FROM position_messages"""

MESSAGE_KEY_VALUES_SQL = "SELECT key, value FROM position_messages"

RELANDED_LAKE_SQL = """
SELECT line_name, line_number, qtd_running_buses, timestamp, strftime(timestamp, '%Y') AS year,
       strftime(timestamp, '%m') AS month, strftime(timestamp, '%d') AS day, strftime(timestamp, '%H') AS hour
FROM running_counts"""

WINDOW_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 2 MINUTE, timestamp) AS window_start,
       time_bucket(INTERVAL 2 MINUTE, timestamp) + INTERVAL 2 MINUTE AS window_end,
       line_name, line_number, count(*) AS rows, sum(qtd_running_buses) AS buses
FROM running_counts WHERE line_name IS NOT NULL AND line_number IS NOT NULL
GROUP BY 1, 2, 3, 4"""

LINE_TOTALS_SQL = """
SELECT line_name, line_number, count(*) AS rows, sum(qtd_running_buses) AS buses
FROM running_counts GROUP BY 1, 2"""
