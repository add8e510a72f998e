"""Message streams: a Kafka topic, or the file transport that stands in for a broker.

Both deliver the broker's record columns (``key, value, topic, partition,
offset, timestamp, timestampType``).  The file transport is a folder (or a
glob) of Parquet files with that schema; new files are new records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import schemas as S


RECORD_TIME_HEADER = "record_time_micros"
"""Kafka header with a record's own time, such as that of the poll it came from; it replaces the time of sending."""


def file_stream_path(root: str, name: str) -> str:
    """A glob naming exactly one landed Parquet table, usable as a file stream source.

    A file stream needs a folder or a glob; the braces make the single file a glob.
    """
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def message_stream(spark: SparkSession, *, transport: str = "files", path: str | None = None,
                   topic: str | None = None, bootstrap_servers: str | None = None,
                   starting_offsets: str = "latest", max_files_per_trigger: int | None = None,
                   min_partitions: int | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to one topic as a streaming DataFrame of raw records.

    On Kafka the stream starts from ``starting_offsets`` (``latest`` for a
    live feed, ``earliest`` for a backfill); a restart on a checkpoint
    resumes from the saved offsets instead.  ``min_partitions`` splits the
    offset ranges of a topic with few partitions over more tasks, and
    ``max_offsets_per_trigger`` caps a micro-batch, so a backlog after an
    outage is worked off over several batches instead of one huge one.  The
    file transport always starts from the first file not yet committed to
    the checkpoint.
    """
    if transport == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets)
                  .option("includeHeaders", "true"))
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        records = reader.load()
        sent = F.get(F.filter("headers", lambda h: h["key"] == RECORD_TIME_HEADER), 0)["value"].cast("string")
        return records.withColumn("timestamp", F.coalesce(
            F.timestamp_micros(sent.try_cast("long")), "timestamp")).drop("headers")
    if transport == "files":
        reader = spark.readStream.schema(S.MESSAGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    raise ValueError(f"unknown transport {transport!r}")


def table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Any landed Parquet table read as a stream of its files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
