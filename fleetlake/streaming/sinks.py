"""Streaming sinks: idempotent per-batch folders, console output, triggers."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TWO_MINUTES = {"processingTime": "2 minutes"}
"""The production cadence: one micro-batch every two minutes."""

AVAILABLE_NOW = {"availableNow": True}
"""Process everything available, in as many micro-batches as the source limits allow, then stop."""


def apply_trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or TWO_MINUTES))


def batch_folder_writer(root: str, partition_cols: list[str], rollup=None, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each micro-batch to its own ``batch_id`` folder.

    The batch is written with dynamic partition overwrite on
    ``partition_cols + [batch_id]``: a batch replayed after a failure
    replaces exactly the folders it wrote before, and an empty batch writes
    nothing.  ``rollup`` optionally transforms each batch first.  Rows of one
    folder are brought together, so that not every task writes a file to every folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = rollup(batch) if rollup is not None else batch
        if partition_cols:
            out = out.repartition(*partition_cols)  # adaptive hints do nothing inside a stateful stream
        (out.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols, "batch_id").format(fmt).save(root))
    return write


def read_batch_folders(spark: SparkSession, root: str, empty_schema: StructType | None = None) -> DataFrame:
    """Every row written by ``batch_folder_writer``, with its ``batch_id``.

    A stream that never emitted a batch leaves no folder; with
    ``empty_schema`` (the rows' schema, without ``batch_id``) that reads as
    an empty result instead of an error.
    """
    try:
        return spark.read.parquet(root)
    except AnalysisException as err:
        if empty_schema is None or "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], empty_schema).withColumn("batch_id", F.lit(None).cast("long"))


def latest_per_key(spark: SparkSession, root: str, keys: list[str], value_cols: list[str],
                   empty_schema: StructType | None = None) -> DataFrame:
    """Read batch folders back, keeping for each key the row of the latest batch."""
    df = read_batch_folders(spark, root, empty_schema)
    latest = F.max(F.struct("batch_id", *value_cols))
    return df.groupBy(*keys).agg(latest.alias("_l")).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in value_cols])


def print_rows(df: DataFrame) -> None:
    """Print every row in full, tab-separated under a header; the driver holds one partition at a time."""
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("NULL" if v is None else str(v) for v in row))


def console_sink(stream: DataFrame, output_mode: str = "complete", trigger: dict | None = None,
                 checkpoint: str | None = None):
    """Print every trigger's whole result, untruncated, to the driver's console."""
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        print_rows(batch)

    w = stream.writeStream.foreachBatch(show).outputMode(output_mode)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return apply_trigger(w, trigger).start()


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query, surfacing its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, for state that outgrows the executors' memory."""
    before = {k: spark.conf.get(k, None) for k in STATE_ON_DISK}
    for k, v in STATE_ON_DISK.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def start_topic_sink(stream: DataFrame, topic: str, checkpoint: str, *, transport: str = "files",
                     path: str | None = None, bootstrap_servers: str | None = None,
                     trigger: dict | None = None):
    """Write a stream's ``key``/``value`` records to ``topic`` in append mode.

    Each sink has its own checkpoint.  On the file transport the records land
    as Parquet files with the topic name; on Kafka the broker assigns offsets.
    """
    records = stream.select("key", "value")
    if transport == "kafka":
        w = (records.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
             .option("topic", topic))
    elif transport == "files":
        if path is None:
            raise ValueError("the file transport needs a path")
        w = records.withColumn("topic", F.lit(topic)).writeStream.format("parquet").option("path", path)
    else:
        raise ValueError(f"unknown transport {transport!r}")
    w = w.outputMode("append").option("checkpointLocation", checkpoint)
    return apply_trigger(w, trigger).start()
