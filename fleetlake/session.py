"""Session helpers: scratch locations, the fleet's time zone and settings for large inputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

FLEET_ZONE = "America/Sao_Paulo"
"""The fleet's local time zone (UTC-3 without daylight saving since 2019)."""

def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that materialise intermediate tables, streaming checkpoints or
    output lakes put them below this folder, which every executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh
        # folder of its own is the shared folder then.
        base = tempfile.mkdtemp(prefix="fleetlake-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running fleetlake jobs"
        )
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the shared folder.

    Jobs called without an output location write there and leave the result in
    place for the caller, who removes ``<shared folder>/fleetlake`` when done with it.
    """
    return f"{shared_dir(spark)}/fleetlake/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def cluster_conf(input_bytes: int, *, target_partition_bytes: int = 128 * 1024 ** 2,
                 executor_cores: int = 4, executors: int = 1000, rocksdb_state: bool = False) -> dict[str, str]:
    """Session settings sized for ``input_bytes`` of landed data.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    (never fewer than the cluster's cores), adaptive execution coalesces small
    partitions and splits skewed ones (a backlog snapshot or an operator with
    a fifth of all lines), and streaming state lives in RocksDB so large
    window state does not sit on the JVM heap.  Pass the result to
    ``SparkSession.builder.config(map=...)``.
    """
    cores = executor_cores * executors
    partitions = max(cores, -(-input_bytes // target_partition_bytes))
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return conf
