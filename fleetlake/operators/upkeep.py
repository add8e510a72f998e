"""Upkeep of the hourly lake: a history of what was served, and repair after replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.time import hour_folders
from fleetlake.operators.running import MODEL_COLUMNS, catalog_join, region_join
from fleetlake.schemas import HOUR_FOLDERS, LAKE_DATA_COLUMNS
from fleetlake.sinks.files import read_hour_lake, write_hour_lake
from fleetlake.sinks.lake_log import LakeLog, hour_versions
from fleetlake.sources.tables import table_or_empty

HISTORY_COLUMNS = [*HOUR_FOLDERS, *MODEL_COLUMNS]

HISTORY_ROWS = T.StructType([
    *[T.StructField(c, T.StringType()) for c in HOUR_FOLDERS],
    T.StructField("line_name", T.StringType()), T.StructField("line_number", T.LongType()),
    T.StructField("company_name", T.StringType()), T.StructField("region_id", T.LongType()),
    T.StructField("region_name", T.StringType()), T.StructField("region_color", T.StringType()),
    T.StructField("qtd_running_buses", T.LongType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("run", T.IntegerType()),
])

HISTORY_LOG = T.StructType([
    *[T.StructField(c, T.StringType()) for c in HOUR_FOLDERS],
    T.StructField("files", T.LongType()), T.StructField("state", T.LongType()), T.StructField("run", T.IntegerType()),
])


def hour_states(spark: SparkSession, lake_root: str) -> DataFrame:
    """Each hour folder of a lake with the number of its files and a hash of their names, sizes and times.

    Only the listing is read, no file content; a lake with a log is judged by the log.
    """
    if LakeLog(spark, lake_root).exists():
        return hour_versions(spark, lake_root)
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(lake_root)
              .select("path", "length", "modificationTime"))
    folders = [F.regexp_extract("path", f"/{c}=([^/]+)/", 1).alias(c) for c in HOUR_FOLDERS]
    return listed.select(*folders, F.xxhash64("path", "length", "modificationTime").alias("_h")).groupBy(
        *HOUR_FOLDERS).agg(F.count(F.lit(1)).alias("files"), F.bit_xor("_h").alias("state"))


def closing_rows(lake: DataFrame, catalog: DataFrame, regions: DataFrame) -> DataFrame:
    """Per hour folder the rows of its last snapshot, with operator and region."""
    last = lake.groupBy(*HOUR_FOLDERS).agg(F.max("timestamp").alias("timestamp"))
    rows = lake.join(last, [*HOUR_FOLDERS, "timestamp"], "left_semi")
    return region_join(catalog_join(rows, catalog), regions).select(*HISTORY_COLUMNS)


def read_served_history(spark: SparkSession, history_root: str) -> DataFrame:
    """The history: of each hour, the rows of the latest run that processed it."""
    log = table_or_empty(spark, f"{history_root}/log", HISTORY_LOG)
    current = log.groupBy(*HOUR_FOLDERS).agg(F.max("run").alias("run"))
    rows = table_or_empty(spark, f"{history_root}/rows", HISTORY_ROWS)
    return rows.join(current, [*HOUR_FOLDERS, "run"], "left_semi").select(*HISTORY_COLUMNS)


def update_served_history(spark: SparkSession, lake_root: str, history_root: str, catalog: DataFrame,
                          regions: DataFrame, view: str = "running_buses", fmt: str = "parquet") -> DataFrame:
    """Bring the history of served rows up to date with the lake and republish its latest hour as ``view``.

    Only hours whose files changed since they were last processed are read; the
    lake itself is never written.  A run writes its rows first and then logs its
    hours.  The log decides which rows count, so a run that dies in between
    leaves the history as it was, and the next one replaces its rows.  One run at a
    time may write a history.
    """
    log = table_or_empty(spark, f"{history_root}/log", HISTORY_LOG)
    known = log.groupBy(*HOUR_FOLDERS).agg(F.max(F.struct("run", "files", "state")).alias("_k")).select(
        *HOUR_FOLDERS, "_k.files", "_k.state")
    changed = hour_states(spark, lake_root).join(known, [*HOUR_FOLDERS, "files", "state"], "left_anti").collect()
    if changed:
        run = (log.agg(F.max("run").alias("r")).first().r or 0) + 1
        # One name per hour: a list of folders, which lets the scan skip all others.
        hours = ["-".join(h[c] for c in HOUR_FOLDERS) for h in changed]
        lake = read_hour_lake(spark, lake_root, fmt).where(F.concat_ws("-", *HOUR_FOLDERS).isin(hours))
        closing_rows(lake, catalog, regions).write.mode("overwrite").parquet(f"{history_root}/rows/run={run}")
        entries = spark.createDataFrame(changed, T.StructType(HISTORY_LOG.fields[:-1]))
        entries.coalesce(1).write.mode("overwrite").parquet(f"{history_root}/log/run={run}")
    history = read_served_history(spark, history_root)
    latest = F.struct(*HOUR_FOLDERS)
    served = history.where(latest == history.select(F.max(latest)).scalar())
    served.select(*MODEL_COLUMNS).createOrReplaceTempView(view)
    return history


def split_lake(lake: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lake's readable rows, once each under the hour of their own time, and its unreadable rows."""
    readable = F.col("line_name").isNotNull() & F.col("line_number").isNotNull()
    good = lake.where(readable).select(*LAKE_DATA_COLUMNS).distinct()
    return good.select("*", *hour_folders("timestamp")), lake.where(~readable)


def repair_lake(lake: DataFrame, out: str) -> DataFrame:
    """Write the repaired lake below ``out``/lake and unreadable rows below ``out``/quarantine; return the lake.

    The source stays as it is, and repairing a repaired lake changes nothing.
    """
    good, unreadable = split_lake(lake)
    write_hour_lake(good, f"{out}/lake", mode="overwrite")
    unreadable.write.mode("overwrite").parquet(f"{out}/quarantine")
    return read_hour_lake(lake.sparkSession, f"{out}/lake")
