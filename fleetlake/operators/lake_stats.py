"""Health and activity statistics over the hourly lake of running counts.

Every statistic is a partial (map-side) aggregation keyed so that one hot
snapshot, such as the batch that took a whole outage backlog, is spread over
many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.time import hour_folders, hour_start, wall_clock_instant
from fleetlake.schemas import HOUR_FOLDERS, RUNNING_LAKE

KEYS = ["line_name", "line_number"]


def _with_line(lake: DataFrame) -> DataFrame:
    return lake.where(F.col("line_name").isNotNull() & F.col("line_number").isNotNull())


def line_hourly_activity(lake: DataFrame) -> DataFrame:
    """Per line and local hour: snapshots seen, rows, peak and mean buses running."""
    per_snapshot = (_with_line(lake)
                    .withColumn("hour_start", hour_start("timestamp"))
                    .groupBy(*KEYS, "hour_start", "timestamp")
                    .agg(F.count(F.lit(1)).alias("_rows"),
                         F.max("qtd_running_buses").alias("_max"),
                         F.sum("qtd_running_buses").alias("_sum"),
                         F.count("qtd_running_buses").alias("_n")))
    out = per_snapshot.groupBy(*KEYS, "hour_start").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("_rows").alias("rows"),
        F.max("_max").alias("buses_max"),
        F.try_divide(F.sum("_sum"), F.sum("_n")).alias("buses_avg"),
    )
    return out.select(*KEYS, F.col("hour_start").cast("timestamp_ntz").alias("hour_start"),
                      "snapshots", "rows", "buses_max", F.col("buses_avg").cast("double"))


def line_last_seen(lake: DataFrame) -> DataFrame:
    """Per line ever running: last snapshot seen, its bus count and how many snapshots saw it."""
    per_snapshot = (_with_line(lake).groupBy(*KEYS, "timestamp")
                    .agg(F.max("qtd_running_buses").alias("_qtd")))
    last = F.max(F.struct("timestamp", "_qtd"))
    return per_snapshot.groupBy(*KEYS).agg(
        last["timestamp"].alias("last_timestamp"),
        last["_qtd"].alias("last_qtd"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def lake_duplicate_rows(lake: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Per snapshot with whole-row repeats: rows, distinct rows and the surplus.

    Nearly every row is a group of its own, and a small compressed file holds millions of them.
    So rows are dealt to tasks before any are grouped, in parts that don't grow with the lake.
    """
    cols = RUNNING_LAKE.fieldNames()
    least = int(lake.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_row = lake.repartition(max(least, -(-lake.count() // rows_per_task)), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.groupBy("timestamp").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    out = out.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))
    return out.where(F.col("duplicate_rows") > 0)


def lake_partition_mismatch(lake: DataFrame) -> DataFrame:
    """Rows filed under a folder hour other than their own timestamp's local hour."""
    own = hour_folders("timestamp")
    differs = None
    for folder, derived in zip(HOUR_FOLDERS, own):
        d = ~F.col(folder).eqNullSafe(derived)
        differs = d if differs is None else differs | d
    return (lake.where(differs).groupBy("timestamp", *HOUR_FOLDERS)
            .agg(F.count(F.lit(1)).alias("rows")))


def hour_partition_columns(lake: DataFrame) -> DataFrame:
    """Each distinct snapshot time with its zero-padded local folder values."""
    return lake.select("timestamp").distinct().select("timestamp", *hour_folders("timestamp"))


def snapshot_gaps(lake: DataFrame, min_gap_seconds: float = 300.0) -> DataFrame:
    """Holes in the snapshot series longer than ``min_gap_seconds``.

    Consecutive distinct timestamps are paired in two levels so that no step
    orders the whole series in one task: inside each hour with a window
    partitioned by hour, and across hours with a window over one summary row
    per hour (first and last snapshot of the hour).
    """
    ts = (lake.where(F.col("timestamp").isNotNull()).select("timestamp").distinct()
          .withColumn("_hour", hour_start("timestamp")))
    w_in = Window.partitionBy("_hour").orderBy("timestamp")
    inside = (ts.withColumn("gap_start", F.lag("timestamp").over(w_in))
              .select("gap_start", F.col("timestamp").alias("gap_end"))
              .where(F.col("gap_start").isNotNull()))
    hours = ts.groupBy("_hour").agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    w_across = Window.orderBy("_hour")
    across = (hours.withColumn("gap_start", F.lag("_last").over(w_across))
              .select("gap_start", F.col("_first").alias("gap_end"))
              .where(F.col("gap_start").isNotNull()))
    pairs = inside.unionByName(across)
    micros = F.unix_micros(wall_clock_instant("gap_end")) - F.unix_micros(wall_clock_instant("gap_start"))
    seconds = micros / F.lit(1_000_000.0)
    return (pairs.select("gap_start", "gap_end", seconds.alias("gap_seconds"))
            .where(F.col("gap_seconds") > F.lit(min_gap_seconds)))


def running_count_quantiles(lake: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of buses running per line.

    ``percentile_approx`` keeps a bounded sketch per line, so a line seen in
    millions of snapshots costs the same memory as a rare one; with the
    default accuracy the rank error is at most rows / 10,000.
    """
    rows = lake.where(F.col("line_name").isNotNull() & F.col("line_number").isNotNull()
                      & F.col("qtd_running_buses").isNotNull())
    q = F.percentile_approx("qtd_running_buses", [0.5, 0.9], accuracy)
    return rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        *KEYS, "rows", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))


def hourly_snapshot_coverage(lake: DataFrame, cadence_seconds: int = 120) -> DataFrame:
    """Per local hour: snapshots landed against the number the trigger cadence expects.

    A consumer outage or a stalled trigger shows up as coverage below 1; a
    backlog batch that took many polls shows up as rows far above normal.
    Distinct snapshots and distinct lines are counted in separate two-level
    aggregations (partial per task first), then joined on the hour.
    """
    rows = lake.where(F.col("timestamp").isNotNull()).withColumn("hour_start", hour_start("timestamp"))
    per_snapshot = (rows.groupBy("hour_start", "timestamp").agg(F.count(F.lit(1)).alias("_n"))
                    .groupBy("hour_start").agg(F.count(F.lit(1)).alias("snapshots"), F.sum("_n").alias("rows")))
    per_line = (_with_line(rows).groupBy("hour_start", *KEYS).agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("hour_start").agg(F.count(F.lit(1)).alias("lines")))
    expected = 3600 // cadence_seconds
    out = per_snapshot.join(per_line, "hour_start", "left")
    return out.select(
        F.col("hour_start").cast("timestamp_ntz").alias("hour_start"),
        "snapshots",
        F.lit(expected).cast("long").alias("expected_snapshots"),
        (F.col("snapshots") / F.lit(float(expected))).alias("coverage"),
        "rows",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
    )


def line_daily_profile(lake: DataFrame) -> DataFrame:
    """Per line and local hour of day: days seen, snapshots, mean and peak buses running.

    The typical day of a line, for timetable and fleet planning.  Aggregated
    first per (line, day, hour, snapshot) so a hot snapshot is pre-combined.
    """
    rows = _with_line(lake).withColumn("_day", F.to_date("timestamp")).withColumn("hour_of_day", F.hour("timestamp"))
    per_snapshot = rows.groupBy(*KEYS, "hour_of_day", "_day", "timestamp").agg(
        F.sum("qtd_running_buses").alias("_sum"), F.count("qtd_running_buses").alias("_n"),
        F.max("qtd_running_buses").alias("_max"))
    per_day = per_snapshot.groupBy(*KEYS, "hour_of_day", "_day").agg(
        F.count(F.lit(1)).alias("_snapshots"), F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"),
        F.max("_max").alias("_max"))
    return per_day.groupBy(*KEYS, "hour_of_day").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("_snapshots").alias("snapshots"),
        F.try_divide(F.sum("_sum"), F.sum("_n")).cast("double").alias("buses_avg"),
        F.max("_max").alias("buses_max"),
    )
