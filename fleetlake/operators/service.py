"""Service volume, alerts and forecasts from the lake of running counts.

A line's buses at a snapshot are the greatest count of its rows there, so that
replayed batches and a second poll in one batch add nothing.  Rows are reduced to
one per line and snapshot before anything else is joined or grouped.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.time import hour_start, wall_clock_instant

LINE = ["line_name", "line_number"]


def _micros(wall_clock: str) -> Column:
    return F.unix_micros(wall_clock_instant(wall_clock))


def line_snapshots(lake: DataFrame) -> DataFrame:
    """One row per line and snapshot with its ``buses``, null where no row has a count."""
    named = lake.where(F.col("line_name").isNotNull() & F.col("line_number").isNotNull())
    return named.groupBy(*LINE, "timestamp").agg(F.max("qtd_running_buses").alias("buses"))


def snapshot_durations(lake: DataFrame, max_gap_seconds: int = 300, usual_seconds: int = 120) -> DataFrame:
    """Each snapshot time with the ``micros`` (microseconds) it stands for: until the next one.

    Before a hole, and at the end of the lake, a snapshot lasts ``usual_seconds``.
    The next snapshot is sought within the hour, and for the last one of an hour
    in a table of one row per hour, so no task orders the whole series.
    """
    times = (lake.select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
             .withColumn("_hour", hour_start("timestamp")))
    hours = times.groupBy("_hour").agg(F.min("timestamp").alias("_first"))
    following = hours.select("_hour", F.lead("_first").over(Window.orderBy("_hour")).alias("_later"))
    in_hour = F.lead("timestamp").over(Window.partitionBy("_hour").orderBy("timestamp"))
    paired = (times.withColumn("_next", in_hour).join(following, "_hour")
              .withColumn("_next", F.coalesce("_next", "_later")))
    micros = _micros("_next") - _micros("timestamp")
    return paired.select("timestamp", F.when(micros <= max_gap_seconds * 1_000_000, micros)
                         .otherwise(F.lit(usual_seconds * 1_000_000)).alias("micros"))


def operator_bus_hours(lake: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bus-hours and lines per operator and local day.

    A line counts in full for every operator that the catalog names for it;
    lines that the catalog lacks belong to a null operator.  Sums are exact, in
    bus-microseconds, so that the order of rows doesn't show in them.
    """
    counted = line_snapshots(lake).where(F.col("buses").isNotNull())
    bus_micros = F.col("buses").cast("decimal(19,0)") * F.col("micros").cast("decimal(10,0)")
    per_line = (counted.join(snapshot_durations(lake), "timestamp")
                .groupBy(*LINE, F.to_date("timestamp").alias("service_date")).agg(F.sum(bus_micros).alias("_micros")))
    operators = catalog.select(F.col("line_sign_name").alias("line_name"), "line_number", "company_name").distinct()
    return per_line.join(operators, LINE, "left").groupBy("company_name", "service_date").agg(
        F.count(F.lit(1)).alias("lines"), (F.sum("_micros").cast("double") / F.lit(3.6e9)).alias("bus_hours"))


def line_service_alerts(lake: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Each line's mean buses in the latest window against the same window of all earlier days.

    ``status`` is ``missing`` (no row now), ``new`` (no row in an earlier
    window), ``low`` (below half of the usual level) or ``normal``.  Snapshots
    without the line count as 0 buses.
    """
    day = 86_400_000_000
    latest = lake.select(F.max(_micros("timestamp"))).scalar()
    age = latest - _micros("timestamp")
    in_window = (age % F.lit(day)) < F.lit(window_minutes * 60_000_000)
    now = age < F.lit(day)
    times = lake.select("timestamp").distinct().where(in_window).select(now.alias("now"))
    snapshots = times.agg(F.count_if("now").alias("_n_now"), F.count_if(~F.col("now")).alias("_n_usual"))
    buses = F.coalesce("buses", F.lit(0))
    lines = line_snapshots(lake).where(in_window).select(*LINE, buses.alias("buses"), now.alias("now"))
    sums = lines.groupBy(*LINE).agg(
        F.count_if("now").alias("_rows_now"), F.count_if(~F.col("now")).alias("_rows_usual"),
        F.sum(F.when(F.col("now"), F.col("buses")).otherwise(0)).alias("_now"),
        F.sum(F.when(~F.col("now"), F.col("buses")).otherwise(0)).alias("_usual"))
    # One row of snapshot counts, read as scalars.
    n_now, n_usual = snapshots.select("_n_now").scalar(), snapshots.select("_n_usual").scalar()
    levels = sums.select(*LINE, "_rows_now", "_rows_usual",
                         F.try_divide(F.col("_now").cast("double"), n_now).alias("buses_now"),
                         F.try_divide(F.col("_usual").cast("double"), n_usual).alias("buses_usual"))
    status = (F.when(F.col("_rows_now") == 0, "missing").when(F.col("_rows_usual") == 0, "new")
              .when(F.col("buses_now") < F.col("buses_usual") / 2, "low").otherwise("normal"))
    return levels.select(*LINE, "buses_now", "buses_usual", status.alias("status"))


def next_full_hour(lake: DataFrame) -> datetime | None:
    """The first full hour at or after the latest snapshot; None for an empty lake."""
    latest = lake.agg(F.max("timestamp").alias("t")).first().t
    if latest is None:
        return None
    hour = latest.replace(minute=0, second=0, microsecond=0)
    return hour if hour == latest else hour + timedelta(hours=1)


def running_buses_forecast(lake: DataFrame, start: datetime | None = None, days: int = 7) -> DataFrame:
    """Expected mean buses of each line in each of the 24 hours from ``start``.

    The forecast is the line's mean for that hour of day over the last ``days``
    days, which varies less than any single day.  Hours without snapshots, such as
    an outage, say nothing and are left out; if an hour of day has none at all, the
    line's mean over all hours stands in.
    """
    start = start or next_full_hour(lake) or datetime(1970, 1, 1)
    first, end = (F.lit(str(t)).cast("timestamp_ntz") for t in (start - timedelta(days=days), start))
    past = lake.where((F.col("timestamp") >= first) & (F.col("timestamp") < end))
    hours = (past.select("timestamp").distinct().groupBy(hour_start("timestamp").alias("_hour"))
             .agg(F.count(F.lit(1)).alias("_snapshots")))
    buses = F.greatest(F.coalesce("buses", F.lit(0)), F.lit(0))
    per_hour = (line_snapshots(past).groupBy(*LINE, hour_start("timestamp").alias("_hour"))
                .agg(F.sum(buses).alias("_buses")).join(hours, "_hour")
                .select(*LINE, F.hour("_hour").alias("_of_day"), (F.col("_buses") / F.col("_snapshots")).alias("_mean")))
    by_hour = per_hour.groupBy(*LINE, "_of_day").agg(F.sum("_mean").alias("_sum"))
    # At most 24 entries a line.
    lines = by_hour.groupBy(*LINE).agg(
        F.map_from_entries(F.collect_list(F.struct("_of_day", "_sum"))).alias("_sums"), F.sum("_sum").alias("_total"))
    observed = hours.groupBy(F.hour("_hour").alias("_of_day")).agg(F.count(F.lit(1)).alias("_days"))
    all_hours = hours.select(F.count(F.lit(1))).scalar()
    ahead = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_k")).withColumn(
        "hour_start", F.timestamp_add("HOUR", F.col("_k"), end)).withColumn("_of_day", F.hour("hour_start"))
    same_hour = F.coalesce(F.try_element_at("_sums", F.col("_of_day")), F.lit(0.0)) / F.col("_days")
    return ahead.join(observed, "_of_day", "left").select(
        *LINE, "hour_start", F.coalesce(same_hour, F.col("_total") / all_hours).alias("buses_forecast"))
