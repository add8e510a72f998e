"""Snapshot clocks, local wall-clock time and hourly folder values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


EPOCH_NTZ = "1970-01-01 00:00:00"


def utc_wall_clock(instant: Column | str) -> Column:
    """An instant as UTC wall-clock time (``timestamp_ntz``), whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.to_timestamp_ntz(F.lit(EPOCH_NTZ)))


def wall_clock_instant(wall_clock: Column | str) -> Column:
    """A ``timestamp_ntz`` read as if it were UTC, as an instant: the inverse of ``utc_wall_clock``.

    Watermarks and windows need instants; this keeps wall-clock arithmetic
    free of the session time zone and its daylight-saving gaps.
    """
    w = _col(wall_clock)
    return F.make_timestamp(F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.minute(w),
                            F.date_part(F.lit("SECOND"), w), F.lit("UTC"))


def local_wall_clock(instant: Column | str, zone: str) -> Column:
    """An instant as wall-clock time in ``zone``, typed ``timestamp_ntz``.

    The instant is rendered in UTC without consulting the session time zone
    and then moved to ``zone`` with that zone's rules.  When ``zone`` leaves
    daylight saving two instants share one local time, so use the instant,
    not this value, to find the latest row.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))


def hour_folders(local_ts: Column | str) -> list[Column]:
    """Zero-padded local year, month, day and hour of a wall-clock time, as strings."""
    ts = _col(local_ts)
    parts = {"year": (F.year, 4), "month": (F.month, 2), "day": (F.dayofmonth, 2), "hour": (F.hour, 2)}
    return [F.lpad(part(ts).cast("string"), width, "0").alias(name) for name, (part, width) in parts.items()]


def hour_predicate(as_of: tuple[str, str, str, str]) -> Column:
    """Partition predicate selecting one local hour folder; Spark prunes the others."""
    y, m, d, h = as_of
    return (F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d) & (F.col("hour") == h)


def snapshot_minute(ts: Column | str) -> Column:
    """A poll time truncated to the minute: the snapshot a garage response belongs to."""
    return F.date_trunc("minute", _col(ts))


def hour_start(wall_clock: Column | str) -> Column:
    """The full hour of a ``timestamp_ntz``, whatever the session time zone."""
    w = _col(wall_clock)
    return F.make_timestamp_ntz(F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.lit(0), F.lit(0))


def instant(text: Column | str) -> Column:
    """An ISO-8601 date and time as an instant, in UTC unless it names a zone; null for anything less."""
    t = F.trim(_col(text))
    full = t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}")
    zoned = t.rlike(r"^.{16}.*(Z|[+-]\d{2}(:?\d{2})?)$")
    return F.when(full, F.when(zoned, t).otherwise(F.concat(t, F.lit("Z"))).try_cast("timestamp"))
