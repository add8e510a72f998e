"""Jobs that watch and plan the service: volume, alerts, forecasts, speed, movements and operators."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import duties, operator_names, service, upkeep, vehicles
from fleetlake.operators.garage import latest_directory
from fleetlake.plans.positions import RUNNING_VEHICLES_SQL
from fleetlake.session import FLEET_ZONE, ensure_checkpoint_dir, scratch_path
from fleetlake.sinks.files import write_catalog_csv
from fleetlake.sinks.lake_log import append_rows
from fleetlake.sinks.messages import publish_messages
from fleetlake.sources import tables as t


def operator_bus_hours(spark: SparkSession, root: str) -> DataFrame:
    """Bus-hours and lines that each operator ran per local day."""
    return service.operator_bus_hours(t.running_counts(spark, root), t.line_catalog(spark, root))


def line_service_alerts(spark: SparkSession, root: str, window_minutes: int = 60) -> DataFrame:
    """Lines whose service in the last hour is missing or low for this time of day."""
    return service.line_service_alerts(t.running_counts(spark, root), window_minutes)


def running_buses_forecast(spark: SparkSession, root: str, start: datetime | None = None) -> DataFrame:
    """Expected buses per line in each of the 24 hours from ``start`` (by default the next full hour)."""
    return service.running_buses_forecast(t.running_counts(spark, root), start)


def lake_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The lake rebuilt without repeats and misfiled rows; unreadable rows are set aside."""
    return upkeep.repair_lake(t.running_counts(spark, root), out or scratch_path(spark, "lake-repaired"))


def served_hours_history(spark: SparkSession, root: str) -> DataFrame:
    """What the dashboard served at the close of each local hour.

    The landed table stands for a lake that grows: it lands in two parts, and the
    second update of the history meets new hours and late rows in old ones.
    """
    counts, catalog, regions = t.running_counts(spark, root), t.line_catalog(spark, root), t.fleet_regions(spark, root)
    lake, history = scratch_path(spark, "standing-lake"), scratch_path(spark, "served-history")
    early = F.coalesce((F.col("day").cast("int") % 2 == 0) & (F.xxhash64("timestamp") % 2 == 0), F.lit(False))
    for part in (counts.where(early), counts.where(~early)):
        append_rows(part, lake)
        served = upkeep.update_served_history(spark, lake, history, catalog, regions)
    return served


def line_speed_hourly(spark: SparkSession, root: str, zone: str = FLEET_ZONE) -> DataFrame:
    """Average speed per line and local hour, from successive vehicle positions."""
    return vehicles.line_speed_hourly(t.position_snapshots(spark, root), zone)


def line_bunching(spark: SparkSession, root: str, bunched_metres: float = 200.0) -> DataFrame:
    """Per position response and line: vehicles running bunched together."""
    return vehicles.line_bunching(t.position_snapshots(spark, root), bunched_metres)


def garage_vehicle_movements(spark: SparkSession, root: str, topic: str = "fleet.garage.polls",
                             out: str | None = None) -> DataFrame:
    """Publish garage responses with their poll times, then log vehicles leaving and entering garages."""
    path = out or scratch_path(spark, "topic-garage-polls")
    publish_messages(vehicles.garage_poll_messages(t.garage_snapshots(spark, root)), topic, path=path)
    return vehicles.garage_vehicle_movements(spark.read.parquet(path))


def accessible_service_gaps(spark: SparkSession, root: str) -> DataFrame:
    """How long each line ran without any accessible bus."""
    return duties.accessible_service_gaps(t.position_snapshots(spark, root))


def vehicle_duty_log(spark: SparkSession, root: str, longest_pause: float = 600.0) -> DataFrame:
    """Each vehicle's successive stays on lines and in garages."""
    return duties.vehicle_duty_log(t.position_snapshots(spark, root), t.garage_snapshots(spark, root), longest_pause)


def catalog_gap_fill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The likely operator of running lines that the catalog lacks; those found are also written as catalog rows."""
    filled = duties.catalog_gap_fill(t.running_counts(spark, root), t.line_catalog(spark, root), t.position_snapshots(spark, root),
                                     t.garage_snapshots(spark, root), t.operator_directory(spark, root))
    ensure_checkpoint_dir(spark)
    filled = filled.checkpoint()
    write_catalog_csv(duties.as_catalog_rows(filled), out or scratch_path(spark, "catalog-additions"))
    return filled


def operator_name_link(spark: SparkSession, root: str) -> DataFrame:
    """The directory code of every operator name in the line catalog."""
    return operator_names.operator_name_link(
        t.line_catalog(spark, root), latest_directory(t.operator_directory(spark, root)))


def line_operator_history(spark: SparkSession, root: str) -> DataFrame:
    """Which operator ran each line sign, and from when until when."""
    return operator_names.line_operator_history(t.line_pages(spark, root))


# Reference SQL (DuckDB dialect) over the landed tables.

BUS_HOURS_SQL = """
WITH times AS (SELECT DISTINCT timestamp FROM running_counts),
gaps AS (SELECT timestamp, date_diff('microsecond', timestamp, lead(timestamp) OVER (ORDER BY timestamp)) AS s
         FROM times),
buses AS (SELECT line_name, line_number, timestamp, max(qtd_running_buses) AS q FROM running_counts
          WHERE line_name IS NOT NULL AND line_number IS NOT NULL AND qtd_running_buses IS NOT NULL GROUP BY 1, 2, 3),
operators AS (SELECT DISTINCT line_sign_name, line_number, company_name FROM line_catalog)
SELECT o.company_name, CAST(b.timestamp AS DATE) AS service_date,
       count(DISTINCT (b.line_name, b.line_number)) AS lines,
       CAST(sum(b.q * CASE WHEN g.s <= 300000000 THEN g.s ELSE 120000000 END) AS DOUBLE) / 3.6e9 AS bus_hours
FROM buses b JOIN gaps g USING (timestamp)
LEFT JOIN operators o ON o.line_sign_name = b.line_name AND o.line_number = b.line_number
GROUP BY 1, 2"""

SERVICE_ALERTS_SQL = """
WITH latest AS (SELECT max(timestamp) AS m FROM running_counts),
spans AS (SELECT k, m - k * INTERVAL 1 DAY AS until FROM latest, range(0, 1 + (
            SELECT date_diff('day', min(timestamp), max(timestamp)) + 1 FROM running_counts)) t(k)),
times AS (SELECT DISTINCT r.timestamp, s.k = 0 AS now FROM running_counts r
          JOIN spans s ON r.timestamp > s.until - INTERVAL 1 HOUR AND r.timestamp <= s.until),
n AS (SELECT count(*) FILTER (WHERE now) AS n_now, count(*) FILTER (WHERE NOT now) AS n_usual FROM times),
buses AS (SELECT line_name, line_number, timestamp, now, coalesce(max(qtd_running_buses), 0) AS q
          FROM running_counts JOIN times USING (timestamp)
          WHERE line_name IS NOT NULL AND line_number IS NOT NULL GROUP BY ALL),
levels AS (
  SELECT line_name, line_number, coalesce(sum(q) FILTER (WHERE now), 0) / any_value(n_now) AS buses_now,
         CASE WHEN any_value(n_usual) > 0
              THEN coalesce(sum(q) FILTER (WHERE NOT now), 0) / any_value(n_usual) END AS buses_usual,
         count(*) FILTER (WHERE now) AS r_now, count(*) FILTER (WHERE NOT now) AS r_usual
  FROM buses, n GROUP BY 1, 2)
SELECT line_name, line_number, buses_now, buses_usual,
       CASE WHEN r_now = 0 THEN 'missing' WHEN r_usual = 0 THEN 'new'
            WHEN buses_now < buses_usual / 2 THEN 'low' ELSE 'normal' END AS status
FROM levels"""

REPAIRED_LAKE_SQL = """
SELECT DISTINCT line_name, line_number, qtd_running_buses, timestamp, strftime(timestamp, '%Y') AS year,
       strftime(timestamp, '%m') AS month, strftime(timestamp, '%d') AS day, strftime(timestamp, '%H') AS hour
FROM running_counts WHERE line_name IS NOT NULL AND line_number IS NOT NULL"""

_POINTS = f"""
WITH vehicle_rows AS ({RUNNING_VEHICLES_SQL}),
points AS (SELECT * FROM vehicle_rows
           WHERE p IS NOT NULL AND py BETWEEN -90 AND 90 AND px BETWEEN -180 AND 180)"""


def _km(a: str, b: str) -> str:
    return (f"6371 * 2 * asin(sqrt(pow(sin(radians({b}.py - {a}.py) / 2), 2) + cos(radians({a}.py)) "
            f"* cos(radians({b}.py)) * pow(sin(radians({b}.px - {a}.px) / 2), 2)))")


LINE_SPEED_SQL = _POINTS + f""",
fixes AS (SELECT p, TRY_CAST(ta AS TIMESTAMPTZ) AS fixed_at, max_by(struct_pack(c, cl, py, px), snapshot_id) AS f
          FROM points WHERE regexp_matches(ta, '^\\d{{4}}-\\d\\d-\\d\\d[T ]\\d\\d:\\d\\d') GROUP BY 1, 2),
pairs AS (SELECT p, fixed_at, f AS a, lead(f) OVER w AS b, lead(fixed_at) OVER w AS next_at
          FROM fixes WHERE fixed_at IS NOT NULL WINDOW w AS (PARTITION BY p ORDER BY fixed_at)),
legs AS (SELECT p, a.c AS c, a.cl AS cl, date_trunc('hour', timezone('{FLEET_ZONE}', fixed_at)) AS hour_start,
                {_km('a', 'b')} AS km, date_diff('microsecond', fixed_at, next_at) / 1e6 AS s
         FROM pairs WHERE a.c = b.c AND a.cl = b.cl AND date_diff('microsecond', fixed_at, next_at) <= 300000000)
SELECT c, cl, hour_start, count(DISTINCT p) AS vehicles, count(*) AS legs, sum(km) AS distance_km,
       sum(km) / (sum(s) / 3600) AS speed_kmh
FROM legs GROUP BY 1, 2, 3"""

LINE_BUNCHING_SQL = _POINTS + f""",
sizes AS (SELECT snapshot_id, c, cl, count(DISTINCT p) AS vehicles FROM points GROUP BY 1, 2, 3),
pairs AS (SELECT a.snapshot_id, a.c, a.cl, a.p, 1000 * {_km('a', 'b')} AS metres
          FROM points a JOIN points b ON a.snapshot_id = b.snapshot_id AND a.c IS NOT DISTINCT FROM b.c
               AND a.cl IS NOT DISTINCT FROM b.cl AND a.p <> b.p)
SELECT s.snapshot_id, s.c, s.cl, s.vehicles, count(DISTINCT q.p) FILTER (WHERE q.metres < 200) AS bunched,
       min(q.metres) AS closest_m
FROM sizes s JOIN pairs q ON s.snapshot_id = q.snapshot_id AND s.c IS NOT DISTINCT FROM q.c
     AND s.cl IS NOT DISTINCT FROM q.cl
GROUP BY 1, 2, 3, 4"""

OPERATOR_PERIODS_SQL = r"""
WITH tags AS (
  SELECT line_sign, fetched_at, page_id, list_filter(regexp_extract_all(html, '<input\s[^>]*>'), lambda t:
         regexp_matches(t, '\sid="empresa"') AND regexp_matches(t, '\svalue="[^"]*[^"\s][^"]*"'))[1] AS tag
  FROM line_pages),
named AS (
  SELECT line_sign, fetched_at, max_by(trim(lower(strip_accents(regexp_extract(tag, '\svalue="([^"]*)"', 1)))),
         page_id) AS operator_name
  FROM tags WHERE tag IS NOT NULL GROUP BY 1, 2),
steps AS (SELECT *, lag(operator_name) OVER (PARTITION BY line_sign ORDER BY fetched_at) AS before FROM named)
SELECT line_sign, operator_name, timezone('UTC', fetched_at) AS valid_from,
       timezone('UTC', lead(fetched_at) OVER (PARTITION BY line_sign ORDER BY fetched_at)) AS valid_to
FROM steps WHERE before IS DISTINCT FROM operator_name"""

CLOSING_HOURS_SQL = """
WITH last AS (SELECT year, month, day, hour, max(timestamp) AS timestamp FROM running_counts GROUP BY ALL)
SELECT r.year, r.month, r.day, r.hour, r.line_name, r.line_number, c.company_name, c.region_id, g.region_name,
       g.region_color, r.qtd_running_buses, r.timestamp
FROM running_counts r JOIN last USING (year, month, day, hour, timestamp)
JOIN line_catalog c ON c.line_sign_name = r.line_name AND c.line_number = r.line_number
JOIN fleet_regions g ON g.region_id = c.region_id"""
