"""Jobs that land, register, publish and read back lake tables and dimension files.

Output goes below the shared folder named by ``spark.checkpoint.dir`` in a
fresh folder per run (or below an explicit ``out`` folder).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import schemas as S
from fleetlake.functions.time import hour_predicate, local_wall_clock
from fleetlake.operators import catalog as cat
from fleetlake.operators import garage as g
from fleetlake.operators import messages as m
from fleetlake.operators import positions as p
from fleetlake.operators.running import MODEL_COLUMNS
from fleetlake.operators.running import running_buses_current as running_model
from fleetlake.plans.catalog import line_catalog_build
from fleetlake.plans.running import running_buses_current
from fleetlake.session import FLEET_ZONE, ensure_checkpoint_dir, scratch_path
from fleetlake.sinks import files, tables
from fleetlake.sinks.lake_log import append_rows, maintain_lake, read_logged_lake, replace_hour
from fleetlake.sinks.messages import model_records, publish_messages
from fleetlake.sources import payloads
from fleetlake.sources import tables as t


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else scratch_path(spark, name)


def latest_folder(lake: DataFrame) -> tuple[str, str, str, str] | None:
    """The greatest ``(year, month, day, hour)`` folder of a lake: its current hour; None for an empty lake."""
    row = lake.select(*S.HOUR_FOLDERS).agg(F.max(F.struct(*S.HOUR_FOLDERS)).alias("f")).first()
    return tuple(row.f) if row is not None and row.f is not None else None


def land_lake(spark: SparkSession, root: str, lake_root: str, fmt: str) -> None:
    """Write the landed running counts as a lake, each row under its own folder columns."""
    files.write_hour_lake(t.running_counts(spark, root), lake_root, fmt=fmt, mode="overwrite")


def greatest_folder(spark: SparkSession, lake_root: str) -> tuple[str, str, str, str] | None:
    """The current hour of a standing lake, found from its folder names alone."""
    path = spark._jvm.org.apache.hadoop.fs.Path(lake_root)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for column in S.HOUR_FOLDERS:
        names = [f.getPath().getName() for f in store.listStatus(path)] if store.exists(path) else []
        values = [n.partition("=")[2] for n in names if n.startswith(f"{column}=")]
        if not values:
            return None
        found.append(max(values))
        path = spark._jvm.org.apache.hadoop.fs.Path(path, f"{column}={found[-1]}")
    return tuple(found)


def standing_hour(spark: SparkSession, root: str, as_of, lake_root: str | None) -> tuple[str, tuple | None]:
    """The lake to read and the hour to serve.

    A standing lake is never written.  Without one, the hour alone is landed
    from the running counts in a lake of its own.
    """
    if lake_root:
        return lake_root.rstrip("/"), as_of or greatest_folder(spark, lake_root)
    counts = t.running_counts(spark, root)
    as_of = as_of or latest_folder(counts)
    lake_root = scratch_path(spark, "lake")
    rows = counts.where(hour_predicate(as_of)) if as_of else counts.limit(0)
    files.write_hour_lake(rows, lake_root, fmt="csv", mode="overwrite")
    return lake_root, as_of


def hour_partition_scan(spark: SparkSession, root: str, as_of=None, lake_root: str | None = None) -> DataFrame:
    """One local hour of the lake, read from its folder only (the scan prunes all others).

    The lake is headerless CSV, so columns are named and typed by position
    from the lake schema.  ``as_of`` is ``(year, month, day, hour)`` as
    zero-padded strings; by default the lake's current (greatest) hour.  An
    empty lake or hour gives no rows.
    """
    lake_root, as_of = standing_hour(spark, root, as_of, lake_root)
    return files.read_hour_lake(spark, lake_root, fmt="csv", as_of=as_of)


def external_table_refresh(spark: SparkSession, root: str, table: str = "running_counts_lake",
                           out: str | None = None) -> DataFrame:
    """Land the lake as headerless CSV, then drop and re-create its table with discovered partitions."""
    lake_root = _out(spark, out, "lake")
    land_lake(spark, root, lake_root, "csv")
    return tables.refresh_external_table(spark, table, lake_root, fmt="csv")


def serving_view_refresh(spark: SparkSession, root: str, as_of=None, table: str = "running_counts_lake",
                         view: str = "running_buses", lake_root: str | None = None) -> DataFrame:
    """Re-register the lake table and republish the running model over one local hour.

    Only the ``as_of`` folder is read (by default the current hour); the
    latest snapshot inside it is joined to the catalog and regions, and the
    result is published as ``view``.  A dashboard refresh reruns this job over
    the standing lake ``lake_root``, which it only reads.
    """
    lake_root, as_of = standing_hour(spark, root, as_of, lake_root)
    lake = tables.refresh_external_table(spark, table, lake_root, fmt="csv")
    hour = lake.where(hour_predicate(as_of)) if as_of else lake
    served = running_model(hour, t.line_catalog(spark, root), t.fleet_regions(spark, root))
    served.createOrReplaceTempView(view)
    return spark.table(view)


def model_materialize(spark: SparkSession, root: str, view: str = "running_buses",
                      table: str = "running_buses_table", out: str | None = None) -> DataFrame:
    """Publish the running model as a view and as a table replaced on every run."""
    path = _out(spark, out, "tables") + f"/{table}"
    return tables.materialize_model(running_buses_current(spark, root), view, table, path)


def bucketed_catalog_join(spark: SparkSession, root: str, buckets: int = 16) -> DataFrame:
    """Publish lake and catalog as tables bucketed by line, and join them without a shuffle.

    For a history that is joined to the catalog again and again: it is dealt out once, when it is published.
    """
    path = scratch_path(spark, "bucketed")
    lake = tables.publish_bucketed(t.running_counts(spark, root), "running_by_line", f"{path}/running", ["line_name", "line_number"], buckets)
    catalog = tables.publish_bucketed(t.line_catalog(spark, root).withColumnRenamed("line_sign_name", "line_name"), "catalog_by_line",
                                      f"{path}/catalog", ["line_name", "line_number"], buckets)
    return lake.join(catalog.hint("merge"), ["line_name", "line_number"]).select(
        "line_name", "line_number", "qtd_running_buses", "timestamp", "company_name", "region_id")


def catalog_csv_append(spark: SparkSession, root: str, header: bool = True, out: str | None = None) -> DataFrame:
    """Append the catalog to one CSV folder in two writes and read it back."""
    path = _out(spark, out, "catalog-csv")
    catalog = t.line_catalog(spark, root)
    first = F.xxhash64(*catalog.columns) % 2 == 0
    files.write_catalog_csv(catalog.where(first), path, header=header)
    files.write_catalog_csv(catalog.where(~first), path, header=header)
    return files.read_catalog_csv(spark, path, header=header)


def dimension_csv_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The catalog written as CSV with a header and read back with its explicit schema."""
    path = _out(spark, out, "catalog-csv")
    files.write_catalog_csv(t.line_catalog(spark, root), path, header=True, mode="overwrite")
    return files.read_catalog_csv(spark, path, header=True)


def alias_json_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The alias list written as one multi-line JSON array and read back."""
    path = _out(spark, out, "aliases-json")
    files.write_json_array(t.company_aliases(spark, root), path)
    return files.read_json_array(spark, path, S.COMPANY_ALIASES)


def publish_catalog(spark: SparkSession, root: str, lines: DataFrame, out: str, pages: DataFrame | None = None) -> DataFrame:
    """Build the catalog of ``lines`` and write it as CSV with a header, plus the lines left unresolved.

    The pages are read and parsed once: both results come from the short table
    of resolved lines.  ``pages`` may be pages parsed before.
    """
    ensure_checkpoint_dir(spark)
    resolved = cat.resolve_lines(lines, t.line_pages(spark, root) if pages is None else pages).checkpoint()
    catalog = cat.catalog_from_resolved(resolved, t.company_aliases(spark, root))
    unresolved = resolved.where(F.col("status") == "unresolved").select("line_name", "line_number")
    files.write_catalog_csv(catalog, f"{out}/catalog", header=True, mode="overwrite")
    files.write_csv(unresolved, f"{out}/unresolved", header=True, mode="overwrite")
    return files.read_catalog_csv(spark, f"{out}/catalog", header=True)


def line_catalog_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the catalog from the line list and publish it with its unresolved lines."""
    lines = cat.requested_lines(t.line_list(spark, root))
    return publish_catalog(spark, root, lines, _out(spark, out, "line-catalog"))


def line_catalog_refresh(spark: SparkSession, root: str, store: str | None = None, out: str | None = None) -> DataFrame:
    """Build and publish the catalog as ``line_catalog_publish`` does, parsing only pages that ``store`` doesn't hold yet.

    Without a lasting ``store`` the older half of the pages is taken as known from a run before.
    """
    pages = t.line_pages(spark, root)
    if store is None:
        store = scratch_path(spark, "page-fields")
        middle = pages.select(F.percentile_approx("page_id", 0.5)).scalar()
        cat.update_page_fields(pages.where(F.col("page_id") <= middle), store)
    lines = cat.requested_lines(t.line_list(spark, root))
    return publish_catalog(spark, root, lines, _out(spark, out, "line-catalog"), cat.update_page_fields(pages, store))


def line_catalog_live_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the catalog for the running lines and publish it with its unresolved lines."""
    keys = p.active_line_keys(t.position_snapshots(spark, root)).select(
        F.col("c").alias("line_name"), F.col("cl").cast("long").alias("line_number"))
    return publish_catalog(spark, root, keys, _out(spark, out, "line-catalog"))


def catalog_merge_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert a fresh extract into the published catalog and write the result to a new folder."""
    path = _out(spark, out, "catalog-merged")
    merged = cat.catalog_merge(t.line_catalog(spark, root), line_catalog_build(spark, root))
    files.write_catalog_csv(merged, path, header=True, mode="overwrite")
    return files.read_catalog_csv(spark, path, header=True)


def payload_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed position, garage and directory response, body as stored."""
    return payloads.payload_scan(spark, root)


def _read_topic(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("key", "value")


def position_feed_publish(spark: SparkSession, root: str, topic: str = "fleet.positions.running",
                          out: str | None = None) -> DataFrame:
    """Publish running-bus records from landed position responses and read the topic back."""
    path = _out(spark, out, "topic-running")
    publish_messages(p.position_feed_publish(t.position_snapshots(spark, root)), topic, path=path)
    return _read_topic(spark, path)


def garage_feed_publish(spark: SparkSession, root: str, topic: str = "fleet.garage",
                        out: str | None = None) -> DataFrame:
    """Publish garage messages carrying their operator entry and read the topic back."""
    path = _out(spark, out, "topic-garage")
    companies = g.latest_directory(t.operator_directory(spark, root))
    publish_messages(g.garage_feed_publish(t.garage_snapshots(spark, root), companies), topic, path=path)
    return _read_topic(spark, path)


def message_batch_publish(spark: SparkSession, root: str, topic: str = "fleet.model.running",
                          out: str | None = None) -> DataFrame:
    """Publish the current running model as keyed JSON records in one batch."""
    ensure_checkpoint_dir(spark)
    path = _out(spark, out, "topic-model")
    model = running_buses_current(spark, root)
    publish_messages(model_records(model, MODEL_COLUMNS), topic, path=path)
    return _read_topic(spark, path)


def lake_hour_backfill(spark: SparkSession, root: str, as_of=None, zone: str = FLEET_ZONE,
                       lake_root: str | None = None) -> DataFrame:
    """Rebuild one local hour of the lake from the retained topic, stamped with message time.

    Only the ``as_of`` hour is replaced, so other hours stay untouched and
    running twice gives the same rows; an hour without messages ends up empty.
    Ingestion may go on landing rows in ``lake_root``.  By default ``as_of`` is
    the latest local hour the topic holds.
    """
    messages = t.position_messages(spark, root)
    local = local_wall_clock("timestamp", zone)
    if as_of is None:
        ts = messages.agg(F.max(local).alias("t")).first().t
        if ts is None:
            return spark.createDataFrame([], S.RUNNING_LAKE)
        as_of = (f"{ts.year:04d}", f"{ts.month:02d}", f"{ts.day:02d}", f"{ts.hour:02d}")
    y, mo, d, h = as_of
    start = F.make_timestamp_ntz(F.lit(int(y)), F.lit(int(mo)), F.lit(int(d)), F.lit(int(h)), F.lit(0), F.lit(0))
    # Any zone is within 14 hours of UTC: bound the instants first so the
    # Parquet scan skips row groups, then select the exact local hour.
    utc_start = datetime(int(y), int(mo), int(d), int(h), tzinfo=timezone.utc)
    near = ((F.col("timestamp") >= F.lit(utc_start - timedelta(hours=15)))
            & (F.col("timestamp") < F.lit(utc_start + timedelta(hours=16))))
    in_hour = near & (local >= start) & (local < start + F.expr("INTERVAL 1 HOUR"))
    rows = m.messages_to_lake_rows(messages.where(in_hour), local)
    target = lake_root or scratch_path(spark, "lake")
    replace_hour(rows, target, as_of)
    return read_logged_lake(spark, target, as_of)


def lake_maintenance(spark: SparkSession, root: str, keep_days: int = 30, lake_root: str | None = None) -> DataFrame:
    """Merge the small files of a lake's past hours and drop hours older than ``keep_days``.

    ``lake_root`` is a lake that ingestion writes, and may go on writing.  Without one, the
    running counts are landed first, in several writes as a stream would.
    """
    if lake_root is None:
        lake_root = scratch_path(spark, "lake")
        counts = t.running_counts(spark, root)
        for part in range(3):
            append_rows(counts.where(F.pmod(F.minute("timestamp"), F.lit(3)) == part), lake_root)
    maintain_lake(spark, lake_root, keep_days)
    return read_logged_lake(spark, lake_root)


# Reference SQL (DuckDB dialect) over the landed tables.

LANDED_RESPONSES_SQL = """
SELECT 'position' AS source, snapshot_id AS response_id, timezone('UTC', fetched_at) AS fetched_at, body
FROM position_snapshots
UNION ALL SELECT 'garage', response_id, timezone('UTC', fetched_at), body FROM garage_snapshots
UNION ALL SELECT 'directory', response_id, timezone('UTC', fetched_at), body FROM operator_directory"""

LAKE_ROWS_SQL = "SELECT * FROM running_counts"

KEPT_HOURS_SQL = """
WITH rows AS (SELECT *, make_timestamp(year::BIGINT, month::BIGINT, day::BIGINT, hour::BIGINT, 0, 0) AS folder FROM running_counts)
SELECT * EXCLUDE (folder) FROM rows WHERE folder >= (SELECT max(folder) FROM rows) - INTERVAL 30 DAY"""

CATALOG_ROWS_SQL = "SELECT line_sign_name, line_number, company_name, region_id FROM line_catalog"

ALIAS_ROWS_SQL = "SELECT id, fix FROM company_aliases"

_CURRENT_HOUR = "year || month || day || hour = (SELECT max(year || month || day || hour) FROM running_counts)"

CURRENT_HOUR_ROWS_SQL = f"SELECT * FROM running_counts WHERE {_CURRENT_HOUR}"

CURRENT_HOUR_MODEL_SQL = f"""
WITH hour_rows AS (SELECT * FROM running_counts WHERE {_CURRENT_HOUR})
SELECT r.line_name, r.line_number, c.company_name, c.region_id, g.region_name, g.region_color,
       r.qtd_running_buses, r.timestamp
FROM hour_rows r
JOIN line_catalog c ON c.line_sign_name = r.line_name AND c.line_number = r.line_number
JOIN fleet_regions g ON g.region_id = c.region_id
WHERE r.timestamp = (SELECT max(timestamp) FROM hour_rows)"""
