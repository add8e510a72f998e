"""Landed position responses: one JSON document per poll listing running lines and vehicles.

Bodies are parsed once with an explicit nested schema (``from_json``), so
error pages and null bodies simply give no lines, and numbers sent where the
schema expects text keep their digits.  Arrays are unnested with
``inline``/``posexplode`` generators, which stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.messages import encode_twice, ordinal_key
from fleetlake.functions.responses import parse_lines, response_document
from fleetlake.functions.text import fold_accents
from fleetlake.functions.time import hour_start, instant, local_wall_clock
from fleetlake.schemas import POSITION_LINE, RUNNING_MESSAGE


def parse_position_body(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, fetched_at, hr, l`` with ``l`` null for bodies that are not JSON objects."""
    parsed = snapshots.select("snapshot_id", "fetched_at", response_document(F.col("body")).alias("_doc"))
    return parsed.select("snapshot_id", "fetched_at", F.col("_doc.hr").alias("hr"),
                         parse_lines(F.col("_doc.l"), POSITION_LINE).alias("l"))


def position_lines(snapshots: DataFrame) -> DataFrame:
    """One row per line element, with its 0-based position in the response."""
    parsed = parse_position_body(snapshots)
    return parsed.select("snapshot_id", "fetched_at", "hr", F.posexplode("l").alias("pos", "line"))


def line_counts_flatten(snapshots: DataFrame) -> DataFrame:
    """One row per line element: sign, number and vehicle count."""
    return position_lines(snapshots).select("snapshot_id", "line.c", "line.cl", "line.qv")


def record_ordinal_key(snapshots: DataFrame) -> DataFrame:
    """Line records keyed by their 0-based position in their response, as text."""
    return position_lines(snapshots).select(
        "snapshot_id", F.col("pos").cast("string").alias("key"), "line.c", "line.cl", "line.qv")


def active_line_keys(snapshots: DataFrame) -> DataFrame:
    """Distinct ``(c, cl)`` pairs seen running; incomplete pairs are left out."""
    return (line_counts_flatten(snapshots)
            .where(F.col("c").isNotNull() & F.col("cl").isNotNull())
            .select("c", "cl").distinct())


def position_feed_publish(snapshots: DataFrame) -> DataFrame:
    """Keyed running-bus records, one per line element, as the consumer expects them.

    ``key`` is the element's position as text and ``value`` the JSON object
    ``{"c", "cl", "qv"}`` with the element's values as sent (read as VARIANT,
    so their JSON types are kept; a missing one is null), encoded once more
    as a JSON string, in UTF-8.  An element that repeats a field, which VARIANT
    does not hold, is read with the consumer's types.
    """
    elements = snapshots.select(F.posexplode(response_document(F.col("body"))["l"]).alias("pos", "e"))
    typed = F.to_json(F.from_json("e", RUNNING_MESSAGE))
    per_line = elements.select("pos", F.coalesce(F.try_parse_json("e"), F.try_parse_json(typed)).alias("x"))
    record = F.struct(*[F.try_variant_get(F.col("x"), f"$.{k}", "variant").alias(k) for k in ("c", "cl", "qv")])
    return per_line.select(ordinal_key(F.col("pos")).alias("key"), encode_twice(record).alias("value"))


def position_vehicles_flatten(snapshots: DataFrame) -> DataFrame:
    """One row per running vehicle entry with its line and response."""
    lines = position_lines(snapshots)
    vehicles = lines.select("snapshot_id", "fetched_at", "hr", "line", F.explode("line.vs").alias("v"))
    return vehicles.select(
        "snapshot_id", "fetched_at", "hr",
        "line.c", "line.cl", "line.sl", "line.lt0", "line.lt1", "line.qv",
        "v.p", "v.a", "v.ta", "v.py", "v.px",
    )


def vehicle_last_position(snapshots: DataFrame) -> DataFrame:
    """The latest reported position of every vehicle.

    Ranked by fix time ``ta`` (unreadable or null ranks lowest), then the
    response's ``fetched_at``, then ``snapshot_id``; ``max`` over a struct
    is a partial aggregation, so a vehicle seen millions of times costs one
    row per task before the shuffle.
    """
    v = position_vehicles_flatten(snapshots).where(F.col("p").isNotNull())
    ranked = F.max(F.struct(
        instant("ta").alias("ta"), "fetched_at", "snapshot_id",
        "c", "cl", "py", "px"))
    return v.groupBy("p").agg(ranked.alias("_r")).select(
        "p", "_r.c", "_r.cl", "_r.ta", "_r.py", "_r.px", "_r.snapshot_id")


def vehicle_distinct_approx(snapshots: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct vehicles per line sign (HyperLogLog++ sketches, partial per task)."""
    v = position_vehicles_flatten(snapshots).where(F.col("p").isNotNull())
    return v.groupBy("c").agg(F.approx_count_distinct("p", rsd).cast("double").alias("vehicles_approx"))


def terminal_names(snapshots: DataFrame) -> DataFrame:
    """Distinct raw terminal names (``lt0`` and ``lt1``) of the running lines."""
    lines = position_lines(snapshots)
    names = lines.select(F.explode(F.array("line.lt0", "line.lt1")).alias("name"))
    return names.where(F.col("name").isNotNull()).distinct()


def name_normalize(names: DataFrame) -> DataFrame:
    """Each name with its accent-folded form (case kept) and the lower-cased folded form."""
    folded = fold_accents("name")
    return names.select("name", folded.alias("folded"), F.lower(folded).alias("folded_lower"))


def vehicles_listed(line) -> F.Column:
    """Number of vehicle entries of a line element; a missing list counts 0."""
    return F.when(line["vs"].isNull(), F.lit(0)).otherwise(F.size(line["vs"]))


def vehicle_fix_age(snapshots: DataFrame, stale_seconds: float = 300.0) -> DataFrame:
    """Per position response: how old its vehicles' reported fixes are when polled.

    Age is the response's ``fetched_at`` minus the vehicle's fix time ``ta``.
    A feed whose fixes lag the poll by minutes shows stale positions on the
    dashboard.  Unreadable or missing fix times are counted, not aged.
    """
    v = position_vehicles_flatten(snapshots)
    ta = instant("ta")
    age = (F.unix_micros(F.col("fetched_at")) - F.unix_micros(ta)) / F.lit(1_000_000.0)
    rows = v.select("snapshot_id", "fetched_at", ta.isNull().alias("_unreadable"), age.alias("_age"))
    return rows.groupBy("snapshot_id", "fetched_at").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_if("_unreadable").alias("unreadable_fixes"),
        F.count_if(F.col("_age") > F.lit(stale_seconds)).alias("stale_fixes"),
        F.max("_age").alias("max_age_seconds"),
        F.avg("_age").alias("mean_age_seconds"),
    )


def vehicle_activity_by_line(snapshots: DataFrame, zone: str) -> DataFrame:
    """Per line sign and local hour: distinct vehicles seen, vehicle reports and responses.

    Exact distinct counts come from grouping on (sign, hour, vehicle) first,
    so each task pre-combines repeated reports of one vehicle before the
    shuffle and no group ever holds more than one row per vehicle.
    """
    v = position_vehicles_flatten(snapshots).select(
        "c", "p", "snapshot_id",
        hour_start(local_wall_clock("fetched_at", zone)).alias("hour_start"))
    per_vehicle = v.groupBy("c", "hour_start", "p").agg(F.count(F.lit(1)).alias("_reports"))
    vehicles = per_vehicle.groupBy("c", "hour_start").agg(
        F.count("p").alias("vehicles"), F.sum("_reports").alias("reports"))
    responses = v.select("c", "hour_start", "snapshot_id").distinct().groupBy("c", "hour_start").agg(
        F.count(F.lit(1)).alias("responses"))
    responses = responses.withColumnsRenamed({"c": "_c", "hour_start": "_hour"})
    # Vehicles on lines without a sign count as well.
    same = vehicles["c"].eqNullSafe(responses["_c"]) & (vehicles["hour_start"] == responses["_hour"])
    return vehicles.join(responses, same).select("c", "hour_start", "vehicles", "reports", "responses")
