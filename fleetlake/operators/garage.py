"""Parked vehicles per operator, from the operator directory and garage responses.

The directory lists operators per area, so an operator serving two areas
appears twice; the garage feed is fetched per operator, so each of its area
rows carries the operator's *whole* parked total.  Totals are therefore
grouped by, never summed across, areas.  A snapshot is a garage poll time
truncated to the minute.  Counting needs one shuffle keyed by operator and
minute, pre-aggregated in every task; the directory is small enough for Spark
to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.messages import first_character, is_json_object, json_string_literal
from fleetlake.functions.responses import parse_lines, response_document
from fleetlake.functions.text import fold_accents
from fleetlake.functions.time import snapshot_minute
from fleetlake.operators.positions import vehicles_listed
from fleetlake.schemas import DIRECTORY_AREAS, GARAGE_BODY, GARAGE_LINE

COMPANY_COLUMNS = ["code_area_operation", "company_reference_code", "company_name"]


def company_directory_flatten(directory: DataFrame) -> DataFrame:
    """One row per (response, area, operator) with the operator's accent-folded name.

    Only top-level entries whose value is an array are read; scalar entries
    such as the feed time and version are skipped.
    """
    entries = F.map_entries(F.from_json(F.col("body"), "map<string,string>"))
    # As text, an array and a string that holds one look alike; as VARIANT they don't.
    kinds = F.from_json(F.col("body"), "map<string,variant>")
    per_entry = directory.select("response_id", "fetched_at", kinds.alias("_kinds"), F.explode(entries).alias("_e")).select(
        "response_id", "fetched_at", F.col("_e.value").alias("_v"), F.schema_of_variant(F.col("_kinds")[F.col("_e.key")]).alias("_kind"))
    lists = per_entry.where((first_character(F.col("_v")) == "[") & F.coalesce(F.col("_kind").startswith("ARRAY"), F.lit(True)))
    areas = lists.select("response_id", "fetched_at", F.explode(F.from_json(F.col("_v"), DIRECTORY_AREAS)).alias("_area"))
    ops = areas.select("response_id", "fetched_at", F.explode("_area.e").alias("_op"))
    return ops.select(
        "response_id",
        F.col("_op.a").alias("code_area_operation"),
        F.col("_op.c").alias("company_reference_code"),
        fold_accents(F.col("_op.n")).alias("company_name"),
        "fetched_at",
    )


def latest_directory(directory: DataFrame) -> DataFrame:
    """Distinct entries of the directory document with the greatest ``fetched_at``."""
    latest = directory.where(F.col("fetched_at") == directory.select(F.max("fetched_at")).scalar())
    return company_directory_flatten(latest).select(*COMPANY_COLUMNS).distinct()


def distinct_responses(garage: DataFrame) -> DataFrame:
    """Garage responses once each: rows repeated under one ``response_id`` are copies.

    Repeated ids are found from the id column alone, so only the copies' other
    columns, such as long bodies, are shuffled.
    """
    if "body" not in garage.columns:
        return garage.dropDuplicates(["response_id"])
    repeated = garage.groupBy("response_id").count().where("count > 1").select("response_id")
    once = garage.join(repeated, "response_id", "left_anti")
    return once.unionByName(garage.join(repeated, "response_id", "left_semi").dropDuplicates(["response_id"]))


def parse_garage_body(garage: DataFrame) -> DataFrame:
    keys = ["response_id", "company_reference_code", "fetched_at"]
    parsed = garage.select(*keys, response_document(F.col("body")).alias("_doc"))
    return parsed.select(*keys, F.col("_doc.hr").alias("hr"), parse_lines(F.col("_doc.l"), GARAGE_LINE).alias("l"))


def garage_message_parse(garage: DataFrame) -> DataFrame:
    """Each response's feed time and nested lines and vehicles; non-JSON bodies give nulls."""
    return parse_garage_body(garage).select("response_id", "hr", "l")


def normalize_lines(l_col) -> F.Column:
    """Lines with accent-folded terminal names and a count of one per entry."""
    return F.transform(l_col, lambda x: x.withField("lt0", fold_accents(x["lt0"]))
                       .withField("lt1", fold_accents(x["lt1"]))
                       .withField("qv", F.lit(1)))


def garage_lines_normalize(garage: DataFrame) -> DataFrame:
    """One row per line element of each distinct response, normalised for counting."""
    parsed = parse_garage_body(distinct_responses(garage))
    lines = parsed.select("response_id", F.posexplode(normalize_lines(F.col("l"))).alias("position", "x"))
    return lines.select(
        "response_id", "position", "x.c", "x.cl", "x.sl", "x.lt0", "x.lt1", "x.qv",
        vehicles_listed(F.col("x")).alias("vehicles"),
    )


def garage_company_attach(garage: DataFrame, companies: DataFrame) -> DataFrame:
    """Pair every distinct response with each directory entry of its operator (one per area)."""
    responses = distinct_responses(garage.select("response_id", "fetched_at", "company_reference_code"))
    return responses.join(companies, "company_reference_code", "inner").select(
        "response_id", "fetched_at", *COMPANY_COLUMNS)


def directory_periods(directory: DataFrame) -> DataFrame:
    """The distinct entries of every directory document, and the time for which the document is the current one.

    Of documents fetched at one time the greatest ``response_id`` counts.
    """
    in_turn = Window.orderBy("fetched_at", "response_id")  # one short row per document
    periods = directory.select("response_id", F.col("fetched_at").alias("_from"), F.lead("fetched_at").over(in_turn).alias("_until"))
    return company_directory_flatten(directory).select("response_id", *COMPANY_COLUMNS).distinct().join(periods, "response_id").drop("response_id")


def attach_current_directory(garage: DataFrame, directory: DataFrame) -> DataFrame:
    """Each response's parked vehicles with the entries of its operator in the directory of its time.

    Zero vehicles stay, and a body without a list of lines gives null.  A response that landed
    more than once counts once; one without an entry gives no row.
    """
    parsed = parse_garage_body(garage)
    per_line = F.transform(F.col("l"), lambda x: F.coalesce(vehicles_listed(x), F.lit(0)))
    counted = parsed.select("response_id", "fetched_at", "company_reference_code",
                            F.aggregate(per_line, F.lit(0).cast("long"), lambda acc, n: acc + n).alias("total_stopped_buses"))
    entries = directory_periods(directory)
    current = (F.col("fetched_at") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("fetched_at") < F.col("_until")))
    return (distinct_responses(counted).join(entries, "company_reference_code").where(current)
            .select("response_id", "fetched_at", *COMPANY_COLUMNS, "total_stopped_buses"))


def garage_vehicles_flatten(garage: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per parked vehicle entry with its normalised line and operator entry (16 columns)."""
    parsed = parse_garage_body(distinct_responses(garage))
    lines = parsed.select("company_reference_code", F.explode(normalize_lines(F.col("l"))).alias("x"))
    vehicles = lines.select("company_reference_code", "x", F.explode("x.vs").alias("v"))
    joined = vehicles.join(companies, "company_reference_code", "inner")
    return joined.select(
        "x.c", "x.cl", "x.sl", "x.lt0", "x.lt1", "x.qv",
        "v.p", "v.a", "v.ta", "v.py", "v.px", "v.sv", "v.is",
        *COMPANY_COLUMNS,
    )


def response_vehicle_counts(garage: DataFrame) -> DataFrame:
    """Per distinct response: operator code, minute snapshot and its vehicle entries.

    Each landed row is reduced to a few numbers first and only then
    de-duplicated by ``response_id``, so the shuffle never carries bodies.
    """
    parsed = parse_garage_body(garage)
    per_line = F.transform(F.col("l"), lambda x: vehicles_listed(x))
    total = F.aggregate(per_line, F.lit(0).cast("long"), lambda acc, n: acc + n)
    small = parsed.select(
        "response_id",
        "company_reference_code",
        snapshot_minute("fetched_at").alias("timestamp"),
        F.coalesce(total, F.lit(0).cast("long")).alias("vehicles"),
    )
    return distinct_responses(small).drop("response_id")


def stopped_bus_count(garage: DataFrame, companies: DataFrame) -> DataFrame:
    """Parked vehicle entries per directory entry and minute snapshot; zero totals give no row.

    Vehicle entries are counted per response from the array sizes (no
    explode), summed per operator and minute, and only then attached to the
    directory, so an operator's total is computed once and repeated for each
    of its areas.
    """
    per_code = (response_vehicle_counts(garage)
                .groupBy("company_reference_code", "timestamp")
                .agg(F.sum("vehicles").alias("total_stopped_buses"))
                .where(F.col("total_stopped_buses") > 0))
    joined = per_code.join(companies, "company_reference_code", "inner")
    return joined.select(*COMPANY_COLUMNS, F.col("total_stopped_buses").cast("long"), "timestamp")


def company_areas_collect(counts: DataFrame) -> DataFrame:
    """One row per operator, total and snapshot, listing its areas ascending (repeats kept)."""
    return counts.groupBy("company_reference_code", "company_name", "total_stopped_buses", "timestamp").agg(
        F.sort_array(F.collect_list("code_area_operation")).alias("areas"))


def area_list_to_text(rollup: DataFrame) -> DataFrame:
    """The area list rendered as text, e.g. ``[1, 8]``, so a CSV file can hold it."""
    return rollup.select("company_reference_code", "company_name", "total_stopped_buses", "timestamp",
                         F.col("areas").cast("string").alias("areas_text"))


def garage_region_rollup(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Per operator at the latest snapshot: area codes, region names and colours as lists.

    Lists are joined by ',' in ascending area order; colours are not
    de-duplicated, since two regions may share one.
    """
    latest = counts.where(F.col("timestamp") == counts.select(F.max("timestamp")).scalar())
    reg = regions.select(F.col("region_id"), "region_name", "region_color")
    joined = latest.join(reg, latest["code_area_operation"].cast("long") == reg["region_id"], "inner")
    grouped = joined.groupBy("company_name", "total_stopped_buses", "timestamp").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("code_area_operation").alias("area"), "region_name", "region_color"))).alias("_r"))

    def as_text(field: str) -> F.Column:
        """Null if no area has a value; otherwise each area keeps its place, empty where it has none."""
        values = F.transform("_r", lambda r: r[field].cast("string"))
        return F.when(F.exists(values, lambda v: v.isNotNull()), F.array_join(values, ",", ""))

    return grouped.select(
        "company_name",
        as_text("area").alias("agg_code_company_code"),
        as_text("region_name").alias("agg_region_name"),
        as_text("region_color").alias("agg_region_color"),
        "total_stopped_buses", "timestamp",
    )


def _folded_variant(v) -> F.Column:
    """A JSON string value with its accents folded, as VARIANT (JSON null stays null)."""
    return F.coalesce(fold_accents(F.try_variant_get(v, "$", "string")).cast("variant"), F.parse_json(F.lit("null")))


def _normalize_line(line) -> F.Column:
    """A line element with folded terminal names and ``qv`` set to 1; one that is not an object stays as it is."""
    def normalize(fields) -> F.Column:
        others = F.map_filter(fields, lambda k, v: k != "qv")
        named = F.transform_values(others, lambda k, v: F.when(k.isin("lt0", "lt1"), _folded_variant(v)).otherwise(v))
        return F.to_variant_object(F.map_concat(named, F.create_map(F.lit("qv"), F.lit(1).cast("variant"))))

    return F.coalesce(normalize(F.try_variant_get(line, "$", "map<string,variant>")), line)


def garage_feed_publish(garage: DataFrame, companies: DataFrame, rows_per_task: int = 500) -> DataFrame:
    """Garage messages: each response body, normalised and carrying its operator entry.

    Bodies are read as VARIANT maps, so every field keeps its JSON type and
    unknown fields pass through; only the terminal names and ``qv`` of each
    line change, and ``company_data`` holds the directory entry.  One record
    per (directory entry, response); the key is the response id.

    Lines are changed as VARIANT and never written as text in between, since each
    text parsed has a cost of its own.  A small compressed file holds many long
    bodies, so responses are dealt to tasks by their number.
    """
    dealt = garage.repartition(-(-garage.count() // rows_per_task) or 1, "response_id")
    responses = distinct_responses(dealt).where(is_json_object(F.col("body")))
    # VARIANT holds no repeated fields; a body with some is read with the feed's own types.
    typed = F.to_json(F.from_json("body", GARAGE_BODY), {"ignoreNullFields": "false"})
    parsed = responses.select("response_id", "fetched_at", "company_reference_code",
                              F.coalesce(F.try_parse_json("body"), F.try_parse_json(typed)).alias("_doc"))
    read = parsed.withColumn("_lines", F.transform(F.try_variant_get("_doc", "$.l", "array<variant>"), _normalize_line))
    listed = F.col("_lines").isNotNull()
    kept = F.map_filter(F.try_variant_get("_doc", "$", "map<string,variant>"),
                        lambda k, v: (k != "company_data") & ((k != "l") | ~listed))
    lines = F.when(listed, F.create_map(F.lit("l"), F.to_variant_object("_lines"))).otherwise(F.create_map().cast("map<string,variant>"))
    entry = F.parse_json(F.to_json(F.array(F.struct(*[F.col(c) for c in COMPANY_COLUMNS]))))
    body = F.map_concat(kept, lines, F.create_map(F.lit("company_data"), F.col("_entry")))
    joined = read.join(companies.withColumn("_entry", entry), "company_reference_code", "inner")
    return joined.select(
        F.encode(F.col("response_id").cast("string"), "UTF-8").alias("key"),
        F.encode(json_string_literal(F.to_json(body)), "UTF-8").alias("value"),
        "response_id", "fetched_at", *COMPANY_COLUMNS,
    )


def garage_region_totals(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Per garage snapshot and region: operators with parked vehicles and their parked total.

    Each operator's total counts once in every region it serves, so the
    series answers "how many buses are parked in this region's garages";
    summing regions double-counts operators serving two areas, by design.
    """
    reg = regions.select("region_id", "region_name")
    joined = counts.join(reg, counts["code_area_operation"].cast("long") == reg["region_id"], "inner")
    per_operator = joined.groupBy("timestamp", "region_id", "region_name", "company_reference_code").agg(
        F.max("total_stopped_buses").alias("_total"))
    return per_operator.groupBy("timestamp", "region_id", "region_name").agg(
        F.count(F.lit(1)).alias("operators"), F.sum("_total").alias("parked_buses"))
