"""Where vehicles stay, which lines they serve, and which buses passengers with wheelchairs can board."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.text import fold_accents_lower
from fleetlake.operators.garage import latest_directory, parse_garage_body
from fleetlake.operators.positions import position_lines, position_vehicles_flatten


def accessible_service_gaps(snapshots: DataFrame) -> DataFrame:
    """Stretches in which no bus of a line was accessible: ``from_time``, ``to_time`` and the observations between.

    A line is observed in each response that lists a vehicle for it; responses of one time are one
    observation.  ``to_time`` is the next observation with an accessible bus, null if none follows.
    """
    line = F.col("line")
    vehicles = F.filter(line["vs"], lambda v: v.isNotNull())
    seen = position_lines(snapshots).where(line["c"].isNotNull() & line["cl"].isNotNull() & (F.size(vehicles) > 0)).select(
        line["c"].alias("c"), line["cl"].alias("cl"), "fetched_at",
        F.exists(vehicles, lambda v: F.coalesce(v["a"], F.lit(False))).alias("_accessible"))
    once = seen.groupBy("c", "cl", "fetched_at").agg(F.bool_or("_accessible").alias("_accessible"))
    later = Window.partitionBy("c", "cl").orderBy(F.desc("fetched_at"))
    # Seen from the end, the latest accessible time so far is the next one in time.
    following = once.withColumn("to_time", F.last(F.when(F.col("_accessible"), F.col("fetched_at")), ignorenulls=True).over(later))
    return (following.where(~F.col("_accessible")).groupBy("c", "cl", "to_time")
            .agg(F.min("fetched_at").alias("from_time"), F.count(F.lit(1)).alias("observations"))
            .select("c", "cl", "from_time", "to_time", "observations"))


def garage_vehicles(garage: DataFrame) -> DataFrame:
    """Each vehicle entry of the garage responses with its line as written there."""
    lines = parse_garage_body(garage).select("company_reference_code", "fetched_at", F.explode("l").alias("x"))
    return lines.select("company_reference_code", "fetched_at", "x.c", "x.cl", F.explode("x.vs.p").alias("p")).where(F.col("p").isNotNull())


def vehicle_duty_log(snapshots: DataFrame, garage: DataFrame, longest_pause: float = 600.0) -> DataFrame:
    """Each vehicle's successive stays on lines and in garages, with first and last sighting.

    A stay ends when the vehicle is sighted elsewhere, or not at all for more than ``longest_pause`` seconds.
    """
    running = position_vehicles_flatten(snapshots).where(F.col("p").isNotNull()).select(
        "p", F.lit("line").alias("place"), "c", "cl", F.lit(None).cast("int").alias("company_reference_code"), "fetched_at")
    parked = garage_vehicles(garage).select(
        "p", F.lit("garage").alias("place"), F.lit(None).cast("string").alias("c"), F.lit(None).cast("int").alias("cl"),
        "company_reference_code", "fetched_at")
    where = ["p", "place", "c", "cl", "company_reference_code"]
    anywhere, here = (Window.partitionBy(*keys).orderBy("fetched_at") for keys in (["p"], where))
    # Sightings elsewhere: all those of the vehicle less those at this place.
    before = F.rank().over(anywhere) - F.rank().over(here)
    up_to_now = F.count(F.lit(1)).over(anywhere) - F.count(F.lit(1)).over(here)
    counted = running.unionByName(parked).distinct().withColumn("_before", before).withColumn("_now", up_to_now)
    last, last_elsewhere = F.lag("fetched_at").over(here), F.lag("_now").over(here)
    pause = (F.unix_micros("fetched_at") - F.unix_micros(last)) / F.lit(1e6)
    fresh = F.coalesce((pause > longest_pause) | (F.col("_before") > last_elsewhere), F.lit(True))
    stays = counted.withColumn("_fresh", fresh.cast("int")).withColumn("_stay", F.sum("_fresh").over(here))
    return stays.groupBy(*where, "_stay").agg(
        F.min("fetched_at").alias("from_time"), F.max("fetched_at").alias("to_time"), F.count(F.lit(1)).alias("sightings")).drop("_stay")


def catalog_gap_fill(lake: DataFrame, catalog: DataFrame, snapshots: DataFrame, garage: DataFrame, directory: DataFrame) -> DataFrame:
    """The likely operator of every running line that the catalog lacks, from the garages in which its vehicles park.

    The operator that parks most of a line's vehicles is ``found``; several with equally many are
    ``tied``, and a line without parked vehicles is ``unknown``.
    """
    key = ["line_name", "line_number"]
    missing = (lake.select(*key).where("line_name is not null and line_number is not null").distinct()
               .join(catalog.select(F.col("line_sign_name").alias("line_name"), "line_number"), key, "left_anti"))
    parked = garage_vehicles(garage).select("company_reference_code", "c", "cl", "p").distinct()
    served = (position_vehicles_flatten(snapshots).where(F.col("p").isNotNull()).select("c", "cl", "p")
              .unionByName(parked.select("c", "cl", "p")).distinct()
              .select(F.col("c").alias("line_name"), F.col("cl").cast("long").alias("line_number"), "p").join(missing, key, "left_semi"))
    shared = (served.join(parked.select("company_reference_code", "p").distinct(), "p")
              .groupBy(*key, "company_reference_code").agg(F.count(F.lit(1)).alias("vehicles")))
    code = F.col("company_reference_code").cast("long")
    most = shared.groupBy(*key).agg(F.max(F.struct("vehicles", code.alias("code"))).alias("high"), F.max(F.struct("vehicles", (-code).alias("code"))).alias("low"))
    one = F.col("high.code") == -F.col("low.code")
    status = F.when(F.col("high").isNull(), "unknown").when(one, "found").otherwise("tied")
    judged = missing.join(most, key, "left").select(
        *key, status.alias("status"), F.when(one, F.col("high.code")).cast("int").alias("company_reference_code"),
        F.coalesce("high.vehicles", F.lit(0).cast("long")).alias("vehicles"))
    companies = latest_directory(directory).groupBy("company_reference_code").agg(
        F.min(fold_accents_lower("company_name")).alias("company_name"), F.min("code_area_operation").alias("_least"),
        F.max("code_area_operation").alias("_most"))
    return judged.join(companies, "company_reference_code", "left").select(
        *key, "status", "company_reference_code", "company_name",
        F.when(F.col("_least") == F.col("_most"), F.col("_least")).cast("long").alias("region_id"), "vehicles")


def as_catalog_rows(filled: DataFrame) -> DataFrame:
    """The found lines whose operator has a name, as rows for the line catalog."""
    return filled.where("status = 'found' and company_name is not null").select(
        F.col("line_name").alias("line_sign_name"), "line_number", "company_name", "region_id")
