"""The running-bus model: latest snapshot, catalog and region enrichment.

A snapshot is every lake row sharing one ``timestamp`` (one landing
micro-batch).  "Latest" is the table-wide greatest timestamp, taken before
any join: it is not the latest row per line, ties all stay, and lines the
catalog does not know simply vanish from the served model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MODEL_COLUMNS = [
    "line_name", "line_number", "company_name", "region_id",
    "region_name", "region_color", "qtd_running_buses", "timestamp",
]


def typed_projection(lake: DataFrame) -> DataFrame:
    """Lake rows as the model's data columns, in order, integers widened to 64 bits."""
    return lake.select(
        F.col("line_name").cast("string").alias("line_name"),
        F.col("line_number").cast("long").alias("line_number"),
        F.col("qtd_running_buses").cast("long").alias("qtd_running_buses"),
        F.col("timestamp").alias("timestamp"),
    )


def latest_snapshot_time(lake: DataFrame, ts: str = "timestamp") -> DataFrame:
    """One row: the greatest snapshot time of the whole table."""
    return lake.agg(F.max(ts).alias("latest_timestamp"))


def latest_snapshot_filter(lake: DataFrame, ts: str = "timestamp") -> DataFrame:
    """The rows of the latest snapshot.

    The maximum is an uncorrelated scalar subquery, so the plan scans the
    timestamp column once for it and then filters the lake with a literal
    comparison that Parquet row-group statistics can skip on.
    """
    latest = lake.select(F.max(ts)).scalar()
    return lake.where(F.col(ts) == latest)


def catalog_join(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``company_name`` and ``region_id`` to each fact, matching sign and number exactly.

    Inner join: unmatched facts and null keys vanish, repeated catalog rows multiply.
    """
    cat = catalog.select(
        F.col("line_sign_name").alias("_sign"),
        F.col("line_number").alias("_number"),
        "company_name", "region_id",
    )
    joined = facts.join(
        cat, (facts["line_name"] == cat["_sign"]) & (facts["line_number"] == cat["_number"]), "inner"
    )
    return joined.drop("_sign", "_number")


def region_join(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach ``region_name`` and ``region_color``; rows without a known region vanish."""
    return df.join(regions, "region_id", "inner")


def enrich(facts: DataFrame, catalog: DataFrame, regions: DataFrame) -> DataFrame:
    """Facts joined to the catalog and regions, in the model's column order."""
    return region_join(catalog_join(facts, catalog), regions).select(*MODEL_COLUMNS)


def running_buses_current(lake: DataFrame, catalog: DataFrame, regions: DataFrame) -> DataFrame:
    """How many buses run on each line in the latest snapshot, with operator and region."""
    latest = typed_projection(latest_snapshot_filter(lake))
    return enrich(latest, catalog, regions)


def running_history(lake: DataFrame, catalog: DataFrame, regions: DataFrame,
                    start=None, end=None) -> DataFrame:
    """Every snapshot enriched like the served model, optionally bounded to ``[start, end)``."""
    facts = typed_projection(lake)
    if start is not None:
        facts = facts.where(F.col("timestamp") >= F.lit(start))
    if end is not None:
        facts = facts.where(F.col("timestamp") < F.lit(end))
    return enrich(facts, catalog, regions)


def region_running_totals(history: DataFrame) -> DataFrame:
    """Per snapshot and region: distinct lines and the summed bus count."""
    per_line = history.groupBy("timestamp", "region_id", "region_name", "line_name", "line_number").agg(
        F.sum("qtd_running_buses").alias("_buses"))
    return per_line.groupBy("timestamp", "region_id", "region_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_buses").cast("long").alias("buses"),
    ).select("timestamp", "region_id", "region_name", "lines", "buses")


def company_running_totals(model: DataFrame) -> DataFrame:
    """Per operator in the served model: distinct lines and the summed bus count."""
    per_line = model.groupBy("company_name", "line_name", "line_number").agg(
        F.sum("qtd_running_buses").alias("_buses"))
    return per_line.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_buses").cast("long").alias("buses"),
    )


def uncatalogued_running_lines(lake: DataFrame, catalog: DataFrame, regions: DataFrame) -> DataFrame:
    """Lines running in the latest snapshot that the served model drops, with the reason.

    ``not_in_catalog``: no catalog row has the line's sign and number.
    ``no_region``: catalog rows exist but none names a known region.
    """
    latest = (typed_projection(latest_snapshot_filter(lake))
              .where(F.col("line_name").isNotNull() & F.col("line_number").isNotNull())
              .groupBy("line_name", "line_number")
              .agg(F.sum("qtd_running_buses").alias("buses")))
    known = regions.select("region_id").distinct().withColumn("_known", F.lit(True))
    cat = (catalog.join(known, "region_id", "left")
           .groupBy(F.col("line_sign_name").alias("line_name"), "line_number")
           .agg(F.max(F.coalesce("_known", F.lit(False))).alias("_has_region")))
    joined = latest.join(cat, ["line_name", "line_number"], "left")
    reason = (F.when(F.col("_has_region").isNull(), F.lit("not_in_catalog"))
              .when(~F.col("_has_region"), F.lit("no_region")))
    return (joined.select("line_name", "line_number", reason.alias("reason"), "buses")
            .where(F.col("reason").isNotNull()))


def operator_fleet_status(model: DataFrame, parked: DataFrame, links: DataFrame, companies: DataFrame) -> DataFrame:
    """Per operator: buses running in the latest running snapshot and parked at the latest garage poll.

    The catalog and the directory spell operators differently, so both sides meet
    on the directory's code, which ``links`` gives for each catalog name.  A full
    outer join keeps operators seen on one side only; a running operator without a
    code keeps its catalog name.
    """
    code = "company_reference_code"
    linked = model.join(links.where(F.col(code).isNotNull()).select("company_name", code), "company_name", "left")
    running_side = linked.groupBy(code, F.when(F.col(code).isNull(), F.col("company_name")).alias("_own")).agg(
        F.countDistinct("line_name", "line_number").alias("running_lines"),
        F.sum("qtd_running_buses").alias("running_buses"),
        F.max("timestamp").alias("running_at"))
    # Every area of an operator repeats its total.
    latest = parked.where(F.col("timestamp") == parked.select(F.max("timestamp")).scalar())
    parked_side = latest.groupBy(code).agg(F.max("total_stopped_buses").alias("parked_buses"), F.max("timestamp").alias("parked_at"))
    names = companies.groupBy(code).agg(F.min("company_name").alias("_name"))
    joined = running_side.join(parked_side, code, "full_outer").join(names, code, "left")
    return joined.select(code, F.coalesce("_name", "_own").alias("company_name"),
                         F.coalesce("running_lines", F.lit(0)).alias("running_lines"),
                         "running_buses", "running_at", "parked_buses", "parked_at")
