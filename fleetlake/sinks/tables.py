"""Warehouse tables over the lake and published models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sinks.files import CSV_OPTIONS, CSV_READ


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _literal(value: str) -> str:
    """A Spark SQL string literal (backslash escapes)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def refresh_external_table(spark: SparkSession, table: str, lake_root: str, fmt: str = "csv") -> DataFrame:
    """Drop the lake table if present and re-create it over ``lake_root``.

    Columns are declared by position (the lake files carry no header) and
    the four hour folders are string partition columns.  Partitions are then
    discovered from the folders; without that step the table reads empty.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    options = ""
    if fmt == "csv":
        opts = dict(CSV_OPTIONS, **CSV_READ, header="false")
        options = "OPTIONS (" + ", ".join(f"'{k}' {_literal(v)}" for k, v in opts.items()) + ")"
    spark.sql(f"""
        CREATE TABLE {_quote(table)} (
            line_name STRING, line_number BIGINT, qtd_running_buses BIGINT, timestamp TIMESTAMP_NTZ,
            year STRING, month STRING, day STRING, hour STRING)
        USING {fmt} {options}
        PARTITIONED BY (year, month, day, hour)
        LOCATION {_literal(lake_root)}
    """)
    spark.catalog.recoverPartitions(table)
    return spark.table(table)


def materialize_model(model: DataFrame, view: str, table: str, table_path: str) -> DataFrame:
    """Publish ``model`` as a temporary view and as a table that each run replaces.

    The table is written in overwrite mode at ``table_path`` (a shared
    location), so running the job twice leaves one copy.  Returns the view.
    """
    model.createOrReplaceTempView(view)
    model.write.mode("overwrite").option("path", table_path).saveAsTable(table)
    return model.sparkSession.table(view)


def publish_bucketed(df: DataFrame, table: str, table_path: str, keys: list[str], buckets: int) -> DataFrame:
    """Write ``df`` as a table whose rows are dealt into ``buckets`` by ``keys``, sorted within each.

    Tables with the same number of buckets over the same keys join on them without a
    shuffle.  Rows are dealt out before they are written, so a bucket is one file.  Each run needs
    a new ``table_path``; the table then points there, and readers of the old files finish undisturbed.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).option("path", table_path).saveAsTable(table))
    return spark.table(table)
