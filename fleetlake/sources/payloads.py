"""Landed feed responses as whole-text documents, ready for parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources import tables as t


def payload_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed position, garage and directory response, body byte for byte.

    Nothing is parsed, trimmed or de-duplicated; the three tables are read
    with only the columns needed and concatenated.
    """
    def part(df: DataFrame, source: str, id_col: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.col(id_col).alias("response_id"),
                         "fetched_at", "body")

    return (part(t.position_snapshots(spark, root), "position", "snapshot_id")
            .unionByName(part(t.garage_snapshots(spark, root), "garage", "response_id"))
            .unionByName(part(t.operator_directory(spark, root), "directory", "response_id")))


def document_files(spark: SparkSession, path: str) -> DataFrame:
    """Responses stored one per file (for example ``*.json`` below ``path``) as ``file, body`` rows."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("body"))


def document_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Responses landing one per file below ``path``, as a stream of ``file, body`` rows."""
    reader = spark.readStream.option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("body"))
