"""Dimension and lake files: CSV with or without a header, JSON arrays, hourly folders.

CSV settings are shared by writers and readers so a round trip is lossless:
double quotes group fields and escape themselves, outer blanks are kept,
nulls have a mark of their own so that an empty string reads back as empty,
and wall-clock times keep their microseconds.  Values may hold line breaks, so a
file is read as a whole; writers bound its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake import schemas as S
from fleetlake.functions.time import hour_predicate
from fleetlake.sinks.lake_log import LakeLog, read_logged_lake

NULL_MARK = "\ufdd0"
"""Stands for null; this code point is reserved and never part of a text."""

CSV_READ = {"multiLine": "true"}
CSV_WRITE = {"maxRecordsPerFile": "1000000"}
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, header: bool, mode: str = "append") -> None:
    """Write ``df`` as CSV below ``path``; one file per task, written in parallel."""
    df.write.mode(mode).options(**CSV_OPTIONS, **CSV_WRITE).option("header", str(header).lower()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS, **CSV_READ).option("header", str(header).lower()).csv(path)


def write_catalog_csv(catalog: DataFrame, path: str, header: bool = True, mode: str = "append") -> None:
    """Append (or overwrite) catalog rows in a CSV folder."""
    write_csv(catalog.select(*S.LINE_CATALOG.fieldNames()), path, header, mode)


def read_catalog_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    return read_csv(spark, path, S.LINE_CATALOG, header)


def write_json_array(df: DataFrame, path: str) -> None:
    """Write ``df`` as one JSON array of objects, one object per line.

    A JSON array is a single document, so the rows are brought into one
    ordered file; use it for small, bounded lists such as the alias table.
    """
    spark = df.sparkSession
    body = df.select(F.to_json(F.struct(*df.columns)).alias("_j"), F.monotonically_increasing_id().alias("_o"))
    first = body.select(F.min("_o")).scalar()
    lines = body.select(
        F.when(F.col("_o") == first, F.concat(F.lit("["), F.col("_j")))
        .otherwise(F.concat(F.lit(","), F.col("_j"))).alias("value"),
        F.lit(1).alias("_part"), "_o")
    closing = spark.createDataFrame([("]", 2, 0)], "value string, _part int, _o long")
    opening_if_empty = spark.createDataFrame([("[", 0, 0)], "value string, _part int, _o long").where(first.isNull())
    (lines.unionByName(closing).unionByName(opening_if_empty)
     .repartition(1).sortWithinPartitions("_part", "_o").select("value")
     .write.mode("overwrite").text(path))


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def write_hour_lake(rows: DataFrame, root: str, fmt: str = "parquet", mode: str = "append",
                    rebalance: bool = True) -> None:
    """Write lake rows into ``year=/month=/day=/hour=`` folders below ``root``.

    ``fmt`` is ``parquet`` (columnar, the default) or ``csv`` (headerless,
    the warehouse's external-table layout).  With ``mode="overwrite"`` only
    the hour folders present in ``rows`` are replaced (dynamic partition
    overwrite), so other hours stay untouched and a rerun is idempotent.

    ``rebalance`` clusters rows by hour folder before writing, so each folder
    gets few files, while adaptive execution splits an oversized hour (such
    as a backlog batch) over several tasks and merges small ones.
    """
    out = rows.select(*S.RUNNING_LAKE.fieldNames())
    if rebalance:
        out = out.hint("rebalance", *S.HOUR_FOLDERS)
    w = (out.write.mode(mode)
         .option("partitionOverwriteMode", "dynamic").partitionBy(*S.HOUR_FOLDERS))
    if fmt == "csv":
        w.options(**CSV_OPTIONS, **CSV_WRITE).option("header", "false").csv(root)
    elif fmt == "parquet":
        w.parquet(root)
    else:
        raise ValueError(f"unsupported lake format {fmt!r}")


def read_hour_lake(spark: SparkSession, root: str, fmt: str = "parquet",
                   as_of: tuple[str, str, str, str] | None = None) -> DataFrame:
    """Read the lake with its explicit schema; ``as_of`` prunes to one hour folder.

    Folder columns are declared as strings, so ``03`` keeps its zero.  A
    missing hour is an empty result, not an error.  A lake with a log, as
    ingestion writes it, is read by its log, whatever ``fmt`` says.
    """
    if LakeLog(spark, root).exists():
        return read_logged_lake(spark, root, as_of)
    reader = spark.read.schema(S.RUNNING_LAKE)
    if fmt == "csv":
        df = reader.options(**CSV_OPTIONS, **CSV_READ).option("header", "false").csv(root)
    else:
        df = reader.parquet(root)
    return df.where(hour_predicate(as_of)) if as_of else df
