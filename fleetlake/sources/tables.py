"""Landed tables, one Parquet dataset per name below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlake import schemas as S

RUNNING_COUNTS = "running_counts"
POSITION_MESSAGES = "position_messages"
POSITION_SNAPSHOTS = "position_snapshots"
GARAGE_SNAPSHOTS = "garage_snapshots"
OPERATOR_DIRECTORY = "operator_directory"
LINE_PAGES = "line_pages"
LINE_LIST = "line_list"
LINE_CATALOG = "line_catalog"
COMPANY_ALIASES = "company_aliases"
FLEET_REGIONS = "fleet_regions"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def table_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table that may not exist yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def running_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RUNNING_COUNTS).select(*S.RUNNING_LAKE.fieldNames())


def position_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, POSITION_MESSAGES).select(*S.MESSAGE.fieldNames())


def position_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, POSITION_SNAPSHOTS)


def garage_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GARAGE_SNAPSHOTS)


def operator_directory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, OPERATOR_DIRECTORY)


def line_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LINE_PAGES)


def line_list(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LINE_LIST)


def line_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LINE_CATALOG).select(*S.LINE_CATALOG.fieldNames())


def company_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, COMPANY_ALIASES).select("id", "fix")


def fleet_regions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FLEET_REGIONS).select(*S.FLEET_REGIONS.fieldNames())
