import math
import os
import tempfile
from collections import Counter
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]

FLEET_TABLES = [
    "running_counts", "position_messages", "position_snapshots", "garage_snapshots",
    "operator_directory", "line_pages", "line_list", "line_catalog", "company_aliases", "fleet_regions",
]


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="fleetlake-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("fleetlake-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", shared)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FLEET_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, sql_rows):
    a, b = rows_multiset(spark_rows), rows_multiset(sql_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"job only: {only_a}\nsql only: {only_b}\n(job {sum(a.values())} rows, sql {sum(b.values())})")
