"""Round trips through files, tables and topics, and streams that must equal their batch form."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import garage as g
from fleetlake.operators import lake_stats
from fleetlake.plans import lake, streams
from fleetlake.sinks import files
from fleetlake.sources import tables as t
from fleetlake.sources.payloads import document_files, document_stream
from fleetlake.streaming.sinks import run_to_completion
from tests.conftest import assert_same_rows, data_root


def _bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


@pytest.mark.parametrize("header", [True, False])
def test_catalog_csv_round_trip_keeps_odd_values(spark, header):
    root = data_root("odd")
    # Made-up rows with commas, quotes, blanks and empty names added to the odd catalog.
    extra = spark.createDataFrame([("a,b", 1, 'azul, "s.a."', 2), ("c", 2, "", None), (" d ", None, " x ", 3)],
                                  t.line_catalog(spark, root).schema)
    catalog = t.line_catalog(spark, root).unionByName(extra)
    path = tempfile.mkdtemp(prefix="run-csv-") + "/catalog"
    files.write_catalog_csv(catalog.where(F.col("line_number") % 2 == 0), path, header=header)
    files.write_catalog_csv(catalog.where(~(F.col("line_number") % 2 == 0) | F.col("line_number").isNull()),
                            path, header=header)
    back = files.read_catalog_csv(spark, path, header=header)
    assert _bag(back) == _bag(catalog)


def test_alias_json_array_round_trip(spark):
    root = data_root("odd")
    assert _bag(lake.alias_json_scan(spark, root)) == _bag(t.company_aliases(spark, root))


def test_external_table_sees_every_row(spark):
    root = data_root("odd")
    table = lake.external_table_refresh(spark, root, table="odd_lake")
    assert _bag(table) == _bag(t.running_counts(spark, root))
    again = lake.external_table_refresh(spark, root, table="odd_lake")
    assert again.count() == t.running_counts(spark, root).count()


def test_hour_scan_reads_one_folder_only(spark):
    root = data_root("sf0.01")
    as_of = ("2026", "03", "03", "20")
    got = lake.hour_partition_scan(spark, root, as_of=as_of)
    assert {f.rsplit("/", 1)[0].split("/lake", 1)[1].split("/", 1)[1] for f in got.inputFiles()} == {
        "year=2026/month=03/day=03/hour=20"}
    want = t.running_counts(spark, root).where((F.col("year") == "2026") & (F.col("month") == "03")
                                               & (F.col("day") == "03") & (F.col("hour") == "20"))
    assert _bag(got) == _bag(want) and got.count()
    empty = lake.hour_partition_scan(spark, root, as_of=("1999", "01", "01", "00"))
    assert empty.count() == 0


def test_backfill_overwrites_only_its_hour(spark):
    root = data_root("sf0.01")
    target = tempfile.mkdtemp(prefix="run-backfill-") + "/lake"
    first = lake.lake_hour_backfill(spark, root, as_of=("2026", "03", "10", "05"), lake_root=target)
    n = first.count()
    other = lake.lake_hour_backfill(spark, root, as_of=("2026", "03", "10", "04"), lake_root=target).count()
    again = lake.lake_hour_backfill(spark, root, as_of=("2026", "03", "10", "05"), lake_root=target)
    assert again.count() == n > 0
    assert files.read_hour_lake(spark, target).count() == n + other


def test_model_materialize_is_idempotent(spark):
    root = data_root("sf0.01")
    out = tempfile.mkdtemp(prefix="run-model-")
    a = lake.model_materialize(spark, root, table="model_once", out=out)
    lake.model_materialize(spark, root, table="model_once", out=out)
    assert spark.table("model_once").count() == a.count()


def test_garage_stream_equals_batch(spark):
    root = data_root("sf0.01")
    batch = g.stopped_bus_count(t.garage_snapshots(spark, root), g.latest_directory(t.operator_directory(spark, root)))
    assert_same_rows(streams.stream_tumbling_count(spark, root).collect(), batch.collect())
    rolled = g.company_areas_collect(batch)
    assert_same_rows(streams.stream_batch_rollup(spark, root).collect(), rolled.collect())


def test_window_stream_equals_batch(spark):
    root = data_root("sf0.01")
    lake_rows = t.running_counts(spark, root).where(F.col("line_name").isNotNull() & F.col("line_number").isNotNull())
    start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("timestamp").cast("timestamp")) / 120) * 120)
    batch = (lake_rows.groupBy(start.cast("timestamp_ntz").alias("window_start"), "line_name", "line_number")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("qtd_running_buses").alias("buses"))
             .select("window_start", (F.col("window_start") + F.expr("INTERVAL 2 MINUTES")).alias("window_end"),
                     "line_name", "line_number", "rows", "buses"))
    assert_same_rows(streams.stream_window_count(spark, root).collect(), batch.collect())


def test_ingest_lands_every_message_once_with_matching_folders(spark):
    root = data_root("odd")
    landed = streams.running_buses_ingest(spark, root)
    assert landed.count() == t.position_messages(spark, root).count()
    assert lake_stats.lake_partition_mismatch(landed).count() == 0


def test_hourly_sink_files_rows_under_their_own_hour(spark):
    root = data_root("odd")
    landed = streams.hourly_lake_sink(spark, root)
    assert _bag(landed, ["line_name", "line_number", "qtd_running_buses", "timestamp"]) == \
        _bag(t.running_counts(spark, root), ["line_name", "line_number", "qtd_running_buses", "timestamp"])
    assert lake_stats.lake_partition_mismatch(landed).count() == 0


def test_documents_stored_one_per_file_read_back_whole(spark):
    root = data_root("sf0.01")
    work = tempfile.mkdtemp(prefix="run-docs-")
    bodies = [x.body for x in t.garage_snapshots(spark, root).where("body IS NOT NULL").select("body")
              .distinct().collect()]
    os.makedirs(f"{work}/docs")
    for i, body in enumerate(bodies):
        with open(f"{work}/docs/response-{i}.json", "w", encoding="utf-8") as fh:
            fh.write(body)
    assert Counter(x.body for x in document_files(spark, f"{work}/docs").collect()) == Counter(bodies)
    q = (document_stream(spark, f"{work}/docs").writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start())
    run_to_completion(q)
    assert Counter(x.body for x in spark.read.parquet(f"{work}/out").collect()) == Counter(bodies)


def test_complete_mode_writes_the_history_twice_at_most(spark, monkeypatch):
    root = data_root("sf0.001")
    groups = len(streams.stream_window_count(spark, root).collect())
    monkeypatch.setattr(streams, "SLICE_ROWS", t.running_counts(spark, root).count() // 5)
    got = {r.mode: r for r in streams.stream_output_modes(spark, root).collect()}
    assert groups < got["complete"].rows_emitted < 2 * groups
    assert got["complete"].windows == got["update"].windows
    assert got["append"].rows_emitted <= groups <= got["update"].rows_emitted
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
