"""Input that is easy to get wrong; all rows are made up for these tests."""

import json
import os
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetlake import schemas as S
from fleetlake.functions.messages import message_payload
from fleetlake.functions.time import instant
from fleetlake.operators import garage, positions
from fleetlake.plans import lake, streams
from fleetlake.plans.garage import stopped_bus_count
from fleetlake.sinks import files
from fleetlake.streaming.sinks import print_rows
from tests.conftest import assert_same_rows, data_root

NOON = datetime(2026, 3, 8, 12)
LINE = '{"c":"B","cl":7,"qv":2,"lt0":"Á","vs":[3,{"p":"10"},{"p":"11","ta":"06:00"}]}'


def snapshots(spark, *bodies):
    return spark.createDataFrame([(i, NOON, b) for i, b in enumerate(bodies)],
                                 "snapshot_id long, fetched_at timestamp, body string")


def responses(spark, *bodies):
    return spark.createDataFrame([(i, 5, NOON, b) for i, b in enumerate(bodies)],
                                 "response_id long, company_reference_code int, fetched_at timestamp, body string")


def test_one_odd_element_costs_no_other(spark):
    rows = snapshots(spark, f'{{"l":[1,{LINE}]}}', f' \n{{"l":[{LINE}]}}', f'{{"l":[{LINE}]}} <html>', '{"l":"x"}')
    lines = positions.line_counts_flatten(rows).collect()
    assert sorted((r.snapshot_id, r.c) for r in lines if r.c) == [(0, "B"), (1, "B")]
    assert len(lines) == 3
    assert {r.p for r in positions.position_vehicles_flatten(rows).collect()} == {None, "10", "11"}
    companies = spark.createDataFrame([(1, 5, "X")], S.COMPANY)
    bodies = responses(spark, f'{{"l":[1,{LINE}]}}', f'{{"l":[{LINE}]}}')
    assert garage.stopped_bus_count(bodies, companies).first().total_stopped_buses == 6


def test_odd_bodies_are_published_too(spark):
    twice = '{"c":"D","cl":1,"cl":1,"qv":4}'
    feed = positions.position_feed_publish(snapshots(spark, '{"l":"x"}', f'{{"l":[{twice},{LINE},8]}}')).collect()
    sent = [json.loads(json.loads(bytes(r.value))) for r in feed]
    assert [(s.get("c"), s.get("qv")) for s in sent] == [("D", 4), ("B", 2), (None, None)]
    companies = spark.createDataFrame([(1, 5, "X")], S.COMPANY)
    feed = garage.garage_feed_publish(responses(spark, '{"l":"x"}', f'{{"l":[{twice}]}}', f'{{"l":[{LINE},8]}}'), companies)
    sent = {r.response_id: json.loads(json.loads(bytes(r.value))) for r in feed.collect()}
    assert sent[0]["l"] == "x" and sent[1]["l"][0]["c"] == "D"
    assert sent[2]["l"][1] == 8 and sent[2]["l"][0]["lt0"] == "A"


@pytest.mark.parametrize(("text", "valid"), [('\n\t{"c":"a"}', True), ('{"c":"a"} junk', False), ('"{}"', True), ("", False)])
def test_messages_are_single_json_values(spark, text, valid):
    assert (spark.range(1).select(message_payload(F.encode(F.lit(text), "UTF-8"))).first()[0] is not None) == valid


def test_csv_keeps_any_text(spark, tmp_path):
    rows = [(n, 1, n, None) for n in ["a\nb", "a\rb", "a\r\nb", "\\N", "", 'say "x", y', "\\", " a "]]
    files.write_catalog_csv(spark.createDataFrame(rows, S.LINE_CATALOG), str(tmp_path / "c"))
    assert_same_rows(files.read_catalog_csv(spark, str(tmp_path / "c")).collect(), rows)


def test_missing_colours_show(spark):
    counts = spark.createDataFrame([(a, 5, c, 3, NOON) for a, c in ((1, "X"), (2, "X"), (2, "Y"))],
                                   "code_area_operation int, company_reference_code int, company_name string, "
                                   "total_stopped_buses long, timestamp timestamp")
    regions = spark.createDataFrame([(1, "one", "red"), (2, "two", None)], S.FLEET_REGIONS)
    found = {r.company_name: r.agg_region_color for r in garage.garage_region_rollup(counts, regions).collect()}
    assert found == {"X": "red,", "Y": None}


def test_directory_entries_that_are_objects_are_skipped(spark):
    body = '{"meta":{"e":[{"a":1,"c":9,"n":"NO"}]},"e":[{"a":1,"e":[{"a":1,"c":5,"n":"YES"}]}]}'
    found = garage.company_directory_flatten(responses(spark, body).drop("company_reference_code")).collect()
    assert [r.company_name for r in found] == ["YES"]


def test_only_full_times_are_instants(spark):
    texts = ["06:00", "2026-03-08T06:00:00", "2026-03-08T03:00:00-03:00", "2026-03-08", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    six = datetime(2026, 3, 8, 6)
    assert [r.at for r in rows.select(instant("t").alias("at")).collect()] == [None, six, six, None, None]


def test_printed_results_are_whole(spark, capsys):
    print_rows(spark.range(3000))
    assert capsys.readouterr().out.split() == ["id", *map(str, range(3000))]
    totals = streams.console_sink(spark, data_root("sf0.001")).collect()
    printed = capsys.readouterr().out.splitlines()
    assert {"\t".join("NULL" if v is None else str(v) for v in r) for r in totals} <= set(printed)


def test_a_refresh_only_reads_the_standing_lake(spark, tmp_path):
    root, standing = data_root("sf0.001"), str(tmp_path / "standing")
    lake.land_lake(spark, root, standing, "csv")
    before = {(d, tuple(sorted(f))) for d, _, f in os.walk(standing)}
    served = lake.serving_view_refresh(spark, root, lake_root=standing, table="standing", view="standing_view")
    assert_same_rows(served.collect(), lake.serving_view_refresh(spark, root).collect())
    assert {(d, tuple(sorted(f))) for d, _, f in os.walk(standing)} == before
    (tmp_path / "new").mkdir()
    assert lake.hour_partition_scan(spark, root, lake_root=str(tmp_path / "new")).count() == 0


def test_a_backfilled_hour_without_messages_is_empty(spark, tmp_path):
    root, target = data_root("sf0.001"), str(tmp_path / "lake")
    hour = lake.lake_hour_backfill(spark, root, lake_root=target)
    first = tuple(re.findall(r"=(\d+)", hour.inputFiles()[0]))
    assert hour.count()
    spark.createDataFrame([], S.MESSAGE).write.parquet(f"{tmp_path}/empty/position_messages.parquet")
    assert lake.lake_hour_backfill(spark, f"{tmp_path}/empty", as_of=first, lake_root=target).count() == 0
    assert lake.lake_hour_backfill(spark, f"{tmp_path}/empty").count() == 0


def test_streams_over_several_batches_count_all(spark):
    root = data_root("sf0.001")
    assert_same_rows(streams.stream_tumbling_count(spark, root).select(
        "code_area_operation", "company_reference_code", "company_name", "total_stopped_buses", "timestamp").collect(),
        stopped_bus_count(spark, root).select(
        "code_area_operation", "company_reference_code", "company_name", "total_stopped_buses", "timestamp").collect())
