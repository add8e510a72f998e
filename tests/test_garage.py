"""Garage counts checked against a brute-force Python count over the raw responses."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import garage as g
from fleetlake.operators import operator_names, running
from fleetlake.plans import garage as gp
from fleetlake.plans import running as rp
from fleetlake.sources import tables as t
from tests import brute_force as ref
from tests.conftest import assert_same_rows, data_root


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_stopped_bus_count_matches_brute_force(spark, sf):
    root = data_root(sf)
    directory, garage = t.operator_directory(spark, root), t.garage_snapshots(spark, root)
    got = g.stopped_bus_count(garage, g.latest_directory(directory)).collect()
    want = ref.stopped_bus_counts(_rows(directory), _rows(garage))
    assert_same_rows(got, want)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_company_areas_collect_matches_brute_force(spark, sf):
    root = data_root(sf)
    directory, garage = t.operator_directory(spark, root), t.garage_snapshots(spark, root)
    got = g.company_areas_collect(g.stopped_bus_count(garage, g.latest_directory(directory))).collect()
    want = ref.areas_collect(ref.stopped_bus_counts(_rows(directory), _rows(garage)))
    assert_same_rows(got, want)


def test_two_area_operator_is_not_double_counted(spark):
    root = data_root("sf0.01")
    counts = g.stopped_bus_count(t.garage_snapshots(spark, root),
                                 g.latest_directory(t.operator_directory(spark, root)))
    rolled = g.company_areas_collect(counts).collect()
    multi = [r for r in rolled if len(r.areas) > 1]
    assert multi, "expected an operator serving two areas"
    per_area = {(r.company_reference_code, r.timestamp, r.code_area_operation): r.total_stopped_buses
                for r in counts.collect()}
    for r in multi:
        for a in r.areas:
            assert per_area[(r.company_reference_code, r.timestamp, a)] == r.total_stopped_buses


def test_directory_names_are_folded_keeping_case(spark):
    names = [r.company_name for r in
             g.company_directory_flatten(t.operator_directory(spark, data_root("sf0.01"))).collect()]
    assert names and all(n == ref.fold(n) for n in names)
    assert any(n.isupper() for n in names)


def test_operator_fleet_status_joins_both_sides(spark):
    root = data_root("sf0.01")
    status = gp.operator_fleet_status(spark, root).collect()
    running = rp.company_running_totals(spark, root).collect()
    assert sum(r.running_buses or 0 for r in status) == sum(r.buses for r in running)
    stopped = gp.stopped_bus_count(spark, root).collect()
    last = max(r.timestamp for r in stopped)
    parked = {r.company_reference_code: r.total_stopped_buses for r in stopped if r.timestamp == last}
    assert {r.company_reference_code: r.parked_buses for r in status if r.parked_buses} == parked
    assert len({r.company_reference_code or r.company_name for r in status}) == len(status)


def test_fleet_status_meets_on_codes_whatever_the_spelling(spark):
    at = datetime(2026, 3, 5, 12)
    model = spark.createDataFrame([("aguia", "A", 1, 3, at), ("viacao aguia", "B", 1, 4, at), ("sol", "C", 1, 5, at)],
                                  "company_name string, line_name string, line_number int, qtd_running_buses int, timestamp timestamp")
    companies = spark.createDataFrame([(1, 7, "VIACAO AGUIA TRANSPORTES"), (2, 7, "VIACAO AGUIA TRANSPORTES"), (1, 8, "LUA")],
                                      "code_area_operation int, company_reference_code int, company_name string")
    parked = companies.crossJoin(spark.createDataFrame([(9, at - timedelta(minutes=2)), (6, at)], "total_stopped_buses long, timestamp timestamp"))
    links = operator_names.operator_name_link(model, companies)
    got = running.operator_fleet_status(model, parked, links, companies).collect()
    assert {tuple(r) for r in got} == {(7, "VIACAO AGUIA TRANSPORTES", 2, 7, at, 6, at), (None, "sol", 1, 5, at, None, None),
                                       (8, "LUA", 0, None, None, 6, at)}


def test_garage_feed_publish_keeps_bodies_but_normalises_lines(spark):
    import json
    root = data_root("odd")
    directory, garage = t.operator_directory(spark, root), t.garage_snapshots(spark, root)
    entries = ref.latest_directory_entries(_rows(directory))
    want = []
    for r in ref.distinct_responses(_rows(garage)):
        doc = ref.loads_object(r["body"])
        if doc is None:
            continue
        for a, c, n in entries:
            if c != r["company_reference_code"]:
                continue
            out = json.loads(r["body"])
            for line in out.get("l") or []:
                for k in ("lt0", "lt1"):
                    if k in line:
                        line[k] = ref.fold(line[k])
                line["qv"] = 1
            out["company_data"] = [{"code_area_operation": a, "company_reference_code": c, "company_name": n}]
            want.append(json.dumps(out, sort_keys=True))
    recs = g.garage_feed_publish(garage, g.latest_directory(directory)).collect()
    got = [json.dumps(json.loads(json.loads(bytes(r.value).decode())), sort_keys=True) for r in recs]
    assert sorted(got) == sorted(want)


def test_messages_of_one_file_are_made_in_many_tasks(spark):
    root = data_root("sf0.1")
    responses = t.garage_snapshots(spark, root).coalesce(1)
    messages = g.garage_feed_publish(responses, g.latest_directory(t.operator_directory(spark, root)), rows_per_task=50)
    per_task = messages.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) >= 8
    assert max(r["count"] for r in per_task) <= 150


def test_lines_of_messages_are_not_parsed_from_text_again(spark):
    root = data_root("sf0.001")
    messages = g.garage_feed_publish(t.garage_snapshots(spark, root), g.latest_directory(t.operator_directory(spark, root)))
    plan = messages._jdf.queryExecution().analyzed().toString()
    changed = next(line for line in plan.splitlines() if "AS _lines" in line)
    assert "to_json" not in changed
