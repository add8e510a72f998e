"""Small hand-written cases with known answers (all rows are made up for these tests)."""

import json
import os
import tempfile
import time
from datetime import datetime

from fleetlake import schemas as S
from fleetlake.operators import garage as g
from fleetlake.operators import quality as q
from fleetlake.operators import running as r

T0 = datetime(2024, 1, 1, 2, 30)

DIRECTORY_BODY = json.dumps({"hr": "23:30", "e": [
    {"e": [{"a": 1, "c": 10, "n": "VIAÇÃO AZUL"}, {"a": 1, "c": 30, "n": "NORTE"}]},
    {"e": [{"a": 2, "c": 20, "n": "UNIÃO"}]},
    {"e": [{"a": 8, "c": 10, "n": "VIAÇÃO AZUL"}]}]})

GARAGE_10 = json.dumps({"hr": "23:30", "l": [
    {"c": "1001-10", "cl": 101, "sl": 1, "lt0": "PRAÇA DA SÉ", "lt1": "JAÇANÃ", "qv": 2, "vs": [
        {"p": 11, "a": True, "ta": "2024-01-01T02:29:00Z", "py": -23.55, "px": -46.63, "sv": None, "is": None},
        {"p": 12}]},
    {"c": "1003-10", "cl": 103, "sl": 2, "lt0": "LAPA", "lt1": "BRÁS", "qv": 1, "vs": [{"p": 13}]}]})
GARAGE_20 = json.dumps({"hr": "23:30", "l": []})
GARAGE_30 = json.dumps({"hr": "23:30", "l": [{"c": "3003-10", "cl": 301, "qv": 0, "vs": []}]})


def _garage(spark):
    directory = spark.createDataFrame([(1, T0, DIRECTORY_BODY)], "response_id long, fetched_at timestamp, body string")
    garage = spark.createDataFrame([(1, 10, T0, GARAGE_10), (2, 20, T0, GARAGE_20), (3, 30, T0, GARAGE_30),
                                    (1, 10, T0, GARAGE_10)],
                                   "response_id long, company_reference_code int, fetched_at timestamp, body string")
    return directory, garage


def test_directory_flatten(spark):
    directory, _ = _garage(spark)
    got = sorted(tuple(x)[1:4] for x in g.company_directory_flatten(directory).collect())
    assert got == [(1, 10, "VIACAO AZUL"), (1, 30, "NORTE"), (2, 20, "UNIAO"), (8, 10, "VIACAO AZUL")]


def test_two_area_operator_total_is_not_doubled(spark):
    directory, garage = _garage(spark)
    companies = g.latest_directory(directory)
    assert g.garage_company_attach(garage, companies).count() == 4
    counts = sorted(tuple(x)[:4] for x in g.stopped_bus_count(garage, companies).collect())
    assert counts == [(1, 10, "VIACAO AZUL", 3), (8, 10, "VIACAO AZUL", 3)]
    rolled = g.company_areas_collect(g.stopped_bus_count(garage, companies)).collect()
    assert [(x.areas, x.total_stopped_buses) for x in rolled] == [([1, 8], 3)]
    assert g.area_list_to_text(g.company_areas_collect(g.stopped_bus_count(garage, companies))).first().areas_text == "[1, 8]"
    vehicles = g.garage_vehicles_flatten(garage, companies).collect()
    assert len(vehicles) == 6 and len(vehicles[0]) == 16
    lines = g.garage_lines_normalize(garage).collect()
    assert {x.lt0 for x in lines} >= {"PRACA DA SE"} and {x.qv for x in lines} == {1}
    regions = spark.createDataFrame([(1, "northwest", "green"), (2, "north", "dark-blue"), (5, "southeast", "green"),
                                     (8, "west", "orange")], S.FLEET_REGIONS)
    model = g.garage_region_rollup(g.stopped_bus_count(garage, companies), regions).collect()
    assert [tuple(x)[:5] for x in model] == [("VIACAO AZUL", "1,8", "northwest,west", "green,orange", 3)]


def _page(company, area, one_line=False):
    sep = "" if one_line else "\n"
    return (f'<form>{sep}<input type="text" id="empresa" disabled="disabled" value="{company}" />{sep}'
            f'<input type="text" id="areCod" disabled="disabled" value="{area}" />{sep}</form>')


def test_running_model_example(spark):
    def at(minute):
        return datetime(2023, 12, 31, 23, minute)

    lake = spark.createDataFrame([
        ("1001-10", 101, 9, at(28)), ("3003-10", 301, 7, at(28)), ("1001-10", 101, 3, at(30)),
        ("1001-10", 102, 2, at(30)), ("2002-1", 201, 4, at(30)), ("9009-10", 901, 1, at(30)),
        (None, None, None, at(30))], "line_name string, line_number long, qtd_running_buses long, timestamp timestamp_ntz")
    catalog = spark.createDataFrame([("1001-10", 101, "azul", 1), ("1001-10", 102, "azul", 1),
                                     ("2002-10", 201, "uniao s/a", 2), ("3003-10", 301, "azul", 1),
                                     ("9009-10", 901, "norte", 99)], S.LINE_CATALOG)
    regions = spark.createDataFrame([(1, "northwest", "green"), (2, "north", "dark-blue")], S.FLEET_REGIONS)
    got = sorted(tuple(x) for x in r.running_buses_current(lake, catalog, regions).collect())
    assert got == [("1001-10", 101, "azul", 1, "northwest", "green", 3, at(30)),
                   ("1001-10", 102, "azul", 1, "northwest", "green", 2, at(30))]
    dropped = {(x.line_name, x.reason) for x in r.uncatalogued_running_lines(lake, catalog, regions).collect()}
    assert dropped == {("2002-1", "not_in_catalog"), ("9009-10", "no_region")}


def test_quality_grades(spark):
    model = spark.createDataFrame([
        ("a", 1, None, 1, "x", "green", 1, datetime(2024, 1, 1)),
        ("b", 2, "c", 2, "y", "purple", 1, datetime(2024, 1, 1)),
        ("c", 3, "c", 3, "z", None, 1, datetime(2024, 1, 1))],
        "line_name string, line_number long, company_name string, region_id long, region_name string, "
        "region_color string, qtd_running_buses long, timestamp timestamp_ntz")
    got = {(x.column, x.rule): (x.failing_rows, x.status)
           for x in q.evaluate_rules(model, q.RUNNING_MODEL_RULES, "running").collect()}
    assert got[("company_name", "not_null")] == (1, "warn")
    assert got[("region_color", "accepted_values")] == (1, "warn")
    assert got[("region_color", "not_null")] == (1, "error")
    assert got[("line_name", "not_null")] == (0, "pass")
    empty = q.evaluate_rules(model.limit(0), q.RUNNING_MODEL_RULES, "running").collect()
    assert {x.status for x in empty} == {"pass"}
