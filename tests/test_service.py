"""Service, vehicle, operator and lake upkeep jobs on small made-up rows and against plain Python."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlake import schemas as S
from fleetlake.operators import operator_names, service, upkeep, vehicles
from fleetlake.plans import service as jobs
from fleetlake.session import scratch_path
from fleetlake.sinks.files import write_hour_lake
from fleetlake.sources import tables as t
from tests.conftest import assert_same_rows, data_root, duck


def lake_row(name, number, buses, at, folder=None):
    f = folder or at
    return (name, number, buses, at, f"{f:%Y}", f"{f:%m}", f"{f:%d}", f"{f:%H}")


def test_forecast_beats_repeating_the_day_before(spark):
    """Mean absolute error over a held-out day, hours without snapshots on either day left out."""
    lake = t.running_counts(spark, data_root("sf0.01"))
    start = datetime(2026, 3, 7, 8)
    got = service.running_buses_forecast(lake, start).toPandas()
    assert len(got) == 24 * got[["line_name", "line_number"]].drop_duplicates().shape[0]
    assert (got.buses_forecast >= 0).all()
    con = duck(data_root("sf0.01"))
    con.register("forecast", got)
    forecast_error, repeat_error = con.execute("""
        WITH hours AS (SELECT date_trunc('hour', timestamp) AS h, count(DISTINCT timestamp) AS n
                       FROM running_counts GROUP BY 1),
        buses AS (SELECT line_name, line_number, date_trunc('hour', timestamp) AS h, sum(q) AS s FROM (
                    SELECT line_name, line_number, timestamp, max(qtd_running_buses) AS q
                    FROM running_counts GROUP BY 1, 2, 3) GROUP BY 1, 2, 3)
        SELECT avg(abs(f.buses_forecast - coalesce(a.s, 0) / x.n)),
               avg(abs(coalesce(b.s, 0) / y.n - coalesce(a.s, 0) / x.n))
        FROM forecast f JOIN hours x ON x.h = f.hour_start JOIN hours y ON y.h = f.hour_start - INTERVAL 1 DAY
        LEFT JOIN buses a ON a.line_name = f.line_name AND a.line_number = f.line_number AND a.h = x.h
        LEFT JOIN buses b ON b.line_name = f.line_name AND b.line_number = f.line_number AND b.h = y.h""").fetchone()
    assert forecast_error <= repeat_error


def test_forecast_of_an_empty_lake_is_empty(spark):
    assert service.running_buses_forecast(spark.createDataFrame([], S.RUNNING_LAKE)).count() == 0


def test_alerts_name_each_status(spark):
    now = datetime(2026, 3, 5, 12)
    before = now - timedelta(days=1)
    rows = [lake_row("steady", 1, 4, now), lake_row("steady", 1, 4, before), lake_row("weak", 1, 1, now),
            lake_row("weak", 1, 4, before), lake_row("fresh", 1, 2, now), lake_row("gone", 1, 2, before),
            lake_row("other hour", 1, 2, now - timedelta(hours=5))]
    got = service.line_service_alerts(spark.createDataFrame(rows, S.RUNNING_LAKE)).collect()
    assert {r.line_name: r.status for r in got} == {"steady": "normal", "weak": "low", "fresh": "new", "gone": "missing"}


def test_repair_is_stable_and_loses_nothing(spark):
    at = datetime(2026, 3, 5, 12)
    rows = [lake_row("a", 1, None, at), lake_row("a", 1, None, at, at - timedelta(hours=1)), lake_row("a", 1, 2, at),
            lake_row(None, 1, 2, at), lake_row(None, 1, 2, at), lake_row("A ", 1, 2, at)]
    out = scratch_path(spark, "repair")
    once = upkeep.repair_lake(spark.createDataFrame(rows, S.RUNNING_LAKE), out)
    assert_same_rows(once.collect(), [rows[0], rows[2], rows[5]])
    assert spark.read.parquet(f"{out}/quarantine").count() == 2
    again = scratch_path(spark, "repair")
    assert_same_rows(upkeep.repair_lake(once, again).collect(), once.collect())
    assert spark.read.parquet(f"{again}/quarantine").count() == 0


def test_history_follows_late_rows_and_skips_unchanged_hours(spark):
    at = datetime(2026, 3, 5, 12)
    catalog = spark.createDataFrame([("a", 1, "op", 1)], S.LINE_CATALOG)
    regions = spark.createDataFrame([(1, "north", "Red")], S.FLEET_REGIONS)
    lake, history = scratch_path(spark, "lake"), scratch_path(spark, "history")

    def land_and_update(*rows):
        if rows:
            write_hour_lake(spark.createDataFrame(list(rows), S.RUNNING_LAKE), lake)
        return [(r.hour, r.qtd_running_buses) for r in
                upkeep.update_served_history(spark, lake, history, catalog, regions, view="served_now").collect()]

    assert land_and_update(lake_row("a", 1, 3, at)) == [("12", 3)]
    assert sorted(land_and_update(lake_row("a", 1, 5, at + timedelta(hours=1)))) == [("12", 3), ("13", 5)]
    assert [r.qtd_running_buses for r in spark.table("served_now").collect()] == [5]
    runs = spark.read.parquet(f"{history}/log").where("run = 2")
    assert [r.hour for r in runs.collect()] == ["13"]
    # A later unreadable row ends the hour: nothing was served at its close.
    assert land_and_update(lake_row(None, None, None, at + timedelta(minutes=9))) == [("13", 5)]
    assert land_and_update() == [("13", 5)]
    assert spark.read.parquet(f"{history}/log").agg(F.max("run")).first()[0] == 3


def garage_movements(rows):
    """Movements by comparing each operator's successive polls as sets."""
    polls = defaultdict(set)
    for r in rows:
        try:
            body = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict) or not isinstance(body.get("l"), list):
            continue
        parked = polls[r.company_reference_code, r.fetched_at.replace(second=0, microsecond=0)]
        for line in body["l"]:
            for v in (line.get("vs") or []) if isinstance(line, dict) else []:
                if isinstance(v, dict) and v.get("p") is not None:
                    parked.add(str(v["p"]))
    keys = sorted(polls)
    for (code, start), (other, end) in zip(keys, keys[1:]):
        if code == other:
            before, after = polls[code, start], polls[code, end]
            yield from ((code, p, "out", start, end) for p in before - after)
            yield from ((code, p, "in", start, end) for p in after - before)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_garage_movements_match_set_differences(spark, sf):
    want = list(garage_movements(t.garage_snapshots(spark, data_root(sf)).collect()))
    assert_same_rows(jobs.garage_vehicle_movements(spark, data_root(sf)).collect(), want)


def test_error_page_does_not_empty_a_garage_but_an_empty_list_does(spark):
    at = datetime(2026, 3, 5, 12)
    bodies = ['{"l":[{"vs":[{"p":7}]}]}', "<html>", '{"l":[{"vs":[{"p":7}]},5]}', '{"l":[]}']
    rows = [(i, 1, at + timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    garage = spark.createDataFrame(rows, "response_id long, company_reference_code int, fetched_at timestamp, body string")
    got = vehicles.garage_vehicle_movements(vehicles.garage_poll_messages(garage)).collect()
    assert [tuple(r) for r in got] == [(1, "7", "out", at + timedelta(minutes=2), at + timedelta(minutes=3))]


def test_operator_names_link_on_the_longest_run_of_words(spark):
    catalog = spark.createDataFrame(
        [("viação  ÁGUIA s/a",), ("aguia",), ("azul do norte",), ("azul",), ("sol",), ("--",)], "company_name string")
    companies = spark.createDataFrame(
        [(1, "VIACAO AGUIA"), (1, "Viacao Aguia"), (2, "AZUL"), (3, "AZUL DO NORTE LTDA"), (4, "AZUL DO SUL")],
        "company_reference_code int, company_name string")
    got = operator_names.operator_name_link(catalog, companies).collect()
    assert {r.company_name: (r.company_reference_code, r.status) for r in got} == {
        "viação  ÁGUIA s/a": (1, "linked"), "aguia": (1, "linked"), "azul do norte": (3, "linked"),
        "azul": (None, "ambiguous"), "sol": (None, "unmatched"), "--": (None, "unmatched")}


def test_operator_history_keeps_a_returning_operator_apart(spark):
    at = datetime(2026, 3, 5, 12)

    def page(value):
        return f'<input id="empresa" value=" "><input id="empresa" value="{value}">'

    pages = [(1, "A", page(" Águia ")), (2, "A", page("aguia")), (3, "A", "<html>"), (4, "A", page("sol")), (5, "A", page("AGUIA"))]
    rows = [(i, sign, at + timedelta(days=i), html) for i, sign, html in pages]
    df = spark.createDataFrame(rows, "page_id long, line_sign string, fetched_at timestamp, html string")
    got = [tuple(r) for r in operator_names.line_operator_history(df).orderBy("valid_from").collect()]
    day = [at + timedelta(days=i) for i in range(6)]
    assert got == [("A", "aguia", day[1], day[4]), ("A", "sol", day[4], day[5]), ("A", "aguia", day[5], None)]
