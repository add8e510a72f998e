"""Vehicle duties, accessible service and lines missing from the catalog, against plain Python over the parsed responses."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from fleetlake.operators import duties
from fleetlake.operators.garage import latest_directory
from fleetlake.plans import service
from fleetlake.sinks.files import read_catalog_csv
from fleetlake.sources import tables as t
from tests.conftest import assert_same_rows, data_root


def listed(rows):
    """``(row, line, vehicles)`` for every line object of readable bodies."""
    for r in rows:
        try:
            body = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        for line in (body.get("l") or []) if isinstance(body, dict) else []:
            if isinstance(line, dict):
                yield r, line, [v for v in line.get("vs") or [] if isinstance(v, dict)]


def text(value):
    return None if value is None else str(value)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_gaps_between_accessible_buses(spark, sf):
    seen = defaultdict(dict)
    for r, line, vehicles in listed(t.position_snapshots(spark, data_root(sf)).collect()):
        if line.get("c") is not None and line.get("cl") is not None and vehicles:
            times = seen[text(line["c"]), line["cl"]]
            times[r.fetched_at] = times.get(r.fetched_at, False) or any(v.get("a") is True for v in vehicles)
    want = []
    for (c, cl), times in seen.items():
        held = []
        for at, accessible in [*sorted(times.items()), (None, True)]:
            if not accessible:
                held.append(at)
            elif held:
                want.append((c, cl, held[0], at, len(held)))
                held = []
    assert want
    assert_same_rows(service.accessible_service_gaps(spark, data_root(sf)).collect(), want)


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_stays_follow_the_sightings(spark, sf):
    sightings = defaultdict(set)
    for r, line, vehicles in listed(t.position_snapshots(spark, data_root(sf)).collect()):
        for v in vehicles:
            sightings[text(v.get("p"))].add((("line", text(line.get("c")), line.get("cl"), None), r.fetched_at))
    for r, _, vehicles in listed(t.garage_snapshots(spark, data_root(sf)).collect()):
        for v in vehicles:
            sightings[text(v.get("p"))].add((("garage", None, None, r.company_reference_code), r.fetched_at))
    sightings.pop(None, None)
    want = []
    for p, found in sightings.items():
        for place in {w for w, _ in found}:
            stays = []
            elsewhere = sorted(at for w, at in found if w != place)
            for at in sorted(at for w, at in found if w == place):
                if stays and at - stays[-1][-1] <= timedelta(seconds=600) and not any(stays[-1][-1] < e < at for e in elsewhere):
                    stays[-1].append(at)
                else:
                    stays.append([at])
            want += [(p, *place, s[0], s[-1], len(s)) for s in stays]
    assert_same_rows(service.vehicle_duty_log(spark, data_root(sf)).collect(), want)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_missing_lines_get_the_operator_that_parks_their_vehicles(spark, sf, tmp_path):
    root = data_root(sf)
    known = {(r.line_sign_name, r.line_number) for r in t.line_catalog(spark, root).collect()}
    running = {(r.line_name, r.line_number) for r in t.running_counts(spark, root).distinct().collect()}
    garages = list(listed(t.garage_snapshots(spark, root).collect()))
    served, parked = defaultdict(set), defaultdict(set)
    for r, line, vehicles in [*listed(t.position_snapshots(spark, root).collect()), *garages]:
        served[text(line.get("c")), line.get("cl")] |= {text(v.get("p")) for v in vehicles} - {None}
    for r, _, vehicles in garages:
        for v in vehicles:
            parked[text(v.get("p"))].add(r.company_reference_code)
    names, areas = defaultdict(set), defaultdict(set)
    for r in latest_directory(t.operator_directory(spark, root)).collect():
        names[r.company_reference_code].add(r.company_name.lower())
        areas[r.company_reference_code].add(r.code_area_operation)
    want = []
    for line in running - known:
        if None in line:
            continue
        counts = defaultdict(int)
        for p in served[line]:
            for code in parked[p]:
                counts[code] += 1
        top = max(counts.values(), default=0)
        best = [c for c, n in counts.items() if n == top]
        code = best[0] if len(best) == 1 else None
        status = "found" if code is not None else "tied" if best else "unknown"
        region = min(areas[code]) if len(areas[code]) == 1 else None
        want.append((*line, status, code, min(names[code], default=None), region, top))
    got = service.catalog_gap_fill(spark, root, out=str(tmp_path / "added"))
    assert_same_rows(got.collect(), want)
    if any(w[2] == "found" and w[4] for w in want):
        assert_same_rows(read_catalog_csv(spark, str(tmp_path / "added")).collect(), [(w[0], w[1], w[4], w[5]) for w in want if w[2] == "found" and w[4]])


def test_a_vehicle_in_two_places_at_once_has_two_stays(spark):
    # Made-up polls: vehicle 7 stays on line 1, is in garage 10 at minute 5 and, at minute 9, in both.
    at = datetime(2026, 3, 5, 12)
    body = json.dumps({"l": [{"c": "1", "cl": 1, "vs": [{"p": 7}]}]})
    polls = spark.createDataFrame([(i, at + timedelta(minutes=m), body) for i, m in enumerate((0, 4, 9, 19, 30))], "snapshot_id long, fetched_at timestamp, body string")
    garage = spark.createDataFrame([(i, 10, at + timedelta(minutes=m), body) for i, m in enumerate((5, 9))],
                                   "response_id long, company_reference_code int, fetched_at timestamp, body string")
    got = {(r.place, (r.from_time - at).seconds // 60, (r.to_time - at).seconds // 60, r.sightings) for r in duties.vehicle_duty_log(polls, garage).collect()}
    assert got == {("line", 0, 4, 2), ("line", 9, 19, 2), ("line", 30, 30, 1), ("garage", 5, 9, 2)}
