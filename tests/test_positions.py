"""Position-response jobs checked against brute-force Python over the raw bodies."""

import json
import math
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import positions as p
from fleetlake.operators.lake_stats import running_count_quantiles
from fleetlake.sources import tables as t
from tests import brute_force as ref
from tests.conftest import assert_same_rows, data_root


def _lines(spark, root):
    out = []
    for r in t.position_snapshots(spark, root).collect():
        doc = ref.loads_object(r.body)
        if doc is None or not isinstance(doc.get("l"), list):
            continue
        for i, line in enumerate(doc["l"]):
            out.append((r.snapshot_id, r.fetched_at, i, line))
    return out


def _text(v):
    return v if v is None or isinstance(v, str) else json.dumps(v)


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_line_counts_and_keys(spark, sf):
    root = data_root(sf)
    lines = _lines(spark, root)
    want = [(sid, _text(x.get("c")), _int(x.get("cl")), _int(x.get("qv"))) for sid, _, _, x in lines]
    assert_same_rows(p.line_counts_flatten(t.position_snapshots(spark, root)).collect(), want)
    keyed = [(sid, str(i), _text(x.get("c")), _int(x.get("cl")), _int(x.get("qv"))) for sid, _, i, x in lines]
    assert_same_rows(p.record_ordinal_key(t.position_snapshots(spark, root)).collect(), keyed)
    active = {(c, cl) for _, c, cl, _ in want if c is not None and cl is not None}
    assert_same_rows(p.active_line_keys(t.position_snapshots(spark, root)).collect(), active)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_vehicle_last_position(spark, sf):
    root = data_root(sf)
    best = {}
    for sid, fetched, _, line in _lines(spark, root):
        for v in line.get("vs") or []:
            pid = _text(v.get("p"))
            if pid is None:
                continue
            try:
                ta = datetime.fromisoformat(v["ta"].replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
            except (KeyError, TypeError, ValueError, AttributeError):
                ta = None
            rank = (ta is not None, ta or datetime.min, fetched.replace(tzinfo=None), sid)
            if pid not in best or rank > best[pid][0]:
                best[pid] = (rank, (pid, _text(line.get("c")), _int(line.get("cl")), ta, v.get("py"), v.get("px"), sid))
    got = p.vehicle_last_position(t.position_snapshots(spark, root)).collect()
    assert_same_rows(got, [b[1] for b in best.values()])


def test_vehicle_distinct_estimate_within_bound(spark):
    root = data_root("sf0.1")
    exact = defaultdict(set)
    for _, _, _, line in _lines(spark, root):
        for v in line.get("vs") or []:
            if v.get("p") is not None:
                exact[_text(line.get("c"))].add(_text(v.get("p")))
    got = {r.c: r.vehicles_approx for r in p.vehicle_distinct_approx(t.position_snapshots(spark, root)).collect()}
    assert set(got) == set(exact)
    for c, ids in exact.items():
        assert abs(got[c] - len(ids)) <= 0.1 * len(ids)


def test_feed_publish_round_trips(spark):
    root = data_root("odd")
    lines = _lines(spark, root)
    recs = p.position_feed_publish(t.position_snapshots(spark, root)).collect()
    got = [(bytes(r.key).decode(), json.loads(json.loads(bytes(r.value).decode()))) for r in recs]
    want = [(str(i), {"c": x.get("c"), "cl": x.get("cl"), "qv": x.get("qv")}) for _, _, i, x in lines]
    key = lambda kv: (kv[0], json.dumps(kv[1], sort_keys=True))
    assert sorted(map(key, got)) == sorted(map(key, want))


def test_feed_publish_keeps_raw_json_types(spark):
    # Made-up position body with a numeric sign, a text number and a missing count.
    body = '{"hr": "06:00", "l": [{"c": 12, "cl": "3"}, {"c": "1-1", "cl": 5, "qv": 2}]}'
    df = spark.createDataFrame([(1, body), (2, "<html>error</html>"), (3, None)], "snapshot_id long, body string")
    got = sorted((bytes(r.key).decode(), json.loads(json.loads(bytes(r.value).decode())))
                 for r in p.position_feed_publish(df).collect())
    assert got == [("0", {"c": 12, "cl": "3", "qv": None}), ("1", {"c": "1-1", "cl": 5, "qv": 2})]


@pytest.mark.parametrize("sf", ["odd", "sf0.1"])
def test_flattened_rows_equal_array_sizes(spark, sf):
    snaps = t.position_snapshots(spark, data_root(sf))
    sizes = {x.snapshot_id: x.n for x in p.parse_position_body(snaps)
             .select("snapshot_id", F.coalesce(F.size("l"), F.lit(0)).alias("n")).collect()}
    rows = {}
    for x in p.line_counts_flatten(snaps).collect():
        rows[x.snapshot_id] = rows.get(x.snapshot_id, 0) + 1
    assert {k: v for k, v in sizes.items() if v > 0} == rows


def test_running_count_quantiles_within_rank_bound(spark):
    lake = t.running_counts(spark, data_root("sf0.01"))
    values = defaultdict(list)
    for x in lake.where("line_name IS NOT NULL AND line_number IS NOT NULL AND qtd_running_buses IS NOT NULL") \
            .select("line_name", "line_number", "qtd_running_buses").collect():
        values[(x.line_name, x.line_number)].append(x.qtd_running_buses)
    got = running_count_quantiles(lake).collect()
    assert len(got) == len(values)
    for row in got:
        vals = sorted(values[(row.line_name, row.line_number)])
        n = len(vals)
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target, tol = math.ceil(q * n), max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
