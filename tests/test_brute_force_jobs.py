"""Jobs without reference SQL, each checked against a brute-force Python version over the raw rows."""

import json
from datetime import timedelta

import pytest

from fleetlake.operators import positions as p
from fleetlake.plans import garage as garage_jobs
from fleetlake.plans import lake as lake_jobs
from fleetlake.plans import messages as message_jobs
from fleetlake.plans import quality as quality_jobs
from fleetlake.plans import running as running_jobs
from fleetlake.plans import streams
from fleetlake.sources import tables as t
from tests import brute_force as ref
from tests.conftest import assert_same_rows, data_root
from tests.test_messages import python_decode


def _rows(df):
    return [x.asDict() for x in df.collect()]


def _text(v):
    return v if v is None or isinstance(v, str) else json.dumps(v)


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None


def _float(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_message_decode(spark, sf):
    root = data_root(sf)
    got = {(x.partition, x.offset): (x.key_text, x.payload) for x in message_jobs.message_decode(spark, root).collect()}
    for x in t.position_messages(spark, root).collect():
        key_text, payload = got[(x.partition, x.offset)]
        assert key_text == (None if x.key is None else bytes(x.key).decode("utf-8", "replace"))
        doc = python_decode(x.value)
        if doc is not None:
            assert json.loads(payload) == doc


def test_local_time_shift_is_three_hours_behind(spark):
    for x in message_jobs.local_time_shift(spark, data_root("odd")).collect():
        assert x.local_time == x.timestamp.replace(tzinfo=None) - timedelta(hours=3)


def _position_lines(spark, root):
    for x in t.position_snapshots(spark, root).collect():
        doc = ref.loads_object(x.body)
        if doc is None or not isinstance(doc.get("l"), list):
            continue
        for line in doc["l"]:
            yield x, line


@pytest.mark.parametrize("sf", ["odd", "sf0.01", "sf0.1"])
def test_garage_region_rollup(spark, sf):
    root = data_root(sf)
    counts = ref.stopped_bus_counts(_rows(t.operator_directory(spark, root)), _rows(t.garage_snapshots(spark, root)))
    regions = {x.region_id: (x.region_name, x.region_color) for x in t.fleet_regions(spark, root).collect()}
    latest = max(ts for *_, ts in counts)
    groups = {}
    for a, c, name, total, ts in counts:
        if ts == latest and a in regions:
            groups.setdefault((name, total, ts), []).append((a,) + regions[a])
    want = []
    for (name, total, ts), items in groups.items():
        items.sort()
        want.append((name, ",".join(str(i[0]) for i in items), ",".join(i[1] for i in items),
                     ",".join(i[2] for i in items), total, ts))
    assert_same_rows(garage_jobs.garage_region_rollup(spark, root).collect(), want)


def test_payload_scan_keeps_every_body(spark):
    root = data_root("odd")
    want = ([("position", x.snapshot_id, x.fetched_at, x.body) for x in t.position_snapshots(spark, root).collect()]
            + [("garage", x.response_id, x.fetched_at, x.body) for x in t.garage_snapshots(spark, root).collect()]
            + [("directory", x.response_id, x.fetched_at, x.body) for x in t.operator_directory(spark, root).collect()])
    assert_same_rows(lake_jobs.payload_scan(spark, root).collect(), want)


def test_quality_report_counts_model_rows(spark):
    root = data_root("sf0.01")
    model = running_jobs.running_buses_current(spark, root).collect()
    garage_model = garage_jobs.garage_region_rollup(spark, root).collect()
    report = {(x.model, x.column, x.rule): x for x in quality_jobs.quality_report(spark, root).collect()}
    assert len(report) == 15
    for col in ["line_name", "company_name", "region_color", "timestamp"]:
        failing = sum(getattr(m, col) is None for m in model)
        assert report[("running", col, "not_null")].failing_rows == failing
    bad = sum(m.region_color is not None and m.region_color not in
              {"green", "dark-blue", "yellow", "red", "light-blue", "brown", "orange", "gray"} for m in model)
    assert report[("running", "region_color", "accepted_values")].failing_rows == bad
    assert report[("running", "region_color", "not_null")].severity == "error"
    for col in ["company_name", "agg_region_color"]:
        assert report[("garage", col, "not_null")].failing_rows == sum(getattr(m, col) is None for m in garage_model)


@pytest.mark.parametrize("sf", ["odd", "sf0.1"])
def test_garage_region_totals(spark, sf):
    root = data_root(sf)
    counts = ref.stopped_bus_counts(_rows(t.operator_directory(spark, root)), _rows(t.garage_snapshots(spark, root)))
    regions = {x.region_id: x.region_name for x in t.fleet_regions(spark, root).collect()}
    per = {}
    for a, c, name, total, ts in counts:
        if a in regions:
            per[(ts, a, c)] = total
    groups = {}
    for (ts, a, c), total in per.items():
        g_ = groups.setdefault((ts, a), [0, 0])
        g_[0] += 1
        g_[1] += total
    want = [(ts, a, regions[a], n, total) for (ts, a), (n, total) in groups.items()]
    assert_same_rows(garage_jobs.garage_region_totals(spark, root).collect(), want)


def test_message_batch_publish_keys_follow_model_order(spark):
    root = data_root("sf0.01")
    cols = ["line_name", "line_number", "company_name", "region_id", "region_name", "region_color",
            "qtd_running_buses", "timestamp"]
    model = [tuple(x) for x in running_jobs.running_buses_current(spark, root).select(*cols).collect()]
    model.sort(key=lambda row: tuple((v is not None, v) for v in row))
    recs = lake_jobs.message_batch_publish(spark, root).collect()
    decoded = {int(bytes(x.key).decode()): json.loads(json.loads(bytes(x.value).decode())) for x in recs}
    assert sorted(decoded) == list(range(len(model)))
    for i, row in enumerate(model):
        doc = decoded[i]
        assert [doc[c] for c in cols[:-1]] == list(row[:-1])
        assert doc["timestamp"] == row[-1].strftime("%Y-%m-%dT%H:%M:%S.%f")


def _as_plain(v):
    if hasattr(v, "asDict"):
        return {k: _as_plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_as_plain(x) for x in v]
    return v


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_garage_message_parse(spark, sf):
    root = data_root(sf)
    line_fields = {"c": _text, "cl": _int, "sl": _int, "lt0": _text, "lt1": _text, "qv": _int}
    vehicle_fields = {"p": _text, "a": lambda v: v if isinstance(v, bool) else None, "ta": _text,
                      "py": _float, "px": _float, "sv": _text, "is": _text}
    want = []
    for r in _rows(t.garage_snapshots(spark, root)):
        doc = ref.loads_object(r["body"])
        if doc is None:
            want.append((r["response_id"], None, None))
            continue
        lines = None
        if isinstance(doc.get("l"), list):
            lines = []
            for x in doc["l"]:
                line = {k: f(x.get(k)) for k, f in line_fields.items()}
                vs = x.get("vs")
                line["vs"] = None if not isinstance(vs, list) else [
                    {k: f(v.get(k)) for k, f in vehicle_fields.items()} for v in vs]
                lines.append(line)
        want.append((r["response_id"], _text(doc.get("hr")), lines))
    got = [(x.response_id, x.hr, _as_plain(x.l)) for x in garage_jobs.garage_message_parse(spark, root).collect()]
    key = lambda row: json.dumps(row, sort_keys=True, default=str)
    assert sorted(map(key, got)) == sorted(map(key, want))


def test_output_modes_relate_as_expected(spark):
    got = {x.mode: x for x in streams.stream_output_modes(spark, data_root("sf0.01")).collect()}
    assert set(got) == {"append", "update", "complete"}
    assert got["update"].windows == got["complete"].windows
    assert got["append"].windows <= got["update"].windows
    assert got["append"].rows_emitted <= got["update"].rows_emitted <= got["complete"].rows_emitted
