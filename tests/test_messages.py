"""Message decoding checked against a plain-Python decoder of the wire format."""

import json
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.messages import encode_running_message
from fleetlake.operators import messages as m
from fleetlake.sources import tables as t
from tests.conftest import assert_same_rows, data_root

INT32 = (-(2 ** 31), 2 ** 31 - 1)


def python_decode(value):
    """(payload object or None) following the wire rules: UTF-8, then one optional JSON string layer."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        doc = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    if isinstance(doc, str):
        try:
            doc = json.loads(doc)
        except ValueError:
            return None
    return doc if isinstance(doc, dict) else None


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return json.dumps(v)
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return None


def as_int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT32[0] <= v <= INT32[1] else None


def python_parse(value):
    doc = python_decode(value)
    if doc is None:
        return (None, None, None, False)
    return (as_text(doc.get("c")), as_int(doc.get("cl")), as_int(doc.get("qv")), True)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_running_message_parse_matches_python(spark, sf):
    msgs = t.position_messages(spark, data_root(sf))
    got = m.running_message_parse(msgs).collect()
    want = [(r.partition, r.offset) + python_parse(r.value) for r in msgs.select("partition", "offset", "value").collect()]
    assert_same_rows(got, want)


def test_documented_examples(spark):
    # Made-up message values covering each decoding rule.
    values = [
        json.dumps(json.dumps({"c": "1001-10", "cl": 101, "qv": 3})).encode(),
        json.dumps({"c": "1001-10", "cl": 101, "qv": 3}).encode(),
        b'{"c": "1001-10", "x": 1}',
        b'{"c": 12, "cl": "3", "qv": 2}',
        b'{"c": "a", "cl": 3000000000, "qv": 1.5}',
        b"junk", b"", b"null", b'{"c": "10', b"\xff\xfe{}", None,
    ]
    df = spark.createDataFrame([(i, 0, bytearray(v) if v is not None else None) for i, v in enumerate(values)],
                               "offset long, partition int, value binary")
    got = {r.offset: (r.c, r.cl, r.qv, r.is_valid) for r in m.running_message_parse(df).collect()}
    assert got[0] == ("1001-10", 101, 3, True)
    assert got[1] == ("1001-10", 101, 3, True)
    assert got[2] == ("1001-10", None, None, True)
    assert got[3] == ("12", None, 2, True)
    assert got[4] == ("a", None, None, True)
    for i in range(5, 11):
        assert got[i] == (None, None, None, False)


def test_encode_then_decode_round_trips(spark):
    lake = t.running_counts(spark, data_root("odd"))
    encoded = lake.select(encode_running_message(F.col("line_name"), F.col("line_number"),
                                                 F.col("qtd_running_buses")).alias("value"),
                          F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                          "line_name", "line_number", "qtd_running_buses")
    for r in encoded.limit(5000).collect():
        doc = python_decode(r.value)
        assert doc == {"c": r.line_name, "cl": r.line_number, "qv": r.qtd_running_buses}


def test_validity_summary_counts_add_up(spark):
    summary = m.message_validity_summary(t.position_messages(spark, data_root("odd")), "America/Sao_Paulo")
    rows = summary.collect()
    assert sum(r.messages for r in rows) == t.position_messages(spark, data_root("odd")).count()
    for r in rows:
        assert r.valid + r.invalid == r.messages
        assert r.null_values <= r.invalid


def _once_encoded(value):
    if value is None:
        return False
    try:
        return isinstance(json.loads(bytes(value).decode("utf-8")), dict)
    except (UnicodeDecodeError, ValueError):
        return False


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_validity_summary_matches_python(spark, sf):
    msgs = t.position_messages(spark, data_root(sf))
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in msgs.select("timestamp", "value").collect():
        # The fleet zone is UTC-3 without daylight saving over this data's span.
        local = r.timestamp.replace(tzinfo=None) - timedelta(hours=3)
        hour = local.replace(minute=0, second=0, microsecond=0)
        valid = python_decode(r.value) is not None
        w = want[hour]
        w[0] += 1
        w[1] += valid
        w[2] += not valid
        w[3] += r.value is None
        w[4] += _once_encoded(r.value)
    got = m.message_validity_summary(msgs, "America/Sao_Paulo").collect()
    assert_same_rows(got, [(h, *v) for h, v in want.items()])
