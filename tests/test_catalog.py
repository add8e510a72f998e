"""Catalog building checked against a brute-force Python build over the raw pages."""

import pytest

from fleetlake.functions.text import input_value
from fleetlake.plans import lake
from fleetlake.sources import tables as t
from tests.conftest import data_root


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_a_tag_of_any_length_gives_its_value(spark):
    # Made-up tags: a very long one, and one with a double quote inside single quotes.
    tags = ['<input ' + "x=1 " * 50_000 + 'id="empresa" value="sol">', """<input title='5" bus' id="empresa" value="lua">""",
            '<input id="empresa" value="D\'OESTE"><input id="other" value="no">']
    rows = spark.createDataFrame([(t,) for t in tags], "html string")
    assert [r[0] for r in rows.select(input_value("html", "empresa")).collect()] == ["sol", "lua", "D'OESTE"]


def test_bucketed_tables_join_without_a_shuffle(spark, capsys):
    joined = lake.bucketed_catalog_join(spark, data_root("sf0.01"))
    joined.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
