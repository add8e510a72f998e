"""Whitened components against dense linear algebra, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import whitening


@pytest.fixture(scope="module")
def vectors():
    pick = np.random.default_rng(3)
    return pick.normal(0, 0.3, (300, 10)) @ pick.normal(0, 1, (10, 10)) + 1000


def table_of(spark, rows):
    # A column named as one that the operator uses inside.
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, id string").repartition(3)


def test_components_are_those_of_the_covariance(spark, vectors):
    gaps = [(900, None), (901, [None] * 10), (902, [float("nan")] * 10), (903, [float("inf")] * 10), (904, [])]
    table = table_of(spark, [(i, v.tolist()) for i, v in enumerate(vectors)] + gaps + [(-1, vectors[0].tolist())])
    models = whitening.fit(table, components=6)
    rows = whitening.whiten(table, models).orderBy("id", "component").collect()
    grid = np.floor(np.vstack([vectors[:1], vectors]) * 64)
    centred = grid - grid.mean(0)
    values, found = np.linalg.eigh(centred.T @ centred / 301)
    values, found = values[::-1][:6], found[:, ::-1][:, :6]
    want = centred @ found / np.sqrt(values)
    got = np.array([r.whitened for r in rows]).reshape(301, 6)
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert np.abs(np.abs((got * np.sign(want)).sum(0)) - np.abs(want).sum(0)).max() < 1e-6  # one sign for all rows
    whole = [[int(x) for x in row] for row in grid]
    sums = [sum(c) for c in zip(*whole)]
    exact = [sum((301 * x - s) ** 2 for x, s in zip(row, sums)) for row in whole]
    assert [int(r.deviation) for r in rows[::6]] == exact
    assert {r.n for r in rows} == {301} and max(r.identity_error for r in rows) < 1e-9
    assert np.allclose([r.explained for r in rows[:6]], values / np.trace(centred.T @ centred / 301))


def test_few_or_flat_vectors_have_fewer_components(spark):
    flat = table_of(spark, [(i, [float(i % 3), 1.0, 2.0 * (i % 3)]) for i in range(9)] + [(20, [5.0]), (21, [5.0]), (22, [1e300, -1e300])])
    rows = whitening.whiten(flat, whitening.fit(flat)).collect()
    assert sorted((r.id, r.component) for r in rows) == [(i, 1) for i in range(9)]
    assert whitening.whiten(flat.limit(0), whitening.fit(flat.limit(0))).count() == 0


def test_huge_entries_keep_sums_exact(spark):
    table = table_of(spark, [(i, [float(i) * 2 ** 40, 3.0]) for i in range(5)])
    rows = whitening.whiten(table, whitening.fit(table)).orderBy("id").collect()
    assert [int(r.deviation) for r in rows] == [(5 * i - 10) ** 2 * 2 ** 92 for i in range(5)]


@pytest.mark.parametrize("matrix", [np.eye(7), np.diag([3.0, 3, 3, 1, 0]), np.ones((5, 5)), np.zeros((4, 4)), np.array([[2.0]]),
                                    np.kron(np.eye(4), np.array([[2.0, 1], [1, 2]]))])
def test_equal_eigenvalues_have_separate_vectors(matrix):
    values, found = whitening.leading_components(matrix, min(5, len(matrix)))
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:len(values)]).max() < 1e-12
    assert np.abs(found @ found.T - np.eye(len(values))).max() < 1e-10
    assert np.abs(matrix @ found.T - found.T * values).max() < 1e-10
