"""Whitening of embeddings: centred covariance, its leading eigenvectors, and the projection on them.

Entries are put on a grid of whole numbers, so the sums behind the covariance
are exact.  They don't depend on how rows are spread over tasks, nor on a task
that runs twice, and a mean far from zero costs no digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID_LIMIT = float(1 << 50)
"""Entries beyond this many grid steps are set to it."""

CHUNK_ROWS = 4096


def sound_vectors(column: pa.ListArray, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and grid entries of the vectors that hold finite numbers only, by length."""
    starts = column.offsets.to_numpy()
    entries = column.values.to_numpy(zero_copy_only=False)  # null becomes NaN
    finite = np.isfinite(entries)
    gaps = np.r_[0, np.cumsum(~finite)]
    grid = np.floor(np.where(finite, entries, 0) * scale).clip(-GRID_LIMIT, GRID_LIMIT).astype(np.int64)
    sizes = np.diff(starts)
    sound = column.is_valid().to_numpy(zero_copy_only=False) & (gaps[starts[1:]] == gaps[starts[:-1]])
    for size in np.unique(sizes[sound & (sizes > 0)]).tolist():
        rows = np.flatnonzero(sound & (sizes == size))
        for at in range(0, len(rows), CHUNK_ROWS):
            part = rows[at:at + CHUNK_ROWS]
            yield part, grid[starts[part][:, None] + np.arange(size)]


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers, exact, as Python integers."""
    top = int(np.abs(x).max(initial=1)) or 1
    rows = (1 << 53) // top ** 2  # so many products add up in a double without rounding
    if not rows:
        x = x.astype(object)
        return x.T @ x
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for start in range(0, len(x), rows):
        part = x[start:start + rows].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def add_up(vectors: DataFrame, scale: float, measure, kind: str) -> dict[int, dict[int, object]]:
    """Sum ``measure(x)``, a flat array for each block ``x`` of grid vectors, over all blocks of one length.

    Returns length -> position -> sum.  Tasks add up their blocks before the shuffle, and
    what reaches the driver depends on the length of the vectors only.
    """
    def partial(batches):
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in sound_vectors(batch.column(1), scale):
                found = measure(x)
                held[x.shape[1]] = held[x.shape[1]] + found if x.shape[1] in held else found
        for size, total in held.items():
            sums = [str(v) for v in total] if kind != "double" else total
            yield pa.RecordBatch.from_arrays([pa.array([size] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32()),
                                              pa.array(sums)], names=["size", "place", "value"])

    sent = "double" if kind == "double" else "string"
    rows = vectors.mapInArrow(partial, f"size int, place int, value {sent}").groupBy("size", "place").agg(
        F.sum(F.col("value").cast(kind)).alias("value")).collect()
    found: dict[int, dict[int, object]] = {}
    for r in rows:
        found.setdefault(r.size, {})[r.place] = r.value if kind == "double" else int(r.value)
    return found


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder reflections that leave a symmetric matrix with a diagonal and its neighbours."""
    a, mirrors = a.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= length
        size = np.linalg.norm(v)
        v = v / size if size else v
        mirrors.append(v)
        rest = a[k + 1:, k + 1:]
        w = 2 * (rest @ v)
        w -= (v @ w) * v
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] = length if size else a[k + 1, k]
    return a.diagonal().copy(), a.diagonal(-1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each ``x``: the negative terms of the Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    q, below = diagonal[0] - x, np.zeros(len(x), np.int64)
    for i in range(len(diagonal)):
        if i:
            q = diagonal[i] - x - beside[i - 1] ** 2 / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by halving intervals."""
    reach = np.abs(np.r_[beside, 0]) + np.abs(np.r_[0, beside])
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    high += np.finfo(float).eps * np.abs(high) + np.finfo(float).tiny
    rank = len(diagonal) - np.arange(k)
    while True:
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            return middle
        above = count_below(diagonal, beside, middle) >= rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, b: np.ndarray) -> np.ndarray:
    """Solve ``(T - shift) y = b`` for a tridiagonal ``T``, exchanging neighbouring rows where that is steadier."""
    n, tiny = len(diagonal), np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0)) or 1.0
    main, right, b = (diagonal - shift).tolist(), [*beside.tolist(), 0.0], b.tolist()
    second, left = [0.0] * n, beside.tolist()
    for i in range(n - 1):
        down, across, beyond = left[i], main[i + 1], right[i + 1]
        if abs(down) > abs(main[i]):
            (main[i], right[i], second[i]), (down, across, beyond) = (down, across, beyond), (main[i], right[i], 0.0)
            b[i], b[i + 1] = b[i + 1], b[i]
        factor = down / (main[i] or tiny)
        main[i] = main[i] or tiny
        main[i + 1], right[i + 1] = across - factor * right[i], beyond - factor * second[i]
        b[i + 1] -= factor * b[i]
    y = [0.0] * (n + 2)
    for i in reversed(range(n)):
        pivot = main[i] if abs(main[i]) > tiny * 1e-3 else tiny
        y[i] = (b[i] - right[i] * y[i + 1] - second[i] * y[i + 2]) / pivot
    return np.array(y[:n])


def leading_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    diagonal, beside, mirrors = tridiagonal(a)
    values = leading_eigenvalues(diagonal, beside, k)
    close = 1e-3 * max(np.abs(values).max(), np.finfo(float).tiny)
    random, found, first = np.random.default_rng(0), [], 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > close:
            first = i
        v = random.normal(size=len(a))
        for _ in range(5):
            v = solve_shifted(diagonal, beside, value, v / np.linalg.norm(v))
            v /= np.abs(v).max()
            for _ in range(2):  # eigenvectors of close values are kept apart
                for other in found[first:]:
                    v -= (v @ other) * other
        found.append(v / np.linalg.norm(v))
    vectors = np.array(found)
    for start, v in reversed(list(enumerate(mirrors, 1))):
        vectors[:, start:] -= 2 * np.outer(vectors[:, start:] @ v, v)
    return np.einsum("ij,jk,ik->i", vectors, a, vectors), vectors


@dataclass
class Whitening:
    """What turns vectors of one length into uncorrelated components of variance 1."""

    n: int
    sums: np.ndarray
    """Per dimension the sum of all grid entries, as Python integers."""
    values: np.ndarray
    vectors: np.ndarray
    variance: float
    error: float = 0.0
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance of grid vectors from the mean, exact."""
        largest = int(np.abs(x).max(initial=0)) * self.n + max(map(abs, self.sums.tolist()))
        if largest ** 2 * len(self.sums) < 1 << 62:
            return x * self.n - self.sums.astype(np.int64)
        return x.astype(object) * self.n - self.sums

    def project(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(np.float64) @ (self.vectors / np.sqrt(self.values)[:, None]).T


def upper(matrix: np.ndarray) -> np.ndarray:
    return matrix[np.triu_indices(len(matrix))]


def square(parts: dict[int, object], size: int, kind) -> np.ndarray:
    """The symmetric matrix whose upper half ``parts`` holds."""
    matrix = np.zeros((size, size), kind)
    matrix[np.triu_indices(size)] = [parts[i] for i in range(len(parts))]
    return np.where(np.tri(size, k=-1, dtype=bool), matrix.T, matrix)


def numbered(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))


def fit(table: DataFrame, *, components: int = 32, scale: float = 64, id_col: str = "vec_id",
        vector_col: str = "embedding") -> dict[int, Whitening]:
    """Learn the whitening of all vectors in ``table``, one model for each length of vectors.

    Entries become ``floor(scale * entry)``.  Vectors that are null, empty or hold
    a null, NaN or infinite entry take no part.  A model has fewer than ``components``
    where the vectors vary in fewer directions.
    """
    vectors = numbered(table, id_col, vector_col)
    totals = add_up(vectors, scale, lambda x: np.r_[len(x), x.sum(0)].astype(object), "decimal(38,0)")
    sums = {size: np.array([t[i + 1] for i in range(size)], object) for size, t in totals.items()}
    # Vectors are centred at the whole number next to the mean; what is left of the mean is taken off exactly below.
    middle = {size: np.array([round(s / totals[size][0]) for s in sums[size]], np.int64) for size in sums}
    spread = add_up(vectors, scale, lambda x: upper(products(x - middle[x.shape[1]])), "decimal(38,0)")
    models = {}
    for size, parts in spread.items():
        n = totals[size][0]
        rest = sums[size] - n * middle[size].astype(object)
        covariance = ((n * square(parts, size, object) - np.outer(rest, rest)) / (n * n)).astype(np.float64)
        values, found = leading_components(covariance, min(components, size))
        real = values > size * np.finfo(float).eps * max(values.max(), np.finfo(float).tiny)
        models[size] = Whitening(n, sums[size], values[real], found[real], float(np.trace(covariance)))

    def whitened_products(x: np.ndarray) -> np.ndarray:
        model = models[x.shape[1]]
        white = model.project(model.centred(x))
        return np.r_[white.sum(0), upper(white.T @ white)]

    for size, parts in add_up(vectors, scale, whitened_products, "double").items():
        model, k = models[size], len(models[size].values)
        mean = np.array([parts[i] for i in range(k)]) / model.n
        found = square({i - k: v for i, v in parts.items() if i >= k}, k, float) / model.n - np.outer(mean, mean)
        model.error = float(np.abs(found - np.eye(k)).max(initial=0))
    return models


def whiten(table: DataFrame, models: dict[int, Whitening], *, scale: float = 64, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the components of the model for its length.

    Returns one row per vector and component: ``id``, ``component`` (from 1, by falling
    variance), ``n`` (vectors that the model was fitted on), ``deviation`` (the squared
    distance from the mean in grid steps, times ``n`` squared, exact), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``.
    Vectors with gaps and lengths without a model give no rows; repeated rows stay repeated.
    """
    shared = table.sparkSession.sparkContext.broadcast(models)
    schema = pa.schema([("id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.decimal128(38, 0)),
                        ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])

    def project(batches):
        for batch in batches:
            for rows, x in sound_vectors(batch.column(1), scale):
                if (model := shared.value.get(x.shape[1])) is None or not (k := len(model.values)):
                    continue
                centred = model.centred(x)
                squares = pa.array((centred * centred).sum(1).tolist(), pa.decimal128(38, 0))
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows[each])), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(each), model.n)), squares.take(pa.array(each)), pa.array(model.project(centred).ravel()),
                     pa.array(np.tile(model.values / model.variance, len(x))), pa.array(np.full(len(each), model.error))], schema=schema)

    return numbered(table, id_col, vector_col).mapInArrow(
        project, "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
