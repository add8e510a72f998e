"""Quality scores from an additive model with pairwise interactions.

Each text statistic has a table of contributions by bin, and some pairs of
statistics have one more.  The tables are learned by boosting: shallow trees on
one statistic at a time, in turn and with small steps, then likewise on the
pairs that explain most of what is left.  A score is the sum of the table
entries of a text, mapped to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import batch_of, chunks, id_and_text

CLASSES = [b"0123456789", b"#*$%&<>", b"|", b"!?", b".,;:", bytes(range(ord("A"), ord("Z") + 1)), b"@/\\_={}[]()"]
FEATURES = ["words", "word length", "distinct words", "same word again", "lines", "lines met before",
            "digits", "symbols", "bars", "exclamations", "stops", "upper case", "code signs", "beyond ASCII"]
FEATURE_ROWS = pa.schema([("id", pa.int64()), ("x", pa.list_(pa.float32()))])


def text_features(text: bytes) -> list[float]:
    """What the model sees of a whole text, as logarithms and shares."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n, size, rows = max(1, len(words)), max(1, len(text)), max(1, len(lines))
    return [np.log1p(len(words)), len(text) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
            len(lines) / n, 1 - len(set(lines)) / rows if lines else 0.0,
            *((len(text) - len(text.translate(None, c))) / size for c in CLASSES),
            1 - len(text.decode("utf-8", "replace")) / size if text else 0.0]


@dataclass
class AdditiveModel:
    """Bin edges and contribution tables for single statistics and for pairs."""

    edges: list[np.ndarray] = field(default_factory=list)
    start: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        if not self.edges:
            return np.full(len(x), 1 / (1 + np.exp(-self.start)))
        b = self.bins(x)
        total = self.start + sum(table[b[:, i]] for i, table in enumerate(self.single))
        for (i, j), table in self.pairs.items():
            total = total + table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def halves(gradient: np.ndarray, weight: np.ndarray, calm: float) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    all_g, all_h = gradient.sum(), weight.sum()
    gain = g ** 2 / (h + calm) + (all_g - g) ** 2 / (all_h - h + calm) - all_g ** 2 / (all_h + calm)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def tree(gradient: np.ndarray, weight: np.ndarray, calm: float) -> np.ndarray:
    """A tree of up to four leaves over a row of bins, as the value of each bin."""
    size, cuts = len(gradient), [0, len(gradient)]
    if size > 1:
        _, middle = halves(gradient, weight, calm)
        cuts.insert(1, middle)
        for low, high in ((0, middle), (middle, size)):
            if high - low > 1:
                cuts.append(low + halves(gradient[low:high], weight[low:high], calm)[1])
    cuts = sorted(set(cuts))
    sums, weights = (np.add.reduceat(v, cuts[:-1]) for v in (gradient, weight))
    return np.repeat(sums / (weights + calm), np.diff(cuts))


def pair_tree(gradient: np.ndarray, weight: np.ndarray, calm: float) -> tuple[float, np.ndarray]:
    """The best cut of a grid into four quadrants: its gain, and the value of each cell."""
    g, h = (np.pad(v.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for v in (gradient, weight))

    def quadrants(v: np.ndarray) -> np.ndarray:
        a, top, left, total = v[1:-1, 1:-1], v[1:-1, -1:], v[-1:, 1:-1], v[-1, -1]
        return np.stack([a, top - a, left - a, total - top - left + a])

    g, h = quadrants(g), quadrants(h)
    gain = (g ** 2 / (h + calm)).sum(0)
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    r, c = np.unravel_index(gain.argmax(), gain.shape)
    value = (g[:, r, c] / (h[:, r, c] + calm)).reshape(2, 2)
    total = gradient.sum() ** 2 / (weight.sum() + calm)
    return float(gain[r, c] - total), np.repeat(np.repeat(value, [r + 1, gradient.shape[0] - r - 1], 0),
                                                [c + 1, gradient.shape[1] - c - 1], 1)


def fit(x: np.ndarray, y: np.ndarray, *, bins: int = 32, turns: int = 150, step: float = 0.1, pairs: int = 8,
        calm: float = 5.0) -> AdditiveModel:
    """Learn the tables from rows of statistics and labels 0 or 1; a single class gives a constant score."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(start=float(np.log(share / (1 - share))))
    if not 0 < y.sum() < len(y):
        return model
    model.edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    b = model.bins(x)
    sizes = [len(e) + 1 for e in model.edges]
    model.single = [np.zeros(n) for n in sizes]
    total = np.full(len(y), model.start)

    def slope() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(turns):
        for i, n in enumerate(sizes):
            g, h = slope()
            added = step * tree(np.bincount(b[:, i], g, n), np.bincount(b[:, i], h, n), calm)
            model.single[i] += added
            total += added[b[:, i]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        cell = b[:, i] * sizes[j] + b[:, j]
        return tuple(np.bincount(cell, v, sizes[i] * sizes[j]).reshape(sizes[i], sizes[j]) for v in slope())

    gains = {(i, j): pair_tree(*grid(i, j), calm)[0] for i, j in combinations(range(len(sizes)), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pairs = {(i, j): np.zeros((sizes[i], sizes[j])) for i, j in chosen}
    for _ in range(turns):
        for (i, j), table in model.pairs.items():
            added = step * pair_tree(*grid(i, j), calm)[1]
            table += added
            total += added[b[:, i], b[:, j]]
    return model


def features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the statistics ``x`` of every whole text; null counts as empty."""
    def rows(batches):
        for ids, texts in chunks(batches):
            yield batch_of(FEATURE_ROWS, [ids, list(map(text_features, texts))])

    return id_and_text(docs, id_col, text_col).mapInArrow(rows, "id long, x array<float>")


def train(docs: DataFrame, labels: DataFrame, *, label: str = "quality", max_rows: int = 20_000,
          id_col: str = "doc_id", text_col: str = "text") -> AdditiveModel:
    """Fit the model to the labelled documents, at most ``max_rows`` of them, picked by a hash of the id.

    Rows whose label is null are left out.  Without labels every score is one half.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("known"), F.col(label).cast("double").alias("y"))
    picked = known.orderBy(F.xxhash64("known"), "known", "y").limit(max_rows)
    texts = docs.join(F.broadcast(picked), docs[id_col] == picked.known).select(
        F.col("known").alias("row"), F.col("y"), docs[text_col].alias("body"))
    rows = (features(texts, "row", "body").join(F.broadcast(picked), F.col("id") == F.col("known"))
            .orderBy("id", "y").select("x", "y").toPandas())
    if rows.empty:
        return AdditiveModel()
    return fit(np.array(rows.x.tolist(), np.float32), rows.y.to_numpy())


def score(docs: DataFrame, model: AdditiveModel, *, id_col: str = "doc_id", text_col: str = "text",
          threshold: float = 0.7) -> DataFrame:
    """``id``, ``score`` (0 to 1, higher for better texts) and ``predicted`` for every row of ``docs``.

    Null and empty texts get the score of a text without words.
    """
    schema = pa.schema([("id", pa.int64()), ("score", pa.float64())])

    def rows(batches):
        for ids, texts in chunks(batches):
            yield batch_of(schema, [ids, model.score(np.array(list(map(text_features, texts)), np.float32))])

    found = id_and_text(docs, id_col, text_col).mapInArrow(rows, "id long, score double")
    return found.withColumn("predicted", good(F.col("score"), threshold))


def good(score_col: Column, threshold: float) -> Column:
    return (score_col >= threshold).cast("int")
