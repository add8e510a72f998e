"""Quality rules: documents whose statistics lie far from those of their language and source.

Each group's centre and spread are estimated by the minimum covariance
determinant: take just over half of the rows, those closest to the present
estimate, estimate anew from them alone, and repeat until the determinant falls
no further.  This runs from several centres, and the estimate with the smallest
determinant counts.  Outliers, even if nearly half of a group, thus don't widen
the spread that is to expose them.  Every turn is an aggregation over a small
table of statistics, so a group may hold any number of rows.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import batch_of, chunks, id_and_text, stored

SPACE, SYMBOLS, UPPER = b" \t\n\r\v\f", b"#*$%&|<>", bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"!?;:,.\"'()-"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
STATISTICS = pa.schema([("id", pa.int64()), *((c, pa.int64()) for c in COUNTS)])
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

FEATURES = {
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.05,
    "sqrt(n_repeat_words / n_words)": 0.1,
    "ln(1 + n_dup_lines)": 0.3,
    "sqrt(n_upper / word_chars)": 0.05,
    "sqrt(n_marks / word_chars)": 0.05,
}
"""Transformed statistics, each with the least standard deviation that counts as a difference."""

STARTS = [0.5, 0.35, 0.65]
"""Quantiles of the statistics at which the search for a group's centre starts."""


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that stand in a window of ``width`` words which the text holds more than once."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + width - max(i, end)
            end = i + width
    return covered


def text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    without = lambda letters: len(text) - len(text.translate(None, letters))
    return (len(words), len(text.decode("utf-8", "replace")) - without(SPACE), without(SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words), without(UPPER), without(MARKS))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *keep: Column) -> DataFrame:
    """``id`` and the counts of every whole text; ``keep`` names further columns to carry along."""
    names = [f"k{i}" for i in range(len(keep))]

    def count(batches):
        for batch in batches:
            rest, done = batch.select(names), 0
            for ids, texts in chunks([batch]):
                counts = batch_of(STATISTICS, [ids, *zip(*map(text_counts, texts))])
                yield pa.RecordBatch.from_arrays([*counts.columns, *rest.slice(done, len(ids)).columns],
                                                 names=[*STATISTICS.names, *names])
                done += len(ids)

    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
                       *(k.cast("string").alias(n) for k, n in zip(keep, names)))
    return rows.mapInArrow(count, ", ".join([f"{c} long" for c in STATISTICS.names] + [f"{n} string" for n in names]))


def chi_square(share: float, degrees: int) -> float:
    """Quantile of the chi-square distribution, by the Wilson-Hilferty approximation."""
    step = 2 / (9 * degrees)
    return degrees * (1 - step + NormalDist().inv_cdf(share) * step ** 0.5) ** 3


def squared_distance(size: int) -> Column:
    """Mahalanobis distance, squared, of the array ``x`` from ``centre`` under ``inverse``."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    return sum(((1 + (i < j)) * off[i] * off[j] * F.col("inverse")[i * size + j]
                for i, j in combinations_with_replacement(range(size), 2)), F.lit(0.0))


def estimates(rows: DataFrame, floors: list[float]) -> DataFrame:
    """Centre, inverse covariance and logarithm of its determinant, of ``x`` for each ``cell`` and ``start``."""
    size = len(floors)
    pairs = list(combinations_with_replacement(range(size), 2))
    x = F.col("x")
    sums = rows.groupBy("cell", "start").agg(F.array(*(F.avg(x[i]) for i in range(size))).alias("centre"),
                                             F.array(*(F.avg(x[i] * x[j]) for i, j in pairs)).alias("products"))

    def invert(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            centre = np.array(batch.column(2).to_pylist())
            spread = np.empty((batch.num_rows, size, size))
            for (i, j), product in zip(pairs, np.array(batch.column(3).to_pylist()).T):
                spread[:, i, j] = spread[:, j, i] = product - centre[:, i] * centre[:, j]
            spread += np.diag(np.square(floors))
            inverse = np.linalg.inv(spread).reshape(-1, size * size)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(inverse.tolist()), pa.array(np.linalg.slogdet(spread)[1])],
                                             names=["cell", "start", "centre", "inverse", "volume"])

    return sums.mapInArrow(invert, "cell string, start int, centre array<double>, inverse array<double>, volume double")


def pooled(rows: DataFrame, least: int) -> DataFrame:
    """Give each row its ``cell``: language and source, or a wider pool where those have under ``least`` rows."""
    levels = [F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang")), F.lit("{}")]
    rows = rows.withColumn("cell", levels[0])
    for wider in levels[1:]:
        few = stored(rows.groupBy("cell").count().where(F.col("count") < least).select("cell", F.lit(True).alias("few")),
                     "small-cells")
        rows = rows.join(few, "cell", "left").withColumn("cell", F.when(F.col("few"), wider).otherwise(F.col("cell"))).drop("few")
    return rows


def quality_rules(docs: DataFrame, *, core: float = 0.51, turns: int = 30, tail: float = 1e-6, least: int = 200,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """Judge every document by plain rules and by its distance from its language and source.

    Returns ``id``, the counts, ``base_failed`` (under 50 words, or over half of
    them in repeated windows), ``distance`` (squared, scaled so that ordinary
    documents follow a chi-square distribution; null if ``base_failed``) and
    ``kept``.  ``core`` is the share of rows that an estimate rests on,
    ``turns`` the most turns that it may take and ``tail`` the chance of an ordinary document to be rejected.  Groups of under
    ``least`` rows share an estimate with others of their language, then with
    all.  Null languages and sources form groups like any other value, null
    texts count as empty, and repeated rows are judged alike.
    """
    counts = text_statistics(docs, id_col, text_col, F.col(lang_col), F.col(source_col)).withColumnsRenamed(
        {"k0": "lang", "k1": "source"})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counts = stored(counts.withColumn("base_failed", failed), "statistics")
    floors = list(FEATURES.values())
    size = len(floors)
    vectors = counts.withColumn("x", F.when(~F.col("base_failed"), F.array(*map(F.expr, FEATURES))))
    vectors = stored(pooled(vectors, least), "vectors")
    judged = vectors.where("not base_failed")
    x = F.col("x")
    middle = judged.groupBy("cell").agg(F.array(*(F.percentile_approx(x[i], STARTS, 1000) for i in range(size))).alias("at"))
    unit = [float(i == j) / floors[i] ** 2 for i in range(size) for j in range(size)]
    starts = F.array(*(F.struct(F.lit(k).alias("start"), F.transform("at", lambda q: q[k]).alias("centre"))
                       for k in range(len(STARTS))))
    present = stored(middle.select("cell", F.inline(starts)).withColumns(
        {"inverse": F.array(*map(F.lit, unit)), "volume": F.lit(float("inf"))}), "estimates")

    def measured(present: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Distances from the estimates, and how far the core of each reaches."""
        distances = judged.join(present, "cell").withColumn("distance", squared_distance(size))
        reach = distances.groupBy("cell", "start").agg(F.percentile_approx("distance", core, 1000).alias("reach"))
        return distances, stored(reach, "reach")

    for _ in range(turns):
        distances, reach = measured(present)
        before = present.select("cell", "start", F.col("volume").alias("before"))
        present = stored(estimates(distances.join(reach, ["cell", "start"]).where("distance <= reach"), floors), "estimates")
        if present.join(before, ["cell", "start"]).where("volume < before - 0.001").isEmpty():
            break
    best = present.groupBy("cell").agg(F.min_by(F.struct("start", "centre", "inverse"), F.struct("volume", "start")).alias("best"))
    present = stored(best.select("cell", "best.*"), "estimates")
    scale = present.join(measured(present)[1], ["cell", "start"])
    distance = squared_distance(size) * chi_square(core, size) / F.greatest("reach", F.lit(chi_square(core, size)))
    found = vectors.join(stored(scale, "estimates"), "cell", "left").withColumn("distance", distance)
    verdict = ~F.col("base_failed") & F.coalesce(F.col("distance") <= chi_square(1 - tail, size), F.lit(False))
    return found.select("id", *COUNTS, "base_failed", "distance", verdict.alias("kept"))
