"""Mix sources to target weights by repeating documents a random, reproducible number of times.

Each document's count is a draw from the Poisson distribution whose mean is its
source's repetition rate, found by inverting the distribution at a hash of the
document's id.  Counts of different documents don't depend on each other, so no
source has to be gathered or put in order.

A small source may have to be repeated millions of times.  A Poisson number with a large mean is
the sum of many with small means, so such a document is drawn in parts.  The parts are dealt
out before they are copied, and the table of the distribution stays short.
"""

from __future__ import annotations

from math import ceil, exp, lgamma, log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import stored


MOST = 32.0
"""Largest mean that is drawn in one part."""


def poisson_steps(mean: float) -> list[float]:
    """The distribution function at 0, 1, 2, ... until it is 1 for double precision."""
    if mean <= 0:
        return [1.0]
    steps, total = [], 0.0
    for k in range(int(mean + 12 * sqrt(mean) + 30)):
        total += exp(k * log(mean) - mean - lgamma(k + 1))
        steps.append(min(total, 1.0))
    return steps


def uniform(*columns: Column) -> Column:
    """A number from 0 to 1, exclusive, that depends on the columns alone."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def repetition_rates(docs: DataFrame, targets: dict[str | None, float] | None, source_col: str, size: float | None) -> DataFrame:
    """Per source its mean number of repetitions, the ``parts`` it is drawn in, and the ``steps`` of each part's distribution."""
    counts = stored(docs.groupBy(F.col(source_col).alias("of")).agg(F.count(F.lit(1)).alias("n")), "source-sizes")
    if targets is None:
        weight = F.lit(1.0)
    else:
        named = counts.sparkSession.createDataFrame([(k, float(v)) for k, v in targets.items()], "named string, weight double")
        counts = counts.join(named, F.col("of").cast("string").eqNullSafe(F.col("named")), "left")
        weight = F.coalesce("weight", F.lit(0.0))
    counts = counts.select("of", "n", weight.alias("weight"))
    total = counts.agg(F.sum("n").alias("rows"), F.sum("weight").alias("weights"))
    wanted = F.col("rows") if size is None else F.lit(float(size))
    means = counts.crossJoin(total).select(  # one row of totals
        "of", F.coalesce(F.col("weight") / F.nullif("weights", F.lit(0.0)) * wanted / F.col("n"), F.lit(0.0)).alias("mean"))

    def steps(batches):
        for batch in batches:
            rates = batch.column(1).to_pylist()
            parts = [max(1, ceil(m / MOST)) for m in rates]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(parts, pa.int64()),
                 pa.array([poisson_steps(m / n) for m, n in zip(rates, parts)], pa.list_(pa.float64()))],
                names=["of", "mean", "parts", "steps"])

    kind = counts.schema["of"].dataType.simpleString()
    return stored(means.mapInArrow(steps, f"of {kind}, mean double, parts long, steps array<double>"), "repetition-rates")


def mix(docs: DataFrame, targets: dict[str | None, float] | None = None, *, size: float | None = None, seed: int = 0,
        id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Repeat and drop rows so that each source has its share of the result, in a global random order.

    ``targets`` gives weights by source, null included; sources without one are
    left out, and without ``targets`` all sources weigh the same.  ``size`` is
    the expected number of rows, that of ``docs`` by default.  Returns the
    columns of ``docs`` and ``copy``, a number from 0 on that tells copies apart.  Equal
    rows and rows with a null id get equal counts.  The same seed gives the same rows and order.
    """
    rates = repetition_rates(docs, targets, source_col, size)
    copy = "copy" if "copy" not in docs.columns else "copy_number"
    drawn = docs.join(rates.select("of", "steps", "parts"), docs[source_col].eqNullSafe(rates["of"]))

    def copies(rows: DataFrame, part: Column, *seeds: Column) -> DataFrame:
        times = F.size(F.filter("steps", lambda s: s <= uniform(F.col(id_col), F.lit(seed), *seeds)))
        number = F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1)))
        return (rows.withColumn("_turn", number).withColumn(copy, F.col("_turn") * F.col("parts") + part).select(*docs.columns, copy))

    once = copies(drawn.where("parts = 1"), F.lit(0))
    often = drawn.where("parts > 1").withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    repeated = once.unionByName(copies(often.repartition(id_col, "_part"), F.col("_part"), F.col("_part")))
    order = F.xxhash64(id_col, copy, F.lit(seed + 1))
    return repeated.repartitionByRange(order).sortWithinPartitions(order)
