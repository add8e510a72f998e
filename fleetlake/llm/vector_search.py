"""Exact top-k search by inner product with a vector-approximation file.

Vectors are whole numbers.  A coarse copy is stored beside them that keeps one byte per
component, the cell in which it falls.  Queries scan this copy alone: it bounds every
score from both sides.  Exact vectors are fetched only where a bound leaves open
whether they belong to the k best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import stored

BLOCK_ROWS = 8_192
"""Vectors that a task holds at a time on each side."""

OPEN = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("least", pa.float64()), ("most", pa.float64())])


def whole_vectors(table: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v``, the components times ``scale`` rounded down; vectors with gaps are left out."""
    x = F.col(vector_col)
    sound = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return table.where(sound & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("v"))


def pack(vectors: DataFrame, name: str, coarse: bool) -> DataFrame:
    """Store vectors of one length in blocks: ``size``, ``ids``, ``data`` and ``bits``, those that a cell leaves out.

    ``data`` holds one signed byte per component if ``coarse``, else eight; a block leaves out
    no more bits than its largest component asks for.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, rows = held.pop(size)
            v = np.array(rows, np.int64).reshape(len(ids), size)
            bits = max(0, int(max(v.max(initial=0), ~v.min(initial=0))).bit_length() - 7) if coarse else 0
            data = (v >> bits).astype(np.int8 if coarse else np.int64).tobytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([size]), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()), pa.array([data], pa.binary()),
                 pa.array([bits])], names=["size", "ids", "data", "bits"])

        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                row = v.values.to_numpy(zero_copy_only=False)
                ids, rows = held.setdefault(len(row), ([], []))
                ids.append(i)
                rows.append(row)
                if len(ids) == BLOCK_ROWS:
                    yield block(len(row))
        for size in list(held):
            yield block(size)

    return stored(vectors.mapInArrow(blocks, "size long, ids binary, data binary, bits long"), name)


def open_pairs(queries: np.ndarray, query_ids: np.ndarray, cells: np.ndarray, bits: int, ids: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """For each query the vectors of a block that may be among its ``k`` best, with bounds of their scores."""
    width = 1 << bits
    cells = cells.astype(np.float64)
    # A component lies from cell * width to cell * width + width - 1, so a score lies in an interval.
    largest = (np.abs(cells).max(initial=0) + 1) * width * np.abs(queries).max(initial=0) * max(1, cells.shape[1])
    for start in range(0, len(queries), 256):
        part, own = queries[start:start + 256], query_ids[start:start + 256]
        base = (part * width).astype(np.float64) @ cells.T
        slack = 0 if largest < 1 << 52 else np.abs(base) * 1e-9 + 1
        most = base + (width - 1) * part.clip(0).sum(1, dtype=np.float64)[:, None] + slack
        least = base + (width - 1) * part.clip(None, 0).sum(1, dtype=np.float64)[:, None] - slack
        other = own[:, None] != ids
        least = np.where(other, least, -np.inf)
        sure = np.partition(least, -k, 1)[:, -k, None] if len(ids) > k else -np.inf
        q, v = np.nonzero((most >= sure) & other)
        yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(ids[v]), pa.array(least[q, v]), pa.array(most[q, v])], schema=OPEN)


def candidates(vectors: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Pairs ``query_id`` and ``vec_id`` that the coarse copy can't rule out of the ``k`` best of a query."""
    rows, wanted = pack(vectors, "vector-cells", True), pack(asked, "query-blocks", False)
    # A stated query set against all rows: every block of queries meets every block of cells once.
    pairs = rows.crossJoin(wanted.select(F.col("size").alias("of"), F.col("ids").alias("query_ids"),
                                         F.col("data").alias("query_data")))

    def scan(batches):
        for batch in batches:
            for size, ids, data, bits, of, query_ids, query_data in zip(*(c.to_pylist() for c in batch.columns)):
                if size != of:  # a join on the length would deal all blocks to one task
                    continue
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                cells = np.frombuffer(data, np.int8).reshape(len(ids), size)
                queries = np.frombuffer(query_data, np.int64).reshape(len(query_ids), size)
                yield from open_pairs(queries, query_ids, cells, bits, ids, k)

    found = stored(pairs.select("size", "ids", "data", "bits", "of", "query_ids", "query_data")
                   .mapInArrow(scan, "query_id long, vec_id long, least double, most double"), "open-pairs")
    # The kth best of the lower bounds over all blocks is a score that the k best reach at least.
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("least")))
    sure = found.select("query_id", "least", place.alias("place")).where(F.col("place") == k).select("query_id", F.col("least").alias("sure"))
    kept = found.join(sure, "query_id", "left").where(F.col("sure").isNull() | (F.col("most") >= F.col("sure")))
    return kept.select("query_id", "vec_id").distinct()


def top_k(table: DataFrame, queries: Column, *, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of every row that ``queries`` picks with all other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, a whole number;
    ties go to the smaller id.  Vectors that are null or hold a null, NaN or
    infinite component take no part, vectors of different lengths don't meet, and
    a row is never its own result.  Rows with one id count as one vector each.
    """
    vectors = whole_vectors(table, scale, id_col, vector_col)
    asked = whole_vectors(table.where(queries), scale, id_col, vector_col)
    pairs = stored(candidates(vectors, asked, k), "candidates")
    exact = (pairs.join(vectors.withColumnRenamed("id", "vec_id"), "vec_id")
             .join(asked.select(F.col("id").alias("query_id"), F.col("v").alias("q")), "query_id").where(F.size("v") == F.size("q")))
    score = F.aggregate(F.zip_with("v", "q", lambda a, b: a * b), F.lit(0).cast("long"), lambda total, x: total + x)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (exact.select("query_id", "vec_id", score.alias("score")).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
