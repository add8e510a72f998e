"""Near-duplicate documents by SimHash: fingerprints that differ in few bits.

A fingerprint is cut into ``max_bits + 3`` blocks.  Two fingerprints that
differ in at most ``max_bits`` bits agree on at least three of them, so rows are
dealt out by every choice of three blocks and compared only where those agree.
Equal fingerprints count as one, and a block group passes on as many links as it
has members at most, however many of them are close.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetlake.llm.common import batch_of, chunks, id_and_text, stored
from fleetlake.llm.components import connected_components

SEED = 42
PRINTS = pa.schema([("id", pa.int64()), ("print", pa.int64())])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
PAIRWISE = 512
"""Largest block group compared pair by pair for an even distance; the members of larger ones meet at common neighbours."""


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64 majority bits of the hashes of all word shingles, as a signed integer; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    columns = (words[i:len(words) - width + 1 + i] for i in range(width))
    hashes = np.array([xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*columns))], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[start:start + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, *, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``print`` of every document; upper-case A-Z counts as lower case."""
    def prints(batches):
        for ids, texts in chunks(batches):
            yield batch_of(PRINTS, [ids, [fingerprint(t, shingle) for t in texts]])

    return id_and_text(docs, id_col, text_col).mapInArrow(prints, "id long, print long")


def close_pairs(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all members of a group that are within ``max_bits`` bits, directly or through others."""
    if len(prints) <= PAIRWISE or max_bits % 2:
        found = [(prints[i], prints[i + 1:]) for i in range(len(prints) - 1)]
        close = [rest[np.bitwise_count(one ^ rest) <= max_bits] for one, rest in found]
        return np.repeat(prints[:-1], [len(c) for c in close]), np.concatenate([*close, prints[:0]])
    # Two prints are within an even distance exactly if some print lies within half of it from both.
    flips = np.uint64(1) << np.arange(64, dtype=np.uint64)
    reach = [prints, *(prints ^ np.bitwise_or.reduce(chosen)
                       for bits in range(1, max_bits // 2 + 1) for chosen in combinations(flips, bits))]
    meeting, owner = np.concatenate(reach), np.tile(prints, len(reach))
    order = np.argsort(meeting, kind="stable")
    meeting, owner = meeting[order], owner[order]
    same = np.flatnonzero(meeting[1:] == meeting[:-1])
    return owner[same], owner[same + 1]


def spanning(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """The links that join two parts not yet joined."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    kept = []
    for a, b in zip(left.tolist(), right.tolist()):
        if (x := top(a)) != (y := top(b)):
            root[x] = y
            kept.append((a, b))
    return kept


def link_blocks(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal ``choice`` and ``block``; rows come sorted by them."""
    held: list[np.ndarray] = []

    def links(rows: np.ndarray) -> pa.RecordBatch:
        new = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
        starts, ends = np.r_[0, new], np.r_[new, len(rows)]
        found = []
        for k in np.flatnonzero(ends - starts > 1).tolist():
            group = rows[starts[k]:ends[k], 2].view(np.uint64)
            found += spanning(*(x.view(np.int64) for x in close_pairs(group, max_bits)))
        return batch_of(LINKS, [[a for a, _ in found], [b for _, b in found]])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        rows = np.ascontiguousarray(rows)
        last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(1))
        cut = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
        if held and (cut or (held[-1][-1, :2] != rows[0, :2]).any()):
            yield links(np.concatenate([*held, rows[:cut]]))
            held = []
        elif cut:
            yield links(rows[:cut])
        held.append(rows[cut:])
    if held:
        yield links(np.concatenate(held))


def near_duplicates(docs: DataFrame, *, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked at ``max_bits`` or fewer differing bits.

    Returns one row per document: ``id``, ``print`` (the fingerprint as a signed
    integer) and ``component`` (the smallest id reachable over links, its own
    included).  Texts without words have fingerprint 0 and link like any other.
    Repeated rows stay repeated, and a null id counts as no link target.
    """
    prints = stored(fingerprints(docs, shingle=shingle, id_col=id_col, text_col=text_col), "fingerprints")
    classes = prints.groupBy("print").agg(F.min("id").alias("first"))
    parts = max_bits + 3
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(parts), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    blocks = classes.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed]))
                            .alias("choice", "block"))
    links = (blocks.repartition("choice", "block").sortWithinPartitions("choice", "block")
             .select("choice", "block", "print").mapInArrow(lambda b: link_blocks(b, max_bits), "a long, b long"))
    joined = connected_components(links)
    # The components are over fingerprints; each takes the smallest id of its documents.
    member = joined.join(classes, joined.node == classes.print)
    least = member.groupBy("component").agg(F.min("first").alias("least"))
    moved = member.join(least, "component").select("print", "least")
    named = stored(classes.join(moved, "print", "left").select("print", F.coalesce("least", "first").alias("component")),
                   "components")
    return prints.join(named, "print").select("id", "print", "component")
