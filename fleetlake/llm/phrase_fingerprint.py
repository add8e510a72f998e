"""Document fingerprints from Lempel-Ziv phrases: texts that would compress well together get like fingerprints.

A text is cut into phrases as a dictionary compressor does: each phrase is the
shortest piece not met before.  The set of phrases is hashed, and the smallest
values under many hash functions make the fingerprint.  The share of values that two
fingerprints have in common estimates the share of phrases that their texts do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

HASHES = 128
"""Hash functions, so values in a fingerprint; a likeness is off by 0.044 at most, as a standard deviation."""

FACTORS = np.random.default_rng(7).integers(0, 1 << 31, (HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)


@dataclass
class Cut:
    """A text with its phrases in order, where each ends, and their hashes."""

    text: str
    phrases: list[str]
    ends: np.ndarray
    hashes: np.ndarray


def shared_start(one: str, other: str) -> int:
    """How many characters two texts share from their start on."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def cut(text: str, like: Cut | None = None) -> Cut:
    """Cut a text into phrases, each the shortest piece from its start on that is no earlier phrase.

    Phrases within the start that the text shares with ``like`` are taken from there.
    """
    kept = int(np.searchsorted(like.ends, shared_start(text, like.text), "right")) if like else 0
    known = dict.fromkeys(like.phrases[:kept]) if kept else {}
    piece = ""
    for letter in text[like.ends[kept - 1]:] if kept else text:
        piece += letter
        if piece not in known:
            known[piece] = None
            piece = ""
    found = list(known)
    hashes = np.fromiter(map(xxh32_intdigest, found[kept:]), np.uint32)
    return Cut(text, found, np.cumsum(np.fromiter(map(len, found), np.int64)), np.r_[like.hashes[:kept], hashes] if kept else hashes)


def fingerprint(found: Cut) -> bytes:
    """For each hash function, sixteen bits made from the smallest phrase hash; equal texts have equal fingerprints."""
    least = np.full(HASHES, (1 << 32) - 1, np.uint32)
    for start in range(0, len(found.hashes), 1024):
        np.minimum(least, (found.hashes[start:start + 1024] * FACTORS).min(1), out=least)
    # The highest bits of a minimum over many phrases are all zero, so all bits are mixed before some are left out.
    return (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype("<u2").tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Estimated share of phrases that two texts have in common, from 0 to 1."""
    return float((np.frombuffer(one, "<u2") == np.frombuffer(other, "<u2")).mean())


def compare_texts(rows: DataFrame, text_col: str = "text", others: tuple[str, ...] = (), id_col: str = "doc_id",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint whole texts, and compare each with further texts of its row.

    Returns ``id`` and ``fingerprint``, and for each column in ``others`` its fingerprint as
    ``<column>_fingerprint`` and ``<column>_likeness``, then the columns in ``keep`` as they are.
    Null texts count as empty.  An empty text is like other empty texts only.  Repeated rows
    stay repeated; columns not named are left behind.
    """
    columns = [("id", "long", pa.int64()), ("fingerprint", "string", pa.string())]
    for c in others:
        columns += [(f"{c}_fingerprint", "string", pa.string()), (f"{c}_likeness", "double", pa.float64())]
    width = 2 + len(others)

    def compare(batches):
        last = cut("")  # a row often starts with a text that the row before was compared with
        for batch in batches:
            found = []
            for i, own, *texts in zip(batch.column(0).to_pylist(), *batch.columns[1:width]):
                own = cut(own.as_py(), last)
                mark = fingerprint(own)
                row = [i, mark.hex()]
                for text in texts:
                    last = cut(text.as_py(), own)
                    other = fingerprint(last)
                    row += [other.hex(), likeness(mark, other)]
                found.append(row)
            if found:
                made = [pa.array(values, kind) for values, (_, _, kind) in zip(zip(*found), columns)]
                yield pa.RecordBatch.from_arrays([*made, *batch.columns[width:]], names=[*(n for n, _, _ in columns), *keep])

    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"text_{i}") for i, c in enumerate((text_col, *others))]
    types = [(n, t) for n, t, _ in columns] + [(c, rows.schema[c].dataType.simpleString()) for c in keep]
    return rows.select(F.col(id_col).cast("long").alias("id"), *texts, *keep).mapInArrow(compare, ", ".join(f"{n} {t}" for n, t in types))
