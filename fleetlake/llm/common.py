"""What the corpus operators share: table access, scratch tables and word-wise work on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import scratch_path

CHUNK_BYTES = 1 << 21
"""Text handled at once inside a task; a single longer text makes a chunk of its own."""


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared folder and read it back.

    This cuts the lineage, survives lost executors, and tells Spark the exact
    size, so that a join broadcasts the table only if it is below the session's
    own threshold.  The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    drop_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def drop_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system remove ``path``, made by this run, when the application ends."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(where)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``text`` as UTF-8 bytes, null read as empty; all other columns are left behind."""
    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))


def holdout(id_col: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == fold, F.lit(False))


def chunks(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts in runs of about ``size`` bytes, so that a task holds little at once."""
    for batch in batches:
        ids, texts, held = [], [], 0
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            ids.append(i)
            texts.append(text)
            held += len(text)
            if held >= size:
                yield ids, texts
                ids, texts, held = [], [], 0
        if ids:
            yield ids, texts


def batch_of(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class WordMemo:
    """Remembers the bytes that a function gives for each word.

    Words repeat, so a text costs one look-up per word and the function sees
    few words twice.  When ``limit`` words have come up, those of the time
    before are forgotten, so memory stays bounded and common words stay known.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], limit: int = 500_000):
        self.encode, self.limit, self.known, self.before = encode, limit, {}, {}

    def __call__(self, texts: list[list[bytes]]) -> list[bytes]:
        """For each list of words, the results joined."""
        words = list(chain.from_iterable(texts))
        parts = list(map(self.known.get, words))
        if missing := [i for i, part in enumerate(parts) if part is None]:
            found = {w: self.before.get(w) for w in {words[i] for i in missing}}
            if new := [w for w, part in found.items() if part is None]:
                found.update(zip(new, self.encode(new)))
            for i in missing:
                parts[i] = found[words[i]]
            if len(self.known) > self.limit:
                self.before, self.known = self.known, {}
            self.known.update(found)
        joined, start = [], 0
        for text in texts:
            joined.append(b"".join(parts[start:start + len(text)]))
            start += len(text)
        return joined


def as_words(texts: list[bytes]) -> pa.ListArray:
    """The words of each text, parted by ASCII white space; a text without any has one empty word."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pa.array(texts, pa.binary()).view(pa.string())))


class WordTable:
    """Remembers the bytes that a function gives for each word, in columns.

    As :class:`WordMemo`, for many words at once: a text costs no Python object
    per word, and a remembered word costs little more than its letters.  When
    ``limit`` words are known, all but those of the latest texts are forgotten.
    """

    def __init__(self, encode: Callable[[pa.StringArray], list[bytes]], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self.words, self.results = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def joined(self, words: pa.StringArray, borders: np.ndarray) -> list[bytes]:
        """The results for ``words``, joined from each border to the next."""
        said = words.dictionary_encode()
        at = pc.index_in(said.dictionary, value_set=self.words)
        if at.null_count:
            new = said.dictionary.filter(at.is_null())
            at = at.to_numpy(zero_copy_only=False)
            at[np.isnan(at)] = np.arange(len(self.words), len(self.words) + len(new))
            at = pa.array(at.astype(np.int64))
            self.words = pa.concat_arrays([self.words, new])
            self.results = pa.concat_arrays([self.results, pa.array(self.encode(new), pa.large_binary())])
        laid = self.results.take(at.take(said.indices))
        if len(self.words) > self.limit:
            self.words, self.results = said.dictionary, self.results.take(at)
        _, offsets, data = laid.buffers()
        ends = np.frombuffer(offsets, np.int64, len(laid) + 1)[borders].tolist()
        raw = data.to_pybytes() if data else b""
        return [raw[a:b] for a, b in zip(ends, ends[1:])]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """For each text, the results for its words joined."""
        words = as_words(texts)
        return self.joined(words.flatten(), words.offsets.to_numpy())
