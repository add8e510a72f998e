"""Token ids of whole documents as framed binary records, with an index of offsets.

A file is a run of records.  A record holds, little-endian:

* 8 bytes: length of the payload
* 4 bytes: masked CRC-32 of those 8 bytes
* the payload: document id (8 bytes), bytes per token id (1 byte, 2 or 4), token ids
* 4 bytes: masked CRC-32 of the payload
* a line feed

The mask turns a checksum by 15 bits and adds a constant, so that checksums of
data that holds checksums stay meaningful.  Files sort by name in ascending
order of document id.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.bpe import word_bpe
from fleetlake.llm.common import batch_of, chunks, id_and_text

MASK = 0xA282EAD8
HEAD, PAYLOAD_HEAD, CHECK = struct.Struct("<QI"), struct.Struct("<qB"), struct.Struct("<I")


def masked_crc(data: bytes) -> int:
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray, width: int) -> bytes:
    """One record without its line feed, which the file writer adds."""
    payload = PAYLOAD_HEAD.pack(doc_id, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join([length, CHECK.pack(masked_crc(length)), payload, CHECK.pack(masked_crc(payload))])


def unframe(data: memoryview, offset: int) -> tuple[int, np.ndarray, int]:
    """Document id and token ids of the record at ``offset``, and where the next one starts."""
    length, check = HEAD.unpack_from(data, offset)
    if masked_crc(data[offset:offset + 8]) != check:
        raise ValueError(f"damaged record length at byte {offset}")
    start, end = offset + HEAD.size, offset + HEAD.size + length
    payload = data[start:end]
    if len(payload) != length or masked_crc(payload) != CHECK.unpack_from(data, end)[0]:
        raise ValueError(f"damaged record at byte {offset}")
    doc_id, width = PAYLOAD_HEAD.unpack_from(payload)
    return doc_id, np.frombuffer(payload[PAYLOAD_HEAD.size:], f"<u{width}"), end + CHECK.size + 1


def write_records(docs: DataFrame, file: str, path: str, *, end_id: int | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text with the vocabulary ``file`` and write records to ``path``.

    ``end_id`` is appended to each document.  A null text counts as empty; rows
    without an id come first, as id -1.  Spark writes and commits the files, so
    any store that it reaches will do, and a lost task is written anew.
    """
    end = b"" if end_id is None else np.uint32(end_id).tobytes()

    def records(batches):
        bpe, encode = word_bpe(file)
        width = 2 if len(bpe.names) <= 1 << 16 else 4
        for ids, texts in chunks(batches):
            coded = encode(texts)
            rows = [frame(-1 if i is None else i, np.frombuffer(c + end, "<u4"), width) for i, c in zip(ids, coded)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("id").sortWithinPartitions("id")
    # The text writer copies the bytes of a string as they are.
    (ordered.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.text(path, lineSep="\n"))


INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("id", pa.int64()), ("n_tokens", pa.int64()),
                   ("before", pa.int64()), ("ids_crc32", pa.int64())])


def index_records(spark: SparkSession, path: str, index: str) -> DataFrame:
    """Read the files below ``path``, check every record, and write their offsets to ``index``.

    Returns per record ``file``, ``offset``, ``id``, ``n_tokens``, ``ids_crc32``
    (of the ids as 32-bit integers) and ``start``, the number of tokens in all
    records before it.  A reader that wants shuffled records seeks by file and offset.
    """
    def offsets(batches):
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, offset, before, rows = memoryview(content.as_buffer()), 0, 0, []
                while offset < len(data):
                    doc_id, ids, following = unframe(data, offset)
                    rows.append((name, offset, doc_id, len(ids), before, crc32(ids.astype("<u4").tobytes())))
                    offset, before = following, before + len(ids)
                if rows:
                    yield batch_of(INDEX, list(zip(*rows)))

    files = spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1), "content")
    (files.mapInArrow(offsets, "file string, offset long, id long, n_tokens long, before long, ids_crc32 long")
     .write.parquet(index))
    found = spark.read.parquet(index)
    # One row per file goes through this window.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = (found.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
              .select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("earlier")))
    return found.join(totals, "file").select("file", "offset", "id", "n_tokens", "ids_crc32",
                                             (F.col("earlier") + F.col("before")).alias("start"))
