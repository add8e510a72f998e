"""Web pages as WARC archives, and one ordered capture history over all of them.

Pages whose payload was stored before become revisit records without a payload.
Every record is compressed by itself, so a reader with its offset needs to unpack
nothing else.  Each archive file has an index run, sorted by URL key and time; the runs are
merged by a loser tree, range by range, into a history in global order.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import stored

RECORD_ID = "urn:capture:"
RUN = pa.schema([("run", pa.string()), ("url_key", pa.string()), ("captured", pa.string()), ("id", pa.int64()),
                 ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                 ("refers_to", pa.int64()), ("offset", pa.int64())])
RUN_TYPES = ("run string, url_key string, captured string, id long, record_type string, payload_digest string, "
             "payload_bytes long, refers_to long, offset long")
ORDER = ["url_key", "captured", "id"]
MEMBER_BYTES = (1 << 24) - 1
"""Most bytes in one gzip member.  The size that ends a member then has 0 as its last byte."""
FILE_RECORDS = 10_000
"""Most records in one archive file, since a task reads a file as a whole."""
GZIP = 31
"""Window bits by which zlib writes and reads the gzip format."""


def record(doc_id: int, url: str | None, captured: str, digest: str, payload: bytes, first: int | None) -> bytes:
    """A response or, where ``first`` holds the same payload, a revisit."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or "") or f"{RECORD_ID}{doc_id}"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if first is not None else head + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_ID}{doc_id}>",
             f"WARC-Date: {captured}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if first is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{first}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def packed(data: bytes) -> bytes:
    """A record as a gzip member, or as several if it is longer than one may be."""
    return b"".join(zlib.compress(data[i:i + MEMBER_BYTES], 6, GZIP) for i in range(0, len(data), MEMBER_BYTES))


def repeated_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``again`` and ``first``: rows whose payload a smaller id has, and that id."""
    prints = stored(pages.select("id", F.sha1("payload").alias("digest"), F.length("payload").alias("size"))
                    .where(F.col("size") >= least_bytes), "payload-digests")
    firsts = prints.groupBy("digest", "size").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = stored(firsts.where("first < last").drop("last"), "shared-payloads")
    return stored(prints.join(shared, ["digest", "size"]).where("id > first").select(F.col("id").alias("again"), "first")
                  .distinct(), "revisits")


def write_archives(pages: DataFrame, path: str, captured: Column, *, least_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> None:
    """Write every page as a record of compressed WARC files below ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id is a response and the others revisit it.  A null payload counts
    as empty, a null id as -1; a page without a URL gets its record id as target.
    """
    rows = pages.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), F.col(url_col).alias("url"),
                        F.date_format(F.to_utc_timestamp(captured, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
                        .alias("captured"), F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    again = repeated_payloads(rows, least_bytes)

    def records(batches):
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            # The writer adds the last byte, which is 0 in every member.
            made = [packed(record(i, url, at or "1970-01-01T00:00:00Z", b32encode(sha1(p).digest()).decode(), p, first))[:-1]
                    for i, url, at, p, first in zip(*columns)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    joined = rows.join(again, rows.id == again.again, "left").select("id", "url", "captured", "payload", "first")
    # The text writer copies the bytes as they are.
    (joined.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("maxRecordsPerFile", FILE_RECORDS).text(path, compression="none", lineSep="\0"))


def url_key(url: str) -> str:
    """The URL with its host turned round, so that pages of a site and its parts sort together."""
    parts = urlsplit(url if "//" in url else f"//{url}")
    host = parts.netloc.rpartition("@")[2].lower()
    host = re.sub(r":(80|443)?$", "", host)
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def members(file: memoryview, start: int = 0) -> Iterator[tuple[int, bytes]]:
    """Offset and unpacked bytes of each gzip member from ``start`` on."""
    step = 1 << 14
    while start < len(file):
        unpack, parts, at = zlib.decompressobj(GZIP), [], start
        while not unpack.eof:
            if at >= len(file):
                raise ValueError(f"the record at byte {start} is cut short")
            try:
                parts.append(unpack.decompress(file[at:at + step]))
            except zlib.error as damage:
                raise ValueError(f"the record at byte {start} is damaged") from damage
            at = min(at + step, len(file))
        yield start, b"".join(parts)
        start = at - len(unpack.unused_data)


def read_records(file: memoryview, start: int = 0) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record of an archive, from the one at ``start`` on."""
    rest = members(file, start)
    for offset, data in rest:
        head, blank, _ = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines if ": " in line)
        if version != "WARC/1.1" or not blank or len(fields) != len(lines):
            raise ValueError(f"damaged header in the record at byte {offset}")
        begin = len(head) + 4
        end = begin + int(fields["Content-Length"])
        if len(data) < end + 4:
            parts, size = [data], len(data)
            while size < end + 4:
                _, more = next(rest, (0, b""))
                if not more:
                    raise ValueError(f"the record at byte {offset} is cut short")
                parts.append(more)
                size += len(more)
            data = b"".join(parts)
        if data[end:] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {offset} does not end where its header says")
        yield offset, fields, data[begin:end]


def capture(run: str, offset: int, fields: dict[str, str], block: bytes) -> tuple:
    """The index entry of a record, its payload checked against its digest."""
    head, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    length = int(re.search(rb"Content-Length: (\d+)", head)[1])
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != length or b32encode(sha1(payload).digest()).decode() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']} in {run} does not match its digest")
    number = lambda name: int(fields[name].strip("<>").removeprefix(RECORD_ID)) if name in fields else None
    try:
        key = url_key(fields["WARC-Target-URI"])
    except ValueError:  # not a URL by any reading
        key = fields["WARC-Target-URI"]
    return (run, key, fields["WARC-Date"], number("WARC-Record-ID"), kind, digest, length, number("WARC-Refers-To"), offset)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple[int, int]]:
    """Run and place of each entry of sorted runs, in overall order, by a loser tree.

    Each inner node keeps the loser of the match below it, so the next entry of
    the winner's run meets one rival a level.
    """
    count = len(runs)
    place = [0] * count
    # An entry that has run out loses against all others; the run number settles ties.
    head = [(0, run[0], k) if run else (1, (), k) for k, run in enumerate(runs)]
    losers = [0] * count

    def play(node: int) -> int:
        if node >= count:
            return node - count
        left, right = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (left, right) if head[left] < head[right] else (right, left)
        return winner

    winner = play(1) if count > 1 else 0
    while count and not head[winner][0]:
        yield winner, place[winner]
        place[winner] += 1
        run = runs[winner]
        head[winner] = (0, run[place[winner]], winner) if place[winner] < len(run) else (1, (), winner)
        node = (winner + count) // 2
        while node:
            if head[losers[node]] < head[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives below ``path`` and list their captures in order of URL key, time and id.

    Returns ``url_key``, ``captured``, ``id``, ``record_type``, ``payload_digest``,
    ``payload_bytes``, ``refers_to`` and where the record lies: ``run`` (the file)
    and ``offset`` (its first byte there, from which ``read_records`` can start).  A damaged record raises an error.
    """
    def index(batches):
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = sorted((capture(name, *r) for r in read_records(memoryview(content.as_buffer()))), key=lambda r: r[1:4])
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RUN)], schema=RUN)

    def merge(batches):
        held = pa.Table.from_batches(batches, RUN)
        if held.num_rows:
            names, keys = held["run"].to_pylist(), list(zip(*(held[c].to_pylist() for c in ORDER)))
            starts = [i for i, name in enumerate(names) if not i or name != names[i - 1]]
            runs = [keys[a:b] for a, b in zip(starts, [*starts[1:], len(keys)])]
            yield from held.take([starts[k] + i for k, i in merge_runs(runs)]).to_batches()

    files = spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1), "content")
    runs = stored(files.mapInArrow(index, RUN_TYPES), "capture-runs")
    # Each task gets one range of keys from every run, and the runs one after another.
    return runs.repartitionByRange(*ORDER).sortWithinPartitions("run", *ORDER).mapInArrow(merge, RUN_TYPES)
