"""WARC archives with a two-level capture index.

Archives are gzipped WARC files with one gzip member per record, so any record
can be read alone from its offset. The index sorts captures by their
URL with the host reversed (``com,example)/path``), packs runs of them into
compressed blocks and keeps one directory entry per block. A lookup finds the
block by binary search in the directory, the captures by binary search in the
block, and then reads only the records' byte ranges.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this size are always stored whole.
LEAST_REVISIT_BYTES = 1000
BLOCK_CAPTURES = 3000
#: The directory holds about so many entries at most, with keys cut to a prefix.
DIRECTORY_ENTRIES = 100_000
KEY_CHARS = 200
RECORD_DATE = "1970-01-01T00:00:00Z"

# Spark's text writer puts a separator after every value, and a gzip member may
# end in any byte. An empty member ends in eight zero bytes; one more after each
# record, less its last byte, lets the separator be that zero byte.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_SEPARATOR = "\0"


def url_key(url: Column) -> Column:
    """Sort key of a URL: lower-case host labels in reverse, then the rest."""
    host = F.lower(F.regexp_extract(url, r"(?s)^[^:/?#]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"(?s)^[^:/?#]*://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest),
                      F.lit(""))


def plan_records(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                 payload: str = "html") -> DataFrame:
    """Decide which pages are stored whole and which refer to an equal one.

    Of equal payloads of at least 1000 bytes the page with the largest id is
    the response and the others revisit it. A null payload is empty. Only
    digests are grouped, never payloads.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                         body.alias("payload"), F.sha1(body.cast("binary")).alias("digest"))
    digests = (pages.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
               .select("page_id", "digest"))
    repeated = (digests.groupBy("digest")
                .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_least"))
                .where(F.col("refers_to") != F.col("_least")))
    revisits = (digests.join(repeated, "digest").where(F.col("page_id") != F.col("refers_to"))
                .select("page_id", "digest", "refers_to").distinct())
    return pages.join(revisits, ["page_id", "digest"], "left")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 key: str) -> bytes:
    """One WARC record as a gzip member of its own."""
    digest = hashlib.sha1(payload).hexdigest()
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": RECORD_DATE, "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        header |= {"WARC-Profile":
                   "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Truncated": "length"}
    body = b"" if refers_to is not None else payload
    header |= {"X-Payload-Length": str(len(payload)), "X-Url-Key": json.dumps(key),
               "Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(body))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of an unpacked record."""
    head, _, rest = member.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")[1:]
    header = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
    return header, rest[:int(header["Content-Length"])]


def write_archives(records: DataFrame, path: str) -> None:
    """Write planned records below ``path``, one gzipped WARC file per task.

    Spark's own writer commits the files, so a task that is run again leaves
    no second copy.
    """
    records = records.select("page_id", "url", F.col("payload").cast("binary"), "refers_to",
                             url_key(F.col("url")).alias("key"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                page, url, payload, refers_to, key = (batch[i][row].as_py() for i in range(5))
                member = record_bytes(page, url, payload, refers_to, key)
                yield pa.RecordBatch.from_arrays([pa.array([member + _EMPTY_MEMBER[:-1]])], ["value"])

    (records.mapInArrow(members, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", _SEPARATOR).text(path))


CAPTURES = "key string, file string, offset long, length long"


def list_captures(spark: SparkSession, path: str) -> DataFrame:
    """Scan archives for their records: URL key, file, and byte range."""
    files = (spark.read.format("binaryFile").load(path)
             .where(F.col("length") > 0).select("path", "content"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                name, content = batch["path"][row].as_py(), batch["content"][row].as_buffer()
                view, at, found = memoryview(content), 0, []
                while at < len(view):
                    unpack, end = zlib.decompressobj(31), at
                    head = b""
                    while not unpack.eof:
                        if end >= len(view):
                            raise ValueError(f"{name} ends inside a record")
                        piece = unpack.decompress(view[end:end + (1 << 16)])
                        end += min(1 << 16, len(view) - end)
                        head = head if b"\r\n\r\n" in head else head + piece
                    end -= len(unpack.unused_data)
                    if head:
                        key = json.loads(parse_record(head)[0]["X-Url-Key"])
                        found.append((key, name, at, end - at))
                    at = end
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in zip(*found, strict=True)],
                        ["key", "file", "offset", "length"])

    return files.mapInArrow(scan, CAPTURES)


def write_index(captures: DataFrame, path: str) -> None:
    """Sort captures by key and store them as blocks and a sparse directory.

    ``path/blocks`` holds compressed runs of captures, ``path/directory`` the
    first and last key of each block. Blocks grow with the table beyond
    300 million captures, so the directory keeps a bounded size.
    """
    ordered = (captures.repartitionByRange("key", "file", "offset")
               .sortWithinPartitions("key", "file", "offset"))
    size = max(BLOCK_CAPTURES, -(-captures.count() // DIRECTORY_ENTRIES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[tuple] = []

        def block() -> pa.RecordBatch:
            data = zlib.compress(json.dumps(lines).encode())
            return pa.RecordBatch.from_pylist([{
                "block": uuid.uuid4().hex, "first_key": lines[0][0][:KEY_CHARS],
                "last_key": lines[-1][0][:KEY_CHARS], "data": data}])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines.append(row)
                if len(lines) == size:
                    yield block()
                    lines.clear()
        if lines:
            yield block()

    (ordered.mapInArrow(pack, "block string, first_key string, last_key string, data binary")
     .write.parquet(f"{path}/blocks"))
    (captures.sparkSession.read.parquet(f"{path}/blocks").select("first_key", "last_key", "block")
     .write.parquet(f"{path}/directory"))


def lookup(keys: DataFrame, index_path: str) -> DataFrame:
    """Captures of every distinct URL key in ``keys`` (one column ``key``)."""
    spark = keys.sparkSession
    wanted = keys.select("key").distinct()
    entries = sorted(tuple(r) for r in spark.read.parquet(f"{index_path}/directory").collect())
    shared = spark.sparkContext.broadcast(tuple(zip(*entries, strict=True)) or ((), (), ()))

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, lasts, names = shared.value
        needed: set[int] = set()
        for batch in batches:
            for key in batch["key"].to_pylist():
                key = key[:KEY_CHARS]
                needed.update(range(bisect.bisect_left(lasts, key), bisect.bisect_right(firsts, key)))
        yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in needed], pa.string())],
                                         ["block"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["data"]:
                columns = zip(*json.loads(zlib.decompress(data.as_buffer())), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                 ["key", "file", "offset", "length"])

    needed = wanted.mapInArrow(to_blocks, "block string").distinct()
    blocks = spark.read.parquet(f"{index_path}/blocks").select("block", "data")
    captures = blocks.join(needed, "block", "left_semi").select("data").mapInArrow(unpack, CAPTURES)
    return captures.join(wanted, "key", "left_semi")


def read_records(captures: DataFrame) -> DataFrame:
    """Read the byte range of each capture and unpack its record.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, the payload
    (null for revisits), and the size and SHA-1 digest of the full payload. A
    response whose payload does not match its stored digest is an error.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, stream = None, None
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != name:
                    uri = file.replace("file:/", "file:///", 1) if file[:7] != "file://" else file
                    store, inside = pafs.FileSystem.from_uri(uri)
                    name, stream = file, store.open_input_file(inside)
                header, body = parse_record(gzip.decompress(stream.read_at(length, offset)))
                digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
                revisit = header["WARC-Type"] == "revisit"
                if not revisit and hashlib.sha1(body).hexdigest() != digest:
                    raise ValueError(f"damaged record at {offset} in {file}")
                ids = [header.get(k, "").removeprefix("<urn:page:").rstrip(">")
                       for k in ("WARC-Record-ID", "WARC-Refers-To")]
                yield pa.RecordBatch.from_pylist([{
                    "page_id": int(ids[0]) if ids[0] else None, "url": header["WARC-Target-URI"],
                    "record_type": header["WARC-Type"],
                    "refers_to": int(ids[1]) if ids[1] else None,
                    "payload_bytes": int(header["X-Payload-Length"]), "payload_digest": digest,
                    "payload": None if revisit else body}], schema=schema)

    near = captures.select("file", "offset", "length").repartition("file")
    return near.sortWithinPartitions("file", "offset").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")
