"""Web captures in WARC files, found through a two-level index.

``write_captures`` stores pages as gzip-compressed WARC records. ``build_index`` sorts the
captures by their URL with the host reversed (``com,example)/path``) and packs them into
compressed blocks; a sparse directory keeps each block's first key. ``read_captures`` searches
the directory by bisection, reads only the blocks and byte ranges it needs, and parses the records.

Files are read and written through ``pyarrow.fs``, so any shared storage that it knows will do.
A task that is repeated writes files under new names; only the files of finished tasks are indexed.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailcast.llm.tables import saved

#: The directory is broadcast. So many blocks, and keys of this length, keep it under 20 MB.
MAX_BLOCKS, MAX_KEY = 20_000, 200

_CAPTURE = "key string, page string, file string, start long, length long"
_BLOCK = "key string, page string, file string, start long, length long"
_RECORD = "page string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def url_key(url: str) -> str:
    """Sort key that puts a site's captures together; long keys end in a digest instead."""
    host, slash, path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://", "", url).partition("/")
    name = re.sub(r":\d*$", "", host.rpartition("@")[2]).lower()
    key = ",".join(reversed(name.split("."))) + ")" + slash + path
    return key if len(key) <= MAX_KEY else key[: MAX_KEY - 65] + "#" + hashlib.sha256(url.encode()).hexdigest()


def format_record(page: str, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record. A revisit holds the response's headers and refers to the record with the payload.

    URLs stand as they are; only one with line breaks or other invisible characters is escaped, and marked so.
    """
    revisit, escaped = refers_to is not None, not url.isprintable()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{quote(page, safe='')}>",
        f"WARC-Target-URI: {quote(url) if escaped else url}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if escaped:
        headers.append("X-Target-URI-Escaped: yes")
    if revisit:
        headers += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{quote(refers_to, safe='')}>",
        ]
    return "\r\n".join([*headers, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record; a response's digest and size are taken from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    name = lambda field: unquote(fields[field][len("<urn:page:"):-1])
    return {
        "page": name("WARC-Record-ID"), "url": unquote(fields["WARC-Target-URI"]) if "X-Target-URI-Escaped" in fields else fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": name("WARC-Refers-To") if revisit else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def write_captures(pages: DataFrame, folder: str, min_revisit_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files under ``folder``; return where each record lies.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the smallest page_id is
    stored and the others refer to it. A null html is an empty payload, a null url an empty one.
    """
    read = pages.select(
        F.col("page_id").alias("id"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha2("html", 256))
    originals = saved(
        read.filter(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    roles = read.join(originals, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("page"), "url", F.col("html").cast("binary").alias("html"), "digest",
        F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        file, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            rows = []
            out = out or store.open_output_stream(f"{path}/{file}", compression=None)
            for page, url, html, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                start = out.tell()
                out.write(gzip.compress(format_record(page, url, html, digest, refers_to, date), 3, mtime=0))
                rows.append({"key": url_key(url), "page": page, "file": file, "start": start, "length": out.tell() - start})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.string()), ("page", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
        if out:
            out.close()

    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    return saved(roles.mapInArrow(write, _CAPTURE))


@dataclass(frozen=True)
class CaptureIndex:
    """The sparse directory: first key, file and byte range of every block, in key order."""

    folder: str
    blocks: list[tuple[tuple[str, str], str, int, int]]


def build_index(captures: DataFrame, folder: str, least_block: int = 3000) -> CaptureIndex:
    """Sort ``captures`` into compressed blocks below ``folder`` and return their directory.

    Blocks hold at least ``least_block`` captures, and more where there would be too many of them.
    """
    total = captures.count()
    size = max(least_block, -(-total // MAX_BLOCKS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        file, at, lines = f"{uuid.uuid4().hex}.blocks", 0, []
        with store.open_output_stream(f"{path}/{file}", compression=None) as out:

            def flush() -> dict:
                nonlocal at
                packed = zlib.compress("\n".join(map(json.dumps, lines)).encode())
                out.write(packed)
                at += len(packed)
                return {"key": lines[0][0], "page": lines[0][1], "file": file, "start": at - len(packed), "length": len(packed)}

            blocks = []
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    lines.append(row)
                    if len(lines) == size:
                        blocks.append(flush())
                        lines = []
            if lines:
                blocks.append(flush())
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks)

    parts = max(1, min(MAX_BLOCKS, total // (10 * size)))
    ordered = captures.repartitionByRange(parts, "key", "page").sortWithinPartitions("key", "page")
    blocks = sorted(((r.key, r.page), r.file, r.start, r.length) for r in ordered.mapInArrow(pack, _BLOCK).collect())
    return CaptureIndex(folder, blocks)


def read_captures(requests: DataFrame, index: CaptureIndex) -> DataFrame:
    """Records of the captures named by ``requests`` (page_id, url), parsed from their files.

    Repeated requests are answered once; every record stored under a url and page id is returned.
    """
    spark = requests.sparkSession
    directory = spark.sparkContext.broadcast([first for first, *_ in index.blocks])
    places, folder = spark.sparkContext.broadcast([place for _, *place in index.blocks]), index.folder

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = directory.value
        for batch in batches:
            rows = []
            for page, url in zip(*(column.to_pylist() for column in batch.columns)):
                wanted = (url_key(url), page)
                # Equal captures may go on in later blocks that begin with the same key.
                last = bisect_right(firsts, wanted) - 1
                while last >= 0:
                    rows.append({"block": last, "key": wanted[0], "page": page})
                    if firsts[last] != wanted:
                        break
                    last -= 1
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("block", pa.int32()), ("key", pa.string()), ("page", pa.string())]))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        now, found, files = None, {}, {}
        for batch in batches:
            rows, held = [], 0
            for block, key, page in zip(*(column.to_pylist() for column in batch.columns)):
                if block != now:
                    file, start, length = places.value[block]
                    with store.open_input_file(f"{path}/{file}") as packed:
                        lines = zlib.decompress(packed.read_at(length, start)).decode().split("\n")
                    now, found = block, {}
                    for k, p, *place in map(json.loads, lines):
                        found.setdefault((k, p), []).append(place)
                for file, start, length in found.get((key, page), []):
                    if file not in files:
                        while len(files) >= 50:
                            files.pop(next(iter(files))).close()
                        files[file] = store.open_input_file(f"{path}/{file}")
                    rows.append(parse_record(gzip.decompress(files[file].read_at(length, start))))
                    held += rows[-1]["payload_bytes"]
                    if held > 16_000_000:
                        yield _records(rows)
                        rows, held = [], 0
            yield _records(rows)

    asked = requests.select(F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page"), F.coalesce("url", F.lit("")).alias("url"))
    located = asked.distinct().mapInArrow(locate, "block int, key string, page string")
    return located.repartition("block").sortWithinPartitions("block").mapInArrow(fetch, _RECORD)


def _records(rows: list[dict]) -> pa.RecordBatch:
    text = [(name, pa.string()) for name in ("page", "url", "record_type", "refers_to")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([*text, ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]))
