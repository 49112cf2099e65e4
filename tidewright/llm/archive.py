"""Web archives with a two-level capture index.

Pages are written as WARC records, one gzip member each, so any record can be read on its own.
The index lists every capture under its reversed-host key (``org,example,www)/path``), sorted, in
compressed blocks of ``BLOCK_LINES`` captures; a sparse directory holds the first key of each block.
A lookup finds the index file and then the block by binary search, reads that one block, and from
it learns the byte range of the record. Archive and index lie in a folder that all workers reach.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewright.llm.storage import stored
from tidewright.session import run_dir

BLOCK_LINES = 3000
# A worker starts a new archive file after this many bytes.
FILE_BYTES = 1 << 30
GZIP = 16 + zlib.MAX_WBITS
NAME = "urn:capture:"
RECORD = "capture_id string, key string, file string, start long, length long"


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system behind a path or URI, and the path in it."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def url_key(url: str | None) -> str:
    """Reversed host, then path and query, so that captures of one host sort together.

    Scheme, port, user and fragment are left out; a URL that cannot be parsed is its own key.
    """
    url = re.sub(r"[\x00-\x20]+", lambda m: "".join(f"%{ord(c):02X}" for c in m[0]), url or "")
    try:
        parts = urlsplit(url)
        host = parts.hostname
    except ValueError:
        return url
    if not host:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(capture_id: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record. A revisit names the record it repeats and holds no payload; the HTTP
    headers that both kinds keep still tell the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{NAME}{capture_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{NAME}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """WARC headers, the payload length that the HTTP headers give, and the payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(headers["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    length = re.search(rb"Content-Length: (\d+)", http)
    return headers, int(length[1]), payload


def _record_name(value: str) -> str:
    return value[1 + len(NAME) : -1]


def mark_repeats(pages: DataFrame, capture_id: str, payload: str, min_bytes: int) -> DataFrame:
    """Add ``refers_to``: the smallest capture id with an equal payload, or null for that capture
    itself and for payloads shorter than ``min_bytes``."""
    known = pages.withColumn("digest", F.sha1(F.col(payload).cast("binary")))
    first = known.groupBy("digest").agg(F.min(capture_id).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    marked = known.join(first, "digest", "left")
    repeats = ~F.col(capture_id).eqNullSafe(F.col("first")) & (F.octet_length(payload) >= min_bytes)
    return marked.withColumn("refers_to", F.when(repeats, F.col("first"))).drop("digest", "first")


def write_archive(pages: DataFrame, folder: str, capture_id: str = "page_id", url: str = "url", payload: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write every page as a WARC record below ``folder`` and return where each one lies.

    Of captures with equal payloads the one with the smallest id is a response and the others
    revisit it. A null payload or URL counts as empty. A repeated attempt of a task writes files
    of its own; only those of finished tasks are listed.
    """
    chosen = pages.select(
        F.col(capture_id).alias("capture_id"),
        F.coalesce(F.col(url).cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload"),
    )
    marked = mark_repeats(chosen, "capture_id", "payload", min_bytes)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = marked.select(F.coalesce(F.col("capture_id").cast("string"), F.lit("")).alias("capture_id"), "url", F.col("payload").cast("binary"), F.col("refers_to").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_folder(folder)
        out, path = None, ""
        for batch in batches:
            found = []
            for name, address, body, refers in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or out.tell() >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    path = f"captures-{uuid.uuid4().hex}.warc.gz"
                    fs.create_dir(base, recursive=True)
                    out = fs.open_output_stream(f"{base}/{path}", compression=None)
                squeeze = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                member = squeeze.compress(format_record(name, re.sub(r"[\r\n]+", " ", address), body, refers, date)) + squeeze.flush()
                found.append((name, f"{url_key(address)} {name}", path, out.tell(), len(member)))
                out.write(member)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["capture_id", "key", "file", "start", "length"])
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(run, RECORD), "captures")


@dataclass(frozen=True)
class CaptureIndex:
    """The index files with their first keys, in order: one entry per file that a task wrote."""

    folder: str
    files: tuple[tuple[str, str], ...]


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> CaptureIndex:
    """Sort captures by key into index files of compressed blocks, each with its directory."""
    spark = captures.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.select("key", "file", "start", "length").repartitionByRange(parts, "key").sortWithinPartitions("key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []
        directory: list[tuple[str, int, int]] = []
        fs, base = open_folder(folder)
        path, out = f"index-{uuid.uuid4().hex}", None

        def flush() -> None:
            block = zlib.compress("\n".join(lines).encode())
            directory.append((lines[0].split("\t")[0], out.tell(), len(block)))
            out.write(block)
            lines.clear()

        for batch in batches:
            if out is None and batch.num_rows:
                fs.create_dir(base, recursive=True)
                out = fs.open_output_stream(f"{base}/{path}.blocks", compression=None)
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append("\t".join(map(str, row)))
                if len(lines) == block_lines:
                    flush()
        if out is not None:
            if lines:
                flush()
            out.close()
            with fs.open_output_stream(f"{base}/{path}.directory", compression=None) as f:
                f.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([path])], ["first_key", "path"])

    # One row per index file, so as many as there are shuffle partitions at most.
    files = stored(ordered.mapInArrow(run, "first_key string, path string"), "index-files").collect()
    return CaptureIndex(folder, tuple(sorted((r.first_key, r.path) for r in files)))


class IndexReader:
    """Binary search in the index from one worker, with the last directory and block kept."""

    def __init__(self, index: CaptureIndex):
        self.fs, self.base = open_folder(index.folder)
        self.files, self.firsts = index.files, [k for k, _ in index.files]
        self.directory = lru_cache(maxsize=2)(self._directory)
        self.block = lru_cache(maxsize=2)(self._block)

    def _directory(self, path: str) -> tuple[list[str], list[list]]:
        with self.fs.open_input_stream(f"{self.base}/{path}.directory", compression=None) as f:
            rows = json.loads(f.read())
        return [r[0] for r in rows], rows

    def _block(self, path: str, start: int, length: int) -> tuple[list[str], list[list[str]]]:
        with self.fs.open_input_file(f"{self.base}/{path}.blocks") as f:
            rows = [line.split("\t") for line in zlib.decompress(f.read_at(length, start)).decode().split("\n")]
        return [r[0] for r in rows], rows

    def find(self, key: str) -> tuple[str, int, int] | None:
        """File, start and length of the capture with exactly this key."""
        at = bisect_right(self.firsts, key) - 1
        if at < 0:
            return None
        path = self.files[at][1]
        firsts, blocks = self.directory(path)
        _, start, length = blocks[bisect_right(firsts, key) - 1]
        keys, rows = self.block(path, start, length)
        i = bisect_left(keys, key)
        return (rows[i][1], int(rows[i][2]), int(rows[i][3])) if i < len(keys) and keys[i] == key else None


def find_captures(index: CaptureIndex, wanted: DataFrame, capture_id: str = "page_id", url: str = "url") -> DataFrame:
    """Look up captures by URL and id; those that the index does not hold are left out."""

    def key_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, urls = (c.to_pylist() for c in batch.columns)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f"{url_key(u)} {n}" for n, u in zip(names, urls)], pa.string())], ["capture_id", "key"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = IndexReader(index)
        for batch in batches:
            found = [(n, k, *at) for n, k in zip(*(c.to_pylist() for c in batch.columns)) if (at := reader.find(k))]
            columns = list(zip(*found)) or [()] * 5
            kinds = [pa.string()] * 3 + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["capture_id", "key", "file", "start", "length"])

    parts = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = wanted.select(F.coalesce(F.col(capture_id).cast("string"), F.lit("")).alias("capture_id"), F.coalesce(F.col(url).cast("string"), F.lit("")).alias("url"))
    keyed = chosen.mapInArrow(key_of, "capture_id string, key string")
    return keyed.repartitionByRange(parts, "key").sortWithinPartitions("key").mapInArrow(search, RECORD)


def read_captures(folder: str, found: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read records by their byte ranges: id, URL, record type, payload length and digest, what a
    revisit refers to, and the payload (null for revisits). The digest of a payload is computed
    from its bytes and has to equal the one in the record."""
    names = ["capture_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", *["payload"] * with_payload]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), *[pa.binary()] * with_payload]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_folder(folder)
        path, source = None, None
        for batch in batches:
            rows = []
            for file, start, length in zip(*(batch.column(c).to_pylist() for c in (0, 1, 2))):
                if file != path:
                    path, source = file, fs.open_input_file(f"{base}/{file}")
                headers, size, payload = parse_record(zlib.decompress(source.read_at(length, start), GZIP))
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                refers = headers.get("WARC-Refers-To")
                if refers is None and (len(payload) != size or payload_digest(payload) != digest):
                    raise ValueError(f"damaged record at {start} in {file}")
                row = [_record_name(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"], size, digest, refers and _record_name(refers)]
                rows.append([*row, *[payload if refers is None else None] * with_payload])
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    schema = "capture_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string" + ", payload binary" * with_payload
    parts = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = found.select("file", "start", "length").repartitionByRange(parts, "file", "start").sortWithinPartitions("file", "start")
    return near.mapInArrow(run, schema)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for one archive in the shared work folder."""
    return run_dir(spark, "archive")
