"""Web archives with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own, so one record can
be read by its byte range.  The index sorts captures by a key that starts with the
reversed host.  Its lines are compressed in blocks, and each index file has a sparse
directory of its blocks' first keys.  A lookup finds the file, then the block, by
binary search, and reads only that block and then only that record.

Archives and index are written through the file system that the folder's URI names,
under file names that no other task uses.  Only files of tasks that finished are
listed, so a lost or repeated task leaves nothing that is read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.session import cut_lineage, scratch_path

# Payloads below this many bytes are stored again instead of being referred to.
LEAST_REVISIT = 100
BLOCK_LINES = 1000
ARCHIVE_BYTES = 1_000_000_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """The URL with its host's parts reversed, so that captures of a site lie together."""
    host = F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    rest = F.regexp_replace(url, "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    key = F.concat(F.array_join(F.reverse(F.split(F.lower(host), "\\.")), ","), F.lit(")"), rest)
    return F.regexp_replace(F.coalesce(key, F.lit("")), "[\\x00-\\x20]", "+")


def _capture_key() -> Column:
    return F.concat_ws(" ", url_key(F.col("url")), F.coalesce(F.col("page_id").cast("string"), F.lit("-")))


def warc_record(page_id: object, url: str | None, payload: bytes, digest: str, first: object, date: str) -> bytes:
    """One response record, or a revisit record if ``first`` names an earlier page with this payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}"]
    if first is not None:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{first}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Headers, payload size as sent, and payload (empty for a revisit)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """The store and path of ``uri``, which may use Spark's names for S3 and mounted stores."""
    known = re.sub(r"^s3[an]://", "s3://", re.sub(r"^dbfs:/+", "file:///dbfs/", uri))
    try:
        return FileSystem.from_uri(known)
    except pa.ArrowInvalid as error:
        raise ValueError(f"archives can't be written to {uri}; name a folder in HDFS, S3, GCS or a shared file system") from error


class _Output:
    """A new file in a folder; ``put`` appends one gzip member and returns its offset and size."""

    def __init__(self, folder: str, ending: str):
        files, path = _file_system(folder)
        files.create_dir(path)
        self.name, self.size = f"{uuid.uuid4().hex}{ending}", 0
        self.stream = files.open_output_stream(f"{path}/{self.name}", compression=None)

    def put(self, data: bytes) -> tuple[int, int]:
        member, at = gzip.compress(data, 5), self.size
        self.stream.write(member)
        self.size += len(member)
        return at, len(member)


@lru_cache(maxsize=64)
def _opened(uri: str):
    files, path = _file_system(uri)
    return files.open_input_file(path)


def read_range(uri: str, offset: int, size: int) -> bytes:
    """The gzip member at ``offset``, read without the rest of the file."""
    return gzip.decompress(_opened(uri).read_at(size, offset))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a record; returns key, page_id, file, offset and size of each.

    Of equal payloads of at least ``LEAST_REVISIT`` bytes, the page with the smallest
    page_id is stored and the others refer to it.  A null page has an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    repeated = (pages.where(F.octet_length("html") >= LEAST_REVISIT).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    rows = pages.join(repeated, "digest", "left").select(
        _capture_key().alias("key"), "page_id", "url", "html", "digest", refers.alias("first"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            places = []
            for page_id, url, text, digest, first in zip(*(batch.column(c).to_pylist() for c in (
                    "page_id", "url", "html", "digest", "first"))):
                if out is None or out.size > ARCHIVE_BYTES:
                    if out:
                        out.stream.close()
                    out = _Output(f"{folder}/archive", ".warc.gz")
                places.append((out.name, *out.put(warc_record(page_id, url, text.encode(), digest, first, date))))
            name, offset, size = zip(*places) if places else ((),) * 3
            yield pa.record_batch([batch.column("key"), pa.array(name, pa.string()), pa.array(offset, pa.int64()),
                                   pa.array(size, pa.int64())], names=["key", "file", "offset", "size"])
        if out:
            out.stream.close()

    return cut_lineage(rows.mapInArrow(written, "key string, file string, offset long, size long"))


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the sorted captures in compressed blocks; returns (first key, file) of each index file in order."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, lines, directory = None, [], []

        def flush() -> None:
            offset, size = out.put("\n".join(lines).encode())
            directory.append(f"{lines[0].split('\t')[0]}\t{offset}\t{size}")
            lines.clear()

        for batch in batches:
            out = out or _Output(f"{folder}/index", ".cdx.gz")
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                lines.append("\t".join(map(str, row)))
                if len(lines) == BLOCK_LINES:
                    flush()
        if out and (lines or directory):
            if lines:
                flush()
            offset, size = out.put("\n".join(directory).encode())
            out.stream.close()
            yield pa.record_batch([[directory[0].split("\t")[0]], [out.name], [offset], [size]],
                                  names=["first", "file", "offset", "size"])

    ordered = captures.select("key", "file", "offset", "size").repartitionByRange("key").sortWithinPartitions("key")
    # One row for each index file: as many as there are partitions.
    files = cut_lineage(ordered.mapInArrow(written, "first string, file string, offset long, size long")).collect()
    return sorted((row["first"], f"{folder}/index/{row['file']}", row["offset"], row["size"]) for row in files)


@lru_cache(maxsize=8)
def _directory(file: str, offset: int, size: int) -> tuple[list[str], list[tuple[int, int]]]:
    rows = [line.split("\t") for line in read_range(file, offset, size).decode().split("\n")]
    return [row[0] for row in rows], [(int(row[1]), int(row[2])) for row in rows]


@lru_cache(maxsize=8)
def _block(file: str, offset: int, size: int) -> dict[str, tuple[str, int, int]]:
    rows = (line.split("\t") for line in read_range(file, offset, size).decode().split("\n"))
    return {key: (archive, int(at), int(length)) for key, archive, at, length in rows}


def find_capture(key: str, index: list[tuple], folder: str) -> bytes | None:
    """The record stored under ``key``, by binary search over files, then blocks."""
    at = bisect_right(index, key, key=lambda entry: entry[0]) - 1
    if at < 0:
        return None
    keys, blocks = _directory(*index[at][1:])
    found = _block(index[at][1], *blocks[max(0, bisect_right(keys, key) - 1)]).get(key)
    return found and read_range(f"{folder}/archive/{found[0]}", *found[1:])


def read_captures(wanted: DataFrame, index: list[tuple], folder: str) -> DataFrame:
    """Look up each (page_id, url) of ``wanted`` and read its record back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to; the
    last four are null where there is no such capture.  A stored payload that
    doesn't have its recorded digest raises an error.
    """
    kind = wanted.schema["page_id"].dataType.simpleString()
    shared = wanted.sparkSession.sparkContext.broadcast(index)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key in batch.column("key").to_pylist():
                record = find_capture(key, shared.value, folder)
                if record is None:
                    rows.append((None,) * 4)
                    continue
                headers, size, payload = parse_record(record)
                digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                if headers["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise OSError(f"damaged record {key}")
                refers = headers.get("WARC-Refers-To", "")[len("<urn:page:"):-1] or None
                rows.append((size, digest, headers["WARC-Type"], refers))
            size, digest, record_type, refers = zip(*rows) if rows else ((),) * 4
            yield pa.record_batch([batch.column("page_id"), pa.array(size, pa.int64()), pa.array(digest, pa.string()),
                                   pa.array(record_type, pa.string()), pa.array(refers, pa.string())],
                                  names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    # In key order, so that a task reads each index block once.  The number of tasks is given, since the few
    # bytes of a key don't tell how long its record takes.
    tasks = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = wanted.select("page_id", _capture_key().alias("key")).repartitionByRange(tasks, "key").sortWithinPartitions("key")
    return keys.mapInArrow(read, f"page_id {kind}, payload_bytes long, payload_digest string, record_type string, "
                                 "refers_to string").withColumn("refers_to", F.col("refers_to").cast(kind))


def archive_and_read(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive and index ``pages`` under ``folder`` (else a new one in the shared folder), then read all back."""
    folder = folder or scratch_path(pages.sparkSession, "web-archive")
    index = write_index(write_archives(pages, folder), folder)
    return read_captures(pages.select("page_id", "url"), index, folder)
