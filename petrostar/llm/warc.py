"""Web archives: write pages as WARC records, find and read them by an index.

Writing gives an index row per record: archive file, offset, length, URL and
payload digest.  A later job selects rows of the index, and only those byte
ranges are read; ranges that lie close together are fetched in one request.

Each record is a gzip member of its own, so it can be read alone, and the
archives are ordinary ``.warc.gz`` files.  A payload that another page already
has is stored once: the other records are revisits of the first.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.llm.tables import read_table, write_and_reread
from petrostar.session import fresh_dir

# Shorter payloads are stored again: a revisit record would save nothing.
MIN_SHARED_BYTES = 100
ARCHIVE_BYTES = 1 << 30
# Reads are joined across gaps up to this size, into requests up to that size.
READ_GAP, READ_BYTES = 1 << 16, 1 << 23
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "page_id BIGINT, url STRING, digest STRING, archive STRING, offset BIGINT, length BIGINT"
RECORD_SCHEMA = ("page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, digest STRING, "
                 "payload_bytes BIGINT, payload BINARY")
_KINDS = {"BIGINT": pa.int64(), "STRING": pa.string(), "BINARY": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [column.split() for column in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, _KINDS[kind]) for c, (_, kind) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder``, a local path or a URI, and the path on it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """One WARC record; ``refers_to`` makes it a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        # A header value is one line.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORD_SCHEMA``; a revisit has no payload of its own."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind, refers_to = headers["WARC-Type"], headers.get("WARC-Refers-To")
    return (_page_id(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), kind,
            _page_id(refers_to) if refers_to else None, headers["WARC-Payload-Digest"].removeprefix("sha256:"),
            size, payload if kind == "response" else None)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives under the new ``folder``.

    Returns their index, stored at ``<folder>/index``.  Of pages with equal
    payloads of ``MIN_SHARED_BYTES`` or more, the one with the smallest id is
    stored as a response (as is any repeated row of it); the others, also any
    without an id, revisit it.  A null html is an empty payload.  Other columns
    are ignored.  A task that is run again writes new files; the index names
    only files of tasks that were completed.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    shared = F.octet_length("payload") >= MIN_SHARED_BYTES
    firsts = (records.where(shared).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first"))
    marked = records.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        store.create_dir(f"{root}/archives", recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, body, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"archives/pages-{uuid.uuid4().hex}.warc.gz", 0
                    # The records are compressed one by one; the file is not.
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = gzip.compress(build_record(page_id, url, body, digest, first, date), 6, mtime=0)
                out.write(member)
                rows.append((page_id, url, digest, name, at, len(member)))
                at += len(member)
            yield _batch(rows, INDEX_SCHEMA)
        if out is not None:
            out.close()

    return write_and_reread(marked.mapInArrow(write, INDEX_SCHEMA), f"{folder}/index")


def joined_ranges(rows: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[int]]]:
    """Join sorted (archive, offset, length) ranges that lie close together:
    archive, start, end and the positions in ``rows`` of those it covers."""
    archive, start, end, members = None, 0, 0, []
    for i, (name, offset, length) in enumerate(rows):
        stop = offset + length
        if members and (name != archive or offset - end > READ_GAP or stop - start > READ_BYTES):
            yield archive, start, end, members
            members = []
        if not members:
            archive, start, end = name, offset, stop
        end = max(end, stop)
        members.append(i)
    if members:
        yield archive, start, end, members


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that rows of an index point to, read from ``folder``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            for archive, start, end, members in joined_ranges(rows):
                with store.open_input_file(f"{root}/{archive}") as f:
                    data = f.read_at(end - start, start)
                cut = (data[rows[i][1] - start:rows[i][1] - start + rows[i][2]] for i in members)
                yield _batch([parse_record(gzip.decompress(c)) for c in cut], RECORD_SCHEMA)

    order = ("archive", "offset")
    return (selected.select("archive", "offset", "length").repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(read, RECORD_SCHEMA))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages``, read every record back and describe it."""
    folder = fresh_dir(spark, "web-archive")
    records = read_records(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
    # A revisit's record states the length and digest of the payload it shares.
    own = F.col("record_type") == "response"
    return records.select(
        "page_id", F.when(own, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(own, F.sha2("payload", 256)).otherwise(F.col("digest")).alias("payload_digest"), "record_type", "refers_to")
