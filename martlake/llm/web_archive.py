"""Web archive files (WARC) of pages, written and read as a table of chunks.

Payloads may be larger than a task's memory should hold.  Writing compresses
them piece by piece; reading gives rows of ``(record_id, chunk_no)`` with the
digest of all bytes up to the chunk, so that no record is ever held as a whole.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from martlake.llm.batches import slices
from martlake.session import ship_package

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
GZIP = 31  # zlib's window bits for a gzip member
PAGE = "urn:page:"
URL_SIGNS = "%/:=&?~#+!$,;'@()*[]"
INDEX = "file string, offset long, length long, page_id long"
CHUNKS = pa.schema([
    ("record_id", pa.string()), ("chunk_no", pa.int64()), ("record_type", pa.string()), ("url", pa.string()),
    ("refers_to", pa.string()), ("data", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()),
    ("last", pa.bool_()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def head(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def record_parts(page: int, first: int, url: str | None, digest: str, payload: memoryview, date: str) -> Iterator[bytes]:
    """A record piece by piece: a response, or a revisit if ``first``, the page with the same payload, is another."""
    http = head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = first != page
    yield head("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{PAGE}{page}>", "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=URL_SIGNS) if url else None, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{PAGE}{first}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else len(payload))})
    yield http
    if not revisit:
        for at in range(0, len(payload), CHUNK_BYTES):
            yield payload[at:at + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, level: int = 4) -> DataFrame:
    """Write a record for each row of ``pages(page_id, url, html)`` to compressed files in ``folder``.

    Of pages with the same payload of at least ``min_revisit_bytes``, the one
    with the smallest id is stored and the others only refer to it.  A null
    ``html`` is an empty payload; rows with a null id are left out.

    Returns the index of :data:`INDEX`.  Each attempt of a task writes a file of
    its own and only the index names the valid ones, so save it and read the
    records through it.
    """
    ship_package(pages.sparkSession)
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("payload"), F.sha1(html).alias("digest"))
    shared = pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset, path = None, 0, f"{folder}/{uuid.uuid4().hex}.warc.gz"
        for batch in slices(batches, "payload"):
            if out is None:
                store, place = fs.FileSystem.from_uri(path)
                store.create_dir(place.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(place, compression=None)
            ends = []
            for page, url, payload, digest, first in zip(*(batch.column(c) for c in (
                    "page_id", "url", "payload", "digest", "first_id"))):
                packer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
                name = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                length, page = 0, page.as_py()
                for part in record_parts(page, first.as_py(), url.as_py(), name, memoryview(payload.as_buffer()), date):
                    length += out.write(packer.compress(part))
                length += out.write(packer.flush())
                ends.append((path, offset, length, page))
                offset += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*ends), (pa.string(), *[pa.int64()] * 3))],
                ["file", "offset", "length", "page_id"])
        if out is not None:
            out.close()

    return pages.join(shared, "digest", "left").withColumn("first_id", F.coalesce("first_id", "page_id")).mapInArrow(
        run, INDEX)


def unpacked(file, offset: int, length: int) -> Iterator[bytes]:
    """The bytes of one compressed record, at most CHUNK_BYTES at a time."""
    unpacker = zlib.decompressobj(GZIP)
    for at in range(offset, offset + length, CHUNK_BYTES):
        data = file.read_at(min(CHUNK_BYTES, offset + length - at), at)
        while data:
            yield unpacker.decompress(data, CHUNK_BYTES)
            data = unpacker.unconsumed_tail
    while rest := unpacker.decompress(b"", CHUNK_BYTES):
        yield rest


def fields_of(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def record_chunks(parts: Iterator[bytes]) -> Iterator[dict]:
    """The rows of one record."""
    data, heads = b"", []
    while len(heads) < 2:  # those of the record and of the response
        while (end := data.find(b"\r\n\r\n")) < 0:
            data += next(parts)
        heads.append((fields_of(data[:end]), end + 4))
        data = data[end + 4:]
    (record, _), (http, size) = heads
    row = {
        "record_id": record["WARC-Record-ID"][1:-1], "record_type": record["WARC-Type"],
        "url": record.get("WARC-Target-URI"), "refers_to": record.get("WARC-Refers-To", "<>")[1:-1] or None,
        "payload_bytes": int(http["Content-Length"]), "payload_digest": record["WARC-Payload-Digest"].partition(":")[2]}
    left, digest, done, number = int(record["Content-Length"]) - size, hashlib.sha1(), 0, 0
    while True:
        while len(data) < min(left, CHUNK_BYTES):
            data += next(parts)
        chunk, data = data[:min(left, CHUNK_BYTES)], data[min(left, CHUNK_BYTES):]
        digest.update(chunk)
        left, done = left - len(chunk), done + len(chunk)
        yield row | {"chunk_no": number, "data": chunk, "bytes_so_far": done, "last": not left,
                     "digest_so_far": base64.b32encode(digest.digest()).decode()}
        number += 1
        if not left:
            return


def read_archive(index: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunks of the records that ``index(file, offset, length, ...)`` names.

    One row for each megabyte of payload, one at least: ``record_id``,
    ``chunk_no`` (from 0), ``record_type``, ``url``, ``refers_to``, ``data``,
    ``bytes_so_far``, ``digest_so_far`` (SHA-1 in base 32), ``last``, and the
    ``payload_bytes`` and ``payload_digest`` that the record states.  A revisit
    has one chunk without data.  ``with_data=False`` leaves ``data`` null.
    """
    ship_package(index.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, name, file = [], 0, None, None
        for batch in batches:
            for path, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if path != name:
                    store, place = fs.FileSystem.from_uri(path)
                    file, name = store.open_input_file(place), path
                for row in record_chunks(unpacked(file, offset, length)):
                    rows.append(row if with_data else row | {"data": None})
                    held += 500 + len(rows[-1]["data"] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, CHUNKS)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    return index.select("file", "offset", "length").mapInArrow(
        run, "record_id string, chunk_no long, record_type string, url string, refers_to string, data binary, "
             "bytes_so_far long, digest_so_far string, last boolean, payload_bytes long, payload_digest string")


def archived_pages(index: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of each record, read from the files.

    Size and digest of a response are those of the bytes read; a revisit has
    none and states those of the payload it refers to.
    """
    ends = read_archive(index, with_data=False).where("last")
    read, page = F.col("record_type") == "response", lambda c: F.substring(c, len(PAGE) + 1, 20).cast("long")
    return ends.select(
        page(F.col("record_id")).alias("page_id"),
        F.when(read, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(read, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page(F.col("refers_to")).alias("refers_to"))
