"""Web archives (WARC 1.1) as seekable Zstandard files, and their reader.

Each task writes one file. Records are gathered into frames that can be decompressed
alone, and a seek table at the end of the file gives every frame's size. The index
maps a record to its file, frame and offset in the frame, so one record costs one
small read. Pages with equal payloads are stored once: the page with the largest id is
the response, and the others are revisits that name it.

A null payload is empty. Repeated rows with the largest id are all responses. Pages
without an id revisit those with one. An empty table gives no records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beanline.llm.runtime import new_shared_file, open_shared_file, reading_tasks
from beanline.session import stage_table, work_dir

FRAME_BYTES = 1 << 20
# Seekable format of Zstandard: a skippable frame with sizes, closed by this number.
SKIPPABLE, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def format_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record around an HTTP response; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {SAME_PAYLOAD}"] if revisit else []),
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, offset: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields, block, and where the next record starts."""
    end = data.index(b"\r\n\r\n", offset)
    version, *lines = data[offset:end].decode().split("\r\n")
    if version != "WARC/1.1":
        raise ValueError(f"no WARC record at byte {offset}")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    return fields, data[end + 4:end + 4 + size], end + 4 + size + 4


def write_archives(pages: DataFrame, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", key: str = "page_id",
                   url: str = "url", html: str = "html") -> tuple[str, DataFrame]:
    """Write all pages; returns the archive folder and the index ``key``, ``file``, ``frame``, ``offset``.

    Payloads shorter than ``least_bytes`` are always stored in full.
    """
    folder = work_dir(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("bigint").alias("id"), F.col(url).cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("copies"))
    originals = stage_table(shared.where("copies > 1").drop("copies"), "warc-originals")
    revisit = F.coalesce(~F.col("original").eqNullSafe(F.col("id")) & F.col("original").isNotNull(), F.lit(False))
    marked = rows.join(originals, "digest", "left").select("id", "url", "payload", "original", revisit.alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, sizes, frame, size = "", None, [], [], 0
        squeeze = zstandard.ZstdCompressor(level=3)

        def close_frame() -> None:
            nonlocal frame, size
            raw = b"".join(frame)
            packed = squeeze.compress(raw)
            out.write(packed)
            sizes.append((len(packed), len(raw)))
            frame, size = [], 0

        for batch in batches:
            places = []
            for page_id, address, body, original, again in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, out = new_shared_file(folder, "pages", ".warc.zst")
                places.append((len(sizes), size))
                frame.append(format_record(page_id, address, body, original, again, date))
                size += len(frame[-1])
                if size >= FRAME_BYTES:
                    close_frame()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([name] * len(places), pa.string()), pa.array([p[0] for p in places], pa.int32()), pa.array([p[1] for p in places], pa.int64())], ["id", "file", "frame", "offset"])
        if out is not None:
            if frame:
                close_frame()
            table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEK_TABLE)
            out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            out.close()

    index = stage_table(marked.mapInArrow(write, "id bigint, file string, frame int, offset bigint"), "warc-index")
    return folder, index.withColumnRenamed("id", key)


def frame_places(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the seek table at the end of the file."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEK_TABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * count)
    table, places, start = file.read(8 * count), [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        places.append((start, packed))
        start += packed
    return places


def read_frame(folder: str, name: str, frame: int) -> bytes:
    with open_shared_file(folder, name) as file:
        start, size = frame_places(file)[frame]
        file.seek(start)
        return zstandard.ZstdDecompressor().decompress(file.read(size))


def read_record(folder: str, name: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record by its place in the index."""
    return parse_record(read_frame(folder, name, frame), offset)[:2]


def _page(urn: str | None) -> int | None:
    name = urn[len("<urn:page:"):-1] if urn else "none"
    return None if name == "none" else int(name)


def read_archives(folder: str, index: DataFrame, key: str = "page_id") -> DataFrame:
    """Every record: ``key``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``payload``.

    The payload of a response is checked against its digest; revisits have none.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, frame in zip(*(c.to_pylist() for c in batch.columns)):
                data, offset, rows = read_frame(folder, name, frame), 0, []
                while offset < len(data):
                    fields, block, offset = parse_record(data, offset)
                    head, _, body = block.partition(b"\r\n\r\n")
                    length = int(head.rpartition(b"Content-Length: ")[2])
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                    if kind == "response" and (len(body) != length or base64.b32encode(hashlib.sha1(body).digest()).decode() != digest):
                        raise ValueError(f"damaged payload in {name}, frame {frame}")
                    rows.append((_page(fields["WARC-Record-ID"]), length, digest, kind, _page(fields.get("WARC-Refers-To")), body if kind == "response" else None))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    frames = index.select("file", "frame").distinct()
    frames = frames.repartition(reading_tasks(frames), "file", "frame")
    read_back = frames.mapInArrow(read, "id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary")
    return read_back.withColumnRenamed("id", key)
