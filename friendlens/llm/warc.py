"""Web pages as WARC records in Zstandard archives that can be read from the middle.

An archive is a row of independent Zstandard frames, each holding some whole
records, and ends with the seek table of the seekable Zstandard format, so
common tools decompress it front to back.  Before the table stands an index,
in a frame that decoders skip, which maps record ids to a frame and to the
record's offset in it: one record costs one frame.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendlens.llm.binary_files import read_binary_files, write_binary_files
from friendlens.session import ship_package, work_dir

SEEK_MAGIC = bytes.fromhex("b1ea928f")
_TABLE_FRAME, _INDEX_FRAME = 0x184D2A5E, 0x184D2A50
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Archive:
    """An archive's bytes; ``record(id)`` decompresses only the frame it lies in."""

    def __init__(self, content: bytes):
        import zstandard

        self._zstd, self.content = zstandard, content
        frames, _, magic = struct.unpack("<IB4s", content[-9:])
        if magic != SEEK_MAGIC:
            raise ValueError("no seek table: not an archive, or cut short")
        table = len(content) - 9 - 8 * frames
        sizes = list(struct.iter_unpack("<II", content[table:-9]))
        self.frames, at = [], 0
        for packed, size in sizes:
            self.frames.append((at, packed, size))
            at += packed
        start, packed, _ = self.frames.pop()
        self.index = json.loads(zstandard.decompress(content[start + 8:start + packed]))

    def frame(self, number: int) -> bytes:
        start, packed, _ = self.frames[number]
        return self._zstd.decompress(self.content[start:start + packed])

    def record(self, record_id: int | None) -> bytes:
        for key, number, offset, length in self.index:
            if key == record_id:
                return self.frame(number)[offset:offset + length]
        raise KeyError(record_id)

    def records(self) -> Iterator[bytes]:
        current, data = -1, b""
        for _, number, offset, length in self.index:
            if number != current:
                current, data = number, self.frame(number)
            yield data[offset:offset + length]


class _ArchiveWriter:
    def __init__(self, frame_bytes: int):
        import zstandard

        self._compress = zstandard.ZstdCompressor(level=3).compress
        self._frame_bytes = frame_bytes
        self.frames: list[bytes] = []
        self.sizes: list[int] = []
        self.index: list[tuple[int | None, int, int, int]] = []
        self._open: list[bytes] = []
        self._size = 0
        self.packed = 0

    def add(self, record_id: int | None, record: bytes) -> None:
        self.index.append((record_id, len(self.frames), self._size, len(record)))
        self._open.append(record)
        self._size += len(record)
        if self._size >= self._frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        if self._open:
            self.frames.append(self._compress(b"".join(self._open)))
            self.sizes.append(self._size)
            self.packed += len(self.frames[-1])
            self._open, self._size = [], 0

    def finish(self) -> bytes:
        """The archive without the four bytes that close its seek table."""
        self._close_frame()
        index = self._compress(json.dumps(self.index).encode())
        frames = [*self.frames, struct.pack("<II", _INDEX_FRAME, len(index)) + index]
        table = b"".join(struct.pack("<II", len(f), n) for f, n in zip(frames, [*self.sizes, 0]))
        return b"".join([*frames, struct.pack("<II", _TABLE_FRAME, len(table) + 9), table,
                         struct.pack("<IB", len(frames), 0)])


def _record(page_id: int | None, url: str | None, html: str | None, digest: str,
            refers_to: int | None, date: str) -> bytes:
    payload = (html or "").encode()
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(
            c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode())
            for c in url))
    head.append(f"WARC-Payload-Digest: sha256:{digest}")
    if refers_to is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """The WARC headers, the HTTP headers and the payload of a record."""
    head, block = record.split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    return headers, http, payload


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100,
                   frame_bytes: int = 256 << 10, archive_bytes: int = 8 << 20,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for every page (page_id, url, html) below ``path``.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest page_id is a response and the others are revisits that
    refer to it.  A null html is an empty payload, a null url leaves out the
    target, a page without an id is always a response, and a row that occurs
    twice is written twice.  Payloads are compared by SHA-256.
    """
    work_dir(pages.sparkSession)
    ship_package(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    hashed = (pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes)
              .select("page_id", "digest").checkpoint())
    first = (hashed.groupBy("digest").agg(F.min("page_id").alias("refers_to"),
                                          F.count(F.lit(1)).alias("_n"))
             .where("_n > 1").drop("_n").checkpoint())
    revisits = (hashed.join(first, "digest").where(F.col("page_id") > F.col("refers_to"))
                .distinct())

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _ArchiveWriter(frame_bytes)
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "refers_to"))):
                values = [v.as_py() for v in row]
                writer.add(values[0], _record(*values, date))
                if writer.packed >= archive_bytes:
                    yield _one(writer.finish())
                    writer = _ArchiveWriter(frame_bytes)
        if writer.index:
            yield _one(writer.finish())

    write_binary_files(pages.join(revisits, ["page_id", "digest"], "left")
                       .select("page_id", "url", "html", "digest", "refers_to")
                       .mapInArrow(archives, "content binary"), path, SEEK_MAGIC)


def _one(content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """What every record of the archives says of its page; raises on a wrong digest."""
    ship_package(spark)
    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long")

    def number(urn: str | None) -> int | None:
        digits = (urn or "")[len("<urn:page:"):-1]
        return int(digits) if digits else None

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                out = []
                for record in Archive(content.as_py()).records():
                    warc, http, payload = parse_record(record)
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
                    if (warc["WARC-Type"] == "response"
                            and hashlib.sha256(payload).hexdigest() != digest):
                        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
                    out.append((number(warc["WARC-Record-ID"]),
                                int(http.rsplit(b"Content-Length: ", 1)[1]), digest,
                                warc["WARC-Type"], number(warc.get("WARC-Refers-To"))))
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), types)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return read_binary_files(spark, path).select("content").mapInArrow(rows, schema)
