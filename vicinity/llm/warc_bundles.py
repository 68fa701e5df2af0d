"""WARC archives in seekable Zstandard bundles.

Pages are written as WARC records.  Each archive file groups its records into
independent Zstandard frames and ends with a seek table: a skippable frame
that lists the compressed and uncompressed size of every frame, so any frame
can be found and read without the others.  An index maps record identifiers to
(file, frame, offset inside the frame).

Pages with equal payloads are stored once: the one with the smallest page id
is a ``response``, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.session import cut_lineage, scratch_path, ship_package

#: Uncompressed bytes after which a frame is closed.
FRAME_BYTES = 1 << 20

#: Numbers of the seekable format: the skippable frame that holds the seek
#: table, and the mark that ends the file.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ENTRY = struct.Struct("<II")

RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "record_id string, file string, frame int, at long, size long"
RECORD_SCHEMA = (
    "page_id string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to string, payload binary"
)
RECORD_COLUMNS = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]


class BundleWriter:
    """Appends records to an open file, frame by frame, then the seek table."""

    def __init__(self, out: BinaryIO, frame_bytes: int = FRAME_BYTES) -> None:
        self._out = out
        self._frame_bytes = frame_bytes
        self._pending = bytearray()
        self._frames: list[tuple[int, int]] = []
        self._compressor = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append one record; returns its frame and its offset inside that frame."""
        if len(self._pending) >= self._frame_bytes:
            self._close_frame()
        place = len(self._frames), len(self._pending)
        self._pending += record
        return place

    def _close_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(bytes(self._pending))
            self._out.write(frame)
            self._frames.append((len(frame), len(self._pending)))
            self._pending.clear()

    def finish(self) -> None:
        self._close_frame()
        table = b"".join(ENTRY.pack(*sizes) for sizes in self._frames)
        table += FOOTER.pack(len(self._frames), 0, SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class BundleReader:
    """Reads single frames of a bundle through its seek table."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        end = source.seek(0, 2)
        source.seek(end - FOOTER.size)
        frames, flags, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end with a plain seek table")
        source.seek(end - FOOTER.size - frames * ENTRY.size)
        sizes = list(ENTRY.iter_unpack(source.read(frames * ENTRY.size)))
        self._spans = []
        start = 0
        for packed, plain in sizes:
            self._spans.append((start, packed, plain))
            start += packed
        self._last: tuple[int, bytes] = (-1, b"")

    def frame(self, number: int) -> bytes:
        if self._last[0] != number:
            start, packed, plain = self._spans[number]
            self._source.seek(start)
            data = zstandard.ZstdDecompressor().decompress(self._source.read(packed), plain)
            self._last = (number, data)
        return self._last[1]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: str | None) -> str:
    return RECORD_ID + ("" if page_id is None else page_id)


def page_record(
    page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str
) -> bytes:
    """One WARC record: a response, or with ``refers_to`` a revisit.

    ``date`` is when the record was made, in UTC to the second.  A revisit keeps the HTTP headers and leaves the payload out.
    """
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http + payload if refers_to is None else http
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id(page_id)}>",
        f"WARC-Date: {date}",
        # A line break inside a URL would start a new header.
        f"WARC-Target-URI: {''.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers.append(f"WARC-Profile: {REVISIT_PROFILE}")
        headers.append(f"WARC-Refers-To: <{record_id(refers_to)}>")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""

    def fields(head: bytes) -> dict[str, str]:
        lines = head.decode().split("\r\n")[1:]
        return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    block = rest[: int(warc["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return warc, fields(http), payload


def describe_record(record: bytes) -> tuple[str | None, str, int, str, str | None, bytes | None]:
    """What ``RECORD_COLUMNS`` names, of one record."""

    def page_of(reference: str) -> str | None:
        return reference.strip("<>").removeprefix(RECORD_ID) or None

    warc, http, payload = parse_record(record)
    page = page_of(warc["warc-record-id"])
    if warc["warc-type"] == "response":
        return page, "response", len(payload), payload_digest(payload), None, payload
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    first = page_of(warc["warc-refers-to"])
    return page, "revisit", int(http["content-length"]), digest, first, None


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest page id with the same payload.

    It is null for pages that keep their payload: the first of each group of
    equal payloads, and all payloads under ``least_bytes`` bytes.  Rows that
    repeat the smallest id of a group all keep theirs.  A null html is an empty
    payload; a page without an id never is the one referred to unless no page
    of the group has an id, and then each keeps its payload.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", "html").withColumn(
        "_key", F.when(F.octet_length(payload) >= least_bytes, F.sha2(payload, 256))
    )
    shared = (
        keyed.groupBy("_key")
        .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1 AND _key IS NOT NULL AND _first IS NOT NULL")
        .drop("_n")
    )
    first = F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    return keyed.join(shared, "_key", "left").select(
        "page_id", "url", "html", first.alias("refers_to")
    )


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page under ``folder``, one file for each task; returns the index.

    ``pages`` comes from :func:`find_revisits`.  The index has the columns of
    ``INDEX_SCHEMA`` and is stored before it is returned: it names the files of
    successful tasks only, so what a lost task left behind is never read.
    """
    ship_package(pages.sparkSession)
    # One date for all records, so a task that runs again writes the same ones.
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path = f"{base}/{uuid.uuid4().hex}.warc.zst"
        with store.open_output_stream(path, compression=None) as out:
            bundle = BundleWriter(out)
            for batch in chain([first], batches):
                rows = []
                for page in batch.astype(object).where(batch.notna(), None).itertuples():
                    record = page_record(
                        page.page_id, page.url, (page.html or "").encode(), page.refers_to, date
                    )
                    frame, at = bundle.add(record)
                    rows.append((record_id(page.page_id), path, frame, at, len(record)))
                yield pd.DataFrame(rows, columns=["record_id", "file", "frame", "at", "size"])
            bundle.finish()

    whole = pages.select(
        F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string")
    )
    return cut_lineage(whole.mapInPandas(run, INDEX_SCHEMA))


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` names back from the archives under ``folder``.

    Columns: page_id, record_type, payload_bytes, payload_digest, refers_to and
    payload (null for revisits).  Size and digest of a response are taken from
    the payload read, those of a revisit from its headers.
    """
    ship_package(index.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        opened, source, bundle = None, None, None
        for batch in batches:
            rows = []
            for entry in batch.itertuples():
                if entry.file != opened:
                    if source is not None:
                        source.close()
                    opened, source = entry.file, store.open_input_file(entry.file)
                    bundle = BundleReader(source)
                frame = bundle.frame(entry.frame)
                rows.append(describe_record(frame[entry.at : entry.at + entry.size]))
            yield pd.DataFrame(rows, columns=RECORD_COLUMNS)
        if source is not None:
            source.close()

    return index.mapInPandas(run, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` under ``folder`` and read every record back.

    Payloads of ``least_bytes`` bytes or more are stored once for each group of
    equal ones.  Nulls count as empty, repeated rows are records of their own,
    other columns are not read, and an empty table writes no file.
    """
    index = write_bundles(find_revisits(pages, least_bytes), folder)
    return read_bundles(index, folder)


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all of ``pages`` in the shared folder; one row per record read back."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    kind = pages.schema["page_id"].dataType
    return archive_pages(pages, scratch_path(spark, "warc")).select(
        F.col("page_id").cast(kind),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind),
    )
