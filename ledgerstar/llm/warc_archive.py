"""Zstandard-compressed WARC archives: one frame per record, one dictionary per file.

A file starts with a skippable frame that holds the dictionary; every record is a frame
of its own, so that a reader can start at any of them.  Archives are written to and read
from any file system that Arrow knows, by the tasks themselves.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.texts import sliced
from ledgerstar.session import stored

#: Magic numbers of a dictionary's skippable frame and of a zstandard frame.
DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, 0xFD2FB528
#: The dictionary is trained on this many pages at most, and on this much of each.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 500, 8_000, 64 << 10
READ_BYTES = 64 << 10
#: An archive is closed once it has this many compressed bytes.
ARCHIVE_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """A response record, or a revisit record that keeps only the response's headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    head += [f"WARC-Target-URI: {' '.join(url.split())}"] if url else []
    head += [f"Page-ID: {page_id}"] if page_id is not None else []
    head += [f"WARC-Profile: {REVISIT_PROFILE}", f"Refers-To-Page-ID: {refers_to}"] if revisit else []
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(plain: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA``; a record whose header, lengths or digest don't
    hold raises ValueError."""
    head, found, rest = plain.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not found or not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {plain[:40]!r}")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = int(fields.get("content-length", -1))
    if length < 0 or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"a record of {len(rest) - 4} bytes declares {length}")
    http, found, payload = rest[:length].partition(b"\r\n\r\n")
    sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    if not found or len(sizes) != 1:
        raise ValueError("a record without one HTTP content length")
    declared, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
    if revisit and payload or not revisit and (len(payload) != int(sizes[0]) or digest(payload) != declared):
        raise ValueError("a payload that differs from its length or digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("page-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": number("refers-to-page-id"),
        "payload_bytes": int(sizes[0]),
        "payload_digest": declared,
        "payload": None if revisit else payload,
    }


def read_archive(file: io.RawIOBase) -> Iterator[dict]:
    """The records of one archive, a frame at a time."""
    pending, dictionary = file.read(READ_BYTES), None
    if len(pending) >= 8 and struct.unpack("<I", pending[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", pending[4:8])[0]
        while len(pending) < 8 + size:
            more = file.read(READ_BYTES)
            if not more:
                raise ValueError("an archive that ends inside its dictionary")
            pending += more
        content, pending = pending[8 : 8 + size], pending[8 + size :]
        if struct.unpack("<I", content[:4])[0] == ZSTD_FRAME:
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while pending := pending or file.read(READ_BYTES):
        frame, plain = decompressor.decompressobj(), []
        while not frame.eof:
            if not (pending := pending or file.read(READ_BYTES)):
                raise ValueError("an archive that ends inside a record")
            plain.append(frame.decompress(pending))
            pending = frame.unused_data if frame.eof else b""
        yield parse_record(b"".join(plain))


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of pages; empty if they are too few for one."""
    rows = pages.select(F.substring("html", 1, SAMPLE_CHARS).alias("part")).where("part <> ''").limit(SAMPLE_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r["part"].encode() for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _first_pages(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``sha, first``: the smallest page_id of each payload that several pages have."""
    sizes = pages.where(F.octet_length("body") >= least_bytes).groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    return stored(sizes.where("n > 1").select("sha", "first"), "first_pages")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``; null html is an
    empty page) to archives in ``folder``, an absolute path or URI that all executors
    reach; returns the ``path`` and ``records`` of each archive.

    Of pages with equal payloads of at least ``least_bytes`` that with the smallest
    page_id becomes a response, others revisits of it; repeated rows of that page are
    responses too, rows without page_id revisits if any equal page has one.  Only listed
    archives count: a task that was repeated may leave another.
    """
    content = train_dictionary(pages)
    bodies = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("body")).withColumn("sha", F.sha1("body"))
    joined = bodies.join(_first_pages(bodies, least_bytes), "sha", "left").select("page_id", "url", "first", "body")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        dictionary = zstandard.ZstdCompressionDict(content) if content else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=True)
        files.create_dir(base)
        out, path, count = None, "", 0
        for batch in sliced(batches, "body"):
            for page_id, url, first, body in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None:
                    path, count = f"{base}/{uuid.uuid4().hex}.warc.zst", 0
                    out = files.open_output_stream(path, compression=None)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content if content else b"")
                out.write(compressor.compress(record(page_id, url, body.encode(), first, first is not None and page_id != first)))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return stored(joined.mapInArrow(run, "path string, records long"), "archives")


def read_archives(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """All records of the archives that ``write_archives`` listed, as ``RECORD_SCHEMA``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            rows, size = [], 0
            with files.open_input_stream(path, compression=None) as file:
                for row in read_archive(file):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size > 8 << 20 or len(rows) >= 5_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=target)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=target)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    count = max(1, archives.count())
    return archives.select("path").repartition(count).mapInArrow(run, RECORD_SCHEMA)
