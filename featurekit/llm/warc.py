"""WARC archives: write pages as records, read records back.

Every record is one gzip member, so an archive can be cut between records and
read from the start without an index.  A page whose payload an earlier page
already holds becomes a ``revisit`` record: headers without payload.

Archives are written through Spark's text writer, which puts raw bytes on any
file system that Spark reaches but closes each row with a separator.  The
separator is the zero byte that ends a member anyway: the last byte of its
length field, zero below 16 MiB.  A longer record is followed by a small
``metadata`` record in the same row, which readers pass over.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.sources.tables import read_table
from featurekit.storage import run_folder

# Payloads shorter than this are stored again rather than referred to.
MIN_REVISIT_BYTES = 100

# Records per archive file.
ARCHIVE_RECORDS = 10_000

# Compressed bytes fed to the decompressor at a time.
READ_BYTES = 64 << 10

# Payload bytes after which a reader hands on what it has.
BATCH_BYTES = 8 << 20

COMPRESSION = 4

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_ARROW = pa.schema(
    [(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _member(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as one gzip member."""
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + f"Content-Length: {len(block)}\r\n\r\n"
    packer = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8")) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def pack_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record with its payload, or a revisit that refers to one."""
    # Blanks and control characters would end a header line early.
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or "")
    headers = [
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Payload-Length", str(len(payload))),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    if refers_to:
        headers += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", _SAME_PAYLOAD)]
    member = _member(headers, _HTTP_HEAD if refers_to else _HTTP_HEAD + payload)
    if member[-1]:
        about = [("WARC-Type", "metadata"), ("WARC-Record-ID", f"<{record_id}:about>"), ("WARC-Date", date)]
        member += _member([*about, ("WARC-Refers-To", f"<{record_id}>")], b"")
    return member


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives in ``folder``.

    The payload is the page in UTF-8, empty for a null page.  Of pages with
    equal payloads of at least ``MIN_REVISIT_BYTES``, the smallest ``page_id``
    is the response and the others revisit it; copies of that very row are
    responses too.  A page without id never serves as the response of others
    that have one.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", body.alias("payload"), F.sha2(body, 256).alias("digest"))
    first = (
        rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first_page")
    )
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("none")))
    same = F.col("first_page").isNull() | F.col("page_id").eqNullSafe(F.col("first_page"))
    records = rows.join(first, "digest", "left").select(
        urn(F.col("page_id")).alias("record_id"),
        "url",
        "payload",
        "digest",
        F.when(~same, urn(F.col("first_page"))).alias("refers_to"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                columns = [c.to_pylist() for c in batch.slice(at, 500).columns]
                members = [pack_record(*row, date)[:-1] for row in zip(*columns)]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    members = records.mapInArrow(pack, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder)


class RecordReader:
    """Reads the records of one archive in order, decompressing as it goes."""

    def __init__(self, data: memoryview, name: str = ""):
        self.data, self.at, self.name = data, 0, name

    def _fail(self, what: str) -> None:
        raise ValueError(f"{self.name}: {what} near byte {self.at}")

    def _member(self) -> Iterator[bytes]:
        """Decompressed pieces of the member at the current position."""
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            piece = self.data[self.at : self.at + READ_BYTES]
            if not piece:
                self._fail("the archive ends inside a record")
            self.at += len(piece)
            yield unpacker.decompress(piece)
        self.at -= len(unpacker.unused_data)

    def __iter__(self) -> Iterator[tuple[dict[str, str], bytes]]:
        """(headers with lower-case names, block) of each record."""
        while self.at < len(self.data):
            head = bytearray()
            pieces = self._member()
            while (end := head.find(b"\r\n\r\n")) < 0:
                piece = next(pieces, None)
                if piece is None:
                    self._fail("a record has no end of headers")
                head += piece
            version, *lines = head[:end].decode("utf-8").split("\r\n")
            headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
            if not version.startswith("WARC/") or not headers.get("content-length", "").isdigit():
                self._fail("not a WARC record")
            length = int(headers["content-length"])
            block = head[end + 4 :]
            for piece in pieces:
                block += piece
                if len(block) > length + 4:
                    self._fail("a record is longer than its Content-Length")
            if len(block) != length + 4 or not block.endswith(b"\r\n\r\n"):
                self._fail("a record does not match its Content-Length")
            yield headers, bytes(memoryview(block)[:length])


def read_records(data: memoryview, name: str = "") -> Iterator[tuple]:
    """Response and revisit records as rows of ``RECORD_SCHEMA``.  The payload
    of a response is checked against its digest."""
    bare = lambda uri: uri.strip("<>") if uri else None
    for headers, block in RecordReader(data, name):
        kind = headers.get("warc-type")
        if kind not in ("response", "revisit"):
            continue
        digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
        payload, length = None, int(headers.get("payload-length", 0))
        if kind == "response":
            payload = block[block.find(b"\r\n\r\n") + 4 :]
            length, found = len(payload), hashlib.sha256(payload).hexdigest()
            if found != digest:
                raise ValueError(f"{name}: the payload of {headers.get('warc-record-id')} does not match its digest")
        record_id, refers_to = bare(headers.get("warc-record-id")), bare(headers.get("warc-refers-to"))
        yield record_id, kind, headers.get("warc-target-uri"), refers_to, digest, length, payload


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All response and revisit records of the archives in ``folder``.

    An archive that is cut short, misframed or fails a digest stops the job
    with its name.  ``payloads=False`` checks payloads without returning them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                for row in read_records(memoryview(content.as_buffer()), name.as_py()):
                    rows.append(row if payloads else (*row[:-1], None))
                    size += 500 + len(rows[-1][-1] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives in a new folder and read them back: one row
    per page with its payload's size and digest, and what it revisits."""
    spark = pages.sparkSession
    folder = f"{run_folder(spark, 'warc')}/archives"
    write_archives(pages, folder)
    page = lambda c: F.expr(f"try_cast(substr({c}, {len('urn:page:') + 1}) AS BIGINT)")
    return read_archives(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``pages`` through WARC archives and back."""
    return archive_pages(read_table(spark, sf_dir, "pages"))
