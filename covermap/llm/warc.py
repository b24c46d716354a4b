"""WARC archives: a writer with one gzip member per record, and a sequential reader.

The reader inflates an archive piece by piece, takes each record's length from its header,
and checks its digests on the way. It never holds more than a piece of a record unless the
payloads are asked for. Archives lie in any folder that Arrow's file systems can open.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .storage import settled

#: Payloads of at least so many bytes are stored once.
LEAST_SHARED = 1_000
#: An archive is closed once it has this size.
ARCHIVE_BYTES = 1 << 30
PIECE = 1 << 18

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI or a plain local path."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def _sha1(digest) -> str:
    return "sha1:" + base64.b32encode(digest.digest()).decode()


def record_bytes(page_id: int | None, url: str, payload: bytes, refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """One uncompressed record: WARC header, HTTP header, and for responses the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if is_revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", "".join(url.split())),
        ("WARC-Payload-Digest", _sha1(hashlib.sha1(payload))),
        ("WARC-Block-Digest", _sha1(hashlib.sha1(block))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if is_revisit:
        fields[2:2] = [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); return the archives: path, records.

    Of the pages with equal payloads of ``least_shared`` bytes or more, the one with the
    largest page_id holds the payload and the others refer to it; smaller payloads are always
    stored. A null html is an empty payload. Each archive has a name of its own, and only
    those of completed tasks are returned, so a task that runs twice does no harm. Without
    ``folder`` a new one in the shared checkpoint folder is used.
    """
    folder = folder or scratch_path(pages.sparkSession, f"warc-{uuid.uuid4().hex}")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    plain = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    keyed = plain.withColumn("digest", F.when(F.octet_length("html") >= least_shared, F.sha1("html")))
    shared = keyed.where("digest IS NOT NULL").groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1 AND holder IS NOT NULL")
    rows = keyed.join(shared.drop("n"), "digest", "left").select("page_id", "url", "html", "holder")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        out, name, records, size = None, "", 0, 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([records], pa.int64())], ["path", "records"])

        for batch in batches:
            for k in range(batch.num_rows):
                page_id, url, html, holder = (batch.column(c)[k] for c in ("page_id", "url", "html", "holder"))
                page_id, holder = page_id.as_py(), holder.as_py()
                revisit = holder is not None and page_id != holder
                if out is None:
                    name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record_bytes(page_id, url.as_py(), html.as_py().encode(), holder, revisit, date)) + packer.flush()
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    return settled(rows.mapInArrow(write, "path string, records long"))


class _Member:
    """One gzip member of a stream, inflated as it is read."""

    def __init__(self, source, ahead: bytes):
        self.source, self.packed, self.plain = source, ahead, b""
        self.inflater = zlib.decompressobj(31)

    def more(self) -> bool:
        """Inflate another piece; False at the end of the member."""
        while not self.inflater.eof:
            packed = self.inflater.unconsumed_tail or self.packed or self.source.read(PIECE)
            self.packed = b""
            if not packed:
                raise EOFError("the archive ends within a record")
            piece = self.inflater.decompress(packed, PIECE)
            if piece:
                self.plain += piece
                return True
        return False

    def until(self, mark: bytes) -> bytes:
        while (at := self.plain.find(mark)) < 0:
            if not self.more():
                raise EOFError("a record ends within its header")
        found, self.plain = self.plain[:at], self.plain[at + len(mark) :]
        return found

    def pieces(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.plain and not self.more():
                raise EOFError("a record is shorter than its header says")
            piece, self.plain = self.plain[:size], self.plain[size:]
            size -= len(piece)
            yield piece


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(source, payloads: bool = False) -> Iterator[dict]:
    """The records of an open archive, in order.

    Each has type, record_id, refers_to, url, payload_bytes, payload_digest (hex), payload (if
    asked for) and problem: null, or what is wrong with it. After damage that hides where the
    next record begins, the rest of the archive is given up.
    """
    ahead = source.read(PIECE)
    while ahead:
        member, record = _Member(source, ahead), {"type": None, "problem": None}
        try:
            fields = _fields(member.until(b"\r\n\r\n"))
            record |= {"type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"), "url": fields.get("warc-target-uri")}
            length = int(fields["content-length"])
            http = member.until(b"\r\n\r\n") + b"\r\n\r\n"
            block, payload, held, seen = hashlib.sha1(http), hashlib.sha1(), [], 0
            for piece in member.pieces(length - len(http)):
                block.update(piece)
                payload.update(piece)
                seen += len(piece)
                if payloads:
                    held.append(piece)
            is_revisit = record["type"] == "revisit"
            stated = fields.get("warc-payload-digest", "sha1:")
            record |= {"payload_bytes": int(_fields(http)["content-length"]) if is_revisit else seen, "payload_digest": base64.b32decode(stated[5:]).hex(), "payload": b"".join(held) if payloads and not is_revisit else None}
            if _sha1(block) != fields.get("warc-block-digest") or not is_revisit and _sha1(payload) != stated:
                record["problem"] = "digest differs"
            while member.more():
                pass
            if member.plain != b"\r\n\r\n":
                record["problem"] = "length differs"
        except (EOFError, zlib.error, KeyError, ValueError) as error:
            yield record | {"problem": f"unreadable: {error}"}
            return
        yield record
        ahead = member.inflater.unused_data or source.read(PIECE)


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of all archives (rows with a path), one task per archive at best.

    Columns: page_id, record_type, refers_to, url, payload_bytes, payload_digest (hex SHA-1 of
    the full payload, for revisits too), payload (null unless asked for) and problem.
    """
    shape = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary, problem string"
    columns = ["page_id", "type", "refers_to", "url", "payload_bytes", "payload_digest", "payload", "problem"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.string()]

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits.lstrip("-").isdigit() else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], kind) for c, kind in zip(columns, kinds, strict=True)], [x.split()[0] for x in shape.split(", ")])

        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, inner = open_folder(path)
                with system.open_input_stream(inner, compression=None) as source:
                    rows, size = [], 0
                    for record in read_records(source, payloads):
                        rows.append(record | {"page_id": number(record.get("record_id")), "refers_to": number(record.get("refers_to"))})
                        size += len(record.get("payload") or b"") + 200
                        if size > 1 << 23:
                            yield batch_of(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

    count = max(archives.count(), 1)
    return archives.select("path").repartition(count).mapInArrow(read, shape)
