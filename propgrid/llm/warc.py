"""WARC archives: one gzip member per record, repeated payloads as revisit records, and a sequential reader."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgrid.llm.tables import text_slices

ARCHIVE_BYTES = 16 << 20
CHUNK = 1 << 16
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("archive string, record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_bytes long, payload_digest string, intact boolean, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member. A revisit keeps the HTTP head only, and the payload's length in a field of its own."""
    revisit = refers_to is not None
    head = HTTP.format(len(payload)).encode()
    block = head if revisit else head + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", "".join((url or "").split())), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response"), ("X-Payload-Length", str(len(payload)))]
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields), f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 16 + zlib.MAX_WBITS)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def _archives(date: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch, texts in text_slices(batches, "html"):
            for page_id, url, refers_to, html in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)), texts):
                members.append(record(page_id, url, html.as_buffer().to_pybytes(), refers_to, date))
                size += len(members[-1])
                if size >= ARCHIVE_BYTES:
                    yield _archive(members)
                    members, size = [], 0
        if members:
            yield _archive(members)
    return run


def _archive(members: list[bytes]) -> pa.RecordBatch:
    # The writer ends the file with a zero byte. A member under 16 MB ends in one already; elsewhere it is padding.
    data = b"".join(members)
    return pa.RecordBatch.from_arrays([pa.array([data[:-1] if data[-1:] == b"\0" else data], pa.binary())], ["value"])


def write_archives(pages: DataFrame, folder: str, smallest_revisit: int = 0) -> None:
    """Write a record for each page (page_id, url, html) into archives of about 16 MB in a new folder.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, that with the smallest page_id is a response
    and the others revisit it. A null html is an empty payload. Repeated rows of the smallest page_id are all
    responses, as are pages of a group without any page_id. Spark's text writer stores bytes as they are, so archives
    reach any file system that Spark writes to, and only complete ones appear.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    firsts = (hashed.where(F.octet_length("html") >= smallest_revisit).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages"))
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (hashed.join(firsts, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
     .mapInArrow(_archives(date), "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder))


def read_members(data: memoryview) -> Iterator[bytes]:
    """Decompress gzip members one after another, in small steps; zero bytes between them are padding."""
    at = 0
    while at < len(data):
        if data[at] == 0:
            at += 1
            continue
        member, parts = zlib.decompressobj(16 + zlib.MAX_WBITS), []
        while not member.eof:
            if at >= len(data):
                raise ValueError("archive ends inside a record")
            chunk = data[at:at + CHUNK]
            parts.append(member.decompress(chunk))
            at += len(chunk) - len(member.unused_data)
        yield b"".join(parts)


def parse_record(data: bytes) -> tuple:
    """Frame a record by its content length and compare its payload with its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = int(fields["content-length"])
    if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} does not end where its length says")
    kind, block = fields["warc-type"], rest[:length]
    http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if http else block
    algorithm, _, given = fields.get("warc-payload-digest", "").rpartition(":")
    known = given and algorithm.lower() in ("", "sha1")
    size, digest, intact = len(payload), given or payload_digest(payload), payload_digest(payload) == given if known else None
    if kind == "revisit":
        size, digest, intact, payload = fields.get("x-payload-length"), given or None, True, None
    return (_page(fields.get("warc-record-id")), kind, fields.get("warc-target-uri") or None,
            _page(fields.get("warc-refers-to")), size and int(size), digest, intact, payload)


def _page(name: str | None) -> str | None:
    """The page_id in a record's name; other names stay as they are."""
    page = (name or "").removeprefix("<urn:page:")
    return (page if page == name else page.removesuffix(">")) or None


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read every record of the archives in a folder; ``intact`` tells whether the payload matches its digest.

    An archive that is cut off or misframed raises an error. Revisits have no payload of their own. Records of all types
    are read: for requests and responses over HTTP the payload follows the head, for others it is the whole block. Without
    a SHA-1 digest of the payload, ``intact`` is null.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()),
                            ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])
        for batch in batches:
            for path, content in zip(*batch.columns):
                rows, size = [], 0
                for data in read_members(memoryview(content.as_buffer())):
                    row = parse_record(data)
                    rows.append((path.as_py(), *row[:-1], row[-1] if with_payload else None))
                    size += len(data) if with_payload else 500
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                         schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                     schema=schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(run, RECORD_SCHEMA)
