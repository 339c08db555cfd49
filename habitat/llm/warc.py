"""Web archives: writing pages as WARC records, and reading archives that may be damaged.

The reader checks each record.  Where a check fails it searches for the next
compressed member or version line that starts a sound record, goes on from
there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import time
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitat.llm.arrow import map_rows, slices
from habitat.llm.groups import join_to_groups
from habitat.session import checkpoint_dir

LEAST_REVISITED = 100  # bytes; smaller payloads are always stored
FEW = 500_000  # revisits, of 16 bytes each, that are sent to all tasks; more are joined by a shuffle
PER_FILE = 20_000  # records
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
PIECE = 1 << 16  # bytes that are decompressed at a time
EMPTY = gzip.compress(b"", mtime=0)
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def revisits(pages: DataFrame, key: str = "page_id", body: str = "html") -> DataFrame:
    """Rows (id, refers_to) of pages whose payload is already that of a page with a smaller key."""
    payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
    known = pages.where((F.octet_length(payload) >= LEAST_REVISITED) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.sha2(payload, 256).alias("digest")).checkpoint()
    first = known.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return join_to_groups(known, first, "digest", "n", known.count(), "id").where("refers_to < id").select(
        "id", "refers_to").distinct()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record.  A revisit keeps the HTTP header, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url:
        lines.insert(3, "WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html") -> None:
    """Write one record per page into archives of ``PER_FILE`` records under ``folder``.

    Of pages with equal payloads, the one with the smallest key is stored and the
    others refer to it.  A null payload is empty.
    """
    known = revisits(pages, key, body).checkpoint()
    if known.count() <= FEW:
        known = F.broadcast(known)
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), F.col(body).alias("body"))
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def work(batch: pa.RecordBatch):
        for part in slices(batch, 2):
            made = [record(i, u, (b or "").encode(), r, date) for i, u, b, r in zip(*part.to_pydict().values())]
            made = [(m + EMPTY if m[-1] else m)[:-1] for m in made]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()).view(pa.string())], ["value"])

    # A member ends with its size, whose last byte is zero below 16 MB; written
    # as the line separator, it lets the text writer put members side by side.
    # An empty member, which always ends with zero, follows a larger one.
    lines = map_rows(rows.join(known, "id", "left").select("id", "url", "body", "refers_to"), work, "value string")
    lines.write.option("lineSep", "\0").option("maxRecordsPerFile", PER_FILE).text(folder)


@dataclass
class Found:
    """A sound record, or a gap with what was wrong there."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes
    problem: str | None = None


def parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record at ``at``; ValueError if a check fails."""
    split = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or split < 0:
        raise ValueError("no record header")
    headers = {}
    for line in data[at:split].decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    if not length.isdigit():
        raise ValueError("no length")
    block = data[split + 4:split + 4 + int(length)]
    end = split + 8 + int(length)
    if len(block) < int(length) or data[end - 4:end] != b"\r\n\r\n":
        raise ValueError("wrong length")
    method, _, digest = headers.get("warc-block-digest", "").partition(":")
    if method == "sha256" and hashlib.sha256(block).hexdigest() != digest:
        raise ValueError("wrong digest")
    return headers, block, end


def inflate(data: bytes, at: int) -> tuple[bytes, int | None, str | None]:
    """Contents and end of the compressed member at ``at``; of a damaged one, what comes before the damage, and why."""
    member, parts, view, fed = zlib.decompressobj(31), [], memoryview(data), at
    try:
        while not member.eof and fed < len(data):
            parts.append(member.decompress(view[fed:fed + PIECE]))
            fed = min(fed + PIECE, len(data))
    except zlib.error as error:
        return b"".join(parts), None, str(error)
    if not member.eof:
        return b"".join(parts), None, "cut-off member"
    return b"".join(parts), fed - len(member.unused_data), None


def member_records(plain: bytes) -> tuple[list[tuple[dict[str, str], bytes]], str | None]:
    """The sound records among the contents of a member, and what is wrong with the first other one."""
    found, problem, at = [], None, 0
    while 0 <= at < len(plain):
        try:
            headers, block, at = parse(plain, at)
            found.append((headers, block))
        except ValueError as error:
            problem = problem or str(error)
            at = plain.find(VERSION, at + 1)
    return found, problem


def salvage(data: bytes) -> Iterator[Found]:
    """All sound records of an archive, in order, and the gaps between them.

    Records compressed together share the offset and length of their member.  If
    only some of them are sound, the member is reported as a gap too."""
    at, lost, problem = 0, None, ""
    while at < len(data):
        if data.startswith(MEMBER, at):
            plain, end, broken = inflate(data, at)
            records, failed = member_records(plain)
            failed = broken or failed
        else:
            try:
                headers, block, end = parse(data, at)
                records, failed = [(headers, block)], None
            except ValueError as error:
                records, end, failed = [], None, str(error)
        if end is None:
            following = START.search(data, at + 1)
            end = following.start() if following else len(data)
        if records and lost is not None:
            yield Found(lost, at - lost, {}, b"", problem)
            lost = None
        for headers, block in records:
            yield Found(at, end - at, headers, block)
        if failed and lost is None:
            lost, problem = at, failed
        at = end
    if lost is not None:
        yield Found(lost, len(data) - lost, {}, b"", problem)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record, and one per gap, where ``problem`` says what failed.

    Columns: path, offset, length (in the file), problem, page_id, record_type,
    url, refers_to, payload_bytes, payload_digest and, if asked for, payload.
    Archives may be plain or compressed, by record or in larger members.  Each is
    read whole by one task, so it should be cut at some hundred megabytes.
    """
    number = re.compile(r"<urn:page:(-?\d+)>")
    names = ["path", "offset", "length", "problem", "page_id", "record_type", "url", "refers_to",
             "payload_bytes", "payload_digest", *["payload"] * with_payload]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(),
             pa.int64(), pa.string(), *[pa.binary()] * with_payload]

    def row(path: str, x: Found) -> tuple:
        if x.problem:
            return (path, x.offset, x.length, x.problem, *[None] * (len(names) - 4))
        head, split, payload = x.block.partition(b"\r\n\r\n")
        if not x.headers.get("content-type", "").startswith("application/http") or not split:
            head, payload = b"", x.block
        page, refers = (number.match(x.headers.get(h, "")) for h in ("warc-record-id", "warc-refers-to"))
        kind, size, digest = x.headers.get("warc-type"), len(payload), hashlib.sha256(payload).hexdigest()
        if kind == "revisit":  # the payload is elsewhere; the headers describe it
            said = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            size, digest = said and int(said[1]), x.headers.get("warc-payload-digest", "").partition(":")[2]
        return (path, x.offset, x.length, None, page and int(page[1]), kind, x.headers.get("warc-target-uri"),
                refers and int(refers[1]), size, digest, *[payload] * with_payload)

    def work(batch: pa.RecordBatch):
        for path, content in zip(batch.column(0), batch.column(1)):
            rows, size = [], 0
            for x in salvage(content.as_py()):
                rows.append(row(path.as_py(), x))
                size += len(x.block) * with_payload
                if len(rows) == 10_000 or size > 16_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = ("path string, offset long, length long, problem string, page_id long, record_type string, url string, "
              "refers_to long, payload_bytes long, payload_digest string" + ", payload binary" * with_payload)
    return map_rows(spark.read.format("binaryFile").load(folder).select("path", "content"), work, schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Store pages as archives in the shared folder and return the index read back from them."""
    spark = pages.sparkSession
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(pages, folder)
    return read_archives(spark, folder)
