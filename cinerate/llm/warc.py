"""Write web pages to WARC archives, and read archives back even if parts of them are damaged.

Every record is a gzip member of its own. Pages with equal payloads are stored once; the
others refer to it. The reader checks each record's framing, checksum and digests. After
a failed check it searches for the next valid member or version line, goes on from there,
and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import binascii
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.session import materialize

GZIP = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.\d\r\n")
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.\d\r\n")
CHUNK = 1 << 14
HEADER_BYTES = 1 << 20
BATCH_BYTES = 1 << 24
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY = pa.schema([
    ("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("problem", pa.string()),
    ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
ENTRY_SQL = ("file string, start bigint, end bigint, problem string, record_type string, record_id string, "
             "target_uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary")


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    parts = urlparse(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), path.removeprefix("file:").replace("//", "/")
    return fs.FileSystem.from_uri(path)


# ---------------------------------------------------------------- writing


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One response record, or a revisit record if the payload is stored under the page ``refers_to``."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Date": date,
              "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              # line breaks and other control characters would end the field
              "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
              "WARC-Payload-Digest": _digest(payload), "WARC-Block-Digest": _digest(block),
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 1000) -> int:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record below ``folder``; returns their number.

    A null ``html`` is an empty payload. Of pages with equal payloads of at least
    ``min_bytes`` bytes, the one of the largest page_id holds the payload, and the others
    become revisit records; rows that repeat its page_id hold it too. Each task writes one
    file under a name that depends on the task alone, and puts it in place complete, so a
    repeated task leaves no second copy. Other columns are left out.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"),
                        F.unhex(F.sha1(html)).alias("digest"))
    # small payloads are all stored; a null digest keeps them out of the join
    rows = rows.withColumn("digest", F.when(F.col("size") >= min_bytes, F.col("digest")))
    shared = materialize(rows.where(F.col("digest").isNotNull()).groupBy("digest", "size")
                         .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
                         .where(F.col("n") > 1).drop("n"), "shared-payloads")
    marked = rows.join(shared, ["digest", "size"], "left").select(
        "page_id", "url", "html", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        system, path = _file_system(folder)
        system.create_dir(path)
        name = f"part-{context.partitionId():06d}.warc.gz"
        draft, n = f"{path}/_{name}-{context.taskAttemptId()}", 0
        with system.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for page_id, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    out.write(gzip.compress(record(page_id, url, text.encode(), refers_to, date), 6, mtime=0))
                    n += 1
        system.move(draft, f"{path}/{name}")
        yield pa.record_batch({"n": pa.array([n], pa.int64())})

    return marked.mapInArrow(write, "n bigint").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


# ---------------------------------------------------------------- reading


class Damaged(ValueError):
    """A failed check; ``end`` tells where the record ends if its framing is intact."""

    def __init__(self, problem: str, end: int | None = None):
        super().__init__(problem)
        self.end = end


def _hex_digest(text: str | None) -> str | None:
    """A labelled SHA-1 digest, in base 32 or 16, as bare lower-case hex; None for other kinds."""
    kind, _, value = (text or "").partition(":")
    if kind.lower() != "sha1":
        return None
    try:
        return base64.b32decode(value.upper()).hex() if len(value) == 32 else bytes.fromhex(value).hex()
    except (ValueError, binascii.Error) as error:
        raise Damaged("unreadable digest") from error


def _number(text: str | None) -> int | None:
    return int(text) if text and text.isascii() and text.isdigit() else None


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(file: BinaryIO, at: int) -> tuple[dict, int]:
    """The record that starts at ``at`` with its version line, checked, and where it ends."""
    file.seek(at)
    head = b""
    while (stop := head.find(b"\r\n\r\n")) < 0:
        more = file.read(CHUNK)
        if not more or len(head) > HEADER_BYTES:
            raise Damaged("header without an end")
        head += more
        if not VERSION.match(head):
            raise Damaged("no version line")
    fields = _fields(head[:stop])
    first, *others = head[:stop].split(b"\r\n")[1:] or [b""]
    named = [line.partition(b":") for line in (first, *(o for o in others if not o.startswith((b" ", b"\t"))))]
    once = [name.lower() for name, _, _ in named if name.lower() != b"warc-concurrent-to"]
    if len(set(once)) < len(once) or not all(colon for _, colon, _ in named) or first[:1].isspace():
        raise Damaged("header runs into another")
    size = _number(fields.get("content-length"))
    if size is None:
        raise Damaged("no length")
    file.seek(at + stop + 4)
    block, tail = file.read(size), file.read(4)
    if len(block) < size or tail != b"\r\n\r\n":
        raise Damaged("wrong length or cut off")
    end = at + stop + 4 + size + 4
    payload, http = block, {}
    if fields.get("content-type", "").startswith("application/http"):
        lines, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(lines)
    revisit = fields.get("warc-type") == "revisit"
    stated = _hex_digest(fields.get("warc-payload-digest"))
    digest = stated if revisit else hashlib.sha1(payload).hexdigest()
    of_block = _hex_digest(fields.get("warc-block-digest"))
    if (stated or digest) != digest or (of_block and hashlib.sha1(block).hexdigest() != of_block):
        raise Damaged("wrong digest", end)
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "payload_bytes": _number(http.get("content-length")) if revisit else len(payload),
            "payload_digest": digest, "payload": None if revisit else payload}, end


def read_member(file: BinaryIO, at: int) -> tuple[bytes, int]:
    """The content of the gzip member that starts at ``at``, and where it ends."""
    file.seek(at)
    unzip, parts, end = zlib.decompressobj(31), [], at
    while not unzip.eof:
        chunk = file.read(CHUNK)
        if not chunk:
            raise Damaged("member cut off")
        try:
            parts.append(unzip.decompress(chunk))
        except zlib.error as error:
            raise Damaged("damaged member") from error
        end += len(chunk)
    return b"".join(parts), end - len(unzip.unused_data)


def next_start(file: BinaryIO, at: int) -> int | None:
    """Where the next gzip member or version line may start, from ``at`` on."""
    file.seek(at)
    window = b""
    while chunk := file.read(1 << 20):
        window += chunk
        if found := START.search(window):
            return at + found.start()
        at += max(0, len(window) - 16)
        window = window[-16:]
    return None


def salvage(file: BinaryIO) -> Iterator[dict]:
    """All intact records of an archive, compressed or not, and the gaps between them, in order.

    A gap has a ``problem`` instead of a record's fields. Records inside one gzip member
    have the member's ``start`` and ``end``.
    """
    size = file.seek(0, io.SEEK_END)
    at, gap, problem = 0, None, ""
    while at is not None and at < size:
        try:
            file.seek(at)
            if file.read(len(GZIP)) == GZIP:
                content, end = read_member(file, at)
                found = list(salvage(io.BytesIO(content))) if content else []
                if content and not any(entry.get("record_type") for entry in found):
                    raise Damaged(found[0]["problem"], end)
                found = [entry | {"start": at, "end": end} for entry in found]
            else:
                entry, end = read_record(file, at)
                found = [entry | {"start": at, "end": end}]
        except Damaged as damage:
            if gap is None:
                gap, problem = at, str(damage)
            at = damage.end or next_start(file, at + 1)
            continue
        if gap is not None:
            yield {"start": gap, "end": at, "problem": problem}
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield {"start": gap, "end": size, "problem": problem}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records in the WARC files below ``folder``, and one row for each damaged stretch of bytes.

    Returns file, start and end (bytes), problem (null for records), record_type,
    record_id, target_uri, refers_to, payload_bytes, payload_digest (SHA-1 in hex) and
    payload. A revisit record has the size and digest of the payload that it refers to,
    and no payload. Files are read piece by piece; a record must fit a task's memory.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            system, inner = _file_system(path)
            entries, held = [], 0
            with system.open_input_file(inner) as file:
                for entry in salvage(file):
                    entries.append(entry | {"file": path})
                    held += len(entry.get("payload") or b"")
                    if held > BATCH_BYTES or len(entries) >= 10_000:
                        yield pa.RecordBatch.from_pylist(entries, ENTRY)
                        entries, held = [], 0
            yield pa.RecordBatch.from_pylist(entries, ENTRY)

    # a few files in a task would leave cores idle: deal them out one by one
    return files.repartition(max(1, files.count()), "path").mapInArrow(read, ENTRY_SQL)
