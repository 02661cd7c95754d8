"""Web archives (WARC 1.1, one gzip member per record) written and read by many tasks.

A gzip file of many members can be read from the middle: a task scans its byte
range for the three bytes that begin a member, takes a place as real only if
it decodes to the start of a record, and owns the records that begin within
its range.  A member that does not decode to its end is passed over.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimwright.llm.files import MAX_TASKS, new_file, open_input, open_output
from dimwright.session import materialize, scratch_path

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
READ_BYTES = 1 << 20
#: An archive is closed once it holds so many bytes.
ARCHIVE_BYTES = 1 << 30
#: Bytes of an archive that one task scans.
SPLIT_BYTES = 64 << 20
#: Payload bytes handed to Spark in one batch.
BATCH_BYTES = 8 << 20

FILES = "path string, length long, records long"
RECORDS = (
    "path string, offset long, record_type string, record_id string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_member(record_id: str, first_id: str | None, uri: str | None, payload: bytes, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit of ``first_id`` without it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if first_id is None else http
    fields = {"WARC-Type": "response" if first_id is None else "revisit", "WARC-Record-ID": f"<{record_id}>"}
    fields["WARC-Date"] = date
    if uri:
        fields["WARC-Target-URI"] = quote(uri, safe="!#$%&'()*+,/:;=?@[]~")
    if first_id is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{first_id}>"
    fields["WARC-Payload-Digest"] = f"sha1:{payload_digest(payload)}"
    fields["Content-Type"] = "application/http;msgtype=response"
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, prefix: str = "urn:page:", folder: str | None = None, min_bytes: int = 0, date: str | None = None
) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id long, url, html) and list the archives (path, length, records).

    Record ids are ``prefix`` and the page_id.  Of pages with equal html of at
    least ``min_bytes`` in UTF-8, the one with the smallest page_id is stored
    and the others refer to it; a null html is empty.  Rows without a
    page_id are stored in full and not referred to.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = folder or scratch_path(pages.sparkSession, "archives")
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    url = F.col("url").cast("string") if "url" in pages.columns else F.lit(None).cast("string")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Only digests, and of those only repeated ones, are joined; where they are few, no page is shuffled.
    repeated = rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
    repeated = materialize(
        repeated.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-pages"
    )
    known = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "first_id")

    def write(batches):
        file, path, size, records = None, None, 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if file is None:
                    path, size, records = new_file(folder, ".warc.gz"), 0, 0
                    file = open_output(path)
                number, first = row["page_id"], row["first_id"]
                again = None if number is None or first is None or first == number else f"{prefix}{first}"
                name = f"{prefix}{'unknown' if number is None else number}"
                member = record_member(name, again, row["url"], row["payload"], date)
                file.write(member)
                size, records = size + len(member), records + 1
                if size >= ARCHIVE_BYTES:
                    file.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "length": [size], "records": [records]})
                    file = None
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "length": [size], "records": [records]})

    return materialize(known.mapInArrow(write, FILES), "archive-list")


def members(file, start: int, end: int):
    """(offset, content) of every record whose gzip member begins in bytes ``start`` to ``end`` of a file."""
    file.seek(start)
    held, base, at = b"", start, start
    while at < end:
        found = held.find(MAGIC, at - base)
        if found < 0:
            at = max(at, base + len(held) - len(MAGIC) + 1)
            held, base = held[at - base :], at
            more = file.read(READ_BYTES)
            if not more:
                return
            held += more
            continue
        at = base + found
        if at >= end:
            return
        held, base = held[found:], at
        unpack, content, fed = zlib.decompressobj(31), [], 0
        head = b""
        try:
            while not unpack.eof and VERSION.startswith(head[: len(VERSION)]) | head.startswith(VERSION):
                if fed == len(held):
                    more = file.read(READ_BYTES)
                    if not more:
                        break
                    held += more
                content.append(unpack.decompress(held[fed:]))
                fed = len(held)
                if len(head) < len(VERSION):
                    head += content[-1][: len(VERSION)]
            whole = unpack.eof and head.startswith(VERSION)
        except zlib.error:
            whole = False
        if whole:
            yield at, b"".join(content)
            at += fed - len(unpack.unused_data)
        else:
            at += 1


def fields_of(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines)
    return {k.strip().lower().decode("utf-8", "replace"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def parse_record(content: bytes) -> tuple[dict, bytes]:
    """The columns of one record, and its payload (empty where the record has none)."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = fields_of(head.split(b"\r\n")[1:])
    length = fields.get("content-length", "")
    block = rest[: int(length)] if length.isdigit() else rest
    http: dict[str, str] = {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = fields_of(head.split(b"\r\n")[1:])
    kind = fields.get("warc-type")
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size = http.get("content-length", "")
    visited = kind == "revisit"
    return {
        "record_type": kind,
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": stated if visited else payload_digest(block),
        "payload_bytes": (int(size) if size.isdigit() else None) if visited else len(block),
    }, block


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES, with_payload: bool = False) -> DataFrame:
    """Every record of the archives in ``files`` (path, length), which tasks read in ranges of ``split_bytes``.

    Digest and size of a revisit are those of the page it stands for, as far
    as the record states them.  ``files`` may come from :func:`write_archives`
    or from Spark's ``binaryFile`` reader over any folder of archives.
    """
    schema = RECORDS + ", payload binary" * with_payload
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    ranges = files.where("length > 0").select("path", starts.alias("start"))
    # Each row stands for many megabytes, so none may be merged into one task with others by the size of the list.
    tasks = max(1, files.agg(F.coalesce(F.sum(F.ceil(F.col("length") / split_bytes)), F.lit(0))).first()[0])
    ranges = ranges.repartition(min(tasks, MAX_TASKS), "path", "start")
    names = [part.split()[0] for part in schema.split(", ")]

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        kinds = {"offset": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_pydict({n: pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names})

    def read(batches):
        rows, size = [], 0
        for batch in batches:
            for part in batch.to_pylist():
                with open_input(part["path"]) as file:
                    for offset, content in members(file, part["start"], part["start"] + split_bytes):
                        record, payload = parse_record(content)
                        rows.append({"path": part["path"], "offset": offset, "payload": payload} | record)
                        size += len(payload)
                        if not with_payload:
                            rows[-1]["payload"] = None
                        if size >= BATCH_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return ranges.mapInArrow(read, schema)
