"""Web archives packed in ZIP files: written in parallel, read back by byte ranges.

Each ZIP file stores, without further compression, one member of WARC records
(every record is its own gzip stream) and one index of their offsets.  The reader
takes a file's central directory, finds where the two members lie, and reads
single records straight from the archive.  Archives that other tools packed have no such
index; their records are read from front to back.  Files are opened through Arrow's file
systems, so a path may be a shared folder or an object store.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm import textbytes as tb
from railpulse.session import work_root

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.csv"
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 8 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_CONTROLS = {c: None for c in [*range(32), 127]}

# Sizes and signatures from the ZIP format's own description.
_END, _END64_AT, _END64, _ENTRY, _LOCAL = (
    b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02", b"PK\x03\x04")
_IN_ZIP64 = 0xFFFFFFFF


# -- writing -------------------------------------------------------------------


def _record(page: str, url: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """One WARC record; with ``original`` set, a revisit that leaves the payload out."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if original else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = {"WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": date,
            "WARC-Target-URI": (url or f"urn:page:{page}").translate(_NO_CONTROLS),
            "WARC-Payload-Digest": f"sha1:{digest}"}
    if original:
        head |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": _REVISIT_PROFILE}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _write_archive(folder: str, records: Iterator[bytes], archive_bytes: int) -> dict:
    """Writes records until the archive is full or they end; returns its name and count."""
    system, path = arrow_fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.zip"
    index, size = [], 0
    with system.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
        with archive.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
            for record in records:
                packed = gzip.compress(record, 1, mtime=0)
                member.write(packed)
                index.append(f"{size},{len(packed)}\n")
                size += len(packed)
                if size >= archive_bytes:
                    break
        archive.writestr(zipfile.ZipInfo(INDEX), "".join(index))
    return {"archive": [f"{folder}/{name}"], "records": [len(index)]}


def find_revisits(pages: DataFrame, least_bytes: int = 1000, id_col: str = "page_id",
                  payload: str = "html") -> DataFrame:
    """``(id, refers_to)`` of every page whose payload a page with a larger id repeats.

    Payloads under ``least_bytes`` are never matched.  Only digests are shuffled.
    """
    digests = (pages.where(F.octet_length(payload) >= least_bytes)
               .select(F.col(id_col).alias("id"), F.sha1(F.col(payload).cast("binary"))
                       .alias("digest")))
    last = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n"))
    return digests.join(last.where("n > 1"), "digest").where("id < refers_to").select(
        "id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url: str = "url",
                   payload: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes one record per page below ``folder``; returns ``(archive, records)`` per file.

    An archive is full once its records take ``archive_bytes``; the next page starts
    another.  A null payload is empty.  The result is checkpointed, and only files it names
    count: what a lost or repeated task left behind is never read.
    """
    work_root(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = (pages.select(F.col(id_col).cast("string").alias("page"), F.col(url).alias("url"),
                         F.coalesce(payload, F.lit("")).cast("binary").alias("payload"), id_col)
            .join(find_revisits(pages, id_col=id_col, payload=payload)
                  .withColumnRenamed("id", id_col), id_col, "left")
            .select("page", "url", "payload", F.col("refers_to").cast("string")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(*(value.as_py() for value in row), date)
                   for batch in batches for row in zip(*batch.columns, strict=True))
        for first in records:
            # A chain leaves the records open for the next archive; a generator would close them.
            rest = itertools.chain([first], records)
            yield pa.RecordBatch.from_pydict(_write_archive(folder, rest, archive_bytes))

    tb.share_package(pages)
    return rows.mapInArrow(write, "archive string, records long").checkpoint()


# -- reading -------------------------------------------------------------------


def _zip64_sizes(extra: bytes, stored: list[int]) -> list[int]:
    """Replaces the sizes that did not fit in an entry by those of its ZIP64 field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if value == _IN_ZIP64 else value for value in stored]
        at += 4 + size
    return stored


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes lie in an open ZIP file: name to (offset, size)."""
    total = file.size()
    tail_at = max(0, total - (1 << 16) - 22)
    tail = file.read_at(total - tail_at, tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    size, at = struct.unpack_from("<II", tail, end + 12)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == _END64_AT:
        wide = file.read_at(56, struct.unpack_from("<Q", tail, locator + 8)[0])
        if wide[:4] != _END64:
            raise ValueError("broken ZIP file: its ZIP64 end record is missing")
        size, at = struct.unpack_from("<QQ", wide, 40)
    directory, found, at = file.read_at(size, at), {}, 0
    while directory[at:at + 4] == _ENTRY:
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, name, extra, note = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        label = directory[at + 46:at + 46 + name].decode()
        more = directory[at + 46 + name:at + 46 + name + extra]
        full, packed, header = _zip64_sizes(more, [full, packed, header])
        if method == zipfile.ZIP_STORED:
            local = file.read_at(30, header)
            if local[:4] != _LOCAL:
                raise ValueError(f"broken ZIP file: {label} has no header")
            found[label] = (header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at += 46 + name + extra + note
    return found


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _name(record_id: str) -> str:
    return record_id.strip("<>").removeprefix("urn:page:")


def _sha1(digest: str) -> str | None:
    """A digest header's SHA-1 in hexadecimal, from base 32 or 16; null for other methods."""
    method, _, value = digest.partition(":")
    if method.lower() != "sha1" or len(value) not in (32, 40):
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def _parse(head: dict[str, str], block: bytes) -> dict:
    kind = head["warc-type"]
    http, payload = {}, block
    if head.get("content-type", "").startswith("application/http"):
        lines, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(lines)
    stated, size = _sha1(head.get("warc-payload-digest", "")), len(payload)
    if kind == "revisit":
        payload, digest = None, stated
        size = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    else:
        digest = hashlib.sha1(payload).hexdigest()
        # With a transfer encoding, tools differ in whether the digest covers it.
        if stated not in (None, digest) and "transfer-encoding" not in http:
            raise ValueError(f"record {head['warc-record-id']} is damaged: its digest differs")
    original = head.get("warc-refers-to") if kind == "revisit" else None
    url = head.get("warc-target-uri")
    return {"page": _name(head["warc-record-id"]), "record_type": kind,
            "url": url and url.strip("<>"), "payload": payload, "payload_bytes": size,
            "payload_digest": digest, "refers_to": original and _name(original)}


class _Part(io.RawIOBase):
    """A byte range of an open file as a file of its own."""

    def __init__(self, file: pa.NativeFile, offset: int, size: int):
        self._file, self._at, self._end = file, offset, offset + size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self._file.read_at(min(len(buffer), self._end - self._at), self._at)
        buffer[:len(data)] = data
        self._at += len(data)
        return len(data)


def _walk(records: io.BufferedIOBase) -> Iterator[dict]:
    """Records from front to back, each by the length that its header states."""
    while line := records.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError("broken archive: a record does not start where the last one ends")
            continue
        head = [line.rstrip(b"\r\n")]
        while line := records.readline().rstrip(b"\r\n"):
            head.append(line)
        fields = _fields(b"\r\n".join(head))
        size = int(fields["content-length"])
        block = records.read(size)
        if len(block) < size:
            raise ValueError(f"broken archive: record {fields['warc-record-id']} is cut short")
        yield _parse(fields, block)


def _read_indexed(file: pa.NativeFile, base: int, ranges: list[tuple[int, int]]) -> Iterator[dict]:
    """Records at the given ranges, in reads of neighbouring ones."""
    while ranges:
        first = ranges[0][0]
        near = 1
        while near < len(ranges) and sum(ranges[near]) - first <= READ_BYTES:
            near += 1
        data = file.read_at(sum(ranges[near - 1]) - first, base + first)
        for start, length in ranges[:near]:
            head, _, rest = gzip.decompress(data[start - first:start - first + length]).partition(b"\r\n\r\n")
            fields = _fields(head)
            yield _parse(fields, rest[:int(fields["content-length"])])
        ranges = ranges[near:]


def _read_records(archive: str) -> Iterator[dict]:
    """All records of an archive: by this module's index, or without it from front to back."""
    system, path = arrow_fs.FileSystem.from_uri(archive)
    with system.open_input_file(path) as file:
        found = members(file)
        if RECORDS in found and INDEX in found:
            offset, size = found[INDEX]
            lines = file.read_at(size, offset).split()
            yield from _read_indexed(file, found[RECORDS][0],
                                     [tuple(map(int, line.split(b","))) for line in lines])
            return
        names = sorted(name for name in found if name.endswith((".warc", ".warc.gz")))
        if not names:
            raise ValueError(f"{archive} holds no WARC file that is stored without compression")
        for name in names:
            part = io.BufferedReader(_Part(file, *found[name]), 1 << 20)
            yield from _walk(gzip.GzipFile(fileobj=part) if name.endswith(".gz") else part)


def read_archives(archives: DataFrame, column: str = "archive") -> DataFrame:
    """One row per record: ``page``, ``record_type``, ``url``, ``payload`` (null for a
    revisit), ``payload_bytes`` and ``payload_digest`` of the full payload, ``refers_to``.

    Archives of other tools may hold several WARC files and any type of record.  ``page`` is then
    the record's id, and what a record does not state is null.
    """
    schema = ("page string, record_type string, url string, payload binary, payload_bytes long, "
              "payload_digest string, refers_to string")
    kinds = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                       for name, kind in (field.split() for field in schema.split(", "))])

    def columns(rows: list[dict]) -> dict:
        batch = pa.RecordBatch.from_pylist(rows, kinds)
        return dict(zip(kinds.names, batch.columns, strict=True))

    def read(batch: pa.RecordBatch) -> Iterator[dict]:
        for archive in batch.column(0).to_pylist():
            rows, size = [], 0
            for record in _read_records(archive):
                rows.append(record)
                size += len(record["payload"] or b"")
                if size >= READ_BYTES:
                    yield columns(rows)
                    rows, size = [], 0
            if rows:
                yield columns(rows)

    return tb.map_batches(archives.select(column), schema, read)
