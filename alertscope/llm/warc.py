"""Web archives (WARC) packed in ZIP files: written by Spark tasks, read back record by record.

A package holds three stored, uncompressed members: `archive/data.warc.gz`, the
records, each its own gzip member; `indexes/index.cdxj`, one line per record
with its offset and length; and `datapackage.json`. The reader finds the
members through the ZIP directory (ZIP64 included), then the records through
the index, and unpacks just the bytes of each record.

Packages are written with Spark's text writer, one row per file, so any
storage that Spark can write will do. The line end that the writer appends is
declared as the package's one-byte comment.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.sources.tables import new_run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"

PAGE_ID = "urn:page:"

#: Signatures of the ZIP structures: local header, directory entry, its end, and the ZIP64 end and locator.
LOCAL, ENTRY, END, END64, LOCATOR64 = (struct.pack("<I", x) for x in (0x04034B50, 0x02014B50, 0x06054B50, 0x06064B50, 0x07064B50))

_MANY, _LARGE = 0xFFFF, 0xFFFFFFFF


class Member(NamedTuple):
    """Where a stored member's bytes lie in its package."""

    start: int
    size: int


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str, payload: bytes, original: int | None) -> bytes:
    """One gzipped WARC record; with `original`, a revisit of that page's record, without the payload."""
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{page_id}>",
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": str(len(payload)),
    }
    if original is not None:
        head |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{PAGE_ID}{original}>",
        }
        payload = b""
    head["Content-Length"] = str(len(payload))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + payload + b"\r\n\r\n", 1, mtime=0)


def read_record(packed: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the payload of one gzipped record."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def zip_package(members: dict[str, bytes], zip64: bool = False) -> bytes:
    """A ZIP file of stored members whose comment is one byte that the caller appends."""
    out, directory = bytearray(), bytearray()
    for name, data in members.items():
        at, crc, label = len(out), zlib.crc32(data), name.encode()
        large = zip64 or max(at, len(data)) >= _LARGE
        sizes = struct.pack("<HHQQ", 1, 16, len(data), len(data)) if large else b""
        extra = struct.pack("<HHQQQ", 1, 24, len(data), len(data), at) if large else b""
        size = _LARGE if large else len(data)
        common = struct.pack("<HHHHIIIH", 0, 0, 0, 0x21, crc, size, size, len(label))
        out += LOCAL + struct.pack("<H", 45) + common + struct.pack("<H", len(sizes)) + label + sizes + data
        directory += ENTRY + struct.pack("<HH", 45, 45) + common
        directory += struct.pack("<HHHHII", len(extra), 0, 0, 0, 0, _LARGE if large else at) + label + extra
    at, count = len(out), len(members)
    out += directory
    if zip64 or at >= _LARGE:
        end = len(out)
        out += END64 + struct.pack("<QHHIIQQQQ", 44, 45, 45, 0, 0, count, count, len(directory), at)
        out += LOCATOR64 + struct.pack("<IQI", 0, end, 1)
        count, size, at = _MANY, _LARGE, _LARGE
    else:
        size = len(directory)
    return bytes(out + END + struct.pack("<HHHHIIH", 0, 0, count, count, size, at, 1))


def zip_members(package: memoryview) -> dict[str, Member]:
    """Name to place of all stored members, from the directory at the end of a ZIP or ZIP64 file."""
    tail = bytes(package[-(22 + 0xFFFF) :])
    end = len(package) - len(tail) + tail.rindex(END)
    count, size, at = struct.unpack_from("<HII", package, end + 10)
    if count == _MANY or size == _LARGE or at == _LARGE:
        (end64,) = struct.unpack_from("<Q", package, end - 20 + 8)
        count, size, at = struct.unpack_from("<QQQ", package, end64 + 32)
    members = {}
    for _ in range(count):
        method, *_, packed, size, name_len, extra_len, comment_len = struct.unpack_from("<HHHIIIHHH", package, at + 10)
        (start,) = struct.unpack_from("<I", package, at + 42)
        name = bytes(package[at + 46 : at + 46 + name_len]).decode()
        extra = package[at + 46 + name_len : at + 46 + name_len + extra_len]
        while len(extra) >= 4:  # the ZIP64 field has only the values that did not fit
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:
                values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                size = next(values) if size == _LARGE else size
                packed = next(values) if packed == _LARGE else packed
                start = next(values) if start == _LARGE else start
            extra = extra[4 + length :]
        if method:
            raise ValueError(f"{name} is compressed; only stored members can be read by range")
        local_name, local_extra = struct.unpack_from("<HH", package, start + 26)
        members[name] = Member(start + 30 + local_name + local_extra, size)
        at += 46 + name_len + extra_len + comment_len
    return members


def package_records(package: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record that the package's index lists."""
    members = zip_members(package)
    records, index = members[RECORDS], members[INDEX]
    for line in bytes(package[index.start : index.start + index.size]).splitlines():
        place = json.loads(line.split(b" ", 2)[2])
        start = records.start + int(place["offset"])
        yield read_record(bytes(package[start : start + int(place["length"])]))


def write_packages(pages: DataFrame, folder: str, least_payload: int = 0, package_bytes: int = 32 << 20) -> None:
    """Write a record per row of `pages` (page_id, url, html) to new packages of about `package_bytes` in `folder`.

    The payload is the html in UTF-8; NULL counts as empty, as does a NULL url.
    Of equal payloads of at least `least_payload` bytes, that of the largest
    page_id is written, and the others refer to it. Rows that repeat a page_id
    get a record each.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.where(F.octet_length(html) >= least_payload).select("page_id", F.sha1(html).alias("digest"))
    groups = digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
    revisits = digests.join(groups.where("copies > 1"), "digest").where("page_id != original").select("page_id", "digest", "original").distinct()
    revisits = revisits.select(F.col("page_id").alias("__id"), F.col("digest").alias("__digest"), "original")
    rows = pages.select("page_id", "url", html.alias("html")).join(
        revisits, (F.col("page_id") == F.col("__id")) & (F.sha1("html") == F.col("__digest")), "left"
    ).select("page_id", "url", "html", "original")

    def package(records: list[bytes], lines: list[str]) -> pa.RecordBatch:
        described = json.dumps({"profile": "data-package", "wacz_version": "1.1.1"}).encode()
        made = zip_package({RECORDS: b"".join(records), INDEX: "\n".join(lines).encode(), "datapackage.json": described})
        return pa.RecordBatch.from_arrays([pa.array([made], pa.binary())], ["package"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, lines, size = [], [], 0
        for batch in batches:
            for page_id, url, html, original in zip(*(column for column in batch.columns)):
                packed = record(page_id.as_py(), url.as_py() or "", html.as_py(), original.as_py())
                place = {"offset": str(size), "length": str(len(packed)), "filename": RECORDS.rpartition("/")[2]}
                lines.append(f"{page_id.as_py()} 0 {json.dumps(place)}")
                records.append(packed)
                size += len(packed)
                if size >= package_bytes:
                    yield package(records, lines)
                    records, lines, size = [], [], 0
        if records:
            yield package(records, lines)

    packages = rows.mapInArrow(pack, "package binary")
    packages.select(F.col("package").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_packages(spark, folder: str) -> DataFrame:
    """One row per record of all packages in `folder`.

    page_id, url, payload (empty for revisits), payload_bytes and payload_digest
    of the full payload, record_type, and refers_to, the page a revisit repeats.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for fields, payload in package_records(memoryview(content.as_buffer())):
                    target = fields.get("WARC-Refers-To")
                    rows.append({
                        "page_id": int(fields["WARC-Record-ID"][1 + len(PAGE_ID) : -1]), "url": fields["WARC-Target-URI"], "payload": payload,
                        "payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "record_type": fields["WARC-Type"], "refers_to": int(target[1 + len(PAGE_ID) : -1]) if target else None,
                    })
                    size += len(payload)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ])
    columns = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(read, columns)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive `pages` in a new folder of the shared work folder and read the records back."""
    folder = new_run_dir(pages.sparkSession, "web-archives")
    write_packages(pages, folder)
    return read_packages(pages.sparkSession, folder)
