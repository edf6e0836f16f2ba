"""Web archives packaged in ZIP files, read without unpacking them.

A package holds stored (uncompressed) members: ``archive/data.warc.gz``, where
each WARC record is a gzip member of its own, and ``indexes/index.cdxj``, which
names the place of every record. A reader needs the end of the ZIP file for its
directory, then the index, then only the bytes of the records it wants.

Files are reached through ``pyarrow.fs``, so packages may lie in any shared
store that it knows (local and network folders, S3, GCS, HDFS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.storage import broadcast_if_small, shared_folder, stored
from clickloom.sources.tables import read_table

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PLACES = "package string, start bigint, length bigint"
RECORDS = ("record_id bigint, uri string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, payload binary")
_READ_BYTES = 8 << 20


class Member(NamedTuple):
    name: str
    start: int
    size: int
    stored: bool


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Sizes and offset of a directory entry, the ones that overflow taken from its ZIP64 field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def list_members(file: pa.NativeFile) -> list[Member]:
    """The members of a ZIP file, from its central directory (ZIP64 or not)."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 42)
    file.seek(tail_at)
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, members = file.read(length), 0, []
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain = struct.unpack_from("<II", directory, at + 20)
        name, extra, note = struct.unpack_from("<HHH", directory, at + 28)
        offset, = struct.unpack_from("<I", directory, at + 42)
        title = directory[at + 46 : at + 46 + name].decode()
        field = directory[at + 46 + name : at + 46 + name + extra]
        plain, packed, offset = _wide(field, [plain, packed, offset])
        file.seek(offset + 26)  # the local header has its own name and extra field, which may differ in length
        members.append(Member(title, offset + 30 + sum(struct.unpack("<HH", file.read(4))), packed, method == 0))
        at += 46 + name + extra + note
    return members


def _record(kind: str, headers: dict[str, str | None], http: str, payload: bytes) -> bytes:
    block = http.encode() + payload
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", *lines, f"Content-Length: {len(block)}"])
    return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _write_package(path: str, rows: Iterator[dict]) -> int:
    """Write rows into one package; gives the number of records."""
    store, name = open_store(path)
    store.create_dir(name.rpartition("/")[0])
    index, at = [], 0
    with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA, "w", force_zip64=True) as data:
            for row in rows:
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                first = row["refers_to"]
                uri = "".join(f"%{ord(c):02X}" if ord(c) < 33 else c for c in row["uri"]) if row["uri"] else None
                record = _record("response" if first is None else "revisit", {
                    "WARC-Record-ID": f"<urn:record:{row['record_id']}>",
                    "WARC-Target-URI": uri,
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "WARC-Refers-To": None if first is None else f"<urn:record:{first}>",
                    "Content-Type": "application/http; msgtype=response",
                }, f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                    f"Content-Length: {len(row['payload'])}\r\n\r\n", row["payload"] if first is None else b"")
                data.write(record)
                index.append((uri or "-", json.dumps({"offset": at, "length": len(record), "digest": digest})))
                at += len(record)
        package.writestr(INDEX, "".join(f"{uri} {entry}\n" for uri, entry in index))
    return len(index)


def write_packages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, records_each: int = 50_000) -> DataFrame:
    """Write ``pages`` (``record_id``, ``uri``, ``payload`` binary) to packages; gives their paths.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is stored as a response and the others as revisits of
    it. A null payload counts as empty, a null uri is left out. A task that is
    repeated writes new files, and only the files of the attempt that counted
    are listed.
    """
    payload = F.coalesce("payload", F.lit(b""))
    keyed = pages.select("record_id", "uri", payload.alias("payload"), F.sha1(payload).alias("digest"))
    firsts = keyed.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("record_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    firsts = broadcast_if_small(stored(firsts, "repeated-payloads"))
    rows = keyed.join(firsts, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col("record_id"), F.col("first"))).drop("first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flat() -> Iterator[dict]:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    yield from batch.slice(at, 256).to_pylist()

        source = flat()
        for row in source:
            def some(head: dict = row) -> Iterator[dict]:
                yield head
                for _, more in zip(range(records_each - 1), source):
                    yield more

            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            n = _write_package(path, some())
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], ["package", "records"])

    return stored(rows.mapInArrow(run, "package string, records bigint"), "packages")


def locate_records(packages: DataFrame) -> DataFrame:
    """Where each record of the ``package`` files lies, from their directories and indexes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("package").to_pylist()):
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                members = {m.name: m for m in list_members(file)}
                data, index = members[DATA], members[INDEX]
                if not (data.stored and index.stored):
                    raise ValueError(f"{path}: its members are compressed, so records can't be read by range")
                file.seek(index.start)
                entries = [json.loads(line.partition(b" ")[2]) for line in file.read(index.size).splitlines()]
            yield pa.RecordBatch.from_arrays([
                pa.array([path] * len(entries)), pa.array([data.start + e["offset"] for e in entries], pa.int64()),
                pa.array([e["length"] for e in entries], pa.int64())], ["package", "start", "length"])

    return packages.select("package").repartition("package").mapInArrow(run, PLACES)


def _parse(raw: bytes) -> dict:
    head, _, block = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][1:-1].rpartition(":")[2]) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    declared = int(http.decode().rpartition("Content-Length: ")[2])  # a revisit keeps the headers of the full response
    return {
        "record_id": number("WARC-Record-ID"), "uri": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload_bytes": declared if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2] if revisit
        else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload": None if revisit else payload,
    }


def read_records(places: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records at ``places`` (see ``locate_records``), neighbouring ones fetched in one read.

    Size and digest are taken from the payload; for a revisit, which has none,
    from the headers that describe the full one.
    """
    schema = pa.schema([(c.split()[0], {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]])
                        for c in RECORDS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fetched(spans: list[tuple[str, int, int]]) -> pa.RecordBatch:
            store, name = open_store(spans[0][0])
            with store.open_input_file(name) as file:
                raw = file.read_at(spans[-1][1] + spans[-1][2] - spans[0][1], spans[0][1])
            rows = [_parse(raw[s - spans[0][1] : s - spans[0][1] + n]) for _, s, n in spans]
            for row in rows if not with_payload else ():
                row["payload"] = None
            return pa.RecordBatch.from_pylist(rows, schema)

        held: list[tuple[str, int, int]] = []
        for batch in batches:
            for span in zip(*(batch.column(c).to_pylist() for c in ("package", "start", "length"))):
                if held and (span[0] != held[-1][0] or span[1] != held[-1][1] + held[-1][2]
                             or span[1] + span[2] - held[0][1] > _READ_BYTES):
                    yield fetched(held)
                    held = []
                held.append(span)
        if held:
            yield fetched(held)

    return places.repartitionByRange("package", "start").sortWithinPartitions("package", "start").mapInArrow(run, RECORDS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page of ``pages`` and report the records as read back from the packages."""
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload"))
    packages = write_packages(pages, shared_folder(spark, "archives"))
    return read_records(locate_records(packages), with_payload=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
