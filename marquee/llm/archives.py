"""Web pages as WARC records inside ZIP packages, written and read in parallel.

A package is a ZIP file that stores, without compressing it again, one member ``archive/data.warc.gz``
of separately compressed WARC records and an index of their places, ``indexes/index.cdxj``. Since
the member is stored, a record's place in the package is known, and a reader fetches just that range.

Reading takes two steps. The first reads the directory at each package's end, also in its ZIP64 form,
finds the archives and indexes, and joins neighbouring records into stretches of a few megabytes. The
stretches are dealt over all tasks, and each task reads its ranges. Nothing is unpacked to disk and
no package is read whole.

Pages with equal content of ``least_bytes`` or more are stored once: the page with the largest id
holds it in a ``response`` record, the others are ``revisit`` records that refer to it.

Defined cases: a null page counts as empty; a null id or address is written as ``none`` and read back
as null; where rows with equal content share the largest id, all of them are responses; an empty table
gives no package. Packages are read and written through ``pyarrow.fs``, so the folder may be local or in
HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.lookup import look_up
from marquee.llm.near_dedup import stored

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 512 << 20
STRETCH_BYTES = 4 << 20
_PAGE = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*fields: tuple[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields).encode()


def warc_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's headers alone."""
    block = b"HTTP/1.1 200 OK\r\n" + _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))) + b"\r\n"
    kind = "response" if refers_to is None else "revisit"
    about = [("WARC-Profile", _PROFILE), ("WARC-Refers-To", f"<{_PAGE}{refers_to}>")] if refers_to is not None else []
    block += payload if refers_to is None else b""
    # An address with spaces or breaks would end its header line early.
    target = "none" if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    head = _lines(("WARC-Type", kind), ("WARC-Record-ID", f"<{_PAGE}{'none' if page is None else page}>"), ("WARC-Date", date),
                  ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest}"), *about,
                  ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block)))
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


class _Package:
    """A package being written; only its index is held in memory."""

    def __init__(self, folder: str):
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        self.path, self.index, self.at = f"{folder}/{name}", [], 0
        self.file = files.open_output_stream(f"{root}/{name}")
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.archive = self.zip.open(ARCHIVE, "w", force_zip64=True)

    def add(self, url: str | None, record: bytes, date: str) -> None:
        packed = gzip.compress(record, 4, mtime=0)
        self.archive.write(packed)
        place = {"offset": self.at, "length": len(packed), "filename": ARCHIVE}
        self.index.append(f"{json.dumps(url)} {date} {json.dumps(place)}")
        self.at += len(packed)

    def close(self) -> tuple[str, int]:
        self.archive.close()
        self.zip.writestr(INDEX, "\n".join(sorted(self.index)))
        self.zip.close()
        self.file.close()
        return self.path, len(self.index)


def _written(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    package, done = None, []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("page", "url", "payload", "digest", "refers_to")]
        for page, url, payload, digest, refers_to in zip(*columns):
            package = package or _Package(folder)
            package.add(url, warc_record(page, url, payload, digest, refers_to, date), date)
            if package.at >= PACKAGE_BYTES:
                done.append(package.close())
                package = None
    if package:
        done.append(package.close())
    yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
                                     names=["package", "records"])


def first_copies(rows: DataFrame, least_bytes: int) -> DataFrame:
    """``rows`` with ``refers_to``: the largest page with the same content, null at that page itself."""
    groups = stored(rows.where(F.octet_length("payload") >= least_bytes).groupBy(F.col("digest").alias("key")).agg(
        F.max("page").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"), "copies")
    spread = F.coalesce(F.col("page").cast("string"), F.lit("none"))
    first = F.col("found.first")
    return look_up(rows, F.col("digest"), groups, "copies", spread).select(
        *rows.columns, F.when(first != F.coalesce("page", first - 1), first).alias("refers_to"))


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a WARC record into packages under ``folder``; returns ``package, records``.

    ``date`` is the capture time that the records state. Each attempt of a task writes files of its
    own, and only the returned packages count, so a repeated task leaves no page twice.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    marked = first_copies(rows, least_bytes)
    return stored(marked.mapInArrow(lambda it: _written(it, folder, date), "package string, records long"), "packages")


class Member(NamedTuple):
    """A member of a ZIP file: its name, method (0: stored), size in the file and where its header is."""
    name: str
    method: int
    size: int
    header: int


def zip_members(file: pa.NativeFile) -> list[Member]:
    """The members that a ZIP file's central directory lists, also in a ZIP64 file."""
    size = file.size()
    tail = file.read_at(min(size, 22 + 0xFFFF), max(0, size - 22 - 0xFFFF))
    end = tail.rfind(b"PK\x05\x06", 0, len(tail) - 18)
    while end >= 0 and end + 22 + struct.unpack_from("<H", tail, end + 20)[0] != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)  # these bytes stood in the comment
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        at = size - len(tail) + end
        mark, _, record, _ = struct.unpack("<4sIQI", file.read_at(20, at - 20))
        if mark == b"PK\x06\x07":
            count, length, start = struct.unpack_from("<QQQ", file.read_at(56, record), 32)
    directory, at, members = file.read_at(length, start), 0, []
    for _ in range(count):
        method, packed, full, name, extra, note, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        fields, place = directory[at + 46 + name:at + 46 + name + extra], 0
        while place + 4 <= len(fields):
            tag, n = struct.unpack_from("<HH", fields, place)
            if tag == 1:
                # 64-bit values stand here for just those that did not fit, in this order.
                large = iter(struct.unpack_from(f"<{n // 8}Q", fields, place + 4))
                full = next(large) if full == 0xFFFFFFFF else full
                packed = next(large) if packed == 0xFFFFFFFF else packed
                header = next(large) if header == 0xFFFFFFFF else header
            place += 4 + n
        members.append(Member(directory[at + 46:at + 46 + name].decode(), method, packed, header))
        at += 46 + name + extra + note
    return members


def member_start(file: pa.NativeFile, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed, so its records cannot be read by range")
    name, extra = struct.unpack("<HH", file.read_at(4, member.header + 26))
    return member.header + 30 + name + extra


def _opened(path: str) -> pa.NativeFile:
    files, name = FileSystem.from_uri(path)
    return files.open_input_file(name)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("package").to_pylist():
            out = []
            with _opened(path) as file:
                members = {m.name: m for m in zip_members(file)}
                starts = {name: member_start(file, m) for name, m in members.items() if name.startswith("archive/")}
                for index in (m for name, m in members.items() if name.startswith("indexes/")):
                    lines = file.read_at(index.size, member_start(file, index)).decode().splitlines()
                    places = [json.loads(line[line.rindex(" {"):]) for line in lines]
                    for at, length in sorted((starts[p["filename"]] + p["offset"], p["length"]) for p in places):
                        if out and out[-1][0] + sum(out[-1][1]) == at and at + length - out[-1][0] <= STRETCH_BYTES:
                            out[-1][1].append(length)
                        else:
                            out.append((at, [length]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(out), pa.string()), pa.array([a for a, _ in out], pa.int64()),
                 pa.array([n for _, n in out], pa.list_(pa.int64()))], names=["package", "at", "lengths"])


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def _page(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number not in ("", "none") else None


def parse_record(record: bytes) -> tuple:
    """A record's page, address, type, payload (null for a revisit), its size and digest, and the page referred to."""
    head, _, rest = record.partition(b"\r\n\r\n")
    about = _fields(head)
    answer, _, payload = rest[:int(about["Content-Length"])].partition(b"\r\n\r\n")
    digest = about["WARC-Payload-Digest"].removeprefix("sha1:")
    full = about["WARC-Type"] == "response"
    if full and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {about['WARC-Record-ID']} does not match its digest")
    url = about["WARC-Target-URI"]
    return (_page(about["WARC-Record-ID"]), None if url == "none" else url, about["WARC-Type"], payload if full else None,
            int(_fields(answer)["Content-Length"]), digest, _page(about.get("WARC-Refers-To")))


_RECORD = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload": pa.binary(),
           "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64()}


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, at, lengths in zip(*(batch.column(c).to_pylist() for c in ("package", "at", "lengths"))):
            with _opened(path) as file:
                stretch = file.read_at(sum(lengths), at)
            rows, place = [], 0
            for length in lengths:
                rows.append(parse_record(gzip.decompress(stretch[place:place + length])))
                place += length
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), _RECORD.values())], names=list(_RECORD))


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the ZIP packages whose paths are in column ``package``.

    Returns ``page_id, url, record_type, payload, payload_bytes, payload_digest, refers_to``; a revisit
    has no payload of its own, but its size and digest.
    """
    stretches = packages.select("package").mapInArrow(_stretches, "package string, at long, lengths array<long>")
    # Rows are small here and the ranges they name are not, so the number of tasks is not left to row sizes.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stretches.repartition(tasks, "package", "at").mapInArrow(_records, (
        "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"))
