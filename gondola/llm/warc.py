"""Web archives in ZIP packages: WARC records that are read in place.

A package holds WARC files and their indexes as stored (uncompressed) ZIP
members, every record compressed on its own.  A reader finds the members
through the package's central directory and reads any stretch of records
with one ranged read, without extracting anything.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.files import attempt_name, create, open_input
from gondola.llm.stored import stored

#: A package is closed when its WARC file reaches this size.
PACKAGE_BYTES = 1 << 30
#: Bytes of records that one range holds, and that one read takes.
RANGE_BYTES, READ_BYTES = 8 << 20, 1 << 20
#: Ranges that one task reads where there are more than cores.
RANGES_A_TASK = 16

RECORD = ("record_id string, record_type string, url string, payload binary, payload_bytes long, "
          "payload_digest string, refers_to string")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Member:
    """A file in a ZIP package."""

    name: str
    method: int
    size: int
    header: int

    def start(self, file: pa.NativeFile) -> int:
        """Where the member's bytes begin: behind its own header, whose length only that header tells."""
        file.seek(self.header)
        fixed = file.read(30)
        if fixed[:4] != b"PK\3\4":
            raise ValueError(f"no ZIP member at byte {self.header}")
        return self.header + 30 + sum(struct.unpack("<HH", fixed[26:30]))


def zip_members(file: pa.NativeFile) -> list[Member]:
    """The members listed in a ZIP package's central directory, in ZIP64 form where it has one."""
    length = file.size()
    tail = min(length, 22 + 65535 + 20)  # the end record, its longest comment, and the ZIP64 locator
    file.seek(length - tail)
    end = file.read(tail)
    at = end.rfind(b"PK\5\6")
    while at >= 0 and at + 22 + int.from_bytes(end[at + 20:at + 22], "little") != tail:
        at = end.rfind(b"PK\5\6", 0, at)  # these bytes were part of the comment
    if at < 0:
        raise ValueError("not a ZIP package: it has no end of central directory")
    count, size, offset = struct.unpack("<HII", end[at + 10:at + 20])
    if at >= 20 and end[at - 20:at - 16] == b"PK\6\7":
        file.seek(struct.unpack("<Q", end[at - 12:at - 4])[0])
        wide = file.read(56)
        if wide[:4] != b"PK\6\6":
            raise ValueError("the ZIP64 end of central directory is missing")
        count, size, offset = struct.unpack("<QQQ", wide[32:56])
    file.seek(offset)
    directory, at, members = file.read(size), 0, []
    for _ in range(count):
        if directory[at:at + 4] != b"PK\1\2":
            raise ValueError("the ZIP central directory is damaged")
        flags, method = struct.unpack("<HH", directory[at + 8:at + 12])
        packed, plain, name, extra, comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header = int.from_bytes(directory[at + 42:at + 46], "little")
        more = directory[at + 46 + name:at + 46 + name + extra]
        while len(more) >= 4:
            kind, long = struct.unpack("<HH", more[:4])
            if kind == 1:  # eight bytes for each value that is all ones in the plain entry, in this order
                values = iter(struct.unpack(f"<{long // 8}Q", more[4:4 + long // 8 * 8]))
                plain = next(values) if plain == 0xFFFFFFFF else plain
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            more = more[4 + long:]
        title = directory[at + 46:at + 46 + name].decode("utf-8" if flags & 0x800 else "cp437")
        members.append(Member(title, method, packed, header))
        at += 46 + name + extra + comment
    return members


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, "WARC-Target-URI": url,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "WARC-Refers-To": refers_to and f"<{refers_to}>",
              "WARC-Profile": _PROFILE if kind == "revisit" else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    """The columns of RECORD."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    kind, length = fields["warc-type"], re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "response" and digest not in (None, payload_digest(payload)):
        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
    return {
        "record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "url": fields.get("warc-target-uri"),
        "payload": None if kind == "revisit" else payload,
        "payload_bytes": int(length[1]) if kind == "revisit" and length else len(payload),
        "payload_digest": digest, "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None}


class _Package:
    """A ZIP package being written: one WARC file, then its index."""

    class _Sink:
        """A stream that can only be written to."""

        def __init__(self, file):
            self.write, self.flush = file.write, file.flush

    def __init__(self, path: str):
        self.path, self.file, self.index, self.position = path, create(path), [], 0
        self.zip = zipfile.ZipFile(self._Sink(self.file), "w", zipfile.ZIP_STORED)
        self.member = self.zip.open("archive/data.warc.gz", "w", force_zip64=True)

    def add(self, record_id: str, url: str | None, date: str, record: bytes) -> None:
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        packed = packer.compress(record) + packer.flush()
        self.member.write(packed)
        entry = {"url": url, "record_id": record_id, "filename": "data.warc.gz", "offset": self.position, "length": len(packed)}
        self.index.append(f"{url or '-'} {re.sub('[^0-9]', '', date)} {json.dumps(entry)}\n")
        self.position += len(packed)

    def close(self) -> dict:
        self.member.close()
        self.zip.writestr("indexes/index.cdxj", "".join(self.index))
        self.zip.close()
        self.file.close()
        return {"path": self.path, "records": len(self.index)}


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as WARC records; returns path and records of each package.

    Of the pages with equal html the one with the largest page_id is a
    response; the others are revisits that refer to it and hold no payload.
    Null html counts as empty.  Rows that repeat a page_id and its html are
    records of the same kind.  A page without page_id gets a record id of its
    own and is a revisit only if another page with equal html has one.
    Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html")).withColumn("same", F.sha1("html"))
    # Only repeated payloads need a look-up.  The pages stay where they are while Spark can broadcast that table;
    # beyond spark.sql.autoBroadcastJoinThreshold, they are shuffled once by their digest.
    first = pages.groupBy("same").agg(F.max("page_id").alias("first"), F.count("*").alias("times"))
    first = stored(first.where("times > 1 and first is not null").drop("times"), "repeated-payloads")
    joined = pages.join(first, "same", "left").select("page_id", "url", "html", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        part, count, package = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            for page_id, url, html, first in zip(*batch.columns):
                page_id, url, first = page_id.as_py(), url.as_py(), first.as_py()
                package = package or _Package(f"{folder}/{attempt_name(part, '.wacz')}")
                # White space and control characters would end the header line.
                url = url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
                count += 1
                record_id = f"urn:page:{page_id}" if page_id is not None else f"urn:unnamed:{part}-{count}"
                again = first is not None and first != page_id
                package.add(record_id, url, date, _record(
                    "revisit" if again else "response", record_id, url, html.as_buffer().to_pybytes(),
                    f"urn:page:{first}" if again else None, date))
                if package.position >= PACKAGE_BYTES:
                    yield pa.RecordBatch.from_pylist([package.close()])
                    package = None
        if package:
            yield pa.RecordBatch.from_pylist([package.close()])

    return stored(joined.mapInArrow(write, "path string, records long"), "packages")


def _ranges(path: str) -> Iterator[dict]:
    """Stretches of whole records in a package's WARC files; a file without index is one stretch."""
    with open_input(path) as file:
        members = zip_members(file)
        starts: dict[str, list[int]] = {}
        for member in members:
            if re.fullmatch(r"indexes/.*\.cdxj?", member.name) and member.method == 0:
                file.seek(member.start(file))
                for line in file.read(member.size).splitlines():
                    entry = json.loads(line[line.index(b"{"):])
                    starts.setdefault(entry["filename"], []).append(int(entry["offset"]))
        for member in members:
            if not re.search(r"\.warc(\.gz)?$", member.name):
                continue
            if member.method:
                raise ValueError(f"{member.name} in {path} is not stored but compressed")
            begin, cuts = member.start(file), [0]
            for at in sorted(starts.get(member.name.rpartition("/")[2], [])):
                if at - cuts[-1] >= RANGE_BYTES:
                    cuts.append(at)
            for a, b in zip(cuts, [*cuts[1:], member.size]):
                if b > a:
                    yield {"path": path, "start": begin + a, "end": begin + b, "packed": member.name.endswith(".gz")}


def _records(file: pa.NativeFile, start: int, end: int, packed: bool) -> Iterator[bytes]:
    """The records between two bytes of a package."""
    file.seek(start)
    left, data = end - start, b""
    while left or data:
        unpack, record = zlib.decompressobj(31) if packed else None, bytearray()
        while True:
            if not data:
                data = file.read(min(left, READ_BYTES))
                left -= len(data)
                if not data:
                    raise ValueError("a record is cut off")
            if packed:
                record += unpack.decompress(data)
                data = unpack.unused_data
                if unpack.eof:
                    break
                continue
            record += data
            data = b""
            head = record.find(b"\r\n\r\n")
            length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", record[:head + 2]) if head >= 0 else None
            if length and len(record) >= head + 8 + int(length[1]):
                data = bytes(record[head + 8 + int(length[1]):])
                break
        yield bytes(record)


def read_packages(packages: DataFrame) -> DataFrame:
    """The records, with the columns of RECORD, of the ZIP packages whose path packages lists.

    payload is null for revisits; their payload_bytes and payload_digest are
    those of the page they repeat.  A damaged package or payload raises
    ValueError.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                if found := list(_ranges(path)):
                    yield pa.RecordBatch.from_pylist(found)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                            for name, kind in (x.split() for x in RECORD.split(", "))])
        for batch in batches:
            for place in batch.to_pylist():
                with open_input(place["path"]) as file:
                    rows, size = [], 0
                    for record in _records(file, place["start"], place["end"], place["packed"]):
                        rows.append(_parsed(record))
                        size += len(record)
                        if size >= RANGE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    # Plain numbers of partitions: Spark would merge those of so small tables, and one task would read all records.
    spread = packages.select("path").repartition(max(1, packages.count()))
    ranges = stored(spread.mapInArrow(find, "path string, start long, end long, packed boolean"), "record-ranges")
    count = ranges.count()
    tasks = max(count // RANGES_A_TASK, min(count, packages.sparkSession.sparkContext.defaultParallelism), 1)
    return ranges.repartition(tasks).mapInArrow(read, RECORD)
