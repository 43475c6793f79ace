"""Web archives packaged in ZIP files, as WACZ does, read by range without extraction.

A package stores (uncompressed) a WARC file of separately gzipped records and
an index with the place of every record. The reader takes the end of the ZIP,
follows its central directory (ZIP64 too), finds the stored archives and their
indexes, and reads the byte ranges of the records.

Pages with equal payloads of at least ``REVISIT_BYTES`` bytes are written once:
that with the largest ``page_id`` is a response, the others are revisits of it.

Defined results: null HTML is an empty payload; a null ``url`` stays null; a
page with a null ``page_id`` is a response; an empty table gives no package.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.files import create, new_file, open_input
from rebuy.llm.tables import saved

REVISIT_BYTES = 1000
#: Neighbouring records are read together up to so many bytes.
READ_BYTES = 4 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzipped WARC record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def _write(folder: str, date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One package with all pages of the partition."""
    filled = (b for b in batches if b.num_rows)
    first = next(filled, None)
    if first is None:
        return
    path, index, at = new_file(folder, ".wacz"), [], 0
    with create(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo("archive/data.warc.gz"), "w", force_zip64=True) as archive:
            while first is not None:
                for row in zip(*(first[c].to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to")), strict=True):
                    page_id, url, html, digest, refers_to = row
                    record = _record(page_id, url, (html or "").encode(), digest, refers_to, date)
                    archive.write(record)
                    place = {"url": url, "digest": "sha1:" + digest, "filename": "data.warc.gz", "offset": str(at), "length": str(len(record))}
                    index.append(f"{len(index):012d} {date} {json.dumps(place)}\n")
                    at += len(record)
                first = next(filled, None)
        with package.open(zipfile.ZipInfo("indexes/index.cdxj"), "w", force_zip64=True) as member:
            for line in index:
                member.write(line.encode())
    yield pa.record_batch([pa.array([path]), pa.array([len(index)])], names=["file", "records"])


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Package ``pages`` (page_id, url, html) into files of ``folder``; returns (file, records), one row per package."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("_bytes"))
    large = pages.filter(F.col("_bytes") >= REVISIT_BYTES)
    copies = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    refers_to = F.when(F.col("page_id") < F.col("original"), F.col("original")).alias("refers_to")
    records = pages.join(copies, "digest", "left").select("page_id", "url", "html", "digest", refers_to)
    return saved(records.mapInArrow(partial(_write, folder, date), "file string, records long"), "packages")


class Package:
    """The members of a ZIP file and ranges of their bytes."""

    def __init__(self, path: str):
        self.input = open_input(path)
        size = self.input.size()
        tail_at = max(0, size - 65_557)  # the end record and the longest comment
        tail = self.input.read_at(size - tail_at, tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError(f"{path} is no ZIP file")
        entries, length, start = struct.unpack_from("<HII", tail, end + 10)
        if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
            (at,) = struct.unpack_from("<Q", tail, end - 12)
            entries, length, start = struct.unpack_from("<QQQ", self.input.read_at(56, at), 32)
        directory, at = self.input.read_at(length, start), 0
        self.members: dict[str, tuple[int, int, int]] = {}
        for _ in range(entries):
            method, = struct.unpack_from("<H", directory, at + 10)
            stored, full, names, extras, comment = struct.unpack_from("<IIHHH", directory, at + 20)
            (header,) = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46 : at + 46 + names].decode()
            extra = directory[at + 46 + names : at + 46 + names + extras]
            full, stored, header = _wide(extra, [full, stored, header])
            self.members[name] = (method, header, stored)
            at += 46 + names + extras + comment

    def start(self, name: str) -> int:
        """Where a member's bytes begin in the file."""
        header = self.members[name][1]
        names, extras = struct.unpack("<HH", self.input.read_at(4, header + 26))
        return header + 30 + names + extras

    def whole(self, name: str) -> bytes:
        """A whole member, for indexes."""
        method, _, stored = self.members[name]
        data = self.input.read_at(stored, self.start(name))
        data = zlib.decompress(data, -15) if method == zipfile.ZIP_DEFLATED else data
        return gzip.decompress(data) if name.endswith(".gz") else data

    def records(self) -> Iterator[bytes]:
        """Every indexed record of the stored archives, unzipped."""
        places: dict[str, list[tuple[int, int]]] = {}
        for name in self.members:
            if name.startswith("indexes/") and "cdx" in name:
                for line in self.whole(name).splitlines():
                    if b"{" in line:
                        place = json.loads(line[line.index(b"{") :])
                        places.setdefault("archive/" + place["filename"].removeprefix("archive/"), []).append((int(place["offset"]), int(place["length"])))
        for name, ranges in places.items():
            if self.members[name][0] != zipfile.ZIP_STORED:
                raise ValueError(f"{name} is compressed as a whole, so its records have no ranges")
            begin, group = self.start(name), []
            for place in [*sorted(ranges), None]:
                if group and (place is None or place[0] + place[1] - group[0][0] > READ_BYTES):
                    low, high = group[0][0], max(a + n for a, n in group)
                    data = self.input.read_at(high - low, begin + low)
                    for a, n in group:
                        yield gzip.decompress(data[a - low : a - low + n])
                    group = []
                if place is not None:
                    group.append(place)


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """The 32-bit values of a directory entry, those that overflowed taken from its ZIP64 field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix("urn:page:")
    return int(number) if number else None


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http_head, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    response = warc["warc-type"] == "response"
    if response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {warc['warc-record-id']} is damaged")
    url = warc.get("warc-target-uri")
    url = None if url is None else url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    size = len(payload) if response else int(_fields(http_head)["content-length"])
    return _page(warc["warc-record-id"]), url, warc["warc-type"], _page(warc.get("warc-refers-to")), size, digest, payload if response else None


def _read(payloads: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        for path in batch["file"].to_pylist():
            rows, held = [], 0
            for record in Package(path).records():
                row = _parsed(record)
                rows.append(row if payloads else (*row[:-1], None))
                held += len(record) * payloads
                if len(rows) >= 5000 or held > READ_BYTES:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the packages in column ``file``; ``payload`` is null for revisits, and everywhere if not wanted."""
    files = files.select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(partial(_read, payloads), RECORDS)
