"""WARC archives in ZIP packages.

A package holds `archive/data.warc.gz`, records compressed one by one, and `indexes/index.jsonl`, the place of every
record, both stored without further compression. A reader finds the members in the package's directories and reads
ranges of the file; nothing is unpacked. A page whose payload another page has too is a `revisit` record that refers to
that page's `response` record.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolkit.llm.batches import text_slices
from enrolkit.session import materialize

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
READ_BYTES = 4_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page: int | None, row: int) -> str:
    """Name of the record of a page; rows differ even if their pages don't."""
    return f"<urn:page:{'' if page is None else page}:{row}>"


def page_of(name: str) -> int | None:
    number = name.split(":")[2]
    return int(number) if number else None


def record(page: int | None, row: int, url: str | None, payload: bytes, refers_to: dict[str, int] | None, date: str) -> bytes:
    """A WARC record of a page; a revisit keeps the response's header but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page, row),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": record_id(refers_to["key"], refers_to["row"]), "WARC-Profile": SAME_PAYLOAD}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of a record."""
    head, rest = data.split(b"\r\n\r\n", 1)
    header = fields(head)
    http, payload = rest[: int(header["Content-Length"])].split(b"\r\n\r\n", 1)
    return header, fields(http), payload


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """First byte and size of every stored member, from the central directory, in its ZIP64 form where there is one."""
    size = file.size()
    tail_at = max(0, size - 65557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if at >= 20 and tail[at - 20 : at - 16] == b"PK\6\7":
        (end,) = struct.unpack_from("<Q", tail, at - 12)
        count, length, start = struct.unpack("<QQQ", file.read_at(24, end + 32))
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, full, n_name, n_extra, n_comment, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            extra = extra[4 + n :]
        at += 46 + n_name + n_extra + n_comment
        if method == 0:
            # The member's own header may have other extra fields than the directory.
            n_name, n_extra = struct.unpack("<HH", file.read_at(4, offset + 26))
            found[name] = offset + 30 + n_name + n_extra, packed
    return found


def records(file: pa.NativeFile) -> Iterator[bytes]:
    """All records of a package in the order of its index; neighbours are read together."""
    places = members(file)
    base = places[RECORDS][0]
    start, size = places[INDEX]
    index = [json.loads(x) for x in file.read_at(size, start).splitlines()]
    first = 0
    while first < len(index):
        last, begin = first + 1, index[first]["offset"]
        while last < len(index) and index[last]["offset"] + index[last]["length"] - begin <= READ_BYTES:
            last += 1
        data = file.read_at(index[last - 1]["offset"] + index[last - 1]["length"] - begin, base + begin)
        for x in index[first:last]:
            yield zlib.decompress(data[x["offset"] - begin : x["offset"] - begin + x["length"]], 31)
        first = last


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", least: int = 0) -> DataFrame:
    """Write a record for every page; returns the stored list of packages (path, n_records).

    Of pages with equal payloads of at least `least` bytes the one with the largest key is the response, the others
    revisit it. A null page counts as empty; a page with a null key is always a response, and so are repeated rows of
    the response. Rows are numbered to tell their records apart, so `pages` has to be a table that gives the same rows
    when it is read again. Records carry the time of this call. Only packages in the list count: an attempt of a task
    that is repeated leaves one that isn't.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(key).cast("long").alias("key"), F.monotonically_increasing_id().alias("row"), F.col(url).alias("url"), F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    holders = rows.where(F.length("html") >= least).groupBy("digest").agg(F.max(F.when(F.col("key").isNotNull(), F.struct("key", "row"))).alias("holder"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(holders.select("digest", "holder"), "digest", "left")
    rows = rows.select("key", "row", "url", "html", F.when(F.col("key") != F.col("holder.key"), F.col("holder")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
        with store.open_output_stream(f"{path}/{name}") as file, zipfile.ZipFile(file, "w") as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                for batch in text_slices(batches, "html"):
                    for page, row, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                        packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                        data = packer.compress(record(page, row, url, payload, refers_to, date)) + packer.flush()
                        member.write(data)
                        index.append(json.dumps({"page": page, "offset": at, "length": len(data)}))
                        at += len(data)
            package.writestr(INDEX, "\n".join(index))
        if index:
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([len(index)], pa.int64())], names=["path", "n_records"])

    return materialize(rows.mapInArrow(write, "path string, n_records long"))


def read_archives(packages: DataFrame, key: str = "page_id") -> DataFrame:
    """Records of the listed packages: key, payload_bytes, payload_digest, record_type, refers_to, url, payload.

    Length and digest are those of the full payload, also for a revisit, whose own payload is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        names = [key, "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        for batch in batches:
            for uri in batch["path"].to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for header, http, payload in map(parse, records(file)):
                        page, kind, link = page_of(header["WARC-Record-ID"]), header["WARC-Type"], header.get("WARC-Refers-To")
                        if kind == "response":
                            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                            rows.append((page, len(payload), digest, kind, None, header["WARC-Target-URI"], payload))
                        else:
                            rows.append((page, int(http["Content-Length"]), header["WARC-Payload-Digest"].removeprefix("sha1:"), kind, page_of(link), header["WARC-Target-URI"], None))
                        held += len(payload)
                        if held > READ_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    schema = f"`{key}` long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
    return packages.select("path").repartition(max(1, packages.count())).mapInArrow(read, schema)
