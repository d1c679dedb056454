"""Files of token ids in planes.

A file holds the ids of consecutive documents as little-endian 32-bit integers, in blocks of fixed size. Each block is
transposed into planes, one for each byte (or bit) of the integers, so that the planes hold like values, and every plane
is compressed with Zstandard. After the blocks comes the index:

    block ... block | index (zstd of JSON) | length of the index (8 bytes) | MAGIC

The index has the place of every plane and the keys and lengths of the documents, so that any block can be read alone.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrolkit.llm.batches import text_slices
from enrolkit.llm.tokens import encoder
from enrolkit.session import materialize

MAGIC = b"IDPLANE1"
BLOCK = 1 << 16
PLANES = {"byte": 4, "bit": 32}


def to_planes(ids: np.ndarray, kind: str) -> list[bytes]:
    """Byte or bit planes of 32-bit ids, the lowest first."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if kind == "bit":
        return [np.packbits(plane).tobytes() for plane in np.unpackbits(rows, axis=1, bitorder="little").T]
    return [plane.tobytes() for plane in rows.T]


def from_planes(planes: list[bytes], n: int, kind: str) -> np.ndarray:
    if kind == "bit":
        bits = np.stack([np.unpackbits(np.frombuffer(p, np.uint8), count=n) for p in planes], axis=1)
        return np.packbits(bits, axis=1, bitorder="little").reshape(-1).view("<u4")
    return np.ascontiguousarray(np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)).reshape(-1).view("<u4")


class Writer:
    """Appends documents to a file; holds one block of ids in memory."""

    def __init__(self, file: pa.NativeFile, kind: str, block: int = BLOCK) -> None:
        self.file, self.kind, self.block = file, kind, block
        self.pack = zstandard.ZstdCompressor(level=1).compress
        self.waiting, self.n_waiting, self.at, self.n_ids = [], 0, 0, 0
        self.index = {"kind": kind, "blocks": [], "keys": [], "lengths": []}

    def add(self, key: int | None, ids: bytes) -> None:
        self.index["keys"].append(key)
        self.index["lengths"].append(len(ids) // 4)
        self.n_ids += len(ids) // 4
        self.waiting.append(ids)
        self.n_waiting += len(ids) // 4
        if self.n_waiting >= self.block:
            together = np.frombuffer(b"".join(self.waiting), "<u4")
            whole = len(together) // self.block * self.block
            for start in range(0, whole, self.block):
                self.write(together[start : start + self.block])
            self.waiting, self.n_waiting = [together[whole:].tobytes()], len(together) - whole

    def write(self, ids: np.ndarray) -> None:
        planes = [self.pack(p) for p in to_planes(ids, self.kind)]
        self.index["blocks"].append([self.at, len(ids), [len(p) for p in planes]])
        for plane in planes:
            self.file.write(plane)
            self.at += len(plane)

    def finish(self) -> None:
        if self.n_waiting:
            self.write(np.frombuffer(b"".join(self.waiting), "<u4"))
        index = self.pack(json.dumps(self.index).encode())
        self.file.write(index + len(index).to_bytes(8, "little") + MAGIC)


class Reader:
    """Reads single blocks, or all documents one after another with one block in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file, size = file, file.size()
        tail = file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a complete file of token ids")
        length = int.from_bytes(tail[:8], "little")
        self.unpack = zstandard.ZstdDecompressor().decompress
        self.index = json.loads(self.unpack(file.read_at(length, size - 16 - length)))

    def read_block(self, number: int) -> np.ndarray:
        at, n, sizes = self.index["blocks"][number]
        data, ends = self.file.read_at(sum(sizes), at), np.cumsum(sizes).tolist()
        planes = [self.unpack(data[b - s : b]) for b, s in zip(ends, sizes, strict=True)]
        return from_planes(planes, n, self.index["kind"])

    def documents(self) -> Iterator[tuple[int | None, int, Iterator[np.ndarray]]]:
        """(key, length, parts of its ids); the parts have to be used up before the next document."""
        number, block = 0, np.zeros(0, np.uint32)

        def parts(left: int) -> Iterator[np.ndarray]:
            nonlocal number, block
            while left:
                if len(block) == 0:
                    block, number = self.read_block(number), number + 1
                yield block[:left]
                left, block = left - len(block[:left]), block[left:]

        for key, length in zip(self.index["keys"], self.index["lengths"], strict=True):
            yield key, length, parts(length)


def write_ids(docs: DataFrame, tokenizer: str, end: int, folder: str, kind: str = "byte", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of all documents, each followed by the id `end`, in ascending order of their keys.

    Returns the stored list of files (part, path, n_docs, n_ids); parts are in the order of the keys. A null text counts
    as empty, null keys come first, repeated rows are written each. Every attempt of a task writes a file of its own and
    only files in the list count, so lost or repeated tasks do no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name, part, writer = f"{uuid.uuid4().hex}.ids", None, None
        stop = np.array([end], "<u4").tobytes()
        with store.open_output_stream(f"{path}/{name}") as file:
            writer = Writer(file, kind)
            for batch in text_slices(batches, "text"):
                part = batch["part"][0].as_py()
                for one, ids in zip(batch["key"].to_pylist(), encoder(tokenizer).encode([x or "" for x in batch["text"].to_pylist()]), strict=True):
                    writer.add(one, ids + stop)
            writer.finish()
        if part is not None:
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([f"{folder}/{name}"]), pa.array([len(writer.index["keys"])], pa.int64()), pa.array([writer.n_ids], pa.int64())], names=["part", "path", "n_docs", "n_ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    return materialize(rows.withColumn("part", F.spark_partition_id()).mapInArrow(write, "part int, path string, n_docs long, n_ids long"))


def read_ids(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents of the listed files: key, start (ids of all documents before it), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                store, path = fs.FileSystem.from_uri(uri)
                rows = []
                with store.open_input_file(path) as file:
                    for one, length, parts in Reader(file).documents():
                        crc = 0
                        for ids in parts:
                            crc = zlib.crc32(np.ascontiguousarray(ids), crc)
                        rows.append((one, start, length, crc))
                        start += length
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=[key, "start", "n_tokens", "ids_crc32"])

    # One row for each file.
    start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    listed = files.select("path", start.alias("start"))
    return listed.repartition(max(1, files.count())).mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids_crc32 long")

