"""Exact removal of passages that repeat across documents.

A byte goes when it is covered by a string of WIDTH bytes that also starts in a document with a smaller key. To find
such strings without sorting the suffixes of the whole corpus in one place, equal strings are brought together by
content: the anchor of a string is the piece of PIECE bytes inside it with the smallest hash value, so equal strings
have equal anchors wherever they stand. Documents are read in blocks; then

1. each block tells which anchors it has, and learns which of them occur in more than one document;
2. for these it sends the runs of text whose strings have that anchor, each distinct run once with the smallest key it
   occurs in, and the suffixes of all runs with the same anchors are sorted column by column (see `suffixes`); strings
   that share WIDTH bytes stand together there, which gives the smallest key of each;
3. each block learns which strings of its runs occur under a smaller key, and removes what they cover.

Blocks and anchors are packed, so rows are few and no anchor is sent more than once by a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolkit.llm.suffixes import least_by_window

WIDTH = 50
PIECE = 24
SPAN = WIDTH - PIECE + 1  # pieces in a string, and most strings in a run
BLOCK_BYTES = 8_000_000
# Strings looked at together; with the pieces that follow, their places fit in 16 bits.
CHUNK = (1 << 16) - SPAN
FACTORS = np.random.default_rng(3).integers(0, 2**31, 6).astype(np.uint32) * np.uint32(2) + np.uint32(1)
NO_KEY = -(2**63)


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(32))


def piece_order(data: np.ndarray, start: int, n: int) -> np.ndarray:
    """Hash values of the n pieces of PIECE bytes from `start`, which put the pieces of a string in order."""
    codes = data[start : start + n + PIECE - 1].astype(np.uint32) * FACTORS[0]
    for k, width in enumerate((1, 2, 4, 8)):
        codes = codes[:-width] * FACTORS[k + 1] + codes[width:]
    codes = codes[:-8] * FACTORS[5] + codes[8:]  # 16 bytes and the 16 that end 8 further on
    codes ^= codes >> np.uint32(15)
    return codes * np.uint32(0x2C1B3C6D)


def piece_names(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Longer hash values of the pieces at `places`, which tell pieces apart."""
    codes = np.zeros(len(places), np.uint64)
    for k in range(0, PIECE, 8):
        codes = mixed(codes + np.ndarray(len(data) - PIECE + 1, "<u8", data, k, (1,))[places])
    return codes


def least_ahead(codes: np.ndarray, span: int) -> np.ndarray:
    """Minimum of each `span` neighbours."""
    width = 1
    while 2 * width <= span:
        codes = np.minimum(codes[:-width], codes[width:])
        width *= 2
    return np.minimum(codes[: len(codes) - (span - width)], codes[span - width :]) if width < span else codes


class Block:
    """Texts of a block in order of their keys, cut into runs of strings with the same anchor."""

    def __init__(self, table: pa.Table) -> None:
        keys = np.array([NO_KEY if k is None else k for k in table["key"].to_pylist()], np.int64)
        texts = [x or b"" for x in table["data"].to_pylist()]
        self.order = sorted(range(len(keys)), key=lambda i: (keys[i], texts[i]))
        self.keys = keys[self.order]
        self.bytes = b"".join(texts[i] for i in self.order)
        self.data = np.frombuffer(self.bytes, np.uint8)
        self.ends = np.cumsum([len(texts[i]) for i in self.order])
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.find_runs()

    def find_runs(self) -> None:
        total = len(self.data) - WIDTH + 1
        starts, counts, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if total > 0:
            whole = np.ones(total + WIDTH, bool)  # strings that end inside their document
            for back in range(1, WIDTH):
                at = self.ends - back
                whole[at[at >= 0]] = False
            for start in range(0, total, CHUNK):
                n = min(CHUNK, total - start)
                # The place in the lower half makes the first of equal pieces the smallest.
                order = piece_order(self.data, start, n + SPAN - 1) & np.uint32(0xFFFF0000)
                least = least_ahead(order | np.arange(len(order), dtype=np.uint32), SPAN)
                valid = whole[start : start + n]
                change = np.ones(n + 1, bool)
                change[1:-1] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])
                edges = np.flatnonzero(change)
                kept = valid[edges[:-1]]
                first = edges[:-1][kept]
                starts.append(first + start)
                counts.append(np.diff(edges)[kept])
                anchors.append((least[first] & np.uint32(0xFFFF)).astype(np.int64) + start)
        self.first, self.count, self.anchor = np.concatenate(starts), np.concatenate(counts), np.concatenate(anchors)
        self.code = piece_names(self.data, self.anchor) if len(self.anchor) else np.zeros(0, np.uint64)
        self.doc = np.searchsorted(self.ends, self.first, "right")

    def anchors(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchors as bucket << 32 | name, whether two keys of the block have them, and that of each run."""
        bucket = (self.code >> np.uint64(32)) % np.uint64(buckets)
        found, at = np.unique((bucket << np.uint64(32)) | (self.code & np.uint64(0xFFFFFFFF)), return_inverse=True)
        keys = self.keys[self.doc]
        least, most = np.full(len(found), 2**63 - 1), np.full(len(found), NO_KEY)
        np.minimum.at(least, at, keys)
        np.maximum.at(most, at, keys)
        return found, least < most, at

    def shared_runs(self, buckets: int, shared: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray, np.ndarray]:
        """Runs whose anchors several documents have, and the number of each one's text.

        Then the distinct texts, and for each the run in which it comes first, and its bucket.
        """
        found, _, at = self.anchors(buckets)
        flags = [np.zeros(0, bool)]
        names, sizes = np.unique(found >> np.uint64(32), return_counts=True)
        for bucket, size in zip(names.tolist(), sizes.tolist(), strict=True):
            flags.append(np.unpackbits(np.frombuffer(shared[bucket], np.uint8), count=size).astype(bool))
        runs = np.flatnonzero(np.concatenate(flags)[at])
        numbers: dict[bytes, int] = {}
        begin, end = self.first[runs], self.first[runs] + self.count[runs] + WIDTH - 1
        text = np.array([numbers.setdefault(self.bytes[a:b], len(numbers)) for a, b in zip(begin.tolist(), end.tolist(), strict=True)], np.int64)
        heads = np.unique(text, return_index=True)[1]
        return runs, text, list(numbers), runs[heads], (found[at[runs[heads]]] >> np.uint64(32)).astype(np.int64)


def packed(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def split(values: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    return np.split(values, np.cumsum(sizes)[:-1])


def remove(docs: DataFrame, key: str, text: str, carry: list[str], as_text: bool = False) -> DataFrame:
    """(doc, n_bytes, n_removed, n_spans, left) for every row; `doc` has the carried columns, `left` the bytes kept.

    With `as_text`, `left` is valid UTF-8: what is left of a character that was cut in two goes as well.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = buckets = max(1, round(total / BLOCK_BYTES))

    name: Column = F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).cast("int").alias("block")
    rows = docs.select(name, F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("data"), F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"))
    kind = rows.schema["doc"].dataType.simpleString()

    def ask_anchors(table: pa.Table) -> pa.Table:
        found, several, _ = Block(table).anchors(buckets)
        names, heads = np.unique(found >> np.uint64(32), return_index=True)
        values, flags = np.split((found & np.uint64(0xFFFFFFFF)).astype(np.uint32), heads[1:]), np.split(several, heads[1:])
        return pa.table(
            {
                "bucket": pa.array(names.astype(np.int32)),
                "block": pa.array([table["block"][0].as_py()] * len(names), pa.int32()),
                "names": pa.array([x.tobytes() for x in values[: len(names)]], pa.binary()),
                "several": pa.array([np.packbits(x).tobytes() for x in flags[: len(names)]], pa.binary()),
            }
        )

    def find_shared(table: pa.Table) -> pa.Table:
        names = packed(table["names"], np.uint32)
        sizes = [len(x) for x in names]
        several = np.concatenate([np.unpackbits(x, count=n) for x, n in zip(packed(table["several"], np.uint8), sizes, strict=True)]).astype(bool)
        found, at, n = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
        shared = n > 1
        shared[at[several]] = True
        answers = [np.packbits(x).tobytes() for x in split(shared[at], sizes)]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "shared": pa.array(answers, pa.binary()), "earlier": pa.nulls(len(answers), pa.binary())})

    def send_runs(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        *_, texts, heads, at = block.shared_runs(buckets, dict(zip(answers["bucket"].to_pylist(), answers["shared"].to_pylist(), strict=True)))
        order = np.argsort(at, kind="stable")
        names, edges = np.unique(at[order], return_index=True)
        parts = np.split(order, edges[1:])[: len(names)]
        lengths = np.array([len(x) for x in texts], np.uint8)
        anchors, firsts = (block.anchor[heads] - block.first[heads]).astype(np.uint8), block.keys[block.doc[heads]]
        return pa.table(
            {
                "bucket": pa.array(names.astype(np.int32)),
                "block": pa.array([table["block"][0].as_py()] * len(names), pa.int32()),
                "texts": pa.array([b"".join([texts[i] for i in part.tolist()]) for part in parts], pa.binary()),
                "lengths": pa.array([lengths[part].tobytes() for part in parts], pa.binary()),
                "anchors": pa.array([anchors[part].tobytes() for part in parts], pa.binary()),
                "firsts": pa.array([firsts[part].tobytes() for part in parts], pa.binary()),
            }
        )

    def find_earlier(table: pa.Table) -> pa.Table:
        lengths, firsts = packed(table["lengths"], np.uint8), packed(table["firsts"], np.int64)
        sizes, first = [len(x) for x in lengths], np.concatenate(firsts)
        ends = np.cumsum(np.concatenate(lengths), dtype=np.int64).tolist()
        together = b"".join(table["texts"].to_pylist())
        numbers: dict[bytes, int] = {}
        at = np.array([numbers.setdefault(together[a:b], len(numbers)) for a, b in zip([0, *ends[:-1]], ends, strict=True)], np.int64)
        least = np.full(len(numbers), 2**63 - 1)
        np.minimum.at(least, at, first)
        # An anchor stands in a run as its number in three digits: the order is another, but equal stays equal.
        anchor = np.empty(len(numbers), np.int64)
        anchor[at] = np.concatenate(packed(table["anchors"], np.uint8))
        known: dict[bytes, int] = {}
        short = []
        for run, a in zip(numbers, anchor.tolist(), strict=True):
            number = known.setdefault(run[a : a + PIECE], len(known))
            short.append(run[:a] + bytes((number // 64516, number // 254 % 254, number % 254)) + run[a + PIECE :])
        # UTF-8 has no byte 255, so all symbols can move up by one and leave 0 free.
        each = np.array([len(x) for x in short], np.int64)
        data = np.frombuffer(b"".join(short), np.uint8) + np.uint8(1)
        string, start, owner = least_by_window(data, np.cumsum(each), each, least, WIDTH - PIECE + 3)
        table_of = np.full((len(numbers), SPAN), 2**63 - 1)
        table_of[string, start] = owner
        earlier = ((table_of[at] < first[:, None]) << np.arange(SPAN)).sum(axis=1).astype(np.uint32)
        answers = [x.tobytes() for x in split(earlier, sizes)]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "shared": pa.nulls(len(answers), pa.binary()), "earlier": pa.array(answers, pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        known = {name: dict(x for x in zip(answers["bucket"].to_pylist(), answers[name].to_pylist(), strict=True) if x[1] is not None) for name in ("shared", "earlier")}
        runs, text, _, heads, at = block.shared_runs(buckets, known["shared"])
        firsts = block.keys[block.doc[heads]]
        earlier = np.zeros(len(firsts), np.uint32)
        order = np.argsort(at, kind="stable")
        if len(order):
            earlier[order] = np.concatenate([np.frombuffer(known["earlier"][b], np.uint32) for b in np.unique(at).tolist()])
        # A later document of the block that has a run repeats all of it.
        masks = np.where(block.keys[block.doc[runs]] > firsts[text], np.uint32(2**SPAN - 1), earlier[text]) if len(runs) else earlier
        edges = np.zeros(len(block.data) + 1, np.int32)
        for k in range(SPAN):
            hit = block.first[runs[((masks >> np.uint32(k)) & np.uint32(1)).astype(bool) & (block.count[runs] > k)]] + k
            np.add.at(edges, hit, 1)
            np.add.at(edges, hit + WIDTH, -1)
        gone = np.cumsum(edges[:-1]) > 0
        n_removed, n_spans, left = [], [], []
        for a, b in zip(block.starts.tolist(), block.ends.tolist(), strict=True):
            part = gone[a:b]
            n_removed.append(int(part.sum()))
            n_spans.append(int(part[:1].sum() + (part[1:] & ~part[:-1]).sum()))
            rest = block.data[a:b][~part].tobytes() if n_removed[-1] else block.bytes[a:b]
            left.append(rest.decode(errors="ignore").encode() if as_text else rest)
        return pa.table(
            {
                "doc": table["doc"].take(pa.array(block.order, pa.int64())),
                "n_bytes": pa.array(block.ends - block.starts, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "n_spans": pa.array(n_spans, pa.int64()),
                "left": pa.array(left, pa.binary()),
            }
        )

    by_block = rows.groupBy("block")
    asked = by_block.applyInArrow(ask_anchors, "bucket int, block int, names binary, several binary")
    shared = asked.groupBy("bucket").applyInArrow(find_shared, "block int, bucket int, shared binary, earlier binary")
    sent = by_block.cogroup(shared.groupBy("block")).applyInArrow(send_runs, "bucket int, block int, texts binary, lengths binary, anchors binary, firsts binary")
    earlier = sent.groupBy("bucket").applyInArrow(find_earlier, "block int, bucket int, shared binary, earlier binary")
    known = shared.unionByName(earlier)
    return by_block.cogroup(known.groupBy("block")).applyInArrow(cut, f"doc {kind}, n_bytes long, n_removed long, n_spans long, left binary")


def repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is removed from every row: key, n_bytes, n_removed, n_spans (removed runs), kept_sha256.

    A null text counts as empty. Rows with the same key count as one document and keep what they share; a null key
    comes before all others.
    """
    found = remove(docs, key, text, [key])
    return found.select(F.col("doc")[key].alias(key), "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns of `docs`, repeated passages cut from the text; a character cut in two goes whole."""
    found = remove(docs, key, text, docs.columns, as_text=True)
    whole = F.when(F.col("n_removed") == 0, F.col("doc")[text]).otherwise(F.col("left").cast("string"))
    return found.select(*[whole.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
