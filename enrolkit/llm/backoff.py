"""Stupid-backoff scores of documents under the n-gram counts of the whole corpus.

A word's score is the relative frequency of the longest n-gram that ends in it and is known, times DISCOUNT for every
word by which the n-gram had to be shortened. Counts leave out the scored document itself, or every n-gram would be
known. A document's score is the sum of the logarithms.

The count table is partitioned by ranges of n-gram hash values. Documents are read in blocks; a block sends the distinct
n-grams of its documents with their counts to the partitions, where the counts are added up, and gets the totals back
for the join with its documents' n-grams. Sorted hash values are sent as compressed differences, a few bytes each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolkit.llm.words import STEP, hashed_texts, mixed
from enrolkit.session import materialize

ORDER = 3
DISCOUNT = 0.4
BLOCK_BYTES = 8_000_000
# Bits that a hash value has beyond those that number all n-grams: one in 16 million shares its value with another.
SPARE_BITS = 24


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers in compressed byte planes."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).reshape(-1).view("<u8")


class Block:
    """All n-grams of a block's documents: codes sorted, with the document of each."""

    def __init__(self, table: pa.Table, order: int, bits: int) -> None:
        words, self.ends = hashed_texts(table["text"].to_pylist())
        self.sizes = np.diff(self.ends, prepend=0)
        doc = np.repeat(np.arange(len(self.ends)), self.sizes)
        place = np.arange(len(words)) - np.repeat(self.ends - self.sizes, self.sizes)
        codes, docs, self.at, grams = [], [], [], words
        for n in range(1, order + 1):
            if n > 1:
                grams = np.concatenate([[np.uint64(0)], mixed(grams[:-1] * STEP + words[1:])]) if len(words) else words
            at = np.flatnonzero(place >= n - 1)
            codes.append(mixed(grams[at] + np.uint64(n)) >> np.uint64(64 - bits))
            docs.append(doc[at])
            self.at.append(at)
        self.n_words, self.codes, self.docs = len(words), np.concatenate(codes), np.concatenate(docs)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self.codes, return_counts=True)

    def elsewhere(self, totals: np.ndarray) -> list[np.ndarray]:
        """For each order, how often the n-gram that ends at each word occurs in other documents; -1 for none there."""
        sort = np.lexsort((self.docs, self.codes))
        codes, docs = self.codes[sort], self.docs[sort]
        new_code = np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)]
        heads = np.flatnonzero(new_code | np.concatenate([[True], docs[1:] != docs[:-1]])[: len(codes)])
        own = np.diff(np.append(heads, len(codes)))
        rest = np.empty(len(codes), np.int64)
        rest[sort] = totals[np.cumsum(new_code) - 1] - np.repeat(own, own)
        found, start = [], 0
        for at in self.at:
            counts = np.full(self.n_words, -1)
            counts[at] = rest[start : start + len(at)]
            found.append(counts)
            start += len(at)
        return found


def log_scores(counts: list[np.ndarray], discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of each word's score, and whether it still has to be divided by the number of all words.

    A word that occurs nowhere else counts half.
    """
    logs, open_ = np.zeros(len(counts[0])), np.ones(len(counts[0]), bool)
    for n in range(len(counts), 1, -1):
        context = np.concatenate([[-1], counts[n - 2][:-1]])[: len(open_)]
        known = open_ & (counts[n - 1] > 0)
        # A context is as frequent as its n-grams, except for a shared hash value.
        logs[known] += np.log(counts[n - 1][known] / np.maximum(context, counts[n - 1])[known])
        open_ &= ~known
        logs[open_ & (counts[n - 1] >= 0)] += math.log(discount)
    logs[open_] += np.log(np.maximum(counts[0][open_], 0.5))
    return logs, open_


def score(docs: DataFrame, key: str = "doc_id", text: str = "text", order: int = ORDER, discount: float = DISCOUNT) -> DataFrame:
    """Return (key, n_words, log_score, mean_log_score) for every row.

    A text without words has score 0 and no mean. Repeated rows count as documents of their own, so copies know each
    other's n-grams.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = parts = max(1, round(size / BLOCK_BYTES))
    bits = min(64, max(1, size * order // 4).bit_length() + SPARE_BITS)

    name = F.pmod(F.xxhash64(F.col(key), F.octet_length(text)), F.lit(blocks)).cast("int").alias("block")
    rows = docs.select(name, F.col(key).alias("key"), F.col(text).alias("text"))
    edges = np.array([(p << bits) // parts for p in range(1, parts)], np.uint64)

    def send(table: pa.Table) -> pa.Table:
        names, counts = Block(table, order, bits).distinct()
        cuts = np.searchsorted(names, edges)
        found = [(p, pack(np.diff(n, prepend=np.uint64(0))), pack(c)) for p, (n, c) in enumerate(zip(np.split(names, cuts), np.split(counts, cuts), strict=True)) if len(n)]
        columns = list(zip(*found, strict=True)) or [[]] * 3
        block = pa.array([table["block"][0].as_py()] * len(found), pa.int32())
        return pa.table([pa.array(columns[0], pa.int32()), block, pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())], names=["part", "block", "names", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        names = [np.cumsum(unpack(x), dtype=np.uint64) for x in table["names"].to_pylist()]
        counts = np.concatenate([unpack(x) for x in table["counts"].to_pylist()]).astype(np.int64)
        _, at = np.unique(np.concatenate(names), return_inverse=True)
        totals = np.bincount(at, counts).astype(np.int64)[at]
        answers = np.split(totals, np.cumsum([len(x) for x in names])[:-1])
        return pa.table({"block": table["block"], "part": table["part"], "totals": pa.array([pack(x) for x in answers], pa.binary())})

    def apply(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, order, bits)
        n_docs = len(block.ends)
        totals = [unpack(x) for _, x in sorted(zip(answers["part"].to_pylist(), answers["totals"].to_pylist(), strict=True))]
        logs, open_ = log_scores(block.elsewhere(np.concatenate(totals).astype(np.int64) if totals else np.zeros(0, np.int64)), discount)
        doc = np.repeat(np.arange(n_docs), block.sizes)
        return pa.table(
            {
                "key": table["key"],
                "n_words": pa.array(block.sizes, pa.int64()),
                "logs": pa.array(np.bincount(doc, logs, n_docs), pa.float64()),
                "n_open": pa.array(np.bincount(doc, open_, n_docs).astype(np.int64), pa.int64()),
            }
        )

    by_block = rows.groupBy("block")
    totals = by_block.applyInArrow(send, "part int, block int, names binary, counts binary").groupBy("part").applyInArrow(add_up, "block int, part int, totals binary")
    kind = rows.schema["key"].dataType.simpleString()
    found = materialize(by_block.cogroup(totals.groupBy("block")).applyInArrow(apply, f"key {kind}, n_words long, logs double, n_open long"))
    n_words = found.agg(F.sum("n_words")).first()[0] or 0
    others = F.greatest(F.lit(n_words) - F.col("n_words"), F.lit(1))
    log_score = F.col("logs") - F.col("n_open") * F.log(others)
    return found.select(F.col("key").alias(key), "n_words", log_score.alias("log_score"), F.when(F.col("n_words") > 0, log_score / F.col("n_words")).alias("mean_log_score"))
