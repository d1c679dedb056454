"""Pack tokenised documents into sequences of fixed length, mixing sources in given proportions.

Every source is a queue of tokens. Sequences are filled window by window; in each window a queue is served what its share
of the window is, plus or minus what it was served too little or too much before, so its deficit never exceeds one
token. As the shares stay the same until a queue runs dry, what a queue has been served up to any window follows from a
formula, and every document finds its places by itself: no task waits for another, and deficits carry over between
windows and partitions alike. Inside a window a queue's tokens stand together, so documents are cut seldom.

The largest sources and those with a target share have queues of their own. All others share one, in which whole
documents are ordered by how far they are into their source, so that every stretch holds these sources in proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrolkit.llm.batches import text_slices
from enrolkit.llm.tokens import encoder
from enrolkit.session import materialize

SEQUENCE = 1024
WINDOW = 64 * SEQUENCE
# So many of the largest sources have queues of their own, besides those with a target share.
MAX_QUEUES = 256
# The queue of all other sources, and its tokens that are put in order together.
OTHERS = ()
CELL = 1 << 20
# A source, or OTHERS.
Queue = str | None | tuple[()]


@dataclass(frozen=True)
class Turn:
    """A stretch in which shares don't change: tokens `start` to `end` of a queue, mixed into places from `place`.

    `below` and `above` are the tokens of the queues before this one, without and with it, of `total` in the mix.
    """

    start: int
    end: int
    place: int
    below: int
    above: int
    total: int

    def served(self, window: int, size: int) -> int:
        """Tokens of this queue in all windows before `window`."""
        filled = min(window * size, self.total)
        return filled * self.above // self.total - filled * self.below // self.total

    def runs(self, first: int, last: int, size: int) -> Iterator[tuple[int, int, int]]:
        """Where tokens first to last of the queue go: (token, length, place) for each window."""
        at, last = max(first, self.start) - self.start, min(last, self.end) - self.start
        window = max(0, at * self.total // ((self.above - self.below) * size) - 2)
        while at < last:
            while self.served(window + 1, size) <= at:
                window += 1
            filled, full = min(window * size, self.total), min((window + 1) * size, self.total)
            lower = full * self.below // self.total - filled * self.below // self.total
            length = min(last, self.served(window + 1, size)) - at
            yield at + self.start, length, self.place + filled + lower + at - self.served(window, size)
            at += length


def turns(sizes: dict[Queue, int], shares: dict[str | None, float] | None, window: int) -> dict[Queue, list[Turn]]:
    """Divide queues into turns: shares hold until a queue is empty, then the others share its part."""
    left, done, place = {q: n for q, n in sizes.items() if n}, dict.fromkeys(sizes, 0), 0
    found: dict[Queue, list[Turn]] = {q: [] for q in sizes}
    while left:
        weights = {q: (shares or sizes).get(q, 0) for q in left}
        if not any(weights.values()):
            weights = dict(left)
        lasts = min(left[q] / w for q, w in weights.items() if w)
        take = {q: left[q] if w and left[q] / w == lasts else min(left[q], int(w * lasts)) for q, w in weights.items()}
        # A queue that is owed less than a token for each window gets all of them at once.
        for q in [q for q in take if 0 < take[q] * window < sum(take.values())]:
            n = take.pop(q)
            found[q].append(Turn(done[q], done[q] + n, place, 0, n, n))
            done[q], left[q], place = done[q] + n, left[q] - n, place + n
        below, total = 0, sum(take.values())
        for q, n in take.items():
            if n:
                found[q].append(Turn(done[q], done[q] + n, place, below, below + n, total))
            below, done[q], left[q] = below + n, done[q] + n, left[q] - n
        place += total
        left = {q: n for q, n in left.items() if n}
    return found


def tokenise(docs: DataFrame, tokenizer: str, end: int, key: str, source: str, text: str) -> DataFrame:
    """Stored ids of every document and its place among the tokens of its source in its part of the table."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stop, served = np.array([end], "<u4").tobytes(), {}
        for batch in text_slices(batches, "text"):
            ids = [x + stop for x in encoder(tokenizer).encode([x or "" for x in batch["text"].to_pylist()])]
            starts = []
            for name, one in zip(batch["source"].to_pylist(), ids, strict=True):
                starts.append(served.get(name, 0))
                served[name] = starts[-1] + len(one) // 4
            yield pa.record_batch([batch["part"], batch["key"], batch["source"], pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], names=["part", "key", "source", "start", "n", "ids"])

    rows = docs.select(F.spark_partition_id().alias("part"), F.col(key).alias("key"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return materialize(rows.mapInArrow(encode, f"part int, key {kind}, source string, start long, n long, ids binary"), compression="zstd")


def mixed(docs: DataFrame, cells: int) -> DataFrame:
    """Give documents of many sources their places `first` in one queue that holds the sources in proportion throughout."""
    # Each source has its own phase, or all sources of a single document would stand at the same point.
    phase = F.pmod(F.xxhash64("source"), F.lit(1_000_003)) / 1_000_003
    docs = docs.withColumn("way", (F.col("first") + phase * F.col("n")) / F.col("whole"))
    docs = docs.withColumn("cell", F.least(F.floor(F.col("way") * cells), F.lit(cells - 1)))
    sizes = docs.groupBy("cell").agg(F.sum("n").alias("m"))
    ahead = sizes.select("cell", (F.sum("m").over(Window.orderBy("cell")) - F.col("m")).alias("ahead"))
    inside = F.sum("n").over(Window.partitionBy("cell").orderBy("way", "source", "first")) - F.col("n")
    return docs.withColumn("inside", inside).join(ahead, "cell").withColumn("first", F.col("inside") + F.col("ahead")).drop("way", "cell", "inside", "ahead")


def pack(
    docs: DataFrame, tokenizer: str, end: int = 0, shares: dict[str | None, float] | None = None, key: str = "doc_id", source: str = "source", text: str = "text", sequence: int = SEQUENCE, window: int = WINDOW
) -> DataFrame:
    """Return the pieces of all sequences: key, start, length, doc_tokens, sequence_id, offset, ids.

    A document is its ids and the id `end`; each id is in one piece. All sequences are full but the last. `shares` are
    the target proportions of the sources; without them sources are mixed in the proportions that they have. A null
    text counts as empty, a null source is a source too, repeated rows are packed one by one. `ids` holds
    little-endian unsigned 32-bit integers.
    """
    tokens = tokenise(docs, tokenizer, end, key, source, text)
    parts = materialize(tokens.groupBy("part", "source").agg(F.sum("n").alias("n")))
    by_source = parts.groupBy("source").agg(F.sum("n").alias("n"))
    asked = F.col("source").isin([q for q in shares or {} if q is not None]) | (F.col("source").isNull() & F.lit(None in (shares or {})))
    largest = by_source.where("source is not null").orderBy(F.desc("n"), "source").limit(MAX_QUEUES)
    sizes = {r.source: r.n for r in [*largest.collect(), *by_source.where(asked).collect()]}
    others = (by_source.agg(F.sum("n")).first()[0] or 0) - sum(sizes.values())
    plan = turns({q: sizes[q] for q in sorted(sizes, key=lambda q: (q is None, q))} | {OTHERS: others}, shares, window)
    own = F.when(F.col("source").isNull(), F.lit(None in sizes)).otherwise(F.col("source").isin([q for q in sizes if q is not None]))
    by_part = Window.partitionBy("source")
    offsets = parts.select(F.col("part").alias("at"), F.col("source").alias("of"), (F.sum("n").over(by_part.orderBy("part")) - F.col("n")).alias("base"), F.sum("n").over(by_part).alias("whole"), own.alias("own"))
    placed = tokens.join(offsets, F.expr("part = at and source <=> of")).select("key", "source", "own", "whole", (F.col("start") + F.col("base")).alias("first"), "n", "ids")
    if others:
        placed = placed.where("own").unionByName(mixed(placed.where("not own"), others // CELL + 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            at, rows = [], []
            for row, (source, own, first, n, ids) in enumerate(zip(*(batch[c].to_pylist() for c in ("source", "own", "first", "n", "ids")), strict=True)):
                for turn in plan[source if own else OTHERS]:
                    for token, length, to in turn.runs(first, first + n, window) if turn.start < first + n and turn.end > first else ():
                        while length:
                            most = min(length, sequence - to % sequence)
                            begin = token - first
                            at.append(row)
                            rows.append((begin, most, n, to // sequence, to % sequence, ids[4 * begin : 4 * (begin + most)]))
                            token, length, to = token + most, length - most, to + most
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.record_batch([batch["key"].take(pa.array(at, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=[key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = placed.schema["key"].dataType.simpleString()
    return placed.mapInArrow(place, f"`{key}` {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
