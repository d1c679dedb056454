"""Near-duplicate documents with order-keeping MinHash.

A text is a sequence of five-word shingles, each labelled with its occurrence number. A sketch takes the few labelled
shingles with the smallest hash values and keeps them in text order, so that two texts share a sketch the more often
the more of their shingles agree in content and order. Texts that share a sketch are candidates; an alignment within a
band, as wide as the asked similarity allows, confirms or rejects them.

The similarity of two texts is a / (m + n - a) for m and n shingles of which a can be aligned in order. Confirmed links
are followed through, so a group is a connected component of links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolkit.llm.batches import text_slices
from enrolkit.llm.components import connected
from enrolkit.llm.words import STEP, hash_words, mixed, words_of
from enrolkit.session import discard, materialize

SHINGLE = 5
SIMILARITY = 0.8
# At similarity 0.8 two texts share one sketch of 4 shingles with probability 0.4, and none of 24 with about 4 in a million.
SKETCHES = 24
SKETCH_SIZE = 4
# Characters of the members that a task holds in memory, and of those that it compares with them.
BLOCK_CHARS = 16_000_000
PART_CHARS = 64_000_000
# Shingles shared with open members that are looked at together; bounds the memory that one long text takes.
MATCHES = 1_000_000

_seeds = np.random.default_rng(5)
XORS = _seeds.integers(0, 2**63, (SKETCHES, 1), np.uint64)
FACTORS = _seeds.integers(0, 2**63, (SKETCHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(hashed: np.ndarray) -> np.ndarray:
    """Codes of all runs of SHINGLE words; a shorter text is one shingle."""
    width = min(SHINGLE, len(hashed))
    codes = np.zeros(max(0, len(hashed) - width + 1), np.uint64)
    for k in range(width):
        codes = mixed(codes * STEP + hashed[k : len(hashed) - width + 1 + k])
    return codes


def labelled(codes: np.ndarray) -> np.ndarray:
    """Make repeated shingles differ by their occurrence number."""
    order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    if first.all():
        return codes
    at = np.arange(len(codes))
    number = np.empty(len(codes), np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return np.where(number > 0, mixed(codes + number * STEP), codes)


def sketch(codes: np.ndarray) -> np.ndarray:
    """One key for each of SKETCHES samples of the SKETCH_SIZE smallest labelled shingles, in text order."""
    codes = labelled(codes)
    if len(codes) > SKETCH_SIZE:
        picked = np.argpartition((codes[None, :] ^ XORS) * FACTORS, SKETCH_SIZE - 1, axis=1)[:, :SKETCH_SIZE]
        chosen = codes[np.sort(picked, axis=1)]
    else:
        chosen = np.broadcast_to(codes, (SKETCHES, len(codes)))
    keys = FACTORS[:, 0]
    for k in range(chosen.shape[1]):
        keys = mixed(keys * STEP + chosen[:, k])
    return keys.view(np.int64)


def edits_within(a: list[int], b: list[int], most: int) -> int | None:
    """Insertions and deletions that turn a into b, or None beyond `most`; looks only at diagonals within that band."""
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    m, n = len(a), len(b)
    if abs(m - n) > most:
        return None
    reach = [0] * (2 * most + 3)  # furthest place in a for each diagonal (place in a - place in b)
    zero = most + 1
    for edits in range(most + 1):
        for diagonal in range(-edits, edits + 1, 2):
            at = zero + diagonal
            if edits == 0:
                i = 0
            elif diagonal == -edits or (diagonal != edits and reach[at - 1] < reach[at + 1]):
                i = reach[at + 1]
            else:
                i = reach[at - 1] + 1
            j = i - diagonal
            while i < m and 0 <= j < n and a[i] == b[j]:
                i += 1
                j += 1
            reach[at] = i
            if i >= m and j >= n:
                return edits
    return None


def similar(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether the order-keeping similarity of two shingle sequences is at least `least`."""
    total = len(a) + len(b)
    # a/(m+n-a) >= s  <=>  edits = m+n-2a <= (m+n)(1-s)/(1+s)
    most = int(total * (1 - least) / (1 + least) + 1e-9)
    if len(a) == 0 or len(b) == 0 or abs(len(a) - len(b)) > most:
        return False
    # Shingles that one side has in excess can't be aligned; this settles most unlike pairs.
    both = np.sort(np.concatenate([labelled(a), labelled(b)]))
    if total - 2 * int((both[1:] == both[:-1]).sum()) > most:
        return False
    return edits_within(a.tolist(), b.tolist(), most) is not None


@lru_cache(maxsize=16)
def codes_of(text: str) -> np.ndarray:
    """Shingles of a text; pairs with one leader come one after another."""
    return shingles(hash_words(words_of(text)))


def scan(docs: DataFrame, text: str) -> DataFrame:
    """One stored row per document: row number, all columns as struct `doc`, hash of its words, sketch keys."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_text = (x.append_column("text", x["doc"].field(text)) for x in batches)
        for batch in text_slices(with_text, "text"):
            texts = [words_of(x) for x in batch["text"].to_pylist()]
            hashed = hash_words([w for x in texts for w in x])
            ends = np.cumsum([len(x) for x in texts])
            copies, keys = [], []
            for words, end in zip(texts, ends, strict=True):
                copies.append(hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest() if words else None)
                keys.append(sketch(shingles(hashed[end - len(words) : end])) if words else None)
            yield pa.record_batch({"row": batch["row"], "doc": batch["doc"], "copy": pa.array(copies, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64()))})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return materialize(rows.mapInArrow(read, f"row long, doc {rows.schema['doc'].dataType.simpleString()}, copy binary, keys array<long>"), compression="zstd")


def confirm(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The (node, leader) pairs whose texts are similar."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [similar(codes_of(a), codes_of(b), least) for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True)]
            yield batch.select(["node", "leader"]).filter(pa.array(same, pa.bool_()))

    a = texts.select(F.col("node"), F.col("text").alias("a"))
    b = texts.select(F.col("node").alias("leader"), F.col("text").alias("b"))
    return pairs.join(a, "node").join(b, "leader").select("node", "leader", "a", "b").mapInArrow(align, "node long, leader long")


class OpenMembers:
    """Members of a bucket that aren't in its largest component, indexed by their shingles.

    Every other member is held against all of them at once. Members that have reached the largest component leave the
    index: a link between two components is still found, as the members of the other one stay.
    """

    def __init__(self, main: int, least: float) -> None:
        self.main, self.least = main, least
        self.members: list[tuple[int, int, np.ndarray]] = []
        self.joined: dict[int, int] = {}
        self.seen, self.due = 0, 0

    def component(self, root: int) -> int:
        while root in self.joined:
            root = self.joined[root]
        return root

    def index(self) -> None:
        main = self.component(self.main)
        self.members = [x for x in self.members if self.component(x[1]) != main]
        self.sizes = np.array([len(codes) for *_, codes in self.members], np.int64)
        codes = np.concatenate([labelled(codes) for *_, codes in self.members] or [np.zeros(0, np.uint64)])
        order = np.argsort(codes)
        self.codes, self.owners = codes[order], np.repeat(np.arange(len(self.members)), self.sizes)[order]

    def links(self, node: int, root: int, text: str) -> Iterator[tuple[int, int]]:
        """Links of a member to open members of other components, as far as they join components."""
        if self.seen == self.due:
            self.index()
            self.due = max(16, 2 * self.due)
        self.seen += 1
        if not self.members:
            return
        codes = codes_of(text)
        marks = labelled(codes)
        first = np.searchsorted(self.codes, marks)
        found = np.searchsorted(self.codes, marks, "right") - first
        shared = np.zeros(len(self.members), np.int64)
        for part in np.array_split(np.arange(len(marks)), found.sum() // MATCHES + 1):
            n = found[part]
            at = np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared += np.bincount(self.owners[at], minlength=len(self.members))
        total = self.sizes + len(codes)
        for i in np.flatnonzero(total - 2 * shared <= total * (1 - self.least) / (1 + self.least) + 1e-9):
            other, its_root, its_codes = self.members[i]
            a, b = self.component(root), self.component(its_root)
            if a != b and similar(codes, its_codes, self.least):
                self.joined[a] = b
                yield node, other


def links_between(members: DataFrame, roots: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links that join the components `roots` inside the buckets of `members` (node, bucket).

    Members outside a bucket's largest component are held against all its members, so no pair of two components is
    left out. Large buckets are cut into blocks of open members and parts of all members; every block meets every part.
    """
    sized = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).join(texts.select("node", F.length("text").alias("chars")), "node")
    components = sized.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"), F.bit_xor(F.xxhash64("node")).alias("nodes"))
    buckets = components.groupBy("bucket").agg(F.count("*").alias("components"), F.max(F.struct("n", "root", "chars")).alias("main"), F.sum("n").alias("size"), F.sum("chars").alias("all"), F.bit_xor("nodes").alias("nodes"))
    # Many sketches put the same members together; one such bucket is enough.
    buckets = buckets.where("components > 1").dropDuplicates(["size", "nodes"])
    blocks, parts = F.ceil((F.col("all") - F.col("main.chars") + 1) / BLOCK_CHARS), F.ceil((F.col("all") + 1) / PART_CHARS)
    buckets = buckets.select("bucket", F.col("main.root").alias("main"), blocks.alias("blocks"), parts.alias("parts"))
    as_open = "transform(sequence(0, parts - 1), x -> struct(pmod(xxhash64(node), blocks) as block, x as part, false as against))"
    as_any = "transform(sequence(0, blocks - 1), x -> struct(x as block, pmod(xxhash64(node), parts) as part, true as against))"
    placed = sized.join(buckets, "bucket").select("bucket", "main", "node", "root", F.expr(f"explode(if(root = main, {as_any}, concat({as_open}, {as_any})))").alias("at"))
    rows = placed.select("bucket", "main", "node", "root", "at.*").join(texts, "node").select("bucket", "block", "part", "against", "main", "node", "root", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_ = None, None
        for batch in text_slices(batches, "text"):
            found = []
            for *place, against, main, node, root, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if place != current:
                    current, open_ = place, OpenMembers(main, least)
                if against:
                    found += open_.links(node, root, text)
                else:
                    open_.members.append((node, root, codes_of(text)))
            yield pa.record_batch({"node": pa.array([a for a, _ in found], pa.int64()), "leader": pa.array([b for _, b in found], pa.int64())})

    place = ["bucket", "block", "part"]
    return rows.repartition(*place).sortWithinPartitions(*place, "against").mapInArrow(compare, "node long, leader long")


def links(nodes: DataFrame, texts: DataFrame, least: float) -> list[DataFrame]:
    """Confirmed links (node, leader) between distinct texts that share sketches, as stored stages.

    First all members of a bucket are compared with one leader, the member that shares most sketches with others; this
    joins most near copies, with work in proportion to the bucket. Members can resemble each other and not the leader,
    so buckets that these links leave in several components are then searched for every link between those.
    """
    keys = nodes.select("node", F.posexplode("keys").alias("number", "key")).select("node", F.xxhash64("number", "key").alias("bucket"))
    sizes = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(keys.join(sizes, "bucket"))
    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    ranked = members.select("bucket", "node").join(weight, "node")
    leaders = ranked.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("node")).alias("node"))).alias("best"))
    pairs = members.join(leaders.select("bucket", (-F.col("best.node")).alias("leader")), "bucket").where("node != leader")
    confirmed = materialize(confirm(pairs.select("node", "leader").distinct(), texts, least))
    roots = connected(confirmed, "node", "leader")
    # The leader has met the only other member of a bucket of two.
    further = materialize(links_between(members.where("size > 2").select("node", "bucket"), roots, texts, least))
    discard(members, roots)
    return [confirmed, further]


def grouped(scanned: DataFrame, key: str, text: str, least: float) -> DataFrame:
    """For each scanned row, without its text: (row, id, group_id, first); `first` marks one row of each group."""
    nodes = materialize(scanned.where("copy is not null").groupBy("copy").agg(F.min("row").alias("node"), F.any_value("keys").alias("keys")))
    # Only texts that share a sketch with another text are read again.
    keys = nodes.select("node", F.posexplode("keys").alias("number", "key"))
    shared = keys.join(keys.groupBy("number", "key").count().where("count > 1"), ["number", "key"], "left_semi").select("node").distinct()
    texts = materialize(scanned.select(F.col("row").alias("node"), F.col("doc")[text].alias("text")).join(shared, "node", "left_semi"), compression="zstd")
    found = links(nodes, texts, least)
    none = nodes.sparkSession.createDataFrame([], "node long, leader long")
    roots = connected(reduce(DataFrame.unionByName, found, none), "node", "leader")
    discard(texts, *found)
    rows = scanned.select("row", "copy", F.col("doc")[key].alias("id"))
    rows = rows.join(nodes.select("copy", "node"), "copy", "left").join(roots, "node", "left")
    rows = rows.withColumn("root", F.coalesce("root", "node", "row"))
    firsts = rows.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("head"))
    return rows.join(firsts, "root").select("row", "id", F.col("head.id").alias("group_id"), (F.col("row") == F.col("head.row")).alias("first"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Return (key, group_id, is_first) for every row; `group_id` is the smallest key of the row's group.

    Texts with equal words are copies. A null text or one without words resembles nothing and is a group of its own;
    repeated rows fall into one group; a null key comes last when the first of a group is chosen.
    """
    found = grouped(scan(docs.select(key, text), text), key, text, least)
    return found.select(F.col("id").alias(key), "group_id", F.col("first").alias("is_first"))


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """The first document of each group, with all columns."""
    scanned = scan(docs, text)
    # which rows stay is settled without their texts; these move once, at the end
    kept = materialize(grouped(scanned, key, text, least).where("first").select("row"))
    return scanned.join(kept, "row", "left_semi").select(*[F.col("doc")[c].alias(c) for c in docs.columns])
