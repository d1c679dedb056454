"""Document quality rules: word statistics, and lines that recur across the documents of one host.

Boilerplate (menus, notices, templates) shows as the same line in many documents of a host. Lines are normalised and
hashed, distinct documents are counted per host and line, lines in too large a share of the host's documents are
removed, and a document that loses most of its words is rejected. Copies and near copies of a text count as one
document, so copying a document doesn't turn its lines into boilerplate, even if every copy is changed a little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolkit.llm.batches import text_slices
from enrolkit.llm.near_copies import near_duplicates
from enrolkit.session import discard, materialize

BLANKS = " \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PCT = 20
# A line is boilerplate in more than this share of a host's distinct documents, if these are more than MAX_DOCS_PER_LINE.
MAX_DOCS_PCT = 5
MAX_DOCS_PER_LINE = 10
# A document is depleted when less than this share of its words is left.
MIN_LEFT_PCT = 50

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of WINDOW words that occur at least twice, first occurrences included."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    codes, size = ids, len(numbers)
    for k in range(1, WINDOW):
        if int(codes.max()) * size >= 2**62:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes[:-1] * size + ids[k:]
    ordered = np.sort(codes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice) == 0:
        return 0
    starts = np.flatnonzero(np.isin(codes, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def short_hash(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def normal_line(line: str) -> str:
    """A line as it is compared across documents: lower case, single blanks."""
    return " ".join(line.lower().split())


def read_text(text: str) -> tuple[list[int], list[dict[str, int]]]:
    """STATISTICS of a text, and hash and word count of each distinct normalised line that has a word."""
    data = text.encode()
    words = data.split()
    blanks = len(data) - len(data.translate(None, BLANKS.encode()))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    found: dict[int, int] = {}
    for line in lines:
        key = short_hash(normal_line(line).encode())
        found[key] = found.get(key, 0) + len(line.encode().split())
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return (
        [len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)), repeated_words(words)],
        [{"line": k, "words": n} for k, n in found.items()],
    )


LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))


def scan(docs: DataFrame, host: str, text: str, carry: list[str]) -> DataFrame:
    """One stored row per document: a row number, the host, `carry` as struct `doc`, statistics and lines."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = [x or "" for x in batch["text"].to_pylist()]
            found = [read_text(x) for x in texts]
            columns = {"row": batch["row"], "host": batch["host"], "doc": batch["doc"], "copy": pa.array([short_hash(x.encode()) for x in texts], pa.int64())}
            columns |= {name: pa.array([x[0][i] for x in found], pa.int64()) for i, name in enumerate(STATISTICS)}
            yield pa.record_batch(columns | {"lines": pa.array([x[1] for x in found], LINES)})

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(host).cast("string").alias("host"), F.col(text).alias("text"), F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc")
    )
    kind = rows.schema["doc"].dataType.simpleString()
    statistics = ", ".join(f"{name} long" for name in STATISTICS)
    return materialize(rows.mapInArrow(read, f"row long, host string, doc {kind}, copy long, {statistics}, lines array<struct<line: long, words: long>>"), compression="zstd")


def documents_per_line(lines: DataFrame) -> DataFrame:
    """Distinct documents `n` with each line of a host."""
    # The distinct step combines inside each task, so a line that is everywhere never meets in one.
    return lines.select("host", "line", "copy").distinct().groupBy(F.col("host").alias("at"), F.col("line").alias("common")).agg(F.count("*").alias("n"))


def common_lines(scanned: DataFrame, text: str, max_docs: int) -> DataFrame:
    """The lines (row, host, line, words) that are boilerplate, near copies counted as one document.

    Near copies are looked for among all documents with a common line. They count as one in the size of their host too,
    so a line may turn out as common only once they are known; then the documents with that line are searched as well.
    """
    lines = scanned.select("row", "host", "copy", F.inline("lines"))
    here = F.col("host").eqNullSafe(F.col("at")) & (F.col("line") == F.col("common"))
    # Counts only fall once near copies are known, so no other line can be common.
    frequent = materialize(documents_per_line(lines).where(F.col("n") > max_docs))
    groups = scanned.sparkSession.createDataFrame([], "row long, group long")
    searched = 0
    while True:
        known = scanned.select("row", "host", "copy").join(groups, "row", "left").select("host", F.coalesce("group", "copy").alias("copy"))
        hosts = known.distinct().groupBy(F.col("host").alias("of")).agg(F.greatest(F.lit(max_docs), F.count("*") * MAX_DOCS_PCT / 100).alias("most"))
        # Stored first, so that Spark knows its size: as long as it is small, lines stay where they are.
        common = materialize(frequent.join(hosts, F.col("at").eqNullSafe(F.col("of"))).where("n > most").select("at", "common", "most"))
        hits = materialize(lines.join(common, here).drop("at", "common"))
        discard(common)
        rows = hits.select("row").distinct()
        found = rows.count()
        if found == searched:
            break
        texts = materialize(scanned.select("row", F.col("doc")[text].alias("text")).join(rows, "row", "left_semi"), compression="zstd")
        groups = materialize(near_duplicates(texts, "row").select("row", F.xxhash64("group_id").alias("group")))
        discard(texts, hits)
        searched = found
    counted = documents_per_line(hits.join(groups, "row", "left").withColumn("copy", F.coalesce("group", "copy")))
    return hits.join(counted, here).where("n > most")


def judge(scanned: DataFrame, text: str, max_docs: int, min_left_pct: int) -> DataFrame:
    """Add `base_failed`, `removed` (hashes of the lines to remove, null for none) and `kept` to scanned rows."""
    hits = common_lines(scanned, text, max_docs)
    lost = hits.groupBy("row").agg(F.collect_list("line").alias("removed"), F.sum("words").alias("lost"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    depleted = (left < MIN_WORDS) | (100 * left < min_left_pct * F.col("n_words"))
    return scanned.join(lost, "row", "left").withColumns({"base_failed": failed, "kept": ~failed & ~depleted})


def quality(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text", max_docs: int = MAX_DOCS_PER_LINE, min_left_pct: int = MIN_LEFT_PCT) -> DataFrame:
    """Statistics and verdict of every row: key, STATISTICS, `base_failed`, `kept`, `n_lines_removed`.

    A null text counts as empty and fails for its word count; rows with a null host form a host of their own;
    repeated rows are judged one by one.
    """
    found = judge(scan(docs, host, text, [key, text]), text, max_docs, min_left_pct)
    removed = F.coalesce(F.size("removed"), F.lit(0)).cast("long")
    return found.select(F.col("doc")[key].alias(key), *STATISTICS, "base_failed", "kept", F.when(removed > 0, removed).otherwise(0).alias("n_lines_removed"))


def clean(docs: DataFrame, host: str = "source", text: str = "text", max_docs: int = MAX_DOCS_PER_LINE, min_left_pct: int = MIN_LEFT_PCT) -> DataFrame:
    """The documents that are kept, with all their columns, their boilerplate lines removed from the text."""
    found = judge(scan(docs, host, text, docs.columns), text, max_docs, min_left_pct).where("kept").select("doc", "removed")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for one, removed in zip(batch["text"].to_pylist(), batch["removed"].to_pylist(), strict=True):
                if removed:
                    gone = set(removed)
                    one = "\n".join(x for x in one.split("\n") if not x.strip(BLANKS) or short_hash(normal_line(x).encode()) not in gone)
                texts.append(one)
            yield pa.record_batch({"doc": batch["doc"], "text": pa.array(texts, pa.string())})

    kind = found.schema["doc"].dataType.simpleString()
    cleaned = found.select("doc", F.col("doc")[text].alias("text"), "removed").mapInArrow(strip, f"doc {kind}, text string")
    return cleaned.select(*[F.col("text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
