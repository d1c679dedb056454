"""How document filters overlap: what each one removes in every order, and its fair share of all removals.

A corpus goes through five filters. What a filter appears to remove depends on the filters before it, so its use can't be
read off one run. Documents are counted by the set of filters that they fail; from that, the removals of every
coalition of filters follow, and from those the figures of all orders. A filter's fair share (its Shapley value) is the
exact solution of a least-squares fit of the coalitions' removals, weighted by their size, under the condition that all
shares add up to all removals.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrolkit.llm.batches import text_slices

# One letter a filter; the bit of a filter in a set of them is its place here.
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PCT = 50
MAX_CAPITALS_PCT = 3
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOL_SET = b"#$%&*|"

REPORT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def failed_filters(text: str) -> int:
    """The filters, as bits, that a text fails by itself; all but COPY."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return (
        bit(SHORT) * (len(words) < MIN_WORDS)
        | bit(REPETITIVE) * (100 * len(set(words)) < MIN_DISTINCT_PCT * len(words))
        | bit(SHOUTING) * (100 * capitals > MAX_CAPITALS_PCT * len(text))
        | bit(SYMBOLS) * (len(data.translate(None, SYMBOL_SET)) < len(data))
    )


def scan(docs: DataFrame, key: str, part: str, text: str) -> DataFrame:
    """(id, part, failed, digest) of every row: the filters that its text fails, and the text's digest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = [x or "" for x in batch["text"].to_pylist()]
            failed = pa.array([failed_filters(x) for x in texts], pa.int32())
            digests = pa.array([hashlib.blake2b(x.encode(), digest_size=16).digest() for x in texts], pa.binary())
            yield pa.record_batch([batch["id"], batch["part"], failed, digests], names=["id", "part", "failed", "digest"])

    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))
    return rows.mapInArrow(read, f"id {rows.schema['id'].dataType.simpleString()}, part string, failed int, digest binary")


def count_failures(docs: DataFrame, labels: DataFrame, key: str = "doc_id", part: str = "lang", text: str = "text") -> DataFrame:
    """Documents by part and set of failed filters: (part, failed, n, good, toxic).

    Equal texts are counted together before they meet, so a text that makes up much of the corpus fills no task.
    """
    marks = labels.groupBy(F.col(key).alias("of")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = scan(docs, key, part, text).join(marks, F.col("id") == F.col("of"), "left")
    marked = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    ids = rows.groupBy("id", "part", "failed", "digest", *marked).agg(F.count("*").alias("copies"))
    place = F.struct(F.col("id").isNull().alias("last"), "id")
    texts = ids.groupBy("digest", "failed", "part", "good", "toxic").agg(F.sum("copies").alias("n"), F.min(F.struct(place.alias("place"), "copies")).alias("first"))
    earliest = F.min("first.place").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.place") == earliest, F.col("first.copies")).otherwise(0)
    kinds = F.array(
        F.struct(F.col("failed").alias("failed"), F.col("originals").alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(bit(COPY))).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
    )
    cells = texts.withColumn("originals", originals).select("part", "good", "toxic", F.inline(kinds))
    return cells.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")]
    )


def coalition_removals(cells: DataFrame) -> DataFrame:
    """Per part and coalition of filters, the documents that fail any filter of it: (part, coalition, total, n, good, toxic)."""
    coalitions = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(FILTERS) - 1)))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    removals = [F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("n", "good", "toxic")]
    return cells.withColumn("coalition", coalitions).groupBy("part", "coalition").agg(F.sum("n").alias("total"), *removals)


def solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """Solution of linear equations, each a row of coefficients and its right side."""
    size = len(rows)
    for i in range(size):
        pivot = next(r for r in range(i, size) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [row[-1] for row in rows]


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Fair share of each filter in the removals of all, from those of every coalition (by its bits).

    The shares minimise the weighted squares of what they miss of each coalition's removals, and add up to those of all
    filters. With these weights, the solution is the mean over all orders of what the filter removes.
    """
    size = len(removed).bit_length() - 1
    inside = [[c >> i & 1 for i in range(size)] for c in range(len(removed))]
    equations = [[Fraction(0)] * size + [Fraction(1), Fraction(0)] for _ in range(size)]
    for c in range(1, len(removed) - 1):
        k = sum(inside[c])
        weight = Fraction(size - 1, math.comb(size, k) * k * (size - k))
        for i in range(size):
            if inside[c][i]:
                for j in range(size):
                    equations[i][j] += weight * inside[c][j]
                equations[i][-1] += weight * removed[c]
    equations.append([Fraction(1)] * size + [Fraction(0), Fraction(removed[-1])])
    return solve(equations)[:size]


def report(table: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its row for each coalition."""
    table = table.sort_values("coalition")
    part, total = table["part"].iloc[0], int(table["total"].iloc[0])
    removed, good, toxic = ([int(x) for x in table[c]] for c in ("n", "good", "toxic"))
    orders = math.factorial(len(FILTERS))
    shares = [int(x * orders) for x in shapley_values(removed)]
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own, after = bit(name), before | bit(name)
            here = removed[after] - removed[before]
            alone = removed[-1] - removed[len(removed) - 1 - own]
            rows.append(
                (part, "".join(order), step, total - removed[after], here, removed[own] - here, alone, good[after] - good[before], toxic[after] - toxic[before], shares[FILTERS.index(name)])
            )
            before = after
    return pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT.split(", ")])


def audit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", part: str = "lang", text: str = "text") -> DataFrame:
    """One row per part, order of the filters and step: what the step's filter removes there, and what it costs.

    `removed` counts documents that fail the filter and none before it, `redundant` those that an earlier filter had
    removed, `unique_fails` those that fail no other filter, `good_lost` and `toxic_lost` the removed ones with such a
    label, `shapley` the filter's removals summed over all orders; `kept` is what is left after the step.

    A null text counts as empty, a null part as ''. A copy is a text that a row with a smaller id has too; rows without
    an id come last, rows with equal ids aren't copies of each other. If a document has several label rows, one is
    enough to count it as good or toxic. An empty table gives no rows.
    """
    return coalition_removals(count_failures(docs, labels, key, part, text)).groupBy("part").applyInPandas(report, REPORT)
