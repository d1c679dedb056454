"""Remove lines that many documents share, counted in an index that takes documents batch by batch.

The index holds hashes of lines and the number of documents with each, in sorted runs, one a level at most. A batch is
merged with the runs: lines that they already know as common need no more counting, the rest becomes a run of its own.
Where a level has a run already, the two are merged into one of the next level, so a hash is rewritten once a level,
however many batches come. All runs are bucketed and sorted alike and are merged where they are, without a shuffle.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolkit.session import discard, materialize

BLANKS = " \t\n\x0b\x0c\r"
MIN_DOCS = 10
MIN_CHARS = 1
# Batches that a table is taken in.
BATCHES = 4


class LineIndex:
    """Levelled sorted runs of (line, n): a line's hash and the documents, of one or several batches, that have it."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS):
        self.spark = spark
        self.min_docs = min_docs
        self.levels: list[str | None] = []

    def runs(self) -> list[str]:
        return [run for run in self.levels if run]

    def _write(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        counts.write.bucketBy(buckets, "line").sortBy("line").saveAsTable(name)
        return name

    def _merged(self, one: DataFrame, run: str) -> DataFrame:
        # A join and not a union: Spark 4.1 takes a union of bucketed tables as bucketed, and so would sum up parts of a line apart.
        other = self.spark.table(run).select(F.col("line").alias("same"), F.col("n").alias("more"))
        total = F.coalesce("n", F.lit(0)) + F.coalesce("more", F.lit(0))
        return one.join(other, F.col("line") == F.col("same"), "full_outer").select(F.coalesce("line", "same").alias("line"), total.alias("n"))

    def _remove(self, *runs: str) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")

    def add(self, lines: DataFrame) -> None:
        """Count a batch: one row for each line (its hash `line`) of each document."""
        new = lines.groupBy("line").agg(F.count("*").alias("n"))
        for run in self.runs():
            new = new.join(self.spark.table(run).where(F.col("n") >= self.min_docs), "line", "left_anti")
        run, depth = self._write(new), 0
        while depth < len(self.levels) and self.levels[depth]:
            both = self.levels[depth], run
            run = self._write(self._merged(self.spark.table(both[0]), both[1]))
            self._remove(*both)
            self.levels[depth] = None
            depth += 1
        self.levels[depth : depth + 1] = [run]

    def common(self) -> DataFrame:
        """Hashes of the lines in at least `min_docs` documents of all batches."""
        first, *others = self.runs()
        counts = self.spark.table(first)
        for run in others:
            counts = self._merged(counts, run)
        return counts.where(F.col("n") >= self.min_docs).select("line")

    def remove(self) -> None:
        """Remove the runs' files."""
        self._remove(*self.runs())
        self.levels = []


def line_hash(line: Column, min_chars: int) -> Column:
    """Hash of a line without blanks at its ends, A to Z in lower case; NULL if shorter than `min_chars`."""
    plain = F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(plain) >= min_chars, F.xxhash64(plain))


def without(lines: Column, dropped: Column) -> Column:
    """`lines` less those at the sorted 0-based positions `dropped`, put together from the stretches between them."""

    def stretch(i: Column) -> Column:
        last = F.coalesce(F.get(dropped, i - 1), F.lit(-1))
        return F.slice(lines, last + 2, F.coalesce(F.get(dropped, i), F.size(lines)) - last - 1)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), stretch))


def drop_common_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return (key, n_lines, n_dropped, text) for every row, less all lines that at least `min_docs` documents have.

    Lines end at line feeds and are compared without blanks at their ends and without regard to the case of A to Z; those
    with fewer than `min_chars` characters always stay. A null or empty text is one empty line; a document that loses
    all its lines has an empty text. Every row is a document, so repeated rows count each. Lines are told apart by 64-bit
    hashes: among a billion different ones, two share a hash with a chance of three in a hundred.
    """
    spark = docs.sparkSession
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("digest"), lines.alias("lines"))
    hashed = materialize(
        rows.select("id", "digest", F.transform("lines", lambda x: line_hash(x, min_chars)).alias("lines"), F.pmod(F.xxhash64("id", "digest"), F.lit(BATCHES)).alias("batch")),
        partition_by=["batch"],
    )
    index = LineIndex(spark, min_docs)
    for batch in range(BATCHES):
        index.add(hashed.where(F.col("batch") == batch).select(F.explode(F.array_distinct("lines")).alias("line")).where("line is not null"))
    common = materialize(index.common())
    index.remove()
    found = hashed.select("id", "digest", F.posexplode("lines").alias("at", "line")).join(common, "line")
    dropped = materialize(found.groupBy(F.col("id").alias("of"), F.col("digest").alias("with")).agg(F.array_sort(F.collect_set("at")).alias("dropped")))
    discard(hashed, common)
    both = rows.join(dropped, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("with")), "left")
    left = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(without(F.col("lines"), F.col("dropped")))
    return both.select(
        F.col("id").alias(key), F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), F.array_join(left, "\n").alias("text")
    )
