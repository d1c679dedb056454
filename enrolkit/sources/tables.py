"""Reading the input tables and the bundle of reference inputs.

Every table is a Parquet folder `<root>/<name>.parquet`.  `enrolments` is the
only table that grows with the data; the reference inputs are small and are
parsed once per job, cached, and bounded so that lookups built from them can be
broadcast safely.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolkit.operators.common import Bounded
from enrolkit.sources.codelists import codelist_complete_long, codelist_long, codelist_records
from enrolkit.sources.sheets import correction_ingest, newer_editions, sheet_records


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


# Largest reference input, in rows, that is read as one partition.
GATHERED_ROWS = 2_000_000


def gathered(table: Bounded) -> DataFrame:
    """A small table as one partition, so that groupings and joins of it are single tasks without a shuffle.

    Partitions have to be merged before a grouping: merged after its shuffle, one task holds a sort buffer for each
    shuffle partition. A large table is left as it is.
    """
    return table.df.coalesce(1) if table.max_rows <= GATHERED_ROWS else table.df


@dataclass
class RefData:
    """Parsed reference inputs, each with a proven row bound.

    * `codes`: completed code lists, long `(list, pos, fpos, field, value)`;
      bounded by its counted rows.
    * `cells`: cleaned correction-sheet cells `(sheet, seq, column, value, cpos)`;
      bounded by its counted rows.
    * `patches`: patch documents `(name, body)`; bounded by their total length.
    * `registry`: registry identifiers; bounded by its row count.
    * `parents`: yearly unit catalogue `(rentree, compos, rattach)`; bounded by its row count.
    """

    codes: Bounded
    cells: Bounded
    patches: Bounded
    registry: Bounded
    parents: Bounded
    sheet_rows: DataFrame | None = None
    code_records: DataFrame | None = None

    def rows_of_sheets(self) -> DataFrame:
        """One row per sheet row, `(sheet, seq, row map<column, value>)`, parsed once and cached."""
        if self.sheet_rows is None:
            self.sheet_rows = sheet_records(gathered(self.cells)).persist(StorageLevel.MEMORY_AND_DISK)
        return self.sheet_rows

    def records_of_lists(self) -> DataFrame:
        """One row per code-list record, `(list, pos, rec map<field, value>)`, parsed once and cached."""
        if self.code_records is None:
            self.code_records = codelist_records(gathered(self.codes)).persist(StorageLevel.MEMORY_AND_DISK)
        return self.code_records

    @staticmethod
    def load(spark: SparkSession, root: str) -> RefData:
        docs = read_table(spark, root, "codelist_docs")
        sheets = read_table(spark, root, "correction_sheets")
        patch_docs = read_table(spark, root, "patch_docs")
        registry = read_table(spark, root, "registry_ids")
        parents = read_table(spark, root, "parent_units")

        codes = codelist_complete_long(codelist_long(docs)).persist(StorageLevel.MEMORY_AND_DISK)
        cells = correction_ingest(sheets).persist(StorageLevel.MEMORY_AND_DISK)
        patch_docs = patch_docs.select("name", "body").persist(StorageLevel.MEMORY_AND_DISK)

        sizes = (
            codes.agg(F.count(F.lit(1)).alias("n")).withColumn("t", F.lit("codes"))
            .unionByName(cells.agg(F.count(F.lit(1)).alias("n")).withColumn("t", F.lit("cells")))
            .unionByName(patch_docs.agg(F.sum(F.length("body")).alias("n")).withColumn("t", F.lit("patches")))
            .unionByName(registry.agg(F.count(F.lit(1)).alias("n")).withColumn("t", F.lit("registry")))
            .unionByName(parents.agg(F.count(F.lit(1)).alias("n")).withColumn("t", F.lit("parents")))
        )
        bound = {r["t"]: int(r["n"] or 0) for r in sizes.collect()}
        return RefData(
            codes=Bounded(codes, bound["codes"]),
            cells=Bounded(cells, bound["cells"]),
            patches=Bounded(patch_docs, bound["patches"]),
            registry=Bounded(registry, bound["registry"]),
            parents=Bounded(parents, bound["parents"]),
        )

    def with_editions(self, sheets: DataFrame) -> RefData:
        """The same inputs with later editions of some sheets, each replacing the sheet of its name."""
        newer = correction_ingest(sheets).persist(StorageLevel.MEMORY_AND_DISK)
        cells = newer_editions(self.cells.df, newer).persist(StorageLevel.MEMORY_AND_DISK)
        return replace(self, cells=Bounded(cells, self.cells.max_rows + newer.count()), sheet_rows=None)

    def release(self) -> None:
        for b in (self.codes, self.cells, self.patches):
            b.df.unpersist()
        for df in (self.sheet_rows, self.code_records):
            if df is not None:
                df.unpersist()
