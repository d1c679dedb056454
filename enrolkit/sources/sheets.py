"""Hand-kept correction and label sheets.

Each input row is one sheet row: `(sheet, seq, cells)` where `cells` lists the
header and value of every column.  Cleaning turns them into all-string records:
lower-case headers, blanks as '', values cut at the first '.0' and stripped,
except the `coordonnees` column which is kept as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolkit.functions.codes import cut_decimal, strip_ws
from enrolkit.operators.common import Bounded

# Column whose values are kept exactly as given (a "lat,long" pair).
RAW_COLUMNS = ("coordonnees",)


def correction_ingest(sheets: DataFrame) -> DataFrame:
    """One row per (sheet, seq, column) cell with the cleaned value.

    Repeated copies of a sheet row are collapsed first.
    """
    rows = sheets.dropDuplicates(["sheet", "seq"])
    cells = rows.select("sheet", "seq", F.posexplode("cells").alias("cpos", "cell"))
    column = F.lower(F.col("cell.name"))
    raw = F.coalesce(F.col("cell.value"), F.lit(""))
    value = F.when(column.isin(*RAW_COLUMNS), raw).otherwise(strip_ws(cut_decimal(raw)))
    out = cells.select("sheet", F.col("seq").cast("long"), F.col("cpos").cast("long"), column.alias("column"), value.alias("value"))
    # a header repeated within one row keeps its first cell
    return out.groupBy("sheet", "seq", "column").agg(F.min_by("value", "cpos").alias("value"), F.min("cpos").alias("cpos"))


def newer_editions(cells: DataFrame, newer: DataFrame) -> DataFrame:
    """Cleaned cells in which every sheet of `newer` takes the place of the whole sheet of the same name."""
    replaced = newer.select("sheet").distinct()
    return cells.join(replaced, "sheet", "left_anti").unionByName(newer)


def sheet_records(cells: DataFrame) -> DataFrame:
    """Cleaned cells regrouped into one map per sheet row: `(sheet, seq, row)`."""
    return cells.groupBy("sheet", "seq").agg(F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("row"))


def sheet_table(cells: Bounded, records: DataFrame, name: str, columns: list[str]) -> Bounded:
    """Sheet `name` as a wide table with `seq` and the requested columns ('' when absent).

    `records` are the sheet rows as maps; the selection is a narrow scan.
    """
    rows = records.where(F.col("sheet") == name)
    wide = rows.select("seq", *[F.coalesce(F.col("row")[c], F.lit("")).alias(c) for c in columns])
    return cells.derive(wide)
