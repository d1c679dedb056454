"""Official code lists delivered as JSON documents, one document per list.

The documents are parsed on the executors with `from_json` and flattened to one
long table `(list, pos, field, value)`: `pos` is the record's position in its
document, and `fpos` (kept for internal use) the field's position in the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from enrolkit.functions.codes import literal_rows, pad_numeric
from enrolkit.operators.common import Bounded

_DOC_SCHEMA = StructType(
    [
        StructField("query", StructType([StructField("NAME", StringType())])),
        StructField("donnees", ArrayType(MapType(StringType(), StringType()))),
    ]
)

# Control characters removed from documents before parsing.
_CONTROL = r"[\x00-\x1F\x7F-\x9F]"


def parse_documents(docs: DataFrame) -> DataFrame:
    """Strip control characters and parse; adds `doc` (struct or NULL) and `ok`."""
    clean = F.regexp_replace(F.col("body"), _CONTROL, "")
    parsed = docs.select(
        "name",
        F.from_json(clean, _DOC_SCHEMA, {"mode": "PERMISSIVE"}).alias("doc"),
    )
    ok = F.col("doc").isNotNull() & F.col("doc.query.NAME").isNotNull() & F.col("doc.donnees").isNotNull()
    return parsed.withColumn("ok", F.coalesce(ok, F.lit(False)))


def skipped_documents(docs: DataFrame) -> DataFrame:
    """Documents that are not valid code-list JSON once control characters are removed."""
    return parse_documents(docs).where(~F.col("ok")).select("name")


def codelist_long(docs: DataFrame) -> DataFrame:
    """All valid documents as `(list, pos, fpos, field, value)`.

    When two documents carry the same list name, the later file name wins.
    """
    parsed = parse_documents(docs).where(F.col("ok")).select("name", F.col("doc.query.NAME").alias("list"), "doc")
    latest = parsed.groupBy("list").agg(F.max("name").alias("name"))
    parsed = parsed.join(latest, ["list", "name"], "left_semi")
    records = parsed.select("list", F.posexplode("doc.donnees").alias("pos", "rec"))
    fields = records.select("list", "pos", F.posexplode("rec").alias("fpos", "field", "value"))
    return fields.select("list", F.col("pos").cast("long").alias("pos"), F.col("fpos").cast("long"), "field", "value")


def codelist_ingest(docs: DataFrame) -> DataFrame:
    """Long code-list table `(list, pos, field, value)`."""
    return codelist_long(docs).select("list", "pos", "field", "value")


# Lists added or replaced when completing the delivered lists: name -> (code field, codes).
INLINE_LISTS: dict[str, tuple[str, tuple[str, ...]]] = {
    "N_EXONERATIONS": ("exoins", ("A1", "A2", "B1", "B2", "B3", "B4", "B5", "B6", "B7", "B8")),
    "N_AMENA": ("amena", ("1", "2", "3", "4", "5", "6")),
    "N_OPPOSITION": ("opposition", ("O", "N")),
    "N_MEEF": ("meef", ("0", "1")),
    "N_SUP": ("sup", ("0", "1")),
    "N_EFFECTIF": ("effectif", ("0", "1")),
}

# Lists whose all-digit codes are padded to two characters.
PADDED_LISTS = ("N_CONVENTION", "N_NIVEAU_SISE")


def codelist_complete_long(long: DataFrame) -> DataFrame:
    """Complete the delivered lists (input and output carry `fpos`).

    Field names are lower-cased; `discipline_sise` of `N_DISCIPLINE_SISE` becomes
    `discipli`; in `N_CONVENTION` and `N_NIVEAU_SISE` the first field's all-digit
    codes are padded to two characters; six inline lists are added or replaced.
    """
    spark = long.sparkSession
    inline_rows = [
        (name, pos, 0, field, code)
        for name, (field, codes) in INLINE_LISTS.items()
        for pos, code in enumerate(codes)
    ]
    inline = literal_rows(spark, inline_rows, "list string, pos long, fpos long, field string, value string")
    kept = long.join(inline.select("list").distinct(), "list", "left_anti")
    field = F.lower(F.col("field"))
    field = F.when((F.col("list") == "N_DISCIPLINE_SISE") & (field == "discipline_sise"), F.lit("discipli")).otherwise(field)
    kept = kept.withColumn("field", field)
    pad = F.col("list").isin(*PADDED_LISTS) & (F.col("fpos") == 0)
    kept = kept.withColumn("value", F.when(pad, pad_numeric(F.col("value"), 2)).otherwise(F.col("value")))
    return kept.unionByName(inline)


def codelist_complete(long: DataFrame) -> DataFrame:
    return codelist_complete_long(long).select("list", "pos", "field", "value")


def codelist_records(long: DataFrame) -> DataFrame:
    """Code-list fields regrouped into one map per record: `(list, pos, rec)`.

    A field name repeated within a record keeps its first value.
    """
    fields = long.groupBy("list", "pos", "field").agg(F.min_by("value", "fpos").alias("value"))
    return fields.groupBy("list", "pos").agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("rec"))


def codelist_table(codes: Bounded, records: DataFrame, name: str, fields: list[str]) -> Bounded:
    """One row per record of list `name` with the requested fields (NULL when absent), plus `pos`."""
    rows = records.where(F.col("list") == name)
    wide = rows.select("pos", *[F.col("rec")[f].alias(f) for f in fields])
    return codes.derive(wide)


def first_field(codes: Bounded) -> DataFrame:
    """The first field name of each list (field position 0 of its first record)."""
    first = codes.df.where(F.col("fpos") == 0)
    return first.groupBy("list").agg(F.min_by("field", "pos").alias("first_field"))
