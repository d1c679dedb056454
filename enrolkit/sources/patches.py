"""JSON patch files turned into rule tables.

Shapes handled:
  * year -> list of {column: old, column_new: new}          (`fix_rules`)
  * year -> {key: value}                                     (`year_map`)
  * key -> {ignored old value: value}                        (`keyed_map`)
  * key -> value                                             (`flat_map`)
Each rule keeps `seq`, its position in the file, so "the last entry wins" can
be applied with `last_wins`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from enrolkit.operators.common import Bounded

_NESTED = MapType(StringType(), MapType(StringType(), StringType()))
_FLAT = MapType(StringType(), StringType())
_LISTED = MapType(StringType(), ArrayType(MapType(StringType(), StringType())))


def _doc(patches: Bounded, name: str) -> DataFrame:
    return patches.df.where(F.col("name") == name).select("body").coalesce(1)


def year_map(patches: Bounded, name: str, key: str, value: str) -> Bounded:
    """Rules `(rentree, <key>, <value>, seq)` from a year -> {key: value} file."""
    doc = _doc(patches, name).select(F.from_json("body", _NESTED).alias("m"))
    years = doc.select(F.posexplode("m").alias("ypos", "year", "inner"))
    rules = years.select("ypos", "year", F.posexplode("inner").alias("kpos", key, value))
    out = rules.select(
        F.col("year").try_cast("long").alias("rentree"),
        F.col(key),
        F.col(value),
        (F.col("ypos").cast("long") * 1_000_000 + F.col("kpos")).alias("seq"),
    )
    return patches.derive(out)


def keyed_map(patches: Bounded, name: str, key: str, old: str, value: str) -> Bounded:
    """Rules `(<key>, <old>, <value>, seq)` from a key -> {old: value} file."""
    doc = _doc(patches, name).select(F.from_json("body", _NESTED).alias("m"))
    keys = doc.select(F.posexplode("m").alias("kpos", key, "inner"))
    rules = keys.select("kpos", key, F.posexplode("inner").alias("opos", old, value))
    out = rules.select(key, old, value, (F.col("kpos").cast("long") * 1_000_000 + F.col("opos")).alias("seq"))
    return patches.derive(out)


def flat_map(patches: Bounded, name: str, key: str, value: str) -> Bounded:
    """Rules `(<key>, <value>, seq)` from a key -> value file."""
    doc = _doc(patches, name).select(F.from_json("body", _FLAT).alias("m"))
    out = doc.select(F.posexplode("m").alias("seq", key, value)).withColumn("seq", F.col("seq").cast("long"))
    return patches.derive(out)


def fix_rules(patches: Bounded, name: str = "uai_fixes.json") -> Bounded:
    """Rules `(rentree, column, old, new, seq)` from a year -> [{col: old, col_new: new}] file."""
    doc = _doc(patches, name).select(F.from_json("body", _LISTED).alias("m"))
    years = doc.select(F.posexplode("m").alias("ypos", "year", "items"))
    items = years.select("ypos", "year", F.posexplode("items").alias("ipos", "item"))
    entries = items.select("ypos", "year", "ipos", F.explode("item").alias("k", "v"))
    olds = entries.where(~F.col("k").endswith("_new")).select("ypos", "year", "ipos", F.col("k").alias("column"), F.col("v").alias("old"))
    news = entries.where(F.col("k").endswith("_new")).select(
        "ypos", "ipos", F.expr("substring(k, 1, length(k) - 4)").alias("column"), F.col("v").alias("new")
    )
    rules = olds.join(news, ["ypos", "ipos", "column"], "inner")
    out = rules.select(
        F.col("year").try_cast("long").alias("rentree"),
        "column",
        "old",
        "new",
        (F.col("ypos").cast("long") * 1_000_000 + F.col("ipos")).alias("seq"),
    )
    return patches.derive(out)
