"""Row exclusions at ingest: records flagged for deletion and sparse delete rules.

The delete sheet holds sparse rules: a rule names only the fields it cares
about, and a record goes when every named field equals the record's value.
Rules are grouped by the set of fields they fill, and each group becomes one
broadcast anti-join on exactly those fields, so the fact is filtered without a
shuffle and without comparing each record with each rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolkit.operators.lookups import Lookups

DELETE_SHEET = "delete"
# A filled `etabli_ori_uai` in a delete rule stands for the rule's `etabli`.
ORIGINAL_CODE_FIELD = "etabli_ori_uai"
# Fields compared as numbers rather than text.
NUMERIC_FIELDS = ("rentree",)


def drop_flagged(fact: DataFrame) -> DataFrame:
    """Drop records whose deletion flag `flag_sup` is '1' (NULL and other values stay)."""
    return fact.where(~F.coalesce(F.col("flag_sup") == "1", F.lit(False)))


def delete_rules(lk: Lookups, fact_columns: list[str]) -> DataFrame:
    """The delete rules as `(seq, fields, <field columns...>)`.

    `fields` is the comma-joined list of the rule's usable fields: filled
    cells whose field exists in the fact.  An empty list marks a rejected rule.
    """
    headers = lk.sheet_columns(DELETE_SHEET)
    rules = lk.sheet(DELETE_SHEET, headers).df
    if ORIGINAL_CODE_FIELD in headers:
        rules = rules.withColumn(
            "etabli",
            F.when(F.col(ORIGINAL_CODE_FIELD) != "", F.col(ORIGINAL_CODE_FIELD)).otherwise(
                F.col("etabli") if "etabli" in headers else F.lit("")
            ),
        )
        headers = [h for h in headers if h != ORIGINAL_CODE_FIELD]
        if "etabli" not in headers:
            headers.append("etabli")
    usable = [h for h in headers if h in fact_columns]
    fields = F.concat_ws(",", *[F.when(F.col(h) != "", F.lit(h)) for h in usable]) if usable else F.lit("")
    return rules.select("seq", fields.alias("fields"), *headers)


def rejected_delete_rules(lk: Lookups, fact_columns: list[str]) -> DataFrame:
    """Delete rules with no usable field; they would match every record, so they are not applied."""
    rules = delete_rules(lk, fact_columns)
    return rules.where(F.col("fields") == "")


def rule_delete(fact: DataFrame, lk: Lookups) -> DataFrame:
    """Remove records equal to any delete rule on all of that rule's filled fields."""
    rules = delete_rules(lk, fact.columns).where(F.col("fields") != "")
    # the distinct field sets are a handful of strings: bounded metadata
    field_sets = [r["fields"] for r in rules.select("fields").distinct().collect()]
    out = fact
    for fs in sorted(field_sets):
        fields = fs.split(",")
        keys = rules.where(F.col("fields") == fs).select(
            *[
                (F.col(f).try_cast("long") if f in NUMERIC_FIELDS else F.col(f)).alias(f"_d_{f}")
                for f in fields
            ]
        ).distinct()
        cond = [out[f] == F.col(f"_d_{f}") for f in fields]
        out = out.join(F.broadcast(keys), cond, "left_anti")
    return out
