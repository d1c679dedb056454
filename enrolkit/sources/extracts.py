"""Raw survey extracts: member tagging, coverage, profiling and schema conformance.

Raw rows carry `member` = `<source><yy>` and upper-case survey variables whose
types and presence vary by extract.  Conformance maps them onto the declared
53 variables with one generated projection, so the fact is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolkit.functions.codes import as_text, literal_rows, member_source, member_year, normalize_code, whole_number
from enrolkit.operators.common import tally
from enrolkit.schema import EXPECTED_SOURCES, VARIABLES


def tag_members(raw: DataFrame) -> DataFrame:
    """Add `source` and `rentree` from the member name (`rentree` NULL for ignored members)."""
    return raw.withColumns({"source": member_source(F.col("member")), "rentree": member_year(F.col("member"))})


def extract_scan(raw: DataFrame) -> DataFrame:
    """Rows per extract member, with the source and start year read from its name."""
    counts = tally(raw, ["member"], "n_rows")
    return counts.select(
        "member",
        member_source(F.col("member")).alias("source"),
        member_year(F.col("member")).alias("rentree"),
        "n_rows",
    )


def expected_pairs(spark, latest: int | None) -> DataFrame:
    """Calendar of expected (rentree, source) pairs up to the latest year found.

    Built from the declared source table by `explode(sequence())`.
    """
    rows = []
    for source, first, last in EXPECTED_SOURCES:
        upper = latest if last is None else min(last, latest) if latest is not None else None
        rows.append((source, first, upper))
    spec = literal_rows(spark, rows, "source string, first long, upper long")
    years = F.when(F.col("upper") >= F.col("first"), F.sequence(F.col("first"), F.col("upper")))
    return spec.select("source", F.explode(F.coalesce(years, F.array().cast("array<long>"))).alias("rentree"))


def source_coverage(raw: DataFrame) -> DataFrame:
    """Per (rentree, source) pair: rows found and whether the pair was expected.

    status: 'present' (expected, rows found), 'absent' (expected, none), or
    'unexpected' (rows of a pair not in the calendar; dropped at ingest).
    """
    spark = raw.sparkSession
    tagged = tag_members(raw.select("member")).where(F.col("rentree").isNotNull())
    found = tally(tagged, ["rentree", "source"], "n_rows").persist()
    # the latest year is one bounded value, read from the small per-pair summary
    latest = found.agg(F.max("rentree")).first()[0]
    expected = expected_pairs(spark, latest).withColumn("expected", F.lit(True))
    both = expected.join(found, ["rentree", "source"], "full_outer")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("expected").isNull(), F.lit("unexpected"))
        .when(n > 0, F.lit("present"))
        .otherwise(F.lit("absent"))
    )
    return both.select("rentree", "source", n.alias("n_rows"), status.alias("status"))


def expected_pair(rentree, source):
    """True when (rentree, source) is in the expected calendar.

    Every found year is at most the latest found year, so the open-ended
    sources need no knowledge of that year: the test is a plain predicate.
    """
    cond = F.lit(False)
    for src, first, last in EXPECTED_SOURCES:
        c = (source == src) & (rentree >= first)
        if last is not None:
            c = c & (rentree <= last)
        cond = cond | c
    return F.coalesce(cond, F.lit(False))


def keep_expected(fact: DataFrame) -> DataFrame:
    """Keep fact rows of expected (rentree, source) pairs; a filter, so no shuffle."""
    return fact.where(expected_pair(F.col("rentree"), F.col("source")))


def _raw_columns(raw: DataFrame) -> dict[str, str]:
    """Lower-case name -> raw column name (first occurrence wins)."""
    out: dict[str, str] = {}
    for c in raw.columns:
        out.setdefault(c.lower(), c)
    return out


def schema_conform(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Force every extract onto the 53 declared variables, with declared types and missing codes.

    Rows of ignored members (suffix 99) are dropped; equal rows stay separate.
    Strings are normalised (cut at '.0', stripped, nan/none blanked) and '' is
    treated as missing; integers keep whole numbers only.  NULL then takes the
    variable's missing code, and a variable absent from the input gets it too.
    Columns in `keep` stay as they are.
    """
    names = _raw_columns(raw)
    types = {f.name: f.dataType for f in raw.schema.fields}
    exprs = [*keep, member_year(F.col("member")).alias("rentree"), member_source(F.col("member")).alias("source")]
    for v in VARIABLES:
        src = names.get(v.name)
        if v.kind == "long":
            missing = F.lit(v.missing).cast("long") if v.missing is not None else F.lit(None).cast("long")
            value = whole_number(F.col(src), types[src]) if src else F.lit(None).cast("long")
        else:
            missing = F.lit(v.missing).cast("string") if v.missing is not None else F.lit(None).cast("string")
            value = F.nullif(normalize_code(F.col(src), types[src]), F.lit("")) if src else F.lit(None).cast("string")
        exprs.append(F.coalesce(value, missing).alias(v.name))
    return raw.where(member_year(F.col("member")).isNotNull()).select(*exprs)


def schema_profile(raw: DataFrame) -> DataFrame:
    """Per extract year and source, each raw column with a sample value and its filled count.

    A column `S<X>` is left out when `<X>` also exists.  The sample is the
    smallest non-NULL value as text.
    """
    cols = [c for c in raw.columns if c != "member"]
    lowered = {c.lower() for c in cols}
    cols = [c for c in cols if not (c.upper().startswith("S") and c[1:].lower() in lowered)]
    types = {f.name: f.dataType for f in raw.schema.fields}
    tagged = tag_members(raw).where(F.col("rentree").isNotNull())
    # one pass: min and non-NULL count of every column per (rentree, source), then a small unpivot
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(F.col(c)).alias(f"m{i}"), F.count(F.col(c)).alias(f"c{i}")]
    per_pair = tagged.groupBy("rentree", "source").agg(*aggs)
    stacked = per_pair.select(
        "rentree",
        "source",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c.lower()).alias("variable"),
                        as_text(F.col(f"m{i}"), types[c]).alias("sample"),
                        F.col(f"c{i}").alias("n_filled"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("kv"),
    )
    return stacked.select("rentree", "source", "kv.variable", "kv.sample", "kv.n_filled")
