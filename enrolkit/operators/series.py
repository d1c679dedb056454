"""Series and flows of the cleaned enrolments: institutions over the years, and students from home to study."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolkit.functions.codes import blank_to_null
from enrolkit.operators.common import lookup
from enrolkit.operators.lookups import Lookups


def institution_evolution(cleaned: DataFrame, lk: Lookups) -> DataFrame:
    """Yearly main headcount of every present-day institution, with its change on the year before.

    An institution counts for its present-day successor (one hop), so mergers and renamings don't break a series;
    enrolments without an institution form one of their own, NULL. A series runs without gaps from the first year with a
    headcount to the latest year of any enrolment, so an institution that closed ends with zeros.
    """
    per_id = cleaned.groupBy("rentree", "id_paysage").agg(F.sum("effectif").alias("effectif"))
    successors = lk.sheet_dict("C_ETABLISSEMENTS", ["id_paysage"], ["id_paysage_actuel"])
    known = lookup(per_id, successors, [(F.col("id_paysage"), "id_paysage")], {"now": "id_paysage_actuel"})
    yearly = known.groupBy(F.coalesce(blank_to_null(F.col("now")), F.col("id_paysage")).alias("institution"), "rentree").agg(
        F.sum("effectif").alias("effectif"), F.count("id_paysage").alias("n_membres")
    )
    latest = cleaned.agg(F.max("rentree")).first()[0]
    if latest is None:
        latest = 0
    # a series has one row a year, so all of it fits in one row on the way
    years = F.map_from_entries(F.collect_list(F.struct("rentree", F.struct("effectif", "n_membres"))))
    first = F.min(F.when(F.col("effectif") > 0, F.col("rentree")))
    series = yearly.groupBy("institution").agg(years.alias("years"), first.alias("first")).where(F.col("first").isNotNull())
    series = series.select("institution", "years", F.explode(F.sequence("first", F.lit(latest).cast("long"))).alias("rentree"))
    here = F.try_element_at("years", F.col("rentree"))
    filled = series.select("institution", "rentree", *[F.coalesce(here[c], F.lit(0)).alias(c) for c in ("effectif", "n_membres")])
    before = F.lag("effectif").over(Window.partitionBy("institution").orderBy("rentree"))
    change = F.col("effectif") - F.col("effectif_prec")
    return filled.withColumn("effectif_prec", before).withColumns({"evolution": change, "taux": F.try_divide(change, "effectif_prec")})


def study_flows(cleaned: DataFrame) -> DataFrame:
    """Yearly headcounts from the department of the school-leaving diploma to the department of study.

    `part_origine` is a flow's share of all that leave its first department, `part_accueil` its share of all that arrive
    in its second; each adds up to 1, or is NULL where there is no headcount. Unknown departments (NULL) take part.
    """
    ends = [blank_to_null(F.col(c)).alias(c) for c in ("depbac", "depins")]
    flows = cleaned.groupBy("rentree", *ends).agg(*[F.sum(m).cast("long").alias(m) for m in ("effectif", "nbach")])

    def share(end: str) -> Column:
        return F.try_divide("effectif", F.sum("effectif").over(Window.partitionBy("rentree", end)))

    return flows.withColumns({"part_origine": share("depbac"), "part_accueil": share("depins")})
