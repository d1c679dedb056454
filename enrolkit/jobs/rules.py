"""Jobs showing what each cleaning rule does to the enrolments.

Each job runs the rule over the whole conformed fact (after the rules that
precede it where its input says so) and reports one row per distinct input
combination with its outputs and the number of enrolments `n`.  The grouping
is a partial aggregation, so the fact itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolkit.jobs.context import Inputs
from enrolkit.operators import rules
from enrolkit.operators.common import tally
from enrolkit.operators.cube import cube_key_columns

CLAMPED = [
    "niveau", "curpar", "amena", "conv", "degetu", "exoins", "echang", "situpre", "nation", "paripa", "pcspar", "pcspar2",
]


def _prefix(inp: Inputs, until: str, cols: list[str] | None = None) -> DataFrame:
    fact = inp.conformed if cols is None else inp.conformed.select(*cols)
    return rules.apply_rules(fact, inp.lk, until=until)


def domain_clamp(spark: SparkSession, root: str) -> DataFrame:
    """Each value of the clamped variables with its value after the code-list clamp."""
    inp = Inputs(spark, root)
    fact = inp.conformed.select(*CLAMPED)
    renamed = fact.select(*[F.col(c).alias(f"{c}__in") for c in CLAMPED], *CLAMPED)
    out = rules.clamp(renamed, inp.lk, [c for c in CLAMPED if c != "echang"])
    pairs = [F.struct(F.lit(c).alias("variable"), F.col(f"{c}__in").alias("value_in"), F.col(c).alias("value_out")) for c in CLAMPED]
    stacked = out.select(F.explode(F.array(*pairs)).alias("x"))
    return tally(stacked, [F.col("x.variable").alias("variable"), F.col("x.value_in").alias("value_in"), F.col("x.value_out").alias("value_out")])


def school_diploma_code(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    fact = inp.conformed.select(F.col("bac").alias("bac_in"), "bac")
    out = rules.school_diploma_code(fact, inp.lk)
    return tally(out, [F.col("bac_in").alias("bac"), F.col("bac").alias("bac_out")])


def school_diploma_group(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    fact = rules.school_diploma_code(inp.conformed.select("bac", "anbac", "bac_rgrp"), inp.lk)
    out = rules.school_diploma_group(fact, inp.lk).withColumn("anbac_missing", F.coalesce(F.col("anbac") == -1, F.lit(False)))
    return tally(out, ["bac", "anbac_missing", "bac_rgrp_orig", "bac_rgrp"])


def age_at_diploma(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    out = rules.age_at_diploma(_prefix(inp, "age_at_diploma"))
    keys = ["rentree", "typ_dipl", "niveau", "anbac", "annais", "bac_rgrp"]
    return tally(out, keys + ["niveaubis", "age_bac", "retard", "avance"])


def cube_keys(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    out = rules.age_at_diploma(_prefix(inp, "age_at_diploma"))
    keyed = out.select("rentree", "sexe", "avance", "retard").withColumns(cube_key_columns())
    return tally(keyed, ["rentree", "sexe", "avance", "retard", "annee", "annee_universitaire", "sexe_out", "avance_retard"])


def diploma_impute(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    fact = inp.conformed.select("etabli", F.col("diplom").alias("diplom_in"), "diplom")
    out = rules.diploma_impute(fact, inp.lk)
    return tally(out, ["etabli", F.col("diplom_in").alias("diplom"), F.col("diplom").alias("diplom_out")])


def diploma_attributes(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    fact = rules.diploma_impute(inp.conformed.select("etabli", "diplom", "typ_dipl", "sectdis", "nature"), inp.lk)
    out = rules.diploma_attributes(fact, inp.lk)
    return tally(out, ["diplom", "typ_dipl_orig", "sectdis_orig", "nature_orig", "typ_dipl", "sectdis", "nature"])


def _after_attributes(inp: Inputs, cols: list[str]) -> DataFrame:
    base = inp.conformed.select(*sorted({"etabli", "diplom", "typ_dipl", "sectdis", "nature", *cols}))
    return rules.diploma_attributes(rules.diploma_impute(base, inp.lk), inp.lk)


def discipline_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    fact = _after_attributes(inp, []).withColumn("sectdis_in", F.col("sectdis"))
    out = rules.discipline_hierarchy(fact, inp.lk)
    return tally(out, ["sectdis_in", "sectdis", "discipli", "groupe"])


def cycle_rules(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    fact = inp.conformed.select("typ_dipl", "diplom", "niveau", "cursus_lmd")
    fact = fact.withColumn("cursus_lmd_in", F.col("cursus_lmd"))
    out = rules.cycle_rules(fact, inp.lk)
    return tally(out, ["typ_dipl", "diplom", "niveau", F.col("cursus_lmd_in").alias("cursus_lmd"), F.col("cursus_lmd").alias("cursus_lmd_out")])


def cycle_rule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sparse cycle rules rejected because equal fields give different outputs."""
    inp = Inputs(spark, root)
    _, conflicts = rules.cycle_rule_sets(inp.lk, inp.conformed.columns)
    return conflicts


def origin_reconcile(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    fact = inp.conformed.select(
        F.col("deprespa").alias("deprespa_in"), F.col("depbac").alias("depbac_in"), F.col("acabac").alias("acabac_in"),
        "deprespa", "depbac", "acabac",
    )
    out = rules.origin_reconcile(fact, inp.lk)
    return tally(out, ["deprespa_in", "depbac_in", "acabac_in", "deprespa", "depbac", "acabac"])


def diploma_status(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    out = rules.diploma_status(_after_attributes(inp, []), inp.lk)
    return tally(out, ["typ_dipl", "dndu"])


def degree_family(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    out = rules.degree_family(inp.conformed.select("typ_dipl", "diplom", "par_type"), inp.lk)
    return tally(out, ["typ_dipl", "diplom", "par_type", "lmddont", "lmddontbis"])


def doctoral_school(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    fact = inp.conformed.select(F.col("numed").alias("numed_in"), "numed")
    out = rules.doctoral_school(rules.doctoral_number(fact), inp.lk)
    return tally(out, [F.col("numed_in").alias("numed"), F.col("numed").alias("numed_out"), "id_paysage_ed"])


def technology_speciality(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    fact = rules.diploma_impute(inp.conformed.select("etabli", "diplom"), inp.lk)
    out = rules.technology_speciality(fact, inp.lk)
    return tally(out, ["diplom", *rules.IUT_COLUMNS])


def region_vintages(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    fact = rules.origin_reconcile(inp.conformed.select("deprespa", "depbac", "acabac"), inp.lk)
    out = rules.region_vintages(fact, inp.lk)
    return tally(out, ["deprespa", "regrespa", "regrespa16"])


def country_groups(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    fact = rules.clamp(inp.conformed.select("nation"), inp.lk, ["nation"])
    out = rules.country_groups(fact, inp.lk)
    return tally(out, ["nation", "continent", *rules.COUNTRY_GROUPS, "fr_etr"])


def foreign_student(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    fact = rules.school_diploma_code(inp.conformed.select("bac", "nation"), inp.lk)
    fact = rules.clamp(fact, inp.lk, ["nation"])
    out = rules.foreign_student(fact)
    return tally(out, ["bac", "nation", "nation_bac", "nation_vrai"])


def international_mobility(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    fact = inp.conformed.select("bac", "nation", "acabac", "deprespa", "depbac")
    fact = rules.school_diploma_code(fact, inp.lk)
    fact = rules.origin_reconcile(fact, inp.lk)
    fact = rules.clamp(fact, inp.lk, ["nation"])
    out = rules.international_mobility(fact)
    return tally(out, ["nation", "acabac", "bac", "mobintern"])


def _attached(spark: SparkSession, root: str):
    from enrolkit.jobs.context import Pipeline
    from enrolkit.plans.clean import attach_institution, attach_teacher_school

    p = Pipeline(spark, root)
    return p, attach_teacher_school(attach_institution(p.ingested, p.dimension), p.teacher_schools)


def geography_codes(spark: SparkSession, root: str) -> DataFrame:
    """Department and urban area of each unit site, and urban area of the seat."""
    p, fact = _attached(spark, root)
    out = rules.geography_codes(fact.select("comui", "cometa"), p.lk)
    return tally(out, ["comui", "cometa", "depins", "uucrins", "uucretab"])


def origin_proximity(spark: SparkSession, root: str) -> DataFrame:
    """Distance classes between study department and residence or school-diploma department."""
    p, fact = _attached(spark, root)
    before = rules.apply_rules(fact, p.lk, until="origin_proximity")
    out = rules.origin_proximity(before.select("depins", "deprespa", "depbac", "bac_rgrp"), p.lk)
    keys = ["depins", "deprespa", "depbac", "bac_rgrp"]
    return tally(out, keys + ["proximite", "proxreg", "proxbac", "proxregbac", "outremer"])
