"""Jobs over the institution dimension: frequencies, identifier repairs, registry ids and locations.

Each job starts from the distinct institution keys of the enrolments (a few
rows per institution and year, never one per student), so its cost is one
partial aggregation of the fact followed by broadcast lookups on small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolkit.jobs.context import Inputs
from enrolkit.operators import dimension as dim
from enrolkit.operators import exclusions
from enrolkit.operators import patch_usage as usage

FIX_COLUMNS = ["rentree", "source", "etabli_ori_uai", "compos_ori_uai", "etabli", "compos", "rattach"]


def _repaired(inp: Inputs) -> DataFrame:
    keys = inp.institution_keys().select("rentree", "source", "etabli", "compos", "rattach").distinct()
    return dim.patch_cascade(dim.identifier_fix(keys, inp.lk), inp.lk)


def institution_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Rows and declared headcount per (year, source, institution, unit, parent, two municipalities)."""
    inp = Inputs(spark, root)
    fact = exclusions.drop_flagged(inp.conformed)
    return dim.institution_frequency(dim.parent_unit_attach(fact, inp.lk))


def teacher_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Rows and declared headcount of teacher-training enrolments per label."""
    return dim.teacher_frequency(Inputs(spark, root).conformed)


def parent_unit_attach(spark: SparkSession, root: str) -> DataFrame:
    """Each enrolment with its parent unit from the yearly unit catalogue (row count unchanged)."""
    inp = Inputs(spark, root)
    fact = inp.conformed.select("rentree", "source", "etabli", "compos")
    return dim.parent_unit_attach(fact, inp.lk).select("rentree", "source", "etabli", "compos", "rattach")


def row_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Conformed rows not flagged for deletion (flag_sup other than '1')."""
    fact = Inputs(spark, root).conformed
    return exclusions.drop_flagged(fact).select("rentree", "source", "etabli", "flag_sup")


def rule_delete(spark: SparkSession, root: str) -> DataFrame:
    """Enrolments surviving the sparse delete rules."""
    inp = Inputs(spark, root)
    kept = exclusions.rule_delete(inp.conformed, inp.lk)
    return kept.select("rentree", "source", "etabli", "compos", "diplom")


def rejected_delete_rules(spark: SparkSession, root: str) -> DataFrame:
    """Delete rules left unapplied because none of their fields is usable."""
    inp = Inputs(spark, root)
    return exclusions.rejected_delete_rules(inp.lk, inp.conformed.columns)


def identifier_audit(spark: SparkSession, root: str) -> DataFrame:
    """Invalid institution, unit and parent codes with the number of enrolments holding each."""
    inp = Inputs(spark, root)
    fact = dim.parent_unit_attach(inp.conformed.select("rentree", "compos", "etabli"), inp.lk)
    return dim.identifier_findings(fact).select("role", "code", "n", "reported")


def identifier_fix(spark: SparkSession, root: str) -> DataFrame:
    """Institution keys with known bad codes replaced; originals kept."""
    inp = Inputs(spark, root)
    keys = inp.institution_keys().select("rentree", "source", "etabli", "compos", "rattach").distinct()
    return dim.identifier_fix(keys, inp.lk).select(*FIX_COLUMNS)


def patch_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Institution keys after the three year-scoped patches."""
    return _repaired(Inputs(spark, root)).select(*FIX_COLUMNS)


def identifier_labels(spark: SparkSession, root: str) -> DataFrame:
    """Official names of the repaired institution, parent and unit codes."""
    inp = Inputs(spark, root)
    out = dim.identifier_labels(_repaired(inp), inp.lk)
    return out.select("rentree", "source", "etabli_ori_uai", "compos_ori_uai", "lib_etabli", "lib_rattach", "lib_compos")


def registry_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Registry id and name of each repaired institution key (one row per id when ambiguous)."""
    inp = Inputs(spark, root)
    out = dim.registry_crosswalk(_repaired(inp), inp.lk, single=False)
    return out.select("rentree", "source", "etabli_ori_uai", "compos_ori_uai", "etabli", "id_paysage", "lib_paysage")


def unmatched_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Institutions with no registry id, with every registry entry recording their code."""
    inp = Inputs(spark, root)
    cross = dim.registry_crosswalk(_repaired(inp), inp.lk, single=False)
    return dim.unmatched_candidates(cross, inp.lk)


def umbrella_reparent(spark: SparkSession, root: str) -> DataFrame:
    """Registry ids moved under their umbrella institution for the years it exists."""
    inp = Inputs(spark, root)
    cross = dim.registry_crosswalk(_repaired(inp), inp.lk, single=False)
    pairs = cross.select("rentree", "id_paysage").distinct()
    out = dim.umbrella_reparent(pairs, inp.lk)
    return out.select("rentree", "id_paysage_source", "id_paysage", "id_paysage_epe_etab_compos")


def subunit_ids(spark: SparkSession, root: str) -> DataFrame:
    """Technology-institute and engineering-school ids per (year, parent, unit)."""
    inp = Inputs(spark, root)
    keys = _repaired(inp).select("rentree", "rattach", "compos").distinct()
    return dim.subunit_ids(keys, inp.lk).select("rentree", "rattach", "compos", *dim.SUBUNIT_IDS)


def _reparented_with_places(inp: Inputs) -> DataFrame:
    keys = inp.institution_keys()
    out = dim.patch_cascade(dim.identifier_fix(keys, inp.lk), inp.lk)
    out = dim.registry_crosswalk(out, inp.lk, single=False)
    return dim.umbrella_reparent(out, inp.lk)


def seat_location_fix(spark: SparkSession, root: str) -> DataFrame:
    """Seat municipality corrected by (year, registry id after reparenting)."""
    inp = Inputs(spark, root)
    pairs = _reparented_with_places(inp).select("rentree", "id_paysage", "cometa").distinct()
    return dim.seat_location_fix(pairs, inp.lk).select("rentree", "id_paysage", "cometa_orig", "cometa")


def site_location_fix(spark: SparkSession, root: str) -> DataFrame:
    """Enrolling-unit municipality chosen by patch precedence."""
    inp = Inputs(spark, root)
    seat = dim.seat_location_fix(_reparented_with_places(inp), inp.lk)
    keys = seat.select("rentree", "etabli", "compos", "cometa", "comins").distinct()
    return dim.site_location_fix(keys, inp.lk).select("rentree", "etabli", "compos", "cometa", "comins", "comui")


def teacher_school_dim(spark: SparkSession, root: str) -> DataFrame:
    """Teacher-training labels with their teacher-school registry id (NULL: no id found)."""
    inp = Inputs(spark, root)
    freq = dim.teacher_frequency(inp.conformed)
    out = dim.teacher_school_dim(freq, inp.lk)
    return out.select("rentree", "source", "etabli", "etabli_diffusion", "id_paysage_formens")


def teacher_labels_without_id(spark: SparkSession, root: str) -> DataFrame:
    """Teacher-training labels that map to no teacher-school id, for correction."""
    out = teacher_school_dim(spark, root)
    return out.where(F.col("id_paysage_formens").isNull())


def institution_dimension_build(spark: SparkSession, root: str) -> DataFrame:
    """The repaired yearly institution dimension built from the ingested enrolments."""
    inp = Inputs(spark, root)
    freq = dim.institution_frequency(inp.ingested)
    return dim.build_institution_dimension(freq, inp.lk)


def location_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Dimension groups holding several distinct seat or site municipalities."""
    return dim.location_conflicts(institution_dimension_build(spark, root))


def municipality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Seat and site municipalities named, unknown codes flagged, equal rows counted."""
    inp = Inputs(spark, root)
    d = institution_dimension_build(spark, root)
    return dim.municipality_audit(d, inp.lk)


def patch_upsert(spark: SparkSession, root: str) -> DataFrame:
    """New parent patch table after the cascade.

    Units still without a parent that are their own institution get
    themselves as parent over the years they appear; other empty units get
    placeholders to be filled by hand.
    """
    inp = Inputs(spark, root)
    repaired = _repaired(inp)
    empty = repaired.where(F.col("rattach").isNull() & F.col("compos").isNotNull())
    own = empty.where(F.col("compos") == F.col("etabli")).groupBy("compos").agg(
        F.first("compos").alias("rattach"), F.min("rentree").alias("first_year"), F.max("rentree").alias("last_year")
    )
    return dim.patch_upsert(dim.parent_patch_rows(inp.lk), own, empty.select("rentree", "compos"))


def patch_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every hand-kept correction with the number of enrolments that it sets, to find those no longer needed."""
    inp = Inputs(spark, root)
    return usage.patch_usage(inp.ingested, inp.lk)
