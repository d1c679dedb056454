"""The ordered cleaning rules applied to the enrolment fact.

Every rule is a `DataFrame -> DataFrame` step (`rule(df, lookups)`), made of
column expressions and left lookups against broadcast reference tables, so a
chain of rules is one map-only stage over the fact: no shuffle of enrolments.
Where the survey's own rules assign a value in several passes, the last pass
wins; the `when` chains below are written in reverse assignment order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolkit.functions.codes import blank_to_null, literal_rows, strip_leading_zeros
from enrolkit.operators.common import Bounded, clamp_to_domain, last_wins, lookup
from enrolkit.operators.lookups import Lookups
from enrolkit.sources.patches import flat_map

def _blank_or_null(c: Column) -> Column:
    return c.isNull() | (c == "")


# -- main-enrolment flag -----------------------------------------------------------------------
def main_flag_repair(df: DataFrame, lk: Lookups | None = None) -> DataFrame:
    """Main-enrolment flag: the digit '0' typed for the letter 'O' becomes 'O'."""
    return df.withColumn("inspr", F.when(F.col("inspr") == "0", F.lit("O")).otherwise(F.col("inspr")))


# -- missing diploma ---------------------------------------------------------------------------
def diploma_impute(df: DataFrame, lk: Lookups) -> DataFrame:
    """Missing diploma ('-1') takes the institution's default diploma, else '9999999'."""
    def make() -> Bounded:
        d = flat_map(lk.ref.patches, "diplom_empty.json", "etabli", "diplom_default")
        return d.derive(last_wins(d.df, ["etabli"], "seq").select("etabli", "diplom_default"))

    defaults = lk.local(("diplom_empty",), make)
    out = lookup(df, defaults, [(F.col("etabli"), "etabli")], {"_dipl_default": "diplom_default"})
    fixed = F.when(F.col("diplom") == "-1", F.coalesce(F.col("_dipl_default"), F.lit("9999999"))).otherwise(F.col("diplom"))
    return out.withColumn("diplom", fixed).drop("_dipl_default")


# -- diploma attributes ------------------------------------------------------------------------
def diploma_attributes(df: DataFrame, lk: Lookups) -> DataFrame:
    """Diploma type and sector from the diploma list, then nature from the type list.

    Declared values are the fallback and are kept as `*_orig`.
    """
    dipl = lk.code_dict("N_DIPLOME_SISE", "diplome_sise", ["type_diplome_sise", "secteur_disciplinaire_sise"])
    types = lk.code_dict("N_TYPE_DIPLOME_SISE", "type_diplome_sise", ["nature_diplome_sise"])
    out = df.withColumns(
        {"typ_dipl_orig": F.col("typ_dipl"), "sectdis_orig": F.col("sectdis"), "nature_orig": F.col("nature")}
    )
    out = lookup(
        out,
        dipl,
        [(F.col("diplom"), "diplome_sise")],
        {"_typ": "type_diplome_sise", "_sect": "secteur_disciplinaire_sise"},
    )
    out = out.withColumns(
        {"typ_dipl": F.coalesce(F.col("_typ"), F.col("typ_dipl")), "sectdis": F.coalesce(F.col("_sect"), F.col("sectdis"))}
    ).drop("_typ", "_sect")
    out = lookup(out, types, [(F.col("typ_dipl"), "type_diplome_sise")], {"_nat": "nature_diplome_sise"})
    return out.withColumn("nature", F.coalesce(F.col("_nat"), F.col("nature"))).drop("_nat")


# -- discipline hierarchy ----------------------------------------------------------------------
RECODED_SECTORS = ("44", "45", "46", "47", "48")


def sector_recode(df: DataFrame, lk: Lookups) -> DataFrame:
    """Sectors 44-48 become 39, sectors unknown to SECTDIS become 99; adds `discipli`."""
    sect = lk.sheet_dict("SECTDIS", ["sectdis"], ["discipline"])
    s = F.when(F.col("sectdis").isin(*RECODED_SECTORS), F.lit("39")).otherwise(F.col("sectdis"))
    out = df.withColumn("sectdis", s)
    known = sect.derive(sect.df.withColumn("_known", F.lit(True)))
    out = lookup(out, known, [(F.col("sectdis"), "sectdis")], {"_known": "_known", "_disc": "discipline"})
    out = out.withColumns(
        {
            "sectdis": F.when(F.col("_known"), F.col("sectdis")).otherwise(F.lit("99")),
            "discipli": F.when(F.col("_known"), F.col("_disc")),
        }
    )
    return out.drop("_known", "_disc")


def discipline_group(df: DataFrame, lk: Lookups) -> DataFrame:
    """Discipline group of the sector from GROUPE_CORRECTIF; NULL when unmapped."""
    groups = lk.sheet_dict("GROUPE_CORRECTIF", ["value1_in"], ["value_out"])
    out = lookup(df, groups, [(F.col("sectdis"), "value1_in")], {"_grp": "value_out"})
    return out.withColumn("groupe", F.col("_grp")).drop("_grp")


def discipline_hierarchy(df: DataFrame, lk: Lookups) -> DataFrame:
    """Sector recode, discipline and discipline group."""
    return discipline_group(sector_recode(df, lk), lk)


# -- code-list clamps --------------------------------------------------------------------------
# Code-list domains of the clamp rule: column -> (list, code field, default).
CLAMPS: dict[str, tuple[str, str, str]] = {
    "niveau": ("N_ANNEE_DANS_FORMATION_SISE", "annee_formation", "01"),
    "curpar": ("N_AUTRE_CURSUS_SISE", "autre_cursus_sise", "99"),
    "amena": ("N_AMENA", "amena", "9"),
    "conv": ("N_CONVENTION", "convention", "99"),
    "degetu": ("N_NIVEAU_FORMATION", "niveau_formation", "9"),
    "exoins": ("N_EXONERATIONS", "exoins", "99"),
    "situpre": ("N_SITUATION_ANNEE_PRECEDENTE", "situation_annee_precedente", "9"),
    "pcspar": ("N_PCS", "pcs", "99"),
    "pcspar2": ("N_PCS", "pcs", "99"),
}
COUNTRY_COLUMNS = ("nation", "paripa")
COUNTRY_DEFAULT = "999"


def country_domain(lk: Lookups) -> Bounded:
    """Country codes of G_PAYS, less any code listed with a blank label."""
    def make() -> Bounded:
        t = lk.sheet("G_PAYS", ["pays", "lib"])
        blank = t.df.where(F.col("lib") == "").select("pays")
        ok = t.df.where(F.col("lib") != "").select("pays").join(blank, "pays", "left_anti")
        return t.derive(ok.select(F.col("pays").alias("code")).distinct())

    return lk.local(("country_domain",), make)


# Every code list a clamp reads, fetched together.
CLAMP_LISTS = [(name, field) for name, field, _ in CLAMPS.values()] + [("N_BAC", "bac")]


def in_list(c: str, codes: list[str], default: str) -> Column:
    """`c` when it is one of `codes` (a hash-set test), else `default`; NULL takes the default."""
    return F.when(F.col(c).isin(*codes), F.col(c)).otherwise(F.lit(default))


def clamp(df: DataFrame, lk: Lookups, columns: list[str]) -> DataFrame:
    """Replace values outside the column's code list, NULL included, by its default."""
    out = df
    for c in columns:
        if c in COUNTRY_COLUMNS:
            out = clamp_to_domain(out, [c], country_domain(lk), COUNTRY_DEFAULT)
        else:
            name, field, default = CLAMPS[c]
            out = out.withColumn(c, in_list(c, lk.code_values(name, field, CLAMP_LISTS), default))
    return out


def clamp_step(*columns: str) -> Callable[[DataFrame, Lookups], DataFrame]:
    def step(df: DataFrame, lk: Lookups) -> DataFrame:
        return clamp(df, lk, list(columns))

    step.__name__ = "clamp_" + "_".join(columns)
    return step


# -- cycle rules -------------------------------------------------------------------------------
CYCLE_OUT = "cursus_lmd_out"
UNRESOLVED_CYCLES = ("-1", "X", "9")


def cycle_rule_sets(lk: Lookups, fact_columns: list[str]) -> tuple[list[tuple[list[str], Bounded]], DataFrame]:
    """Sparse cycle rules grouped by field set, in order of each set's first rule.

    Returns the ordered (fields, rule table) pairs and the rejected conflicting
    rules (same fields and values, different outputs).  Field sets are bounded
    metadata read on the driver; the rules stay in Spark.
    """
    headers = [h for h in lk.sheet_columns("CURSUS_LMD_CORRECTIF") if h != CYCLE_OUT]
    rules = lk.sheet("CURSUS_LMD_CORRECTIF", headers + [CYCLE_OUT])
    filled = F.concat_ws(",", *[F.when(F.col(h) != "", F.lit(h)) for h in headers])
    tagged = rules.df.withColumn("_fields", filled).where(F.col(CYCLE_OUT) != "")
    order = tagged.groupBy("_fields").agg(F.min("seq").alias("first")).orderBy("first").collect()
    conflicts_all = []
    sets = []
    for row in order:
        fields = [f for f in row["_fields"].split(",") if f]
        if not fields:
            continue
        these = tagged.where(F.col("_fields") == row["_fields"]).select(*fields, CYCLE_OUT, "seq")
        outs = these.groupBy(*fields).agg(F.countDistinct(CYCLE_OUT).alias("_n"), F.first(CYCLE_OUT).alias(CYCLE_OUT))
        conflicts_all.append(
            these.join(outs.where(F.col("_n") > 1).select(*fields), fields, "left_semi").select(
                F.lit(row["_fields"]).alias("fields"), F.to_json(F.struct(*fields)).alias("rule"), CYCLE_OUT, "seq"
            )
        )
        usable = all(f in fact_columns for f in fields)
        if usable:
            table = lk.local(
                ("cycle_rules", row["_fields"]), lambda: rules.derive(outs.where(F.col("_n") == 1).select(*fields, CYCLE_OUT))
            )
            sets.append((fields, table))
    conflicts = conflicts_all[0] if conflicts_all else None
    for c in conflicts_all[1:]:
        conflicts = conflicts.unionByName(c)
    if conflicts is None:
        conflicts = literal_rows(lk.ref.cells.df.sparkSession, [], "fields string, rule string, cursus_lmd_out string, seq long")
    return sets, conflicts


def cycle_rules(df: DataFrame, lk: Lookups) -> DataFrame:
    """Degree cycle from sparse correction rules, then from the diploma type when unresolved."""
    sets, _ = cycle_rule_sets(lk, df.columns)
    out = df
    for fields, table in sets:
        out = lookup(out, table, [(F.col(f).cast("string"), f) for f in fields], {"_cyc": CYCLE_OUT})
        out = out.withColumn("cursus_lmd", F.coalesce(F.col("_cyc"), F.col("cursus_lmd"))).drop("_cyc")
    corr = lk.sheet_dict("CORRLMD", ["typ_dipl"], [CYCLE_OUT])
    out = lookup(out, corr, [(F.col("typ_dipl"), "typ_dipl")], {"_corr": CYCLE_OUT})
    fixed = F.when(F.col("cursus_lmd").isin(*UNRESOLVED_CYCLES), F.coalesce(F.col("_corr"), F.lit("-1"))).otherwise(
        F.col("cursus_lmd")
    )
    return out.withColumn("cursus_lmd", fixed).drop("_corr")


# -- doctoral school ---------------------------------------------------------------------------
def doctoral_number(df: DataFrame, lk: Lookups | None = None) -> DataFrame:
    """Doctoral school numbers without leading zeros ('0' gives '')."""
    return df.withColumn("numed", strip_leading_zeros(F.col("numed")))


def doctoral_school(df: DataFrame, lk: Lookups) -> DataFrame:
    """Registry id of the doctoral school; blank or unknown is NULL."""
    ed = lk.sheet_dict("L_ED", ["numed"], ["id_paysage_ed"])
    out = lookup(df, ed, [(F.col("numed"), "numed")], {"id_paysage_ed": "id_paysage_ed"})
    return out.withColumn("id_paysage_ed", blank_to_null(F.col("id_paysage_ed")))


# -- school-leaving diploma code ---------------------------------------------------------------
def recode_bac(c: Column) -> Column:
    """Codes starting A6/A7, or starting A and holding '-', become their first two characters + '-85'."""
    hit = c.startswith("A6") | c.startswith("A7") | (c.startswith("A") & c.contains("-"))
    return F.when(hit, F.concat(F.substring(c, 1, 2), F.lit("-85"))).otherwise(c)


def school_diploma_code(df: DataFrame, lk: Lookups) -> DataFrame:
    """Recode school-leaving diploma codes; codes outside N_BAC (NULL included) become '999'."""
    out = df.withColumn("bac", recode_bac(F.col("bac")))
    return out.withColumn("bac", in_list("bac", lk.code_values("N_BAC", "bac", CLAMP_LISTS), "999"))


# -- school-leaving diploma group --------------------------------------------------------------
def school_diploma_group(df: DataFrame, lk: Lookups) -> DataFrame:
    """Published school-diploma group from N_BAC; the declared group is kept as `bac_rgrp_orig`."""
    groups = lk.code_dict("N_BAC", "bac", ["bac_regroupe_2"])
    out = df.withColumn("bac_rgrp_orig", F.col("bac_rgrp"))
    out = lookup(out, groups, [(F.col("bac"), "bac")], {"_grp": "bac_regroupe_2"})
    g = F.coalesce(blank_to_null(F.col("_grp")), F.lit("9"))
    g = F.when((g == "9") & (F.col("anbac") == -1), F.lit("7")).otherwise(g)
    g = F.when(g.isin("1", "2", "3"), F.lit("A")).otherwise(g)
    return out.withColumn("bac_rgrp", g).drop("_grp")


# -- origin departments and academies ----------------------------------------------------------
def single_department_academies(lk: Lookups) -> Bounded:
    """Academies listing exactly one department in LES_COMMUNES, with it padded to three characters."""
    def make() -> Bounded:
        t = lk.sheet("LES_COMMUNES", ["dep_code", "aca_code"])
        pairs = t.df.select("dep_code", "aca_code").distinct()
        single = pairs.groupBy("aca_code").agg(F.count("dep_code").alias("_n"), F.first("dep_code").alias("dep_code"))
        single = single.where(F.col("_n") == 1).select(
            "aca_code", F.when(F.length("dep_code") < 3, F.lpad("dep_code", 3, "0")).otherwise(F.col("dep_code")).alias("dep_code")
        )
        return t.derive(single)

    return lk.local(("single_department_academies",), make)


def origin_reconcile(df: DataFrame, lk: Lookups) -> DataFrame:
    """Reconcile department and academy of residence and of school-leaving diploma."""
    dep = lk.sheet_dict("DEP_ACA_CORRECTIF", ["depbac_deprespa_in"], ["depbac_deprespa_out"])
    aca = lk.sheet_dict("DEP_ACA_CORRECTIF", ["depbac_deprespa_out"], ["acarespa_acabac"])
    out = df
    for c in ("deprespa", "depbac"):
        out = lookup(out, dep, [(F.col(c), "depbac_deprespa_in")], {"_dep": "depbac_deprespa_out"})
        mapped = F.when(F.col("_dep").isNotNull(), F.col("_dep")).otherwise(F.col(c))
        out = out.withColumn(c, F.when(mapped == "-1", F.lit("999")).otherwise(mapped)).drop("_dep")
    known_aca = F.coalesce(~F.col("acabac").isin("00", "-1"), F.lit(True))
    out = out.withColumn("depbac", F.when((F.col("depbac") == "999") & known_aca, F.lit("000")).otherwise(F.col("depbac")))
    out = lookup(out, single_department_academies(lk), [(F.col("acabac"), "aca_code")], {"_one_dep": "dep_code"})
    out = out.withColumn(
        "depbac", F.when((F.col("depbac") == "000") & F.col("_one_dep").isNotNull(), F.col("_one_dep")).otherwise(F.col("depbac"))
    ).drop("_one_dep")
    out = lookup(out, aca, [(F.col("depbac"), "depbac_deprespa_out")], {"_aca": "acarespa_acabac"})
    ac = F.when(F.col("_aca").isNotNull(), F.col("_aca")).otherwise(F.col("depbac"))
    keep = (
        F.coalesce(~F.col("acabac").isin("-1", "00"), F.lit(True))
        & F.coalesce(ac != F.col("acabac"), F.lit(True))
        & (ac == "99")
        & (F.col("depbac") == "000")
    )
    return out.withColumn("acabac", F.when(keep, F.col("acabac")).otherwise(ac)).drop("_aca")


# -- age at diploma ----------------------------------------------------------------------------
LEVEL_TYPES = ("AC", "XE", "CB", "XA", "XB", "XD", "DR")
NORMAL_GROUPS = ("A", "1", "2", "3", "4", "5", "6", "9")


def age_at_diploma(df: DataFrame, lk: Lookups | None = None) -> DataFrame:
    """Level group, age at the school-leaving diploma, and late/early flags against the norm."""
    age = F.when(F.col("anbac") != -1, F.col("anbac") - F.col("annais"))
    norm = F.when((F.col("bac_rgrp") == "6") & (F.col("rentree") < 2012), F.lit(19)).otherwise(F.lit(18))
    x = (F.col("anbac") == -1) | (age < 10) | (F.col("bac_rgrp") == "7")
    grp = F.col("bac_rgrp").isin(*NORMAL_GROUPS)
    late = F.when(age > norm, F.lit("O")).otherwise(F.lit("N"))
    early = F.when(age < norm, F.lit("O")).otherwise(F.lit("N"))
    return df.withColumns(
        {
            "niveaubis": F.when(F.col("typ_dipl").isin(*LEVEL_TYPES), F.col("niveau")).otherwise(F.lit("XX")),
            "age_bac": age,
            "retard": F.when(F.coalesce(x, F.lit(False)), F.lit("X")).when(grp, late),
            "avance": F.when(F.coalesce(x, F.lit(False)), F.lit("X")).when(grp, early),
        }
    )


# -- diploma status ----------------------------------------------------------------------------
def diploma_status(df: DataFrame, lk: Lookups) -> DataFrame:
    """National ('DN') or institution-specific diploma type; blank or unknown is 'DN'."""
    t = lk.sheet_dict("I_DNDU", ["typ_dipl"], ["dndu"])
    out = lookup(df, t, [(F.col("typ_dipl"), "typ_dipl")], {"dndu": "dndu"})
    return out.withColumn("dndu", F.coalesce(blank_to_null(F.col("dndu")), F.lit("DN")))


# -- degree family -----------------------------------------------------------------------------
OTHER_DIPLOMAS = ("6001000", "6004000", "8000010")
# Bachelor variants by course type for diploma type XA.
BACHELOR_TRACKS = {"0001291": "LIC_L_LAS", "0001408": "LIC_L_LSPS", "0001487": "LIC_L_CPES"}


def degree_family(df: DataFrame, lk: Lookups) -> DataFrame:
    """Degree family and its detailed variant from type, diploma and course type."""
    t = lk.sheet_dict("J_LMDDONT", ["typ_dipl"], ["lmddont", "lmddontbis"])
    out = lookup(df, t, [(F.col("typ_dipl"), "typ_dipl")], {"_lmd": "lmddont", "_lmdbis": "lmddontbis"})
    other = F.col("diplom").isin(*OTHER_DIPLOMAS)
    lmd = F.when(other, F.lit("AUTRES")).otherwise(F.col("_lmd"))
    track = F.lit("LIC_L_AUT")
    for code, name in BACHELOR_TRACKS.items():
        track = F.when(F.col("par_type") == code, F.lit(name)).otherwise(track)
    bis = F.when(F.col("typ_dipl") == "XA", track).when(other, F.lit("AUTRES")).otherwise(F.col("_lmdbis"))
    return out.withColumns(
        {"lmddont": F.coalesce(blank_to_null(lmd), F.lit("AUTRES")), "lmddontbis": F.coalesce(blank_to_null(bis), F.lit("AUTRES"))}
    ).drop("_lmd", "_lmdbis")


# -- technology speciality ---------------------------------------------------------------------
IUT_COLUMNS = ("correspondanceiut", "speciut", "optiut", "parcoursbut")


def technology_speciality(df: DataFrame, lk: Lookups) -> DataFrame:
    """Technology-institute speciality, option and track by diploma; blank or unknown is 'AUTRES'."""
    t = lk.sheet_dict("O_DUTBUT", ["diplom"], list(IUT_COLUMNS))
    out = lookup(df, t, [(F.col("diplom"), "diplom")], {c: c for c in IUT_COLUMNS})
    return out.withColumns({c: F.coalesce(blank_to_null(F.col(c)), F.lit("AUTRES")) for c in IUT_COLUMNS})


# -- geography codes ---------------------------------------------------------------------------
def geography_codes(df: DataFrame, lk: Lookups) -> DataFrame:
    """Department and urban area of the unit site, urban area of the seat."""
    t = lk.sheet_dict("LES_COMMUNES", ["com_code"], ["dep_id", "uucr_id"])
    out = lookup(df, t, [(F.col("comui"), "com_code")], {"_dep_id": "dep_id", "uucrins": "uucr_id"})
    out = out.withColumn("depins", F.substring(F.col("_dep_id"), 2, 3)).drop("_dep_id")
    return lookup(out, t, [(F.col("cometa"), "com_code")], {"uucretab": "uucr_id"})


# -- origin proximity --------------------------------------------------------------------------
NON_BACHELIER = "9 - non-bachelier"
NOT_KNOWN = "5 - NR"


def origin_proximity(df: DataFrame, lk: Lookups) -> DataFrame:
    """Distance between study department and residence or school-diploma department."""
    t = lk.sheet_dict(
        "H_PROXIMITE", ["departement_ui", "departement_parents"], ["proximit_", "prox_r_gions", "outremer"]
    )
    out = lookup(
        df,
        t,
        [(F.col("depins"), "departement_ui"), (F.col("deprespa"), "departement_parents")],
        {"proximite": "proximit_", "proxreg": "prox_r_gions"},
    )
    out = lookup(
        out,
        t,
        [(F.col("depins"), "departement_ui"), (F.col("depbac"), "departement_parents")],
        {"_pb": "proximit_", "_prb": "prox_r_gions", "outremer": "outremer"},
    )
    g = F.col("bac_rgrp")
    dep_missing = _blank_or_null(F.col("depbac"))

    def fix(v: Column) -> Column:
        v = blank_to_null(v)
        return (
            F.when(dep_missing & F.coalesce(g != "7", F.lit(True)), F.lit(NOT_KNOWN))
            .when(g == "7", F.lit(NON_BACHELIER))
            .when((g == "9") & v.isNull(), F.lit(NOT_KNOWN))
            .otherwise(v)
        )

    return out.withColumns(
        {
            "proxbac": fix(F.col("_pb")),
            "proxregbac": fix(F.col("_prb")),
            "outremer": F.when(g == "7", F.lit("non-bachelier")).otherwise(F.col("outremer")),
        }
    ).drop("_pb", "_prb")


# -- regions -----------------------------------------------------------------------------------
def region_vintages(df: DataFrame, lk: Lookups) -> DataFrame:
    """Region of residence under the old and the new regional boundaries."""
    old = lk.sheet_dict("DEPTOREG", ["in"], ["out"])
    new = lk.sheet_dict("DEPTOREGNEW", ["in"], ["out"])
    out = lookup(df, old, [(F.col("deprespa"), "in")], {"regrespa": "out"})
    return lookup(out, new, [(F.col("deprespa"), "in")], {"regrespa16": "out"})


# -- country groups ----------------------------------------------------------------------------
COUNTRY_GROUPS = ("ue_28", "ue_27", "ue_euro", "ocde_membres", "ocde_obs", "bologne", "brics")
FRANCE = "100"


def country_groups(df: DataFrame, lk: Lookups) -> DataFrame:
    """Continent and seven country-group memberships (0/1) from nationality."""
    t = lk.sheet_dict("G_PAYS", ["pays"], ["continent", *COUNTRY_GROUPS])
    out = lookup(df, t, [(F.col("nation"), "pays")], {"continent": "continent", **{f"_{g}": g for g in COUNTRY_GROUPS}})
    cols = {g: F.coalesce(F.col(f"_{g}").try_cast("long"), F.lit(0).cast("long")) for g in COUNTRY_GROUPS}
    cols["fr_etr"] = F.when(F.col("nation") == FRANCE, F.lit("1")).otherwise(F.lit("2"))
    return out.withColumns(cols).drop(*[f"_{g}" for g in COUNTRY_GROUPS])


# -- foreign students and mobility -------------------------------------------------------------
FOREIGN_BACS = ("0031", "0001", "0002")


def foreign_student(df: DataFrame, lk: Lookups | None = None) -> DataFrame:
    """Foreign school-leaving diploma, and foreign diploma with foreign nationality."""
    nb = F.when(F.col("bac").isin(*FOREIGN_BACS), F.lit("E")).otherwise(F.lit("F"))
    foreign = F.coalesce(F.col("nation") != FRANCE, F.lit(True))
    return df.withColumn("nation_bac", nb).withColumn(
        "nation_vrai", F.when((F.col("nation_bac") == "E") & foreign, F.lit("E")).otherwise(F.lit("F"))
    )


def international_mobility(df: DataFrame, lk: Lookups | None = None) -> DataFrame:
    """Internationally mobile: foreign nationality and a foreign academy or diploma."""
    foreign = F.coalesce(F.col("nation") != FRANCE, F.lit(True))
    abroad = F.coalesce(F.col("acabac") == "00", F.lit(False)) | F.coalesce(F.col("bac") == "0031", F.lit(False))
    return df.withColumn("mobintern", F.when(foreign & abroad, F.lit("M")).otherwise(F.lit("X")))


# -- headcounts --------------------------------------------------------------------------------
def headcount_measures(df: DataFrame, lk: Lookups | None = None) -> DataFrame:
    """Main, secondary and total headcounts, and variants without double counts.

    Laws: effectif + effs = efft; efft + eff_dei = 1.
    """
    pj = F.coalesce(F.col("typ_dipl") == "PJ", F.lit(False))
    main = F.when(F.col("inspr") == "O", F.lit(1)).otherwise(F.lit(0)).cast("long")
    zero = F.lit(0).cast("long")
    out = df.withColumns(
        {
            "effectif": F.when(pj, zero).otherwise(main),
            "effs": F.when(pj, zero).otherwise(1 - main),
            "efft": F.when(pj, zero).otherwise(F.lit(1).cast("long")),
            "nbach": F.when(pj, zero).otherwise(F.coalesce(F.col("nbach"), zero)),
            "eff_dei": F.when(pj, F.lit(1)).otherwise(F.lit(0)).cast("long"),
        }
    )
    cesure = F.coalesce(F.col("amena") == "3", F.lit(False))
    cpge = F.coalesce((F.col("curpar") == "02") | (F.col("conv") == "P"), F.lit(False))
    return out.withColumns(
        {
            "effectif_cesure": F.when(cesure, F.col("effectif")).otherwise(zero),
            "nbach_cesure": F.when(cesure, F.col("nbach")).otherwise(zero),
            "eff_ss_cpge": F.when(cpge, zero).otherwise(F.col("effectif")),
            "nbach_ss_cpge": F.when(cpge, zero).otherwise(F.col("nbach")),
            "efft_ss_cpge": F.when(cpge, zero).otherwise(F.col("efft")),
            "effs_ss_cpge": F.when(cpge, zero).otherwise(F.col("effs")),
        }
    )


def echang_clamp(df: DataFrame, lk: Lookups | None = None) -> DataFrame:
    """The exchange-programme clamp step; by survey practice it leaves `echang` unchanged."""
    return df


# The 32 ordered cleaning rules, as (name, step).
RULES: list[tuple[str, Callable[[DataFrame, Lookups], DataFrame]]] = [
    ("main_flag_repair", main_flag_repair),
    ("diploma_impute", diploma_impute),
    ("diploma_attributes", diploma_attributes),
    ("sector_recode", sector_recode),
    ("discipline_group", discipline_group),
    ("clamp_niveau", clamp_step("niveau")),
    ("cycle_rules", cycle_rules),
    ("clamp_curpar", clamp_step("curpar")),
    ("clamp_amena", clamp_step("amena")),
    ("clamp_conv", clamp_step("conv")),
    ("clamp_degetu", clamp_step("degetu")),
    ("doctoral_number", doctoral_number),
    ("clamp_exoins", clamp_step("exoins")),
    ("clamp_echang", echang_clamp),
    ("school_diploma_code", school_diploma_code),
    ("school_diploma_group", school_diploma_group),
    ("origin_reconcile", origin_reconcile),
    ("clamp_situpre", clamp_step("situpre")),
    ("clamp_countries", clamp_step("nation", "paripa")),
    ("clamp_pcs", clamp_step("pcspar", "pcspar2")),
    ("age_at_diploma", age_at_diploma),
    ("diploma_status", diploma_status),
    ("degree_family", degree_family),
    ("doctoral_school", doctoral_school),
    ("technology_speciality", technology_speciality),
    ("geography_codes", geography_codes),
    ("origin_proximity", origin_proximity),
    ("region_vintages", region_vintages),
    ("country_groups", country_groups),
    ("foreign_student", foreign_student),
    ("international_mobility", international_mobility),
    ("headcount_measures", headcount_measures),
]


def apply_rules(df: DataFrame, lk: Lookups, until: str | None = None, names: list[str] | None = None) -> DataFrame:
    """Apply the ordered rules, optionally stopping before rule `until` or keeping only `names`."""
    out = df
    for name, step in RULES:
        if until is not None and name == until:
            break
        if names is not None and name not in names:
            continue
        out = step(out, lk)
    return out
