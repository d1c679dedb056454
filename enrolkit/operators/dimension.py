"""The yearly institution dimension and the teacher-school dimension.

The dimension is built from distinct institution keys of the fact (a few rows
per institution and year, not per student), repaired with patch files and
enriched with registry ids, sub-unit ids and municipalities.  It is small, so
it is materialised once and broadcast into the fact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrolkit.functions.codes import blank_to_null, strip_ws, uai_valid
from enrolkit.operators.common import Bounded, last_wins, lookup, tally
from enrolkit.operators.lookups import Lookups
from enrolkit.schema import DOUBLE_REPORTS_2023, SOURCES_NEEDING_ID
from enrolkit.sources.patches import fix_rules, flat_map, keyed_map, year_map
from enrolkit.sources.tables import gathered

SUBUNIT_IDS = ("id_paysage_iut", "id_paysage_iut_campus", "id_paysage_iut_pole", "id_paysage_ing", "id_paysage_ing_campus")


# -- parent unit -------------------------------------------------------------------------------
def parent_catalogue(lk: Lookups) -> Bounded:
    """Unit -> parent catalogue by year, codes stripped; one parent kept per (rentree, compos)."""
    p = lk.ref.parents

    def make() -> Bounded:
        cat = gathered(p).select(
            F.col("rentree").cast("long").alias("rentree"),
            strip_ws(F.col("compos")).alias("compos"),
            strip_ws(F.col("rattach")).alias("rattach"),
        )
        return p.derive(cat.groupBy("rentree", "compos").agg(F.max("rattach").alias("rattach")))

    return lk.local(("parent_catalogue",), make)


def parent_unit_attach(df: DataFrame, lk: Lookups) -> DataFrame:
    """Add `rattach` by (rentree, compos); NULL when the unit is not catalogued or compos is NULL."""
    return lookup(df, parent_catalogue(lk), [(F.col("rentree"), "rentree"), (F.col("compos"), "compos")], {"rattach": "rattach"})


# -- frequencies -------------------------------------------------------------------------------
INSTITUTION_KEYS = ["rentree", "source", "etabli", "compos", "rattach", "cometa", "comins"]


def institution_frequency(fact: DataFrame) -> DataFrame:
    """Declared headcount and row count per institution key (NULL keys form groups)."""
    eff = F.coalesce(F.col("effectif"), F.lit(-1).cast("long"))
    return fact.groupBy(*INSTITUTION_KEYS).agg(F.sum(eff).alias("effectif_tot"), F.count(F.lit(1)).alias("count_rows"))


TEACHER_KEYS = ["rentree", "source", "etabli", "etabli_diffusion", "flag_meef", "typ_dipl", "diplom"]


def teacher_frequency(fact: DataFrame) -> DataFrame:
    """Teacher-training enrolments per label; type and diploma are blanked for flagged rows."""
    meef = F.coalesce(F.col("flag_meef") == "1", F.lit(False))
    rows = fact.where(F.col("etabli_diffusion").isNotNull()).withColumns(
        {
            "typ_dipl": F.when(meef, F.lit(None).cast("string")).otherwise(F.col("typ_dipl")),
            "diplom": F.when(meef, F.lit(None).cast("string")).otherwise(F.col("diplom")),
        }
    )
    eff = F.coalesce(F.col("effectif"), F.lit(-1).cast("long"))
    return rows.groupBy(*TEACHER_KEYS).agg(F.sum(eff).alias("effectif_tot"), F.count(F.lit(1)).alias("count_rows"))


# -- identifier fixes --------------------------------------------------------------------------
def identifier_fix(dim: DataFrame, lk: Lookups) -> DataFrame:
    """Replace known bad `etabli`/`compos` codes in given years; originals kept as `*_ori_uai`.

    A hit on either column clears `rattach`.
    """
    rules = fix_rules(lk.ref.patches)
    out = dim.withColumns({"etabli_ori_uai": F.col("etabli"), "compos_ori_uai": F.col("compos")})
    hits = []
    for c in ("etabli", "compos"):
        r = rules.derive(last_wins(rules.df.where(F.col("column") == c), ["rentree", "old"], "seq").select("rentree", "old", "new"))
        out = lookup(out, r, [(F.col("rentree"), "rentree"), (F.col(c), "old")], {f"_new_{c}": "new"})
        hits.append(F.col(f"_new_{c}").isNotNull())
    hit = hits[0] | hits[1]
    out = out.withColumns(
        {
            "etabli": F.coalesce(F.col("_new_etabli"), F.col("etabli")),
            "compos": F.coalesce(F.col("_new_compos"), F.col("compos")),
            "rattach": F.when(hit, F.lit(None).cast("string")).otherwise(F.col("rattach")),
        }
    )
    return out.drop("_new_etabli", "_new_compos")


# -- patch cascade -----------------------------------------------------------------------------
def _year_patch(lk: Lookups, name: str, key: str) -> Bounded:
    def make() -> Bounded:
        t = year_map(lk.ref.patches, name, "key", "value")
        return t.derive(last_wins(t.df, ["rentree", "key"], "seq").select("rentree", "key", "value"))

    return lk.local(("year_patch", name), make)


def patch_cascade(dim: DataFrame, lk: Lookups) -> DataFrame:
    """Three year-scoped patches, each reading the previous result.

    1. fill an empty `compos` by `etabli`; 2. override `rattach` by `compos`;
    3. override `etabli` by `rattach`.  NULL patch values change nothing.
    """
    out = lookup(dim, _year_patch(lk, "compos_empty.json", "etabli"), [(F.col("rentree"), "rentree"), (F.col("etabli"), "key")], {"_p": "value"})
    empty = F.col("compos").isNull() | (F.col("compos") == "")
    out = out.withColumn("compos", F.when(empty & F.col("_p").isNotNull(), F.col("_p")).otherwise(F.col("compos"))).drop("_p")
    out = lookup(out, _year_patch(lk, "rattach_patch.json", "compos"), [(F.col("rentree"), "rentree"), (F.col("compos"), "key")], {"_p": "value"})
    out = out.withColumn("rattach", F.coalesce(F.col("_p"), F.col("rattach"))).drop("_p")
    out = lookup(out, _year_patch(lk, "etabli_patch.json", "rattach"), [(F.col("rentree"), "rentree"), (F.col("rattach"), "key")], {"_p": "value"})
    return out.withColumn("etabli", F.coalesce(F.col("_p"), F.col("etabli"))).drop("_p")


# -- parent patch upsert -----------------------------------------------------------------------
def patch_upsert(old: DataFrame, mappings: DataFrame, empty_units: DataFrame) -> DataFrame:
    """New parent patch table: old entries, new mappings over year ranges, placeholders for empty units.

    `old` holds `(rentree, compos, rattach)`, `mappings` `(compos, rattach,
    first_year, last_year)` and `empty_units` `(rentree, compos)`.  Mapping
    rows replace old entries with the same key; placeholders (NULL parent) are
    added only for keys not already present.  One row per (rentree, compos).
    """
    spread = mappings.select(
        F.explode(F.sequence(F.col("first_year").cast("long"), F.col("last_year").cast("long"))).alias("rentree"),
        "compos",
        "rattach",
    )
    spread = spread.groupBy("rentree", "compos").agg(F.max("rattach").alias("rattach"))
    kept = old.select("rentree", "compos", "rattach").join(spread.select("rentree", "compos"), ["rentree", "compos"], "left_anti")
    table = kept.unionByName(spread)
    holders = (
        empty_units.where(F.col("compos").isNotNull())
        .select("rentree", "compos")
        .distinct()
        .join(table.select("rentree", "compos"), ["rentree", "compos"], "left_anti")
    )
    return table.unionByName(holders.withColumn("rattach", F.lit(None).cast("string")))


def parent_patch_rows(lk: Lookups) -> DataFrame:
    """The parent patch file as `(rentree, compos, rattach)`, the file's later entry winning."""
    t = _year_patch(lk, "rattach_patch.json", "compos")
    return t.df.select("rentree", F.col("key").alias("compos"), F.col("value").alias("rattach"))


# -- official names ----------------------------------------------------------------------------
def identifier_labels(dim: DataFrame, lk: Lookups) -> DataFrame:
    """Official names of institution, parent and unit codes as `lib_<role>`."""
    names = lk.code_dict("N_BCE_SISE_N", "numero_uai", ["appellation_officielle_uai"])
    out = dim
    for role in ("etabli", "rattach", "compos"):
        out = lookup(out, names, [(F.col(role), "numero_uai")], {f"lib_{role}": "appellation_officielle_uai"})
    return out


# -- registry ids ------------------------------------------------------------------------------
def registry_keys(lk: Lookups) -> Bounded:
    """Distinct (rentree, source, etabli, id_paysage) of A_UAI rows of type 'inscri', with seq."""
    t = lk.sheet("A_UAI", ["rentree", "source", "etabli", "type", "id_paysage"])
    rows = t.df.where(F.col("type") == "inscri").select(
        F.col("rentree").try_cast("long").alias("rentree"), "source", "etabli", "id_paysage", "seq"
    )
    return t.derive(rows.groupBy("rentree", "source", "etabli", "id_paysage").agg(F.max("seq").alias("seq")))


def registry_names(lk: Lookups) -> Bounded:
    return lk.sheet_dict("C_ETABLISSEMENTS", ["id_paysage"], ["uo_lib_courant"])


def registry_crosswalk(dim: DataFrame, lk: Lookups, single: bool = False) -> DataFrame:
    """Registry id by exact (rentree, source, etabli), then registry name.

    With `single=False` a key holding several ids repeats the row once per id
    (such keys are listed by `ambiguous_keys`).  With `single=True` the id of
    the latest sheet row is kept, so the dimension cannot multiply the fact.
    """
    keys = registry_keys(lk)
    if single:
        keys = keys.derive(last_wins(keys.df, ["rentree", "source", "etabli"], "seq"))
    right = keys.derive(keys.df.select(
        F.col("rentree").alias("_r"), F.col("source").alias("_s"), F.col("etabli").alias("_e"), "id_paysage"
    ))
    cond = [dim["rentree"] == F.col("_r"), dim["source"] == F.col("_s"), dim["etabli"] == F.col("_e")]
    out = dim.join(right.for_join(), cond, "left").drop("_r", "_s", "_e")
    return lookup(out, registry_names(lk), [(F.col("id_paysage"), "id_paysage")], {"lib_paysage": "uo_lib_courant"})


def ambiguous_keys(lk: Lookups) -> DataFrame:
    """Lookup keys with several targets: A_UAI code -> registry id, registry id -> name."""
    keys = registry_keys(lk).df.select("rentree", "source", "etabli", "id_paysage").distinct()
    w = Window.partitionBy("rentree", "source", "etabli")
    uai = keys.withColumn("n_targets", F.count(F.lit(1)).over(w)).where(F.col("n_targets") > 1).select(
        F.lit("uai_to_id").alias("lookup"),
        F.concat_ws("|", F.col("rentree").cast("string"), "source", "etabli").alias("key"),
        F.col("id_paysage").alias("target"),
        F.col("n_targets").cast("long"),
    )
    names = lk.sheet("C_ETABLISSEMENTS", ["id_paysage", "uo_lib_courant"]).df.select("id_paysage", "uo_lib_courant").distinct()
    w2 = Window.partitionBy("id_paysage")
    ids = names.withColumn("n_targets", F.count(F.lit(1)).over(w2)).where(F.col("n_targets") > 1).select(
        F.lit("id_to_name").alias("lookup"),
        F.col("id_paysage").alias("key"),
        F.col("uo_lib_courant").alias("target"),
        F.col("n_targets").cast("long"),
    )
    return uai.unionByName(ids)


def unmatched_candidates(crosswalk: DataFrame, lk: Lookups) -> DataFrame:
    """Institutions with no registry id, with every registry entry recording their code."""
    missing = crosswalk.where(F.col("id_paysage").isNull()).select("rentree", "source", "etabli").distinct()
    reg = lk.registry_uai()
    cols = ["id_paysage", "usualname", "active", "id_startdate", "id_enddate"]
    right = reg.derive(reg.df.select(F.col("id_value").alias("_v"), *cols))
    joined = missing.join(right.for_join(), missing["etabli"] == F.col("_v"), "left")
    return joined.select("rentree", "source", "etabli", *cols)


# -- umbrella institutions ---------------------------------------------------------------------
def umbrella_reparent(dim: DataFrame, lk: Lookups) -> DataFrame:
    """Members of an umbrella institution move under the parent's id (one hop)."""
    t = lk.sheet("D_EPE", ["rentree", "id_paysage", "id_paysage_epe"])
    epe = t.derive(
        last_wins(
            t.df.select(F.col("rentree").try_cast("long").alias("rentree"), "id_paysage", "id_paysage_epe", "seq"),
            ["rentree", "id_paysage"],
            "seq",
        ).select("rentree", "id_paysage", "id_paysage_epe")
    )
    out = dim.withColumn("id_paysage_source", F.col("id_paysage"))
    out = lookup(out, epe, [(F.col("rentree"), "rentree"), (F.col("id_paysage"), "id_paysage")], {"id_paysage_epe": "id_paysage_epe"})
    hit = F.col("id_paysage_epe").isNotNull()
    return out.withColumns(
        {
            "id_paysage_epe_etab_compos": F.when(hit, F.col("id_paysage")),
            "id_paysage": F.when(hit, F.col("id_paysage_epe")).otherwise(F.col("id_paysage")),
        }
    )


# -- sub-unit ids ------------------------------------------------------------------------------
def subunit_ids(dim: DataFrame, lk: Lookups) -> DataFrame:
    """Technology-institute and engineering-school ids by (rentree, parent, unit); blank is NULL."""
    out = dim
    for sheet, cols in (("M_IUT", list(SUBUNIT_IDS[:3])), ("N_ING", list(SUBUNIT_IDS[3:]))):
        t = lk.sheet(sheet, ["rentree", "ur", "ui", *cols])
        d = t.derive(
            last_wins(
                t.df.select(F.col("rentree").try_cast("long").alias("rentree"), "ur", "ui", *cols, "seq"),
                ["rentree", "ur", "ui"],
                "seq",
            ).select("rentree", "ur", "ui", *cols)
        )
        out = lookup(
            out,
            d,
            [(F.col("rentree"), "rentree"), (F.col("rattach"), "ur"), (F.col("compos"), "ui")],
            {c: c for c in cols},
        )
        out = out.withColumns({c: blank_to_null(F.col(c)) for c in cols})
    return out


# -- seat and site municipalities --------------------------------------------------------------
def seat_location_fix(dim: DataFrame, lk: Lookups) -> DataFrame:
    """Seat municipality from A_COMETA by (rentree, id_paysage), else the original (`cometa_orig`)."""
    t = lk.sheet("A_COMETA", ["rentree", "id_paysage", "cometa"])
    fix = t.derive(
        last_wins(
            t.df.select(F.col("rentree").try_cast("long").alias("rentree"), "id_paysage", "cometa", "seq"),
            ["rentree", "id_paysage"],
            "seq",
        ).select("rentree", "id_paysage", "cometa")
    )
    out = dim.withColumn("cometa_orig", F.col("cometa"))
    out = lookup(out, fix, [(F.col("rentree"), "rentree"), (F.col("id_paysage"), "id_paysage")], {"_cometa": "cometa"})
    return out.withColumn("cometa", F.coalesce(F.col("_cometa"), F.col("cometa_orig"))).drop("_cometa")


def site_location_fix(dim: DataFrame, lk: Lookups) -> DataFrame:
    """Unit municipality `comui`: yearly unit patch, else the seat when institution = unit,
    else the any-year unit patch (last entry), else the declared `comins`."""
    yearly = _year_patch(lk, "compos_comins.json", "compos")
    anyyear = keyed_map(lk.ref.patches, "comins_fix.json", "compos", "old", "value")
    anyyear = anyyear.derive(last_wins(anyyear.df.select("compos", "value", "seq"), ["compos"], "seq").select("compos", "value"))
    out = lookup(dim, yearly, [(F.col("rentree"), "rentree"), (F.col("compos"), "key")], {"_y": "value"})
    out = lookup(out, anyyear, [(F.col("compos"), "compos")], {"_a": "value"})
    comui = (
        F.when(F.col("_y").isNotNull(), F.col("_y"))
        .when(F.coalesce(F.col("etabli") == F.col("compos"), F.lit(False)), F.col("cometa"))
        .when(F.col("_a").isNotNull(), F.col("_a"))
        .otherwise(F.col("comins"))
    )
    return out.withColumn("comui", comui).drop("_y", "_a")


# -- double reports ----------------------------------------------------------------------------
def drop_double_reports(dim: DataFrame) -> DataFrame:
    """Remove the two known 2023 double reports from the dimension, by original code."""
    cond = F.lit(False)
    for source, code in DOUBLE_REPORTS_2023:
        cond = cond | ((F.col("source") == source) & (F.col("etabli_ori_uai") == code))
    return dim.where(~F.coalesce((F.col("rentree") == 2023) & cond, F.lit(False)))


# -- dimension build ---------------------------------------------------------------------------
def build_institution_dimension(frequency: DataFrame, lk: Lookups) -> DataFrame:
    """Repaired yearly institution dimension from the institution frequency table, with each row's enrolments (`count_rows`)."""
    dim = frequency.groupBy(*INSTITUTION_KEYS).agg(F.sum("count_rows").alias("count_rows"))
    dim = identifier_fix(dim, lk)
    dim = patch_cascade(dim, lk)
    dim = dim.withColumn("etabli_valide", uai_valid(F.col("etabli")))
    dim = identifier_labels(dim, lk)
    dim = drop_double_reports(dim)
    dim = registry_crosswalk(dim, lk, single=True)
    dim = umbrella_reparent(dim, lk)
    dim = subunit_ids(dim, lk)
    dim = seat_location_fix(dim, lk)
    dim = site_location_fix(dim, lk)
    return dim.withColumn("id_paysage_epe", blank_to_null(F.col("id_paysage_epe")))


DIM_JOIN_COLUMNS = [
    "rentree", "source", "etabli_ori_uai", "etabli", "compos_ori_uai", "compos", "rattach", "id_paysage_source",
    "id_paysage", "id_paysage_epe", "id_paysage_iut", "id_paysage_iut_campus", "id_paysage_iut_pole",
    "id_paysage_ing", "id_paysage_ing_campus", "id_paysage_epe_etab_compos", "cometa", "comui", "lib_paysage",
]


def joinable_dimension(dim: DataFrame) -> DataFrame:
    """Dimension rows the fact join uses: sources needing an id lose rows without one."""
    drop = F.col("source").isin(*SOURCES_NEEDING_ID) & F.col("id_paysage").isNull()
    return dim.where(~F.coalesce(drop, F.lit(False))).select(*DIM_JOIN_COLUMNS).distinct()


def location_conflicts(dim: DataFrame) -> DataFrame:
    """Dimension groups holding several distinct seat or site municipalities (NULLs ignored)."""
    rows = joinable_dimension(dim)
    group = ["rentree", "etabli", "compos", "id_paysage", *SUBUNIT_IDS]
    w = Window.partitionBy(*group)
    with_n = rows.withColumns(
        {
            "n_cometa": F.size(F.collect_set("cometa").over(w)).cast("long"),
            "n_comui": F.size(F.collect_set("comui").over(w)).cast("long"),
        }
    )
    return with_n.where((F.col("n_cometa") > 1) | (F.col("n_comui") > 1)).select(
        "rentree", "etabli", "compos", "id_paysage", "cometa", "comui", "n_cometa", "n_comui"
    )


def municipality_audit(dim: DataFrame, lk: Lookups) -> DataFrame:
    """Seat and site municipalities named from LES_COMMUNES, unknown codes flagged, equal rows counted.

    For each role, `nb` counts the distinct dimension rows equal on every column
    but that role's code (the other municipality and the name included); one
    row per (role, year, institution, unit, id, code) keeps the largest count.
    """
    keys = ["rentree", "etabli", "compos", "id_paysage"]
    base = dim.select(*keys, "cometa", "comui").distinct()
    communes = lk.sheet_dict("LES_COMMUNES", ["com_code"], ["com_nom"])
    flagged = communes.derive(communes.df.withColumn("_hit", F.lit(True)))
    out = None
    for role, col, other in (("seat", "cometa", "comui"), ("site", "comui", "cometa")):
        part = lookup(base, flagged, [(F.col(col), "com_code")], {"com_nom": "com_nom", "_hit": "_hit"})
        part = part.withColumn("nb", F.count(F.lit(1)).over(Window.partitionBy(*keys, other, "com_nom")))
        rows = part.groupBy(*keys, F.col(col).alias("code")).agg(
            F.max("com_nom").alias("com_nom"), F.max("_hit").alias("_hit"), F.max("nb").cast("long").alias("nb")
        )
        rows = rows.select(
            F.lit(role).alias("role"), *keys, "code", "com_nom", F.col("_hit").isNull().alias("unknown"), "nb"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


# -- teacher schools ---------------------------------------------------------------------------
TEACHER_LABEL = r"(?i)^(inspe|espe)"


def teacher_school_dim(frequency: DataFrame, lk: Lookups) -> DataFrame:
    """Teacher-training labels mapped to teacher-school registry ids.

    Labels of listed institutions are replaced first (`new_lib`); only labels
    starting 'inspe' or 'espe' (any case) are kept.  Rows with a NULL id are the
    miss report.
    """
    rows = frequency.where(F.col("flag_meef") == "1").select("rentree", "source", "etabli", "etabli_diffusion", "flag_meef").distinct()
    fixes = flat_map(lk.ref.patches, "etabli_meef.json", "etabli", "label")
    fixes = fixes.derive(last_wins(fixes.df, ["etabli"], "seq").select("etabli", "label"))
    rows = lookup(rows, fixes, [(F.col("etabli"), "etabli")], {"_fix": "label"})
    rows = rows.withColumn("new_lib", F.coalesce(F.col("_fix"), F.col("etabli_diffusion"))).drop("_fix")
    rows = rows.where(strip_ws(F.col("new_lib")).rlike(TEACHER_LABEL))
    ids = lk.sheet_dict("ETABLI_DIFFUSION_ID", ["in"], ["out"])
    return lookup(rows, ids, [(F.upper(F.col("new_lib")), "in")], {"id_paysage_formens": "out"})


def identifier_findings(fact: DataFrame) -> DataFrame:
    """Invalid institution codes per role with the rows holding them (nothing dropped)."""
    stacked = fact.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("code")) for r in ("etabli", "compos", "rattach")])
        ).alias("x")
    ).select("x.role", "x.code")
    counts = tally(stacked, ["role", "code"])
    bad = counts.where(~uai_valid(F.col("code")))
    fourth_p = F.coalesce(F.substring(F.col("code"), 4, 1) == "P", F.lit(False))
    return bad.select("role", "code", "n", (~fourth_p).alias("reported"))
