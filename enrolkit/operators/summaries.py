"""Published roll-ups, dashboards, directory and cross-tab summaries of the labelled cube.

Every summary is one aggregation over cube rows.  Cross-tabs are conditional
sums generated for each category of each dimension inside that single
aggregation, never one pivot and join per dimension.  Category lists are
bounded metadata (codes of label sheets) found in one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolkit.functions.codes import title_case
from enrolkit.operators.common import crosstab_cells, lookup, neq_null_true
from enrolkit.operators.cube import SCOPE_FLAG, blanks_to_null, published_rows, with_columns_present
from enrolkit.operators.layout import publish_layout
from enrolkit.operators.lookups import Lookups
from enrolkit.schema import (
    OD2_VARS,
    OD_VARS_DIPLOM,
    OD_VARS_NUM,
    OD_VARS_NUM_INIT,
    OD_VARS_ODOD,
    RENAME_MAPS,
    TABLEAU_VARS_SHORT,
    VARS_SORT,
    XTAB_INSTITUTION,
    XTAB_STRUCTURE,
    XTAB_TEACHER,
)

IN_SCOPE = "O"
# First year of the restricted open-data roll-up, and the year after which dashboards start.
ODOD_FIRST_YEAR = 2017
DASHBOARD_AFTER_YEAR = 2017
# Row count above which the restricted roll-up triggers a warning.
ODOD_ROW_LIMIT = 3_000_000
YEAR_KEYS = ["rentree", "annee_universitaire", "annee"]


def in_scope() -> Column:
    return F.coalesce(F.col(SCOPE_FLAG) == IN_SCOPE, F.lit(False))


def rename_by_map(df: DataFrame, map_name: str) -> DataFrame:
    """Rename columns by a named map; absent columns are ignored, an unknown map raises."""
    if map_name not in RENAME_MAPS:
        raise KeyError(f"unknown rename map: {map_name}")
    mapping = {k: v for k, v in RENAME_MAPS[map_name].items() if k in df.columns}
    return df.withColumnsRenamed(mapping)


def categories(df: DataFrame, dims: Sequence[str]) -> dict[str, list[str | None]]:
    """Sorted distinct values of each dimension (NULL last), from one pass over `df`."""
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("d"), F.col(d).cast("string").alias("v")) for d in dims])).alias("x")
    ).select("x.d", "x.v").distinct()
    found: dict[str, list[str | None]] = {d: [] for d in dims}
    for r in pairs.collect():
        found[r["d"]].append(r["v"])
    return {d: sorted(v for v in vals if v is not None) + ([None] if None in vals else []) for d, vals in found.items()}


def crosstab_columns(cats: dict[str, list[str | None]], plan: Sequence[tuple[str, str, str]]) -> list[Column]:
    """Cells for each (dimension, measure, column prefix), rejecting names that collide."""
    cells: list[Column] = []
    names: set[str] = set()
    for dim, measure, prefix in plan:
        for v in cats[dim]:
            name = f"{prefix}{'nan' if v is None else v}".lower()
            if name in names:
                raise ValueError(f"cross-tab column {name!r} appears twice")
            names.add(name)
        cells += crosstab_cells(dim, cats[dim], F.col(measure), prefix=prefix)
    return cells


# -- open-data roll-ups ------------------------------------------------------------------------
def od_rollup(cube: DataFrame) -> DataFrame:
    """`od`: the labelled cube summed by the 69 published keys (blank keys as NULL)."""
    rows = with_columns_present(blanks_to_null(cube, OD_VARS_ODOD), OD_VARS_ODOD)
    return rows.groupBy(*OD_VARS_ODOD).agg(*[F.sum(m).cast("long").alias(m) for m in OD_VARS_NUM])


def odod(od: DataFrame) -> DataFrame:
    """The published restricted roll-up: recent years, in-scope institutions, published names."""
    rows = od.where((F.col("rentree") >= ODOD_FIRST_YEAR) & in_scope()).drop(SCOPE_FLAG)
    return rename_by_map(rows, "names_vars_num")


def od2p(cube: DataFrame) -> DataFrame:
    """`od2p`: the cube summed by the published keys plus the sub-structure ids."""
    rows = with_columns_present(blanks_to_null(cube, OD_VARS_ODOD), OD2_VARS)
    return rows.groupBy(*OD2_VARS).agg(*[F.sum(m).cast("long").alias(m) for m in OD_VARS_NUM_INIT])


def open_data_tables(od: DataFrame, od2: DataFrame) -> DataFrame:
    """`od`, `odod` and `od2p`, stacked with a `table` label; columns that a table lacks are NULL."""
    tables = [t.withColumn("table", F.lit(name)) for name, t in (("od", od), ("odod", odod(od)), ("od2p", od2))]
    return tables[0].unionByName(tables[1], allowMissingColumns=True).unionByName(tables[2], allowMissingColumns=True)


def export_size_check(odod_table: DataFrame) -> DataFrame:
    """Rows of the restricted roll-up per year plus a total row (year NULL); warn above the limit."""
    per_year = odod_table.groupBy(F.col("rentree").cast("long").alias("rentree")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = per_year.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"))
    both = per_year.unionByName(total.withColumn("rentree", F.lit(None).cast("long")))
    # one row per year plus the total: a window over the whole (tiny) table
    grand = F.sum(F.when(F.col("rentree").isNull(), F.col("n_rows"))).over(Window.partitionBy())
    return both.withColumn("warn", F.coalesce(grand > ODOD_ROW_LIMIT, F.lit(False))).select("rentree", "n_rows", "warn")


def size_warning(check: DataFrame) -> str | None:
    """The warning text when the restricted roll-up is over its limit, else None."""
    rows = check.where(F.col("warn")).orderBy(F.col("rentree").asc_nulls_last()).collect()
    if not rows:
        return None
    detail = ", ".join(f"{r['rentree'] if r['rentree'] is not None else 'total'}: {r['n_rows']}" for r in rows)
    return f"restricted roll-up exceeds {ODOD_ROW_LIMIT} rows ({detail})"


# -- dashboards --------------------------------------------------------------------------------
CITY_URBAN_AREA = "UU00851"
DASHBOARD_MEASURES = [m for m in OD_VARS_NUM if m not in ("efft", "efft_ss_cpge")]
COARSE_DROPS = ("optiut", "parcoursbut")


def dashboard_rows(cube: DataFrame, lk: Lookups) -> DataFrame:
    """In-scope cube rows after 2017 with the dashboard's place, sex code and late/early code."""
    rows = cube.where((F.col("rentree") > DASHBOARD_AFTER_YEAR) & in_scope())
    rows = with_columns_present(rows, [*TABLEAU_VARS_SHORT, "implantation_id_uucr", "implantation_code_commune"])
    rows = blanks_to_null(rows, [*TABLEAU_VARS_SHORT, "implantation_id_uucr", "implantation_code_commune"])
    rows = rows.withColumns(
        {
            "localisation": F.when(
                F.col("implantation_id_uucr") == CITY_URBAN_AREA, F.col("implantation_code_commune")
            ).otherwise(F.col("implantation_id_uucr")),
            "sexe": F.when(F.col("sexe") == "M", F.lit("1")).otherwise(F.lit("2")),
        }
    )
    if "bac_age" in lk.sheet_columns("AVANCE_RETARD"):
        ages = lk.sheet_dict("AVANCE_RETARD", ["bac_age"], ["avance_retard"])
        rows = lookup(rows, ages, [(F.col("bac_age"), "bac_age")], {"_ar": "avance_retard"})
        rows = rows.withColumn("bac_age", F.coalesce(F.col("_ar"), F.col("bac_age"))).drop("_ar")
    return rows


def dashboard_tables(cube: DataFrame, lk: Lookups) -> tuple[DataFrame, DataFrame]:
    """(`tableau2`, `tableau`): nine measures by 19 keys, and the same without option and track."""
    fine = dashboard_rows(cube, lk).groupBy(*TABLEAU_VARS_SHORT).agg(
        *[F.sum(m).cast("long").alias(m) for m in DASHBOARD_MEASURES]
    )
    coarse_keys = [k for k in TABLEAU_VARS_SHORT if k not in COARSE_DROPS]
    coarse = fine.groupBy(*coarse_keys).agg(*[F.sum(m).cast("long").alias(m) for m in DASHBOARD_MEASURES])

    def layout(df: DataFrame, order: Sequence[str]) -> DataFrame:
        return publish_layout(df, "names_vars_tableau", {"TYPETAB": ""}, order)

    return layout(fine, VARS_SORT), layout(coarse, [c for c in VARS_SORT if c.lower() not in COARSE_DROPS])


# -- institution directory ---------------------------------------------------------------------
DIRECTORY_FIELDS = [
    "type", "uo_lib", "uucr_id", "uucr_nom", "com_code", "com_nom", "dep_id", "dep_nom", "aca_id", "aca_nom",
    "reg_id", "reg_nom", "coordonnees",
]
DIRECTORY_RENAMES = {
    "type": "uo_type", "uucr_id": "ui_siege_id", "uucr_nom": "uo_siege", "dep_id": "uo_dep_id",
    "dep_nom": "uo_dep_nom", "aca_id": "uo_aca_id", "aca_nom": "uo_aca_nom", "reg_id": "uo_reg_id",
    "reg_nom": "uo_reg_nom",
}


def institution_directory(cube: DataFrame, lk: Lookups) -> DataFrame:
    """In-scope institutions of the dashboards with their count of cube rows and seat details."""
    rows = cube.where((F.col("rentree") > DASHBOARD_AFTER_YEAR) & in_scope() & F.col("etablissement_id_paysage").isNotNull())
    freq = rows.groupBy(F.col("etablissement_id_paysage").alias("uo")).agg(F.count(F.lit(1)).alias("freq"))
    info = lk.sheet_dict("C_ETABLISSEMENTS", ["id_paysage"], DIRECTORY_FIELDS)
    out = lookup(freq, info, [(F.col("uo"), "id_paysage")], {c: c for c in DIRECTORY_FIELDS})
    out = out.withColumnsRenamed(DIRECTORY_RENAMES)
    parts = F.split(F.col("coordonnees"), ",")
    city = F.coalesce(F.col("ui_siege_id") == CITY_URBAN_AREA, F.lit(False))
    out = out.withColumns(
        {
            "lat": F.get(parts, 0),
            "long": F.get(parts, 1),
            "rers2015": F.lit("oui"),
            "uo_siege": F.when(city, F.col("com_nom")).otherwise(F.col("uo_siege")),
            "ui_siege_id": F.when(city, F.col("com_code")).otherwise(F.col("ui_siege_id")),
        }
    ).drop("com_code", "com_nom", "coordonnees")
    return out.select(*[F.col(c).alias(c.upper()) for c in out.columns])


# -- institution summary -----------------------------------------------------------------------
BLOCK_SCOPE = "Sans double compte des établissements-composantes pour les EPE"
BLOCK_MEMBERS = "* Attention : doubles comptes, établissement-composante"


def institution_summary(od: DataFrame, measure: str = "effectif") -> DataFrame:
    """Per year and institution: seven totals and cross-tabs of `measure` on 13 dimensions.

    Block one: in-scope institutions.  Block two: umbrella members that differ
    from their parent, under the member's id, with no scope filter.  `measure`
    is `effectif` for `synth` and `eff_ss_cpge` for `synthbis`.
    """
    od = with_columns_present(od, XTAB_INSTITUTION)
    member = F.col("etablissement_compos_id_paysage")
    blocks = F.array(
        F.struct(in_scope().alias("keep"), F.col("etablissement_id_paysage").alias("id"), F.lit(BLOCK_SCOPE).alias("attention")),
        F.struct(
            (member.isNotNull() & neq_null_true(F.col("etablissement_id_paysage"), member)).alias("keep"),
            member.alias("id"),
            F.lit(BLOCK_MEMBERS).alias("attention"),
        ),
    )
    rows = od.withColumn("_b", F.explode(F.filter(blocks, lambda b: b["keep"])))
    rows = rows.withColumns({"_id": F.col("_b.id"), "Attention": F.col("_b.attention")}).drop("_b")
    cats = categories(rows, XTAB_INSTITUTION)
    cells = crosstab_columns(cats, [(d, measure, d) for d in XTAB_INSTITUTION])
    sums = [F.sum(m).cast("long").alias(m) for m in OD_VARS_NUM_INIT]
    out = rows.groupBy(*YEAR_KEYS, F.col("_id").alias("etablissement_id_paysage"), "Attention").agg(*sums, *cells)
    cols = [c for c in out.columns if c != "Attention"] + ["Attention"]
    return rename_by_map(out.select(*cols), "names_vars_num")


# -- teacher-school summary --------------------------------------------------------------------
TEACHER_MEASURES = [m for m in OD_VARS_NUM_INIT if m not in ("nbach", "nbach_ss_cpge", "eff_dei")]


def teacher_school_summary(od: DataFrame) -> DataFrame:
    """Totals per (year, institution, teacher school) and the school's own cross-tabs.

    The cross-tabs are school-wide: each of a school's institution rows repeats
    them, so cells do not add across rows.
    """
    od = with_columns_present(od, XTAB_TEACHER)
    rows = od.where(F.col("form_ens_id_paysage").isNotNull() & in_scope())
    totals = rows.groupBy(*YEAR_KEYS, "etablissement_id_paysage", "form_ens_id_paysage").agg(
        *[F.sum(m).cast("long").alias(m) for m in TEACHER_MEASURES]
    )
    cats = categories(rows, XTAB_TEACHER)
    school = rows.groupBy(F.col("rentree").alias("_r"), F.col("form_ens_id_paysage").alias("_s"))
    xtab = crosstab_columns(cats, [(d, "eff_ss_cpge", d) for d in XTAB_TEACHER])
    # with no teacher-school rows there are no categories, hence no cells
    cells = school.agg(*xtab) if xtab else school.agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    out = totals.join(cells, (totals["rentree"] == cells["_r"]) & (totals["form_ens_id_paysage"] == cells["_s"]), "left")
    out = out.drop("_r", "_s").withColumnRenamed("form_ens_id_paysage", "composante_id_paysage")
    return rename_by_map(out, "names_vars_num")


# -- structure summary -------------------------------------------------------------------------
INST = "etablissement_id_paysage"
# Sub-structure levels: (id column, pairs of columns that must differ, extra column or None, label).
STRUCTURE_LEVELS: list[tuple[str, tuple[tuple[str, str], ...], str | None, str]] = [
    ("etablissement_compos_id_paysage", ((INST, "etablissement_compos_id_paysage"),), "epe_id_paysage", "établissement-composante"),
    ("form_ens_id_paysage", (), "inspe_id_paysage", "ESPE-INSPE"),
    ("id_paysage_ed", (), "ed_id_paysage", "ED"),
    ("id_paysage_ing", ((INST, "id_paysage_ing"),), "ing_id_paysage", "ING"),
    ("id_paysage_ing_campus", ((INST, "id_paysage_ing"), ("id_paysage_ing_campus", "id_paysage_ing")), "ing_id_paysage", "Campus ING"),
    ("id_paysage_iut", ((INST, "id_paysage_iut"),), "iut_id_paysage", "IUT"),
    ("id_paysage_iut_campus", (("id_paysage_iut_campus", "id_paysage_iut"),), "iut_id_paysage", "Campus IUT"),
    ("id_paysage_iut_pole", (("id_paysage_iut_pole", "id_paysage_iut"), ("id_paysage_iut_pole", "id_paysage_iut_campus")), "iut_id_paysage", "Pôle IUT"),
    # the extra column of this level is its own id column, which is dropped: left NULL
    ("iut_id_paysage", (), None, "DUT"),
]
EXTRA_COLUMNS = ["epe_id_paysage", "inspe_id_paysage", "ed_id_paysage", "ing_id_paysage", "iut_id_paysage"]
DOUBLE_COUNT = "* Attention : doubles comptes "
STRUCTURE_NBACH_DIMS = ("bac", "bac_age")


def structure_summary(od2: DataFrame) -> DataFrame:
    """Totals and cross-tabs for every institution and nine kinds of sub-structure, stacked.

    Each row of `od2p` is exploded into the institution block and every level
    it belongs to, then one aggregation computes all blocks.
    """
    ids = [lvl[0] for lvl in STRUCTURE_LEVELS]
    rows = with_columns_present(od2, [*ids, *XTAB_STRUCTURE])
    rows = blanks_to_null(rows, ids)
    entries = [
        F.struct(
            F.lit(True).alias("keep"), F.col(INST).alias("id"), F.lit(None).cast("string").alias("extra"),
            F.lit(None).cast("string").alias("attention"),
        )
    ]
    for col, differ, extra, label in STRUCTURE_LEVELS:
        keep = F.col(col).isNotNull()
        for a, b in differ:
            keep = keep & neq_null_true(F.col(a), F.col(b))
        entries.append(
            F.struct(
                keep.alias("keep"), F.col(col).alias("id"), F.lit(extra).cast("string").alias("extra"),
                F.lit(DOUBLE_COUNT + label).alias("attention"),
            )
        )
    rows = rows.withColumn("_b", F.explode(F.filter(F.array(*entries), lambda b: b["keep"])))
    rows = rows.withColumns({"_id": F.col("_b.id"), "_extra": F.col("_b.extra"), "Attention": F.col("_b.attention")}).drop("_b")
    cats = categories(rows, XTAB_STRUCTURE)
    plan = [(d, "eff_ss_cpge", d) for d in XTAB_STRUCTURE]
    plan[2:2] = [(d, "nbach", "n" + d) for d in STRUCTURE_NBACH_DIMS]
    cells = crosstab_columns(cats, plan)
    sums = [F.sum(m).cast("long").alias(m) for m in OD_VARS_NUM_INIT]
    out = rows.groupBy(*YEAR_KEYS, F.col("_id").alias(INST), "_extra", "Attention").agg(*sums, *cells)
    extras = {e: F.when(F.col("_extra") == e, F.col(INST)) for e in EXTRA_COLUMNS}
    out = out.withColumns(extras).drop("_extra")
    cols = [c for c in out.columns if c not in ("Attention", *EXTRA_COLUMNS)] + EXTRA_COLUMNS + ["Attention"]
    return rename_by_map(out.select(*cols), "names_vars_num")


# -- diploma summary ---------------------------------------------------------------------------
DIPLOMA_MEASURES = [m for m in OD_VARS_NUM_INIT if m not in ("nbach", "nbach_ss_cpge")]
DOCTORAL_FAMILIES = ("DOCT", "HDR")
UNLISTED_TYPE = "09"
MASKED_LEVEL = "XX"


def mask_diplomas(rows: DataFrame, lk: Lookups) -> DataFrame:
    """Level 'XX' for doctoral families and for types missing from TYP_DIPL; the latter become type '09'."""
    types = lk.sheet("TYP_DIPL", ["typ_dipl"])
    listed = types.derive(types.df.select("typ_dipl").distinct().withColumn("_listed", F.lit(True)))
    rows = lookup(rows, listed, [(F.col("typ_dipl"), "typ_dipl")], {"_listed": "_listed"})
    unlisted = F.col("_listed").isNull()
    doctoral = F.coalesce(F.col("lmddontbis").isin(*DOCTORAL_FAMILIES), F.lit(False))
    return rows.withColumns(
        {
            "niveau": F.when(doctoral | unlisted, F.lit(MASKED_LEVEL)).otherwise(F.col("niveau")),
            "typ_dipl": F.when(unlisted, F.lit(UNLISTED_TYPE)).otherwise(F.col("typ_dipl")),
        }
    ).drop("_listed")


TOTAL_DIMENSIONS = ("diplom", "typ_dipl", "niveau", "degetu")


def diploma_totals(cleaned: DataFrame, lk: Lookups) -> DataFrame:
    """Main headcount by diploma, type, level and training level: (dimension, value, effectif).

    These check the diploma summary: each dimension adds up to the same total, that of all institutions. Types and
    levels are masked as there.
    """
    rows = mask_diplomas(blanks_to_null(published_rows(cleaned), TOTAL_DIMENSIONS), lk)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in TOTAL_DIMENSIONS])
    return rows.select(F.inline(pairs), "effectif").groupBy("dimension", "value").agg(F.sum("effectif").cast("long").alias("effectif"))


def diploma_summary(od_complete: DataFrame, lk: Lookups, fresq: bool = False) -> DataFrame:
    """Five totals plus men and women by the diploma keys, with diploma titles and type label.

    Doctoral families and diploma types missing from TYP_DIPL get level 'XX';
    the latter are published as type '09'.  `fresq=False` keeps in-scope
    institutions (`diplomes`); `fresq=True` every row with an institution id.
    """
    rows = with_columns_present(blanks_to_null(od_complete, OD_VARS_ODOD), OD_VARS_DIPLOM)
    rows = mask_diplomas(rows, lk)
    keys = [k for k in OD_VARS_DIPLOM if k != "sexe"]
    sums = [F.sum(m).cast("long").alias(m) for m in DIPLOMA_MEASURES]
    sexes = [
        F.coalesce(F.sum(F.when(F.col("sexe") == s, F.col("eff_ss_cpge"))), F.lit(0)).cast("long").alias(name)
        for s, name in (("F", "femmes"), ("M", "hommes"))
    ]
    out = rows.groupBy(*keys).agg(*sums, *sexes)
    out = rename_by_map(out, "names_vars_num").withColumnRenamed("eff_dei", "effectif_dei")
    titles = lk.code_dict("N_DIPLOME_SISE", "diplome_sise", ["libelle_intitule_1", "libelle_intitule_2"])
    titles = titles.derive(
        titles.df.select(
            "diplome_sise",
            title_case(F.col("libelle_intitule_1")).alias("libelle_intitule_1"),
            title_case(F.col("libelle_intitule_2")).alias("libelle_intitule_2"),
        )
    )
    out = lookup(out, titles, [(F.col("diplom"), "diplome_sise")], {"libelle_intitule_1": "libelle_intitule_1", "libelle_intitule_2": "libelle_intitule_2"})
    labels = lk.sheet_dict("TYP_DIPL", ["typ_dipl"], ["typ_dipl_lib"])
    out = lookup(out, labels, [(F.col("typ_dipl"), "typ_dipl")], {"typ_dipl_lib": "typ_dipl_lib"})
    out = out.withColumns({f.name: F.coalesce(F.col(f.name), F.lit("")) for f in out.schema.fields if f.dataType.simpleString() == "string"})
    keep = (F.col("etablissement_id_paysage") != "") if fresq else in_scope()
    return out.where(keep)
