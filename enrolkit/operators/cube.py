"""The publication cube: key derivation, aggregation, geography and labels.

The cube is the only aggregation of the cleaned fact in publication: every
published table is derived from cube rows, which are far fewer than students.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from enrolkit.functions.codes import blank_to_null, location_path
from enrolkit.operators.common import lookup
from enrolkit.operators.lookups import Lookups
from enrolkit.schema import CUBE_ID_RENAMES, OD_VARIABLES_FIRST, OD_VARS_NUM, OD_VARS_NUM_INIT

# First year of the cube.
CUBE_FIRST_YEAR = 2006
# Country groups whose members' headcount (without preparatory-class doubles) is published.
GROUP_MEASURES = ("ue_27", "ocde_membres", "bologne", "brics")
# Cleaned columns published under another name in the cube.
CUBE_RENAMES = {"niveaubis": "niveau", "nation_vrai": "attrac_intern", "mobintern": "mobilite_intern"}


def cube_key_columns() -> dict[str, Column]:
    """Publication keys: academic year, its label, sex letter and the joined late/early flag.

    Unknown sex is published as 'F'; `avance_retard` is NULL when either flag is.
    """
    nxt = F.col("rentree") + 1
    return {
        "annee": nxt.cast("long"),
        "annee_universitaire": F.concat(F.col("rentree").cast("string"), F.lit("-"), F.substring(nxt.cast("string"), -2, 2)),
        "sexe_out": F.when(F.col("sexe") == "1", F.lit("M")).otherwise(F.lit("F")),
        "avance_retard": F.concat(F.col("avance"), F.col("retard")),
    }


def published_rows(cleaned: DataFrame, first_year: int = CUBE_FIRST_YEAR) -> DataFrame:
    """Cleaned enrolments of the published years, with the publication keys under their published names.

    The year filter comes first so it reaches the scan.
    """
    rows = cleaned.where(F.col("rentree") >= first_year)
    keys = cube_key_columns()
    rows = rows.withColumns(
        {
            "annee": keys["annee"],
            "annee_universitaire": keys["annee_universitaire"],
            "avance_retard": keys["avance_retard"],
        }
    ).withColumn("sexe", keys["sexe_out"])
    # the published `niveau` is the level group: the declared level gives way
    return rows.drop(*[c for c in CUBE_RENAMES.values() if c in rows.columns]).withColumnsRenamed(CUBE_RENAMES)


def base_cube(cleaned: DataFrame, first_year: int = CUBE_FIRST_YEAR) -> DataFrame:
    """Cleaned enrolments summed by the 35 publication keys into 11 measures.

    Each country-group measure is the headcount without preparatory-class
    doubles of its members.
    """
    rows = published_rows(cleaned, first_year)
    sums = [F.sum(F.col(m)).cast("long").alias(m) for m in OD_VARS_NUM_INIT]
    groups = [
        F.sum(F.when(F.col(g) == 1, F.col("eff_ss_cpge")).otherwise(F.lit(0))).cast("long").alias(g) for g in GROUP_MEASURES
    ]
    cube = rows.groupBy(*OD_VARIABLES_FIRST).agg(*sums, *groups)
    return cube.select(*OD_VARIABLES_FIRST, *OD_VARS_NUM)


# Municipality attributes of LES_COMMUNES and their published suffixes.
COMMUNE_FIELDS = {
    "com_code": "code_commune", "com_nom": "commune", "uucr_id": "id_uucr", "uucr_nom": "uucr",
    "dep_id": "id_departement", "dep_nom": "departement", "aca_id": "id_academie", "aca_nom": "academie",
    "reg_id": "id_region", "reg_nom": "region",
}
# Seat and site municipality columns and the prefixes of their geography.
PLACE_PREFIXES = {"cometa": "etablissement_", "comui": "implantation_"}
SCOPE_FLAG = "operateur_lolf_150"


def cube_geography(cube: DataFrame, lk: Lookups) -> DataFrame:
    """Scope flag, published id names and ten geography columns for seat and site.

    Unknown municipalities give NULL geography (rows are kept); then text
    NULLs become '' and each place gets its region>...>municipality path.
    """
    scope = lk.sheet_dict("C_ETABLISSEMENTS", ["id_paysage"], [SCOPE_FLAG])
    out = lookup(cube, scope, [(F.col("id_paysage"), "id_paysage")], {SCOPE_FLAG: SCOPE_FLAG})
    out = out.withColumnsRenamed(CUBE_ID_RENAMES)
    communes = lk.sheet_dict("LES_COMMUNES", ["com_code"], [c for c in COMMUNE_FIELDS if c != "com_code"])
    communes = communes.derive(communes.df.withColumn("_code", F.col("com_code")))
    for col, prefix in PLACE_PREFIXES.items():
        take = {f"{prefix}{suffix}": ("_code" if field == "com_code" else field) for field, suffix in COMMUNE_FIELDS.items()}
        out = lookup(out, communes, [(F.col(col), "com_code")], take).drop(col)
    out = fill_blank_text(out)
    for prefix in PLACE_PREFIXES.values():
        levels = [F.col(f"{prefix}{x}") for x in ("region", "academie", "departement", "uucr", "commune")]
        out = out.withColumn(f"{prefix}localisation", location_path(levels))
    return out


def fill_blank_text(df: DataFrame) -> DataFrame:
    """Text NULLs become '' (the cube's published convention)."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in texts})


def blanks_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """'' becomes NULL on the given text columns that exist."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns({c: blank_to_null(F.col(c)) for c in columns if c in texts})


# Label sheets joined to the cube, each on its lower-cased name, and the
# sheet columns left out of the join.
LABEL_SHEETS = (
    "SEXE", "BAC_RGRP", "AVANCE_RETARD", "PROXBAC", "PROXREGBAC", "ATTRAC_INTERN", "MOBILITE_INTERN", "DNDU",
    "CURSUS_LMD", "LMDDONTBIS", "NIVEAU", "DEGETU", "SECTDIS", "SPECIUT",
)
LABEL_SHEET_DROPS = {
    "SECTDIS": ("gd_discipline2", "gd_discipline2_lib"),
    "SPECIUT": ("spec_iut_rgp",),
    "AVANCE_RETARD": ("avance", "retard"),
}


def cube_labels(cube: DataFrame, lk: Lookups) -> DataFrame:
    """Labels of the 14 label sheets, each looked up on its own code column.

    A repeated code keeps the sheet's later row, so labelling never adds rows;
    a sheet column already on the cube is not taken again.
    """
    out = cube
    for sheet in LABEL_SHEETS:
        key = sheet.lower()
        columns = [c for c in lk.sheet_columns(sheet) if c != key and c not in LABEL_SHEET_DROPS.get(sheet, ())]
        columns = [c for c in columns if c not in out.columns]
        if key not in out.columns or not columns:
            continue
        table = lk.sheet_dict(sheet, [key], columns)
        out = lookup(out, table, [(F.col(key), key)], {c: c for c in columns})
    return out


def with_columns_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each absent column as a text NULL, so declared layouts hold on any input."""
    missing = [c for c in columns if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else df
