"""Publication: cleaned enrolments to the labelled cube and its ten published tables.

The cube is the only aggregation of the fact; it is materialised once and
every published table is derived from its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolkit.functions.codes import literal_rows
from enrolkit.operators import release, summaries
from enrolkit.operators.cube import base_cube, cube_geography, cube_labels
from enrolkit.operators.lookups import Lookups
from enrolkit.session import materialize
from enrolkit.sources.store import write_parts

TAB = "\t"


def labelled_cube(cleaned: DataFrame, lk: Lookups) -> DataFrame:
    """Cube with geography and labels, materialised."""
    return materialize(cube_labels(cube_geography(base_cube(cleaned), lk), lk))


def published_tables(cube: DataFrame, od: DataFrame, od2p: DataFrame, lk: Lookups) -> dict[str, DataFrame]:
    """The ten published tables, by file name, from the labelled cube and its two stored roll-ups."""
    tableau2, tableau = summaries.dashboard_tables(cube, lk)
    return {
        "odod": summaries.odod(od),
        "tableau2": tableau2,
        "tableau": tableau,
        "uo": summaries.institution_directory(cube, lk),
        "synth": summaries.institution_summary(od, "effectif"),
        "synthbis": summaries.institution_summary(od, "eff_ss_cpge"),
        "synthinspe": summaries.teacher_school_summary(od),
        "synthpaysage": summaries.structure_summary(od2p),
        "diplomes": summaries.diploma_summary(cube, lk),
        "diplomes_fresq": summaries.diploma_summary(cube, lk, fresq=True),
    }


# Sort order of the published files: by year and institution, then by what tells a table's rows apart.
SINK_ORDER = {
    "odod": ["rentree", "etablissement_id_paysage", "implantation_code_commune", "diplome", "sect_disciplinaire", "niveau", "bac", "sexe"],
    "tableau2": ["RENTREE", "ETABLI", "DEPINS", "DIPLOME", "SECTDIS", "NIVEAU", "BAC_RGRP", "SEXE"],
    "tableau": ["RENTREE", "ETABLI", "DEPINS", "DIPLOME", "SECTDIS", "NIVEAU", "BAC_RGRP", "SEXE"],
    "synth": ["rentree", "etablissement_id_paysage", "Attention"],
    "synthbis": ["rentree", "etablissement_id_paysage", "Attention"],
    "synthinspe": ["rentree", "etablissement_id_paysage", "composante_id_paysage"],
    "synthpaysage": ["rentree", "etablissement_id_paysage", "Attention"],
    "diplomes": ["rentree", "etablissement_id_paysage", "diplom", "niveau", "implantation_code_commune"],
    "diplomes_fresq": ["rentree", "etablissement_id_paysage", "diplom", "niveau", "implantation_code_commune"],
}


def sink_order(name: str) -> list[Column]:
    """Sort columns of a published file, NULLs last; the directory starts with the most frequent institutions."""
    if name == "uo":
        return [F.col("FREQ").desc(), F.col("UO").asc_nulls_last()]
    return [F.col(c).asc_nulls_last() for c in SINK_ORDER[name]]


def write_tables(tables: dict[str, DataFrame], out_dir: str, years: list[int] | None = None) -> dict[str, dict[str, int]]:
    """Write each table as tab-separated files in a folder of its name; return what was measured of its rows.

    That is `n_rows` and, for the given years, the aggregates of `headcounts_by_year`.
    """
    warning = summaries.size_warning(summaries.export_size_check(tables["odod"]))
    if warning:
        print(f"WARNING: {warning}")
    measured = {}
    for name, df in tables.items():
        measures = release.headcounts_by_year(df, years) if years and name != "uo" else []
        measured[name] = write_parts(df, f"{out_dir}/{name}", TAB, sink_order(name), measures)
    return measured


def manifest(spark: SparkSession, measured: dict[str, dict[str, int]]) -> DataFrame:
    """`(table, n_rows)` of the tables written."""
    return literal_rows(spark, [(name, found["n_rows"]) for name, found in measured.items()], "table string, n_rows long")
