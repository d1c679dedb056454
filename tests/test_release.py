"""Publishing with later sheet editions, release checks, series and flows, on made-up enrolments and sheets."""

import glob

import pytest
from pyspark.sql import functions as F

from enrolkit.operators import series, summaries
from enrolkit.operators.cube import cube_labels
from enrolkit.operators.lookups import Lookups
from tests.refdata import SHEETS_SCHEMA, make_lookups, sheet_rows

CODES = {
    "avance": "N", "retard": "N", "sexe": "1", "bac_rgrp": "A", "proxbac": "1", "proxregbac": "1", "nation_vrai": "F", "mobintern": "X", "dndu": "DN",
    "cursus_lmd": "L", "lmddontbis": "LIC_L", "niveaubis": "01", "degetu": "1", "sectdis": "01", "speciut": "AUTRES", "typ_dipl": "XA", "diplom": "D1",
    "id_paysage": "I1", "id_paysage_formens": None, "depbac": "001", "depins": "002",
}


def enrolments(spark, rows):
    """Cleaned enrolments: CODES with the given changes; `effectif` is 1 unless given."""
    schema = ", ".join(["rentree long", "effectif long", "nbach long", *[f"{c} string" for c in CODES]])
    return spark.createDataFrame([(r.get("rentree", 2020), r.get("effectif", 1), r.get("nbach", 0), *({**CODES, **r}[c] for c in CODES)) for r in rows], schema)


def sheets(spark, *tables):
    return spark.createDataFrame([row for table in tables for row in sheet_rows(*table)], SHEETS_SCHEMA)


def test_a_newer_edition_replaces_the_whole_sheet(spark):
    lk = make_lookups(spark, [("SEXE", ["sexe", "sexe_lib"], [("M", "old"), ("F", "gone")]), ("DNDU", ["dndu", "dndu_lib"], [("DN", "kept")])])
    newer = sheets(spark, ("SEXE", ["SEXE", "sexe_code"], [("M.0", "1"), ("M", "2 ")]), ("NIVEAU", ["niveau", "niveau_lib"], [("01", "new")]))
    cube = spark.createDataFrame([("M", "DN", "01"), ("F", "DU", "02")], "sexe string, dndu string, niveau string")
    out = cube_labels(cube, Lookups(lk.ref.with_editions(newer)))
    assert {tuple(r) for r in out.select("sexe", "sexe_code", "dndu_lib", "niveau_lib").collect()} == {("M", "2", "kept", "new"), ("F", None, None, None)}
    assert "sexe_lib" not in out.columns
    assert set(cube_labels(cube, lk).columns) == {"sexe", "dndu", "niveau", "sexe_lib", "dndu_lib"}


def test_institutions_keep_their_series_through_mergers_and_gaps(spark):
    header = ["id_paysage", "id_paysage_actuel"]
    lk = make_lookups(spark, [("C_ETABLISSEMENTS", header, [("old", "wrong"), ("old", "new"), ("new", ""), ("hop", "old")])])
    years = [("old", 2018, 2), ("new", 2018, 1), ("new", 2020, 4), ("hop", 2017, 0), ("hop", 2018, 1), (None, 2020, 1), ("never", 2019, 0), ("x", 2021, 3)]
    rows = [{"id_paysage": i, "rentree": y, "effectif": n} for i, y, n in years]
    cleaned = enrolments(spark, rows)
    found = sorted(map(tuple, series.institution_evolution(cleaned, lk).collect()), key=str)
    assert found == sorted(
        [
            ("new", 2018, 3, 2, None, None, None), ("new", 2019, 0, 0, 3, -3, -1.0), ("new", 2020, 4, 1, 0, 4, None), ("new", 2021, 0, 0, 4, -4, -1.0),
            ("old", 2018, 1, 1, None, None, None), ("old", 2019, 0, 0, 1, -1, -1.0), ("old", 2020, 0, 0, 0, 0, None), ("old", 2021, 0, 0, 0, 0, None),
            (None, 2020, 1, 0, None, None, None), (None, 2021, 0, 0, 1, -1, -1.0), ("x", 2021, 3, 1, None, None, None),
        ],
        key=str,
    )
    assert series.institution_evolution(cleaned.limit(0), lk).count() == 0


def test_flows_add_up_at_both_ends(spark):
    rows = [{"depbac": a, "depins": b, "effectif": n, "nbach": 1} for a, b, n in [("1", "1", 3), ("1", "2", 1), ("", "2", 2), (None, "2", 2), ("999", None, 0), ("999", "", 0)]]
    flows = {(r.depbac, r.depins): tuple(r)[3:] for r in series.study_flows(enrolments(spark, rows)).collect()}
    assert flows == {("1", "1"): (3, 1, 0.75, 1.0), ("1", "2"): (1, 1, 0.25, 0.2), (None, "2"): (4, 2, 1.0, 0.8), ("999", None): (0, 2, None, None)}


def test_diploma_totals_mask_like_the_summary(spark):
    lk = make_lookups(spark, [("TYP_DIPL", ["typ_dipl"], [("XA",), ("XA",), ("DR",)])])
    rows = [{}, {"typ_dipl": "ZZ"}, {"typ_dipl": None}, {"typ_dipl": "DR", "lmddontbis": "DOCT", "diplom": ""}, {"rentree": 2005}, {"effectif": 0, "degetu": "8"}]
    found = {tuple(r) for r in summaries.diploma_totals(enrolments(spark, rows), lk).collect()}
    assert found == {
        ("diplom", "D1", 3), ("diplom", None, 1), ("typ_dipl", "XA", 1), ("typ_dipl", "09", 2), ("typ_dipl", "DR", 1), ("niveau", "01", 1), ("niveau", "XX", 3), ("degetu", "1", 4), ("degetu", "8", 0)
    }


def test_coarse_dashboard_table(spark):
    lk = make_lookups(spark, [("AVANCE_RETARD", ["avance_retard", "bac_age"], [("OO", "B1"), ("ON", "B1")])])
    keys = ["bac_age", "sexe", "implantation_id_uucr", "implantation_code_commune", "operateur_lolf_150", "optiut", "diplome"]
    rows = [("B1", "M", "UU00851", "75101", "O", "x", ""), ("B1", "M", "UU00851", "75101", "O", "y", ""), ("B2", "", "UU1", "69001", "O", "x", "LIC"), ("B1", "M", "", "75101", "N", "x", "")]
    cube = spark.createDataFrame([(2020, *r) for r in rows] + [(2017, *rows[0])], "rentree long, " + ", ".join(f"{k} string" for k in keys))
    cube = cube.withColumns({m: F.lit(1) for m in summaries.DASHBOARD_MEASURES})
    fine, coarse = summaries.dashboard_tables(cube, lk)
    assert fine.count() == 3
    found = {(r.BAC_AGE, r.SEXE, r.LOCALISATION, r.DIPLOME, r.TYPETAB, r.EFFECTIF, r.UE_27) for r in coarse.collect()}
    assert found == {("ON", "1", "75101", None, "", 2, 2), ("B2", "2", "UU1", "LIC", "", 1, 1)}
    assert len(coarse.columns) == 27
