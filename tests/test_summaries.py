"""Published summaries on made-up cube rows."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from enrolkit.jobs import publish
from enrolkit.operators import summaries
from enrolkit.operators.cube import SCOPE_FLAG
from enrolkit.schema import OD_VARS_NUM, OD_VARS_NUM_INIT, RENAME_MAPS, XTAB_TEACHER


def cube_rows(spark, columns, rows):
    """Rows of 2020 with the text `columns`; the last value of each row is given to every measure."""
    schema = ", ".join(["rentree long", "annee_universitaire string", "annee string", *[f"`{c}` string" for c in columns], *[f"{m} long" for m in OD_VARS_NUM_INIT]])
    return spark.createDataFrame([(2020, "2020-21", "2020", *r[:-1], *[r[-1]] * len(OD_VARS_NUM_INIT)) for r in rows], schema)


def published(name):
    return RENAME_MAPS["names_vars_num"].get(name, name)


def test_teacher_school_cells_hold_for_the_whole_school(spark):
    dim = XTAB_TEACHER[0]
    rows = [("I1", "S1", "O", "A", 3), ("I2", "S1", "O", "B", 4), ("I1", "S1", "N", "A", 100), ("I1", None, "O", "A", 100), ("I1", "S2", "O", "A", 5)]
    out = summaries.teacher_school_summary(cube_rows(spark, ["etablissement_id_paysage", "form_ens_id_paysage", SCOPE_FLAG, dim], rows))
    names = [published(c) for c in ("etablissement_id_paysage", "composante_id_paysage", "eff_ss_cpge", f"{dim}A", f"{dim}B")]
    assert {tuple(r[c] for c in names) for r in out.collect()} == {("I1", "S1", 3, 3, 4), ("I2", "S1", 4, 3, 4), ("I1", "S2", 5, 5, None)}


def test_structures_are_listed_beside_their_institution(spark):
    columns = ["etablissement_id_paysage", "etablissement_compos_id_paysage", "form_ens_id_paysage", "id_paysage_ed", "id_paysage_iut", "id_paysage_iut_campus"]
    out = summaries.structure_summary(cube_rows(spark, columns, [("I1", "I1", "S1", "", "T1", "T1", 2), ("I1", "M1", None, None, "T1", "T2", 3)]))
    found = {(r[published("etablissement_id_paysage")], (r["Attention"] or "").removeprefix(summaries.DOUBLE_COUNT), r[published("eff_ss_cpge")]) for r in out.collect()}
    assert found == {("I1", "", 5), ("M1", "établissement-composante", 3), ("S1", "ESPE-INSPE", 2), ("T1", "IUT", 5), ("T2", "Campus IUT", 3)}


def test_size_warning_names_years_and_total(spark, monkeypatch):
    table = spark.createDataFrame([(2020,), (2020,), (2021,)], "rentree long")
    assert summaries.size_warning(summaries.export_size_check(table)) is None
    monkeypatch.setattr(summaries, "ODOD_ROW_LIMIT", 2)
    warning = summaries.size_warning(summaries.export_size_check(table))
    assert "2020: 2" in warning and "total: 3" in warning


def test_all_open_data_tables_are_returned(spark, monkeypatch):
    cube = cube_rows(spark, ["etablissement_id_paysage", SCOPE_FLAG, "id_paysage_iut"], [("I1", "O", "T1", 3), ("I1", "O", "T2", 4), ("I2", "N", None, 5)])
    cube = cube.withColumns({m: F.lit(1) for m in OD_VARS_NUM if m not in cube.columns})
    monkeypatch.setattr(publish, "Publication", lambda *_: SimpleNamespace(od=summaries.od_rollup(cube), od2p=summaries.od2p(cube)))
    found = [(r["table"], r["eff_ss_cpge"], r[published("eff_ss_cpge")]) for r in publish.open_data_rollup(spark, "").collect()]
    assert sorted(found, key=str) == [("od", 5, None), ("od", 7, None), ("od2p", 3, None), ("od2p", 4, None), ("od2p", 5, None), ("odod", None, 7)]
