"""Attribute rules of cleaning, one made-up enrolment for each branch."""

from enrolkit.operators import rules
from tests.refdata import make_lookups


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_diploma_attributes_fall_back_on_declared_values(spark):
    diplomas = [{"diplome_sise": "1", "type_diplome_sise": "XA", "secteur_disciplinaire_sise": "05"}]
    lk = make_lookups(spark, lists={"N_DIPLOME_SISE": diplomas, "N_TYPE_DIPLOME_SISE": [{"type_diplome_sise": "XA", "nature_diplome_sise": "N1"}]})
    df = spark.createDataFrame([("1", "ZZ", "01", "old"), ("2", "XA", "02", "old"), (None, "ZZ", None, "old")], "diplom string, typ_dipl string, sectdis string, nature string")
    out = rules.diploma_attributes(df, lk)
    assert rows(out, "typ_dipl", "sectdis", "nature", "typ_dipl_orig", "sectdis_orig") == [("XA", "05", "N1", "ZZ", "01"), ("XA", "02", "N1", "XA", "02"), ("ZZ", None, "old", "ZZ", None)]


def test_sectors_are_recoded_and_grouped(spark):
    lk = make_lookups(spark, [("SECTDIS", ["sectdis", "discipline"], [("39", "07"), ("01", "02")]), ("GROUPE_CORRECTIF", ["value1_in", "value_out"], [("39", "G"), ("99", "H")])])
    df = spark.createDataFrame([("44", "x"), ("48", "x"), ("01", "x"), ("49", "x"), (None, "x")], "sectdis string, groupe string")
    assert rows(rules.discipline_hierarchy(df, lk), "sectdis", "discipli", "groupe") == [("39", "07", "G"), ("39", "07", "G"), ("01", "02", None), ("99", None, "H"), ("99", None, "H")]


def test_doctoral_schools_lose_leading_zeros(spark):
    lk = make_lookups(spark, [("L_ED", ["numed", "id_paysage_ed"], [("12", "ED12"), ("13", "")])])
    df = spark.createDataFrame([("0012",), ("013",), ("14",), ("0",), (None,)], "numed string")
    assert rows(rules.doctoral_school(rules.doctoral_number(df), lk), "numed", "id_paysage_ed") == [("12", "ED12"), ("13", None), ("14", None), ("", None), (None, None)]


def test_places_of_seat_and_site(spark):
    lk = make_lookups(spark, [("LES_COMMUNES", ["com_code", "dep_id", "uucr_id"], [("1", "D075", "U1"), ("2", "D971", "U2")])])
    df = spark.createDataFrame([("1", "2"), ("9", "1"), (None, None)], "comui string, cometa string")
    assert rows(rules.geography_codes(df, lk), "depins", "uucrins", "uucretab") == [("075", "U1", "U2"), (None, None, "U1"), (None, None, None)]


def test_distance_from_home_and_school(spark):
    lk = make_lookups(spark, [("H_PROXIMITE", ["departement_ui", "departement_parents", "proximit_", "prox_r_gions", "outremer"], [("1", "1", "near", "same", "no"), ("1", "2", "", "", "yes")])])
    df = spark.createDataFrame([("1", "1", "1", "A"), ("1", "1", "1", "7"), ("1", "2", "", "A"), ("1", "2", "2", "9"), ("1", "2", "2", "A"), ("1", "1", None, "7")], "depins string, deprespa string, depbac string, bac_rgrp string")
    assert rows(rules.origin_proximity(df, lk), "proximite", "proxbac", "proxregbac", "outremer") == [
        ("near", "near", "same", "no"), ("near", rules.NON_BACHELIER, rules.NON_BACHELIER, "non-bachelier"), ("", rules.NOT_KNOWN, rules.NOT_KNOWN, None),
        ("", rules.NOT_KNOWN, rules.NOT_KNOWN, "yes"), ("", None, None, "yes"), ("near", rules.NON_BACHELIER, rules.NON_BACHELIER, "non-bachelier"),
    ]


def test_countries_and_mobility(spark):
    lk = make_lookups(spark, [("G_PAYS", ["pays", "continent", "ue_27", "brics"], [("100", "EUR", "1", ""), ("216", "ASI", "", "1")])])
    df = spark.createDataFrame([("100", "0031", "00"), ("216", "0001", "01"), ("216", "0031", "01"), ("216", "S", "00"), (None, "S", None)], "nation string, bac string, acabac string")
    out = rules.international_mobility(rules.foreign_student(rules.country_groups(df, lk)))
    assert rows(out, "continent", "ue_27", "brics", "fr_etr", "nation_bac", "nation_vrai", "mobintern") == [
        ("EUR", 1, 0, "1", "E", "F", "X"), ("ASI", 0, 1, "2", "E", "E", "X"), ("ASI", 0, 1, "2", "E", "E", "M"), ("ASI", 0, 1, "2", "F", "F", "M"), (None, 0, 0, "2", "F", "F", "X")
    ]
