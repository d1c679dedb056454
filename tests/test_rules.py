"""Cleaning rules on made-up enrolments, including NULLs, blanks and repeated keys."""

from pyspark.sql import functions as F

from enrolkit.operators import rules
from enrolkit.operators.exclusions import rejected_delete_rules, rule_delete
from tests.refdata import make_lookups


def test_main_flag_repair(spark):
    df = spark.createDataFrame([("0",), ("o",), ("O",), (None,), ("N",)], "inspr string")
    assert [r["inspr"] for r in rules.main_flag_repair(df).collect()] == ["O", "o", "O", None, "N"]


def test_headcount_laws(spark):
    rows = [
        ("O", "XA", "3", "01", "1", 1),
        ("N", "XA", "1", "02", "1", None),
        ("O", "PJ", "3", "01", "P", 1),
        (None, None, None, None, None, None),
        ("O", "CB", "9", "01", "P", 0),
    ]
    df = spark.createDataFrame(rows, "inspr string, typ_dipl string, amena string, curpar string, conv string, nbach long")
    out = rules.headcount_measures(df).collect()
    for r in out:
        assert r["effectif"] + r["effs"] == r["efft"]
        assert r["efft"] + r["eff_dei"] == 1
    first, second, pj, empty, cpge = out
    assert (first["effectif"], first["effectif_cesure"], first["nbach_cesure"], first["eff_ss_cpge"]) == (1, 1, 1, 1)
    assert (second["effs"], second["nbach"], second["eff_ss_cpge"], second["effs_ss_cpge"]) == (1, 0, 0, 0)
    assert (pj["eff_dei"], pj["effectif"], pj["nbach"]) == (1, 0, 0)
    assert (empty["effectif"], empty["effs"], empty["efft"]) == (0, 1, 1)
    assert (cpge["eff_ss_cpge"], cpge["efft_ss_cpge"], cpge["efft"]) == (0, 0, 1)


def test_age_at_diploma(spark):
    rows = [
        (2010, "XA", "01", 2008, 1990, "6"),  # age 18 under norm 19: early
        (2015, "XA", "01", 2015, 1990, "6"),  # age 25 over norm 18: late
        (2015, "ZZ", "01", -1, 1990, "A"),  # unknown diploma year
        (2015, "XA", "02", 2015, -1, "4"),  # unknown birth year counts as late
        (2015, "XA", "02", 2015, 2010, "4"),  # age below 10
        (2015, "XA", "02", 2015, 1997, "8"),  # group outside the normal list
        (2015, "XA", "02", 2015, 1997, "7"),  # no school-leaving diploma
    ]
    df = spark.createDataFrame(rows, "rentree long, typ_dipl string, niveau string, anbac long, annais long, bac_rgrp string")
    got = [(r["niveaubis"], r["age_bac"], r["retard"], r["avance"]) for r in rules.age_at_diploma(df).collect()]
    assert got == [
        ("01", 18, "N", "O"),
        ("01", 25, "O", "N"),
        ("XX", None, "X", "X"),
        ("02", 2016, "O", "N"),
        ("02", 5, "X", "X"),
        ("02", 18, None, None),
        ("02", 18, "X", "X"),
    ]


def test_degree_family(spark):
    lk = make_lookups(spark, sheets=[("J_LMDDONT", ["typ_dipl", "lmddont", "lmddontbis"], [["XA", "LIC", "LIC_L"], ["YY", "", ""]])])
    rows = [("XA", "1", "0001291"), ("XA", "6001000", "0001408"), ("XA", "2", None), ("YY", "3", None), ("ZZ", "6004000", None), (None, None, None)]
    df = spark.createDataFrame(rows, "typ_dipl string, diplom string, par_type string")
    got = [(r["lmddont"], r["lmddontbis"]) for r in rules.degree_family(df, lk).collect()]
    assert got == [
        ("LIC", "LIC_L_LAS"),
        ("AUTRES", "LIC_L_LSPS"),
        ("LIC", "LIC_L_AUT"),
        ("AUTRES", "AUTRES"),
        ("AUTRES", "AUTRES"),
        ("AUTRES", "AUTRES"),
    ]


def test_sheet_dictionary_keeps_later_row(spark):
    lk = make_lookups(spark, sheets=[("I_DNDU", ["TYP_DIPL", "dndu"], [["XA", "DU"], ["XA", "DN.0"], ["CB", ""]])])
    df = spark.createDataFrame([("XA",), ("XA",), ("CB",), ("QQ",), (None,)], "typ_dipl string")
    out = rules.diploma_status(df, lk)
    assert out.count() == 5
    assert [r["dndu"] for r in out.collect()] == ["DN", "DN", "DN", "DN", "DN"]


def test_domain_clamp_and_countries(spark):
    lk = make_lookups(
        spark,
        sheets=[("G_PAYS", ["pays", "lib"], [["100", "France"], ["212", "Pays"], ["999", ""], ["212", "Pays bis"], ["300", ""]])],
        lists={"N_PCS": [{"pcs": "10", "libelle_long": "a"}, {"pcs": "21", "libelle_long": "b"}]},
    )
    df = spark.createDataFrame([("100", "10"), ("212", "99"), ("300", None), (None, "21"), ("999", "10")], "nation string, pcspar string")
    out = rules.clamp(df, lk, ["nation", "pcspar"]).collect()
    assert [(r["nation"], r["pcspar"]) for r in out] == [("100", "10"), ("212", "99"), ("999", "99"), ("999", "21"), ("999", "10")]


def test_school_diploma_code_and_group(spark):
    lk = make_lookups(
        spark,
        lists={"N_BAC": [{"bac": "A6-85", "bac_regroupe_2": "1"}, {"bac": "0031", "bac_regroupe_2": "4"}, {"bac": "S", "bac_regroupe_2": ""}]},
    )
    rows = [("A612", -1, "x"), ("0031", 2000, "x"), ("31", 2000, "x"), (None, -1, "x"), ("S", 2001, "x")]
    df = spark.createDataFrame(rows, "bac string, anbac long, bac_rgrp string")
    coded = rules.school_diploma_code(df, lk)
    grouped = rules.school_diploma_group(coded, lk).collect()
    assert [(r["bac"], r["bac_rgrp"]) for r in grouped] == [("A6-85", "A"), ("0031", "4"), ("999", "9"), ("999", "7"), ("S", "9")]
    assert all(r["bac_rgrp_orig"] == "x" for r in grouped)


def test_rule_delete(spark):
    lk = make_lookups(
        spark,
        sheets=[
            (
                "delete",
                ["rentree", "etabli", "etabli_ori_uai", "diplom", "compos", "source"],
                [
                    ["2019", "AAA", "", "", "", ""],
                    ["", "ZZZ", "BBB", "D1", "", ""],
                    ["", "", "", "", "", ""],
                    ["2020.0", "", "", "", "", "mana"],
                ],
            )
        ],
    )
    rows = [
        (2019, "inscri", "AAA", "U1", "D9"),
        (2019, "inscri", "AAA", "U1", "D9"),
        (2020, "inscri", "AAA", "U1", "D9"),
        (2020, "inscri", "BBB", "U2", "D1"),
        (2020, "inscri", "ZZZ", "U2", "D1"),
        (2020, "mana", None, None, None),
        (2021, "mana", "aaa", "U1", "D9"),
    ]
    fact = spark.createDataFrame(rows, "rentree long, source string, etabli string, compos string, diplom string")
    kept = rule_delete(fact, lk).collect()
    assert sorted((r["rentree"], r["source"], r["etabli"]) for r in kept) == [
        (2020, "inscri", "AAA"),
        (2020, "inscri", "ZZZ"),
        (2021, "mana", "aaa"),
    ]
    assert rejected_delete_rules(lk, fact.columns).count() == 1


def test_cycle_rules_groups_and_fallback(spark):
    lk = make_lookups(
        spark,
        sheets=[
            (
                "CURSUS_LMD_CORRECTIF",
                ["typ_dipl", "diplom", "niveau", "cursus_lmd_out"],
                [["XA", "", "", "L"], ["XA", "D2", "", "M"], ["CB", "", "", "L"], ["CB", "", "", "M"]],
            ),
            ("CORRLMD", ["typ_dipl", "cursus_lmd_out"], [["CB", "L"], ["QQ", "D"]]),
        ],
    )
    rows = [("XA", "D1", "01", "-1"), ("XA", "D2", "01", "-1"), ("CB", "D3", "01", "X"), ("ZZ", "D4", "01", "9"), ("QQ", "D5", "01", "M")]
    df = spark.createDataFrame(rows, "typ_dipl string, diplom string, niveau string, cursus_lmd string")
    out = [r["cursus_lmd"] for r in rules.cycle_rules(df, lk).collect()]
    assert out == ["L", "M", "L", "-1", "M"]
    _, conflicts = rules.cycle_rule_sets(lk, df.columns)
    assert conflicts.count() == 2
