"""Repairs of the institution dimension on made-up rows: precedence, NULL patches, blanks, repeated keys and misses."""

from enrolkit.operators import dimension
from tests.refdata import make_lookups


def rows_of(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.orderBy("k").collect()]


def test_parent_unit_is_stripped_and_unique(spark):
    parents = spark.createDataFrame([(2020, " U1 ", "P1"), (2020, "U1", "P2"), (2021, "U1", "P3"), (2020, None, "P4")], "rentree long, compos string, rattach string")
    lk = make_lookups(spark, parents=parents)
    df = spark.createDataFrame([(1, 2020, "U1"), (2, 2021, "U1"), (3, 2022, "U1"), (4, 2020, None)], "k int, rentree long, compos string")
    assert rows_of(dimension.parent_unit_attach(df, lk), "k", "rattach") == [(1, "P2"), (2, "P3"), (3, None), (4, None)]


def test_identifier_fix_keeps_originals_and_clears_the_parent(spark):
    fixes = {"2020": [{"etabli": "BAD", "etabli_new": "OLD"}, {"etabli": "BAD", "etabli_new": "NEW"}, {"compos": "UBAD", "compos_new": "UNEW"}]}
    lk = make_lookups(spark, patches={"uai_fixes.json": fixes})
    rows = [(1, 2020, "BAD", "U", "P"), (2, 2020, "E", "UBAD", "P"), (3, 2021, "BAD", "UBAD", "P"), (4, 2020, None, None, "P")]
    df = spark.createDataFrame(rows, "k int, rentree long, etabli string, compos string, rattach string")
    out = dimension.identifier_fix(df, lk)
    assert rows_of(out, "etabli", "compos", "rattach", "etabli_ori_uai", "compos_ori_uai") == [
        ("NEW", "U", None, "BAD", "U"),
        ("E", "UNEW", None, "E", "UBAD"),
        ("BAD", "UBAD", "P", "BAD", "UBAD"),
        (None, None, "P", None, None),
    ]


def test_patches_read_the_result_of_the_one_before(spark):
    patches = {
        "compos_empty.json": {"2020": {"E1": "U1", "E2": None}},
        "rattach_patch.json": {"2020": {"U1": "P1", "U2": None}},
        "etabli_patch.json": {"2020": {"P1": "E9"}},
    }
    lk = make_lookups(spark, patches=patches)
    rows = [(1, 2020, "E1", "", "P0"), (2, 2020, "E2", None, "P0"), (3, 2020, "E3", "U2", "P0"), (4, 2021, "E1", "", "P1"), (5, 2020, "E1", "U7", "P0")]
    df = spark.createDataFrame(rows, "k int, rentree long, etabli string, compos string, rattach string")
    assert rows_of(dimension.patch_cascade(df, lk), "etabli", "compos", "rattach") == [
        ("E9", "U1", "P1"),
        ("E2", None, "P0"),
        ("E3", "U2", "P0"),
        ("E1", "", "P1"),
        ("E1", "U7", "P0"),
    ]


def test_registry_id_then_umbrella_then_seat(spark):
    sheets = [
        ("A_UAI", ["rentree", "source", "etabli", "type", "id_paysage"], [["2020", "inscri", "E1", "inscri", "aaaaa"], ["2020", "inscri", "E1", "inscri", "bbbbb"], ["2020", "inscri", "E2", "other", "ccccc"]]),
        ("C_ETABLISSEMENTS", ["id_paysage", "uo_lib_courant"], [["aaaaa", "A"], ["bbbbb", "B"]]),
        ("D_EPE", ["rentree", "id_paysage", "id_paysage_epe"], [["2020", "bbbbb", "eeeee"], ["2020", "eeeee", "fffff"]]),
        ("A_COMETA", ["rentree", "id_paysage", "cometa"], [["2020", "eeeee", "75001"], ["2020", "bbbbb", "13001"]]),
    ]
    lk = make_lookups(spark, sheets=sheets)
    df = spark.createDataFrame([(1, 2020, "inscri", "E1", "69001"), (2, 2020, "inscri", "E2", "69002"), (3, 2020, None, None, None)], "k int, rentree long, source string, etabli string, cometa string")
    assert dimension.registry_crosswalk(df, lk).count() == 4  # a code with two ids gives a row for each
    found = dimension.registry_crosswalk(df, lk, single=True)
    assert rows_of(found, "id_paysage", "lib_paysage") == [("bbbbb", "B"), (None, None), (None, None)]
    moved = dimension.seat_location_fix(dimension.umbrella_reparent(found, lk), lk)
    assert rows_of(moved, "id_paysage", "id_paysage_source", "id_paysage_epe_etab_compos", "cometa", "cometa_orig") == [
        ("eeeee", "bbbbb", "bbbbb", "75001", "69001"),
        (None, None, None, "69002", "69002"),
        (None, None, None, None, None),
    ]
    assert [(r["lookup"], r["key"], r["target"], r["n_targets"]) for r in dimension.ambiguous_keys(lk).orderBy("target").collect()] == [
        ("uai_to_id", "2020|inscri|E1", "aaaaa", 2),
        ("uai_to_id", "2020|inscri|E1", "bbbbb", 2),
    ]


def test_site_municipality_precedence(spark):
    patches = {"compos_comins.json": {"2020": {"U1": "11111"}}, "comins_fix.json": {"U1": {"x": "22222"}, "U2": {"x": "33333", "y": "44444"}, "E3": {"x": "55555"}}}
    lk = make_lookups(spark, patches=patches)
    rows = [(1, 2020, "U1", "U1"), (2, 2021, "E", "U1"), (3, 2020, "E", "U2"), (4, 2020, "E3", "E3"), (5, 2020, "E", "U5"), (6, 2020, None, None)]
    df = spark.createDataFrame([(*r, "seat", "site") for r in rows], "k int, rentree long, etabli string, compos string, cometa string, comins string")
    assert [r[0] for r in rows_of(dimension.site_location_fix(df, lk), "comui")] == ["11111", "22222", "44444", "seat", "site", "site"]


def test_subunit_ids_and_blanks(spark):
    iut = ["rentree", "ur", "ui", "id_paysage_iut", "id_paysage_iut_campus", "id_paysage_iut_pole"]
    ing = ["rentree", "ur", "ui", "id_paysage_ing", "id_paysage_ing_campus"]
    lk = make_lookups(spark, sheets=[("M_IUT", iut, [["2020", "P", "U", "i1", "", "p1"], ["2020", "P", "U", "i2", "", "p2"]]), ("N_ING", ing, [["2020", "P", "V", "g1", "c1"]])])
    df = spark.createDataFrame([(1, 2020, "P", "U"), (2, 2020, "P", "V"), (3, 2021, "P", "U"), (4, 2020, None, "U")], "k int, rentree long, rattach string, compos string")
    none = (None,) * 5
    assert rows_of(dimension.subunit_ids(df, lk), *dimension.SUBUNIT_IDS) == [("i2", None, "p2", None, None), (None, None, None, "g1", "c1"), none, none]


def test_parent_patches_are_replaced_and_held_open(spark):
    old = spark.createDataFrame([(2020, "U1", "P0"), (2020, "U2", "P2")], "rentree long, compos string, rattach string")
    new = spark.createDataFrame([("U1", "P1", 2020, 2021)], "compos string, rattach string, first_year long, last_year long")
    empty = spark.createDataFrame([(2020, "U2"), (2020, "U3"), (2020, "U3"), (2020, None)], "rentree long, compos string")
    out = dimension.patch_upsert(old, new, empty).collect()
    assert {tuple(r) for r in out} == {(2020, "U1", "P1"), (2021, "U1", "P1"), (2020, "U2", "P2"), (2020, "U3", None)} and len(out) == 4


def test_municipality_conflicts_ignore_missing_ones(spark):
    values = {"rentree": 2020, "source": "inscri", "id_paysage": "aaaaa"}

    def row(unit, seat, site):
        return [{**values, "compos": unit, "cometa": seat, "comui": site}.get(c) for c in dimension.DIM_JOIN_COLUMNS]

    schema = ", ".join(f"{c} {'long' if c == 'rentree' else 'string'}" for c in dimension.DIM_JOIN_COLUMNS)
    dim = spark.createDataFrame([row("U1", "1", "5"), row("U1", "2", "5"), row("U2", "1", "5"), row("U2", None, "5")], schema)
    found = dimension.location_conflicts(dim).orderBy("cometa").collect()
    assert [(r["compos"], r["cometa"], r["n_cometa"], r["n_comui"]) for r in found] == [("U1", "1", 2, 1), ("U1", "2", 2, 1)]
