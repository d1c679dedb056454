"""Uses of patch entries on made-up enrolments, worked out by hand."""

import pytest

from enrolkit.operators.patch_usage import patch_usage
from tests.refdata import make_lookups

PATCHES = {
    "uai_fixes.json": {"2020": [{"etabli": "BAD", "etabli_new": "E1"}, {"compos": "UBAD", "compos_new": None}]},
    "compos_empty.json": {"2020": {"E1": "U1", "E2": "U2"}},
    "rattach_patch.json": {"2020": {"U1": "P1", "U3": None}, "2021": {"U1": "P1"}},
    "etabli_patch.json": {"2020": {"P1": "E9", "P5": "E5", "P6": "E6"}},
    "compos_comins.json": {"2020": {"U4": "75001"}},
    "comins_fix.json": {"U4": {"1": "75002", "2": "75003"}, "E7": {"1": "75004"}},
    "etabli_meef.json": {"E3": "INSPE A", "E4": "Faculty"},
    "diplom_empty.json": {"E9": "D9", "E5": "D5", "E1": "D1"},
}
# year, institution, unit, diploma, teacher-training flag, label
ENROLMENTS = [
    (2020, "BAD", "", "-1", "0", None),  # E1, so unit U1, parent P1 and institution E9
    (2020, "BAD", None, "-1", "0", None),
    (2020, "E2", "U8", "1", "0", None),  # has a unit
    (2021, "E3", "U4", "1", "1", "x"),  # only the site patch of any year
    (2020, "E3", "U4", "1", "0", "x"),  # the yearly site patch is stronger; no teacher training
    (2020, "E4", "U5", "-1", "1", "x"),  # two parents: P5 and P6
    (2020, "E7", "E7", "1", "1", None),  # its own seat
    (2020, "E8", "UBAD", "1", "0", None),
    (None, None, None, "-1", None, None),
]


@pytest.fixture(scope="module")
def used(spark):
    parents = spark.createDataFrame([(2020, "U5", "P5"), (2020, "U5", " P6"), (2020, "U5", None)], "rentree long, compos string, rattach string")
    fact = spark.createDataFrame(ENROLMENTS, "rentree long, etabli string, compos string, diplom string, flag_meef string, etabli_diffusion string")
    return patch_usage(fact, make_lookups(spark, patches=PATCHES, parents=parents)).collect()


def test_entries_count_the_enrolments_that_they_set(used):
    found = {(r.fichier.removesuffix(".json"), r.colonne, r.rentree, r.cle): (r.valeur, r.n, r.derniere_rentree) for r in used}
    assert len(found) == len(used)
    assert found == {
        ("uai_fixes", "etabli", 2020, "BAD"): ("E1", 2, 2020),
        ("uai_fixes", "compos", 2020, "UBAD"): (None, 0, None),
        ("compos_empty", "compos", 2020, "E1"): ("U1", 2, 2020),
        ("compos_empty", "compos", 2020, "E2"): ("U2", 0, None),
        ("rattach_patch", "rattach", 2020, "U1"): ("P1", 2, 2020),
        ("rattach_patch", "rattach", 2020, "U3"): (None, 0, None),
        ("rattach_patch", "rattach", 2021, "U1"): ("P1", 0, None),
        ("etabli_patch", "etabli", 2020, "P1"): ("E9", 2, 2020),
        ("etabli_patch", "etabli", 2020, "P5"): ("E5", 1, 2020),
        ("etabli_patch", "etabli", 2020, "P6"): ("E6", 1, 2020),
        ("compos_comins", "comui", 2020, "U4"): ("75001", 1, 2020),
        ("comins_fix", "comui", None, "U4"): ("75003", 1, 2021),
        ("comins_fix", "comui", None, "E7"): ("75004", 0, None),
        ("etabli_meef", "etabli_diffusion", None, "E3"): ("INSPE A", 1, 2021),
        ("etabli_meef", "etabli_diffusion", None, "E4"): ("Faculty", 0, None),
        ("diplom_empty", "diplom", None, "E9"): ("D9", 2, 2020),
        ("diplom_empty", "diplom", None, "E5"): ("D5", 1, 2020),
        ("diplom_empty", "diplom", None, "E1"): ("D1", 0, None),
    }
