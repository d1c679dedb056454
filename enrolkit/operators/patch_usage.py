"""What each hand-kept correction of the patch files still does.

Enrolments are first counted by the few columns that corrections look at. These groups, a few for each institution and
year, go through the repairs of the institution dimension, and the key that every step looks up is held against the
entries of its file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolkit.functions.codes import strip_ws
from enrolkit.operators.common import Bounded, last_wins, lookup, tally
from enrolkit.operators.dimension import TEACHER_LABEL, identifier_fix, patch_cascade
from enrolkit.operators.lookups import Lookups
from enrolkit.sources.patches import fix_rules, flat_map, keyed_map, year_map

ENTRY_KEYS = ["fichier", "colonne", "rentree", "cle"]
GROUP_KEYS = ["annee", "etabli_ori_uai", "compos_ori_uai", "no_diploma", "teacher"]
# Patch files with years, and those without, by the column that their entries set.
YEARLY = {"compos_empty.json": "compos", "rattach_patch.json": "rattach", "etabli_patch.json": "etabli", "compos_comins.json": "comui"}
YEARLESS = {"etabli_meef.json": "etabli_diffusion", "diplom_empty.json": "diplom"}


def patch_entries(lk: Lookups) -> Bounded:
    """Entries of all patch files as `(fichier, colonne, rentree, cle, valeur)`.

    `rentree` is NULL in files without years. The later of repeated entries stands, as in the steps that use them.
    """
    patches = lk.ref.patches
    fixes = fix_rules(patches).df.select(F.lit("uai_fixes.json").alias("fichier"), F.col("column").alias("colonne"), "rentree", F.col("old").alias("cle"), F.col("new").alias("valeur"), "seq")

    def of_file(name: str, column: str, table: Bounded) -> DataFrame:
        year = F.col("rentree") if "rentree" in table.df.columns else F.lit(None).cast("long")
        return table.df.select(F.lit(name).alias("fichier"), F.lit(column).alias("colonne"), year.alias("rentree"), "cle", "valeur", "seq")

    tables = [
        fixes,
        *[of_file(name, column, year_map(patches, name, "cle", "valeur")) for name, column in YEARLY.items()],
        of_file("comins_fix.json", "comui", keyed_map(patches, "comins_fix.json", "cle", "old", "valeur")),
        *[of_file(name, column, flat_map(patches, name, "cle", "valeur")) for name, column in YEARLESS.items()],
    ]
    return patches.derive(last_wins(reduce(DataFrame.unionByName, tables), ENTRY_KEYS))


def _with_parents(groups: DataFrame, lk: Lookups) -> DataFrame:
    """Each group once for every parent that the catalogue lists for its unit, or once with none."""
    units = lk.ref.parents.df.select(F.col("rentree").cast("long").alias("rentree"), strip_ws("compos").alias("compos"), strip_ws("rattach").alias("rattach"))
    listed = lk.ref.parents.derive(units.groupBy("rentree", "compos").agg(F.collect_set("rattach").alias("parents")))
    found = lookup(groups, listed, [(F.col("rentree"), "rentree"), (F.col("compos"), "compos")], {"parents": "parents"})
    return found.withColumn("rattach", F.explode_outer("parents")).drop("parents")


def patch_usage(fact: DataFrame, lk: Lookups) -> DataFrame:
    """Every patch entry with the number of enrolments whose column it sets, and the latest year that has any.

    An entry counts where its step finds its key and nothing stronger decides, even if the value stays the same. If a
    unit has several parents, one that lets the entry apply is enough. Entries that set nothing stay, with 0.
    """
    entries = patch_entries(lk)
    teacher = (F.col("flag_meef") == "1") & F.col("etabli_diffusion").isNotNull()
    groups = tally(fact, ["rentree", "etabli", "compos", (F.col("diplom") == "-1").alias("no_diploma"), teacher.alias("teacher")])
    fixed = identifier_fix(_with_parents(groups, lk), lk).withColumns({"etabli_fixed": F.col("etabli"), "compos_fixed": F.col("compos")})
    repaired = patch_cascade(fixed, lk).withColumnRenamed("rentree", "annee")
    site = entries.derive(entries.df.where((F.col("fichier") == "compos_comins.json") & F.col("valeur").isNotNull()))
    repaired = lookup(repaired, site, [(F.col("annee"), "rentree"), (F.col("compos"), "cle")], {"yearly_site": "valeur"})

    def looked_up(name: str, column: str, key: str, when: Column | None = None, yearly: bool = True) -> Column:
        cle = F.col(key) if when is None else F.when(when, F.col(key))
        year = F.col("annee") if yearly else F.lit(None).cast("long")
        return F.struct(F.lit(name).alias("fichier"), F.lit(column).alias("colonne"), year.alias("rentree"), cle.alias("cle"))

    own_seat = F.coalesce(F.col("etabli") == F.col("compos"), F.lit(False))
    keys = F.array(
        looked_up("uai_fixes.json", "etabli", "etabli_ori_uai"),
        looked_up("uai_fixes.json", "compos", "compos_ori_uai"),
        looked_up("compos_empty.json", "compos", "etabli_fixed", F.coalesce("compos_fixed", F.lit("")) == ""),
        looked_up("rattach_patch.json", "rattach", "compos"),
        looked_up("etabli_patch.json", "etabli", "rattach"),
        looked_up("compos_comins.json", "comui", "compos"),
        looked_up("comins_fix.json", "comui", "compos", F.col("yearly_site").isNull() & ~own_seat, yearly=False),
        looked_up("etabli_meef.json", "etabli_diffusion", "etabli_ori_uai", F.col("teacher"), yearly=False),
        looked_up("diplom_empty.json", "diplom", "etabli", F.col("no_diploma"), yearly=False),
    )
    tried = repaired.select(*GROUP_KEYS, "n", F.inline(keys)).where(F.col("cle").isNotNull())
    # A label that names no teacher school is not taken over.
    sets = F.col("valeur").isNotNull() & ((F.col("fichier") != "etabli_meef.json") | strip_ws("valeur").rlike(TEACHER_LABEL))
    able = entries.derive(entries.df.where(sets).select(*[F.col(k).alias(f"_{k}") for k in ENTRY_KEYS])).for_join()
    used = tried.join(able, [tried[k].eqNullSafe(able[f"_{k}"]) for k in ENTRY_KEYS], "left_semi")
    once = used.groupBy(*ENTRY_KEYS, *GROUP_KEYS).agg(F.max("n").alias("n"))
    counts = once.groupBy(*[F.col(k).alias(f"_{k}") for k in ENTRY_KEYS]).agg(F.sum("n").alias("n"), F.max("annee").alias("derniere_rentree"))
    found = entries.df.join(counts, [entries.df[k].eqNullSafe(counts[f"_{k}"]) for k in ENTRY_KEYS], "left")
    return found.select(*ENTRY_KEYS, "valeur", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "derniere_rentree")
