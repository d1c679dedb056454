"""Cleaning: the two dimension joins and the 32 ordered rules over the ingested fact.

The institution and teacher-school dimensions are built from distinct keys of
the fact (small), written to the session's checkpoint folder and joined back.
The institution dimension is broadcast when its counted size allows, otherwise
shuffle-joined, with the enrolments of large institutions dealt to several tasks.  The rules are
broadcast lookups and column expressions: one map-only stage over the fact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from enrolkit.operators.common import Bounded, Lookup, as_bounded, recorded_lookups
from enrolkit.operators.dimension import (
    SUBUNIT_IDS,
    build_institution_dimension,
    institution_frequency,
    teacher_frequency,
    teacher_school_dim,
)
from enrolkit.operators.lookups import Lookups
from enrolkit.operators.rules import RULES
from enrolkit.schema import SOURCES_NEEDING_ID
from enrolkit.session import materialize

# Largest institution dimension, in rows, that is broadcast into the fact join.
DIMENSION_BROADCAST_ROWS = 300_000
# Most enrolments of one dimension row that a task of the shuffle join gets.
ENROLMENTS_PER_TASK = 1_000_000

# Dimension columns carried onto each enrolment (besides the join keys).
DIMENSION_TAKE = [
    "etabli", "compos", "rattach", "id_paysage_source", "id_paysage", "id_paysage_epe", *SUBUNIT_IDS,
    "id_paysage_epe_etab_compos", "cometa", "comui", "lib_paysage",
]
# Keys of the fact-to-dimension join: year, source, original codes and the two
# declared municipalities, so every enrolment meets exactly the dimension row
# derived from its own key.
DIMENSION_KEYS = ["rentree", "source", "etabli_ori_uai", "compos_ori_uai", "cometa_orig", "comins_orig"]


def institution_dimension(fact: DataFrame, lk: Lookups) -> Bounded:
    """Repaired institution dimension of an ingested fact, materialised and counted."""
    dim = materialize(build_institution_dimension(institution_frequency(fact), lk))
    return as_bounded(dim)


def teacher_dimension(fact: DataFrame, lk: Lookups) -> Bounded:
    """Teacher-school dimension of an ingested fact, materialised and counted."""
    return as_bounded(materialize(teacher_school_dim(teacher_frequency(fact), lk)))


def deal_out(left: DataFrame, right: DataFrame, per_task: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of the dimension join with a column `part` that divides the enrolments of large dimension rows.

    Such a row is repeated once a part. There are at most as many large rows as `per_task` goes into all enrolments;
    they are counted, and sent to the enrolments if that is few enough.
    """
    parts = F.ceil(F.col("count_rows") / per_task)
    large = right.where(parts > 1).select(*[F.col(f"_k_{k}").alias(f"_p_{k}") for k in DIMENSION_KEYS], parts.alias("_parts"))
    cond = [left[k].eqNullSafe(F.col(f"_p_{k}")) for k in DIMENSION_KEYS]
    part = F.monotonically_increasing_id() % F.coalesce("_parts", F.lit(1))
    dealt = left.join(as_bounded(large).for_join(), cond, "left").withColumn("part", part).drop("_parts", *[f"_p_{k}" for k in DIMENSION_KEYS])
    return dealt, right.withColumn("_k_part", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(parts, F.lit(1)) - 1)))


def attach_institution(fact: DataFrame, dim: Bounded, broadcast_rows: int = DIMENSION_BROADCAST_ROWS, per_task: int = ENROLMENTS_PER_TASK) -> DataFrame:
    """Inner join of enrolments to the institution dimension.

    Drops enrolments of the 2023 double reports and, for sources that need a
    registry id, those without one.  Unit and parent become `ui` and `ur`;
    a blank registry id becomes NULL.
    """
    needs_id = F.col("source").isin(*SOURCES_NEEDING_ID) & F.col("id_paysage").isNull()
    right = dim.df.where(~F.coalesce(needs_id, F.lit(False))).select(
        *[F.col(k).alias(f"_k_{k}") for k in ["rentree", "source", "etabli_ori_uai", "compos_ori_uai"]],
        F.col("cometa_orig").alias("_k_cometa_orig"),
        F.col("comins").alias("_k_comins_orig"),
        *DIMENSION_TAKE,
        "count_rows",
    )
    left = fact.drop("rattach").withColumnsRenamed(
        {"etabli": "etabli_ori_uai", "compos": "compos_ori_uai", "cometa": "cometa_orig", "comins": "comins_orig"}
    )
    keys = DIMENSION_KEYS
    if dim.max_rows <= broadcast_rows:
        right = F.broadcast(right)
    else:
        left, right = deal_out(left, right, per_task)
        keys = [*keys, "part"]
    cond = [left[k].eqNullSafe(right[f"_k_{k}"]) for k in keys]
    joined = left.join(right, cond, "inner").drop("part", "count_rows", *[f"_k_{k}" for k in keys])
    joined = joined.withColumnsRenamed({"compos": "ui", "rattach": "ur"})
    return joined.withColumn("id_paysage", F.nullif(F.col("id_paysage"), F.lit(""))).drop("compos_ori_uai", "comins_orig")


TEACHER_KEYS = ["rentree", "source", "etabli", "etabli_diffusion", "flag_meef"]


def attach_teacher_school(fact: DataFrame, meef: Bounded) -> DataFrame:
    """Left join to the teacher-school dimension on its five keys.

    The label is replaced by the corrected one, so it is NULL where no
    teacher-school row matches.
    """
    right = meef.df.select(
        *[F.col(k).alias(f"_t_{k}") for k in TEACHER_KEYS], "new_lib", "id_paysage_formens"
    )
    right = meef.derive(right).for_join()
    cond = [fact[k].eqNullSafe(right[f"_t_{k}"]) for k in TEACHER_KEYS]
    joined = fact.join(right, cond, "left").drop(*[f"_t_{k}" for k in TEACHER_KEYS])
    return joined.drop("etabli_diffusion").withColumnRenamed("new_lib", "etabli_diffusion")


def clean_fact(fact: DataFrame, lk: Lookups, dim: Bounded, meef: Bounded) -> DataFrame:
    """Both dimension joins, then the 32 rules in order."""
    out = attach_teacher_school(attach_institution(fact, dim), meef)
    for _, step in RULES:
        out = step(out, lk)
    return out


def check_lookup_keys(fact: DataFrame, lk: Lookups, steps: Sequence[tuple[str, Callable[[DataFrame, Lookups], DataFrame]]] = RULES) -> None:
    """Raise `RowCountChanged` if a step looks up enrolments in a table that has their key more than once.

    Only the small lookup tables are read, in one job; the enrolments are needed only where a table repeats a key.
    """
    out, made = fact, []
    for name, step in steps:
        with recorded_lookups() as found:
            out = step(out, lk)
        made += [(name, x) for x in found]

    def repeated(x: Lookup) -> DataFrame:
        return x.right.df.dropna(subset=x.right_keys).groupBy(*x.right_keys).count().where("count > 1").select(*x.right_keys)

    checks = [repeated(x).agg(F.count("*").alias("n")).select(F.lit(i).alias("i"), "n") for i, (_, x) in enumerate(made)]
    suspects = reduce(DataFrame.unionAll, checks).where("n > 0").collect() if checks else []
    for i in sorted(r["i"] for r in suspects):
        name, x = made[i]
        cond = [F.col(a) == F.col(b) for a, b in zip(x.left_keys, x.right_keys, strict=True)]
        hit = x.left.select(*x.left_keys).join(repeated(x), cond, "left_semi").first()
        if hit is not None:
            raise RowCountChanged(f"cleaning step {name} would repeat enrolments: its lookup table has key {tuple(hit)} more than once")


def guarded_clean(fact: DataFrame, lk: Lookups, dim: Bounded, meef: Bounded) -> tuple[DataFrame, list[tuple[str, Observation]]]:
    """The cleaning chain with a row counter after every step.

    All counters fill during one action over the result; `step_counts` reads
    them afterwards.
    """
    observed: list[tuple[str, Observation]] = []
    out = attach_teacher_school(attach_institution(fact, dim), meef)
    start = Observation("rows_in")
    out = out.observe(start, F.count(F.lit(1)).alias("n"))
    observed.append(("", start))
    for name, step in RULES:
        obs = Observation(f"rows_{name}")
        out = step(out, lk).observe(obs, F.count(F.lit(1)).alias("n"))
        observed.append((name, obs))
    return out, observed


def step_counts(observed: list[tuple[str, Observation]]) -> list[tuple[str, int, int, bool]]:
    """(step, rows_before, rows_after, ok) from filled row counters."""
    rows = []
    before = int(observed[0][1].get["n"])
    for name, obs in observed[1:]:
        after = int(obs.get["n"])
        rows.append((name, before, after, before == after))
        before = after
    return rows


class RowCountChanged(RuntimeError):
    """A cleaning step added or lost enrolments."""
