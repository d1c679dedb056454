"""Properties of the whole workload over the smallest table set."""

import os

import pytest
from pyspark.sql import functions as F

from enrolkit.jobs import dimension, publish
from enrolkit.jobs.context import Pipeline
from enrolkit.operators import summaries
from enrolkit.plans import clean
from enrolkit.schema import XTAB_INSTITUTION


@pytest.fixture(scope="module")
def pipe(spark, small):
    return Pipeline(spark, small)


def test_cleaning_keeps_rows_and_laws(pipe):
    attached = clean.attach_teacher_school(clean.attach_institution(pipe.ingested, pipe.dimension), pipe.teacher_schools)
    cleaned = pipe.cleaned
    assert cleaned.count() == attached.count()
    laws = cleaned.where((F.col("effectif") + F.col("effs") != F.col("efft")) | (F.col("efft") + F.col("eff_dei") != 1))
    assert laws.count() == 0


def test_row_count_guard_passes(spark, small):
    rows = publish.row_count_guard(spark, small).collect()
    assert len(rows) == 32 and all(r["ok"] for r in rows)


def test_cube_keeps_totals(pipe):
    cleaned = pipe.cleaned.where(F.col("rentree") >= 2006)
    cube = pipe.cube
    for m in ["effectif", "efft", "eff_ss_cpge", "nbach"]:
        assert cube.agg(F.sum(m)).first()[0] == cleaned.agg(F.sum(m)).first()[0]
    assert cube.count() == publish.base_cube(pipe.spark, pipe.root).count()


def test_rollup_keeps_totals(pipe):
    od = pipe.od
    assert od.agg(F.sum("efft")).first()[0] == pipe.cube.agg(F.sum("efft")).first()[0]


def test_institution_summary_cells_add_up(pipe):
    synth = summaries.institution_summary(pipe.od, "effectif")
    for dim in XTAB_INSTITUTION:
        cells = [c for c in synth.columns if c.startswith(dim) and c != dim and not any(
            c.startswith(o) and len(o) > len(dim) for o in XTAB_INSTITUTION)]
        total = sum((F.coalesce(F.col(c), F.lit(0)) for c in cells), F.lit(0))
        assert synth.where(total != F.col("effectif")).count() == 0, dim


def test_dimension_unique_on_join_keys(pipe):
    d = pipe.dimension.df
    keys = ["rentree", "source", "etabli_ori_uai", "compos_ori_uai", "cometa_orig", "comins"]
    assert d.count() == d.select(*keys).distinct().count()


def test_teacher_frequency_blanks_flagged_rows(spark, small):
    out = dimension.teacher_frequency(spark, small)
    flagged = out.where(F.col("flag_meef") == "1")
    assert flagged.where(F.col("typ_dipl").isNotNull() | F.col("diplom").isNotNull()).count() == 0
