"""Jobs of the whole workload: ingest, cleaning, the cube and the published tables.

Every job builds on `Pipeline`, whose stages (dimension, cleaned fact, cube)
are materialised once per run and shared by the later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolkit.jobs.context import Pipeline, Publication
from enrolkit.operators import release, series, summaries
from enrolkit.operators.common import as_bounded, lookup
from enrolkit.operators.cube import SCOPE_FLAG, base_cube as cube_of, cube_geography as geography_of
from enrolkit.operators.layout import ordered_positions
from enrolkit.plans import clean, publish
from enrolkit.plans.ingest import frequencies
from enrolkit.session import materialize
from enrolkit.sources import store
from enrolkit.sources.sheets import correction_ingest


def ingest_enrolments(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every year into the yearly store and write the two frequency tables beside it.

    Returns the stored conformed table.
    """
    p = Pipeline(spark, root)
    base = store.new_folder(spark, "ingest")
    store.write_yearly(p.ingested, f"{base}/conformed")
    inst, teach = frequencies(spark.read.parquet(f"{base}/conformed"))
    inst.write.mode("overwrite").parquet(f"{base}/institution_frequency")
    teach.write.mode("overwrite").parquet(f"{base}/teacher_frequency")
    return spark.read.parquet(f"{base}/conformed")


def year_partition_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store all years, then refresh the latest year twice; report rows and sources per stored year."""
    p = Pipeline(spark, root)
    path = f"{store.new_folder(spark, 'yearly')}/conformed"
    store.write_yearly(p.ingested, path)
    # the year to refresh: one bounded value
    year = spark.read.parquet(path).agg(F.max("rentree")).first()[0]
    for _ in range(2):
        store.refresh_years(p.ingested.where(F.col("rentree") == year), path)
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col("rentree").cast("long").alias("rentree")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("source").alias("n_distinct_members")
    )


def report_order(spark: SparkSession, root: str) -> DataFrame:
    """Institution frequencies numbered in report order (year, institution, unit; count descending)."""
    from enrolkit.jobs.dimension import institution_frequency as freq_job

    freq = freq_job(spark, root)
    order = [
        F.col("rentree").asc_nulls_last(), F.col("etabli").asc_nulls_last(), F.col("compos").asc_nulls_last(),
        F.col("count_rows").desc(), F.col("source").asc_nulls_last(), F.col("rattach").asc_nulls_last(),
        F.col("cometa").asc_nulls_last(), F.col("comins").asc_nulls_last(),
    ]
    return ordered_positions(freq, order).select("pos", "rentree", "etabli", "compos", "count_rows")


def delimited_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the institution frequency report as a ';' work file and return its lines."""
    from enrolkit.jobs.dimension import institution_frequency as freq_job

    path = f"{store.new_folder(spark, 'export')}/institution_frequency"
    order = [F.col(c).asc_nulls_last() for c in ["rentree", "etabli", "compos", "source", "rattach", "cometa", "comins"]]
    store.write_delimited(freq_job(spark, root), path, ";", order)
    return store.written_lines(spark, path)


def institution_dimension_build(spark: SparkSession, root: str) -> DataFrame:
    """The repaired institution dimension, as materialised for the cleaning joins."""
    return Pipeline(spark, root).dimension.df


def attach_institution(spark: SparkSession, root: str) -> DataFrame:
    """Enrolments inner-joined to the institution dimension."""
    p = Pipeline(spark, root)
    return clean.attach_institution(p.ingested, p.dimension)


def attach_teacher_school(spark: SparkSession, root: str) -> DataFrame:
    """Enrolments with the teacher-school id and corrected label."""
    p = Pipeline(spark, root)
    return clean.attach_teacher_school(clean.attach_institution(p.ingested, p.dimension), p.teacher_schools)


def clean_enrolments(spark: SparkSession, root: str) -> DataFrame:
    """Every year's enrolments after both dimension joins and the 32 rules."""
    return Pipeline(spark, root).cleaned


def row_count_guard(spark: SparkSession, root: str) -> DataFrame:
    """Row counts before and after each cleaning rule; raises if any rule changed the count.

    Repeated lookup keys would do that; they are looked for first, so a faulty sheet fails before the long run.
    """
    p = Pipeline(spark, root)
    attached = clean.attach_teacher_school(clean.attach_institution(p.ingested, p.dimension), p.teacher_schools)
    clean.check_lookup_keys(attached, p.lk)
    out, observed = clean.guarded_clean(p.ingested, p.lk, p.dimension, p.teacher_schools)
    out.write.format("noop").mode("overwrite").save()
    rows = clean.step_counts(observed)
    bad = [r for r in rows if not r[3]]
    if bad:
        raise clean.RowCountChanged(f"cleaning steps changed the enrolment count: {bad}")
    return spark.createDataFrame(rows, "step string, rows_before bigint, rows_after bigint, ok boolean")


def publication_scope(spark: SparkSession, root: str) -> DataFrame:
    """Rows of cleaned enrolments per publication scope, year and registry id."""
    p = Pipeline(spark, root)
    flags = p.lk.sheet_dict("C_ETABLISSEMENTS", ["id_paysage"], [SCOPE_FLAG])
    per_id = p.cleaned.groupBy("rentree", "id_paysage").agg(F.count(F.lit(1)).alias("n"))
    per_id = lookup(per_id, flags, [(F.col("id_paysage"), "id_paysage")], {SCOPE_FLAG: SCOPE_FLAG})
    scoped = F.coalesce((F.col(SCOPE_FLAG) == "O") & F.col("id_paysage").isNotNull(), F.lit(False))
    scopes = F.array(
        F.struct(F.lit("cube").alias("scope"), (F.col("rentree") >= 2006).alias("keep")),
        F.struct(F.lit("odod").alias("scope"), ((F.col("rentree") >= 2017) & scoped).alias("keep")),
        F.struct(F.lit("tableau").alias("scope"), ((F.col("rentree") > 2017) & scoped).alias("keep")),
    )
    rows = per_id.select("rentree", "id_paysage", "n", F.explode(F.filter(scopes, lambda s: s["keep"])).alias("s"))
    return rows.groupBy(F.col("s.scope").alias("scope"), "rentree", "id_paysage").agg(F.sum("n").cast("long").alias("n"))


def base_cube(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned enrolments summed by the 35 publication keys."""
    return cube_of(Pipeline(spark, root).cleaned)


def cube_geography(spark: SparkSession, root: str) -> DataFrame:
    """The cube with scope flag and seat and site geography."""
    p = Publication(spark, root)
    return geography_of(cube_of(p.cleaned), p.lk)


def cube_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labelled cube."""
    return Publication(spark, root).cube


def open_data_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The roll-ups `od`, `odod` and `od2p`, stacked with a `table` label."""
    p = Publication(spark, root)
    return summaries.open_data_tables(p.od, p.od2p)


def export_size_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the restricted roll-up per year and in total, with the over-limit warning flag."""
    check = summaries.export_size_check(summaries.odod(Pipeline(spark, root).od))
    warning = summaries.size_warning(check)
    if warning:
        print(f"WARNING: {warning}")
    return check


def dashboard_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The fine dashboard table `tableau2`."""
    p = Publication(spark, root)
    return summaries.dashboard_tables(p.cube, p.lk)[0]


def dashboard_coarse(spark: SparkSession, root: str) -> DataFrame:
    """The coarse dashboard table `tableau`, without technology-institute option and track."""
    p = Publication(spark, root)
    return summaries.dashboard_tables(p.cube, p.lk)[1]


def institution_directory(spark: SparkSession, root: str) -> DataFrame:
    """The directory `uo` of in-scope institutions, most frequent first."""
    p = Publication(spark, root)
    return summaries.institution_directory(p.cube, p.lk)


def institution_summary(spark: SparkSession, root: str) -> DataFrame:
    """`synth`: per year and institution, totals and main-headcount cross-tabs."""
    return summaries.institution_summary(Publication(spark, root).od, "effectif")


def teacher_school_summary(spark: SparkSession, root: str) -> DataFrame:
    """`synthinspe`: totals per teacher school and institution, school-wide cross-tabs."""
    return summaries.teacher_school_summary(Publication(spark, root).od)


def structure_summary(spark: SparkSession, root: str) -> DataFrame:
    """`synthpaysage`: institutions and their sub-structures, stacked."""
    return summaries.structure_summary(Publication(spark, root).od2p)


def diploma_summary(spark: SparkSession, root: str) -> DataFrame:
    """`diplomes`: totals and sex split by diploma keys for in-scope institutions."""
    p = Publication(spark, root)
    return summaries.diploma_summary(p.cube, p.lk)


def diploma_totals(spark: SparkSession, root: str) -> DataFrame:
    """Main headcount by diploma, type, level and training level: the diploma summary's control totals."""
    p = Publication(spark, root)
    return summaries.diploma_totals(p.cleaned, p.lk)


def institution_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Yearly headcount of every present-day institution and its change on the year before."""
    p = Publication(spark, root)
    return series.institution_evolution(p.cleaned, p.lk)


def study_flows(spark: SparkSession, root: str) -> DataFrame:
    """Yearly flows from the department of the school-leaving diploma to that of study, with shares at both ends."""
    return series.study_flows(Pipeline(spark, root).cleaned)


def unlabelled_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the cleaned enrolments that the label sheets for publishing lack."""
    p = Publication(spark, root)
    return release.unlabelled_codes(p.cleaned, as_bounded(materialize(correction_ingest(p.table("publication_sheets")))))


def publish_open_data(spark: SparkSession, root: str) -> DataFrame:
    """Write the ten published tables and return their row counts."""
    p = Publication(spark, root)
    tables = publish.published_tables(p.cube, p.od, p.od2p, p.lk)
    return publish.manifest(spark, publish.write_tables(tables, store.new_folder(spark, "opendata")))


def release_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Write the published tables and hold their main headcounts, year by year, against the enrolments they cover."""
    p = Publication(spark, root)
    # the years of a release: a few dozen values
    years = sorted(r[0] for r in p.cube.select("rentree").distinct().collect())
    tables = publish.published_tables(p.cube, p.od, p.od2p, p.lk)
    measured = publish.write_tables(tables, store.new_folder(spark, "release"), years)
    for name, rollup in (("od", p.od), ("od2p", p.od2p)):
        measured[name] = rollup.agg(F.count("*").alias("n_rows"), *release.headcounts_by_year(rollup, years)).first().asDict()
    return release.reconcile(release.covered_headcounts(p.cleaned, p.lk), release.published_headcounts(spark, measured, years))
