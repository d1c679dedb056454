"""Inputs shared by the jobs: raw extracts, the conformed fact and the lookups."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from enrolkit.operators.dimension import INSTITUTION_KEYS, parent_unit_attach
from enrolkit.operators.lookups import Lookups
from enrolkit.sources.extracts import schema_conform
from enrolkit.sources.tables import RefData, read_table


def spread(df: DataFrame) -> DataFrame:
    """Give a small input at least one partition per core.

    Large inputs already have many file splits and are left as read (no
    shuffle); a table stored in a few small files would otherwise run every
    later map-only stage on a few cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Inputs:
    """Lazily read inputs of one job run over the tables in `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def raw(self) -> DataFrame:
        return spread(read_table(self.spark, self.root, "enrolments"))

    @cached_property
    def conformed(self) -> DataFrame:
        return schema_conform(self.raw)

    @cached_property
    def ref(self) -> RefData:
        return RefData.load(self.spark, self.root)

    @cached_property
    def lk(self) -> Lookups:
        return Lookups(self.ref)

    @cached_property
    def ingested(self) -> DataFrame:
        from enrolkit.plans.ingest import ingest_fact

        return ingest_fact(self.raw, self.lk)

    def institution_keys(self) -> DataFrame:
        """Distinct institution keys of the conformed fact, parent unit attached."""
        fact = self.conformed.select("rentree", "source", "etabli", "compos", "cometa", "comins")
        return parent_unit_attach(fact, self.lk).select(*INSTITUTION_KEYS).distinct()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


class Pipeline(Inputs):
    """The stages of the whole workload over one set of input tables, each built once."""

    @cached_property
    def dimension(self):
        from enrolkit.plans.clean import institution_dimension

        return institution_dimension(self.ingested, self.lk)

    @cached_property
    def teacher_schools(self):
        from enrolkit.plans.clean import teacher_dimension

        return teacher_dimension(self.ingested, self.lk)

    @cached_property
    def cleaned(self) -> DataFrame:
        from enrolkit.plans.clean import clean_fact
        from enrolkit.session import materialize

        return materialize(clean_fact(self.ingested, self.lk, self.dimension, self.teacher_schools))

    @cached_property
    def cube(self) -> DataFrame:
        from enrolkit.plans.publish import labelled_cube

        return labelled_cube(self.cleaned, self.lk)

    @cached_property
    def od(self) -> DataFrame:
        from enrolkit.operators.summaries import od_rollup
        from enrolkit.session import materialize

        return materialize(od_rollup(self.cube))

    @cached_property
    def od2p(self) -> DataFrame:
        from enrolkit.operators.summaries import od2p
        from enrolkit.session import materialize

        return materialize(od2p(self.cube))


class Publication(Pipeline):
    """The same stages, with the later editions of sheets in `publication_sheets`, from cleaning to publishing."""

    @cached_property
    def ref(self) -> RefData:
        return RefData.load(self.spark, self.root).with_editions(self.table("publication_sheets"))
