"""Ingest: raw extracts to the conformed yearly enrolment table and its frequency tables.

The fact path is map-only: conformance is one generated projection, the
calendar check a predicate, deletions broadcast anti-joins and the parent unit
a broadcast lookup.  Only the two frequency tables shuffle, and they shuffle
partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from enrolkit.operators.dimension import institution_frequency, parent_unit_attach, teacher_frequency
from enrolkit.operators.exclusions import drop_flagged, rule_delete
from enrolkit.operators.lookups import Lookups
from enrolkit.sources.extracts import keep_expected, schema_conform


def ingest_fact(raw: DataFrame, lk: Lookups) -> DataFrame:
    """Conformed enrolments of expected extracts, deletions applied, parent unit attached."""
    fact = keep_expected(schema_conform(raw))
    fact = rule_delete(drop_flagged(fact), lk)
    return parent_unit_attach(fact, lk)


def frequencies(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The institution and teacher-training frequency tables of an ingested fact."""
    return institution_frequency(fact), teacher_frequency(fact)
