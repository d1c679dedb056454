"""Small reference inputs built by the tests (all values made up)."""

import json

from enrolkit.operators.common import Bounded
from enrolkit.operators.lookups import Lookups
from enrolkit.sources.codelists import codelist_complete_long, codelist_long
from enrolkit.sources.sheets import correction_ingest
from enrolkit.sources.tables import RefData

SHEETS_SCHEMA = "sheet string, seq long, cells array<struct<name: string, value: string>>"


def sheet_rows(name, header, rows):
    return [(name, i, [(h, v) for h, v in zip(header, r)]) for i, r in enumerate(rows)]


def make_lookups(spark, sheets=(), lists=None, patches=None, registry=None, parents=None):
    """Lookups over made-up sheets `[(name, header, rows)]`, code lists `{name: records}` and patches `{file: obj}`."""
    sheet_data = [row for name, header, rows in sheets for row in sheet_rows(name, header, rows)]
    cells = correction_ingest(spark.createDataFrame(sheet_data, SHEETS_SCHEMA))
    docs = [(f"{n}.dat", json.dumps({"query": {"NAME": n}, "donnees": recs})) for n, recs in (lists or {}).items()]
    codes = codelist_complete_long(codelist_long(spark.createDataFrame(docs, "name string, body string")))
    patch_df = spark.createDataFrame([(k, json.dumps(v)) for k, v in (patches or {}).items()], "name string, body string")
    reg = registry if registry is not None else spark.createDataFrame(
        [], "id_paysage string, id_type string, id_value string, usualname string, active boolean, id_startdate string, id_enddate string"
    )
    par = parents if parents is not None else spark.createDataFrame([], "rentree long, compos string, rattach string")
    return Lookups(
        RefData(
            codes=Bounded(codes, 10_000),
            cells=Bounded(cells, 10_000),
            patches=Bounded(patch_df, 10_000),
            registry=Bounded(reg, 10_000),
            parents=Bounded(par, 10_000),
        )
    )
