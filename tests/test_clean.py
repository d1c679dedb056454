"""The dimension join on large institutions, and the check of lookup keys, on made-up enrolments."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from enrolkit.operators.common import Bounded, lookup
from enrolkit.operators.rules import RULES
from enrolkit.plans import clean
from tests.refdata import make_lookups


@pytest.fixture
def no_broadcast(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_a_large_institution_is_dealt_to_many_tasks(spark, no_broadcast):
    names = ["big"] * 6000 + [f"i{i % 40}" for i in range(2000)] + [None] * 300
    columns = "rentree long, source string, etabli string, compos string, cometa string, comins string, rattach string, n long"
    fact = spark.createDataFrame([(2020, "inscri", e, None, "1", "2", "p", i) for i, e in enumerate(names)], columns)
    taken = [c for c in clean.DIMENSION_TAKE if c not in ("etabli", "cometa")]
    dim = fact.groupBy("rentree", "source", "etabli", "cometa", "comins").agg(F.count("*").alias("count_rows")).where("etabli is null or etabli <> 'i7'")
    dim = dim.withColumns({"etabli_ori_uai": F.col("etabli"), "compos_ori_uai": F.lit(None).cast("string"), "cometa_orig": F.col("cometa")})
    dim = Bounded(dim.withColumns({c: F.concat(F.lit(c), F.coalesce("etabli", F.lit("-"))) for c in taken}), 1_000_000)
    small = clean.attach_institution(fact, dim, broadcast_rows=2_000_000)
    large = clean.attach_institution(fact, dim, per_task=200)
    assert large.columns == small.columns
    rows = Counter(map(tuple, large.collect()))
    assert rows == Counter(map(tuple, small.collect())) and rows.total() == len(names) - 50
    sizes = sorted(r["count"] for r in large.groupBy(F.spark_partition_id()).count().collect())
    assert sizes[-1] <= 4 * sizes[len(sizes) // 2]


def step_with(table, key):
    return lambda df, lk: lookup(df, table, [(F.col("diplom"), key)], {"found": "value"})


def test_repeated_lookup_keys_stop_the_run_only_where_enrolments_have_them(spark):
    fact = spark.createDataFrame([("a",), ("b",), (None,)], "diplom string")
    table = Bounded(spark.createDataFrame([("a", 1), ("c", 1), ("c", 2), (None, 1), (None, 2)], "code string, value int"), 5)
    lk = make_lookups(spark)
    clean.check_lookup_keys(fact, lk, [("labels", step_with(table, "code"))])
    clean.check_lookup_keys(fact, lk, [])
    table = table.derive(table.df.replace("c", "b", ["code"]))
    with pytest.raises(clean.RowCountChanged, match="step labels .*'b'"):
        clean.check_lookup_keys(fact, lk, [("none", lambda df, lk: df), ("labels", step_with(table, "code"))])


def test_rules_keep_one_row_a_key(spark, small):
    from enrolkit.jobs.context import Inputs

    inputs = Inputs(spark, small)
    attributes = [r for r in RULES if r[0] in ("diploma_impute", "diploma_attributes", "sector_recode", "discipline_group")]
    clean.check_lookup_keys(inputs.conformed, inputs.lk, attributes)
