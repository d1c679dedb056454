"""How lookup tables are built from the reference inputs, on made-up rows."""

from dataclasses import replace

from enrolkit.operators.common import Bounded
from enrolkit.operators.dimension import parent_catalogue
from enrolkit.operators.lookups import Lookups
from tests.refdata import make_lookups


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_reference_tables_are_grouped_in_one_task_without_a_shuffle(spark):
    parents = spark.createDataFrame([(2020, f"u{i % 30}", f"p{i}") for i in range(60)], "rentree long, compos string, rattach string")
    made = make_lookups(spark, [("SEXE", ["sexe", "lib"], [("1", "a"), ("2", "b")])], {"N_BAC": [{"bac": "A"}]}, parents=parents.repartition(8)).ref

    def stored(table, max_rows):
        return Bounded(spark.createDataFrame(table.df.collect(), table.df.schema), max_rows)

    small = replace(made, cells=stored(made.cells, 100), codes=stored(made.codes, 100), parents=stored(made.parents, 100))
    tables = [small.rows_of_sheets(), small.records_of_lists(), parent_catalogue(Lookups(small)).df]
    assert [("Exchange" in plan_of(t), t.rdd.getNumPartitions()) for t in tables] == [(False, 1)] * 3
    assert {r["compos"]: r["rattach"] for r in tables[2].collect()} == {f"u{i}": max(f"p{i}", f"p{i + 30}") for i in range(30)}
    large = replace(made, cells=stored(made.cells, 10**9))
    assert "Exchange" in plan_of(large.rows_of_sheets())
