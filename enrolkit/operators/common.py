"""Generic DataFrame operators shared by the enrolment jobs.

Lookups join the large fact to small reference tables.  A reference table is
broadcast only when its row count is bounded by a known figure under
`BROADCAST_ROW_LIMIT`; otherwise the join falls back to a shuffle join that
adaptive execution can split when a key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest reference table, in rows, that is shipped to every task.
BROADCAST_ROW_LIMIT = 2_000_000


class Bounded:
    """A small table with a proven upper bound on its row count.

    The bound comes from counting the reference input it was derived from by
    filters, projections and de-duplication, none of which add rows.
    """

    def __init__(self, df: DataFrame, max_rows: int):
        self.df = df
        self.max_rows = int(max_rows)

    def derive(self, df: DataFrame) -> Bounded:
        """Wrap a row-non-increasing derivation of this table under the same bound."""
        return Bounded(df, self.max_rows)

    def for_join(self, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
        return F.broadcast(self.df) if self.max_rows <= limit else self.df


def as_bounded(table: DataFrame | Bounded) -> Bounded:
    """Bound a table by counting it; meant for small, already materialised tables."""
    if isinstance(table, Bounded):
        return table
    return Bounded(table, table.count())


def tally(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Rows per distinct key tuple, NULL keys forming their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def last_wins(table: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """One row per key: the row with the greatest `order` value (later entry wins)."""
    others = [c for c in table.columns if c not in keys]
    if not others:
        return table.select(*keys).distinct()
    picked = table.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


class Lookup(NamedTuple):
    """A lookup as it was made: both sides, and the names of their key columns."""

    left: DataFrame
    right: Bounded
    left_keys: list[str]
    right_keys: list[str]


_made: ContextVar[list[Lookup] | None] = ContextVar("lookups", default=None)


@contextmanager
def recorded_lookups() -> Iterator[list[Lookup]]:
    """The lookups made within the block, for checks of their tables."""
    made: list[Lookup] = []
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)


def lookup(
    df: DataFrame,
    table: Bounded,
    on: Sequence[tuple[Column, str]],
    take: dict[str, str],
    null_safe: bool = False,
) -> DataFrame:
    """Left lookup of `take` columns from a table unique on its key columns.

    `on` pairs a fact-side expression with a lookup key column.  The fact keeps
    its rows and partitioning; the table is broadcast when its bound allows.
    """
    tag = f"_lk{abs(hash((tuple(k for _, k in on), tuple(take)))) % 10**8}"
    right = table.df.select(
        *[F.col(k).alias(f"{tag}_k{i}") for i, (_, k) in enumerate(on)],
        *[F.col(src).alias(f"{tag}_v_{out}") for out, src in take.items()],
    )
    left = df.withColumns({f"{tag}_l{i}": expr for i, (expr, _) in enumerate(on)})
    made = _made.get()
    if made is not None:
        made.append(Lookup(left, table.derive(right), [f"{tag}_l{i}" for i in range(len(on))], [f"{tag}_k{i}" for i in range(len(on))]))
    right = table.derive(right).for_join()
    conds = []
    for i in range(len(on)):
        lc, rc = left[f"{tag}_l{i}"], right[f"{tag}_k{i}"]
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    joined = left.join(right, conds, "left")
    out = joined.withColumns({out: F.col(f"{tag}_v_{out}") for out in take})
    drop = [f"{tag}_l{i}" for i in range(len(on))] + [f"{tag}_k{i}" for i in range(len(on))]
    drop += [f"{tag}_v_{out}" for out in take]
    return out.drop(*drop)


# Largest code list tested as an in-memory hash set; longer lists are joined.
MAX_IN_SET = 10_000


def clamp_to_domain(df: DataFrame, columns: Sequence[str], domain: Bounded, default: str, code_col: str = "code") -> DataFrame:
    """Replace values of `columns` outside `domain` (NULL included) by `default`.

    `domain` holds the valid codes in `code_col`.  A short list (checked by
    reading at most MAX_IN_SET + 1 codes) becomes a hash-set membership test
    inside the projection; a longer one a broadcast lookup on distinct codes.
    """
    codes = domain.derive(domain.df.select(F.col(code_col).alias("_code")).where(F.col("_code").isNotNull()).distinct())
    head = [r["_code"] for r in codes.df.limit(MAX_IN_SET + 1).collect()]
    if len(head) <= MAX_IN_SET:
        # NULL is not in the list, so it takes the default too
        return df.withColumns(
            {c: F.when(F.col(c).isin(*head), F.col(c)).otherwise(F.lit(default)) for c in columns}
        )
    out = df
    for c in columns:
        flagged = codes.derive(codes.df.withColumn("_hit", F.lit(True)))
        out = lookup(out, flagged, [(F.col(c), "_code")], {f"_hit_{c}": "_hit"})
        out = out.withColumn(c, F.when(F.col(f"_hit_{c}"), F.col(c)).otherwise(F.lit(default))).drop(f"_hit_{c}")
    return out


def distinct_count_over(c: str, partition: Sequence[str]) -> Column:
    """Number of distinct non-NULL values of `c` in its window partition."""
    return F.size(F.collect_set(F.col(c)).over(Window.partitionBy(*partition)))


def neq_null_true(a: Column, b: Column) -> Column:
    """`a != b` where a NULL on either side counts as different."""
    return F.coalesce(a != b, F.lit(True))


def crosstab_cells(dimension: str, values: Sequence[str | None], measure: Column, prefix: str | None = None) -> list[Column]:
    """Conditional sums for a cross-tab: one column `<dim><value>` per category value.

    A cell with no matching row is NULL (no `otherwise`); a NULL category gives
    the column `<dim>nan`.
    """
    p = dimension if prefix is None else prefix
    cells = []
    for v in values:
        cond = F.col(dimension).isNull() if v is None else (F.col(dimension) == F.lit(v))
        name = f"{p}{'nan' if v is None else v}"
        cells.append(F.sum(F.when(cond, measure)).alias(name))
    return cells
