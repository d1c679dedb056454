"""Lookup tables built from the reference inputs.

All tables are derived from `RefData` by filters, projections and
de-duplication, so they inherit its proven row bounds and can be broadcast.
Dictionary semantics are explicit: when a key repeats, the later entry (greater
`seq` for sheets, `pos` for code lists) wins.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import functions as F

from enrolkit.functions.codes import strip_ws
from enrolkit.operators.common import Bounded, last_wins
from enrolkit.sources.codelists import codelist_table
from enrolkit.sources.sheets import sheet_table
from enrolkit.sources.tables import RefData


# Largest lookup table, in rows (by its proven bound), cached in one partition:
# it is derived once per run, when a plan first broadcasts it (broadcasts of
# one plan are built concurrently), and later plans only read the cached rows.
LOCAL_ROWS = 200_000


class Lookups:
    def __init__(self, ref: RefData):
        self.ref = ref
        self._headers: dict[str, list[str]] = {}
        self._memo: dict[tuple, Bounded] = {}
        self._values: dict[tuple[str, str], list[str]] = {}

    def local(self, key: tuple, make) -> Bounded:
        """Build a lookup table once; cache it in one partition when its bound allows."""
        if key not in self._memo:
            table = make()
            if table.max_rows <= LOCAL_ROWS:
                table = table.derive(table.df.coalesce(1).persist(StorageLevel.MEMORY_AND_DISK))
            self._memo[key] = table
        return self._memo[key]

    # -- sheets -------------------------------------------------------------------------
    def sheet(self, name: str, columns: list[str]) -> Bounded:
        """Sheet rows with `seq` and the requested columns ('' when blank or absent)."""
        return self.local(("sheet", name, tuple(columns)), lambda: self._sheet(name, columns))

    def _sheet(self, name: str, columns: list[str]) -> Bounded:
        return sheet_table(self.ref.cells, self.ref.rows_of_sheets(), name, columns)

    def sheet_dict(self, name: str, keys: list[str], values: list[str]) -> Bounded:
        """Sheet as a dictionary on `keys`; the later row wins on repeated keys."""
        def make() -> Bounded:
            t = self.sheet(name, keys + values)
            return t.derive(last_wins(t.df.select("seq", *keys, *values), keys, "seq").select(*keys, *values))

        return self.local(("sheet_dict", name, tuple(keys), tuple(values)), make)

    def sheet_codes(self, name: str, column: str) -> Bounded:
        t = self.sheet(name, [column])
        return self.local(("sheet_codes", name, column), lambda: t.derive(t.df.select(F.col(column).alias("code")).distinct()))

    def sheet_columns(self, name: str) -> list[str]:
        """Header names of a sheet, in column order (bounded metadata, read once for all sheets)."""
        if not self._headers:
            rows = self.ref.cells.df.groupBy("sheet", "column").agg(F.min("cpos").alias("p")).collect()
            for r in sorted(rows, key=lambda r: (r["sheet"], r["p"])):
                self._headers.setdefault(r["sheet"], []).append(r["column"])
        return list(self._headers.get(name, []))

    # -- code lists ---------------------------------------------------------------------
    def codes(self, name: str, fields: list[str]) -> Bounded:
        return self.local(
            ("codes", name, tuple(fields)),
            lambda: codelist_table(self.ref.codes, self.ref.records_of_lists(), name, fields),
        )

    def code_dict(self, name: str, key: str, values: list[str]) -> Bounded:
        """Code list as a dictionary on `key`; the later record wins."""
        def make() -> Bounded:
            t = self.codes(name, [key] + values)
            df = t.df.where(F.col(key).isNotNull())
            return t.derive(last_wins(df, [key], "pos").select(key, *values))

        return self.local(("code_dict", name, key, tuple(values)), make)

    def code_set(self, name: str, field: str) -> Bounded:
        """Valid codes of a list (stripped), one row per code in column `code`."""
        def make() -> Bounded:
            t = self.codes(name, [field])
            return t.derive(t.df.select(strip_ws(F.col(field)).alias("code")).where(F.col("code").isNotNull()).distinct())

        return self.local(("code_set", name, field), make)

    def code_values(self, name: str, field: str, batch: list[tuple[str, str]]) -> list[str]:
        """Valid codes (stripped) of list `name`, field `field`, as a Python list.

        All `(list, field)` pairs of `batch` are read together in one job and
        kept; code lists are short, bounded metadata.
        """
        if (name, field) not in self._values:
            wanted = set(batch) | {(name, field)}
            cond = F.lit(False)
            for n, f in wanted:
                cond = cond | ((F.col("list") == n) & (F.lower(F.col("field")) == f))
            rows = (
                self.ref.codes.df.where(cond)
                .select("list", F.lower(F.col("field")).alias("field"), strip_ws(F.col("value")).alias("code"))
                .where(F.col("code").isNotNull())
                .distinct()
                .collect()
            )
            for pair in wanted:
                self._values.setdefault(pair, [])
            for r in rows:
                self._values[(r["list"], r["field"])].append(r["code"])
        return list(self._values[(name, field)])

    # -- registry -----------------------------------------------------------------------
    def registry_uai(self) -> Bounded:
        reg = self.ref.registry
        return self.local(("registry_uai",), lambda: reg.derive(reg.df.where(F.col("id_type") == "uai")))
