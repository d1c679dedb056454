"""Column expressions for raw codes.

Each function takes and returns a `Column`, so it runs inside whole-stage
codegen with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from enrolkit.schema import IGNORED_SUFFIX, UAI_CHECK_LETTERS

# Characters that count as white space when codes are stripped at both ends
# (the set a Python `str.strip()` removes).
WHITE_SPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column) -> Column:
    """Remove white space at both ends, keeping inner tabs and spaces (no regular expression)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def cut_decimal(c: Column) -> Column:
    """Cut a text value before the first '.0' ('1.05' gives '1', '2.0' gives '2')."""
    return F.substring_index(c, ".0", 1)


def as_text(c: Column, dtype: DataType | None = None) -> Column:
    """Cast to text; whole-valued floating numbers print without a fraction."""
    if isinstance(dtype, (DoubleType, FloatType)):
        whole = (~F.isnan(c)) & (c == F.floor(c)) & (F.abs(c) < F.lit(9.0e18))
        return F.when(whole, c.cast("long").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def normalize_code(c: Column, dtype: DataType | None = None) -> Column:
    """Raw code to clean text: cut at the first '.0', strip, NULL when it starts with nan/none.

    The nan/none test is a prefix test in any case, so 'NANTES' is blanked too.
    An empty result stays '' here; callers decide whether '' means missing.
    """
    s = strip_ws(cut_decimal(as_text(c, dtype)))
    blank = (F.lower(F.substring(s, 1, 3)) == "nan") | (F.lower(F.substring(s, 1, 4)) == "none")
    return F.when(blank, F.lit(None).cast("string")).otherwise(s)


def whole_number(c: Column, dtype: DataType) -> Column:
    """Parse a raw value as a whole number (long); text, fractions and junk give NULL."""
    if isinstance(dtype, IntegralType):
        return c.cast("long")
    if isinstance(dtype, (DoubleType, FloatType)):
        d = c.cast("double")
    else:
        s = strip_ws(c.cast("string"))
        d = s.try_cast("double")
        as_long = s.try_cast("long")
        whole = (~F.isnan(d)) & (d == F.floor(d)) & (F.abs(d) < F.lit(9.0e18))
        return F.coalesce(as_long, F.when(whole, d.cast("long")))
    whole = (~F.isnan(d)) & (d == F.floor(d)) & (F.abs(d) < F.lit(9.0e18))
    return F.when(whole, d.cast("long"))


def member_source(member: Column) -> Column:
    """Source of an extract: its member name without the two-character year suffix."""
    return F.substring(member, F.lit(1), F.length(member) - 2)


def member_year(member: Column) -> Column:
    """Start year of an extract: 2000 plus its two-digit suffix; NULL for the ignored suffix."""
    yy = F.substring(member, -2, 2)
    return F.when(yy == IGNORED_SUFFIX, F.lit(None).cast("long")).otherwise(
        F.when(yy.rlike("^[0-9]{2}$"), F.lit(2000) + yy.cast("long"))
    )


def uai_valid(c: Column) -> Column:
    """Institution-code check: seven digits then the check letter of (number mod 23).

    The code is stripped and lower-cased first; characters after the eighth are
    ignored; NULL is invalid.
    """
    s = F.lower(strip_ws(c))
    digits = F.substring(s, 1, 7)
    letter = F.substring(s, 8, 1)
    expected = F.substring(F.lit(UAI_CHECK_LETTERS), (digits.cast("long") % 23 + 1).cast("int"), 1)
    ok = s.rlike("^[0-9]{7}") & (F.length(s) >= 8) & (letter == expected)
    return F.coalesce(F.when(s.rlike("^[0-9]{7}"), ok), F.lit(False))


def title_case(c: Column) -> Column:
    """First character upper-case, all others lower-case; NULL becomes ''."""
    s = strip_ws(F.coalesce(c, F.lit("")))
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def location_path(levels: list[Column], sep: str = ">") -> Column:
    """Join levels by `sep`, leaving out a level equal to the one just before it.

    NULL reads as ''; the first level is always kept; comparison is exact.
    """
    arr = F.array(*[F.coalesce(x.cast("string"), F.lit("")) for x in levels])
    kept = F.filter(arr, lambda x, i: (i == 0) | (x != F.get(arr, i - 1)))
    return F.array_join(kept, sep)


def literal_rows(spark, rows: list[tuple], schema: str):
    """A small constant table built inside the plan (no Python workers, no job to read it).

    `schema` is a DDL string such as "name string, n long".
    """
    from pyspark.sql.types import _parse_datatype_string

    struct = _parse_datatype_string(schema)
    items = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct.fields)]) for row in rows
    ]
    if not items:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    return spark.range(1).select(F.inline(F.array(*items)))


def blank_to_null(c: Column) -> Column:
    """'' to NULL."""
    return F.nullif(c, F.lit(""))


def strip_leading_zeros(c: Column) -> Column:
    return F.regexp_replace(c, "^0+", "")


def pad_numeric(c: Column, width: int) -> Column:
    """Left-pad all-digit codes with zeros to `width`; longer or non-digit codes unchanged."""
    return F.when(c.rlike("^[0-9]+$") & (F.length(c) < width), F.lpad(c, width, "0")).otherwise(c)
