"""Small column expressions shared by the table builders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col


def composite_key(*parts: str | Column, sep: str = "-") -> Column:
    """Join parts with a separator; NULL if any part is NULL (a NULL part is never skipped)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p))
    return F.concat(*cols)


def add_exact(a: str | Column, b: str | Column) -> Column:
    """Add two decimal(38,9) values exactly; NULL if either is NULL or the sum does not fit.

    Spark widens the sum of two such values and drops a decimal place for it. Values with a digit to
    spare are therefore narrowed first; the others are added as whole numbers of billionths.
    """
    a, b = (_col(x).cast("decimal(38,9)") for x in (a, b))
    narrow = a.try_cast("decimal(37,9)") + b.try_cast("decimal(37,9)")
    units = [F.replace(x.cast("string"), F.lit("."), F.lit("")).cast("decimal(38,0)") for x in (a, b)]
    total = F.try_add(*units).cast("string")
    digits = F.lpad(F.replace(total, F.lit("-"), F.lit("")), 39, "0")
    sign = F.when(total.startswith("-"), "-").otherwise("")
    wide = F.concat(sign, F.substring(digits, 1, 30), F.lit("."), F.substring(digits, 31, 9))
    return F.coalesce(narrow.cast("decimal(38,9)"), wide.try_cast("decimal(38,9)"))


def any_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True if any pair differs, comparing NULL-safely (two NULLs are equal)."""
    out = F.lit(False)
    for a, b in zip(left, right, strict=True):
        out = out | ~a.eqNullSafe(b)
    return out


def fill_constant(c: str | Column, value) -> Column:
    """Replace NULL by a constant, keeping every other value unchanged."""
    return F.coalesce(_col(c), F.lit(value))
