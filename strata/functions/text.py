"""Missing-value tokens and white-space handling for raw text columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field values that a raw export uses to say "no value". They are matched against the whole
# field, case-sensitively, and read as NULL. This is the default NA list of the pandas CSV reader
# that produced the original raw layer, so loads through this library give the same NULLs.
MISSING_VALUE_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens: Iterable[str] = MISSING_VALUE_TOKENS) -> Column:
    """NULL where the whole field equals a missing-value token, else the value unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def null_tokens(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    tokens: Iterable[str] = MISSING_VALUE_TOKENS,
) -> DataFrame:
    """Replace missing-value tokens by NULL in the given string columns (all string columns by
    default), keeping column order and every other column as it is."""
    tokens = list(tokens)
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    columns = set(columns)
    return df.select(
        *[null_if_token(F.col(n), tokens).alias(n) if n in columns else F.col(n) for n in df.columns]
    )


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks), keeping inner text."""
    return F.btrim(_col(c), F.lit(" \t\n\r\f\v"))
