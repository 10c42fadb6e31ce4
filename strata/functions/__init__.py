"""Column-level expressions built from Spark's JVM-side functions (no Python UDFs)."""

from strata.functions.text import MISSING_VALUE_TOKENS, null_if_token, null_tokens, strip_ws
from strata.functions.parse import (
    DECIMAL,
    parse_bigint,
    parse_decimal,
    parse_timestamp,
    utc_date,
    month_start,
)
from strata.functions.expr import (
    add_exact,
    any_differs,
    composite_key,
    fill_constant,
)

__all__ = [
    "MISSING_VALUE_TOKENS",
    "null_if_token",
    "null_tokens",
    "strip_ws",
    "DECIMAL",
    "parse_bigint",
    "parse_decimal",
    "parse_timestamp",
    "utc_date",
    "month_start",
    "add_exact",
    "any_differs",
    "composite_key",
    "fill_constant",
]
