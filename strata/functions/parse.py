"""Safe parsing of raw text into typed values: malformed text becomes NULL, never an error.

All parsers validate the trimmed text with an anchored pattern first, so their result does not
depend on the leniency of Spark's datetime or number parsers, and they stay correct under ANSI
mode. Timestamps are built in UTC explicitly, so the session time zone never shifts a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col, strip_ws

# Exact money and measure type of the clean layer.
DECIMAL = "decimal(38,9)"

# Year-month-day hour:minute:second: a four-digit year, the other fields one or two digits.
TIMESTAMP_PATTERN = r"^(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})$"
# Optional sign, then ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Optional sign, digits with at most one decimal point (at least one digit), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_timestamp(c: str | Column) -> Column:
    """Parse ``Y-M-D H:M:S`` text as a UTC instant.

    The text is trimmed of surrounding white space. Date-only text, a ``T`` separator, fractions,
    impossible calendar values (30 February, day 32, hour 24, second 60) and words give NULL. The pattern
    is matched once per value, as matching takes most of the time.
    """
    matched = F.regexp_extract(strip_ws(c), TIMESTAMP_PATTERN, 1)  # empty if the text has another form
    return F.concat(matched, F.lit("Z")).try_cast("timestamp")


def parse_bigint(c: str | Column) -> Column:
    """Signed 64-bit integer from trimmed text of an optional sign and digits; else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_decimal(c: str | Column, dtype: str = DECIMAL) -> Column:
    """Exact decimal from trimmed text (sign, one decimal point, exponent allowed).

    Rounds half away from zero to the type's scale; values too wide for the type give NULL.
    """
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype))


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")
