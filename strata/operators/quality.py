"""Data-quality checks: load reconciliation, per-key count differences and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CountMismatch(RuntimeError):
    """Two row counts that must agree do not."""


def check_counts(what: str, expected: int, actual: int, expected_label="expected", actual_label="actual"):
    if expected != actual:
        raise CountMismatch(f"{what}: {expected_label} {expected} rows but {actual_label} {actual} rows")


def count_diff(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str) -> DataFrame:
    """Keys whose row counts differ between two tables (0 where a key is absent on one side)."""
    lc = left.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(left_name))
    rc = right.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(right_name))
    joined = lc.join(rc, key, "full_outer").select(
        key,
        F.coalesce(F.col(left_name), F.lit(0)).cast("bigint").alias(left_name),
        F.coalesce(F.col(right_name), F.lit(0)).cast("bigint").alias(right_name),
    )
    return joined.filter(F.col(left_name) != F.col(right_name))


def multi_valued(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Keys seen with more than one distinct non-NULL value of ``column``."""
    distinct_pairs = df.filter(F.col(key).isNotNull() & F.col(column).isNotNull()).select(key, column).distinct()
    return (
        distinct_pairs.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias(name)).filter(F.col(name) > 1)
    )


def repeated_keys(df: DataFrame, table_name: str, key_columns: Sequence[str], sep: str = "|") -> DataFrame:
    """Key values occurring on more than one row, with how many distinct complete rows they have.

    Two-stage grouping (complete rows, then keys) so both steps aggregate map-side.
    """
    keyed = df.filter(F.greatest(*[F.col(c).isNull() for c in key_columns]) == F.lit(False)) if len(
        key_columns
    ) > 1 else df.filter(F.col(key_columns[0]).isNotNull())
    key_value = F.concat_ws(sep, *[F.col(c) for c in key_columns]) if len(key_columns) > 1 else F.col(key_columns[0])
    rows = keyed.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(key_value.alias("key_value")).agg(
        F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    return per_key.filter(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"), "key_value", "row_count", "distinct_rows"
    )
