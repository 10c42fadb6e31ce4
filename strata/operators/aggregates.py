"""Aggregations: counts, medians, per-key reductions and group totals joined back to rows.

Every grouping here is a hash aggregate with a partial (map-side) step, so a hot key is reduced
on every task before the shuffle and never gathers its rows in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ordered import rank_select


def row_count(df: DataFrame, condition: Column | None = None, name: str = "rows") -> DataFrame:
    """One row with the number of rows, optionally of those meeting ``condition``."""
    if condition is None:
        return df.agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.when(condition, 1)).alias(name))


def lower_medians(
    df: DataFrame, columns: Mapping[str, str], partitions: int | None = None
) -> DataFrame:
    """One row with the exact lower median (value at rank ceil(n/2)) of each column.

    Values are reduced to (column, value, count), the rank ceil(n/2) is located through a
    range-partitioned running count, and the value is kept exactly as stored (Spark's own percentiles go
    through doubles, which confuse long decimals). An all-NULL column gives NULL.
    """
    names = list(columns)
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(out).alias("m"), F.col(src).alias("v")) for out, src in columns.items()])).alias("x")
    ).select("x.m", "x.v").filter(F.col("v").isNotNull())
    counts = long.groupBy("m", "v").agg(F.count(F.lit(1)).alias("c"))
    ranks = counts.groupBy("m").agg(F.ceil(F.sum("c") / 2).cast("bigint").alias("r"))
    picked = rank_select(counts, "m", "v", "c", ranks, "r", partitions)
    one = picked.groupBy().pivot("m", names).agg(F.first("v"))
    dtype = df.schema[next(iter(columns.values()))].dataType
    return one.select(*[F.col(n).cast(dtype).alias(n) for n in names])


def halves(df: DataFrame, column: str) -> DataFrame:
    """One row: the boundaries of the two halves of a column's values (minimum, median, maximum), NULL if
    there are none, and the one between the halves."""
    ends = df.agg(F.min(column).alias("low"), F.max(column).alias("high"))
    found = ends.crossJoin(lower_medians(df, {"median": column}))
    boundaries = F.when(F.col("low").isNotNull(), F.array("low", "median", "high")).alias("boundaries")
    return found.select(boundaries, F.col("median").alias("picked"))


def max_key(df: DataFrame, column: str, name: str = "max_key") -> DataFrame:
    """One row: the largest value of ``column``, 0 for an empty input."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias(name))


def to_grain(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Reduce a child table to one row per key."""
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key value (NULL counting as one value), all columns from that row."""
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])
