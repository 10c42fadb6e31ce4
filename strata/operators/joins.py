"""Joins used by the warehouse: semi joins and one-row statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_referenced(child: DataFrame, parent: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``child`` whose key occurs in ``parent``; never duplicates a child row."""
    keys = [on] if isinstance(on, str) else list(on)
    return child.join(parent.select(*keys), keys, "left_semi")


def attach_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach one row of global statistics (a global aggregate) to every row.

    ``stats`` must be an aggregate without grouping, which has exactly one row by construction,
    so broadcasting it is safe at any input size.
    """
    return df.crossJoin(F.broadcast(stats))
