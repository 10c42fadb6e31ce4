"""Projections: select-and-rename, in-place column rewrites, and derived columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, columns: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Keep the listed columns in the given order; ``(source, name)`` pairs rename."""
    out = []
    for c in columns:
        src, name = (c, c) if isinstance(c, str) else c
        out.append(F.col(src).alias(name))
    return df.select(*out)


def replace_columns(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    """Rewrite some columns in place and keep every other column where it was."""
    missing = set(replacements) - set(df.columns)
    if missing:
        raise ValueError(f"unknown columns {sorted(missing)}")
    return df.select(*[replacements[c].alias(c) if c in replacements else F.col(c) for c in df.columns])


def extend_columns(df: DataFrame, additions: Mapping[str, Column]) -> DataFrame:
    """Keep all columns and append derived ones, in order (later ones may use earlier ones)."""
    for name, expr in additions.items():
        df = df.select("*", expr.alias(name))
    return df
