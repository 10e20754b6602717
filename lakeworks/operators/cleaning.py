"""Cleaning steps: de-duplication, incomplete rows, sign repair and label rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.text import canonicalize


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any (or any chosen) column; NaN is a value and stays."""
    complete = F.lit(True)
    for name in subset or df.columns:
        complete = complete & F.col(f"`{name}`").isNotNull()
    return df.where(complete)


def repair_negatives(df: DataFrame, names: list[str]) -> DataFrame:
    """Replace impossible negative values by their magnitude."""
    return df.withColumns({c: F.abs(F.col(c)) for c in names})


def canonicalize_labels(df: DataFrame, column: str, rules: list[tuple[str, str]]) -> DataFrame:
    """Rewrite ``column`` by ordered, case-insensitive substring rules."""
    return df.withColumn(column, canonicalize(F.col(column), rules))


def clean_table(
    df: DataFrame,
    negative_columns: list[str],
    keep,
    label_column: str,
    rules: list[tuple[str, str]],
) -> DataFrame:
    """De-duplicate, drop incomplete rows, repair signs, filter, canonicalize -- in that order."""
    out = drop_incomplete(df.distinct())
    out = repair_negatives(out, negative_columns).where(keep)
    return canonicalize_labels(out, label_column, rules)
