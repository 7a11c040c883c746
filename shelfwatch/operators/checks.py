"""Data-quality checks.  Each returns the violating rows; empty means pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` present more than once, with ``rows``."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` present more than once; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
              .filter(F.col("rows") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Values outside ``values`` with their counts; NULL passes."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
              .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def check_range(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Rows where ``column`` lies below ``lo`` or above ``hi``; NULL passes."""
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (F.col(column) < lo)
    if hi is not None:
        cond = cond | (F.col(column) > hi)
    return df.filter(cond)


def check_column_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose ``end`` precedes ``start``; a NULL passes."""
    return df.filter(F.col(end) < F.col(start))


def check_single_winner(df: DataFrame, groups: Sequence[str], rank: str) -> DataFrame:
    """Groups with more than one rank-1 row, as ``rank1_count``."""
    return (df.filter(F.col(rank) == 1).groupBy(*groups)
              .agg(F.count(F.lit(1)).alias("rank1_count"))
              .filter(F.col("rank1_count") > 1))
