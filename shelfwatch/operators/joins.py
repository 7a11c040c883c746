"""Join steps.

Only dimensions with a proven row bound are broadcast: ``sized_broadcast``
counts at most ``max_rows + 1`` rows of the candidate and falls back to a
shuffled join beyond that, so a dimension that outgrows its promise costs a
shuffle, never an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) sent to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``max_rows`` rows."""
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def lookup_dimension(df: DataFrame, dim: DataFrame, key: str,
                     columns: Sequence[str], max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left equi-join adding ``columns`` of a keyed dimension; unmatched rows stay.

    The dimension must hold each key at most once, so the join never adds
    rows.
    """
    side = dim.select(F.col(key).alias("__dim_key"), *[F.col(c) for c in columns])
    joined = df.join(sized_broadcast(side, max_rows), F.col(key) == F.col("__dim_key"), "left")
    return joined.drop("__dim_key")


def enrich_with_fallback(df: DataFrame, dim: DataFrame, key: str,
                         columns: Sequence[str]) -> DataFrame:
    """Left join to every matching ``dim`` row; the row's own value wins and the
    dimension fills NULLs.  Repeated dimension rows repeat the row."""
    renamed = dim.select(F.col(key).alias("__dim_key"),
                         *[F.col(c).alias(f"__dim_{c}") for c in columns])
    joined = df.join(renamed, F.col(key) == F.col("__dim_key"), "left")
    for c in columns:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"__dim_{c}")))
    return joined.drop("__dim_key", *[f"__dim_{c}" for c in columns])


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` with NULL keys matching, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    if how == "left_semi":
        return left.join(r, cond, how)
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def find_missing(candidates: DataFrame, observed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Candidate rows with no observed row of equal ``keys`` (plain equality,
    so a NULL key is always missing)."""
    return candidates.join(observed.select(*keys).distinct(), list(keys), "left_anti")


def keep_group_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the greatest of their group, ties included."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys)
    return (df.withColumn("__group_max", F.max(value).over(w))
              .filter(F.col(value) == F.col("__group_max"))
              .drop("__group_max"))
