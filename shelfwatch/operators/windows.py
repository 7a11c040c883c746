"""Window steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def dedupe_latest(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``.

    Written as ``row_number() = 1`` so that Catalyst inserts a partial
    group limit before the shuffle: each map task forwards at most one row
    per key, which keeps a hot key (or the NULL key) from flooding one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
              .filter(F.col("__rn") == 1)
              .drop("__rn"))


def latest_of_repeated(stored: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """``dedupe_latest`` for a stored table in which most keys occur once.

    Hashes of the keys are counted first.  Those that repeat set bits in a table of at most
    2^20 numbers, which every task gets, and only rows whose bit is set are
    shuffled and compared.  Where keys share a bit by chance, a few more rows are compared.
    """
    hashed = stored.withColumn("__hash", F.xxhash64(key))
    word, bit = F.shiftrightunsigned("__hash", 44).alias("__word"), F.expr("cast(__hash & 63 as int)")
    repeated = hashed.groupBy("__hash").count().filter(F.col("count") > 1)
    bits = (repeated.select(word, F.expr("shiftleft(1L, cast(__hash & 63 as int))").alias("__bit"))
            .groupBy("__word").agg(F.bit_or("__bit").alias("__bits")))
    marked = hashed.withColumn("__word", word).join(F.broadcast(bits), "__word", "left")
    again = F.coalesce(F.getbit("__bits", bit), F.lit(0)) == 1
    once = marked.filter(~again).select(*stored.columns)
    return once.unionByName(dedupe_latest(marked.filter(again).select(*stored.columns), key, order))


def trailing_rows(df: DataFrame, key: str | Sequence[str], order: str, value: str, rows: int = 28):
    """Mean and count of ``value`` over the ``rows`` rows before each row of a
    series (the current row excluded)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-rows, -1)
    return F.avg(value).over(w), F.count(F.lit(1)).over(w)


def rank_within_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                      name: str = "rank", slices: int | None = None) -> DataFrame:
    """1.. within each group under ``order`` (``row_number``), as a bigint.

    A plain window sorts each group in one task, so a group holding a third
    of all rows would run on one executor.  Here the rows are first
    range-partitioned on (group, order): a hot group spreads over several
    slices, each slice holding a contiguous run of the group's order.  Rows
    are numbered inside each (slice, group), the result is checkpointed so
    both uses below see the same slices, and each slice's offset within its
    group comes from a small table of slice sizes.  With a total ``order``
    the ranks equal those of the plain window.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = df.repartitionByRange(n, *keys).withColumn("__slice", F.spark_partition_id())
    in_slice = Window.partitionBy("__slice", *groups)
    local = (ranged.withColumn("__pos", F.row_number().over(in_slice.orderBy(*order)))
                   .withColumn("__slice_rows", F.count(F.lit(1)).over(in_slice))
                   .checkpoint())
    earlier = (Window.partitionBy(*groups).orderBy("__slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (local.select(*groups, "__slice", "__slice_rows").distinct()
               .withColumn("__offset", F.coalesce(F.sum("__slice_rows").over(earlier), F.lit(0)))
               .drop("__slice_rows"))
    keyed = [*groups, "__slice"]
    right = offsets.select(*[F.col(k).alias(f"__o_{k}") for k in keyed], "__offset")
    cond = None
    for k in keyed:
        c = F.col(k).eqNullSafe(F.col(f"__o_{k}"))
        cond = c if cond is None else cond & c
    joined = local.join(right, cond, "inner")
    return (joined.withColumn(name, (F.col("__offset") + F.col("__pos")).cast("long"))
                  .drop("__slice", "__pos", "__slice_rows", "__offset",
                        *[f"__o_{k}" for k in keyed]))
