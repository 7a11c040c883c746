"""Connected groups of a graph given by its links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``a, b`` links; the root is the group's smallest node.

    Two steps alternate. In the first, a node tells its larger neighbours the smallest
    node it sees; in the second, its smaller ones. Both only ever shorten paths, so a
    few rounds turn each group into a star around its root. A round costs aggregates
    and joins on node ids. Nothing but a row count and a checksum reaches the driver, and
    each round is written to the shared folder. No links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = both.distinct().checkpoint(), None
    while (now := _state(edges)) != before:
        before = now
        either = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide = _with_least(either, keep_own=True).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        down = _with_least(wide).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = down.unionByName(wide.groupBy("a").agg(F.min("b").alias("b"))).filter("a <> b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root"))
    ).distinct()


def _with_least(links: DataFrame, keep_own: bool = False) -> DataFrame:
    """``a, b, m``: each link with the smallest ``b`` of its ``a``, or ``a`` itself if smaller and ``keep_own``.

    The join also names a hash of ``a``. By ``a`` alone it would keep the aggregate's
    partitions, and adaptive execution could not split a node with very many links.
    """
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    if keep_own:
        least = least.withColumn("m", F.least("a", "m"))
    return links.withColumn("slot", F.hash("a")).join(least.withColumn("slot", F.hash("a")), ["a", "slot"])


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(2**40)))).first())
