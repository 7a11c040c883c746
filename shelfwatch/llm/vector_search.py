"""Nearest vectors and highest inner products over sharded indexes.

Both searches share one plan. Equal vectors are collapsed to one that keeps its
smallest ids, so a vector that a third of all rows share counts once. The different
vectors are dealt into shards of bounded size. Queries are sent to every shard behind
the shard's own rows; a task reads a shard, builds its index, and answers the queries
as they stream past, so its memory holds one shard and one batch of queries. Shard
results are merged per query. Nothing is collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class ShardIndex(Protocol):
    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query, up to k row numbers (-1: none) and their scores, best first."""


def usable(vector: Column, zero: bool) -> Column:
    """Not NULL or empty, all components finite; ``zero``: whether zero vectors count."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = F.coalesce(~bad, F.lit(False)) & (F.size(vector) > 0)
    return good if zero else good & F.exists(vector, lambda x: x != 0)


def search(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    build: Callable[[np.ndarray, np.ndarray], ShardIndex],
    largest_first: bool,
    score_type: str,
    shard_rows: int,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best other rows for each row that ``is_query``.

    ``vectors`` has ``id`` (a long) and ``vector``; only vectors of equal length are
    compared. Ties go to the smaller id. ``build`` gets a shard's vectors and their
    smallest ids.
    """
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    by_vector = Window.partitionBy("vector").orderBy("id")
    smallest = vectors.withColumn("n", F.row_number().over(by_vector)).filter(F.col("n") <= k + 1)
    rows = (
        smallest.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .select(F.size("vector").alias("width"), F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("role"), "ids", "vector")
    )
    queries = vectors.filter(is_query).select(
        F.size("vector").alias("width"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("role"), F.array("id").alias("ids"), "vector"
    )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, index, ids = None, [], None, None
        for batch in batches:
            key = np.stack([batch.column(n).to_numpy() for n in ("width", "shard", "role")], axis=1)
            starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)])) if len(key) else []
            for a, b in zip(starts, [*starts[1:], len(key)], strict=True):
                width, own, role = map(int, key[a])
                part = batch.slice(a, b - a)
                matrix = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                if (width, own) != shard:
                    shard, held, index = (width, own), [], None
                if role == 0:
                    held.append((matrix, padded(part.column("ids"), k + 1)))
                    continue
                if index is None:
                    if not held:
                        continue
                    ids = np.concatenate([x[1] for x in held])
                    index, held = build(np.concatenate([x[0] for x in held]), ids[:, 0]), []
                asked = part.column("ids").flatten().to_numpy()
                found, scores = index.search(matrix, k + 1)
                yield best_rows(asked, ids, found, scores, k, largest_first)

    score = F.col("score").desc() if largest_first else F.col("score")
    placed = rows.unionByName(queries).repartition("width", "shard").sortWithinPartitions("width", "shard", "role")
    found = placed.mapInArrow(answer, f"query_id long, vec_id long, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(score, "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def padded(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of ids as rows of one array, -1 after each list's end."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.full((len(sizes), width), -1, np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def best_rows(asked: np.ndarray, ids: np.ndarray, found: np.ndarray, scores: np.ndarray, k: int, largest_first: bool) -> pa.RecordBatch:
    """Spell out the ids of the vectors found and keep each query's k best other rows."""
    rows = np.where((found >= 0)[:, :, None], ids[found], -1).reshape(len(asked), -1)
    values = np.repeat(scores, ids.shape[1], axis=1)
    query = np.broadcast_to(np.arange(len(asked))[:, None], rows.shape)
    real = (rows >= 0) & (rows != asked[:, None])
    rows, values, query = rows[real], values[real], query[real]
    order = np.lexsort((rows, -values if largest_first else values, query))
    rows, values, query = rows[order], values[order], query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.RecordBatch.from_arrays([pa.array(asked[query[kept]]), pa.array(rows[kept]), pa.array(values[kept])], ["query_id", "vec_id", "score"])
