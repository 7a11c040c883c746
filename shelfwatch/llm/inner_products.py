"""Exact highest inner products of quantised vectors by a pivot-distance index.

One more component gives all vectors of a shard the same length, which turns the
highest inner product into the smallest distance. Each vector is keyed by its nearest
pivot and its distance from it, and vectors in key order are cut into annuli. By the
triangle inequality, a query's distance from the pivot and an annulus's range of
distances bound every score in the annulus. Annuli are expanded in the order of their
bounds, for those queries only whose k-th best score so far does not exceed the bound.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .vector_search import search, usable

PIVOTS = 16
ANNULUS = 256
QUERIES = 512


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products, as doubles where those hold them and else as clipped longs."""
    most = np.abs(a).max(initial=0.0) * np.abs(b).max(initial=0.0) * a.shape[1]
    if most < 2**53:
        return a @ b.T
    whole = np.array([[int(x) for x in r] for r in a], object) @ np.array([[int(x) for x in r] for r in b], object).T
    return np.clip(whole, -(2**63), 2**63 - 1).astype(np.int64)


class PivotIndex:
    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        squares = (vectors**2).sum(axis=1)
        self.square = squares.max()
        lifted = np.concatenate([vectors, np.sqrt(np.maximum(self.square - squares, 0))[:, None]], axis=1)
        self.pivots = lifted[np.argsort(ids)[:: max(1, len(ids) // PIVOTS)][:PIVOTS]]
        far = self._distances(lifted)
        nearest = far.argmin(axis=1)
        own = far[np.arange(len(far)), nearest]
        order = np.lexsort((ids, own, nearest))
        self.vectors, self.ids, self.rows = vectors[order], ids[order], order
        nearest, own = nearest[order], own[order]
        first = np.searchsorted(nearest, nearest)
        place = (np.arange(len(order)) - first) // ANNULUS
        self.starts = np.flatnonzero(np.concatenate([[True], (nearest[1:] != nearest[:-1]) | (place[1:] != place[:-1])]))
        self.stops = np.append(self.starts[1:], len(order))
        self.pivot, self.inner, self.outer = nearest[self.starts], own[self.starts], own[self.stops - 1]

    def _distances(self, lifted: np.ndarray) -> np.ndarray:
        square = (lifted**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * lifted @ self.pivots.T
        return np.sqrt(np.maximum(square, 0))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No vector of the annulus (column) has a higher product with the query (row)."""
        far = self._distances(np.pad(queries, ((0, 0), (0, 1))))[:, self.pivot]
        least = np.maximum(np.maximum(self.inner - far, far - self.outer), 0)
        total = (queries**2).sum(axis=1)[:, None] + self.square
        return (total - least**2) / 2 + 1e-6 * (total + 1)  # the margin covers rounding

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        parts = [self._search(queries[a : a + QUERIES], k) for a in range(0, len(queries), QUERIES)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        bounds = self.bounds(queries)
        found = np.full((len(queries), k), -1)
        scores = np.full((len(queries), k), np.iinfo(np.int64).min)
        for n in np.argsort(-bounds.max(axis=0), kind="stable"):
            a, b = self.starts[n], self.stops[n]
            open_ = np.flatnonzero((found[:, -1] < 0) | (bounds[:, n] >= scores[:, -1]))
            if not len(open_):
                continue
            new = products(queries[open_], self.vectors[a:b]).astype(np.int64)
            better = (new >= scores[open_, -1:]).any(axis=1)
            open_, new = open_[better], new[better]
            if not len(open_):
                continue
            rows = np.concatenate([found[open_], np.broadcast_to(np.arange(a, b), new.shape)], axis=1)
            new = np.concatenate([scores[open_], new], axis=1)
            order = np.lexsort((np.where(rows < 0, np.iinfo(np.int64).max, self.ids[rows]), ~new), axis=1)[:, :k]
            found[open_], scores[open_] = np.take_along_axis(rows, order, axis=1), np.take_along_axis(new, order, axis=1)
        return np.where(found >= 0, self.rows[found], -1), scores


def highest_products(vectors: DataFrame, is_query: Column, k: int = 20, levels: float = 64.0, id_column: str = "vec_id", vector_column: str = "embedding", shard_rows: int = 20_000) -> DataFrame:
    """The k highest inner products of floor(``levels`` * x) with other rows, for each query row.

    ``query_id, rank, vec_id, score`` (a long, clipped to its range). Vectors that are
    NULL, empty or not finite throughout take no part; zero vectors do. Repeated
    vectors are found under each of their ids; ids may not repeat. With fewer than k
    others, all are returned. Columns other than id and vector are not read.
    """
    coded = F.transform(F.col(vector_column), lambda x: F.rint(F.floor(x.cast("double") * levels).cast("double")) + 0.0)
    source = vectors.filter(usable(F.col(vector_column), zero=True)).select(
        F.col(id_column).cast("long").alias("id"), coded.alias("vector"), is_query.alias("asks")
    )
    return search(source, F.col("asks"), k, PivotIndex, largest_first=True, score_type="long", shard_rows=shard_rows)
