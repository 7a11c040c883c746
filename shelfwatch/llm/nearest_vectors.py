"""Approximate nearest vectors: one navigable small-world graph per shard.

A graph has layers: every vector is in layer 0, each further layer keeps about one in
sixteen. A layer is one flat array of neighbour numbers. A search walks greedily down
the upper layers and then widens to a beam in layer 0. Vectors are inserted in growing
groups, and all searches of a group advance together, which keeps the work in array
operations. Distances of what is found are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .vector_search import search, usable

LINKS = 16
BUILD_BEAM = 32
SEARCH_BEAM = 128
GROUP = 256


def spread_links(vectors: np.ndarray, options: np.ndarray, distances: np.ndarray, links: int) -> np.ndarray:
    """Choose up to ``links`` of each row's options (nearest first, -1: none).

    An option nearer to one already chosen than to the row itself waits until the end,
    so links point in different directions; free places are then filled by nearness."""
    rows, width = options.shape
    found = vectors[np.maximum(options, 0)]
    norms = (found**2).sum(axis=2)
    between = norms[:, :, None] + norms[:, None, :] - 2 * found @ found.transpose(0, 2, 1)
    chosen, real = np.zeros((rows, width), bool), options >= 0
    for c in range(width):
        hidden = (chosen & (between[:, c] < distances[:, c, None])).any(axis=1)
        chosen[:, c] = real[:, c] & ~hidden & (chosen.sum(axis=1) < links)
    order = np.argsort(np.where(chosen, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :links]
    out = np.take_along_axis(np.where(real, options, -1), order, axis=1)
    return np.pad(out, ((0, 0), (0, links - out.shape[1])), constant_values=-1).astype(np.int32)


class SmallWorldGraph:
    """Layers of flat neighbour arrays over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        chance = (ta.mix(ids.astype(np.uint64)) >> np.uint64(11)).astype(float) / 2**53
        height = np.minimum(-np.log(np.maximum(chance, 1e-12)) / np.log(LINKS), 8).astype(int)
        order = np.argsort(-height, kind="stable")  # upper layers first, so a layer is a prefix
        self.exact, self.rows = vectors[order].astype(np.float64), order
        scale = np.abs(self.exact).max(initial=0.0) or 1.0
        self.scale, self.vectors = scale, (self.exact / scale).astype(np.float32)
        self.sizes = [int((height >= n).sum()) for n in range(height.max(initial=0) + 1)]
        self.layers = [np.full((size, LINKS * 2 if n == 0 else LINKS), -1, np.int32) for n, size in enumerate(self.sizes)]
        done = 0
        while done < len(order):
            size = min(GROUP, max(1, done), len(order) - done)
            self._insert(done, done + size)
            done += size

    def _insert(self, start: int, stop: int) -> None:
        queries = self.vectors[start:stop]
        near = np.zeros((stop - start, 1), np.int32)
        for n in range(len(self.layers) - 1, -1, -1):
            end = min(stop, self.sizes[n])
            if start:
                near, distances = self._beam(n, queries, near, BUILD_BEAM if end > start else 1)
            if end <= start:
                continue
            count = end - start
            among = ((queries[:count, None] - queries[None, :count]) ** 2).sum(axis=2)
            np.fill_diagonal(among, np.inf)
            mates = np.where(np.isfinite(among), np.arange(start, end, dtype=np.int32), -1)
            options, costs = (np.concatenate([near[:count], mates], axis=1), np.concatenate([distances[:count], among], axis=1)) if start else (mates, among)
            self._link(n, np.arange(start, end), options, costs)

    def _link(self, n: int, rows: np.ndarray, options: np.ndarray, costs: np.ndarray) -> None:
        layer, width = self.layers[n], self.layers[n].shape[1]
        order = np.argsort(costs, axis=1)[:, :BUILD_BEAM]
        options, costs = np.take_along_axis(options, order, axis=1), np.take_along_axis(costs, order, axis=1)
        layer[rows, :LINKS] = spread_links(self.vectors, np.where(np.isfinite(costs), options, -1), costs, LINKS)
        source, target = np.repeat(rows, LINKS), layer[rows, :LINKS].ravel()
        source, target = source[target >= 0], target[target >= 0]
        if not len(target):
            return
        touched = np.unique(target)
        old = layer[touched]
        source = np.concatenate([source, old[old >= 0]])
        target = np.concatenate([target, np.repeat(touched, (old >= 0).sum(axis=1))])
        keys = np.unique(target.astype(np.int64) << 32 | source)
        pairs = np.stack([keys >> 32, keys & (2**32 - 1)], axis=1)
        cost = ((self.vectors[pairs[:, 0]] - self.vectors[pairs[:, 1]]) ** 2).sum(axis=1)
        pairs, cost = pairs[order := np.lexsort((cost, pairs[:, 0]))], cost[order]
        row = np.searchsorted(touched, pairs[:, 0])
        place = np.arange(len(row)) - np.searchsorted(row, row)
        fits = place < BUILD_BEAM
        options, costs = np.full((len(touched), BUILD_BEAM), -1, np.int32), np.full((len(touched), BUILD_BEAM), np.inf, np.float32)
        options[row[fits], place[fits]], costs[row[fits], place[fits]] = pairs[fits, 1], cost[fits]
        layer[touched] = spread_links(self.vectors, options, costs, width)

    def _beam(self, n: int, queries: np.ndarray, near: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found in a layer, nearest first (-1: none)."""
        layer, count = self.layers[n], len(queries)
        line = np.arange(count)[:, None]
        seen = np.zeros((count, len(layer) + 1), bool)  # the last column stands for "none"
        seen[:, -1] = True
        seen[line, near] = True
        best = np.where(near >= 0, near, -1)
        cost = self._distances(queries, best)
        opened = best < 0
        while True:
            width = min(3, best.shape[1])
            turn = np.argsort(np.where(opened, np.inf, cost), axis=1, kind="stable")[:, :width]
            fresh = ~np.take_along_axis(opened, turn, axis=1)
            live = np.flatnonzero(fresh.any(axis=1))
            if not len(live):
                break
            np.put_along_axis(opened, turn, True, axis=1)
            step = np.where(fresh[live, :, None], layer[np.take_along_axis(best[live], turn[live], axis=1)], -1).reshape(len(live), -1)
            step = np.sort(step, axis=1)
            step[:, 1:][step[:, 1:] == step[:, :-1]] = -1
            step[seen[live[:, None], step]] = -1
            seen[live[:, None], step] = True
            there = self._distances(queries[live], step)
            room = min(beam, best.shape[1] + step.shape[1])
            grown = np.full((count, room), -1, np.int32), np.full((count, room), np.inf, np.float32), np.ones((count, room), bool)
            keep = min(room, best.shape[1])
            grown[0][:, :keep], grown[1][:, :keep], grown[2][:, :keep] = best[:, :keep], cost[:, :keep], opened[:, :keep]
            all_cost = np.concatenate([cost[live], there], axis=1)
            order = np.argsort(all_cost, axis=1)[:, :room]
            grown[0][live] = np.take_along_axis(np.concatenate([best[live], step], axis=1), order, axis=1)
            grown[1][live] = np.take_along_axis(all_cost, order, axis=1)
            grown[2][live] = np.take_along_axis(np.concatenate([opened[live], step < 0], axis=1), order, axis=1)
            best, cost, opened = grown
        return best, cost

    def _distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        found = self.vectors[rows] - queries[:, None]
        return np.where(rows >= 0, np.einsum("qrd,qrd->qr", found, found), np.inf).astype(np.float32)

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        found, scores = [], []
        for a in range(0, len(queries), GROUP):
            exact = queries[a : a + GROUP].astype(np.float64)
            near = np.zeros((len(exact), 1), np.int32)
            for n in range(len(self.layers) - 1, -1, -1):
                near, _ = self._beam(n, (exact / self.scale).astype(np.float32), near, max(SEARCH_BEAM, k) if n == 0 else 1)
            far = np.sqrt(((self.exact[near] - exact[:, None]) ** 2).sum(axis=2))
            far = np.where(near >= 0, far, np.inf)
            order = np.argsort(far, axis=1, kind="stable")[:, :k]
            near = np.take_along_axis(near, order, axis=1)
            found.append(np.where(near >= 0, self.rows[near], -1))
            scores.append(np.take_along_axis(far, order, axis=1))
        width = max(x.shape[1] for x in found)
        found = [np.pad(x, ((0, 0), (0, width - x.shape[1])), constant_values=-1) for x in found]
        scores = [np.pad(x, ((0, 0), (0, width - x.shape[1])), constant_values=np.inf) for x in scores]
        return np.concatenate(found), np.concatenate(scores)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", shard_rows: int = 5000) -> DataFrame:
    """The k nearest other rows found for each query row, by Euclidean distance.

    ``query_id, rank, vec_id, score``. Vectors that are NULL, empty, zero or not finite
    throughout take no part; repeated vectors are found under each of their ids; ids
    may not repeat. With fewer than k others, all are returned. Columns other than id
    and vector are not read.
    """
    source = vectors.filter(usable(F.col(vector_column), zero=False)).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks")
    )
    return search(source, F.col("asks"), k, SmallWorldGraph, largest_first=False, score_type="double", shard_rows=shard_rows)
