"""Texts as flat byte arrays: words, their hashes and per-word lookups without a
Python loop over rows.

The corpus operators share one need: look at every word of every text inside a
Spark task at memory speed. A slice of an Arrow column becomes one byte array with a
newline after each text; words are index ranges in it; a word's 64-bit hash is a
difference of polynomial prefix sums. Work on words is then done once per distinct
word and spread back by index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; the arrays derived from a slice take about 40 times as much.
SLICE_BYTES = 1_000_000
#: Distinct words a task remembers before it starts over.
LEXICON_WORDS = 1_500_000

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(size, base & (2**64 - 1), np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(pow(_BASE, -1, 2**64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size`` of them."""
    return _powers(max(SLICE_BYTES * 2, 1 << (size - 1).bit_length()))


def sliced(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of at most SLICE_BYTES of text each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """The words of some texts: ``data[starts[i]:ends[i]]`` is word i of row ``rows[i]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def text(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts, NULL as empty, each followed by a newline, as one byte array, with row offsets."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    whole = pc.binary_join_element_wise(filled, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, offsets, data = whole.buffers()
    at = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1]
    return (np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)), at - at[0]


def words_of(column: pa.Array) -> Words:
    """Runs of bytes other than space, tab, line feed, vertical tab, form feed and return."""
    data, offsets = joined(column)
    inside = np.concatenate([[False], ~_SPACES[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Words(data, offsets, starts, ends, np.searchsorted(offsets, starts, side="right") - 1)


def unspaced_characters(data: np.ndarray) -> np.ndarray:
    """Where Thai, Lao, Burmese, Khmer, Japanese and Chinese characters of three bytes start."""
    at = np.flatnonzero((data >= 0xE0) & (data <= 0xE9))
    lead, second = data[at], data[at + 1]
    thai = (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    khmer = (lead == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F))
    return at[thai | khmer | (lead == 0xE3) & (second > 0x80) | (lead > 0xE3)]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``lower`` reads A-Z as a-z."""
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    np.cumsum(values[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, each item's index among them, and an item that has each."""
    codes, unique = pd.factorize(hashes)
    first = np.empty(len(unique), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return unique, codes, first


class Lexicon:
    """Remembers what ``describe`` returned for each distinct word.

    ``describe`` takes a list of words as bytes and returns an array with one row per
    word. Memory is bounded: beyond LEXICON_WORDS words the table starts over.
    """

    def forget(self) -> None:
        self.keys, self.values = np.zeros(0, np.uint64), None

    def __init__(self, describe: Callable[[list[bytes]], np.ndarray]) -> None:
        self.describe = describe
        self.forget()

    def look_up(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """The description of every word, in word order."""
        if len(self.keys) > LEXICON_WORDS:
            self.forget()
        unique, codes, first = distinct(hashes)
        at = np.searchsorted(self.keys, unique)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == unique[known]
        new = np.flatnonzero(~known)
        if len(new) or self.values is None:
            data = words.data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            described = self.describe([data[a:b] for a, b in spans])
            found = np.empty((len(unique), *described.shape[1:]), described.dtype)
            found[new] = described
            if known.any():
                found[known] = self.values[at[known]]
            if self.values is None:
                keys, values = unique, found
            else:
                keys, values = np.concatenate([self.keys, unique[new]]), np.concatenate([self.values, described])
            order = np.argsort(keys)
            self.keys, self.values = keys[order], values[order]
            return found[codes]
        return self.values[at][codes]


def sums_by_row(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sum values (one or more columns) by row index."""
    if values.ndim == 1:
        return np.bincount(rows, values, count)
    return np.stack([np.bincount(rows, values[:, k], count) for k in range(values.shape[1])], axis=1)
