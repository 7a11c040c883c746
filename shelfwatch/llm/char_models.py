"""Interpolated Kneser-Ney character models, stored as sorted arrays.

A model reads words apart from each other: three start marks, the lower-cased word,
an end mark. Every run of four characters is packed into one 64-bit key (16 bits per
character), so a gram's suffix or context is a mask or a shift away and a table is two
sorted arrays: keys and values.

Counts come from all the text given: tasks count their own grams, Spark adds them up.
What reaches the driver is one row per distinct four-character gram and class, which
follows the variety of the script rather than the size of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta

ORDER = 4
START, END = 9, 10  # tab and line feed never occur inside a word
_BITS = np.uint64(16)


def grams_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed four-character grams of the words, each gram's word, and each word's letters."""
    text = b"".join(b"\t\t\t" + w + b"\n" for w in words).decode("utf-8", "replace").lower()
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    word = np.cumsum(points == END) - (points == END)
    kinds, codes = np.unique(points, return_inverse=True)
    letters = np.array([chr(p).isalpha() for p in kinds], bool)[codes] if len(kinds) else np.zeros(0, bool)
    packed = np.minimum(points, 0xFFFF).astype(np.uint64)
    if len(packed) < ORDER:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(words), np.int64)
    keys = packed[3:] | packed[2:-1] << _BITS | packed[1:-2] << _BITS * np.uint64(2) | packed[:-3] << _BITS * np.uint64(3)
    real = points[3:] != START
    return keys[real], word[3:][real], np.bincount(word, letters, len(words)).astype(np.int64)


def count_grams(texts: DataFrame) -> DataFrame:
    """``class, gram, n`` over all rows of ``class, text``; rows with a NULL class are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                names, members = np.unique(part.column("class").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                words = ta.words_of(part.column("text"))
                hashes = ta.span_hashes(words.data, words.starts, words.ends)
                classes = members[words.rows]
                data = words.data.tobytes()
                for k, name in enumerate(names):
                    own = np.flatnonzero(classes == k)
                    if not len(own):
                        continue
                    unique, codes, first = ta.distinct(hashes[own])
                    at = own[first]
                    spans = zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
                    grams, word, _ = grams_of([data[a:b] for a, b in spans])
                    weights = np.bincount(codes, minlength=len(unique))[word]
                    old = totals.get(name, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
                    keys, index = np.unique(np.concatenate([old[0], grams]), return_inverse=True)
                    totals[name] = keys, np.bincount(index, np.concatenate([old[1], weights])).astype(np.int64)
        for name, (keys, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], ["class", "gram", "n"])

    known = texts.select(F.col("class").cast("string"), F.col("text").cast("string")).filter(F.col("class").isNotNull() & F.col("text").isNotNull())
    return known.mapInArrow(count, "class string, gram long, n long").groupBy("class", "gram").agg(F.sum("n").alias("n"))


@dataclass
class CharModel:
    """Discounted gram probabilities and back-off weights of each order, shortest first."""

    uniform: float
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    @classmethod
    def fit(cls, grams: tuple[np.ndarray, np.ndarray], totals: tuple[np.ndarray, np.ndarray], shorter: tuple[np.ndarray, np.ndarray], discount: float, alphabet: int) -> CharModel:
        """From sorted keys and values: four-character grams with their counts, the totals of
        their contexts, and how many different characters precede each three-character gram."""
        model = cls(1 / max(alphabet, 1))
        levels = [shorter]
        for n in range(ORDER - 2, 0, -1):
            levels.insert(0, tuple(np.unique(levels[0][0] & np.uint64(2 ** (16 * n) - 1), return_counts=True)))
        for own, n in levels:
            contexts, index = np.unique(own >> _BITS, return_inverse=True)
            model._add(own, n, contexts, np.bincount(index, n), discount_of((n == 1).sum(), (n == 2).sum()))
        model._add(*grams, *totals, discount)
        return model

    def _add(self, own: np.ndarray, n: np.ndarray, contexts: np.ndarray, totals: np.ndarray, discount: float) -> None:
        index = np.searchsorted(contexts, own >> _BITS)
        share = (n - discount) / totals[index]
        self.grams.append((own, share))
        self.contexts.append((contexts, np.maximum(1 - np.bincount(index, share, len(contexts)), 1e-9)))

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of each gram's last character after the first three."""
        p = np.full(len(keys), self.uniform)
        for n, (grams, contexts) in enumerate(zip(self.grams, self.contexts, strict=True), start=1):
            own = keys & np.uint64(2 ** (16 * n) - 1)
            p = find(*grams, own, 0.0) + find(*contexts, own >> _BITS, 1.0) * p
        return np.log(p)


def discount_of(once: int, twice: int) -> float:
    """What each count gives to shorter grams, from how many grams were seen once and twice."""
    return once / (once + 2 * twice) if once and twice else 0.5


def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    """Look up in a sorted array."""
    if not len(keys):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def fit_models(texts: DataFrame) -> dict[str, CharModel]:
    """One model per class of ``class, text``."""
    counts = count_grams(texts).persist()
    try:
        seen = counts.groupBy("class").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()
        kept = _by_class(counts)
        totals = _by_class(counts.groupBy("class", F.shiftrightunsigned("gram", 16).alias("gram")).agg(F.sum("n").alias("n")))
        shorter = _by_class(counts.groupBy("class", F.col("gram").bitwiseAND(F.lit(2**48 - 1)).alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    finally:
        counts.unpersist()
    alphabet = len(np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(keys & np.uint64(0xFFFF)) for keys, _ in shorter.values())]))) + 1
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return {r["class"]: CharModel.fit(kept.get(r["class"], none), totals[r["class"]], shorter[r["class"]], discount_of(r["once"], r["twice"]), alphabet) for r in sorted(seen)}


def _by_class(table: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Sorted grams of each class of ``class, gram, n``, and their numbers."""
    out = {}
    for name, own in table.toPandas().groupby("class"):
        keys, n = own["gram"].to_numpy().astype(np.int64).view(np.uint64), own["n"].to_numpy().astype(np.int64)
        order = np.argsort(keys)
        out[str(name)] = keys[order], n[order]
    return out
