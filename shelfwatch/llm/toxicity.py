"""Toxicity of texts, seen through disguised spelling.

A word may be written with digits and signs for letters, with letters apart, with
signs in between or with letters drawn out. Such a word is a lattice: each character
stands for itself, for the letters it resembles, or for nothing. A Viterbi search with
a small beam restores the most likely word under a character model of the whole
corpus plus the cost of each disguise. Plain words are left alone.

The restored words are scored by their beginnings of four to eight characters and as a
whole; in scripts written without spaces, every run of two to four characters is such a
word. Features that labelled toxic documents share and others lack carry weight, with
a margin for small counts. A text's score is a calibrated logistic curve over its worst
word and the sum of its clearly toxic ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .char_models import END, START, CharModel, find, fit_models
from .line_quality import calibrate, logistic, sample_labelled

BEAM = 6
#: Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "aeiou",
}
LOOKS_LIKE, DROP_SIGN, DROP_REPEAT, DROP_DIGIT, KEEP_SIGN = 0.5, 0.3, 1.0, 8.0, 8.0
#: Signs around a word that stand for no letter; "!", "(" and "*" after a word are punctuation.
_EDGES = re.compile(r"^[^\w@$!|+(*#]+|[^\w@$|+#]+$|_+$")
_DISGUISED = re.compile(r"[^\W\d_][\W\d_]+[^\W\d_]|^[\W\d_]+[^\W\d_]|[^\W\d_][\W\d_]+$|(\w)\1\1")
_PREFIXES = (4, 5, 6, 7, 8)
#: Characters taken as one word where words are not parted by spaces.
_RUNS = (2, 3, 4)


def fragments_of(column: pa.Array) -> ta.Words:
    """Words, with three or more single characters in a row taken as one spaced-out word,
    and the short runs of characters in scripts without spaces."""
    words = ta.words_of(column)
    if not len(words.starts):
        return words
    characters = np.concatenate([[0], np.cumsum(words.data & 0xC0 != 0x80)])
    single = characters[words.ends] - characters[words.starts] == 1
    joins = np.concatenate([[False], single[1:] & single[:-1] & (words.rows[1:] == words.rows[:-1])])
    run = np.cumsum(~joins) - 1
    size = np.bincount(run)
    joins &= size[run] >= 3
    first = np.flatnonzero(~joins)
    last = np.append(first[1:], len(joins)) - 1
    starts, ends, rows = [words.starts[first]], [words.ends[last]], [words.rows[first]]
    at = ta.unspaced_characters(words.data)
    for n in _RUNS:
        begin = at[: max(len(at) - n + 1, 0)]
        begin = begin[at[n - 1 :] - begin == 3 * (n - 1)]
        starts.append(begin)
        ends.append(begin + 3 * n)
        rows.append(np.searchsorted(words.offsets, begin, side="right") - 1)
    order = np.argsort(np.concatenate(starts), kind="stable")
    return ta.Words(words.data, words.offsets, *(np.concatenate(x)[order] for x in (starts, ends, rows)))


def restore(words: list[str], model: CharModel) -> list[str]:
    """The most likely plain spelling of each disguised word."""
    if not words:
        return []
    kinds = sorted({c for w in words for c in w})
    place = {c: k for k, c in enumerate(kinds)}
    options = [[(c, 0.0)] if c.isalpha() else [*((x, LOOKS_LIKE) for x in LOOKALIKES.get(c, "")), (c, KEEP_SIGN), ("", DROP_DIGIT if c.isdigit() else DROP_SIGN)] for c in kinds]
    width = max(map(len, options)) + 1
    emit, cost = np.zeros((len(kinds) + 1, width), np.uint64), np.full((len(kinds) + 1, width), np.inf)
    for k, own in enumerate(options):
        for j, (x, price) in enumerate(own):
            emit[k, j], cost[k, j] = min(ord(x), 0xFFFF) if x else 0, price
    lengths = np.array([len(w) for w in words])
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max())
    text = np.full((len(words), longest), len(kinds))
    for row, k in enumerate(order):
        text[row, : lengths[k]] = [place[c] for c in words[k]]
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    low = np.uint64(2**48 - 1)
    context = np.full((len(words), BEAM), START << 32 | START << 16 | START, np.uint64)
    score = np.full((len(words), BEAM), -np.inf)
    score[:, 0] = 0
    back, said = np.zeros((longest, len(words), BEAM), np.int8), np.zeros((longest, len(words), BEAM), np.uint32)
    for t, n in enumerate(active):
        now = text[:n, t]
        out, price = emit[now].copy(), cost[now].copy()
        if t:
            price[text[:n, t - 1] == now, -1] = DROP_REPEAT
        keys = context[:n, :, None] << np.uint64(16) | out[:, None, :]
        silent = out[:, None, :] == 0
        fluent = np.where(silent, 0, model.log_probability(keys.ravel()).reshape(keys.shape))
        total = (score[:n, :, None] + fluent - price[:, None, :]).reshape(n, -1)
        best = np.argsort(-total, axis=1, kind="stable")[:, :BEAM]
        score[:n] = np.take_along_axis(total, best, axis=1)
        source, choice = best // width, best % width
        old, new = np.take_along_axis(context[:n], source, axis=1), np.take_along_axis(out, choice, axis=1)
        context[:n] = np.where(new == 0, old, (old << np.uint64(16) | new) & low)
        back[t, :n], said[t, :n] = source, new
    ends = (context << np.uint64(16) | np.uint64(END)).ravel()
    at = (score + model.log_probability(ends).reshape(score.shape)).argmax(axis=1)
    letters = np.zeros((len(words), longest), np.uint32)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        letters[:n, t] = said[t, np.arange(n), at[:n]]
        at[:n] = back[t, np.arange(n), at[:n]]
    restored = [""] * len(words)
    for row, k in enumerate(order):
        restored[k] = "".join(map(chr, letters[row][letters[row] > 0]))
    return restored


def plain_words(fragments: list[bytes], model: CharModel) -> list[str]:
    """Lower-case words without outer signs, disguised ones restored."""
    words = [_EDGES.sub("", f.decode("utf-8", "replace").lower()) for f in fragments]
    hidden = [k for k, w in enumerate(words) if _DISGUISED.search(w)]
    hidden.sort(key=lambda k: len(words[k]))
    at = 0
    while at < len(hidden):  # bounded work space: few long words or many short ones at once
        size = 1
        while at + size < len(hidden) and (size + 1) * len(words[hidden[at + size]]) <= 50_000:
            size += 1
        group = hidden[at : at + size]
        for k, word in zip(group, restore([words[k] for k in group], model), strict=True):
            words[k] = word
        at += size
    return words


def features_of(words: list[str]) -> np.ndarray:
    """Hashes of each word's beginnings and of the whole word; 0 where it is too short."""
    sizes = np.array([len(w) for w in words], int)
    text = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
    at = (np.cumsum(sizes) - sizes)[:, None] + np.arange(_PREFIXES[-1])
    inside = np.arange(_PREFIXES[-1]) < sizes[:, None]
    points = np.where(inside, text[np.minimum(at, max(len(text) - 1, 0))] if len(text) else 0, 0).astype(np.uint64)
    state, out = np.zeros(len(words), np.uint64), np.zeros((len(words), len(_PREFIXES) + 1), np.uint32)
    for n in range(_PREFIXES[-1]):
        state = ta.mix(state * np.uint64(31) + points[:, n] + np.uint64(1))
        if n + 1 in _PREFIXES:
            out[:, _PREFIXES.index(n + 1)] = np.where(sizes > n, (state >> np.uint64(32)) | np.uint64(1), 0)
    whole = ta.span_hashes(text.view(np.uint8), 4 * (np.cumsum(sizes) - sizes), 4 * np.cumsum(sizes))
    out[:, -1] = np.where(sizes > 0, (whole >> np.uint64(32)) | np.uint64(1), 0)
    return out


def weight_of(toxic: np.ndarray, clean: np.ndarray, ratio: float) -> np.ndarray:
    """Log odds of a feature's document counts less a margin; ``ratio``: toxic to clean documents."""
    a, b = np.maximum(toxic, 0) + 0.5, np.maximum(clean, 0) + 0.5
    return np.log(a / b / ratio) - 1.5 * np.sqrt(1 / a + 1 / b)


@dataclass
class ToxicityModel:
    characters: CharModel
    keys: np.ndarray
    weights: np.ndarray
    curve: np.ndarray
    lexicon: ta.Lexicon | None = None

    def describe(self, fragments: list[bytes]) -> np.ndarray:
        words, owner = plain_words(fragments, self.characters), np.arange(len(fragments))
        # single letters may precede a spaced-out word, so it may start at any letter
        spaced = [(w[n:], k) for k, w in enumerate(words) if b" " in fragments[k] for n in range(1, len(w) - 2)]
        found = features_of(words + [w for w, _ in spaced])
        weights = find(self.keys, self.weights, found.ravel(), 0.0).reshape(found.shape).max(axis=1, initial=0.0)
        worst = np.zeros(len(fragments))
        np.maximum.at(worst, np.concatenate([owner, np.array([k for _, k in spaced], int)]), weights)
        return worst

    def score(self, column: pa.Array) -> np.ndarray:
        self.lexicon = self.lexicon or ta.Lexicon(self.describe)
        words = fragments_of(column)
        hashes = ta.span_hashes(words.data, words.starts, words.ends)
        weights = self.lexicon.look_up(words, hashes)
        marked = np.flatnonzero(weights > 0)
        marked = marked[~pd.DataFrame({"row": words.rows[marked], "word": hashes[marked]}).duplicated().to_numpy()]
        return logistic(evidence(weights[marked], words.rows[marked], len(column)) @ self.curve)


def evidence(weights: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """For each text, from its different words: the worst, the clear ones together, and 1."""
    worst = np.zeros(count)
    np.maximum.at(worst, rows, weights)
    clear = np.bincount(rows, np.maximum(weights - 1, 0), count)
    return np.stack([worst, np.log1p(clear), np.ones(count)], axis=1)


def train_toxicity(texts: DataFrame, labels: DataFrame, id_column: str = "doc_id", toxic_rows: int = 1500, clean_rows: int = 4500) -> ToxicityModel:
    """Learn from rows of (id, ``text``) and (id, ``label``; 1 is toxic).

    The character model counts every text. Of the labelled documents, at most
    ``toxic_rows`` and ``clean_rows`` are used; Spark adds up their features, and only those
    of toxic documents reach the driver. Without toxic or clean labels no word
    has weight and every text gets the same score.
    """
    spark = texts.sparkSession
    models = fit_models(texts.select(F.lit("any").alias("class"), F.col("text")))
    characters = models.get("any") or CharModel(1.0)
    shared = spark.sparkContext.broadcast(characters)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def describe(fragments: list[bytes]) -> np.ndarray:
            return features_of(plain_words(fragments, shared.value))

        lexicon = ta.Lexicon(describe)
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                words = fragments_of(part.column("text"))
                found = lexicon.look_up(words, ta.span_hashes(words.data, words.starts, words.ends))
                at = np.searchsorted(words.rows, np.arange(len(part) + 1))
                own = [np.unique(found[a:b], axis=0).astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(own, pa.binary())], ["label", "features"])

    sample = sample_labelled(texts, labels.filter("label = 1"), toxic_rows, id_column).unionByName(sample_labelled(texts, labels.filter("label = 0"), clean_rows, id_column))
    read_sample = sample.mapInArrow(read, "label int, features binary").persist()
    try:
        return _learn(read_sample, labels, characters)
    finally:
        read_sample.unpersist()


def _features_in(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels of the documents, and the document and features of each of their words."""
    found = [np.frombuffer(x, "<u4").reshape(-1, len(_PREFIXES) + 1) for x in batch.column("features").to_pylist()]
    features = np.concatenate([np.zeros((0, len(_PREFIXES) + 1), "<u4"), *found])
    return batch.column("label").to_numpy(), np.repeat(np.arange(len(found)), [len(x) for x in found]), features


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents with each feature, batch by batch."""
    for batch in batches:
        truth, row, features = _features_in(batch)
        pairs = np.unique(row[:, None].astype(np.int64) << 32 | features)  # a feature counts once in a document
        keys, index = np.unique(pairs & 0xFFFFFFFF, return_inverse=True)
        toxic = np.bincount(index, truth[pairs >> 32], len(keys)).astype(np.int64)
        clean = np.bincount(index, minlength=len(keys)) - toxic
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(toxic), pa.array(clean)], ["feature", "toxic", "clean"])


def _learn(sample: DataFrame, labels: DataFrame, characters: CharModel) -> ToxicityModel:
    """Weights and curve from ``label, features`` of the sampled documents."""
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(size) < 2:
        return ToxicityModel(characters, np.zeros(0, np.uint32), np.zeros(0), np.array([0.0, 0.0, -2.0]))
    ratio = size[1] / size[0]
    counts = sample.mapInArrow(count_features, "feature long, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    table = counts.filter("toxic > 0 and feature > 0").toPandas().sort_values("feature")
    keys, toxic, clean = (table[c].to_numpy().astype(np.int64) for c in ("feature", "toxic", "clean"))
    shared = sample.sparkSession.sparkContext.broadcast((keys, toxic, clean))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, toxic, clean = shared.value
        for batch in batches:
            truth, row, features = _features_in(batch)
            # each document is judged by the counts of the others
            own = truth[row][:, None]
            a = find(keys, toxic, features.ravel(), 0).reshape(features.shape) - own
            b = find(keys, clean, features.ravel(), 0).reshape(features.shape) - (1 - own)
            others = np.where(a > 0, weight_of(a, b, ratio), 0.0).max(axis=1, initial=0.0)
            found = evidence(others, row, len(truth))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found[:, 0]), pa.array(found[:, 1])], ["label", "worst", "clear"])

    judged = sample.mapInArrow(judge, "label int, worst double, clear double").toPandas()
    truth = judged["label"].to_numpy()
    share = {r["label"]: r["count"] for r in labels.filter("label in (0, 1)").groupBy("label").count().collect()}
    prior = share[1] / share[0] / ratio
    design = np.column_stack([judged["worst"], judged["clear"], np.ones(len(judged))])
    curve = calibrate(design, truth, np.where(truth == 1, prior, 1.0))
    weights = weight_of(toxic, clean, ratio)
    return ToxicityModel(characters, keys[weights > 0].astype(np.uint32), weights[weights > 0], curve)


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``score`` (0 to 1, higher is more toxic).

    NULL and empty texts score as texts without any toxic word. Very long texts are
    read whole; repeated rows get equal scores; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(shared.value.score(part.column("text")))], ["id", "score"])

    source = documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))
    return source.mapInArrow(score, f"id {source.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)
