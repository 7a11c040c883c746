"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's own features (shouting, symbols, repeated words,
length, ...) and those of its neighbours score the two labels, and a transition table
ties neighbouring labels together. Forward-backward gives each line's probability of
being good; a document's quality is their mean weighted by line length, put through a
calibrated logistic curve.

The field is fitted by gradient ascent on a bounded sample of labelled documents, of
which each line takes its document's label. Scoring reads every line of every text;
the chains of a run of texts advance together, one line at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SYMBOL = ~_LETTER & ~_DIGIT
_SYMBOL[[*range(9, 14), *b" .,;:?'\"()-"]] = False
_STOP = np.zeros(256, bool)
_STOP[[*b".!?:\""]] = True

#: Own features, of which NEIGHBOURS are also taken from the lines before and after.
FEATURES = ["bias", "upper", "symbols", "digits", "repeat_1", "repeat_2_4", "word_length", "log_length", "ends_in_stop", "few_words"]
NEIGHBOURS = slice(1, 6)
WIDTH = len(FEATURES) + 2 * 5
#: Lines of one chain while learning.
CHAIN = 100


@dataclass
class Lines:
    """Features and lengths of lines, and the number of lines of each document."""

    features: np.ndarray
    weights: np.ndarray
    counts: np.ndarray


def read_lines(column: pa.Array) -> Lines:
    """All lines of the texts; an empty or NULL text is one empty line."""
    words = ta.words_of(column)
    data = words.data
    stops = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], stops[:-1] + 1]) if len(stops) else stops
    size = np.maximum(stops - starts, 0)
    row = np.searchsorted(words.offsets, starts, side="right") - 1

    def share(kind: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        return (total[stops] - total[starts]) / np.maximum(of, 1)

    letters = share(_LETTER, np.ones(1))
    line = np.searchsorted(stops, words.starts)
    hashes = ta.span_hashes(data, words.starts, words.ends, lower=True)
    count = np.bincount(line, minlength=len(stops))

    def repeats(back: int) -> np.ndarray:
        same = (hashes[back:] == hashes[:-back]) & (line[back:] == line[:-back])
        return np.bincount(line[back:], same, len(stops)) / np.maximum(count, 1)

    own = np.stack(
        [
            np.ones(len(stops)), share(_UPPER, letters), np.minimum(1, 5 * share(_SYMBOL, size)), share(_DIGIT, size), repeats(1),
            np.minimum(1, repeats(2) + repeats(3) + repeats(4)), np.minimum(3, letters / np.maximum(count, 1) / 10),
            np.log1p(size) / 10, _STOP[data[np.maximum(stops - 1, 0)]] * (size > 0), count < 4,
        ],
        axis=1,
    ) if len(stops) else np.zeros((0, len(FEATURES)))
    before, after = np.zeros((len(own), 5)), np.zeros((len(own), 5))
    together = row[1:] == row[:-1]
    before[1:][together], after[:-1][together] = own[:-1, NEIGHBOURS][together], own[1:, NEIGHBOURS][together]
    return Lines(np.concatenate([own, before, after], axis=1), size + 1.0, np.bincount(row, minlength=len(column)))


@dataclass
class LineField:
    """Weights of the features for "good", and the transition table's logarithm."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected label pairs (2 x 2)."""
        lift = np.clip(lines.features @ self.weights, -30, 30)
        local = np.stack([np.ones(len(lift)), np.exp(lift)], axis=1)
        local /= local.sum(axis=1, keepdims=True)
        step = np.exp(self.transitions)
        order = np.argsort(-lines.counts, kind="stable")
        first = (np.cumsum(lines.counts) - lines.counts)[order]
        active = np.searchsorted(-lines.counts[order], -np.arange(int(lines.counts.max(initial=0))), side="left")
        forward, backward, pairs = local.copy(), np.ones_like(local), np.zeros((2, 2))
        for t, k in enumerate(active[1:], start=1):
            at = first[:k] + t
            x = (forward[at - 1] @ step) * local[at]
            forward[at] = x / x.sum(axis=1, keepdims=True)
        for t in range(len(active) - 1, 0, -1):
            at = first[: active[t]] + t
            ahead = local[at] * backward[at]
            x = ahead @ step.T
            both = forward[at - 1][:, :, None] * step * ahead[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[at - 1] = x / x.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs

    def quality(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean of the lines' probabilities, calibrated."""
        good, _ = self.marginals(lines)
        row = np.repeat(np.arange(len(lines.counts)), lines.counts)
        mean = np.bincount(row, good * lines.weights, len(lines.counts)) / np.bincount(row, lines.weights, len(lines.counts))
        return logistic(self.slope * log_odds(mean) + self.offset)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def calibrate(design: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, penalty: float = 1e-2) -> np.ndarray:
    """Coefficients of a logistic curve through the labels, by Newton steps."""
    w = np.ones(len(design)) if weights is None else weights
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        p = logistic(design @ beta)
        slope = design.T @ (w * (labels - p)) - penalty * beta
        bend = (design * (w * p * (1 - p))[:, None]).T @ design + (penalty + 1e-6) * np.eye(len(beta))
        beta += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return beta


def fit_field(lines: Lines, labels: np.ndarray, steps: int = 200, penalty: float = 1e-5) -> LineField:
    """Maximise the labels' conditional likelihood by gradient ascent with momentum scaling.

    Long documents are learned from in chains of CHAIN lines; calibration sees them whole."""
    field = LineField(np.zeros(WIDTH), np.zeros((2, 2)))
    if not len(labels) or labels.min() == labels.max():
        field.offset = 0.0 if not len(labels) else 4.0 * (2 * float(labels[0]) - 1)
        field.slope = 0.0
        return field
    truth = np.repeat(labels, lines.counts).astype(float)
    chains = np.maximum(-(-lines.counts // CHAIN), 1)
    lengths = np.full(int(chains.sum()), CHAIN)
    lengths[np.cumsum(chains) - 1] = lines.counts - (chains - 1) * CHAIN
    parted, kind = Lines(lines.features, lines.weights, lengths), np.repeat(labels, chains)
    inner = np.maximum(lengths - 1, 0)
    seen = np.diag([inner[kind == 0].sum(), inner[kind == 1].sum()]).astype(float)
    scale = 1 / len(truth)
    mean, spread = np.zeros(WIDTH + 4), np.zeros(WIDTH + 4)
    for n in range(1, steps + 1):
        good, pairs = field.marginals(parted)
        slope = np.concatenate([lines.features.T @ (truth - good), (seen - pairs).ravel()]) * scale
        slope -= penalty * np.concatenate([field.weights, 10 * field.transitions.ravel()])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.15 * (mean / (1 - 0.9**n)) / (np.sqrt(spread / (1 - 0.99**n)) + 1e-8)
        field.weights += move[:WIDTH]
        field.transitions += move[WIDTH:].reshape(2, 2)
    raw = log_odds(field.quality(lines))
    field.slope, field.offset = map(float, calibrate(np.stack([raw, np.ones(len(raw))], axis=1), labels))
    return field


def sample_labelled(texts: DataFrame, labels: DataFrame, rows: int, id_column: str) -> DataFrame:
    """``label, text`` of at most ``rows`` labelled documents: those with the smallest id hash.

    The sample is chosen from the narrow label table, so only chosen texts move."""
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col("label").cast("int").alias("label")).dropna()
        .orderBy(F.xxhash64("id"), "id", "label").limit(rows)
    )
    return texts.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "id").select("label", "text")


def train_quality(texts: DataFrame, labels: DataFrame, id_column: str = "doc_id", sample_rows: int = 4000) -> LineField:
    """Fit on rows of (id, ``text``) and (id, ``label``; 1 is good).

    At most ``sample_rows`` documents are used, with all their lines. Without labels, or with labels of one kind only, every text gets one score.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                lines = read_lines(part.column("text"))
                ends = np.cumsum(lines.counts)
                own = [np.concatenate([lines.features[e - c : e], lines.weights[e - c : e, None]], axis=1).astype("<f4").tobytes() for e, c in zip(ends, lines.counts, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(own, pa.binary())], ["label", "lines"])

    rows = sample_labelled(texts, labels, sample_rows, id_column).mapInArrow(read, "label int, lines binary").collect()
    found = [np.frombuffer(bytes(r["lines"]), "<f4").reshape(-1, WIDTH + 1) for r in rows]
    flat = np.concatenate(found).astype(float) if found else np.zeros((0, WIDTH + 1))
    return fit_field(Lines(flat[:, :-1], flat[:, -1], np.array([len(x) for x in found], int)), np.array([r["label"] for r in rows], int))


def score_quality(documents: DataFrame, field: LineField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``score`` (0 to 1, higher is better) and ``lines``.

    NULL and empty texts are scored as one empty line. Very long texts are read whole.
    Repeated rows get equal scores; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                lines = read_lines(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(shared.value.quality(lines)), pa.array(lines.counts.astype(np.int64))], ["id", "score", "lines"])

    source = documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))
    return source.mapInArrow(score, f"id {source.schema['id'].dataType.simpleString()}, score double, lines long").withColumnRenamed("id", id_column)
