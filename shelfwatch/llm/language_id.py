"""Language identification by character models.

Each language has an interpolated Kneser-Ney character model, trained on all texts
whose language is known. A text goes to the language under which its characters have
the lowest mean cross-entropy. Probabilities are sharpened by a temperature, and a
text is rejected (``accepted`` false) when its cross-entropy lies beyond what texts of
the chosen language show; both are calibrated on a sample of each language's training rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .char_models import CharModel, fit_models, grams_of

UNKNOWN = "und"


@dataclass
class LanguageModels:
    models: dict[str, CharModel]
    temperature: float = 20.0
    limits: dict[str, float] = field(default_factory=dict)
    lexicon: ta.Lexicon | None = None

    def describe(self, words: list[bytes]) -> np.ndarray:
        """For each word: letters, characters, and bits of surprise in each language.
        Words without a letter count for nothing."""
        grams, word, letters = grams_of(words)
        out = np.zeros((len(words), 2 + len(self.models)))
        out[:, 0], out[:, 1] = letters, np.bincount(word, minlength=len(words))
        for k, model in enumerate(self.models.values(), start=2):
            out[:, k] = np.bincount(word, -model.log_probability(grams), len(words))
        return out * (letters > 0)[:, None]

    def surprise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Letters of each text, and its mean cross-entropy in each language."""
        self.lexicon = self.lexicon or ta.Lexicon(self.describe)
        words = ta.words_of(texts)
        described = self.lexicon.look_up(words, ta.span_hashes(words.data, words.starts, words.ends))
        sums = ta.sums_by_row(described, words.rows, len(texts))
        return sums[:, 0], sums[:, 2:] / np.maximum(sums[:, 1:2], 1)

    def probabilities(self, surprise: np.ndarray) -> np.ndarray:
        odds = np.exp(-self.temperature * (surprise - surprise.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def train_language_models(texts: DataFrame, id_column: str = "doc_id", calibration_rows: int = 2000) -> LanguageModels:
    """Learn from rows of (id, ``lang``, ``text``); rows without a language or text are ignored.

    Counts cover every row. The sample for temperature and rejection limits has
    about ``calibration_rows`` rows, equally many of each language, or all of a rare one;
    the hash of the id decides.
    """
    known = texts.select(F.col(id_column).alias("id"), F.col("lang").cast("string").alias("class"), F.col("text").cast("string").alias("text")).filter("class is not null")
    fitted = LanguageModels(fit_models(known.select("class", "text")))
    if not fitted.models:
        return fitted
    shared = texts.sparkSession.sparkContext.broadcast(fitted)
    width = len(fitted.models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                letters, surprise = shared.value.surprise(part.column("text"))
                rows = pa.array([[n, *x] for n, x in zip(letters.tolist(), surprise.tolist(), strict=True)], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("class"), rows], ["class", "found"])

    sizes = known.filter("text is not null").groupBy("class").agg(F.count(F.lit(1)).alias("size"))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.filter("text is not null").join(F.broadcast(sizes), "class").filter(place * F.col("size") < max(calibration_rows / width, 20))
    rows = chosen.select("class", "text").mapInArrow(measure, "class string, found array<double>").collect()
    names = list(fitted.models)
    rows = [r for r in rows if r["found"][0] > 0 and r["class"] in fitted.models]
    if rows:
        surprise = np.array([r["found"][1:] for r in rows]).reshape(-1, width)
        truth = np.array([names.index(r["class"]) for r in rows])
        own = surprise[np.arange(len(rows)), truth]

        def loss(temperature: float) -> float:
            p = LanguageModels(fitted.models, temperature).probabilities(surprise)[np.arange(len(rows)), truth]
            return -np.log(np.maximum(p, 1e-9)).mean()

        fitted.temperature = min((2.0**k for k in range(8)), key=loss)
        fitted.limits = {n: float(np.quantile(own[truth == k], 0.99) * 1.25) for k, n in enumerate(names) if (truth == k).any()}
    return fitted


def identify_languages(documents: DataFrame, models: LanguageModels, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``lang_pred``, ``score`` (probability of that
    language, 0 for ``und``), ``cross_entropy`` and ``accepted``.

    A NULL text, or one without any letter, is ``und``; so is every text if no
    language was learned. Ties go to the language first in alphabetical order.
    """
    names = [*models.models, UNKNOWN]
    limits = np.array([models.limits.get(n, np.inf) for n in names[:-1]] + [-np.inf])
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                rows = len(part)
                if len(names) == 1:
                    best, score, least = np.zeros(rows, int), np.zeros(rows), np.zeros(rows)
                else:
                    letters, surprise = shared.value.surprise(part.column("text"))
                    best, least = surprise.argmin(axis=1), surprise.min(axis=1)
                    score = np.where(letters > 0, shared.value.probabilities(surprise).max(axis=1), 0.0)
                    best = np.where(letters > 0, best, len(names) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([names[k] for k in best], pa.string()), pa.array(score), pa.array(least), pa.array(least <= limits[best])],
                    ["id", "lang_pred", "score", "cross_entropy", "accepted"],
                )

    source = documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(identify, f"id {kind}, lang_pred string, score double, cross_entropy double, accepted boolean").withColumnRenamed("id", id_column)
