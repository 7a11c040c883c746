"""Removal of lines that repeat an earlier line of the corpus, exactly or up to one word.

Lines are compared as sequences of words with an edit bound of one word replaced, added
or left out, by deletion neighbourhoods:

1. Equal lines become one, with its earliest place.
2. If two lines differ in one word, they share the words before their middle or those
   after it. Lines that share neither with any other line need no further look.
3. For the others, each word in turn is left out, and the hash of what remains is a key.
   Equal remains with the gap at the same place differ in that word only; remains that
   equal another whole line differ by an added word. So equal keys prove the bound, and
   each group of equal keys needs only its earliest line.

A line goes if an earlier line lies within the bound. Exact repeats go at any length.
In scripts written without spaces, each character counts as a word. Lines under
``least_words`` words say too little for one changed word to be a copy, so steps 2 and 3
leave them out. Blank lines part paragraphs and stay. Groups of any size
are handled by aggregates; no pairs are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta


#: What a key stands for: a line with a gap, a whole line, or a line closed up over its gap.
REPLACED, WHOLE, LEFT_OUT = 0, 1, 2


def word_sums(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix sums of position-weighted word hashes, with the powers to shift them."""
    power, inverse = ta.powers(len(hashes) + 2)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[: len(hashes)], dtype=np.uint64)]), power, inverse


def words_or_characters(column: pa.Array) -> ta.Words:
    """Words of the texts; in scripts written without spaces each character is one."""
    words = ta.words_of(column)
    alone = ta.unspaced_characters(words.data)
    if not len(alone):
        return words
    cuts = np.concatenate([alone, alone + 3])
    inside = np.searchsorted(words.starts, cuts, side="right") - 1
    starts = np.union1d(words.starts, cuts[cuts < words.ends[inside]])
    ends = np.minimum(words.ends[np.searchsorted(words.starts, starts, side="right") - 1], np.append(starts[1:], len(words.data)))
    return ta.Words(words.data, words.offsets, starts, ends, np.searchsorted(words.offsets, starts, side="right") - 1)


def lines_in(column: pa.Array, least_words: int) -> tuple[ta.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words with lower-cased hashes, and of each line of enough words: row, number, first and last word."""
    words = words_or_characters(column)
    stops = np.flatnonzero(words.data == 10)
    line = np.searchsorted(stops, words.starts)
    first = np.searchsorted(line, np.arange(len(stops)))
    last = np.searchsorted(line, np.arange(len(stops)), side="right")
    row = np.searchsorted(words.offsets, stops, side="right") - 1
    number = np.arange(len(stops)) - np.searchsorted(row, row)
    kept = last - first >= least_words
    return words, row[kept], number[kept], first[kept], last[kept]


def _hash(*parts: np.ndarray | int) -> np.ndarray:
    state = np.zeros(1, np.uint64)
    for part in parts:
        state = ta.mix(state * np.uint64(31) + np.asarray(part).astype(np.uint64))
    return state


def _whole(sums: np.ndarray, inverse: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (sums[b] - sums[a]) * inverse[a]


def describe_lines(least_words: int):
    """Each line's place, hash and, from ``least_words`` words on, the four keys of its halves."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                words, row, number, a, b = lines_in(part.column("text"), 1)
                sums, _, inverse = word_sums(ta.span_hashes(words.data, words.starts, words.ends, lower=True))
                n, halves = b - a, []
                long = n >= least_words
                start, end = a[long], b[long]
                for size in (n[long], n[long] - 1):  # as the shorter line of a pair, and as the longer
                    middle = size // 2
                    halves.append(_hash(1, size, _whole(sums, inverse, start, start + middle)))
                    halves.append(_hash(2, size, _whole(sums, inverse, end - (size - middle), end)))
                offsets = np.concatenate([[0], np.cumsum(4 * long)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.stack(halves, axis=1).ravel().view(np.int64)))
                line = _hash(n, _whole(sums, inverse, a, b)).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), pa.array(number), pa.array(line), pa.array(n), lists], ["id", "number", "line", "words", "halves"])

    return describe


def deletion_keys(least_words: int):
    """Keys of the lines in ``numbers`` without each of their words. Those also in
    ``added`` may differ from another line by an added word and give further keys."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.sliced(batch.select(["id", "text", "numbers", "added"]).filter(batch.column("numbers").is_valid()), "text"):
                words, row, number, a, b = lines_in(part.column("text"), least_words)
                line = row << 32 | number
                kept = np.isin(line, _listed(part.column("numbers")))
                line, row, number, a, b = line[kept], row[kept], number[kept], a[kept], b[kept]
                sums, power, inverse = word_sums(ta.span_hashes(words.data, words.starts, words.ends, lower=True))
                n = b - a
                owner = np.repeat(np.arange(len(a)), n)
                gap = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
                start, end = a[owner], b[owner]
                rest = _whole(sums, inverse, start, start + gap) + _whole(sums, inverse, start + gap + 1, end) * power[gap]
                added = np.isin(line, _listed(part.column("added")))
                lines, remains = np.flatnonzero(added), np.flatnonzero(added[owner])
                keys = [_hash(4, n[owner], gap, rest), _hash(3, n[lines], _whole(sums, inverse, a[lines], b[lines])), _hash(3, n[owner[remains]] - 1, rest[remains])]
                owners = np.concatenate([owner, lines, owner[remains]])
                kind = np.repeat(np.array([REPLACED, WHOLE, LEFT_OUT], np.int32), [len(owner), len(lines), len(remains)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row[owners])), pa.array(number[owners]), pa.array(np.concatenate(keys).view(np.int64)), pa.array(kind)], ["id", "number", "key", "kind"]
                )

    return emit


def _listed(numbers: pa.Array) -> np.ndarray:
    """Row and line number of each number listed."""
    return np.repeat(np.arange(len(numbers)), np.diff(numbers.offsets.to_numpy())) << 32 | numbers.flatten().to_numpy()


def drop_numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, numbers in zip(batch.column("text").to_pylist(), batch.column("numbers").to_pylist(), strict=True):
            if numbers:
                gone = set(numbers)
                text = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
            texts.append(text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string()))


def drop_repeated_lines(documents: DataFrame, least_words: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without lines that repeat an earlier one, and ``removed_lines``.

    Earlier means a smaller id, or the same document further up. All rows and columns
    stay; a text may end up empty. NULL texts, empty texts and blank lines are left as
    they are; lines under ``least_words`` words go only as exact repeats. A-Z count as a-z and
    runs of white space as one. Very long texts are read whole; an empty table gives an empty
    result. Ids are whole numbers; rows with a repeated id are taken for one document and lose the same line numbers. A
    column named ``removed_lines`` is replaced.
    """
    texts = documents.select(documents[id_column].cast("long").alias("id"), documents[text_column].cast("string").alias("text")).filter("text is not null")
    lines = texts.mapInArrow(describe_lines(least_words), "id long, number long, line long, words long, halves array<long>")
    place = F.struct("id", "number")
    # words and halves follow from the line, so any row's will do
    distinct = lines.groupBy("line").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("uses"), F.first("words").alias("words"), F.first("halves").alias("halves"))
    heads = distinct.select("line", "first.*", "words", "halves")
    halves = heads.select("id", "number", "words", F.explode("halves").alias("half"))
    alike = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n"), (F.min("words") < F.max("words")).alias("added")).filter("n > 1")
    met = halves.join(alike, "half")
    asked = met.groupBy("id").agg(F.collect_set("number").alias("numbers"), F.collect_set(F.when(F.col("added"), F.col("number"))).alias("added"))

    others = [c for c in documents.columns if c not in (text_column, "removed_lines")]
    # both joins below read these same columns, so Spark shuffles the texts once
    rows = documents.select(F.struct(*others).alias("row"), documents[id_column].cast("long").alias("id"), documents[text_column].cast("string").alias("text"))
    keys = rows.join(asked, "id", "left").mapInArrow(deletion_keys(least_words), "id long, number long, key long, kind int")
    earliest = keys.groupBy("key").agg(F.min(place).alias("first"), F.min(F.when(F.col("kind") == WHOLE, place)).alias("shorter"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # a line closed up over its gap proves something only against a whole line
    lower = F.when(F.col("kind") == LEFT_OUT, F.col("shorter")).otherwise(F.col("first"))
    near = keys.join(earliest, "key").filter(lower < place).select("id", "number").distinct()
    # near-copies are found among first places alone: later places of a line go as its repeats
    # Joined by line and words, though words follow from the line: a join by the line alone would
    # keep the aggregate's partitions, and adaptive execution could not split a very common line.
    repeats = lines.select("id", "number", "line", "words").join(distinct.filter("uses > 1").select("line", "words", "first"), ["line", "words"]).filter(F.col("first") < place)
    gone = repeats.select("id", "number").unionByName(near).groupBy("id").agg(F.collect_set("number").alias("numbers"))
    marked = rows.join(gone, "id", "left")
    cleaned = marked.mapInArrow(drop_numbered, marked.schema)
    columns = [F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in documents.columns if c != "removed_lines"]
    return cleaned.select(*columns, F.coalesce(F.size("numbers"), F.lit(0)).alias("removed_lines"))
