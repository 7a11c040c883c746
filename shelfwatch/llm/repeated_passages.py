"""Removal of passages that occur elsewhere, byte for byte, by prefix-free parsing.

A byte goes if some LENGTH bytes around it also start anywhere else in the corpus, the same
text included. Suffix arrays over all texts would find this, but such corpora repeat
themselves, so the arrays are built over what is different in them:

1. A rolling hash of GRAM bytes runs over each text. The smallest hash in every LENGTH
   bytes is a trigger, so equal passages have equal triggers at equal places. Neighbouring
   positions with one trigger form a phrase. It reaches LENGTH bytes past its last
   position, that is, over the part of the parse that can still matter.
2. The phrases are grouped by trigger and content. Content that occurs twice is repeated
   at every position. A trigger with a single phrase is not repeated at all.
3. What is left are different phrases around one trigger: the dictionary. Each task sorts
   the suffixes of its share into corpus order; neighbours that agree in LENGTH bytes are
   repeated. Phrases of a trigger with more than CROWD of them don't fit one task. Their
   positions are dealt out by fingerprints of their LENGTH bytes instead.

Phrases are compared by two independent 64-bit hashes. Only places and the dictionary are
shuffled, and the texts once or twice; long texts are read in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import text_arrays as ta
from .near_copies import stored

GRAM = 64
#: Most phrases around one trigger that are compared in one task.
CROWD = 2000
#: Bytes of dictionary sorted at once, unless one trigger has more.
SHARD_BYTES = 2_000_000

_BYTES = np.random.default_rng(200).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = "id long, mark int, start int, span int"


def overlapping(column: pa.Array, more: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``data, offsets, first byte``: texts with a closing newline each, a long one in parts
    that share ``more`` bytes with the next."""
    data, offsets = ta.joined(column)
    if len(column) > 1 or len(data) <= 2 * ta.SLICE_BYTES:
        yield data, offsets, 0
        return
    for start in range(0, len(data) - 1, ta.SLICE_BYTES):
        part = data[start : min(start + ta.SLICE_BYTES + more, len(data) - 1)]
        yield part, np.array([0, len(part) + 1]), start


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


class Fingerprints:
    """64-bit hashes of any span of some bytes, from one pass over them."""

    def __init__(self, data: np.ndarray) -> None:
        power, self.inverse = ta.powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * power[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ta.mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def phrases_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``row, start, span, trigger, content`` of each phrase; ``start`` counts in ``data``.

    ``span`` is the number of positions of the phrase; its content has length - 1 bytes more.
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64),) * 2
    prints = Fingerprints(data)
    count = len(data) - GRAM + 1
    grams = ta.mix((prints.sums[GRAM:] - prints.sums[:-GRAM]) * prints.inverse[:count])
    low = np.uint64(2**24 - 1)
    trigger = (smallest((grams & ~low) | np.arange(count, dtype=np.uint64), length - GRAM + 1) & low).astype(np.int64)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)[: len(trigger)]
    inside = np.arange(len(trigger)) + length < offsets[1:][row]
    change = np.flatnonzero((trigger[1:] != trigger[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])) + 1
    start, end = np.concatenate([[0], change]), np.concatenate([change, [len(trigger)]])
    kept = inside[start]
    start, end = start[kept], end[kept]
    content = ta.mix(prints.of(start, end + length - 1) + (end - start).astype(np.uint64))
    return row[start], start, end - start, grams[trigger[start]], content


def merged(row: np.ndarray, start: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join phrases that follow each other without a gap."""
    new = np.ones(len(start), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + span[:-1])
    at = np.flatnonzero(new)
    return row[at], start[at], np.add.reduceat(span, at) if len(at) else span


def parse(length: int):
    """All phrases as ``trigger, content, copies`` and place. Content that a slice of text holds
    again and again is sent once with two copies; its other places are known to repeat and sent as
    ranges with a key of their own, so a text of one character doesn't become a hot key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                ids, marks = part.column("id").to_numpy(), part.column("mark").to_numpy()
                for data, offsets, base in overlapping(part.column("text"), length - 1):
                    row, start, span, trigger, content = phrases_of(data, offsets, length)
                    _, codes, first = ta.distinct(content ^ ta.mix(trigger))
                    copies = np.minimum(np.bincount(codes), 2)
                    again = np.ones(len(row), bool)
                    again[first] = False
                    known = merged(row[again], start[again], span[again])
                    rows = np.concatenate([row[first], known[0]])
                    starts = np.concatenate([start[first], known[1]]) - offsets[rows] + base
                    own_key = ta.mix(starts[len(first) :].astype(np.uint64) + ta.mix(ids[known[0]].view(np.uint64)))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.concatenate([trigger[first], own_key]).view(np.int64)),
                            pa.array(np.concatenate([content[first], own_key]).view(np.int64)),
                            pa.array(np.concatenate([copies, np.full(len(known[0]), 2)]).astype(np.int32)),
                            pa.array(ids[rows]),
                            pa.array(marks[rows]),
                            pa.array(starts.astype(np.int32)),
                            pa.array(np.concatenate([span[first], known[2]]).astype(np.int32)),
                        ],
                        ["trigger", "content", "copies", "id", "mark", "start", "span"],
                    )

    return run


def asked_of(part: pa.RecordBatch) -> tuple[np.ndarray, pa.StructArray]:
    """Row of each element of the column ``places``, and the elements."""
    lists = part.column("places")
    return np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)), lists.flatten()


def gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Spans of bytes as a binary column."""
    ends = np.cumsum(sizes)
    index = np.arange(int(sizes.sum())) + np.repeat(starts - ends + sizes, sizes)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data[index])])


def read_dictionary(length: int):
    """The text of the phrases named in ``places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                data, offsets = ta.joined(part.column("text"))
                rows, places = asked_of(part)
                start, span = (places.field(n).to_numpy() for n in ("start", "span"))
                for a in range(0, len(rows), 10_000):
                    at = slice(a, a + 10_000)
                    text = gathered(data, offsets[rows[at]] + start[at], span[at] + (length - 1))
                    taken = pa.array(rows[at])
                    yield pa.RecordBatch.from_arrays(
                        [places.field("trigger")[at], part.column("id").take(taken), part.column("mark").take(taken), places.field("start")[at], places.field("open")[at], text],
                        ["trigger", "id", "mark", "start", "open", "phrase"],
                    )

    return run


def read_fingerprints(length: int):
    """Two hashes of the ``length`` bytes at each position of the phrases named in ``places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                data, offsets = ta.joined(part.column("text"))
                rows, places = asked_of(part)
                start, span = (places.field(n).to_numpy().astype(np.int64) for n in ("start", "span"))
                trigger = places.field("trigger").to_numpy()
                for a in range(0, len(rows), 1000):
                    at = slice(a, a + 1000)
                    sizes = span[at] + length - 1
                    ends = np.cumsum(sizes)
                    index = np.arange(int(ends[-1])) + np.repeat(offsets[rows[at]] + start[at] - ends + sizes, sizes)
                    prints = Fingerprints(data[index])
                    lead = np.arange(int(span[at].sum())) - np.repeat(np.cumsum(span[at]) - span[at], span[at])
                    own = np.repeat(np.arange(len(sizes)), span[at])
                    position = (ends - sizes)[own] + lead
                    taken = pa.array(rows[at][own])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(prints.of(position, position + length).view(np.int64)), pa.array(trigger[at][own]),
                            part.column("id").take(taken), part.column("mark").take(taken), pa.array(start[at][own].astype(np.int32)), pa.array(lead.astype(np.int32)),
                        ],
                        ["finger", "trigger", "id", "mark", "start", "lead"],
                    )

    return run


def corpus_order(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``data`` as far as ``length`` bytes decide, and each suffix's rank in it.

    Ranks by eight bytes come first; ranks by twice as many follow from pairs of ranks.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.zeros(len(data), np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k : k + len(data)]
    have = 8
    while True:
        order = np.argsort(keys)
        ranked = keys[order]
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]])).astype(np.uint64)
        if have >= length:
            return order, rank
        step = min(have, length - have)
        ahead = np.zeros(len(data), np.uint64)
        ahead[:-step] = rank[step:]
        keys, have = (rank << np.uint64(32)) | ahead, have + step


def repeated_positions(phrases: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each phrase whose ``length`` bytes occur again (-1: none)."""
    sizes = pc.binary_length(phrases).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(phrases.to_pylist()), np.uint8)
    order, rank = corpus_order(data, length)
    ends = np.cumsum(sizes)
    whole = np.arange(len(data)) + length <= np.repeat(ends, sizes)
    order = order[whole[order]]
    same = rank[order[1:]] == rank[order[:-1]]
    twice = np.zeros(len(order), bool)
    twice[1:] = same
    twice[:-1] |= same
    at = np.sort(order[twice])
    own = np.searchsorted(ends, at, side="right")
    first, last = np.full(len(sizes), -1), np.full(len(sizes), -1)
    lead = at - (ends - sizes)[own]
    first[own[::-1]], last[own] = lead[::-1], lead
    return first, last


def compare_dictionary(length: int):
    """Repeated ranges of the open phrases, from phrases sorted by trigger."""

    def compared(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        first, last = repeated_positions(table.column("phrase").combine_chunks(), length)
        kept = np.flatnonzero(table.column("open").to_numpy() & (first >= 0))
        start = table.column("start").to_numpy()[kept] + first[kept]
        return pa.RecordBatch.from_arrays(
            [pa.array(table.column("id").to_numpy()[kept]), pa.array(table.column("mark").to_numpy()[kept]), pa.array(start.astype(np.int32)), pa.array((last - first + 1)[kept].astype(np.int32))],
            ["id", "mark", "start", "span"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                if sum(b.column("phrase").nbytes for b in held) > SHARD_BYTES:
                    keys = batch.column("trigger").to_numpy()
                    cut = int(np.searchsorted(keys, held[-1].column("trigger")[-1].as_py(), side="right"))
                    if cut < len(keys):
                        yield compared([*held, batch.slice(0, cut)])
                        held, batch = [], batch.slice(cut)
                held.append(batch)
        if held:
            yield compared(held)

    return run


def cut_texts(length: int):
    """``kept`` bytes and removed ``spans`` of each text, from the repeated ranges in ``places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                kept, spans = [], []
                for text, places in zip(part.column("text"), part.column("places"), strict=True):
                    data, runs, at, pieces = text.as_buffer(), [], 0, []
                    if places.is_valid:
                        start, span = (places.values.field(n).to_numpy() for n in ("start", "span"))
                        order = np.argsort(start)
                        start, end = start[order], np.maximum.accumulate((start + span + length - 1)[order])
                        new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
                        runs = list(zip(start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist(), strict=True))
                    for a, b in runs:
                        pieces.append(data[at:a])
                        at = b
                    kept.append(b"".join([*pieces, data[at:]]))
                    spans.append([{"start": a, "end": b} for a, b in runs])
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array([len(t.as_buffer()) for t in part.column("text")], pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["key", "n_bytes", "kept", "spans"],
                )

    return run


def remove_repeated_passages(documents: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_bytes, kept, spans`` for every row.

    ``kept`` holds the UTF-8 bytes left after removing each byte covered by ``length``
    bytes that also start elsewhere; all copies go, the first too. ``spans`` lists the
    removed runs (start, end) in order. Cuts may fall inside a character. NULL counts as
    an empty text; texts shorter than ``length`` stay whole. Repeated rows and repeated ids
    are texts of their own. An empty table gives no rows. Other columns are not read.
    ``length`` must exceed GRAM and stay below GRAM + 2**16.
    """
    text = F.coalesce(documents[text_column].cast("string"), F.lit(""))
    key = documents[id_column].cast("long")
    # A repeated id is told apart by its text; equal texts of one id share their places.
    texts = documents.select(key.alias("key"), F.coalesce(key, F.xxhash64(text)).alias("id"), F.hash(text).alias("mark"), text.alias("text"))
    rows = texts.select("id", "mark", "text").mapInArrow(parse(length), f"trigger long, content long, copies int, {_PLACE}")

    by_trigger, by_content = Window.partitionBy("trigger"), Window.partitionBy("trigger", "content")
    # Dealt out by trigger once, for all three windows.
    grouped = (
        rows.repartition("trigger").withColumn("copies", F.sum("copies").over(by_content))
        .withColumn("first", F.row_number().over(by_content.orderBy("id", "mark", "start")) == 1)
        .withColumn("phrases", F.sum(F.col("first").cast("int")).over(by_trigger))
        .filter("copies > 1 or phrases > 1")
        .select("trigger", "id", "mark", "start", "span", "first", "phrases", (F.col("copies") == 1).alias("open"))
    )
    known = stored(grouped, "phrases")

    def with_texts(places: DataFrame, how: str) -> DataFrame:
        lists = places.groupBy("id", "mark").agg(F.collect_list(F.struct(*[c for c in places.columns if c not in ("id", "mark")])).alias("places"))
        return texts.join(lists, ["id", "mark"], how)

    asked = known.filter("first and phrases > 1").select("id", "mark", "trigger", "start", "span", "open", "phrases")
    few = with_texts(asked.filter(F.col("phrases") <= CROWD).drop("phrases"), "inner").select("id", "mark", "text", "places")
    dictionary = few.mapInArrow(read_dictionary(length), "trigger long, id long, mark int, start int, open boolean, phrase binary")
    sorted_out = dictionary.repartition("trigger").sortWithinPartitions("trigger").mapInArrow(compare_dictionary(length), _PLACE)

    many = with_texts(asked.filter(F.col("phrases") > CROWD).drop("phrases"), "inner").select("id", "mark", "text", "places")
    fingers = many.mapInArrow(read_fingerprints(length), "finger long, trigger long, id long, mark int, start int, lead int")
    twice = fingers.withColumn("uses", F.count(F.lit(1)).over(Window.partitionBy("finger", "trigger"))).filter("uses > 1")
    dealt_out = twice.groupBy("id", "mark", "start").agg(F.min("lead").alias("a"), F.max("lead").alias("b")).selectExpr("id", "mark", "start + a as start", "b - a + 1 as span")

    repeats = known.filter("not open").select("id", "mark", "start", "span").unionByName(sorted_out).unionByName(dealt_out)
    found = with_texts(repeats, "left").select("key", "text", "places")
    cut = found.mapInArrow(cut_texts(length), "key long, n_bytes long, kept binary, spans array<struct<start:long, end:long>>")
    return cut.withColumnRenamed("key", id_column)
