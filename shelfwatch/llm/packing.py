"""Packing of tokenized documents into training windows of several sizes.

Windows come in tiers: the longest (4096 tokens by default) and its halves down to 256.
A document gives as many full windows as it fills. What is left of it is routed to the
shortest tier that holds it. Tiers are packed from the longest down: a window is opened
with the longest remainder of its tier, its gap is filled with the largest remainders of
this and the shorter tiers that fit, and only where nothing fits is one cut to close the
gap. What is left at the end of a partition is cut into windows of powers of two, so no
token is padding.

Windows are then dealt out over step groups, so that groups have about equal numbers of
tokens and equal attention costs. That takes the costs of all windows of a partition, so
a task keeps its windows in a temporary file until the last one is packed.

Packing works inside a partition, on a bounded run of texts at a time, and carries
less than one window over to the next run. Nothing is shuffled and no task needs more
memory than one run; a hot source or a group of copies changes nothing.
"""

from __future__ import annotations

import tempfile
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from . import text_arrays as ta
from .token_counts import load_tokenizer, read_definition

WINDOW = 4096
#: Windows of the shortest tier have at least so many tokens.
SHORTEST = 256
#: Longest windows that have as many tokens as one step group.
GROUP_WINDOWS = 32


@dataclass
class Piece:
    """A run of one document's tokens that goes into one window."""

    document: object
    start: int
    ids: np.ndarray
    document_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        head = Piece(self.document, self.start, self.ids[:size], self.document_tokens)
        return head, Piece(self.document, self.start + size, self.ids[size:], self.document_tokens)


def fill_windows(pieces: list[Piece], window: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows of all tiers, filled to the last token, and the pieces (under one window in all) left over."""
    full: list[list[Piece]] = []
    rest: list[Piece] = []
    for piece in pieces:
        while len(piece.ids) >= window:
            head, piece = piece.cut(window)
            full.append([head])
        if len(piece.ids):
            rest.append(piece)
    rest.sort(key=lambda p: len(p.ids))
    sizes = [len(p.ids) for p in rest]
    total = sum(sizes)
    tier = window
    while sizes:
        shorter = tier // 2 if tier // 2 >= SHORTEST else 0
        if sizes[-1] <= shorter:
            tier = shorter
            continue
        if total < tier:
            break
        total -= tier
        content, gap = [rest.pop()], tier - sizes.pop()
        while gap:
            k = bisect_right(sizes, gap) - 1
            if k >= 0:
                content.append(rest.pop(k))
                gap -= sizes.pop(k)
            else:  # all that is left is longer than the gap
                head, tail = rest.pop(0).cut(gap)
                sizes.pop(0)
                content.append(head)
                k = bisect_right(sizes, len(tail.ids))
                rest.insert(k, tail)
                sizes.insert(k, len(tail.ids))
                gap = 0
        full.append(content)
    return full, rest


def shorter_windows(pieces: list[Piece], window: int) -> list[list[Piece]]:
    """Cut what is left into windows of powers of two: one for each binary digit."""
    out, left = [], pieces[::-1]
    total = sum(len(p.ids) for p in left)
    while total:
        gap, content = min(window, 1 << (total.bit_length() - 1)), []
        total -= gap
        while gap:
            piece = left.pop()
            if len(piece.ids) > gap:
                piece, tail = piece.cut(gap)
                left.append(tail)
            content.append(piece)
            gap -= len(piece.ids)
        out.append(content)
    return out


def balanced_groups(sizes: np.ndarray, costs: np.ndarray, window: int) -> np.ndarray:
    """A step group for each window: windows by tier and cost, dealt to and fro."""
    groups = max(1, int(sizes.sum()) // (GROUP_WINDOWS * window))
    lap, place = np.divmod(np.arange(len(sizes)), groups)
    out = np.empty(len(sizes), np.int64)
    out[np.lexsort((-costs, -sizes))] = np.where(lap % 2 == 0, place, groups - 1 - place)
    return out


class TokenIds(ta.Lexicon):
    """Token ids of every word, kept in one flat array."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = load_tokenizer(definition)
        super().__init__(self._encode)

    def forget(self) -> None:
        super().forget()
        self.flat = np.zeros(0, np.uint32)

    def _encode(self, words: list[bytes]) -> np.ndarray:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        starts = len(self.flat) + np.cumsum(sizes) - sizes
        self.flat = np.concatenate([self.flat, np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum()))])
        return np.stack([starts, sizes], axis=1)

    def of(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, ``end_id`` after each, with each text's offset."""
        words = ta.words_of(column)
        spans = self.look_up(words, ta.span_hashes(words.data, words.starts, words.ends))
        rows = len(column)
        starts = np.insert(spans[:, 0], np.searchsorted(words.rows, np.arange(rows), side="right"), -1)
        sizes = np.insert(spans[:, 1], np.searchsorted(words.rows, np.arange(rows), side="right"), 1)
        at = np.cumsum(sizes) - sizes
        is_end = np.repeat(starts < 0, sizes)
        source = np.repeat(starts - at, sizes) + np.arange(int(sizes.sum()))
        ids = np.full(len(source), end_id, np.uint32)
        ids[~is_end] = self.flat[source[~is_end]]
        return ids, np.concatenate([[0], np.flatnonzero(is_end) + 1])


@lru_cache(maxsize=4)
def _token_ids(definition: str) -> TokenIds:
    return TokenIds(definition)


def pack_documents(documents: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document, with its window and its place there.

    Columns: the id, ``start`` (tokens of the document before the piece), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id``, ``offset``, ``window_tokens`` and ``step_group``. The tokenizer
    must drop white space and never join what it separates.

    A NULL or empty text has one token, ``end_id``. Repeated rows are packed as often
    as they occur; very long texts span many windows; an empty table gives no rows.
    Other columns are not read, so their names can't clash.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    source = documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, left = _token_ids(definition.value), []
        first = TaskContext.get().partitionId() << 33
        sizes: list[int] = []
        costs: list[int] = []

        def rows(windows: list[list[Piece]], schema: pa.Schema) -> pa.RecordBatch:
            out = []
            for content in windows:
                offset, size = 0, sum(len(p.ids) for p in content)
                for p in content:
                    out.append((p.document, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.document_tokens, first + len(sizes), offset, size))
                    offset += len(p.ids)
                sizes.append(size)
                costs.append(sum(len(p.ids) ** 2 for p in content))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)

        with tempfile.TemporaryFile() as file:
            writer = None
            for batch in batches:
                if writer is None:
                    names = ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset", "window_tokens"]
                    types = [batch.schema.field("id").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
                    schema = pa.schema(list(zip(names, types, strict=True)))
                    writer = pa.ipc.new_stream(file, schema)
                for part in ta.sliced(batch, "text"):
                    ids, at = lexicon.of(part.column("text"), end_id)
                    pieces = [Piece(d, 0, ids[a:b], int(b - a)) for d, a, b in zip(part.column("id").to_pylist(), at[:-1], at[1:], strict=True)]
                    windows, left = fill_windows(left + pieces, window)
                    left = [Piece(p.document, p.start, p.ids.copy(), p.document_tokens) for p in left]
                    if windows:
                        writer.write_batch(rows(windows, schema))
            if writer is None:
                return
            if left:
                writer.write_batch(rows(shorter_windows(left, window), schema))
            writer.close()
            groups = first + balanced_groups(np.array(sizes, np.int64), np.array(costs, np.int64), window)
            file.seek(0)
            for batch in pa.ipc.open_stream(file):
                own = groups[batch.column("sequence_id").to_numpy() - first]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own)], [*batch.schema.names, "step_group"])

    packed = source.mapInArrow(
        pack,
        f"id {id_type}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long, window_tokens long, step_group long",
    )
    return packed.withColumnRenamed("id", id_column)
