"""Exact token counts of whole texts by a two-level transducer.

The upper level is a small deterministic machine over bytes that finds where a text
can be cut without changing its tokens: at a run of white space that follows
something else. Its transitions are one table. A text array is cut into equal chunks;
each chunk's map from start state to end state is computed for all states at once,
the maps are composed by a parallel prefix scan, and a second pass with the known
start states emits the cuts. So a text of any length costs the same per byte.

The lower level has one transition for each fragment between cuts, annotated with the
number of tokens it emits. The merges inside a fragment are not compiled: the tokenizer's own
library counts each fragment the first time it is met, and the worker remembers the count.

Byte-level BPE tokenizers whose split pattern never joins a non-space with the white
space after it are covered; special strings inside a text count as the tokenizer
treats them by default.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import text_arrays as ta

CHUNK = 128

#: UTF-8 forms of white space and of invisible marks that some patterns take for it.
_WIDE_SPACES = [
    "\x85", "\xa0", "\u1680", "\u180e", *map(chr, range(0x2000, 0x2010)),
    "\u2028", "\u2029", "\u202f", "\u205f", "\u3000", "\ufeff",
]


@lru_cache(maxsize=1)
def compile_splitter() -> tuple[np.ndarray, np.ndarray]:
    """Tables [state, byte]: the next state, and whether a fragment starts at the byte.

    State 0 follows white space, state 1 anything else; the others are inside the
    UTF-8 form of a wide space.
    """
    prefixes = sorted({w.encode()[:n] for w in _WIDE_SPACES for n in range(1, len(w.encode()))})
    state = {p: k + 2 for k, p in enumerate(prefixes)}
    after = np.ones((len(prefixes) + 2, 256), np.uint8)
    for p, k in state.items():
        if len(p) == 1:
            after[:, p[0]] = k
    for p, k in state.items():
        if len(p) == 2:
            after[state[p[:1]], p[1]] = k
    for w in _WIDE_SPACES:
        after[state[w.encode()[:-1]], w.encode()[-1]] = 0
    ascii_space = [9, 10, 11, 12, 13, 32]
    after[:, [*ascii_space, 28, 29, 30, 31]] = 0
    starts = np.zeros(after.shape, bool)
    starts[1:, ascii_space] = True
    return after, starts


def run_splitter(data: np.ndarray) -> np.ndarray:
    """Positions at which the machine, started after white space, begins a fragment."""
    after, starts = compile_splitter()
    states, chunks = len(after), -(-len(data) // CHUNK)
    padded = np.full(chunks * CHUNK, 32, np.uint8)
    padded[: len(data)] = data
    columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
    flat = after.ravel()
    maps = np.tile(np.arange(states, dtype=np.uint8)[:, None], (1, chunks))
    for column in columns:
        maps = flat[maps * np.int32(256) + column]
    step = 1
    while step < chunks:  # inclusive scan: maps[:, c] becomes the map of chunks 0..c
        maps[:, step:] = np.take_along_axis(maps[:, step:].copy(), maps[:, :-step].astype(np.intp), axis=0)
        step *= 2
    state = np.concatenate([[0], maps[0, :-1]]).astype(np.int32)
    cuts, emits = np.empty((CHUNK, chunks), bool), starts.ravel()
    for k, column in enumerate(columns):
        at = state * 256 + column
        cuts[k] = emits[at]
        state = flat[at].astype(np.int32)
    return np.flatnonzero(cuts.T.ravel()[: len(data)])


def fragments_of(column: pa.Array) -> ta.Words:
    """The texts' fragments, which can be tokenized apart from each other."""
    data, offsets = ta.joined(column)
    ends = offsets[1:] - 1  # the newline put after each text
    starts = np.union1d(run_splitter(data), np.concatenate([offsets[:-1], ends])) if len(data) else np.zeros(0, np.int64)
    stops = np.append(starts[1:], len(data))
    inside = ~np.isin(starts, ends, assume_unique=True)
    starts, stops = starts[inside], stops[inside]
    return ta.Words(data, offsets, starts, stops, np.searchsorted(offsets, starts, side="right") - 1)


@lru_cache(maxsize=4)
def load_tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def _annotations(definition: str) -> ta.Lexicon:
    tokenizer = load_tokenizer(definition)

    def emitted(fragments: list[bytes]) -> np.ndarray:
        encoded = tokenizer.encode_batch_fast([f.decode() for f in fragments], add_special_tokens=False)
        return np.fromiter(map(len, encoded), np.int64, len(encoded))

    return ta.Lexicon(emitted)


def read_definition(path: str) -> str:
    """A tokenizer file's text; it is read once, where the job is planned."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    A NULL text counts as empty: zero bytes, zero tokens. Repeated rows give repeated
    results, an empty table an empty result. Other columns are not read, so their
    names can't clash. Nothing is shuffled; the tokenizer's file (a few MB, whatever
    the input) is broadcast.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _annotations(definition.value)
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                found = fragments_of(part.column("text"))
                emitted = lexicon.look_up(found, ta.span_hashes(found.data, found.starts, found.ends))
                tokens = np.bincount(found.rows, emitted, len(part)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(found.offsets) - 1), pa.array(tokens), pa.array(tokens > limit)],
                    ["id", "n_bytes", "n_tokens", "over_limit"],
                )

    source = documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    counted = source.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("id", id_column)
