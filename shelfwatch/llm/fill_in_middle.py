"""Fill-in-the-middle samples: the middle of a text moved to its end, behind markers.

A text is cut into units (a word with the white space before it, or closing white space)
and parted at two random unit ends into prefix, middle and suffix. The sample is assembled
by a secondary sort instead of in memory: tasks emit pieces of some units, keyed by
document and place in the output, Spark deals them out by document and sorts them within
each partition, and readers stream them. So a reader holds one piece at a time, however
long the text is. Sorting the pieces of the output once more, by the places that its
markers imply, gives the text back and so proves that a sample lost nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta

PIECE_BYTES = 65_536
#: Markers by the part of the text that follows them: prefix, middle, suffix.
MARKERS = (b"<P>", b"<M>", b"<S>")
#: Parts in output order; the text itself is a single part 0 without a marker.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

_SAMPLE = "key long, n long, form string, prefix_chars long, middle_chars long"
_PIECE = f"place long, row long, {_SAMPLE}, position long, piece binary"


def unit_ends(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where each unit of a text ends, from the starts and ends of its words."""
    return ends if not len(text) or (len(ends) and ends[-1] == len(text)) else np.append(ends, len(text))


def characters(text: np.ndarray) -> int:
    """Code points of UTF-8 bytes."""
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def pieces_between(ends: np.ndarray, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Cut a part at unit ends into pieces of at most PIECE_BYTES; only a longer unit is cut inside."""
    while stop - start > PIECE_BYTES:
        at = int(np.searchsorted(ends, start + PIECE_BYTES, side="right"))
        cut = int(ends[at - 1]) if at and ends[at - 1] > start else start + PIECE_BYTES
        yield start, cut
        start = cut
    yield start, stop


def emit_pieces(rate: int, suffix_first: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                words = ta.words_of(part.column("text"))
                first = np.searchsorted(words.rows, np.arange(len(part) + 1))
                marked = pc.match_substring_regex(pc.fill_null(part.column("text"), ""), "<[PMS]>").to_pylist()
                draws = np.stack([part.column(f"h{k}").to_numpy() for k in range(1, 5)], axis=1).tolist()
                out: list[tuple] = []
                for k, (key, place) in enumerate(zip(part.column("key").to_pylist(), part.column("place").to_pylist(), strict=True)):
                    begin = int(words.offsets[k])
                    text = words.data[begin : words.offsets[k + 1] - 1]
                    own = slice(first[k], first[k + 1])
                    ends = unit_ends(text, words.starts[own] - begin, words.ends[own] - begin)
                    h1, h2, h3, h4 = draws[k]
                    row += 1
                    if not len(text) or marked[k] or h3 % 100 >= rate:
                        sample, parts, order = (key, len(ends), "plain", None, None), [(0, len(text))], (0,)
                    else:
                        a, b = (int(ends[c - 1]) if c else 0 for c in sorted((h1 % (len(ends) + 1), h2 % (len(ends) + 1))))
                        form = "spm" if h4 % 100 < suffix_first else "psm"
                        sample = (key, len(ends), form, characters(text[:a]), characters(text[a:b]))
                        parts, order = [(0, a), (a, b), (b, len(text))], ORDERS[form]
                    position = 0
                    for number in order:
                        marker = MARKERS[number] if len(parts) > 1 else b""
                        for start, stop in pieces_between(ends, *parts[number]):
                            out.append((place, row, *sample, position, marker + text[start:stop].tobytes()))
                            position, marker = position + 1, b""
                yield as_batch(out)

    return run


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["place", "row", "key", "n", "form", "prefix_chars", "middle_chars", "position", "piece"]
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def fill_in_middle(documents: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Samples as pieces: ``key`` (the id), ``n`` units, ``form``, ``prefix_chars``, ``middle_chars``,
    ``position`` and ``piece`` (UTF-8 bytes), each document's in one partition and in order.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of them with the
    suffix in front (``spm``), else the prefix (``psm``). The draws depend on seed and id alone.
    Empty and NULL texts and texts that contain a marker stay ``plain``, with one
    piece at least. Repeated rows are documents of their own (told apart by ``row``); a NULL
    id draws as an empty one. An empty table gives no rows. Other columns are not read.
    """
    text, key = F.coalesce(documents[text_column].cast("string"), F.lit("")), documents[id_column].cast("long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    texts = documents.select(key.alias("key"), F.xxhash64(key, text).alias("place"), text.alias("text"), digest.alias("digest")).select("key", "place", "text", *draws)
    pieces = texts.mapInArrow(emit_pieces(rate, suffix_first), _PIECE)
    return pieces.repartition("place").sortWithinPartitions("row", "position")


def digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each output, and send its pieces on without markers, at their places in the text.
    The digest of the output goes ahead of them, at place -1."""
    current, digest, last = None, hashlib.sha256(), ()
    number = count = 0
    for batch in batches:
        out = []
        for place, row, *sample, _, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row != current:
                if current is not None:
                    out.append((*last, -1, digest.digest()))
                current, digest, last, number, count = row, hashlib.sha256(), (place, row, *sample), 0, 0
            digest.update(piece)
            if sample[2] != "plain" and piece[:3] in MARKERS:
                number, piece = MARKERS.index(piece[:3]), piece[3:]
            out.append((place, row, *sample, number << 40 | count, piece))
            count += 1
        yield as_batch(out)
    if current is not None:
        yield as_batch([(*last, -1, digest.digest())])


def digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document, once its restored text has passed."""
    names = ["key", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    current, restored, sample = None, hashlib.sha256(), ()

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        out = []
        for _, row, *own, position, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row != current:
                if current is not None:
                    out.append((*sample, restored.hexdigest()))
                current, restored = row, hashlib.sha256()
            if position < 0:
                sample = (*own, piece.hex())
            else:
                restored.update(piece)
        yield finished(out)
    if current is not None:
        yield finished([(*sample, restored.hexdigest())])


def sample_digests(pieces: DataFrame) -> DataFrame:
    """``key, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256`` of each sample.

    ``pieces`` comes from ``fill_in_middle``. The restored text is rebuilt from the output
    and its form alone. Both digests grow piece by piece; the second sort stays within the
    partitions of the first, so nothing is shuffled again.
    """
    restored = pieces.mapInArrow(digest_output, _PIECE).sortWithinPartitions("row", "position")
    return restored.mapInArrow(digest_restored, f"{_SAMPLE}, output_sha256 string, restored_sha256 string")
