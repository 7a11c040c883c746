"""Removal of repeated passages against a count of every substring.

All texts here are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfwatch.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, kept string, id string, places int"


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    uses = Counter(r[p : p + length] for r in raw for p in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 2, bool)
        for p in range(len(r) - length + 1):
            if uses[r[p : p + length]] > 1:
                gone[p + 1 : p + 1 + length] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        kept = bytes(b for b, g in zip(r, gone[1:], strict=False) if not g)
        out.append((kept, [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2], strict=True)]))
    return out


def check(spark, texts, length=200, ids=None):
    ids = ids or list(range(len(texts)))
    frame = spark.createDataFrame([(i, t, "k", "x", 1) for i, t in zip(ids, texts, strict=True)], SCHEMA)
    rows = [(r.doc_id, bytes(r.kept), [(s.start, s.end) for s in r.spans]) for r in rp.remove_repeated_passages(frame, length).collect()]
    wanted = [(i, *e) for i, e in zip(ids, expected(texts, length), strict=True)]
    assert sorted(rows, key=repr) == sorted(wanted, key=repr)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = ["".join(pick.choice("abcdefghiß") for _ in range(pick.randint(2, 9))) for _ in range(400)]

    def prose(count):
        return " ".join(pick.choice(words) for _ in range(count))

    passage, short = prose(90), prose(22)
    out = [prose(150) for _ in range(20)]
    out += [prose(pick.randint(0, 40)) + passage[pick.randint(0, 80) :] + prose(pick.randint(0, 40)) for _ in range(30)]
    out += [prose(20) + short + prose(20) for _ in range(20)]
    copy = prose(300)
    for _ in range(10):
        at = pick.randrange(len(copy))
        out.append(copy[:at] + "#" + copy[at + pick.randint(0, 3) :])
    return [*out, copy, copy, None, "", "a" * 1000, "ab" * 700, "x" * 199, "y" * 200, "z" * 201, passage[:200], prose(60) * 2]


def test_every_repeated_byte_goes(spark, texts):
    check(spark, texts)


def test_crowded_triggers_are_dealt_out_by_fingerprint(spark, texts, monkeypatch):
    monkeypatch.setattr(rp, "CROWD", 2)
    check(spark, texts)


def test_long_texts_are_read_in_parts(texts, monkeypatch):
    whole = np.frombuffer((" ".join(t for t in texts if t) * 2).encode(), np.uint8)
    monkeypatch.setattr(rp.ta, "SLICE_BYTES", 5000)
    import pyarrow as pa

    seen = []
    for data, offsets, base in rp.overlapping(pa.array([whole.tobytes().decode()]), 199):
        _, start, span, _, _ = rp.phrases_of(data, offsets, 200)
        seen += [p for a, n in zip(start + base, span, strict=True) for p in range(a, a + n)]
    assert seen == list(range(len(whole) - 199))


def test_repeated_ids_and_rows_are_texts_of_their_own(spark, texts):
    some = texts[20:40]
    check(spark, [*some, some[0]], ids=[1, 1, *[None] * 3, *range(5, 20), 1])


def test_an_empty_table_gives_no_rows(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
