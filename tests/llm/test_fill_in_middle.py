"""Rearranged texts against a plain version that holds each text whole.

All texts here are made up for the tests."""

import hashlib
import re

from shelfwatch.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, row int, form string, piece string"
ODD = [None, "", " ", "\n\n", "one", "one ", " one", "a　b\xa0c  d", "with <P> inside", "<S>", "Été ß 日本語 x", "long " * 40_000, "y" * 200_000, "ü" * 90_000 + " end "]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    sha = hashlib.sha256(text.encode()).hexdigest()
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return (doc_id, len(units), "plain", None, None, sha, sha)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return (doc_id, len(units), form, len(prefix), len(middle), hashlib.sha256(output.encode()).hexdigest(), sha)


def rows_of(spark, rows):
    frame = spark.createDataFrame([(i, t, 1, "f", "p") for i, t in rows], SCHEMA)
    return fim.fill_in_middle(frame)


def test_samples_equal_a_plain_version_and_give_back_their_texts(spark):
    rows = [(k, ODD[k % len(ODD)]) for k in range(8 * len(ODD))] + [(3, "twice here"), (3, "twice here"), (None, "no id")]
    found = [tuple(r) for r in fim.sample_digests(rows_of(spark, rows)).collect()]
    assert sorted(found, key=repr) == sorted((expected(*r) for r in rows), key=repr)
    assert {r[2] for r in found} == {"plain", "spm", "psm"}


def test_pieces_are_short_and_in_order(spark):
    rows = rows_of(spark, [(k, "some words here " * 20_000) for k in range(6)]).collect()
    assert max(len(r.piece) for r in rows) <= fim.PIECE_BYTES + 3
    seen = {}
    for r in rows:
        assert r.position == seen.get(r.row, -1) + 1
        seen[r.row] = r.position
    assert len(seen) == 6 and min(seen.values()) > 3


def test_an_empty_table_gives_no_rows(spark):
    assert fim.sample_digests(rows_of(spark, [])).count() == 0
