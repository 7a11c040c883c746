"""The trie of conversation beginnings against one built from dictionaries.

All conversations here are made up for the tests."""

import hashlib
import random

import numpy as np

from shelfwatch.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a int"


def expected(conversations):
    """``conversations``: id to list of (role, text)."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def invented(count, pick):
    out = {}
    for c in range(count):
        out[c * 3 + 1] = [(pick.choice(["user", "assistant"]), pick.choice(["ja", "no", "längere Frage", ""])) for _ in range(pick.randint(0, 7))]
    return out


def found(spark, conversations, extra=()):
    rows = [(c, t, r or None, x or None, "d", 1) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in pt.prefix_trie(spark.createDataFrame([*rows, *extra], SCHEMA), ids).collect()), key=repr)


def test_nodes_equal_a_plain_trie(spark):
    conversations = invented(150, random.Random(5))
    conversations |= {1000 + k: [("user", "x" * 9)] * 40 for k in range(5)}
    assert found(spark, conversations, extra=[(None, 0, "user", "nobody's", "d", 1)]) == expected(conversations)


def test_long_conversations_fill_several_tables():
    """Rows as they reach a shard: by conversation, deepest first."""
    import pyarrow as pa

    pick = random.Random(6)
    lengths = {1: 3, 2: 57, 3: 2, 4: 21, 5: 4, 6: 90}
    rows = [(c, d) for c, n in lengths.items() for d in range(n, -1, -1)]
    number = {row: k + 1 for k, row in enumerate(rows)}
    columns = {"conv": [c for c, _ in rows], "depth": [d for _, d in rows], "a": [number[r] if r[1] else 0 for r in rows], "pa": [number[c, d - 1] if d > 1 else 0 for c, d in rows]}
    columns |= {"b": columns["a"], "pb": columns["pa"], "leaves": [pick.randint(0, 3) for _ in rows], "saved": [1] * len(rows)}
    table = pa.table({k: np.array(v, np.int64) for k, v in columns.items()})
    before, pt.SHARD_TURNS = pt.SHARD_TURNS, 20
    try:
        sums = {}
        for batch in pt.add_upwards(iter(table.to_batches(max_chunksize=13))):
            for r in batch.to_pylist():
                sums[r["a"]] = sums.get(r["a"], 0) + r["saved_tokens"]
    finally:
        pt.SHARD_TURNS = before
    assert sums.pop(0) == len(rows)
    assert sums == {number[c, d]: lengths[c] - d + 1 for c, d in rows if d}


def test_slots_are_minimal_and_tell_strangers_apart():
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 50, 5000, dtype=np.uint64), draw.integers(0, 200, 5000, dtype=np.uint64)
    slots = pt.NodeSlots(a, b)
    at = slots.find(a, b)
    assert set(at) == set(range(len(set(zip(a, b, strict=True)))))
    assert (slots.a[at] == a).all() and (slots.b[at] == b).all()
    assert (slots.find(a + np.uint64(50), b) == -1).all()


def test_no_conversations_give_no_rows(spark):
    assert found(spark, {}) == []
