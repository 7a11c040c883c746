"""The trie of all beginnings of conversations, with counts for its nodes.

Two conversations that start with the same turns share the nodes of those turns, so the trie
shows how much of a corpus is repeated context and where conversations part.

Conversations are dealt into shards, each in order of its turns. A node is known by the
digest of its turns. A shard lists the distinct digests it holds, and a minimal perfect hash
gives each a slot in flat arrays; a slot is used only after the digest stored there was
compared. Counts are scattered into the arrays, and values that belong to a node and all
below it are passed from slot to parent slot, deepest nodes first. The arrays of all shards
are then added up by digest.

That works for sums over subtrees too, although a subtree spans shards: each node is owned by
its conversation with the smallest id, only the shard of that conversation counts the node,
and that shard knows all nodes above it. So a first turn that a third of all
conversations share costs each shard one row. A conversation of any length is read as a
stream; only the list of equal conversations is hashed in one task, also as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .near_copies import stored

#: Turns held at once by a shard's arrays; a longer conversation fills arrays of its own.
SHARD_TURNS = 200_000

_DIGEST = "a long, b long"
_PATH = f"conv long, depth long, {_DIGEST}, pa long, pb long, chars long"


def from_digests(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array(c.view(np.int64)) for c in columns]


def segments(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on the path of each conversation, from turns in order.

    A node's digest is the sum of two hashes of each turn and its place, so a batch is summed up
    at once and goes on where the last one stopped. Each conversation starts with a row that
    isn't a turn and becomes the root.
    """
    conv, depth, sums = None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        convs = batch.column("conv").to_numpy()
        starts = segments(convs)
        lengths = np.diff(np.append(starts, len(convs)))
        place = np.arange(len(convs)) - np.repeat(starts, lengths)
        goes_on = conv == convs[0]
        if goes_on:
            place[: lengths[0]] += depth + 1
        digests = []
        for k, name in enumerate(("h1", "h2")):
            own = ta.mix(batch.column(name).to_numpy().view(np.uint64) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            own[place == 0] = 0
            total = np.cumsum(own, dtype=np.uint64)
            before = (total - own)[starts]
            if goes_on:
                before[0] -= sums[k]
            total -= np.repeat(before, lengths)
            sums[k] = total[-1]
            digests += [total, total - own]
        conv, depth = convs[-1], int(place[-1])
        a, pa_, b, pb = digests
        yield pa.RecordBatch.from_arrays([batch.column("conv"), pa.array(place), *from_digests(a, b, pa_, pb), batch.column("chars")], ["conv", "depth", "a", "b", "pa", "pb", "chars"])


class NodeSlots:
    """A minimal perfect hash: n distinct digests to the slots 0 to n - 1.

    At each level, keys that have a place for themselves take the next slots; the others go on
    to the next level. The digests are kept by slot, so a key that isn't there is told apart.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        a, b = a[new], b[new]
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        self.levels: list[np.ndarray] = []
        used = 0
        while len(a):
            size = 2 * len(a) + 1
            place = self.place(a, b, len(self.levels), size)
            alone = np.bincount(place, minlength=size)[place] == 1
            slots = np.full(size, -1)
            slots[place[alone]] = np.arange(used, used + int(alone.sum()))
            self.a[slots[place[alone]]], self.b[slots[place[alone]]] = a[alone], b[alone]
            used += int(alone.sum())
            self.levels.append(slots)
            a, b = a[~alone], b[~alone]

    def __len__(self) -> int:
        return len(self.a)

    @staticmethod
    def place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (ta.mix(a + ta.mix(b + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that has none."""
        found, left = np.full(len(a), -1), np.arange(len(a))
        for level, slots in enumerate(self.levels):
            slot = slots[self.place(a[left], b[left], level, len(slots))]
            hit = slot >= 0
            same = (self.a[slot] == a[left]) & (self.b[slot] == b[left])
            found[left[hit & same]] = slot[hit & same]
            left = left[~hit]
        return found


def digests_of(table: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(n).to_numpy().view(np.uint64) for n in names]


def count_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct nodes of a shard with their number of conversations and the smallest one."""
    names = ["a", "b", "pa", "pb", "depth", "chars", "conv_id", "n_convs"]
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, up_a, up_b = digests_of(batch, "a", "b", "pa", "pb")
        slots = NodeSlots(a, b)
        at = slots.find(a, b)
        conv = batch.column("conv").to_numpy()
        least = np.full(len(slots), np.iinfo(np.int64).max)
        np.minimum.at(least, at, conv)
        sample = np.empty(len(slots), np.int64)
        sample[at] = np.arange(len(at))
        yield pa.RecordBatch.from_arrays(
            [*from_digests(slots.a, slots.b, up_a[sample], up_b[sample]), *(batch.column(n).take(pa.array(sample)) for n in ("depth", "chars")), pa.array(least), pa.array(np.bincount(at, minlength=len(slots)))],
            names,
        )


def whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``conv`` in tables of whole conversations. One with more than SHARD_TURNS
    rows comes in several tables that hold nothing else."""
    held: list[pa.RecordBatch] = []
    long = None
    for batch in batches:
        while batch.num_rows:
            convs = batch.column("conv").to_numpy()
            if long is not None:
                end = int(np.searchsorted(convs, long, side="right"))
                if end:
                    yield pa.Table.from_batches([batch.slice(0, end)])
                if end < len(convs):
                    long = None
                batch = batch.slice(end)
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) > SHARD_TURNS:
                table = pa.Table.from_batches(held).combine_chunks()
                last = int(np.searchsorted(table.column("conv").to_numpy(), convs[-1]))
                held = []
                if last:
                    yield table.slice(0, last)
                if len(table) - last > SHARD_TURNS:
                    yield table.slice(last)
                    long = convs[-1]
                else:
                    held = table.slice(last).to_batches()
            break
    if held:
        yield pa.Table.from_batches(held)


def add_upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``leaves`` and ``saved`` of each node and all below it that the shard's conversations own,
    from rows sorted by conversation, deepest first."""
    conv, carried = None, np.zeros(2, np.int64)
    for table in whole_conversations(batches):
        convs = table.column("conv").to_numpy()
        own = np.stack([table.column(n).to_numpy() for n in ("leaves", "saved")], axis=1)
        if convs[0] == conv:
            own[0] += carried
        conv = convs[0] if convs[0] == convs[-1] else None
        carried = own.sum(axis=0)
        a, b, up_a, up_b = digests_of(table, "a", "b", "pa", "pb")
        slots = NodeSlots(a, b)
        at = slots.find(a, b)
        total = np.zeros((len(slots), 2), np.int64)
        np.add.at(total, at, own)
        parent, depth = np.full(len(slots), -1), np.zeros(len(slots), np.int64)
        depth[at] = table.column("depth").to_numpy()
        parent[at] = np.where(depth[at] > 0, slots.find(up_a, up_b), -1)
        order = np.argsort(-depth, kind="stable")
        bounds = np.append(segments(depth[order]), len(order))
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            level = order[start:end]
            level = level[parent[level] >= 0]
            np.add.at(total, parent[level], total[level])
        some = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([*from_digests(slots.a[some], slots.b[some]), pa.array(total[some, 0]), pa.array(total[some, 1])], ["a", "b", "n_leaves", "saved_tokens"])


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of the conversations that end in a node, joined by commas."""
    current, digest = None, hashlib.sha256()

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        a, b, ends = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(ends, pa.string())], ["a", "b", "ends_sha256"])

    for batch in batches:
        out = []
        for a, b, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (a, b) != current:
                if current:
                    out.append((*current, digest.hexdigest()))
                current, digest = (a, b), hashlib.sha256(str(conv).encode())
            else:
                digest.update(f",{conv}".encode())
        yield finished(out)
    if current:
        yield finished([(*current, digest.hexdigest())])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node that each conversation passes, from the root (depth 0) on."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        turns["conv_id"].cast("long").alias("conv"), F.lit(1).alias("kind"), turns["turn"].cast("long").alias("turn"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2"), F.length(text).cast("long").alias("chars"),
    ).filter("conv is not null")
    ids = rows.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(conversations["conv_id"].cast("long").alias("conv")).filter("conv is not null"))
    zero = F.lit(0).cast("long")
    starts = ids.distinct().select("conv", F.lit(0).alias("kind"), *[zero.alias(c) for c in ("turn", "h1", "h2", "chars")])
    ordered = rows.unionByName(starts).repartition("conv").sortWithinPartitions("conv", "kind", F.col("turn").asc_nulls_first(), "h1", "h2")
    return ordered.select("conv", "h1", "h2", "chars").mapInArrow(walk, _PATH)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the number of turns,
    ``parent_conv_id`` the ``conv_id`` of the node without the last turn. ``n_convs`` counts the
    conversations, ``n_children`` the different next turns, ``n_leaves`` the beginnings below
    that nothing continues, itself included. ``saved_tokens`` are the characters that needn't be
    read again if shared beginnings are read once. ``ends_sha256`` is the digest of the ids of
    the conversations that end here, ascending and joined by commas.

    Turns are in order of ``turn``, NULL first, equal ones in an order that only their content
    decides. NULL roles and texts count as empty ones, repeated rows as turns of their own;
    rows without a conversation are left out. ``conversations`` may name conversations without
    turns, which count at the root. Without any conversation there are no rows. Other columns
    are not read.
    """
    key = ["a", "b"]
    paths = stored(conversation_paths(turns, conversations), "paths")
    counted = paths.mapInArrow(count_members, f"{_DIGEST}, pa long, pb long, depth long, chars long, conv_id long, n_convs long")
    same = [F.first(c).alias(c) for c in ("pa", "pb", "depth", "chars")]
    merged = counted.groupBy(*key).agg(*same, F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    nodes = stored(merged, "nodes")
    above = nodes.filter("depth > 0").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(above, key, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))

    place = ["conv", "depth", "a", "b", "pa", "pb"]
    none = F.lit(0).cast("long")
    owned = nodes.withColumn("conv", F.col("conv_id")).select(*place, (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    rows = paths.select(*place, none.alias("leaves"), none.alias("saved")).unionByName(owned)
    shards = rows.repartition("conv").sortWithinPartitions("conv", F.col("depth").desc())
    sums = shards.mapInArrow(add_upwards, f"{_DIGEST}, n_leaves long, saved_tokens long").groupBy(*key).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    last = paths.groupBy("conv").agg(F.max_by(F.struct(*key), "depth").alias("node")).select("node.a", "node.b", "conv")
    ends = last.repartition(*key).sortWithinPartitions(*key, "conv").mapInArrow(digest_ends, f"{_DIGEST}, ends_sha256 string")
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(sums, key).join(ends, key, "left").join(parents, ["pa", "pb"], "left")
    return found.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
