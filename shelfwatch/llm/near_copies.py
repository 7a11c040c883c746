"""Near-copies of documents: all pairs of word-shingle sets above a Jaccard similarity.

The grouped prefix join finds them in steps, each a Spark job over all documents:

1. Documents with equal sets form one class; one of them stands for it.
2. All shingles are put in one order, rare ones first. Two sets that are similar enough
   share one of their first shingles (the prefix), whose number follows from the size.
3. Classes with the same prefix and size form one group, and groups that share a prefix
   shingle meet in a block. Blocks with equal members are merged; pairs of groups whose
   sizes differ too much drop out.
4. The groups left are expanded into their members. A histogram of each set, finer for
   larger sets, gives a lower bound on the difference of two sets. Members that could be
   similar by it form clusters; the others drop out.
5. The clusters' whole texts are read again and their sets compared exactly.

Links are joined into connected components. A block or cluster larger than CHUNK
members is dealt out over pairs of chunks, so no task holds more than two chunks at a
time, and a task returns at most one link for each member rather than all pairs. The order of shingles comes from
a count sketch of fixed size over the whole corpus; it decides how much work there is,
never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from . import text_arrays as ta
from .linked_groups import connected_groups

CHUNK = 256
#: Least bins of a histogram, and most shingles for each bin: with more, the histograms of
#: unrelated long texts are too much alike to tell them apart.
BINS = 64
BIN_SIZE = 8
#: Buckets of the count sketch, as a power of two.
SKETCH_BITS = 20
_PARTS = 16
#: Hash slots of ids by which texts are left out before the shuffle; the most rows ever broadcast.
SLOTS = 1 << 20


def shingles_of(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``words`` words and their rows. A shorter text with
    any word has one shingle, made of all its words. A-Z count as a-z."""
    found = ta.words_of(column)
    hashes, rows = ta.span_hashes(found.data, found.starts, found.ends, lower=True), found.rows
    size = np.bincount(rows, minlength=len(column))
    first = np.cumsum(size) - size
    run, short = np.zeros(len(hashes), np.uint64), np.minimum(size, words)[rows]
    index = np.arange(len(hashes))
    for k in range(words):
        inside = k < short
        ahead = np.minimum(index + k, max(len(hashes) - 1, 0))
        run = np.where(inside, ta.mix(run * np.uint64(3) + hashes[ahead]), run)
    starts = np.where(size[rows] >= words, index + words <= (first + size)[rows], index == first[rows])
    return run[starts], rows[starts]


def sets_of(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text, in order of row and hash."""
    hashes, rows = shingles_of(column, words)
    order = np.argsort(hashes)
    hashes, rows = hashes[order], rows[order]
    order = by_row(rows)
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def by_row(values: np.ndarray) -> np.ndarray:
    """A stable order; values below 65536 are sorted digit by digit."""
    return np.argsort(values.astype(np.uint16) if values.max(initial=0) < 65536 else values, kind="stable")


def count_sketch(texts: DataFrame, words: int) -> np.ndarray:
    """How often shingles fall into each bucket, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                hashes, _ = shingles_of(part.column("text"), words)
                total += np.bincount((hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(total))
        parts = [x.astype("<u4").tobytes() for x in np.minimum(total, 2**32 - 1).reshape(_PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([np.minimum(x, 2**32 - 1).astype("<u4").tobytes() for x in total.values()], pa.binary())], ["part", "counts"]
        )

    schema = "part int, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    total = np.zeros((_PARTS, (1 << SKETCH_BITS) // _PARTS), np.int64)
    for r in rows:
        total[r["part"]] = np.frombuffer(bytes(r["counts"]), "<u4")
    return np.minimum(total.ravel(), 65535).astype(np.uint16)


def profiles_of(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, size, key_a, key_b, prefix_key, prefix, histogram`` of each text's set."""
    order = texts.sparkSession.sparkContext.broadcast(count_sketch(texts, words))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                count = len(part)
                hashes, rows = sets_of(part.column("text"), words)
                size = np.bincount(rows, minlength=count)
                key_a, key_b = row_sums(ta.mix(hashes + np.uint64(1)), size), row_sums(ta.mix(hashes ^ np.uint64(0x5555555555555555)), size)
                bins = histograms(hashes, rows, size)
                common = order.value[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                turn = by_row(common)
                turn = turn[by_row(rows[turn])]
                hashes, rows = hashes[turn], rows[turn]
                length = np.where(size, size - -(-percent * size // 100) + 1, 0)
                kept = np.arange(len(rows)) - (np.cumsum(size) - size)[rows] < length[rows]
                prefix = hashes[kept]
                prefix_key = row_sums(ta.mix(prefix + np.uint64(9)), length)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)), pa.array(prefix.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(size), *(pa.array(x.view(np.int64)) for x in (key_a, key_b, prefix_key)), lists, bins],
                    ["id", "size", "key_a", "key_b", "prefix_key", "prefix", "histogram"],
                )

    return texts.mapInArrow(profile, "id long, size long, key_a long, key_b long, prefix_key long, prefix array<long>, histogram binary")


def histograms(hashes: np.ndarray, rows: np.ndarray, size: np.ndarray) -> pa.Array:
    """How many shingles of each set fall into each bin (255 at most). The number of bins is a
    power of two, so a finer histogram folds into a coarser one."""
    width = 1 << np.ceil(np.log2(np.maximum(size / BIN_SIZE, BINS))).astype(np.int64)
    ends = np.cumsum(width)
    bins = np.bincount((ends - width)[rows] + (hashes & (width[rows] - 1).astype(np.uint64)).astype(np.int64), minlength=int(width.sum()))
    bins = np.minimum(bins, 255).astype(np.uint8)
    return pa.array([bins[b - w:b].tobytes() for b, w in zip(ends, width, strict=True)], pa.binary())


def folded(histograms: np.ndarray, width: np.ndarray, rows: np.ndarray, level: int) -> np.ndarray:
    """The histograms of some rows, none coarser than ``level`` bins, brought to that many."""
    bins = np.empty((len(rows), level), np.int32)
    for own in np.unique(width[rows]):
        at = np.flatnonzero(width[rows] == own)
        bins[at] = np.frombuffer(b"".join(histograms[rows[at]]), np.uint8).reshape(len(at), own // level, level).sum(axis=1)
    return bins


def row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums (modulo 2**64) of consecutive runs of the given sizes."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``block``, in tables that never end inside a block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = batch.column("block").to_numpy()
        cut = int(np.searchsorted(blocks, blocks[-1]))
        if cut or (held and held[-1].column("block")[0].as_py() != blocks[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def possible_links(percent: int):
    """Links that sizes and histograms allow, as one link from each row to a lower row it is connected with."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            ids, block, size, side = (table.column(n).to_numpy() for n in ("id", "block", "size", "side"))
            bins = np.array(table.column("histogram").to_pylist(), object)
            width = np.array([len(x) for x in bins])
            levels = []
            for level in np.unique([BINS, *width]):
                rows = np.flatnonzero(width >= level)
                at = np.zeros(len(width), np.int64)
                at[rows] = np.arange(len(rows))
                levels.append((level, at, folded(bins, width, rows, level)))
            pairs, ahead = [np.zeros((2, 0), np.int64)], 1
            while ahead < len(block):
                a = np.flatnonzero(block[ahead:] == block[:-ahead])
                if not len(a):
                    break
                a = a[may_meet(side[a], side[a + ahead])]
                b = a + ahead
                for level, at, folds in levels:
                    finest = np.minimum(width[a], width[b])
                    near = finest < level
                    for own in np.array_split(np.flatnonzero(~near), (len(a) * level >> 22) + 1):
                        # |A union B| >= (|A| + |B| + least difference) / 2, and the rest is shared
                        total = size[a[own]] + size[b[own]]
                        apart = np.abs(folds[at[a[own]]] - folds[at[b[own]]]).sum(axis=1)
                        near[own] = 100 * (total - apart) >= percent * (total + apart)
                    a, b = a[near], b[near]
                pairs.append(np.stack([a, b]))
                ahead += 1
            a, b = np.concatenate(pairs, axis=1)
            root, before = np.arange(len(ids)), None
            while before is None or (root != before).any():
                before, least = root.copy(), np.minimum(root[a], root[b])
                np.minimum.at(root, a, least)
                np.minimum.at(root, b, least)
                root = root[root]
            moved = root != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    return connect


def may_meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sides 0 and 1 are two chunks that meet here; members of side 2 meet each other."""
    return (a == 2) | (a != b)


def exact_links(percent: int):
    """One link from each linked member of a block to the smallest id it is connected with."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            block, ids, side = (table.column(n).to_numpy() for n in ("block", "id", "side"))
            starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
            sets = table.column("shingles")
            found = []
            for a, b in zip(starts, [*starts[1:], len(block)], strict=True):
                if b - a > 1:
                    own = [np.frombuffer(x, np.uint64) for x in sets.slice(a, b - a).to_pylist()]
                    linked = linked_sets(own, side[a:b], percent)
                    root = lowest_connected(linked, ids[a:b])
                    found.append(np.stack([ids[a:b], root], axis=1)[root != ids[a:b]])
            if found:
                rows = np.concatenate(found)
                yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["a", "b"])

    return compare


def linked_sets(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """Which sets are similar enough, as a table of truth values."""
    size = np.array([len(x) for x in sets])
    if len(sets) == 2:
        shared = np.array([[0, 1], [1, 0]]) * len(np.intersect1d(*sets, assume_unique=True))
    else:
        member = np.repeat(np.arange(len(sets)), size)
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        member, column = member[uses[column] > 1], column[uses[column] > 1]
        _, column = np.unique(column, return_inverse=True)
        order = np.argsort(column, kind="stable")
        member, column = member[order], column[order]
        shared, width = np.zeros((len(sets), len(sets)), np.float32), 4096
        for start in range(0, int(column.max(initial=-1)) + 1, width):
            a, b = np.searchsorted(column, [start, start + width])
            part = np.zeros((len(sets), width), np.float32)
            part[member[a:b], column[a:b] - start] = 1
            shared += part @ part.T
    union = size[:, None] + size - shared
    linked = (100 * shared >= percent * union) & may_meet(side[:, None], side)
    return linked | linked.T


def lowest_connected(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    root = ids.copy()
    while True:
        new = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if (new == root).all():
            return root
        root = new


def in_chunks(key: str) -> list[Column]:
    """``block`` and ``side`` of a row whose ``key`` has ``rows`` rows: its chunk meets each other chunk once."""
    chunks = F.ceil(F.col("rows") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("id"), chunks).cast("int")
    met = F.explode(F.transform(F.sequence(F.lit(0), chunks - 1), lambda other: F.struct(
        F.xxhash64(F.col(key), F.least(own, other), F.greatest(own, other)).alias("block"),
        F.when(own == other, 2).when(own < other, 0).otherwise(1).alias("side"),
    )))
    return [met.alias("place")]


def sorted_blocks(rows: DataFrame) -> DataFrame:
    placed = rows.select("place.block", "place.side", *[c for c in rows.columns if c != "place"])
    return placed.repartition("block").sortWithinPartitions("block")


def different_blocks(met: DataFrame, percent: int, bits: int = 64) -> DataFrame:
    """One ``token, rows`` for all prefix shingles that the same groups share, from ``token, rows,
    group, size``. Pairs of groups whose sizes differ too much are left out.

    Equal members are told by two independent hashes of ``bits`` bits each, so not even
    10^12 blocks of a corpus hold two different ones with equal marks.
    """
    marks = [F.bit_xor(F.shiftrightunsigned(F.xxhash64(F.lit(n), "group"), 64 - bits)).alias(f"mark_{n}") for n in (1, 2)]
    return (
        met.groupBy("token", "rows")
        .agg(F.count(F.lit(1)).alias("groups"), *marks, F.min("size").alias("least"), F.max("size").alias("most"))
        .filter(f"not (rows = 2 and groups = 2 and 100 * least < {percent} * most)")
        .groupBy("rows", "groups", "mark_1", "mark_2").agg(F.min("token").alias("token"))
    )


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back."""
    path = run_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def near_copy_groups(documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` for every row.

    Two documents link when 100 * shared >= ``percent`` * union of their shingle sets;
    ``component_id`` is the smallest id that links lead to. NULL, empty and wordless
    texts have no shingle and link with nothing. Ids are whole numbers and should not
    repeat; a repeated id counts as one document that has each of its texts. Other
    columns are not read.
    """
    spark = documents.sparkSession
    texts = documents.select(documents[id_column].cast("long").alias("id"), documents[text_column].cast("string").alias("text"))
    profiles = stored(profiles_of(texts, words, percent), "profiles")
    keys = ["size", "key_a", "key_b"]
    classes = profiles.filter("size > 0").groupBy(*keys).agg(F.min("id").alias("class_id"), F.max("prefix_key").alias("prefix_key"))
    grouped = classes.groupBy("size", "prefix_key").agg(F.min("class_id").alias("group"), F.count(F.lit(1)).alias("members"))
    heads = classes.join(grouped, ["size", "prefix_key"]).select(F.col("class_id").alias("id"), *keys, "group", "members")
    members = profiles.join(heads, ["id", *keys])

    tokens = members.filter("id = group").select("group", "members", "size", F.explode("prefix").alias("token"))
    shared = tokens.groupBy("token").agg(F.sum("members").alias("rows")).filter("rows > 1")
    met = tokens.join(shared, "token")
    blocks = different_blocks(met, percent)
    dealt = (
        met.select("token", "group").join(blocks.select("token", "rows"), "token")
        .join(members.select("group", "id", "size", "histogram"), "group")
        .select(*in_chunks("token"), "id", "size", "histogram")
    )
    possible = connected_groups(sorted_blocks(dealt).mapInArrow(possible_links(percent), "a long, b long"))
    sizes = possible.groupBy("root").agg(F.count(F.lit(1)).alias("rows"))
    places = possible.withColumnRenamed("node", "id").join(sizes, "root").select("id", "root", "rows")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.sliced(batch, "text"):
                hashes, rows = sets_of(part.column("text"), words)
                at = np.searchsorted(rows, np.arange(len(part) + 1))
                own = pa.array([hashes[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("root"), part.column("rows"), own], ["id", "root", "rows", "shingles"])

    # Texts whose slot holds no possible copy stay where they are. On very large corpora more slots
    # are taken and more texts move; the join decides in any case.
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    taken = places.select(slot.alias("slot")).distinct()
    moved = texts.withColumn("slot", slot).join(F.broadcast(taken), "slot", "left_semi").drop("slot")
    sets = moved.join(places, "id").mapInArrow(read, "id long, root long, rows long, shingles binary").select(*in_chunks("root"), "id", "shingles")
    links = sorted_blocks(sets).mapInArrow(exact_links(percent), "a long, b long")
    roots = connected_groups(links)
    found = profiles.select("id", "size", "key_a", "key_b").join(classes, ["size", "key_a", "key_b"], "left").join(roots, F.col("class_id") == F.col("node"), "left")
    return found.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("root", "class_id", "id").alias("component_id"))
