"""Mixing of sources to target weights, by budgets handed down a tree.

The levels of the tree (say domain, language, source) are columns of the documents. A
token budget starts at the root. At each level it is split among the children by
weight; a child that can't use its share, even if its documents are repeated for the
allowed number of epochs, keeps what it can use, and its shortage goes to its siblings
by their weights. Only a shortage that siblings can't take shows up one level higher,
where that node asked for less to begin with.

A leaf turns its budget into whole epochs and a prefix of one more, in an order seeded
for that epoch. Prefixes are found without sorting a leaf in one task: rows fall into
SLICES slices of the seeded order, slice totals locate the end of the prefix, and only
the slice it falls in is sorted.

Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096


def text_tokens(text: Column) -> Column:
    """An estimate that needs no tokenizer: four bytes to a token, at least one."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1)).cast("long")


def split_budget(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Add ``budget``: the parent's ``given`` split by ``weight``, at most ``capacity`` each."""
    ratio = F.col("capacity") / F.col("weight")
    order = [ratio.asc_nulls_last(), *[F.col(c).asc() for c in nodes.columns if c.startswith("level_")]]
    upto = Window.partitionBy(*parent).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = Window.partitionBy(*parent)
    later = F.sum("weight").over(within) - F.sum("weight").over(upto)
    met = nodes.withColumn("full", (F.sum("capacity").over(upto) + ratio * later) <= F.col("given"))
    used = F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0)).over(within)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(within)
    share = (F.col("given") - used) * F.col("weight") / open_weight
    return met.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(F.least(share, F.col("capacity")))).drop("full")


def leaf_budgets(sizes: DataFrame, depth: int, weights: Sequence[Mapping[str, float]], budget: float, epochs: int, temper: float) -> DataFrame:
    """``level_0 .., size, budget`` for each leaf of ``level_0 .., size``."""
    names = [f"level_{n}" for n in range(depth)]
    above = None
    for n, own in enumerate(weights):
        weight = F.lit(1.0)
        for value, number in own.items():
            weight = F.when(F.col(names[n]) == value, F.lit(float(number))).otherwise(weight)
        size = F.sum("size").cast("double")
        nodes = sizes.groupBy(*names[: n + 1]).agg((size * epochs).alias("capacity"), F.pow(size, F.lit(temper)).alias("scale")).withColumn("weight", weight * F.col("scale"))
        nodes = nodes.withColumn("given", F.lit(float(budget))) if above is None else nodes.join(above, names[:n])
        above = split_budget(nodes, names[:n]).select(*names[: n + 1], F.col("budget").alias("given"))
    return sizes.join(above.withColumnRenamed("given", "budget"), names)


def mix_sources(
    documents: DataFrame,
    levels: Sequence[Column],
    weights: Sequence[Mapping[str, float]] | None = None,
    share: float = 1.0,
    epochs: int = 2,
    temper: float = 0.0,
    seed: int = 0,
    id_column: str = "doc_id",
    tokens: Column | None = None,
    copies_column: str = "copies",
) -> DataFrame:
    """The documents chosen, with ``copies``: how often each belongs into the mixture.

    The budget is ``share`` of all tokens. ``weights`` names positive weights of values
    at each level; others weigh 1. ``temper`` multiplies each weight by the node's size to
    that power: 0 is none, 1 keeps the corpus's own proportions. NULL in a level counts as a value of its own. A
    document belongs to a prefix if it starts inside it, so a leaf exceeds its budget by
    less than one document. ``copies_column`` names the new column. ``tokens`` gives a document's length (default: an estimate
    from its bytes). Repeated rows are chosen together; an empty table gives none. A
    column of that name is replaced; other columns may have any name.
    """
    names = [f"level_{n}" for n in range(len(levels))]
    length = text_tokens(documents["text"]) if tokens is None else tokens
    keys = [F.coalesce(c.cast("string"), F.lit("\x00")).alias(n) for n, c in zip(names, levels, strict=True)]
    narrow = documents.select(documents[id_column].alias("id"), *keys, length.alias("size"))
    sizes = narrow.groupBy(*names).agg(F.sum("size").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    budgets = leaf_budgets(sizes, len(levels), weights or [{}] * len(levels), share * total, epochs, temper)
    whole = F.floor(F.col("budget") / F.col("size") + 1e-9).cast("int")
    plans = budgets.select(*names, whole.alias("whole"), F.greatest(F.col("budget") - whole * F.col("size"), F.lit(0.0)).alias("part"))

    order = F.xxhash64(F.lit(seed), "whole", "id")
    rows = narrow.join(plans, names).withColumn("turn", order).withColumn("slice", F.pmod(F.shiftright("turn", 20), F.lit(SLICES)))
    before = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(*names, "slice").agg(F.sum("size").alias("inside")).withColumn("start", F.coalesce(F.sum("inside").over(before), F.lit(0)))
    placed = rows.join(slices, [*names, "slice"])
    edge = (F.col("start") < F.col("part")) & (F.col("start") + F.col("inside") > F.col("part"))
    earlier = Window.partitionBy(*names, "slice").orderBy("turn", "id").rowsBetween(Window.unboundedPreceding, -1)
    inner = placed.filter(edge).withColumn("start", F.col("start") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    ends = inner.select("id", "whole", "start", "part").unionByName(placed.filter(~edge).select("id", "whole", "start", "part"))
    copies = F.col("whole") + F.when(F.col("start") < F.col("part"), 1).otherwise(0)
    chosen = ends.groupBy("id").agg(F.max(copies).alias("times")).filter("times > 0")
    joined = documents.join(chosen, documents[id_column] == chosen["id"])
    return joined.select(*[documents[c] for c in documents.columns if c != copies_column], chosen["times"].alias(copies_column))
