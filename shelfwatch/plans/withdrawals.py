"""Erasure of readers who withdrew their registration, through inputs and stored tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import sized_broadcast
from ..session import ensure_checkpoint_dir
from ..sources.readers import Inputs
from ..sources.sinks import TableStore
from . import staging
from .anomalies import DEFAULT_AS_OF
from .build import BUILT_BY, publish_tables
from .pipeline import PUBLISHED_TABLES, Pipeline

# Inputs that name readers: table, its field in ``Inputs``, and where it holds the reader's id.
READER_INPUTS = [("bronze_checkouts_raw", "events", "payload.child_id"),
                 ("children_dim", "children", "child_id"),
                 ("monthly_honorees", "honorees", "child_id")]
QUARANTINE = "quarantine_invalid_events"


def unregistered_readers(inputs: Inputs) -> DataFrame:
    """``child_id`` of every reader in the events or awards who isn't registered."""
    seen = (inputs.events.select(F.col("payload.child_id").alias("child_id"))
            .unionByName(inputs.honorees.select("child_id")))
    return seen.dropna().distinct().join(inputs.children.select("child_id"), "child_id", "left_anti")


def without_readers(table: DataFrame, gone: DataFrame, column: str = "child_id") -> DataFrame:
    """The rows that carry none of the ids in ``gone``; rows without an id stay."""
    return table.join(gone.select(F.col("child_id").alias("__gone")), F.col(column) == F.col("__gone"),
                      "left_anti")


def cleaned_inputs(inputs: Inputs, store: TableStore) -> Inputs:
    """``inputs`` with the cleaned copies that the store holds, for the builds that follow."""
    return replace(inputs, **{field: store.read("inputs", name) for name, field, _ in READER_INPUTS})


def erase_readers(spark: SparkSession, inputs: Inputs, store: TableStore,
                  child_ids: DataFrame | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Erase readers; returns ``table_name, rows_before, rows_after``.

    ``child_ids`` has one column ``child_id``; by default all unregistered readers go. The store
    receives copies of the inputs without these readers, then the nightly tables and the
    quarantine as built from the copies: another reader's event may now win a shared session, and
    scores and ranks move. The tables with these readers are built to be counted and aren't
    stored. Staging works row by row, so the staged events are filtered and not
    parsed again. Last, every version but the new one is given up. It can't be read any more, and
    its files may be removed. A stopped run is repeated with the same inputs; erasing the same
    ids again leads to equal tables.
    """
    ensure_checkpoint_dir(spark)
    ids = unregistered_readers(inputs) if child_ids is None else child_ids.select("child_id").dropna().distinct()
    gone = sized_broadcast(ids.checkpoint())
    counts = {name: [getattr(inputs, field).count()] for name, field, _ in READER_INPUTS}

    before = Pipeline(inputs, as_of=as_of).staged_for_tables(store)
    before.scores = before.scores.checkpoint()
    for name, _, _ in PUBLISHED_TABLES:
        counts[name] = [getattr(before, BUILT_BY[name]).count()]
    counts[QUARANTINE] = [before.quarantine.count()]

    for name, field, column in READER_INPUTS:
        kept = without_readers(getattr(inputs, field), gone, column)
        counts[name].append(store.publish(kept, "inputs", name).rows)
    after = Pipeline(cleaned_inputs(inputs, store), store, as_of, replace=True)
    after.checkouts = without_readers(before.checkouts, gone)
    after.checkout_events = without_readers(before.checkout_events, gone)
    for row in publish_tables(after.staged()).collect():
        counts[row["table_name"]].append(row["row_count"])
    quarantine = staging.quarantine_invalid_events(after.inputs.events)
    counts[QUARANTINE].append(store.publish(quarantine, "silver", QUARANTINE).rows)

    written = [("inputs", name) for name, _, _ in READER_INPUTS]
    written += [(layer, name) for name, layer, _ in PUBLISHED_TABLES]
    for layer, name in [*written, ("staging", "checkouts"), ("staging", "checkout_events"), ("silver", QUARANTINE)]:
        store.keep_only_current(layer, name)
    return spark.createDataFrame([(name, *n) for name, n in counts.items()],
                                 "table_name string, rows_before long, rows_after long")
