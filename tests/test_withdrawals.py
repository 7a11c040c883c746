"""Erasure of readers.  All ids, titles and times are made up for the tests."""

import uuid

import pytest

from builders import book, branches_df, children_df, event, events_df, honorees_df
from shelfwatch.plans import build, withdrawals
from shelfwatch.plans.pipeline import PUBLISHED_TABLES, Pipeline
from shelfwatch.session import shared_dir
from shelfwatch.sources.readers import Inputs, read_inputs
from shelfwatch.sources.sinks import TableStore, list_names


def new_store(spark):
    return TableStore(spark, f"{shared_dir(spark)}/tests/withdrawals/{uuid.uuid4().hex}")


def test_unregistered_readers_leave_every_table(spark):
    events = [
        event(event_id="e1", session_id="shared", child_id="kept", books=[book("Common")]),
        event(event_id="e2", session_id="shared", child_id="gone", checked_out_at="2024-03-01T11:00:00Z", books=[book("Secret")]),
        event(event_id="e3", session_id="own", child_id="gone", books=[book("Common")]),
        event(event_id="e4", session_id="nobody", child_id=None),
        event(event_id="e5", session_id="bad", child_id="gone", minutes_read="many"),
        event("checkin", event_id="e6", session_id="open", child_id="gone"),
        event(event_id="e7", session_id="near", child_id="gone "),  # differs by a space and isn't registered either
    ]
    children = spark.createDataFrame([tuple("kept" if f.name == "child_id" else None for f in children_df(spark, []).schema)], children_df(spark, []).schema)
    awards = honorees_df(spark, []).schema
    honorees = spark.createDataFrame([tuple(c if f.name == "child_id" else None for f in awards) for c in ("kept", "award only", None)], awards)
    inputs = Inputs(events_df(spark, events), children, honorees, branches_df(spark, []))
    store = new_store(spark)
    rows = {r.table_name: (r.rows_before, r.rows_after) for r in withdrawals.erase_readers(spark, inputs, store).collect()}
    assert rows["bronze_checkouts_raw"] == (7, 2)
    assert rows["children_dim"] == (1, 1) and rows["monthly_honorees"] == (3, 2)
    assert rows["fact_sessions"] == (4, 2) and rows["dim_books"] == (2, 1)
    assert rows["quarantine_invalid_events"] == (1, 0) and len(rows) == 9
    winners = {r.session_id: r.child_id for r in store.read("silver", "fact_sessions").collect()}
    assert winners == {"shared": "kept", "nobody": None}
    for name, layer, _ in PUBLISHED_TABLES:  # no table was ever stored with the readers
        assert len(list_names(spark, f"{store.table_dir(layer, name)}/versions")) == 1


def test_tables_equal_a_build_without_the_readers(spark, data_dir):
    inputs = read_inputs(spark, f"{data_dir}/sf0.001")
    ids = [r[0] for r in inputs.children.select("child_id").dropna().distinct().orderBy("child_id").limit(5).collect()]
    store = new_store(spark)
    build.nightly_build(spark, inputs, store)
    earlier = store.current("silver", "fact_sessions")
    asked = spark.createDataFrame([(i,) for i in [*ids, ids[0], "found nowhere", None]], "child_id string")
    first = withdrawals.erase_readers(spark, inputs, store, asked)

    listed = ", ".join(f"'{i}'" for i in ids)
    plain = Pipeline(Inputs(inputs.events.filter(f"payload.child_id is null or payload.child_id not in ({listed})"),
                            inputs.children.filter(f"child_id is null or child_id not in ({listed})"),
                            inputs.honorees.filter(f"child_id is null or child_id not in ({listed})"), inputs.branches))
    for name, layer, _ in PUBLISHED_TABLES:
        stored, expected = store.read(layer, name), getattr(plain, build.BUILT_BY[name])
        assert stored.exceptAll(expected).count() == expected.exceptAll(stored).count() == 0, name
    assert store.read("silver", "quarantine_invalid_events").exceptAll(plain.quarantine).count() == 0
    with pytest.raises(FileNotFoundError):
        store.read("silver", "fact_sessions", earlier)

    after = {r.table_name: r.rows_after for r in first.collect()}
    again = withdrawals.erase_readers(spark, withdrawals.cleaned_inputs(inputs, store), store, asked)
    assert {r.table_name: (r.rows_before, r.rows_after) for r in again.collect()} == {t: (n, n) for t, n in after.items()}
