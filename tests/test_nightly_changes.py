"""Changes between two builds, and jobs that keep their tables in one place."""

import uuid

from pyspark.sql import functions as F

from builders import branches_df, children_df, event, events_df, honorees_df
from shelfwatch import jobs
from shelfwatch.plans import build
from shelfwatch.plans.pipeline import PUBLISHED_TABLES, Pipeline
from shelfwatch.session import shared_dir
from shelfwatch.sources.readers import Inputs, read_inputs
from shelfwatch.sources.sinks import TableStore, list_names


def folder(spark):
    return f"{shared_dir(spark)}/tests/changes/{uuid.uuid4().hex}"


def test_rows_are_compared_as_collections(spark):
    schema = "a string, b string"
    before = spark.createDataFrame([("x", None)] * 3 + [(None, "x"), ("kept", "1")], schema)
    after = spark.createDataFrame([("x", None), ("kept", "1"), ("new", "1"), ("new", "1")], schema)
    assert tuple(build.row_changes(before, after).first()) == (5, 4, 2, 3)
    assert tuple(build.row_changes(before.limit(0), before.limit(0)).first()) == (0, 0, 0, 0)


def test_changes_equal_those_between_two_separate_builds(spark, data_dir):
    inputs = read_inputs(spark, f"{data_dir}/sf0.001")
    store = TableStore(spark, folder(spark))
    found = {r.table_name: tuple(r)[1:] for r in build.nightly_changes(spark, inputs, store, "2025-10-15").collect()}
    states = [Pipeline(Inputs(inputs.events.filter(c), inputs.children, inputs.honorees, inputs.branches))
              for c in (F.col("dt") < "2025-10-15", F.col("dt") <= "2025-10-15")]
    for name, layer, _ in PUBLISHED_TABLES:
        before, after = (getattr(s, build.BUILT_BY[name]).drop("parish_rank") for s in states)
        assert found[name] == (before.count(), after.count(), after.exceptAll(before).count(), before.exceptAll(after).count())
        assert store.read(layer, name).count() == found[name][1]
    assert found["fact_sessions"][2] > 0


def test_the_first_night_starts_from_nothing(spark):
    inputs = Inputs(events_df(spark, [event()]), children_df(spark, []), honorees_df(spark, []), branches_df(spark, []))
    found = {r.table_name: tuple(r)[1:] for r in build.nightly_changes(spark, inputs, TableStore(spark, folder(spark))).collect()}
    assert found["fact_sessions"] == (0, 1, 1, 0) and found["dim_books"] == (0, 0, 0, 0)


def test_a_job_replaces_its_table_in_a_fixed_place(spark, data_dir):
    place = folder(spark)
    first = jobs.fact_sessions(spark, f"{data_dir}/sf0.001", place).count()
    store = TableStore(spark, place)
    version = store.current("silver", "fact_sessions")["version"]
    assert jobs.fact_sessions(spark, f"{data_dir}/sf0.001", place).count() == first
    assert store.current("silver", "fact_sessions")["version"] != version


def test_discarded_output_is_recorded(spark):
    store = TableStore(spark, folder(spark))
    table = spark.range(3).toDF("n")
    store.publish(table, "silver", "t")
    table.write.parquet(f"{store.table_dir('silver', 't')}/versions/stopped")
    assert store.unpublished_versions("silver", "t") == ["stopped"]
    store.discard("silver", "t", ["stopped"])
    assert store.unpublished_versions("silver", "t") == [] and store.discarded("silver", "t") == {"stopped"}


def test_staging_publishes_its_quarantine(spark, data_dir):
    jobs.stage_checkouts(spark, f"{data_dir}/sf0.01")
    expected = jobs.quarantine_invalid_events(spark, f"{data_dir}/sf0.01").count()
    assert spark.table("stage_checkouts_quarantine").count() == expected > 0


def test_both_builds_share_their_staged_events(spark):
    inputs = Inputs(events_df(spark, [event(), event(event_id="e2", session_id="s2", dt="2024-03-02")]),
                    children_df(spark, [("c1", "North", "2015-05-05")]), honorees_df(spark, []),
                    branches_df(spark, [("b1", "Main", "North", "County")]))
    store = TableStore(spark, folder(spark))
    changes = {r.table_name: (r.rows_before, r.rows_after) for r in build.nightly_changes(spark, inputs, store).collect()}
    assert changes["fact_sessions"] == (1, 2)
    assert len(list_names(spark, f"{store.table_dir('staging', 'checkouts')}/versions")) == 1
