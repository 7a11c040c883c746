"""Streams over a folder that grows: restart from the checkpoint, late
corrections, and withdrawn flags."""

import uuid

import pytest
from pyspark.sql import functions as F

from builders import branches_df, children_df, event, events_df, honorees_df
from shelfwatch.functions import parsing
from shelfwatch.plans import anomalies, build, sessions, staging
from shelfwatch.session import shared_dir
from shelfwatch.sources.day_tables import DayTable
from shelfwatch.sources.readers import read_inputs
from shelfwatch.sources.sinks import list_names
from shelfwatch.streaming import jobs as stream_jobs


def _source(spark):
    folder = f"{shared_dir(spark)}/tests/stream_source/{uuid.uuid4().hex}"
    # Made-up side tables for the stream tests.
    children_df(spark, [("a", "North", "2015-01-01")]).write.parquet(f"{folder}/children_dim.parquet")
    honorees_df(spark, [("a", "2024-01-01")]).write.parquet(f"{folder}/monthly_honorees.parquet")
    branches_df(spark, [("b1", "Central", "North", None)]).write.parquet(
        f"{folder}/dim_branches.parquet")
    return folder


def _deliver(spark, folder, rows):
    events_df(spark, rows).coalesce(1).write.mode("append").parquet(
        f"{folder}/bronze_checkouts_raw.parquet")


def _day(n, day="2024-03-01"):
    t = f"{day}T10:00:0{n}Z"
    return event(event_id=f"e{n}", session_id=f"s{n}", child_id="a" if n < 3 else "b",
                 branch_id="b1", checked_in_at=t, checked_out_at=t, dt=day)


def test_fact_stream_restarts_without_loss_or_duplication(spark, data_dir):
    raw = read_inputs(spark, f"{data_dir}/sf0.001").events
    folder = _source(spark)
    root = f"{shared_dir(spark)}/tests/stream_root/{uuid.uuid4().hex}"
    parts = [raw.filter(F.col("dt") < "2025-09-01"),
             raw.filter((F.col("dt") >= "2025-09-01") & (F.col("dt") < "2025-11-01")),
             raw.filter(F.col("dt") >= "2025-11-01")]
    for part in parts[:2]:
        part.write.mode("append").parquet(f"{folder}/bronze_checkouts_raw.parquet")
    stream_jobs.stream_fact_sessions(spark, folder, root)
    # Rerun on the same checkpoint with nothing new, then with the last part.
    stream_jobs.stream_fact_sessions(spark, folder, root)
    parts[2].write.mode("append").parquet(f"{folder}/bronze_checkouts_raw.parquet")
    got = stream_jobs.stream_fact_sessions(spark, folder, root)
    expected = sessions.fact_sessions(raw)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_concentration_flags_are_withdrawn_by_a_later_correction(spark):
    folder = _source(spark)
    root = f"{shared_dir(spark)}/tests/stream_root/{uuid.uuid4().hex}"
    _deliver(spark, folder, [_day(1), _day(2), _day(3), _day(4)])
    first = stream_jobs.stream_concentration_flags(spark, folder, root)
    assert sorted(r.top_child_id for r in first.collect()) == ["a", "b"]
    # A corrected check-out of s1 arrives three days later and wins.
    fix = event(event_id="e1b", session_id="s1", child_id="a", branch_id="b1",
                checked_in_at="2024-03-01T10:00:01Z", checked_out_at="2024-03-01T11:00:00Z",
                dt="2024-03-04")
    _deliver(spark, folder, [fix])
    current = stream_jobs.stream_concentration_flags(spark, folder, root)
    assert current.count() == 0
    changes = spark.read.parquet(f"{root}/concentration_changes")
    withdrawn = sorted(r.top_child_id for r in changes.filter("change = 'withdrawn'").collect())
    assert withdrawn == ["a", "b"]
    fact = sessions.fact_sessions(read_inputs(spark, folder).events)
    daily = anomalies.branch_day_counts(fact, read_inputs(spark, folder).branches)
    assert anomalies.detect_concentration(fact, daily).count() == 0


def test_branch_daily_stream_moves_a_replaced_session(spark):
    folder = _source(spark)
    root = f"{shared_dir(spark)}/tests/stream_root/{uuid.uuid4().hex}"
    _deliver(spark, folder, [_day(1), _day(3)])
    stream_jobs.stream_branch_daily(spark, folder, root)
    fix = event(event_id="e1b", session_id="s1", child_id="a", branch_id="b1",
                checked_in_at="2024-03-01T10:00:01Z", checked_out_at="2024-03-01T11:00:00Z",
                dt="2024-03-04")
    _deliver(spark, folder, [fix])
    rows = {r.partition_dt: r.total_sessions
            for r in stream_jobs.stream_branch_daily(spark, folder, root).collect()}
    assert rows == {"2024-03-01": 1, "2024-03-04": 1}


def test_bronze_health_stream_counts_each_delivery_once(spark):
    folder = _source(spark)
    root = f"{shared_dir(spark)}/tests/stream_root/{uuid.uuid4().hex}"
    _deliver(spark, folder, [_day(1), _day(1)])
    stream_jobs.stream_bronze_health(spark, folder, root)
    _deliver(spark, folder, [_day(3)])
    rows = stream_jobs.stream_bronze_health(spark, folder, root).collect()
    assert [(r.partition_dt, r.raw_events) for r in rows] == [("2024-03-01", 3)]


def test_fact_stream_reads_day_folders(spark):
    folder = _source(spark)
    # Made-up deliveries in one folder for each arrival day.
    events_df(spark, [_day(1), _day(2, "2024-03-02")]).write.partitionBy("dt").parquet(
        f"{folder}/bronze_checkouts_raw.parquet")
    root = f"{shared_dir(spark)}/tests/stream_root/{uuid.uuid4().hex}"
    rows = stream_jobs.stream_fact_sessions(spark, folder, root).collect()
    assert sorted(r.partition_dt for r in rows) == ["2024-03-01", "2024-03-02"]


def test_report_is_complete_after_a_stop_between_merge_and_refresh(spark, monkeypatch):
    folder = _source(spark)
    root = f"{shared_dir(spark)}/tests/stream_root/{uuid.uuid4().hex}"
    _deliver(spark, folder, [_day(1), _day(3)])
    stream_jobs.stream_branch_daily(spark, folder, root)
    fix = event(event_id="e1b", session_id="s1", child_id="a", branch_id="b1",
                checked_in_at="2024-03-01T10:00:01Z", checked_out_at="2024-03-01T11:00:00Z",
                dt="2024-03-04")
    _deliver(spark, folder, [fix])

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(stream_jobs.reports, "branch_daily_report", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            stream_jobs.stream_branch_daily(spark, folder, root)
    rows = {r.partition_dt: r.total_sessions
            for r in stream_jobs.stream_branch_daily(spark, folder, root).collect()}
    assert rows == {"2024-03-01": 1, "2024-03-04": 1}


def test_upsert_applies_a_day_that_lands_late(spark):
    folder = f"{shared_dir(spark)}/tests/upsert/{uuid.uuid4().hex}"
    later, earlier = _day(2, "2024-03-02"), _day(1)
    build.upsert_fact_sessions(spark, events_df(spark, [later]), folder)
    rows = build.upsert_fact_sessions(spark, events_df(spark, [later, earlier]), folder).collect()
    assert sorted(r.session_id for r in rows) == ["s1", "s2"]


def test_files_that_wait_are_merged_at_once(spark):
    folder = _source(spark)
    root = f"{shared_dir(spark)}/tests/stream_root/{uuid.uuid4().hex}"
    for n in (1, 2, 3):
        _deliver(spark, folder, [_day(n)])
    assert stream_jobs.stream_fact_sessions(spark, folder, root).count() == 3
    assert build.fact_table(spark, root).state()[0] == 1


def test_health_counts_of_waiting_files_are_written_at_once(spark):
    folder = _source(spark)
    root = f"{shared_dir(spark)}/tests/stream_root/{uuid.uuid4().hex}"
    for n in (1, 2, 3):
        _deliver(spark, folder, [_day(n)])
    assert stream_jobs.stream_bronze_health(spark, folder, root).first().raw_events == 3
    assert len(list_names(spark, f"{root}/bronze_health/versions")) == 1


def _corrected(n, day):
    """A later check-out of session s1, made up for the test."""
    return event(event_id=f"f{n}", session_id="s1", child_id="a", branch_id="b1", checked_in_at="2024-03-01T10:00:01Z",
                 checked_out_at=f"2024-03-01T1{n}:00:00Z", dt=day)


def test_upsert_writes_each_row_once_and_resumes_after_a_stop(spark, monkeypatch):
    folder = f"{shared_dir(spark)}/tests/upsert/{uuid.uuid4().hex}"
    days = [[_day(1), _day(2)], [_corrected(2, "2024-03-02"), _day(3, "2024-03-02")],
            [_corrected(1, "2024-03-03"), _corrected(3, "2024-03-03")], [_day(4, "2024-03-04")]]
    events = events_df(spark, [e for day in days for e in day])
    commit, seen = DayTable.commit, []

    def stop_after_two(table, *args, **notes):
        if len(notes.get("applied_days", [])) > 2:
            raise RuntimeError("stopped for the test")
        commit(table, *args, **notes)
        if "applied_days" in notes:
            seen.append(sorted((r.session_id, r.event_id) for r in table.read().collect()))

    with monkeypatch.context() as patch:
        patch.setattr(DayTable, "commit", stop_after_two)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            build.upsert_fact_sessions(spark, events, folder)
    assert seen == [[("s1", "e1"), ("s2", "e2")], [("s1", "f2"), ("s2", "e2"), ("s3", "e3")]]
    written = spark.read.option("recursiveFileLookup", True).parquet(f"{folder}/fact/versions")
    assert sorted(r.event_id for r in written.collect()) == ["e1", "e2", "e3", "e4", "f2", "f3"]
    got, expected = build.upsert_fact_sessions(spark, events, folder), sessions.fact_sessions(events)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_values_with_a_final_newline_do_not_parse(spark):
    row = spark.range(1).select(
        parsing.parse_int_strict(F.lit("20\n")).alias("n"), parsing.parse_date_strict(F.lit("2015-01-01\n")).alias("d"),
        parsing.parse_iso_wallclock(F.lit("2024-03-01T10:00:00Z\n")).alias("t")).first()
    assert row.n is None and row.d is None and row.t is None


def test_a_batch_is_parsed_once_and_keeps_every_rejected_row(spark, monkeypatch):
    folder = _source(spark)
    root = f"{shared_dir(spark)}/tests/stream_root/{uuid.uuid4().hex}"
    # Made-up rows: one rejected twice, byte for byte, for a session that also has a valid row.
    bad = event(event_id="bad", session_id="s1", minutes_read="many")
    _deliver(spark, folder, [_day(1), bad, bad, event(event_id="worse", session_id=None, auto_checkout="perhaps")])
    parse, calls = staging.parsed_checkouts, []
    monkeypatch.setattr(staging, "parsed_checkouts", lambda *a: calls.append(1) or parse(*a))
    assert stream_jobs.stream_fact_sessions(spark, folder, root).count() == 1
    assert len(calls) == 1
    rejected = spark.read.parquet(f"{root}/quarantine").drop("batch")
    expected = staging.quarantine_invalid_events(read_inputs(spark, folder).events)
    assert sorted(map(str, rejected.collect())) == sorted(map(str, expected.collect())) and rejected.count() == 3
