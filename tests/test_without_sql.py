"""Queries with no exact SQL: award replay, sketches, quantiles, forecast,
atomic publication and the resumable upsert."""

import datetime as dt
import math
import uuid

import pytest
from pyspark.sql import functions as F

from builders import event, events_df, honorees_df
from shelfwatch import jobs
from shelfwatch.plans import analytics, build, scoring, sessions
from shelfwatch.session import shared_dir
from shelfwatch.sources.readers import read_inputs
from shelfwatch.sources.sinks import TableStore

SCORES_SCHEMA = ("child_id string, parish string, date_of_birth string, visit_days bigint, "
                 "total_sessions bigint, total_books bigint, genre_count bigint, "
                 "completeness_ratio double, consistency_score double, volume_score double, "
                 "diversity_score double, completeness_score double, total_score double, "
                 "score_month date")


def _folder(spark, purpose):
    return f"{shared_dir(spark)}/tests/{purpose}/{uuid.uuid4().hex}"


def _brute_force_backfill(rows, awards):
    """Month by month in plain Python, as the award cycle is described."""
    def add_months(d, k):
        y, m = divmod(d.year * 12 + d.month - 1 + k, 12)
        return dt.date(y, m + 1, 1) if d.day == 1 else None

    awards = list(awards)
    chosen = {}
    for month in sorted({r[2] for r in rows}):
        lo, hi = add_months(month, -3), add_months(month, -1)
        blocked = {c for c, a in awards if a is not None and lo <= a <= hi}
        groups = {}
        for parish, bracket, m, child, dob, score in rows:
            if m != month or (child is not None and child in blocked):
                continue
            key = (parish, bracket)
            cand = (-score, child or "￿", dob or "￿")
            if key not in groups or cand < groups[key][0]:
                groups[key] = (cand, child, score)
        for (parish, bracket), (_, child, score) in groups.items():
            chosen[(parish, bracket, month)] = (child, score)
            awards.append((child, month))
    return chosen


def test_honoree_backfill_matches_brute_force(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 8)]
    rows = []
    # Made-up readers: three compete in one parish, one is under six, one has
    # no birth date, and one parish is missing.
    readers = [("A", "P", "2014-01-01"), ("B", "P", "2014-06-01"), ("C", "P", "2013-01-01"),
               ("D", "P", "2020-01-01"), ("E", "P", None), ("F", None, "2010-01-01")]
    for i, m in enumerate(months):
        for j, (child, parish, dob) in enumerate(readers):
            score = float((i * 7 + j * 13) % 5 * 10 + 50)
            rows.append((child, parish, dob, 1, 1, 1, 1, 1.0, 0.0, 0.0, 0.0, 0.0, score, m))
    scores = spark.createDataFrame(rows, SCORES_SCHEMA)
    honorees = honorees_df(spark, [("A", "2023-12-01"), ("C", "2024-02-10"), ("Z", None)])
    got = {(r.parish, r.age_bracket, r.score_month): (r.child_id, r.total_score)
           for r in build.honoree_backfill(spark, scores, honorees,
                                           _folder(spark, "backfill")).collect()}
    bracketed = [(r.parish, r.age_bracket, r.score_month, r.child_id, r.date_of_birth,
                  r.total_score) for r in scoring.bracketed(scores).collect()]
    awards = [(r.child_id, r.award_month) for r in scoring.award_history(honorees).collect()]
    assert got == _brute_force_backfill(bracketed, awards)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_reader_estimates_within_five_percent_and_exact_below_100(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    approx = jobs.approx_readers_by_parish_month(spark, source)
    inputs = read_inputs(spark, source)
    fact = sessions.fact_sessions(inputs.events)
    from shelfwatch.operators.joins import lookup_dimension

    exact = (lookup_dimension(fact, inputs.branches, "branch_id", ["parish"])
             .groupBy("parish", F.trunc(F.to_date("partition_dt"), "month").alias("month"))
             .agg(F.count_distinct("child_id").alias("n")))
    joined = approx.join(exact, [approx.parish.eqNullSafe(exact.parish),
                                 approx.month == exact.month]).collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        if r.n < 100:
            assert r.approx_readers == r.n
        else:
            assert abs(r.approx_readers - r.n) <= 0.05 * r.n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quantiles_within_rank_tolerance(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    fact = sessions.fact_sessions(read_inputs(spark, source).events)
    values = {}
    for r in fact.filter(F.col("minutes_read").isNotNull()).select("branch_id",
                                                                    "minutes_read").collect():
        values.setdefault(r.branch_id, []).append(r.minutes_read)
    for r in analytics.minutes_read_quantiles_by_branch(fact).collect():
        v = sorted(values[r.branch_id])
        n = len(v)
        assert r.n == n
        tol = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(k - target) <= tol for k in ranks), (r.branch_id, q, got)


def test_forecast_covers_every_branch_and_day(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    fc = jobs.branch_session_forecast(spark, source)
    rows = fc.collect()
    branches = {r.branch_id for r in jobs.branch_day_counts(spark, source)
                .select("branch_id").distinct().collect()}
    assert {r.branch_id for r in rows} == branches
    assert len(rows) == 28 * len(branches)
    assert all(0 <= r.lower_sessions <= r.forecast_sessions <= r.upper_sessions for r in rows)


def test_forecast_beats_a_flat_mean_on_held_out_weeks(spark, data_dir):
    """Fit on all but the last four weeks, score those weeks (closed days as 0)."""
    from shelfwatch.plans import anomalies
    from shelfwatch.plans.forecast import branch_session_forecast

    source = f"{data_dir}/sf0.1"
    inputs = read_inputs(spark, source)
    daily = anomalies.branch_day_counts(sessions.fact_sessions(inputs.events), inputs.branches)
    cut = "2025-12-03"
    fc = branch_session_forecast(daily.filter(F.col("partition_dt") <= cut))
    actual = daily.select("branch_id", F.col("partition_dt").alias("forecast_date"),
                          F.col("sessions_on_day").cast("double").alias("actual"))
    flat = (daily.filter(F.col("partition_dt") <= cut).groupBy("branch_id")
            .agg((F.sum("sessions_on_day") / F.countDistinct("partition_dt")).alias("flat")))
    scored = (fc.join(actual, ["branch_id", "forecast_date"], "left").join(flat, "branch_id")
              .withColumn("actual", F.coalesce("actual", F.lit(0.0)))
              .agg(F.avg(F.abs(F.col("forecast_sessions") - F.col("actual"))).alias("model"),
                   F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat"))).first()
    assert scored.model < scored.flat


def test_publication_hides_stopped_runs_and_reruns_are_equal(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    inputs = read_inputs(spark, source)
    store = TableStore(spark, _folder(spark, "store"))
    first = {r.table_name: r.row_count for r in build.nightly_build(spark, inputs, store).collect()}
    before = store.read("silver", "fact_session_books").count()
    # A stopped run: files written, never committed.
    spark.range(5).write.parquet(store.table_dir("silver", "fact_session_books") + "/versions/x")
    assert store.read("silver", "fact_session_books").count() == before
    assert build.stale_versions(store)["fact_session_books"] == ["x"]
    again = {r.table_name: r.row_count
             for r in build.rebuild_after_stop(spark, inputs, store).collect()}
    assert again == first
    a = store.read("gold", "monthly_rankings")
    assert a.exceptAll(jobs.monthly_rankings(spark, source)).count() == 0


def test_upsert_resumes_after_a_stop(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    events = read_inputs(spark, source).events
    folder = _folder(spark, "upsert")
    first_half = events.filter(F.col("dt") <= "2025-09-30")
    build.upsert_fact_sessions(spark, first_half, folder)
    done = build.upsert_fact_sessions(spark, events, folder)
    expected = sessions.fact_sessions(events)
    assert done.count() == expected.count()
    assert done.exceptAll(expected).count() == 0 and expected.exceptAll(done).count() == 0
    again = build.upsert_fact_sessions(spark, events, folder)
    assert again.exceptAll(expected).count() == 0


def test_upsert_moves_a_replaced_session_out_of_an_emptied_day(spark):
    # Made-up events: the only session of 1 March is corrected on 3 March.
    rows = [event(event_id="e1", dt="2024-03-01"),
            event(event_id="e2", checked_out_at="2024-03-01T11:00:00Z", dt="2024-03-03"),
            event(event_id="e3", session_id="s2", dt="2024-03-02")]
    raw = events_df(spark, rows)
    out = build.upsert_fact_sessions(spark, raw, _folder(spark, "upsert_small"))
    got = sorted((r.session_id, r.partition_dt) for r in out.collect())
    assert got == [("s1", "2024-03-03"), ("s2", "2024-03-02")]


def test_backfill_against_history(spark):
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    rows = [(c, p, "2014-01-01", 1, 1, 1, 1, 1.0, 0.0, 0.0, 0.0, 0.0, s, m)
            for c, p, s, m in [("A", "P", 90.0, march), ("B", "P", 80.0, march),
                               ("A", "P", 70.0, april), ("B", "P", 60.0, april),
                               ("C", "Q", 50.0, april)]]
    scores = spark.createDataFrame(rows, SCORES_SCHEMA)
    # Made-up approvals: B in March (mid-month), C in April.
    honorees = honorees_df(spark, [("B", "2024-03-15"), ("C", "2024-04-01")])
    chosen = build.honoree_backfill(spark, scores, honorees, _folder(spark, "vs_history"))
    out = {(r.parish, r.score_month.month): (r.replay_child_id, tuple(r.recorded_child_ids),
                                             r.agrees)
           for r in scoring.backfill_against_history(chosen, scores, honorees).collect()}
    # March: replay picks A (B's mid-March award only blocks from May), recorded B.
    # April: A again (its March choice blocks it from April), so B; C agrees in Q.
    assert out == {("P", 3): ("A", ("B",), False), ("P", 4): ("B", (), False),
                   ("Q", 4): ("C", ("C",), True)}


def test_backfill_audit_is_consistent_on_real_tables(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    audit = jobs.honoree_backfill_vs_history(spark, source).collect()
    replay = {(r.parish, r.age_bracket, r.score_month): r.child_id
              for r in jobs.honoree_backfill(spark, source).collect()}
    awarded = {r.child_id for r in read_inputs(spark, source).honorees.collect()}
    assert {(r.parish, r.age_bracket, r.score_month): r.replay_child_id
            for r in audit if r.replay_child_id is not None} == replay
    for r in audit:
        assert r.agrees == (r.replay_child_id in r.recorded_child_ids)
        assert set(r.recorded_child_ids) <= awarded
