"""Past states against separate runs over the events that had arrived by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import book, children_df, event, events_df, honorees_df
from shelfwatch.plans import past_states, scoring
from shelfwatch.plans.pipeline import Pipeline
from shelfwatch.sources.readers import Inputs, read_inputs


def next_month(day):
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def cut(inputs, before):
    return Inputs(inputs.events.filter(F.col("dt") < before.isoformat()), inputs.children,
                  inputs.honorees, inputs.branches)


def months_of(inputs):
    days = [r[0] for r in inputs.events.select("dt").distinct().collect()]
    return sorted({dt.date.fromisoformat(d).replace(day=1) for d in days})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_review_equals_a_run_on_that_morning(spark, data_dir, scale):
    inputs = read_inputs(spark, f"{data_dir}/{scale}")
    found = {}
    for r in past_states.anomaly_reviews(Pipeline(inputs).checkouts, inputs.branches).collect():
        found.setdefault(r.review_month, []).append(tuple(r)[1:])
    for month in months_of(inputs):
        run_day = next_month(month)
        report = Pipeline(cut(inputs, run_day), as_of=f"{run_day} 06:00:00").anomalies.collect()
        expected = [tuple(r) for r in report if r.partition_dt >= month.isoformat()]
        assert sorted(found.pop(month, []), key=repr) == sorted(expected, key=repr), month
    assert found == {}


def test_a_baseline_reaches_back_over_a_long_closure(spark):
    """A branch is active in January, closed for months, and then busy on one day."""
    from shelfwatch.plans.staging import stage_checkouts

    def visits(day, count, first=0):
        return [event(session_id=f"{day}-{n}", event_id=f"e{day}-{n}", child_id=f"c{n}", dt=day,
                      checked_in_at=f"{day}T10:00:00Z", checked_out_at=f"{day}T11:00:00Z")
                for n in range(first, first + count)]

    rows = [r for n in range(1, 31) for r in visits(f"2024-01-{n:02}", 2)] + visits("2024-07-03", 9)
    # In August another event takes five of the sessions of July away from it.
    rows += [event(session_id=f"2024-07-03-{n}", event_id="later", child_id=f"c{n}", dt="2024-08-02",
                   checked_in_at="2024-07-03T10:00:00Z", checked_out_at="2024-07-03T12:00:00Z") for n in range(5)]
    branches = spark.createDataFrame([("b1", "Town", "P", None)], "branch_id string, branch_name string, parish string, county string")
    flags = past_states.anomaly_reviews(stage_checkouts(events_df(spark, rows)), branches).filter("flag_type = 'SPIKE'").collect()
    assert [(r.partition_dt, r.sessions_on_day, r.rolling_avg_28d, r.flagged_at) for r in flags] == [
        ("2024-07-03", 9, 2.0, "2024-08-01 06:00:00")]


def changes(inputs):
    p = Pipeline(inputs)
    return past_states.late_score_changes(p.checkouts, p.checkout_events, inputs.children, inputs.honorees)


def state(inputs, month=None):
    """Scores and shortlist of one month, or of all."""
    scores = Pipeline(inputs).scores
    if month:
        scores = scores.filter(F.col("score_month") == F.lit(month))
    rows = scoring.monthly_rankings_per_month_from(scores, inputs.honorees)
    listed = {tuple(r[k] for k in scoring.METRIC_KEYS) for r in scoring.honoree_candidates_from(rows).collect()}
    return {tuple(r[k] for k in scoring.METRIC_KEYS): (r.total_score, tuple(r[k] for k in scoring.METRIC_KEYS) in listed)
            for r in scores.collect()}


def test_changes_equal_the_difference_of_separate_runs(spark, data_dir):
    inputs = read_inputs(spark, f"{data_dir}/sf0.001")
    now = state(inputs)
    expected = set()
    for month in sorted({k[3] for k in now}):
        closed = state(cut(inputs, next_month(month)), month)
        for key in closed.keys() | {k for k in now if k[3] == month}:
            a, b = closed.get(key, (None, False)), now.get(key, (None, False))
            if a != b:
                expected.add((*key, a[0], b[0], a[1], b[1]))
    found = [tuple(r) for r in changes(inputs).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0


def test_a_late_genre_alone_changes_a_score(spark):
    """The first reader's two books shared a genre until another reader's event came in April."""
    rows = [event(books=[book("One", "A"), book("Two", "A")]),
            event(session_id="s2", event_id="e2", child_id="c2", dt="2024-04-02", checked_in_at="2024-04-02T10:00:00Z",
                  checked_out_at="2024-04-02T10:30:00Z", books=[book("two", "B")])]
    inputs = Inputs(events_df(spark, rows), children_df(spark, []), honorees_df(spark, []), None)
    found = changes(inputs).collect()
    assert [(r.child_id, r.score_month.isoformat(), r.score_now - r.score_at_close) for r in found] == [("c1", "2024-03-01", 4.0)]
    assert found[0].candidate_at_close and found[0].candidate_now
