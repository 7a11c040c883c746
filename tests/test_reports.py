"""Hand-computed cases for the health and analytics reports."""

import datetime as dt

from builders import branches_df, event, events_df
from shelfwatch.plans import analytics, reports, sessions


def test_late_arrivals_count_days_after_the_event(spark):
    rows = [event(event_id="a", checked_out_at="2024-03-01T10:30:00Z", dt="2024-03-04"),
            event(event_id="b", checked_out_at="2024-03-03T10:30:00-05:00", dt="2024-03-04"),
            event(event_id="c", event_type="checkin", checked_in_at="2024-03-04T09:00:00Z",
                  checked_out_at=None, dt="2024-03-04"),
            event(event_id="d", event_type="CHECKOUT", dt="2024-03-04"),
            event(event_id="e", checked_out_at="2024-03-04 10:30", dt="2024-03-04")]
    r = analytics.late_arrival_report(events_df(spark, rows)).collect()[0]
    assert (r.events, r.dated_events, r.late_events, r.max_lag_days, r.mean_lag_days) == (
        5, 3, 2, 3, 2.0)


def test_duplicate_deliveries_and_multi_event_sessions(spark):
    twice = event(event_id="a", session_id="s1", dt="2024-03-01")
    fix = event(event_id="b", session_id="s1", checked_out_at="2024-03-01T11:00:00Z",
                dt="2024-03-02")
    other = event(event_id="c", session_id="s2", dt="2024-03-01")
    r = {x.partition_dt: (x.checkout_rows, x.exact_repeats, x.multi_event_sessions)
         for x in analytics.duplicate_delivery_report(events_df(spark, [twice, twice, fix, other]))
         .collect()}
    assert r == {"2024-03-01": (3, 1, 1), "2024-03-02": (1, 0, 1)}


def test_unmatched_checkins(spark):
    rows = [event(event_type="checkin", session_id="open", child_id="x", dt="2024-03-02"),
            event(event_type="checkin", session_id="open", child_id="y", dt="2024-03-01"),
            event(event_type="checkin", session_id="closed"),
            event(event_type="checkout", session_id="closed"),
            event(event_type="checkin", session_id="legacy"),
            event(event_type="CHECKOUT", session_id="legacy")]
    out = [tuple(r) for r in analytics.unmatched_checkins(events_df(spark, rows)).collect()]
    assert sorted(out) == [("legacy", "c1", 1, "2024-03-01"), ("open", "y", 2, "2024-03-01")]


def _fact(spark, visits):
    rows = []
    for n, (child, day, branch) in enumerate(visits):
        t = f"{day}T10:00:00Z"
        rows.append(event(event_id=f"e{n}", session_id=f"s{n}", child_id=child, branch_id=branch,
                          checked_in_at=t, checked_out_at=t, dt=day))
    return sessions.fact_sessions(events_df(spark, rows))


def test_longest_streak_takes_the_earliest_on_ties(spark):
    days = ["2024-03-01", "2024-03-02", "2024-03-05", "2024-03-06", "2024-03-06", "2024-03-09"]
    out = analytics.child_visit_streaks(_fact(spark, [("a", d, "b1") for d in days])).collect()
    assert [(r.visit_days, r.longest_streak_days, r.streak_start) for r in out] == [
        (5, 2, dt.date(2024, 3, 1))]


def test_retention_cohorts(spark):
    visits = [("a", "2024-01-05", "b1"), ("a", "2024-03-01", "b1"), ("b", "2024-01-20", "b1"),
              ("c", "2024-02-02", "b1"), ("c", "2024-03-03", "b1")]
    out = {(r.cohort_month.month, r.months_since): (r.active_readers, r.cohort_size, r.retention)
           for r in analytics.reader_retention_cohorts(_fact(spark, visits)).collect()}
    assert out == {(1, 0): (2, 2, 1.0), (1, 2): (1, 2, 0.5), (2, 0): (1, 1, 1.0),
                   (2, 1): (1, 1, 1.0)}


def test_branch_report_merges_unknown_branches_into_one_row(spark):
    fact = _fact(spark, [("a", "2024-03-01", "b1"), ("b", "2024-03-01", "x1"),
                         ("c", "2024-03-01", "x2"), ("d", "2024-03-01", None)])
    branches = branches_df(spark, [("b1", "Central", "North", None)])
    rows = {r.branch_name: r.total_sessions
            for r in reports.branch_daily_report(fact, branches).collect()}
    assert rows == {"Central": 1, None: 3}
