"""Hand-computed cases for the spike, silence and concentration signals."""

import datetime as dt

from builders import branches_df, event, events_df
from shelfwatch.plans import anomalies, sessions

AS_OF = "2024-04-29 12:00:00"


def _day(base: str, offset: int) -> str:
    return (dt.date.fromisoformat(base) + dt.timedelta(days=offset)).isoformat()


def _sessions(spark, per_day):
    """per_day: list of (branch, day, child, count)."""
    rows = []
    n = 0
    for branch, day, child, count in per_day:
        for _ in range(count):
            n += 1
            t = f"{day}T10:00:00Z"
            rows.append(event(event_id=f"e{n}", session_id=f"s{n}", child_id=child,
                              branch_id=branch, checked_in_at=t, checked_out_at=t, dt=day))
    return sessions.fact_sessions(events_df(spark, rows))


def _branches(spark):
    return branches_df(spark, [("b1", "Central", "North", None), ("b2", "Harbour", "South", "X")])


def test_spike_after_seven_active_days(spark):
    days = [("b1", _day("2024-03-01", i), f"c{i}", 2) for i in range(7)]
    days.append(("b1", "2024-03-08", "cx", 6))
    daily = anomalies.branch_day_counts(_sessions(spark, days), _branches(spark))
    rows = anomalies.detect_spikes(daily).collect()
    assert [(r.partition_dt, r.rolling_avg_28d, r.spike_ratio) for r in rows] == [
        ("2024-03-08", 2.0, 3.0)]
    assert rows[0].notes == "6 sessions vs 28-day avg of 2.0 (3.0x baseline)"


def test_no_spike_with_six_prior_days_or_below_floor(spark):
    six = [("b1", _day("2024-03-01", i), f"c{i}", 2) for i in range(6)] + [
        ("b1", "2024-03-07", "cx", 6)]
    daily = anomalies.branch_day_counts(_sessions(spark, six), _branches(spark))
    assert anomalies.detect_spikes(daily).count() == 0
    low = [("b1", _day("2024-03-01", i), f"c{i}", 1) for i in range(7)] + [
        ("b1", "2024-03-08", "cx", 4)]
    daily = anomalies.branch_day_counts(_sessions(spark, low), _branches(spark))
    assert anomalies.detect_spikes(daily).count() == 0


def test_calendar_baseline_counts_closed_days_as_zero(spark):
    days = [("b1", "2024-03-01", "a", 2), ("b1", "2024-03-03", "b", 2),
            ("b1", "2024-03-05", "c", 2)]
    daily = anomalies.branch_day_counts(_sessions(spark, days), _branches(spark))
    rows = {r.partition_dt: (r.rolling_avg_28d, r.days_in_window)
            for r in anomalies.calendar_day_baseline(daily).collect()}
    assert rows == {"2024-03-01": (None, 0), "2024-03-03": (1.0, 2), "2024-03-05": (1.0, 4)}


def test_silence_window_bounds(spark):
    a_days = [("b1", _day("2024-04-01", i), f"a{i}", 1) for i in range(29)]
    flagged = _sessions(spark, a_days + [("b2", "2024-04-01", "z", 1)])
    daily = anomalies.branch_day_counts(flagged, _branches(spark))
    rows = anomalies.detect_silence(daily, AS_OF).collect()
    assert sorted(r.partition_dt for r in rows if r.branch_id == "b2") == [
        _day("2024-04-22", i) for i in range(8)]
    assert rows[0].notes.startswith("No sessions recorded at Harbour on ")
    earlier = _sessions(spark, a_days + [("b2", "2024-03-31", "z", 1)])
    daily = anomalies.branch_day_counts(earlier, _branches(spark))
    assert anomalies.detect_silence(daily, AS_OF).count() == 0


def test_total_outage_raises_no_silence_but_calendar_spine_does(spark):
    days = [("b1", _day("2024-04-01", i), f"a{i}", 1) for i in range(29) if i != 25]
    daily = anomalies.branch_day_counts(_sessions(spark, days), _branches(spark))
    assert anomalies.detect_silence(daily, AS_OF).count() == 0
    calendar = {r.partition_dt for r in anomalies.detect_silence_calendar_dates(daily, AS_OF)
                .collect()}
    assert calendar == {"2024-04-26"}


def test_concentration_split_two_and_two(spark):
    days = [("b1", "2024-03-01", "a", 2), ("b1", "2024-03-01", "b", 2),
            ("b2", "2024-03-01", "a", 2), ("b2", "2024-03-01", "b", 1)]
    fact = _sessions(spark, days)
    daily = anomalies.branch_day_counts(fact, _branches(spark))
    rows = anomalies.detect_concentration(fact, daily).collect()
    assert sorted((r.branch_id, r.top_child_id, r.top_child_pct) for r in rows) == [
        ("b1", "a", 50.0), ("b1", "b", 50.0)]
    assert sorted(r.notes for r in rows)[0] == "Child a accounts for 2 of 4 sessions (50.0%)"


def test_unknown_branch_has_null_silence_notes(spark):
    a_days = [("b1", _day("2024-04-01", i), f"a{i}", 1) for i in range(29)]
    fact = _sessions(spark, a_days + [("b9", "2024-04-20", "z", 1)])
    daily = anomalies.branch_day_counts(fact, _branches(spark))
    rows = [r for r in anomalies.detect_silence(daily, AS_OF).collect() if r.branch_id == "b9"]
    assert rows and all(r.notes is None for r in rows)
