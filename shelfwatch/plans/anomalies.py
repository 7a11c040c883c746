"""Branch anomaly signals: spikes, silences and single-reader concentration.

All three read ``branch_day_counts``, a small aggregate (one row per branch
and active day), so the session fact is scanned once and every window below
runs over at most a few hundred rows per branch and year.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import date_text
from ..functions.numeric import round_half_up
from ..functions.text import plain_decimal
from ..operators.joins import find_missing, keep_group_max, lookup_dimension
from ..operators.windows import trailing_rows
from ..session import ensure_checkpoint_dir
from .reports import child_day_sessions

DEFAULT_AS_OF = "2026-01-01 06:00:00"

SPIKE = "SPIKE"
SILENCE = "SILENCE"
CONCENTRATION = "CHILD_CONCENTRATION"

REPORT_COLUMNS = [
    ("partition_dt", "string"), ("branch_id", "string"), ("branch_name", "string"),
    ("parish", "string"), ("flag_type", "string"), ("sessions_on_day", "bigint"),
    ("rolling_avg_28d", "double"), ("spike_ratio", "double"), ("top_child_id", "string"),
    ("top_child_sessions", "bigint"), ("top_child_pct", "double"), ("notes", "string"),
    ("flagged_at", "string"),
]


def as_of_date(as_of: str) -> _dt.date:
    """The calendar date of an ``as_of`` time text."""
    return _dt.datetime.fromisoformat(as_of).date()


def branch_day_counts(sessions: DataFrame, branches: DataFrame) -> DataFrame:
    """Sessions and distinct children per arrival day and branch id."""
    counts = (sessions.groupBy("partition_dt", "branch_id")
              .agg(F.count(F.lit(1)).alias("sessions_on_day"),
                   F.count_distinct("child_id").alias("unique_children")))
    named = lookup_dimension(counts, branches, "branch_id", ["branch_name", "parish"])
    return named.select("partition_dt", "branch_id", "branch_name", "parish",
                        "sessions_on_day", "unique_children")


def branch_trailing_baseline(daily: DataFrame, rows: int = 28) -> DataFrame:
    """Mean and count of each branch's previous ``rows`` active days."""
    avg, count = trailing_rows(daily, "branch_id", "partition_dt", "sessions_on_day", rows)
    return daily.select("partition_dt", "branch_id", "branch_name", "parish", "sessions_on_day",
                        round_half_up(avg, 2).alias("rolling_avg_28d"),
                        count.cast("long").alias("days_in_window"))


def spikes_from_baseline(baseline: DataFrame, min_count: int = 5, min_history: int = 7,
                         factor: float = 3.0) -> DataFrame:
    """Branch-days at or above ``factor`` times their baseline."""
    quotient = F.col("sessions_on_day") / F.col("rolling_avg_28d")
    flagged = baseline.filter(
        (F.col("sessions_on_day") >= min_count)
        & (F.col("days_in_window") >= min_history)
        & (F.col("rolling_avg_28d") > 0)
        & (quotient >= factor))
    notes = F.concat(F.col("sessions_on_day").cast("string"), F.lit(" sessions vs 28-day avg of "),
                     plain_decimal(F.col("rolling_avg_28d"), 2), F.lit(" ("),
                     plain_decimal(round_half_up(quotient, 1), 1), F.lit("x baseline)"))
    return flagged.select("partition_dt", "branch_id", "branch_name", "parish", "sessions_on_day",
                          "rolling_avg_28d", round_half_up(quotient, 2).alias("spike_ratio"),
                          notes.alias("notes"))


def detect_spikes(daily: DataFrame, min_count: int = 5, min_history: int = 7,
                  factor: float = 3.0, rows: int = 28) -> DataFrame:
    """Branch-days at or above ``factor`` times the trailing active-day mean."""
    return spikes_from_baseline(branch_trailing_baseline(daily, rows), min_count, min_history,
                                factor)


def calendar_day_baseline(daily: DataFrame, days: int = 28) -> DataFrame:
    """Trailing mean over the previous ``days`` calendar days, closed days
    counting as zero.

    No zero rows are materialised: the window sums the active days in a
    ``rangeBetween`` frame on the day number, and the divisor is the number
    of calendar days of the frame that fall on or after the branch's first
    active day.
    """
    day = F.datediff(F.to_date("partition_dt"), F.lit("1970-01-01").cast("date"))
    series = daily.withColumn("__day", day)
    w_frame = Window.partitionBy("branch_id").orderBy("__day").rangeBetween(-days, -1)
    w_all = Window.partitionBy("branch_id")
    first_day = F.min("__day").over(w_all)
    in_frame = F.least(F.lit(days), F.col("__day") - first_day)
    total = F.coalesce(F.sum("sessions_on_day").over(w_frame), F.lit(0))
    avg = F.when(in_frame > 0, total / in_frame)
    return series.select("partition_dt", "branch_id", "branch_name", "parish", "sessions_on_day",
                         round_half_up(avg, 2).alias("rolling_avg_28d"),
                         in_frame.cast("long").alias("days_in_window"))


def detect_spikes_calendar_days(daily: DataFrame, min_count: int = 5, min_history: int = 7,
                                factor: float = 3.0, days: int = 28) -> DataFrame:
    """Spike flags against a calendar-day baseline."""
    return spikes_from_baseline(calendar_day_baseline(daily, days), min_count, min_history,
                                factor)


def _active_branches(daily: DataFrame, as_of: str, active_days: int) -> DataFrame:
    since = (as_of_date(as_of) - _dt.timedelta(days=active_days)).isoformat()
    return (daily.filter(F.col("partition_dt") >= since)
                 .select("branch_id", "branch_name", "parish").distinct())


def silences_among(candidates: DataFrame, daily: DataFrame) -> DataFrame:
    """Candidate branch-days without a session."""
    missing = find_missing(candidates, daily, ["partition_dt", "branch_id"])
    notes = F.concat(F.lit("No sessions recorded at "), F.col("branch_name"), F.lit(" on "),
                     F.col("partition_dt"), F.lit(" despite activity in the past 28 days"))
    return missing.select("partition_dt", "branch_id", "branch_name", "parish",
                          F.lit(0).cast("long").alias("sessions_on_day"), notes.alias("notes"))


def detect_silence(daily: DataFrame, as_of: str = DEFAULT_AS_OF, active_days: int = 28,
                   recent_days: int = 7) -> DataFrame:
    """Recent observed dates on which a recently active branch logged nothing.

    Candidate dates are the dates on which some branch logged a session, on
    or after ``as_of - recent_days``.  They form one list, one entry for each
    observed date, which every active branch lists; an anti join keeps the missing ones.
    """
    since = (as_of_date(as_of) - _dt.timedelta(days=recent_days)).isoformat()
    observed = (daily.filter(F.col("partition_dt") >= since)
                .select(F.collect_set("partition_dt")).scalar())
    candidates = (_active_branches(daily, as_of, active_days)
                  .select("branch_id", "branch_name", "parish",
                          F.explode(observed).alias("partition_dt")))
    return silences_among(candidates, daily)


def detect_silence_calendar_dates(daily: DataFrame, as_of: str = DEFAULT_AS_OF,
                                  active_days: int = 28, recent_days: int = 7) -> DataFrame:
    """Silence over every calendar date from ``as_of - recent_days`` to ``as_of``."""
    end = as_of_date(as_of)
    start = end - _dt.timedelta(days=recent_days)
    spine = F.sequence(F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date"))
    candidates = (_active_branches(daily, as_of, active_days)
                  .select("branch_id", "branch_name", "parish", F.explode(spine).alias("__date"))
                  .withColumn("partition_dt", date_text(F.col("__date")))
                  .drop("__date"))
    return silences_among(candidates, daily)


def detect_concentration(sessions: DataFrame, daily: DataFrame, min_total: int = 4,
                         share: float = 0.5) -> DataFrame:
    """Branch-days where the busiest child holds at least ``share`` of sessions."""
    per_child = child_day_sessions(sessions)
    joined = per_child.join(daily.select("partition_dt", "branch_id", "branch_name", "parish",
                                         "sessions_on_day"),
                            ["partition_dt", "branch_id"], "inner")
    ratio = F.col("child_sessions") / F.col("sessions_on_day")
    # If any child of a branch-day passes the share, so does its busiest
    # child, so the group maximum over passing rows is the true maximum.
    kept = keep_group_max(joined.filter((F.col("sessions_on_day") >= min_total)
                                        & (ratio >= share)),
                          ["partition_dt", "branch_id"], "child_sessions")
    pct = round_half_up(ratio * 100, 1)
    notes = F.concat(F.lit("Child "), F.col("child_id"), F.lit(" accounts for "),
                     F.col("child_sessions").cast("string"), F.lit(" of "),
                     F.col("sessions_on_day").cast("string"), F.lit(" sessions ("),
                     plain_decimal(pct, 1), F.lit("%)"))
    return kept.select("partition_dt", "branch_id", "branch_name", "parish", "sessions_on_day",
                       F.col("child_id").alias("top_child_id"),
                       F.col("child_sessions").alias("top_child_sessions"),
                       pct.alias("top_child_pct"), notes.alias("notes"))


def union_signals(spikes: DataFrame, silences: DataFrame, concentration: DataFrame,
                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The three signals in one schema, stamped with ``as_of``, newest first."""
    stamped_at = _dt.datetime.fromisoformat(as_of).strftime("%Y-%m-%d %H:%M:%S")
    frames = [(spikes, SPIKE), (silences, SILENCE), (concentration, CONCENTRATION)]
    padded = []
    for frame, flag in frames:
        cols = []
        for name, dtype in REPORT_COLUMNS:
            if name == "flag_type":
                cols.append(F.lit(flag).alias(name))
            elif name == "flagged_at":
                cols.append(F.lit(stamped_at).alias(name))
            elif name in frame.columns:
                cols.append(F.col(name).cast(dtype).alias(name))
            else:
                cols.append(F.lit(None).cast(dtype).alias(name))
        padded.append(frame.select(*cols))
    report = padded[0].unionByName(padded[1]).unionByName(padded[2])
    return report.orderBy(F.col("partition_dt").desc_nulls_last(),
                          F.col("flag_type").asc_nulls_last(),
                          F.col("branch_name").asc_nulls_last())


def anomaly_report(sessions: DataFrame, branches: DataFrame, as_of: str = DEFAULT_AS_OF,
                   calendar: bool = False, lazy: bool = False) -> DataFrame:
    """The daily anomaly report.  ``calendar=True`` uses calendar-day
    baselines and a calendar date spine, so closures and outages show.

    The daily counts feed six branches of the plan; they are checkpointed
    once (a reliable checkpoint in the cluster's checkpoint folder), so the
    session fact is scanned once however large it is.  ``lazy=True`` leaves that out, for a view
    that must follow its tables.
    """
    daily = branch_day_counts(sessions, branches)
    if not lazy:
        ensure_checkpoint_dir(sessions.sparkSession)
        daily = daily.checkpoint()
    if calendar:
        spikes = detect_spikes_calendar_days(daily)
        silences = detect_silence_calendar_dates(daily, as_of)
    else:
        spikes = detect_spikes(daily)
        silences = detect_silence(daily, as_of)
    return union_signals(spikes, silences, detect_concentration(sessions, daily), as_of)
