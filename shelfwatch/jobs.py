"""Runnable jobs: each takes a Spark session and the folder holding the four
raw input tables (``<source_dir>/<table>.parquet``) and returns the result
as a DataFrame.

Jobs whose result is a stored table write it below the cluster's shared
folder (``spark.checkpoint.dir``) and return the table read back; the others return a lazy
DataFrame. A stored table goes to a fresh run folder, or below ``store_dir``, where the
next run replaces it. ``as_of`` is the run time that a report judges by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import (analytics, anomalies, books, build, forecast, occupancy, past_states,
                    quality, recommendations, reports, scoring, side_tables,
                    withdrawals)
from .plans.anomalies import DEFAULT_AS_OF
from .plans.pipeline import Pipeline
from .session import apply_job_settings, run_folder
from .sources.readers import read_inputs, read_side_tables
from .sources.sinks import TableStore, publish_view
from .streaming import jobs as stream_jobs


def _lazy(spark: SparkSession, source_dir: str) -> Pipeline:
    apply_job_settings(spark)
    return Pipeline(read_inputs(spark, source_dir))


def _stored(spark: SparkSession, source_dir: str, purpose: str, store_dir: str | None = None,
            as_of: str = DEFAULT_AS_OF) -> Pipeline:
    apply_job_settings(spark)
    store = TableStore(spark, store_dir or run_folder(spark, purpose))
    return Pipeline(read_inputs(spark, source_dir), store, as_of, replace=True)


def _written(spark: SparkSession, df: DataFrame, purpose: str, name: str, layer: str,
             partition_by: str | None = None, store_dir: str | None = None) -> DataFrame:
    store = TableStore(spark, store_dir or run_folder(spark, purpose))
    store.publish(df, layer, name, partition_by)
    return store.read(layer, name)


# staging
def stage_checkouts(spark, source_dir):
    """Typed check-out rows whose parsed check-out is at or after check-in.

    Rows with unparseable values are in the view ``stage_checkouts_quarantine``."""
    p = _lazy(spark, source_dir)
    publish_view(p.quarantine, "stage_checkouts_quarantine")
    return p.checkouts


def stage_checkout_events(spark, source_dir):
    """Check-out rows with their books, kept when the check-out text sorts at or after check-in."""
    return _lazy(spark, source_dir).checkout_events


def quarantine_invalid_events(spark, source_dir, store_dir=None):
    """Stored table of check-out rows with unparseable values and the first failing field."""
    return _written(spark, _lazy(spark, source_dir).quarantine, "quarantine",
                    "quarantine_invalid_events", "silver", store_dir=store_dir)


# silver tables
def fact_sessions(spark, source_dir, store_dir=None):
    """Stored session fact: the winning check-out of each session, partitioned by arrival day."""
    return _stored(spark, source_dir, "fact_sessions", store_dir).sessions


def dim_books(spark, source_dir, store_dir=None):
    """Stored book dimension keyed by the MD5 of the normalised title."""
    return _stored(spark, source_dir, "dim_books", store_dir).books


def fact_session_books(spark, source_dir, store_dir=None):
    """Stored session-book bridge, one row per logged book per kept event."""
    return _stored(spark, source_dir, "fact_session_books", store_dir).bridge


def fact_session_books_deduped(spark, source_dir):
    """Bridge with one row per session and book, from each session's latest delivery."""
    return _lazy(spark, source_dir).bridge_deduped


def title_variants(spark, source_dir):
    """Book keys whose raw titles were written in more than one way."""
    return books.title_variants(_lazy(spark, source_dir).inputs.events)


def genre_conflicts(spark, source_dir):
    """Books logged under several genres, with the genre the dimension kept."""
    return books.genre_conflicts(_lazy(spark, source_dir).inputs.events)


# gold tables
def monthly_metrics(spark, source_dir):
    """Visit days, sessions, books, genres and completeness per child, parish, birth date and month."""
    return _stored(spark, source_dir, "monthly_metrics").staged_for_tables().metrics


def monthly_scores(spark, source_dir, store_dir=None):
    """Stored 0-100 monthly scores from four capped, weighted components."""
    return _stored(spark, source_dir, "monthly_scores", store_dir).staged_for_tables().scores


def monthly_rankings(spark, source_dir, store_dir=None):
    """Stored rankings within parish, age bracket and month, with cooldown eligibility."""
    return _stored(spark, source_dir, "monthly_rankings", store_dir).staged_for_tables().rankings


def monthly_metrics_deduped(spark, source_dir):
    """Monthly metrics counting each session and each book once."""
    return _stored(spark, source_dir, "monthly_metrics_deduped").staged().metrics_deduped


def monthly_scores_deduped(spark, source_dir):
    """Monthly scores from the deduplicated metrics."""
    return _lazy(spark, source_dir).scores_deduped


def monthly_rankings_per_month_cooldown(spark, source_dir):
    """Rankings with one row per child-month and eligibility judged per month."""
    return _lazy(spark, source_dir).rankings_per_month


def monthly_rankings_corrected(spark, source_dir, store_dir=None):
    """Stored rankings from deduplicated scores with per-month eligibility."""
    return _written(spark, _lazy(spark, source_dir).rankings_corrected, "rankings_corrected",
                    "monthly_rankings_corrected", "gold", "score_month", store_dir)


def honoree_candidates(spark, source_dir):
    """Eligible readers holding the top score of their parish, bracket and month."""
    return scoring.honoree_candidates_from(_lazy(spark, source_dir).rankings_per_month)


def honoree_backfill(spark, source_dir):
    """Month-by-month replay of the award cycle, each choice blocking the next three months."""
    p = _lazy(spark, source_dir)
    return build.honoree_backfill(spark, p.scores, p.inputs.honorees,
                                  run_folder(spark, "honoree_backfill"))


def honoree_backfill_vs_history(spark, source_dir):
    """The award replay's choices next to the recorded awards of each group and month."""
    p = _stored(spark, source_dir, "honoree_backfill_scores").staged()
    chosen = build.honoree_backfill(spark, p.scores, p.inputs.honorees,
                                    run_folder(spark, "honoree_backfill_vs_history"))
    return scoring.backfill_against_history(chosen, p.scores, p.inputs.honorees)


def score_change_month_over_month(spark, source_dir):
    """Each reader's best monthly score next to the previous month's."""
    return scoring.score_change_month_over_month(
        _stored(spark, source_dir, "score_change").staged_for_tables().scores)


def award_approval_review(spark, source_dir):
    """Shortlisted readers with the signs of unusual activity in their sessions."""
    store = TableStore(spark, run_folder(spark, "award_approval_review"))
    p = _lazy(spark, source_dir).staged(store=store)
    # The sessions and the repeat-free scores come from the same check-outs, found once.
    p.latest_checkouts = p.latest_checkouts.select(
        "session_id", "child_id", "branch_id", "parish", "date_of_birth", "checked_in_at", "partition_dt")
    p.sessions = p.staged("latest_checkouts", "scores", store=store).latest_checkouts
    daily = p.daily_once
    return scoring.award_approval_review(
        scoring.honoree_candidates_from(p.rankings_per_month), p.sessions,
        anomalies.detect_spikes(daily), anomalies.detect_concentration(p.sessions, daily), p.scores_deduped)


def reader_recommendations(spark, source_dir):
    """The ten unread titles that fit each reader best, ties kept."""
    p = _lazy(spark, source_dir)
    return recommendations.reader_recommendations(p.bridge_deduped, p.books)


def late_score_changes(spark, source_dir):
    """Readers whose score or shortlist place changed after their month had closed."""
    p = _lazy(spark, source_dir)
    return past_states.late_score_changes(p.checkouts, p.checkout_events, p.inputs.children,
                                          p.inputs.honorees)


# daily reports and anomaly signals
def branch_daily_report(spark, source_dir, store_dir=None):
    """Daily usage per branch, published as a view over the stored session fact."""
    p = _stored(spark, source_dir, "branch_daily_report", store_dir)
    return publish_view(reports.branch_daily_report(p.sessions, p.inputs.branches),
                        "rpt_branch_daily")


def branch_day_counts(spark, source_dir):
    """Sessions and distinct children per arrival day and branch."""
    return _lazy(spark, source_dir).daily


def branch_trailing_baseline(spark, source_dir):
    """Mean and count of each branch's previous 28 active days."""
    return anomalies.branch_trailing_baseline(_lazy(spark, source_dir).daily)


def spike_flags(spark, source_dir):
    """Branch-days at three times or more the trailing active-day baseline."""
    return anomalies.detect_spikes(_lazy(spark, source_dir).daily)


def silence_flags(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Recent observed dates on which a recently active branch logged nothing."""
    return anomalies.detect_silence(_lazy(spark, source_dir).daily_once, as_of)


def concentration_flags(spark, source_dir):
    """Branch-days where one child holds half or more of four or more sessions."""
    p = _lazy(spark, source_dir)
    return anomalies.detect_concentration(p.sessions, p.daily)


def anomaly_report(spark, source_dir, store_dir=None, as_of=DEFAULT_AS_OF):
    """Spike, silence and concentration flags in one report, published as a view."""
    p = _stored(spark, source_dir, "anomaly_report", store_dir, as_of)
    return publish_view(p.anomalies, "rpt_anomaly_detection")


def anomaly_reviews(spark, source_dir):
    """The anomaly report as it stood at each monthly approval."""
    p = _lazy(spark, source_dir)
    return past_states.anomaly_reviews(p.checkouts, p.inputs.branches)


def spike_flags_calendar_days(spark, source_dir):
    """Spike flags against a 28-calendar-day baseline with closed days as zero."""
    return anomalies.detect_spikes_calendar_days(_lazy(spark, source_dir).daily)


def silence_flags_calendar_dates(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Silence flags over every calendar date of the last week."""
    return anomalies.detect_silence_calendar_dates(_lazy(spark, source_dir).daily_once, as_of)


def anomaly_report_calendar(spark, source_dir, store_dir=None, as_of=DEFAULT_AS_OF):
    """The anomaly report with calendar-day baselines and a calendar date spine."""
    p = _stored(spark, source_dir, "anomaly_report_calendar", store_dir, as_of)
    return publish_view(p.anomalies_calendar, "rpt_anomaly_detection_calendar")


def child_day_sessions(spark, source_dir):
    """Sessions per arrival day, branch and child."""
    return reports.child_day_sessions(_lazy(spark, source_dir).sessions)


def bronze_health_daily(spark, source_dir):
    """Raw events per arrival day by type, with missing key fields."""
    return reports.bronze_health_daily(_lazy(spark, source_dir).inputs.events)


def silver_health_daily(spark, source_dir):
    """Raw check-outs per day reconciled with surviving sessions and bridge rows."""
    p = _lazy(spark, source_dir)
    return reports.silver_health_daily(p.inputs.events, p.sessions, p.bridge)


def overlapping_sessions(spark, source_dir):
    """Sessions during which the same reader was also checked in elsewhere."""
    times = _lazy(spark, source_dir).sessions.select(*occupancy.SESSION_TIMES)
    return occupancy.overlapping_sessions(
        _written(spark, times, "overlapping_sessions", "session_times", "silver"))


def branch_peak_occupancy(spark, source_dir):
    """The most sessions open at once per branch and day."""
    return occupancy.branch_peak_occupancy(_lazy(spark, source_dir).sessions)


def source_version_mix_daily(spark, source_dir):
    """Events per arrival day, producing system and schema version."""
    return reports.source_version_mix_daily(_lazy(spark, source_dir).inputs.events)


def librarian_daily_activity(spark, source_dir):
    """Sessions, readers, minutes and auto check-outs per librarian and day."""
    return reports.librarian_daily_activity(_lazy(spark, source_dir).sessions)


# data quality

def check_not_null_columns(spark, source_dir):
    """Null counts of every column declared not null."""
    store = TableStore(spark, run_folder(spark, "check_not_null_columns"))
    p = _lazy(spark, source_dir).staged(store=store)
    return quality.check_not_null_columns(
        p.staged("sessions", "books", "scores", "rankings", store=store).tables())


def check_unique_sessions(spark, source_dir):
    """Session ids repeated in the session fact."""
    return quality.check_unique_sessions(_lazy(spark, source_dir).sessions)


def check_unique_book_keys(spark, source_dir):
    """Book keys repeated in the book dimension."""
    return quality.check_unique_book_keys(_lazy(spark, source_dir).books)


def check_unique_session_books(spark, source_dir):
    """Session and book pairs repeated in the bridge."""
    return quality.check_unique_session_books(_lazy(spark, source_dir).bridge)


def check_accepted_values(spark, source_dir):
    """Flag types and age brackets outside their accepted lists."""
    p = _lazy(spark, source_dir)
    return quality.check_accepted_values(p.anomalies, p.rankings)


def check_minutes_nonnegative(spark, source_dir):
    """Sessions with negative minutes read."""
    return quality.check_minutes_nonnegative(_lazy(spark, source_dir).sessions)


def check_scores_in_range(spark, source_dir):
    """Monthly scores outside 0 to 100."""
    return quality.check_scores_in_range(_lazy(spark, source_dir).scores)


def check_checkout_after_checkin(spark, source_dir):
    """Sessions whose check-out precedes check-in."""
    return quality.check_checkout_after_checkin(_lazy(spark, source_dir).sessions)


def check_no_blank_titles(spark, source_dir):
    """Book dimension rows with a blank title."""
    return quality.check_no_blank_titles(_lazy(spark, source_dir).books)


def check_single_rank_one(spark, source_dir):
    """Ranking groups with more than one rank-1 row."""
    return quality.check_single_rank_one(_lazy(spark, source_dir).rankings)


def quality_report(spark, source_dir, store_dir=None, as_of=DEFAULT_AS_OF):
    """The 34 assertions over the tables of a nightly build."""
    apply_job_settings(spark)
    inputs = read_inputs(spark, source_dir)
    store = TableStore(spark, store_dir or run_folder(spark, "quality_report"))
    build.nightly_build(spark, inputs, store, as_of)
    return quality.quality_report(Pipeline(inputs, store, as_of).tables())


def source_freshness(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Age of the newest arrival day: pass, warn or error."""
    return quality.source_freshness(_lazy(spark, source_dir).inputs.events, as_of)


# analytics
def approx_readers_by_parish_month(spark, source_dir):
    """Estimated distinct readers per branch parish and month."""
    p = _lazy(spark, source_dir)
    return analytics.approx_readers_by_parish_month(p.sessions, p.inputs.branches)


def minutes_read_quantiles_by_branch(spark, source_dir):
    """Approximate median, p90 and p99 of minutes per session by branch."""
    return analytics.minutes_read_quantiles_by_branch(_lazy(spark, source_dir).sessions)


def orphan_reference_report(spark, source_dir):
    """Branch and child ids used by sessions but missing from their lists."""
    p = _lazy(spark, source_dir)
    return analytics.orphan_reference_report(p.sessions, p.inputs.children, p.inputs.branches)


def children_registration_conflicts(spark, source_dir):
    """Children whose registrations disagree on parish or birth date."""
    return analytics.children_registration_conflicts(_lazy(spark, source_dir).inputs.children)


def child_multi_parish_months(spark, source_dir):
    """Child-months split over several metric rows."""
    return analytics.child_multi_parish_months(_lazy(spark, source_dir).metrics)


def unmatched_checkins(spark, source_dir):
    """Sessions with check-ins but no check-out event."""
    return analytics.unmatched_checkins(_lazy(spark, source_dir).inputs.events)


def branch_monthly_summary(spark, source_dir, as_of=DEFAULT_AS_OF):
    """Monthly branch usage with its anomaly flag counts."""
    p = _stored(spark, source_dir, "branch_monthly_summary", as_of=as_of)
    return analytics.branch_monthly_summary(p.sessions, p.inputs.branches, p.anomalies)


def top_titles_by_parish_month(spark, source_dir):
    """Ten most borrowed titles per parish and month, ties kept."""
    p = _lazy(spark, source_dir)
    return analytics.top_titles_by_parish_month(p.bridge_deduped, p.inputs.branches, p.books)


def genre_share_by_branch_month(spark, source_dir):
    """Books per genre, branch and month with shares."""
    p = _lazy(spark, source_dir)
    return analytics.genre_share_by_branch_month(p.bridge_deduped, p.books)


def auto_checkout_rate_by_branch_month(spark, source_dir):
    """Share of automatically closed sessions per branch and month."""
    return analytics.auto_checkout_rate_by_branch_month(_lazy(spark, source_dir).sessions)


def reader_retention_cohorts(spark, source_dir):
    """Readers per first-session month still active in later months."""
    return analytics.reader_retention_cohorts(_lazy(spark, source_dir).sessions)


def child_visit_streaks(spark, source_dir):
    """Each reader's longest run of consecutive visit days."""
    return analytics.child_visit_streaks(_lazy(spark, source_dir).sessions)


def parish_activity_rollup(spark, source_dir):
    """Sessions, readers and minutes at branch, parish, month and overall levels."""
    p = _lazy(spark, source_dir)
    return analytics.parish_activity_rollup(p.sessions, p.inputs.branches)


def late_arrival_report(spark, source_dir):
    """Per arrival day, events that arrived after their own day and how late."""
    return analytics.late_arrival_report(_lazy(spark, source_dir).inputs.events)


def duplicate_delivery_report(spark, source_dir):
    """Per arrival day, repeated check-out rows and multi-event sessions."""
    return analytics.duplicate_delivery_report(_lazy(spark, source_dir).inputs.events)


def reader_engagement_tiers(spark, source_dir):
    """Readers per parish and month by score band."""
    return analytics.reader_engagement_tiers(_lazy(spark, source_dir).scores_deduped)


def branch_reader_overlap(spark, source_dir):
    """Readers active at two or more branches in a month."""
    return analytics.branch_reader_overlap(_lazy(spark, source_dir).sessions)


def session_length_consistency(spark, source_dir):
    """Check-outs whose minutes exceed their span, per day, producer and version."""
    return analytics.session_length_consistency(_lazy(spark, source_dir).checkouts)


def branch_session_forecast(spark, source_dir):
    """Per-branch daily session forecast for the next four weeks."""
    return forecast.branch_session_forecast(_lazy(spark, source_dir).daily_once)


# builds
def nightly_build(spark, source_dir, store_dir=None, as_of=DEFAULT_AS_OF):
    """Build and publish the five silver and gold tables; one row per table.

    ``store_dir`` keeps the tables in one place, where the next run replaces them;
    ``as_of`` is the run time that the anomaly report judges by."""
    apply_job_settings(spark)
    store = TableStore(spark, store_dir or run_folder(spark, "nightly_build"))
    return build.nightly_build(spark, read_inputs(spark, source_dir), store, as_of)


def nightly_changes(spark, source_dir, store_dir=None, day=None):
    """Rows that one night's arrivals add to and remove from each stored table."""
    apply_job_settings(spark)
    store = TableStore(spark, store_dir or run_folder(spark, "nightly_changes"))
    return build.nightly_changes(spark, read_inputs(spark, source_dir), store, day)


def erase_readers(spark, source_dir, store_dir=None, child_ids=None):
    """Erase readers from the inputs' copies and every stored table; row counts before and after.

    ``child_ids`` is a list of ids; by default every reader who isn't registered goes."""
    apply_job_settings(spark)
    store = TableStore(spark, store_dir or run_folder(spark, "erase_readers"))
    ids = None if child_ids is None else spark.createDataFrame([(c,) for c in child_ids], "child_id string")
    return withdrawals.erase_readers(spark, read_inputs(spark, source_dir), store, ids)


def load_source_files(spark, source_dir, store_dir=None):
    """Side tables loaded from their JSON and CSV files, replacing the stored ones."""
    apply_job_settings(spark)
    store = TableStore(spark, store_dir or run_folder(spark, "load_source_files"))
    return side_tables.load_side_tables(read_side_tables(spark, source_dir), store)


def upsert_fact_sessions(spark, source_dir, store_dir=None):
    """Merge arrival days into a stored session fact in order; returns the fact.
    With the same ``store_dir`` the next run applies only the days not applied yet."""
    apply_job_settings(spark)
    return build.upsert_fact_sessions(spark, read_inputs(spark, source_dir).events,
                                      store_dir or run_folder(spark, "upsert_fact_sessions"))


# streams; with the same ``store_dir`` the next run goes on from the checkpoint
def stream_fact_sessions(spark, source_dir, store_dir=None):
    """Session fact maintained from the raw event stream."""
    return stream_jobs.stream_fact_sessions(spark, source_dir, store_dir)


def stream_branch_daily(spark, source_dir, store_dir=None):
    """Branch daily usage maintained from the raw event stream."""
    return stream_jobs.stream_branch_daily(spark, source_dir, store_dir)


def stream_bronze_health(spark, source_dir, store_dir=None):
    """Raw-layer daily health maintained from the raw event stream."""
    return stream_jobs.stream_bronze_health(spark, source_dir, store_dir)


def stream_concentration_flags(spark, source_dir, store_dir=None):
    """Concentration flags maintained from the raw event stream."""
    return stream_jobs.stream_concentration_flags(spark, source_dir, store_dir)
