"""What the tables said at the end of each past month.

Events arrive late, and corrected check-outs replace earlier ones, so today's tables don't show
what coordinators saw when they approved the awards of a month.  Nothing is built again for each
month here.  One pass finds the arrival days between which each event was its session's winner,
and a state is a filter on those periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import date_text
from ..functions.numeric import round_half_up
from ..functions.text import packed_id
from ..operators.joins import lookup_dimension
from ..operators.windows import dedupe_latest, trailing_rows
from ..session import ensure_checkpoint_dir
from . import anomalies, scoring
from .books import book_elements
from .sessions import latest_event_order

BASELINE_DAYS = 28


def month_of(day_text: str) -> Column:
    """The first day of the month of an arrival day."""
    return F.trunc(F.to_date(day_text), "month")


def winning_periods(checkouts: DataFrame) -> DataFrame:
    """Check-outs that were ever the winner of their session, with ``lost_dt``: the arrival day of
    the event that replaced them, NULL for today's winners.

    A winner holds from its own arrival day on.  Each session is first reduced to one row for
    each arrival day, so the window sees no more rows than there are days, whatever the
    session id.
    """
    daily = dedupe_latest(checkouts, ["session_id", "partition_dt"], latest_event_order())
    by_day = Window.partitionBy("session_id").orderBy("partition_dt")
    best_before = F.max("__order").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    return (daily.withColumn("__order", F.struct("checked_out_at", "event_id"))
            .withColumn("__best", best_before)
            .filter(F.col("__best").isNull() | (F.col("__order") > F.col("__best")))
            .withColumn("lost_dt", F.lead("partition_dt").over(by_day))
            .drop("__order", "__best"))


def _reviewed_days(periods: DataFrame) -> DataFrame:
    """``review_month, partition_dt, branch_id, sessions_on_day``: the days each review looks at,
    as it saw them.

    A review needs the days of its month and the active days before it that a baseline reaches.
    A day is out of reach once enough later days of the branch are certain to be active: days
    that have sessions today had them in every earlier state.
    """
    day = ["branch_id", "partition_dt"]
    counts = (periods.groupBy(*day, month_of("lost_dt").alias("lost_month"))
              .agg(F.count(F.lit(1)).alias("sessions")))
    so_far = Window.partitionBy("branch_id").orderBy("partition_dt")
    days = (counts.groupBy(*day).agg(F.max(F.col("lost_month").isNull().cast("int")).alias("active"))
            .withColumn("__branch", F.coalesce("branch_id", F.lit("\x00")))
            .withColumn("place", F.sum("active").over(so_far)))
    reached = days.filter("active = 1").select("__branch", (F.col("place") - BASELINE_DAYS).alias("place"),
                                               month_of("partition_dt").alias("__until"))
    newest = periods.select(F.max(month_of("partition_dt"))).scalar()
    own = month_of("partition_dt")
    months = F.sequence(own, F.greatest(own, F.coalesce("__until", newest)), F.expr("interval 1 month"))
    reviews = (days.join(reached, ["__branch", "place"], "left")
               .select("__branch", "partition_dt", F.explode(months).alias("review_month")))
    return (counts.withColumn("__branch", F.coalesce("branch_id", F.lit("\x00")))
            .join(reviews, ["__branch", "partition_dt"])
            .filter(F.col("lost_month").isNull() | (F.col("lost_month") > F.col("review_month")))
            .groupBy("review_month", "partition_dt", "branch_id")
            .agg(F.sum("sessions").alias("sessions_on_day")))


def anomaly_reviews(checkouts: DataFrame, branches: DataFrame) -> DataFrame:
    """The anomaly report as it stood on the morning after each month, with the flags of that month.

    Events that arrived later never change a review.
    """
    ensure_checkpoint_dir(checkouts.sparkSession)
    periods = winning_periods(checkouts).select("partition_dt", "branch_id", "child_id",
                                                "lost_dt").checkpoint()
    daily = lookup_dimension(_reviewed_days(periods), branches, "branch_id",
                             ["branch_name", "parish"]).checkpoint()
    in_month = F.col("review_month") == month_of("partition_dt")

    mean, days = trailing_rows(daily, ["review_month", "branch_id"], "partition_dt", "sessions_on_day",
                               BASELINE_DAYS)
    baseline = (daily.withColumn("rolling_avg_28d", round_half_up(mean, 2))
                .withColumn("days_in_window", days).filter(in_month))
    spikes = anomalies.spikes_from_baseline(baseline)

    # A day belongs to one review from here on, so the day tells the review.
    seen = daily.filter(in_month)
    run_day = F.add_months("review_month", 1)
    recent = (seen.filter(F.to_date("partition_dt") >= F.date_sub(run_day, 7))
              .groupBy("review_month").agg(F.collect_set("partition_dt").alias("__days")))
    active = (seen.filter(F.to_date("partition_dt") >= F.date_sub(run_day, 28))
              .select("review_month", "branch_id", "branch_name", "parish").distinct())
    expected = active.join(recent, "review_month").withColumn("partition_dt", F.explode("__days"))
    silences = anomalies.silences_among(expected, seen)

    lost_later = F.col("lost_dt").isNull() | (month_of("lost_dt") > month_of("partition_dt"))
    concentration = anomalies.detect_concentration(periods.filter(lost_later), seen)

    report = anomalies.union_signals(spikes, silences, concentration)
    review = month_of("partition_dt")
    run_time = F.concat(date_text(F.add_months(review, 1)), F.lit(" 06:00:00"))
    return report.select(review.alias("review_month"),
                         *[run_time.alias(c) if c == "flagged_at" else c for c in report.columns])


def _books_at_close(visits: DataFrame, logged: DataFrame) -> DataFrame:
    """Book statistics of each session and score month from the books and genres known by the
    end of that month."""
    asked = visits.filter("session_id is not null").select("session_id", "score_month").distinct()
    known = asked.join(logged.select("session_id", "book_key", "arrived"), "session_id").filter(
        F.col("arrived") <= F.col("score_month"))
    # The greatest genre logged so far, at each month in which a book is asked for.
    genres = (logged.groupBy("book_key", F.col("arrived").alias("score_month"))
              .agg(F.max("book_genre").alias("book_genre")))
    months = known.select("book_key", "score_month").distinct()
    so_far = Window.partitionBy("book_key").orderBy("score_month").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    dated = (genres.unionByName(months, allowMissingColumns=True)
             .withColumn("book_genre", F.max("book_genre").over(so_far)).distinct())
    return scoring.book_stats(known.join(dated, ["book_key", "score_month"]),
                              ["session_id", "score_month"])


def late_score_changes(checkouts: DataFrame, checkout_events: DataFrame, children: DataFrame,
                       honorees: DataFrame) -> DataFrame:
    """Readers whose score or place on the shortlist of a month changed after the month had closed.

    A month's scores at its close come from the check-outs, books and genres that had arrived by
    its last day.  A check-out counts in one month only, so both states of all months come from two
    aggregates over the same rows.
    """
    ensure_checkpoint_dir(checkouts.sparkSession)
    visits = scoring.visits(checkouts, children, keep=["partition_dt"]).checkpoint()
    logged = (book_elements(checkout_events, carry=("session_id", "partition_dt"))
              .select(packed_id("session_id").alias("session_id"), F.unhex("book_key").alias("book_key"), "book_genre",
                      month_of("partition_dt").alias("arrived"))
              .checkpoint())
    in_time = visits.filter(month_of("partition_dt") <= F.col("score_month"))
    closed = scoring.period_activity(in_time, _books_at_close(in_time, logged),
                                     ["session_id", "score_month"])
    genres = logged.groupBy("book_key").agg(F.max("book_genre").alias("book_genre"))
    whole = scoring.period_activity(visits, scoring.book_stats_per_session(logged, genres))

    keys = scoring.METRIC_KEYS
    parts = []
    for state, metrics in (("at_close", closed), ("now", whole)):
        scores = scoring.monthly_scores_from(metrics).select(*keys, "total_score").checkpoint()
        listed = scoring.honoree_candidates_from(
            scoring.per_month_eligibility(scoring.bracketed(scores), honorees))
        parts.append(scores.select(*keys, F.col("total_score").alias(f"score_{state}")))
        parts.append(listed.select(*keys, F.lit(True).alias(f"candidate_{state}")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    states = rows.groupBy(*keys).agg(
        F.max("score_at_close").alias("score_at_close"), F.max("score_now").alias("score_now"),
        *[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("candidate_at_close", "candidate_now")])
    return states.filter(~F.col("score_at_close").eqNullSafe(F.col("score_now"))
                         | (F.col("candidate_at_close") != F.col("candidate_now")))
