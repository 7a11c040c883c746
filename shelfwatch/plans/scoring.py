"""Monthly reader metrics, 0-100 scores, rankings and the award cycle.

The standard chain follows the programme's published tables exactly,
including the ways repeated deliveries and award history multiply rows.
The ``deduped`` and ``per_month`` variants count each session, book and
child-month once and judge the cooldown per month, which is what the
programme describes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import completed_years, month_start
from ..functions.numeric import round_half_up, safe_ratio
from ..functions.parsing import parse_date_strict
from ..functions.text import packed_id, unpacked_id
from ..operators.joins import enrich_with_fallback, join_null_safe
from ..operators.windows import dedupe_latest, rank_within_group
from .sessions import latest_event_order

METRIC_KEYS = ["child_id", "parish", "date_of_birth", "score_month"]

METRIC_COLUMNS = METRIC_KEYS + ["visit_days", "total_sessions", "sessions_with_books",
                                "total_books", "genre_count", "completeness_ratio"]

SCORE_COLUMNS = ["child_id", "parish", "date_of_birth", "visit_days", "total_sessions",
                 "total_books", "genre_count", "completeness_ratio", "consistency_score",
                 "volume_score", "diversity_score", "completeness_score", "total_score",
                 "score_month"]

RANKING_COLUMNS = ["child_id", "parish", "date_of_birth", "age_bracket", "visit_days",
                   "total_sessions", "total_books", "genre_count", "consistency_score",
                   "volume_score", "diversity_score", "completeness_score", "total_score",
                   "parish_rank", "repeat_eligible", "score_month"]

SHORT_RANKING_COLUMNS = ["child_id", "parish", "date_of_birth", "age_bracket", "total_score",
                         "parish_rank", "repeat_eligible", "score_month"]

RANK_GROUP = ["parish", "age_bracket", "score_month"]

# Score weights and caps: (metric, cap at which the component is full, weight).
SCORE_COMPONENTS = [
    ("consistency_score", "visit_days", 16, 40),
    ("volume_score", "total_books", 20, 30),
    ("diversity_score", "genre_count", 5, 20),
]
COMPLETENESS_WEIGHT = 10

# Age brackets by completed years on the first of the score month.
PRIMARY_FROM_AGE = 6
SECONDARY_FROM_AGE = 12

# Cooldown: an award blocks the child for the months 1 to 3 after it.
COOLDOWN_FROM_MONTHS = 1
COOLDOWN_TO_MONTHS = 3

# Tie-break for equal scores, so reruns give the same ranks.
def rank_order():
    return [F.col("total_score").desc_nulls_last(), F.col("child_id").asc_nulls_last(),
            F.col("date_of_birth").asc_nulls_last()]


def book_stats(logged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Books and the sorted set of their genres for each of ``keys``."""
    return logged.groupBy(*keys).agg(F.count(F.lit(1)).alias("__books"),
                                     F.array_sort(F.collect_set("book_genre")).alias("__genres"))


def book_stats_per_session(bridge: DataFrame, books: DataFrame) -> DataFrame:
    """Per non-NULL session id: bridge rows and the sorted set of their genres.

    Reducing the bridge to one row per session before the join keeps the
    monthly aggregate at session grain instead of book grain.
    """
    genres = books.select("book_key", "book_genre")
    return book_stats(bridge.filter(F.col("session_id").isNotNull())
                      .select("session_id", "book_key")
                      .join(genres, "book_key", "left"), ["session_id"])


def period_activity(visits: DataFrame, book_stats: DataFrame,
                    on: Sequence[str] = ("session_id",)) -> DataFrame:
    """Group staged visits (already carrying parish, birth date and month) with
    their book statistics, found by ``on``, into monthly metrics.  Session ids are packed on both sides."""
    # A NULL session id never matches.  Those rows get keys of their own, which books never
    # have, so they don't all land in one shuffle partition.
    spread = F.when(F.col("session_id").isNull(), F.xxhash64(*METRIC_KEYS, "__visit_date"))
    keyed = visits.withColumn("__session", F.coalesce("session_id", F.lit(b""))).withColumn(
        "__spread", F.coalesce(F.nullif(spread, F.lit(0)), F.when(spread.isNull(), 0).otherwise(1)))
    books = (book_stats.withColumnRenamed("session_id", "__session")
             .withColumn("__spread", F.lit(0).cast("long")))
    joined = keyed.join(books, ["__session", "__spread", *[c for c in on if c != "session_id"]], "left")
    # Sessions are reduced where the join left them, so each is shuffled once, whatever is counted.
    # The visit dates of a month are the bits of a number.
    sessions = joined.groupBy(*METRIC_KEYS, "__session", "__spread").agg(
        F.bit_or(F.expr("shiftleft(1L, dayofmonth(__visit_date))")).alias("__days"),
        F.sum("__books").alias("__books"),
        F.array_distinct(F.flatten(F.collect_set("__genres"))).alias("__genres"))
    has_id = F.col("__spread") == 0
    metrics = sessions.groupBy(*METRIC_KEYS).agg(
        F.coalesce(F.bit_count(F.bit_or("__days")), F.lit(0)).cast("long").alias("visit_days"),
        F.count_if(has_id).alias("total_sessions"),
        F.count_if(has_id & F.col("__books").isNotNull()).alias("sessions_with_books"),
        F.coalesce(F.sum("__books"), F.lit(0)).cast("long").alias("total_books"),
        F.size(F.array_distinct(F.flatten(F.collect_set("__genres")))).cast("long")
        .alias("genre_count"),
    )
    return metrics.withColumn("child_id", unpacked_id("child_id")).withColumn(
        "completeness_ratio",
        safe_ratio(F.col("sessions_with_books"), F.col("total_sessions"), 0.0)
    ).select(*METRIC_COLUMNS)


def visits(checkouts: DataFrame, children: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staged check-outs with the reader's parish and birth date, score month and visit date;
    ``keep`` names further columns to carry along.  Session and reader ids are packed, since these
    rows are shuffled more than once."""
    staged = checkouts.select(packed_id("session_id").alias("session_id"), packed_id("child_id").alias("child_id"),
                              "parish", "date_of_birth", "checked_in_at", *keep)
    enriched = enrich_with_fallback(staged, children.select(packed_id("child_id").alias("child_id"), "parish",
                                                            "date_of_birth"),
                                    "child_id", ["parish", "date_of_birth"])
    return enriched.select("session_id", "child_id", "parish", "date_of_birth",
                           month_start(F.col("checked_in_at")).alias("score_month"),
                           F.col("checked_in_at").cast("date").alias("__visit_date"), *keep)


def monthly_metrics_from(checkouts: DataFrame, children: DataFrame, bridge: DataFrame,
                         books: DataFrame) -> DataFrame:
    """Monthly metrics over every staging row and every registration.

    A session delivered k times with b books adds k*k*b to ``total_books``
    and a repeated registration doubles it again: the published definition.
    """
    logged = bridge.withColumn("session_id", packed_id("session_id"))
    return period_activity(visits(checkouts, children), book_stats_per_session(logged, books))


def monthly_metrics_deduped_from(checkouts: DataFrame, children: DataFrame,
                                 bridge_deduped: DataFrame, books: DataFrame) -> DataFrame:
    """Monthly metrics counting each session and each (session, book) once."""
    latest = dedupe_latest(checkouts, "session_id", latest_event_order())
    return monthly_metrics_of_latest(latest, children, bridge_deduped, books)


def monthly_metrics_of_latest(latest: DataFrame, children: DataFrame, bridge_deduped: DataFrame,
                              books: DataFrame) -> DataFrame:
    """The same from the winning check-out of each session."""
    logged = bridge_deduped.withColumn("session_id", packed_id("session_id"))
    return period_activity(visits(latest, children.distinct()), book_stats_per_session(logged, books))


def _capped(metric: str, cap: int, weight: int) -> Column:
    return round_half_up(F.least(F.col(metric) / F.lit(float(cap)), F.lit(1.0)) * weight, 2)


def monthly_scores_from(metrics: DataFrame) -> DataFrame:
    """Four capped, weighted components and their rounded total."""
    scored = metrics
    for name, metric, cap, weight in SCORE_COMPONENTS:
        scored = scored.withColumn(name, _capped(metric, cap, weight))
    scored = scored.withColumn(
        "completeness_score",
        round_half_up(F.coalesce(F.col("completeness_ratio"), F.lit(1.0)) * COMPLETENESS_WEIGHT, 2))
    total = (F.col("consistency_score") + F.col("volume_score") + F.col("diversity_score")
             + F.col("completeness_score"))
    return scored.withColumn("total_score", round_half_up(total, 2)).select(*SCORE_COLUMNS)


def age_bracket(dob_text: Column, on: Column) -> Column:
    """``Unknown`` without a valid birth date, NULL under 6, ``Primary`` 6-11,
    ``Secondary`` from 12."""
    born = parse_date_strict(dob_text)
    age = completed_years(born, on)
    return (F.when(born.isNull(), F.lit("Unknown"))
             .when(age < PRIMARY_FROM_AGE, F.lit(None).cast("string"))
             .when(age < SECONDARY_FROM_AGE, F.lit("Primary"))
             .otherwise(F.lit("Secondary")))


def bracketed(scores: DataFrame) -> DataFrame:
    """Scores with an age bracket; under-6 rows are dropped."""
    return (scores.withColumn("age_bracket", age_bracket(F.col("date_of_birth"),
                                                         F.col("score_month")))
                  .filter(F.col("age_bracket").isNotNull()))


def award_history(honorees: DataFrame) -> DataFrame:
    """Awards as (child_id, award_month date); unreadable months are kept as NULL."""
    return honorees.select("child_id", parse_date_strict(F.col("score_month")).alias("award_month"))


def _in_cooldown(award_month: Column, score_month: Column) -> Column:
    return award_month.between(F.add_months(score_month, -COOLDOWN_TO_MONTHS),
                               F.add_months(score_month, -COOLDOWN_FROM_MONTHS))


def monthly_rankings_from(scores: DataFrame, honorees: DataFrame) -> DataFrame:
    """Rankings as published: one row per (score row, award of the child), and
    a child is ineligible in every month once any of its rows falls in a
    cooldown.

    The cross-month eligibility is an aggregate of blocked children joined
    back, not a window, so a child with a very long history is combined
    map-side instead of sorted in one task.
    """
    rows = bracketed(scores).join(award_history(honorees), "child_id", "left")
    hit = _in_cooldown(F.col("award_month"), F.col("score_month"))
    blocked = (rows.filter(F.coalesce(hit, F.lit(False))).select("child_id").distinct()
                   .withColumn("__blocked", F.lit(True)))
    ranked = rank_within_group(rows, RANK_GROUP, rank_order() + [F.col("award_month").asc_nulls_last()],
                               "parish_rank")
    return (ranked.join(blocked, "child_id", "left")
                  .withColumn("repeat_eligible", F.col("__blocked").isNull())
                  .select(*RANKING_COLUMNS))


def per_month_eligibility(rows: DataFrame, honorees: DataFrame) -> DataFrame:
    """``repeat_eligible`` judged per row: no award of the child dated within
    [score_month - 3 months, score_month - 1 month].

    Award months are read as dates and may fall inside a month, so the join
    is on child and a one-month-wide candidate month and then tested exactly.
    """
    awards = award_history(honorees).filter(F.col("award_month").isNotNull())
    # An award in month M can only block score months M+1 .. M+3 (score
    # months are first days); each candidate is tested exactly below.
    offsets = F.sequence(F.lit(COOLDOWN_FROM_MONTHS), F.lit(COOLDOWN_TO_MONTHS))
    candidates = (awards.select("child_id", "award_month", F.explode(offsets).alias("__k"))
                        .withColumn("__score_month",
                                    F.trunc(F.add_months("award_month", F.col("__k")), "month")))
    keys = rows.select("child_id", F.col("score_month").alias("__score_month")).distinct()
    blocked = (candidates.join(keys, ["child_id", "__score_month"], "inner")
                         .filter(_in_cooldown(F.col("award_month"), F.col("__score_month")))
                         .select("child_id", "__score_month").distinct()
                         .withColumn("__blocked", F.lit(True)))
    return (rows.join(blocked, (rows.child_id == blocked.child_id)
                      & (rows.score_month == blocked.__score_month), "left")
                .drop(blocked.child_id).drop("__score_month")
                .withColumn("repeat_eligible", F.col("__blocked").isNull())
                .drop("__blocked"))


def monthly_rankings_per_month_from(scores: DataFrame, honorees: DataFrame) -> DataFrame:
    """One row per bracketed score row; awards never add rows and eligibility
    is judged month by month."""
    ranked = rank_within_group(bracketed(scores), RANK_GROUP, rank_order(), "parish_rank")
    return per_month_eligibility(ranked, honorees).select(*SHORT_RANKING_COLUMNS)


def honoree_candidates_from(rankings: DataFrame) -> DataFrame:
    """Eligible readers holding the top eligible score of their group, ties
    all kept.

    The group maxima are an aggregate (combined map-side, so a hot group
    costs nothing extra) with one row per parish, bracket and month, joined
    back with NULL-safe keys.
    """
    eligible = rankings.filter(F.col("repeat_eligible"))
    top = (eligible.groupBy(*RANK_GROUP).agg(F.max("total_score").alias("__top"))
           .select(*[F.col(c).alias(f"__g_{c}") for c in RANK_GROUP], "__top"))
    cond = None
    for c in RANK_GROUP:
        part = F.col(c).eqNullSafe(F.col(f"__g_{c}"))
        cond = part if cond is None else cond & part
    return (eligible.join(top, cond & (F.col("total_score") == F.col("__top")),
                          "inner")
                    .select("parish", "age_bracket", "score_month", "child_id", "date_of_birth",
                            "total_score"))


def award_approval_review(candidates: DataFrame, sessions: DataFrame, spikes: DataFrame,
                          concentration: DataFrame, deduped: DataFrame) -> DataFrame:
    """Shortlisted readers with their sessions of the month, how many of them fell on flagged
    branch-days, and the score without repeated deliveries."""
    day = ["partition_dt", "branch_id"]
    read = sessions.select("child_id", month_start(F.col("checked_in_at")).alias("score_month"), *day)
    read = join_null_safe(read, candidates.select("child_id", "score_month").distinct(),
                          ["child_id", "score_month"], "left_semi")
    marked = join_null_safe(read, spikes.select(*day, F.lit(1).alias("spike")), day)
    marked = join_null_safe(marked, concentration.select(
        *day, F.col("top_child_id").alias("child_id"), F.lit(1).alias("concentration")), [*day, "child_id"])
    counts = marked.groupBy("child_id", "score_month").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("spike").alias("spike_sessions"),
        F.count("concentration").alias("concentration_sessions"))
    reviewed = join_null_safe(candidates, counts, ["child_id", "score_month"])
    honest = deduped.select(*METRIC_KEYS, F.col("total_score").alias("repeat_free_score"))
    zero = F.lit(0).cast("long")
    return join_null_safe(reviewed, honest, METRIC_KEYS).select(
        *candidates.columns, *[F.coalesce(c, zero).alias(c) for c in counts.columns[2:]], "repeat_free_score")


def score_change_month_over_month(scores: DataFrame) -> DataFrame:
    """Each reader's best monthly score next to the previous calendar month's."""
    best = (scores.filter(F.col("child_id").isNotNull())
                  .groupBy("child_id", "score_month")
                  .agg(F.max("total_score").alias("total_score")))
    previous = best.select("child_id",
                           F.add_months("score_month", 1).alias("score_month"),
                           F.col("total_score").alias("previous_score"))
    joined = best.join(previous, ["child_id", "score_month"], "left")
    return joined.select("child_id", "score_month", "total_score", "previous_score",
                         (F.col("total_score") - F.col("previous_score")).alias("change"))


def backfill_against_history(chosen: DataFrame, scores: DataFrame,
                             honorees: DataFrame) -> DataFrame:
    """The award replay's choice for each parish, bracket and month next to
    the awards actually recorded for that group and month.

    A recorded award counts for a group when the awarded child has a
    bracketed score row in that group in the award's month.  ``agrees`` is
    true when the replay chose one of the recorded readers.  Groups with a
    recorded award but no replay choice appear too, with a NULL choice.
    """
    rows = bracketed(scores).select("parish", "age_bracket", "score_month", "child_id")
    awards = (award_history(honorees).filter(F.col("award_month").isNotNull())
              .select("child_id", F.trunc("award_month", "month").alias("score_month"))
              .distinct())
    recorded = (rows.join(awards, ["child_id", "score_month"], "inner")
                .groupBy(*RANK_GROUP)
                .agg(F.array_sort(F.collect_set("child_id")).alias("recorded_child_ids")))
    picks = chosen.select(*RANK_GROUP, F.col("child_id").alias("replay_child_id"),
                          F.col("total_score").alias("replay_score"))
    right = recorded.select(*[F.col(c).alias(f"__r_{c}") for c in RANK_GROUP],
                            "recorded_child_ids")
    cond = None
    for c in RANK_GROUP:
        part = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = part if cond is None else cond & part
    joined = picks.join(right, cond, "full")
    keys = [F.coalesce(F.col(c), F.col(f"__r_{c}")).alias(c) for c in RANK_GROUP]
    recorded_ids = F.coalesce("recorded_child_ids", F.array().cast("array<string>"))
    return joined.select(*keys, "replay_child_id", "replay_score",
                         recorded_ids.alias("recorded_child_ids"),
                         F.coalesce(F.array_contains(recorded_ids, F.col("replay_child_id")),
                                    F.lit(False)).alias("agrees"))
