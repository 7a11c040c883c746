"""Programme analytics over the silver tables: reader reach, catalogue use,
retention, streaks, roll-ups and delivery diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..functions.parsing import parse_iso_wallclock
from ..functions.numeric import safe_ratio
from ..operators.joins import join_null_safe, lookup_dimension, sized_broadcast
from .anomalies import CONCENTRATION, SILENCE, SPIKE
from .reports import count_if
from .staging import CHECKIN, CHECKOUT

# HyperLogLog sketch size (log2 of buckets): relative standard error about
# 0.8%, and exact small counts while the sketch is still a coupon list.
READER_SKETCH_LG_K = 14


def approx_readers_by_parish_month(sessions: DataFrame, branches: DataFrame) -> DataFrame:
    """Estimated distinct readers per branch parish and month from mergeable
    HLL sketches, so dashboards can combine months without rescanning."""
    with_parish = lookup_dimension(sessions.select("branch_id", "child_id", "partition_dt"),
                                   branches, "branch_id", ["parish"])
    return (with_parish.groupBy("parish", month_start(F.col("partition_dt")).alias("month"))
            .agg(F.hll_sketch_agg("child_id", READER_SKETCH_LG_K).alias("__sketch"))
            .select("parish", "month",
                    F.hll_sketch_estimate("__sketch").cast("double").alias("approx_readers")))


def minutes_read_quantiles_by_branch(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of minutes per session by branch
    (rank error at most n / ``accuracy``)."""
    q = F.percentile_approx("minutes_read", [0.5, 0.9, 0.99], accuracy)
    return (sessions.filter(F.col("minutes_read").isNotNull())
            .groupBy("branch_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("branch_id", "n", F.col("__q")[0].cast("int").alias("p50"),
                    F.col("__q")[1].cast("int").alias("p90"),
                    F.col("__q")[2].cast("int").alias("p99")))


def orphan_reference_report(sessions: DataFrame, children: DataFrame,
                            branches: DataFrame) -> DataFrame:
    """Branch and child ids used by sessions but absent from their lists.

    Sessions are reduced to one row per id before the anti joins.
    """
    def usage(column: str) -> DataFrame:
        return sessions.groupBy(column).agg(F.count(F.lit(1)).alias("sessions"),
                                            F.min("partition_dt").alias("first_dt"),
                                            F.max("partition_dt").alias("last_dt"))

    known_branches = sized_broadcast(branches.select("branch_id").distinct())
    branch_rows = usage("branch_id").join(known_branches, "branch_id", "left_anti")
    child_rows = usage("child_id").join(children.select("child_id").distinct(), "child_id",
                                        "left_anti")
    cols = ["sessions", "first_dt", "last_dt"]
    return (branch_rows.select(F.lit("branch_id").alias("reference"),
                               F.col("branch_id").alias("missing_value"), *cols)
            .unionByName(child_rows.select(F.lit("child_id").alias("reference"),
                                           F.col("child_id").alias("missing_value"), *cols)))


def children_registration_conflicts(children: DataFrame) -> DataFrame:
    """Children registered with differing parish or birth date."""
    return (children.filter(F.col("child_id").isNotNull())
            .groupBy("child_id")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.count_distinct(F.struct("parish", "date_of_birth")).alias("versions"),
                 F.array_sort(F.collect_set("parish")).alias("parishes"))
            .filter(F.col("versions") >= 2))


def child_multi_parish_months(metrics: DataFrame) -> DataFrame:
    """Child-months split over several metric rows by parish or birth date."""
    return (metrics.groupBy("child_id", "score_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_set("parish")).alias("parishes"),
                 F.array_sort(F.collect_set("date_of_birth")).alias("birth_dates"))
            .filter(F.col("rows") > 1))


def unmatched_checkins(events: DataFrame) -> DataFrame:
    """Sessions with check-ins but no check-out event, in one aggregate."""
    is_in = F.col("event_type") == CHECKIN
    is_out = F.col("event_type") == CHECKOUT
    return (events.filter(F.col("payload.session_id").isNotNull())
            .groupBy(F.col("payload.session_id").alias("session_id"))
            .agg(count_if(is_in).alias("checkin_rows"),
                 count_if(is_out).alias("__checkouts"),
                 F.max(F.when(is_in, F.col("payload.child_id"))).alias("child_id"),
                 F.min(F.when(is_in, F.col("dt"))).alias("first_dt"))
            .filter((F.col("checkin_rows") > 0) & (F.col("__checkouts") == 0))
            .select("session_id", "child_id", "checkin_rows", "first_dt"))


def branch_monthly_summary(sessions: DataFrame, branches: DataFrame,
                           anomalies: DataFrame) -> DataFrame:
    """Monthly usage per branch next to its anomaly flag counts."""
    usage = (sessions.groupBy("branch_id", month_start(F.col("partition_dt")).alias("month"))
             .agg(F.count(F.lit(1)).alias("sessions"),
                  F.count_distinct("child_id").alias("readers"),
                  F.sum("minutes_read").cast("long").alias("minutes")))
    flags = (anomalies.groupBy("branch_id", month_start(F.col("partition_dt")).alias("month"))
             .agg(count_if(F.col("flag_type") == SPIKE).alias("spike_days"),
                  count_if(F.col("flag_type") == SILENCE).alias("silence_days"),
                  count_if(F.col("flag_type") == CONCENTRATION).alias("concentration_flags")))
    joined = join_null_safe(usage, flags, ["branch_id", "month"], "left")
    named = lookup_dimension(joined, branches, "branch_id", ["branch_name"])
    zero = F.lit(0).cast("long")
    return named.select("branch_id", "month", "branch_name", "sessions", "readers", "minutes",
                        F.coalesce("spike_days", zero).alias("spike_days"),
                        F.coalesce("silence_days", zero).alias("silence_days"),
                        F.coalesce("concentration_flags", zero).alias("concentration_flags"))


def top_titles_by_parish_month(bridge_deduped: DataFrame, branches: DataFrame,
                               books: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` titles per parish and month by distinct sessions, ties kept."""
    parishes = sized_broadcast(branches.select("branch_id", "parish"))
    counted = (bridge_deduped.join(parishes, "branch_id", "inner")
               .groupBy("parish", month_start(F.col("partition_dt")).alias("month"), "book_key")
               .agg(F.count_distinct("session_id").alias("sessions")))
    w = Window.partitionBy("parish", "month").orderBy(F.col("sessions").desc())
    ranked = counted.withColumn("title_rank", F.rank().over(w).cast("long"))
    titles = books.select("book_key", "book_title")
    return (ranked.filter(F.col("title_rank") <= top)
            .join(titles, "book_key", "left")
            .select("parish", "month", "book_key", "book_title", "sessions", "title_rank"))


def genre_share_by_branch_month(bridge_deduped: DataFrame, books: DataFrame) -> DataFrame:
    """Books per genre, branch and month with each genre's share."""
    counted = (bridge_deduped.join(books.select("book_key", F.col("book_genre").alias("genre")),
                                   "book_key", "left")
               .groupBy("branch_id", month_start(F.col("partition_dt")).alias("month"), "genre")
               .agg(F.count(F.lit(1)).alias("books")))
    w = Window.partitionBy("branch_id", "month")
    return counted.withColumn("share", F.col("books") / F.sum("books").over(w))


def auto_checkout_rate_by_branch_month(sessions: DataFrame) -> DataFrame:
    """Share of sessions closed automatically per branch and check-in month."""
    return (sessions.groupBy("branch_id", month_start(F.col("checked_in_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 count_if(F.col("is_auto_checkout")).alias("auto_sessions"),
                 count_if(F.col("is_auto_checkout").isNull()).alias("unknown_flag_sessions"))
            .withColumn("auto_rate", safe_ratio(F.col("auto_sessions"), F.col("sessions"))))


def reader_retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Readers per first-session month still active 0, 1, 2 ... months later."""
    active = (sessions.filter(F.col("child_id").isNotNull())
              .select("child_id", month_start(F.col("checked_in_at")).alias("month"))
              .filter(F.col("month").isNotNull())
              .distinct())
    with_cohort = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("child_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (with_cohort.groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_readers")))
    sizes = counts.filter(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_readers").alias("cohort_size"))
    return (counts.join(sizes, "cohort_month", "inner")
            .withColumn("retention", F.col("active_readers") / F.col("cohort_size"))
            .select("cohort_month", "months_since", "active_readers", "cohort_size",
                    "retention"))


def child_visit_streaks(sessions: DataFrame) -> DataFrame:
    """Each reader's longest run of consecutive visit days (earliest on ties).

    Gaps and islands: a date minus its position in the reader's sorted
    dates is constant along a run.
    """
    visits = (sessions.filter(F.col("child_id").isNotNull())
              .select("child_id", F.col("checked_in_at").cast("date").alias("visit_date"))
              .filter(F.col("visit_date").isNotNull())
              .distinct())
    position = F.row_number().over(Window.partitionBy("child_id").orderBy("visit_date"))
    islands = (visits.withColumn("__island", F.date_sub("visit_date", position))
               .groupBy("child_id", "__island")
               .agg(F.count(F.lit(1)).alias("__len"), F.min("visit_date").alias("__start")))
    best = Window.partitionBy("child_id").orderBy(F.col("__len").desc(), F.col("__start").asc())
    return (islands.withColumn("__rn", F.row_number().over(best))
            .withColumn("visit_days", F.sum("__len").over(Window.partitionBy("child_id")))
            .filter(F.col("__rn") == 1)
            .select("child_id", F.col("visit_days").cast("long").alias("visit_days"),
                    F.col("__len").cast("long").alias("longest_streak_days"),
                    F.col("__start").alias("streak_start")))


# grouping_id of rollup(month, parish, branch_id) -> level name.
ROLLUP_LEVELS = {0: "branch", 1: "parish", 3: "month", 7: "all"}


def parish_activity_rollup(sessions: DataFrame, branches: DataFrame) -> DataFrame:
    """Sessions, readers and minutes at branch, parish, month and overall
    levels in one grouping-sets aggregate."""
    with_parish = lookup_dimension(
        sessions.select("branch_id", "child_id", "minutes_read", "partition_dt"),
        branches, "branch_id", ["parish"]
    ).withColumn("month", month_start(F.col("partition_dt")))
    rolled = (with_parish.rollup("month", "parish", "branch_id")
              .agg(F.grouping_id().alias("__gid"),
                   F.count(F.lit(1)).alias("sessions"),
                   F.count_distinct("child_id").alias("readers"),
                   F.sum("minutes_read").cast("long").alias("minutes")))
    level = F.lit(None).cast("string")
    for gid, name in ROLLUP_LEVELS.items():
        level = F.when(F.col("__gid") == gid, F.lit(name)).otherwise(level)
    return rolled.select(level.alias("grouping_level"), "parish", "branch_id", "month",
                         "sessions", "readers", "minutes")


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per arrival day, events that arrived after their own day and how late."""
    out_day = parse_iso_wallclock(F.col("payload.checked_out_at")).cast("date")
    in_day = parse_iso_wallclock(F.col("payload.checked_in_at")).cast("date")
    event_day = (F.when(F.col("event_type") == CHECKOUT, out_day)
                  .when(F.col("event_type") == CHECKIN, in_day))
    arrival = F.to_date("dt")
    lag = F.datediff(arrival, F.col("__event_day"))
    late = F.col("__event_day") < arrival
    return (events.select("dt", event_day.alias("__event_day"))
            .groupBy(F.col("dt").alias("partition_dt"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count("__event_day").alias("dated_events"),
                 count_if(late).alias("late_events"),
                 F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
                 F.avg(F.when(late, lag)).alias("mean_lag_days")))


def duplicate_delivery_report(events: DataFrame) -> DataFrame:
    """Per arrival day: check-out rows, byte-identical repeats, and sessions
    whose check-outs carry two or more distinct event ids anywhere."""
    checkouts = events.filter(F.col("event_type") == CHECKOUT)
    # Rows are compared by a digest of their JSON text, which leaves NULL fields out but names all
    # others, so different rows have different texts.
    digest = F.unhex(F.md5(F.to_json(F.struct(*events.columns))))
    rows = (checkouts.select("dt", digest.alias("row")).groupBy("dt", "row")
            .agg(F.count(F.lit(1)).alias("times"))
            .groupBy("dt").agg(F.sum("times").alias("checkout_rows"),
                               F.sum(F.col("times") - 1).alias("exact_repeats")))
    session = F.col("payload.session_id")
    multi = (checkouts.filter(session.isNotNull()).groupBy(session.alias("session_id"))
             .agg(F.count_distinct("envelope.event_id").alias("ids"), F.collect_set("dt").alias("days"))
             .filter("ids >= 2").select(F.explode("days").alias("dt"))
             .groupBy("dt").agg(F.count(F.lit(1)).alias("multi_event_sessions")))
    return (rows.join(multi, "dt", "left")
            .select(F.col("dt").alias("partition_dt"), "checkout_rows", "exact_repeats",
                    F.coalesce("multi_event_sessions", F.lit(0)).alias("multi_event_sessions")))


# Score bands for engagement tiers: (lower bound inclusive, label).
SCORE_BANDS = [(0.0, "0-25"), (25.0, "25-50"), (50.0, "50-75"), (75.0, "75-100")]


def reader_engagement_tiers(scores: DataFrame) -> DataFrame:
    """Readers per parish and month by score band, with each band's share.

    Built on deduplicated scores, so a reader counts once per parish and
    month (the best of their rows there); shows how the award pool is spread
    beyond the winners.
    """
    best = (scores.filter(F.col("child_id").isNotNull())
            .groupBy("parish", "score_month", "child_id")
            .agg(F.max("total_score").alias("score")))
    band = F.lit(None).cast("string")
    for lower, label in SCORE_BANDS:
        band = F.when(F.col("score") >= lower, F.lit(label)).otherwise(band)
    counted = (best.withColumn("band", band)
               .groupBy("parish", "score_month", "band")
               .agg(F.count(F.lit(1)).alias("readers")))
    w = Window.partitionBy("parish", "score_month")
    return counted.withColumn("share", F.col("readers") / F.sum("readers").over(w))


def branch_reader_overlap(sessions: DataFrame) -> DataFrame:
    """Readers active at two or more branches in one month, with the branches.

    Shared families and mis-keyed branch ids show up here.  The branch list
    of a reader-month is bounded by the number of branches.
    """
    return (sessions.filter(F.col("child_id").isNotNull() & F.col("branch_id").isNotNull())
            .groupBy("child_id", month_start(F.col("partition_dt")).alias("month"))
            .agg(F.array_sort(F.collect_set("branch_id")).alias("branches"),
                 F.count(F.lit(1)).alias("sessions"))
            .withColumn("branch_count", F.size("branches").cast("long"))
            .filter(F.col("branch_count") >= 2)
            .select("child_id", "month", "branch_count", "branches", "sessions"))


def session_length_consistency(checkouts: DataFrame) -> DataFrame:
    """Per arrival day, producer and schema version: check-outs whose reported
    minutes exceed the check-in to check-out span, and zero-length ones.

    Read from the staging rows (every delivery), so a client release that
    miscounts minutes shows up on the day it ships.
    """
    span = (F.unix_micros(F.col("checked_out_at").cast("timestamp"))
            - F.unix_micros(F.col("checked_in_at").cast("timestamp"))) / 60_000_000.0
    return (checkouts.groupBy("partition_dt", "source_system", "schema_version")
            .agg(F.count(F.lit(1)).alias("checkouts"),
                 count_if(F.col("minutes_read") > span).alias("minutes_exceed_span"),
                 count_if(span == 0).alias("zero_length"),
                 F.avg(span).alias("mean_span_minutes")))
