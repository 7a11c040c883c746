"""Daily reports over the session fact and the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..operators.joins import lookup_dimension
from .staging import CHECKIN, CHECKOUT


def count_if(cond) -> F.Column:
    """Rows where ``cond`` holds, as a bigint (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def daily_usage_summary(sessions: DataFrame, keys) -> DataFrame:
    """Sessions, minutes, mean minutes, distinct readers and auto check-outs."""
    return sessions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("minutes_read").cast("long").alias("total_minutes_read"),
        round_half_up(F.avg("minutes_read"), 1).alias("avg_minutes_per_session"),
        F.count_distinct("child_id").alias("unique_readers"),
        count_if(F.col("is_auto_checkout")).alias("auto_checkout_sessions"),
    )


def branch_daily_report(sessions: DataFrame, branches: DataFrame) -> DataFrame:
    """Daily usage per branch, newest day first, busiest branch first.

    Grouped by branch name, parish and county: ids missing from the branch
    list merge into one unnamed row per day.
    """
    with_branch = lookup_dimension(sessions.select("partition_dt", "branch_id", "child_id",
                                                   "minutes_read", "is_auto_checkout"),
                                   branches, "branch_id", ["branch_name", "parish", "county"])
    report = daily_usage_summary(with_branch, ["partition_dt", "branch_name", "parish", "county"])
    return (report.select("partition_dt", "branch_name", "parish", "county", "total_sessions",
                          "total_minutes_read", "avg_minutes_per_session", "unique_readers",
                          "auto_checkout_sessions")
                  .orderBy(F.col("partition_dt").desc_nulls_last(),
                           F.col("total_sessions").desc_nulls_last()))


def child_day_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions per arrival day, branch and child."""
    return (sessions.groupBy("partition_dt", "branch_id", "child_id")
                    .agg(F.count(F.lit(1)).alias("child_sessions")))


def librarian_daily_activity(sessions: DataFrame) -> DataFrame:
    """Sessions, readers, minutes and auto check-outs per librarian and day."""
    return sessions.groupBy("partition_dt", "librarian_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("child_id").alias("readers"),
        F.sum("minutes_read").cast("long").alias("total_minutes_read"),
        count_if(F.col("is_auto_checkout")).alias("auto_checkout_sessions"),
    )


def bronze_health_daily(events: DataFrame) -> DataFrame:
    """Raw-layer health per arrival day over every event type, newest first."""
    return bronze_health_counts(events).orderBy(F.col("partition_dt").desc_nulls_last())


def bronze_health_counts(events: DataFrame) -> DataFrame:
    """Raw-layer counts per arrival day in one scan (unsorted, so it also runs
    as a streaming aggregate)."""
    p = "payload"
    return events.groupBy(F.col("dt").alias("partition_dt")).agg(
        F.count(F.lit(1)).alias("raw_events"),
        count_if(F.col("event_type") == CHECKOUT).alias("raw_checkout_events"),
        count_if(F.col("event_type") == CHECKIN).alias("raw_checkin_events"),
        count_if(F.col("envelope.event_id").isNull()).alias("missing_event_id"),
        count_if(F.col(f"{p}.session_id").isNull()).alias("missing_session_id"),
        count_if(F.col(f"{p}.branch_id").isNull()).alias("missing_branch_id"),
        count_if(F.col(f"{p}.checked_in_at").isNull()).alias("missing_checked_in_at"),
        count_if(F.col(f"{p}.checked_out_at").isNull()).alias("missing_checked_out_at"),
        count_if(F.col(f"{p}.minutes_read").isNull()).alias("missing_minutes_read"),
    )


def silver_health_daily(events: DataFrame, sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Raw check-outs per day reconciled with surviving sessions and bridge rows.

    Each side is aggregated to one row per day before the joins, so the joins
    only ever see a few hundred rows per year of data.
    """
    out_t = F.col("payload.checked_out_at")
    in_t = F.col("payload.checked_in_at")
    bronze = (events.filter(F.col("event_type") == CHECKOUT)
              .groupBy(F.col("dt").alias("partition_dt")).agg(
                  F.count(F.lit(1)).alias("bronze_checkout_events"),
                  count_if(in_t.isNull()).alias("bronze_missing_checkin_time"),
                  count_if(out_t.isNull()).alias("bronze_missing_checkout_time"),
                  count_if(out_t < in_t).alias("bronze_checkout_before_checkin")))
    silver = sessions.groupBy("partition_dt").agg(
        F.count_distinct("session_id").alias("silver_sessions"))
    books = bridge.groupBy("partition_dt").agg(
        F.count(F.lit(1)).alias("silver_session_book_rows"),
        F.count_distinct("session_id").alias("silver_sessions_with_books"))
    joined = bronze.join(silver, "partition_dt", "left").join(books, "partition_dt", "left")
    zero = F.lit(0).cast("long")
    return (joined.select(
        "partition_dt", "bronze_checkout_events",
        F.coalesce("silver_sessions", zero).alias("silver_sessions"),
        (F.col("bronze_checkout_events") - F.coalesce("silver_sessions", zero))
        .alias("events_dropped_in_silver"),
        "bronze_missing_checkin_time", "bronze_missing_checkout_time",
        "bronze_checkout_before_checkin",
        F.coalesce("silver_session_book_rows", zero).alias("silver_session_book_rows"),
        F.coalesce("silver_sessions_with_books", zero).alias("silver_sessions_with_books"),
    ).orderBy(F.col("partition_dt").desc_nulls_last()))


def source_version_mix_daily(events: DataFrame) -> DataFrame:
    """Events per arrival day, producing system and schema version."""
    return events.groupBy(
        F.col("dt").alias("partition_dt"),
        F.col("envelope.source_system").alias("source_system"),
        F.col("envelope.schema_version").alias("schema_version"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        count_if(F.col("event_type") == CHECKOUT).alias("checkout_events"),
        count_if(F.col("envelope.event_id").isNull()).alias("missing_event_id"),
    )
