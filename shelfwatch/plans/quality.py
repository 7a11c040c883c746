"""The project's data assertions and the source freshness rule.

Each ``check_*`` returns violating rows (empty is a pass).  The quality
report folds every not-null rule of a table into one aggregate, so each
table is scanned once however many columns are asserted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE
from ..operators import checks
from .anomalies import CONCENTRATION, DEFAULT_AS_OF, SILENCE, SPIKE

# Columns declared not null, per table, in declaration order.
NOT_NULL_COLUMNS = [
    ("fact_sessions", ["session_id", "child_id", "minutes_read", "checked_out_at",
                       "checked_in_at"]),
    ("dim_books", ["book_genre", "book_title", "book_key"]),
    ("fact_session_books", ["session_id", "book_key"]),
    ("monthly_scores", ["child_id", "parish", "total_score", "score_month"]),
    ("monthly_rankings", ["child_id", "parish", "age_bracket", "parish_rank", "repeat_eligible",
                          "total_score"]),
    ("anomaly_report", ["partition_dt", "branch_id", "flag_type", "notes"]),
]

FLAG_TYPES = [SPIKE, SILENCE, CONCENTRATION]
AGE_BRACKETS = ["Primary", "Secondary", "Unknown"]

# Freshness thresholds on the newest arrival day, in hours.
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48


def check_not_null_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every declared not-null column, one scan per table."""
    parts = []
    for table, columns in NOT_NULL_COLUMNS:
        counts = tables[table].agg(*[
            F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("null_rows")) for c in columns])).alias("r")).select("r.*")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("null_rows") == 0)


def check_unique_sessions(sessions: DataFrame) -> DataFrame:
    return checks.check_unique(sessions, "session_id")


def check_unique_book_keys(books: DataFrame) -> DataFrame:
    return checks.check_unique(books, "book_key")


def check_unique_session_books(bridge: DataFrame) -> DataFrame:
    return checks.check_unique_combination(bridge, ["session_id", "book_key"])


def check_accepted_values(anomalies: DataFrame, rankings: DataFrame) -> DataFrame:
    flags = checks.check_accepted_values(anomalies, "flag_type", FLAG_TYPES)
    brackets = checks.check_accepted_values(rankings, "age_bracket", AGE_BRACKETS)
    return (flags.select(F.lit("flag_type").alias("check_name"),
                         F.col("flag_type").alias("value"), "rows")
            .unionByName(brackets.select(F.lit("age_bracket").alias("check_name"),
                                         F.col("age_bracket").alias("value"), "rows")))


def check_minutes_nonnegative(sessions: DataFrame) -> DataFrame:
    return checks.check_range(sessions, "minutes_read", lo=0).select(
        "session_id", "child_id", "minutes_read")


def check_scores_in_range(scores: DataFrame) -> DataFrame:
    return checks.check_range(scores, "total_score", lo=0, hi=100).select(
        "child_id", "parish", "score_month", "total_score")


def check_checkout_after_checkin(sessions: DataFrame) -> DataFrame:
    return checks.check_column_order(sessions, "checked_in_at", "checked_out_at").select(
        "session_id", "checked_in_at", "checked_out_at")


def check_no_blank_titles(books: DataFrame) -> DataFrame:
    return books.filter(F.btrim(F.col("book_title"), F.lit(WHITESPACE)) == "").select(
        "book_key", "book_title")


def check_single_rank_one(rankings: DataFrame) -> DataFrame:
    return checks.check_single_winner(rankings, ["parish", "age_bracket", "score_month"],
                                      "parish_rank")


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One status row for each of the 34 assertions, passing ones included."""
    not_null = check_not_null_columns(tables).select(
        F.concat(F.lit("not_null:"), F.col("table_name"), F.lit("."), F.col("column_name"))
        .alias("assertion"), F.col("null_rows").alias("failures"))
    grouped = [
        ("unique:fact_sessions.session_id", check_unique_sessions(tables["fact_sessions"])),
        ("unique:dim_books.book_key", check_unique_book_keys(tables["dim_books"])),
        ("unique_combination:fact_session_books",
         check_unique_session_books(tables["fact_session_books"])),
        ("accepted_values:anomaly_report.flag_type",
         checks.check_accepted_values(tables["anomaly_report"], "flag_type", FLAG_TYPES)),
        ("accepted_values:monthly_rankings.age_bracket",
         checks.check_accepted_values(tables["monthly_rankings"], "age_bracket", AGE_BRACKETS)),
        ("minutes_nonnegative", check_minutes_nonnegative(tables["fact_sessions"])),
        ("scores_in_range", check_scores_in_range(tables["monthly_scores"])),
        ("checkout_after_checkin", check_checkout_after_checkin(tables["fact_sessions"])),
        ("no_blank_titles", check_no_blank_titles(tables["dim_books"])),
        ("single_rank_one", check_single_rank_one(tables["monthly_rankings"])),
    ]
    report = not_null
    for name, violations in grouped:
        failures = F.count(F.lit(1)).cast("long")
        report = report.unionByName(violations.agg(failures.alias("failures"))
                                    .select(F.lit(name).alias("assertion"), "failures"))
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass"))
                             .otherwise(F.lit("fail")))


def source_freshness(events: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Age in hours of the newest arrival day at ``as_of``: pass, warn or error."""
    at = _dt.datetime.fromisoformat(as_of).strftime("%Y-%m-%d %H:%M:%S")
    newest = F.max(F.to_date("dt"))
    age = ((F.unix_timestamp(F.lit(at).cast("timestamp_ntz").cast("timestamp"))
            - F.unix_timestamp(F.col("newest_dt").cast("timestamp"))) / 3600.0)
    return (events.agg(newest.alias("newest_dt"))
            .withColumn("age_hours", age.cast("double"))
            .withColumn("status", F.when(F.col("age_hours") <= FRESHNESS_WARN_HOURS, "pass")
                        .when(F.col("age_hours") <= FRESHNESS_ERROR_HOURS, "warn")
                        .otherwise("error")))
