"""Forecast of each branch's daily sessions for the coming weeks.

A seasonal-naive model with exponential decay: for every branch and weekday
the forecast is the decay-weighted mean of that weekday's session counts
over the branch's history (closed days count as zero), with a band of two
weighted standard deviations.  It learns a weekly rhythm per branch, and
recent weeks weigh most, so it serves as the expected level when spikes and
silences are reviewed.  Everything is an aggregate over the small
``branch_day_counts`` table; no rows leave Spark.  Sessions without a branch
id form their own series, as in the daily counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import date_text
from ..operators.joins import join_null_safe

HORIZON_DAYS = 28
HALF_LIFE_WEEKS = 4.0


def branch_session_forecast(daily: DataFrame, horizon_days: int = HORIZON_DAYS,
                            half_life_weeks: float = HALF_LIFE_WEEKS) -> DataFrame:
    """One row per branch and future date up to ``horizon_days`` after the
    newest observed day."""
    day = F.to_date("partition_dt")
    newest = daily.select(F.max(day)).scalar()
    spans = (daily.groupBy("branch_id")
             .agg(F.min(day).alias("__first"), F.first("branch_name", True).alias("branch_name")))
    # Calendar spine from each branch's first day to the newest day anywhere.
    spine = spans.select("branch_id", "branch_name",
                         F.explode(F.sequence("__first", newest)).alias("__date"))
    counts = daily.select("branch_id", day.alias("__date"),
                          F.col("sessions_on_day").cast("double").alias("__n"))
    history = (join_null_safe(spine, counts, ["branch_id", "__date"], "left")
               .withColumn("__n", F.coalesce("__n", F.lit(0.0))))
    weeks_ago = F.floor(F.datediff(newest, F.col("__date")) / 7)
    weight = F.pow(F.lit(0.5), weeks_ago / F.lit(half_life_weeks))
    weighted = history.select("branch_id", "branch_name", F.dayofweek("__date").alias("weekday"),
                              "__n", weight.alias("__w"))
    model = (weighted.groupBy("branch_id", "branch_name", "weekday")
             .agg((F.sum(F.col("__w") * F.col("__n")) / F.sum("__w")).alias("__mean"),
                  (F.sum(F.col("__w") * F.col("__n") * F.col("__n")) / F.sum("__w"))
                  .alias("__sq"),
                  F.count(F.lit(1)).alias("history_days")))
    std = F.sqrt(F.greatest(F.col("__sq") - F.col("__mean") * F.col("__mean"), F.lit(0.0)))
    future = (spans.select("branch_id",
                           F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon_days"))
              .withColumn("__date", F.date_add(newest, F.col("horizon_days")))
              .withColumn("weekday", F.dayofweek("__date")))
    joined = join_null_safe(future, model, ["branch_id", "weekday"], "inner")
    return joined.select(
        "branch_id", "branch_name", date_text(F.col("__date")).alias("forecast_date"),
        F.col("horizon_days").cast("int").alias("horizon_days"),
        F.round("__mean", 2).alias("forecast_sessions"),
        F.round(F.greatest(F.col("__mean") - 2 * std, F.lit(0.0)), 2).alias("lower_sessions"),
        F.round(F.col("__mean") + 2 * std, 2).alias("upper_sessions"),
        F.col("history_days").cast("long").alias("history_days"))
