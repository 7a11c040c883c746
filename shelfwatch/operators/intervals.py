"""Counting intervals that are open together, from their sorted starts and ends.

No pairs of intervals are formed. How many intervals of a key started before an instant, and
how many ended by then, says how many are open; both are running totals. A key's
time is cut into days: totals run within a day, and each day takes over the totals of the days
before it. So a key that holds a third of all intervals is spread over as many tasks as it
has days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_null_safe


def interval_ends(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Two rows for each interval: ``__at`` its start and, with ``__closing``, its end."""
    sides = F.array(F.struct(F.col(start).alias("__at"), F.lit(False).alias("__closing")),
                    F.struct(F.col(end).alias("__at"), F.lit(True).alias("__closing")))
    return intervals.select("*", F.inline(sides))


def running_totals(points: DataFrame, keys: Sequence[str],
                   totals: Mapping[str, Column]) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_upto`` for each of ``totals``: its sum over the key's
    points earlier than this one's ``__at``, and over those no later.  NULL keys are one key."""
    day = [*keys, "__day"]
    dated = (points.withColumns(dict(totals))
             .withColumn("__day", F.col("__at").cast("date"))
             .withColumn("__micros", F.unix_micros(F.col("__at").cast("timestamp"))))
    earlier_days = (Window.partitionBy(*keys).orderBy("__day")
                    .rowsBetween(Window.unboundedPreceding, -1))
    carried = (dated.groupBy(*day).agg(*[F.sum(n).alias(f"__{n}") for n in totals])
               .select(*day, *[F.coalesce(F.sum(f"__{n}").over(earlier_days), F.lit(0))
                               .alias(f"__{n}") for n in totals]))
    within = Window.partitionBy(*day).orderBy("__micros")
    before = within.rangeBetween(Window.unboundedPreceding, -1)
    upto = within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = dated.withColumns({
        f"{n}{suffix}": F.coalesce(F.sum(n).over(frame), F.lit(0))
        for n in totals for suffix, frame in (("_before", before), ("_upto", upto))})
    joined = join_null_safe(summed, carried, day)
    return (joined.withColumns({f"{n}{suffix}": F.col(f"{n}{suffix}") + F.col(f"__{n}")
                                for n in totals for suffix in ("_before", "_upto")})
            .drop("__day", "__micros", *totals, *[f"__{n}" for n in totals]))


def count_overlaps(intervals: DataFrame, keys: Sequence[str], start: str, end: str,
                   name: str) -> DataFrame:
    """Add ``name``: how many other intervals of the key each one overlaps.

    Two intervals overlap when each starts strictly before the other ends.  Those started
    before this one's end, less those ended by its start, are open together with it.  An
    interval counts itself that way unless it has no length; then those without length at
    the same instant were taken off though they had not been counted.  Rows are told apart by all
    their columns and should not repeat.
    """
    one = F.lit(1)
    points = running_totals(interval_ends(intervals, start, end), keys, {
        "__starts": F.when(~F.col("__closing"), one).otherwise(0),
        "__ends": F.when(F.col("__closing"), one).otherwise(0),
        "__points": F.when(~F.col("__closing") & (F.col(start) == F.col(end)), one).otherwise(0)})
    itself = F.when(F.col(start) == F.col(end),
                    F.col("__points_upto") - F.col("__points_before")).otherwise(-1)
    part = (F.when(F.col("__closing"), F.col("__starts_before"))
            .otherwise(itself - F.col("__ends_upto")))
    return points.groupBy(*intervals.columns).agg(F.sum(part).cast("long").alias(name))
