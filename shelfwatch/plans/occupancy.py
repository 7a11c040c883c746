"""Sessions that are open at the same time: of one reader, and at one branch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.intervals import count_overlaps, interval_ends, running_totals
from ..operators.joins import join_null_safe

SESSION_TIMES = ["session_id", "child_id", "branch_id", "checked_in_at", "checked_out_at"]


def overlapping_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions during which the same reader had other sessions, with their number and how
    many of them were at another branch.

    The others at another branch are those at any known branch less those at the same one.
    """
    times = ("checked_in_at", "checked_out_at")
    read = sessions.select(*SESSION_TIMES).filter(F.col("child_id").isNotNull())
    found = count_overlaps(read, ["child_id"], *times, "overlaps").filter("overlaps > 0")
    # Only readers with overlaps are looked at again.
    readers = found.select("child_id").distinct()
    placed = read.filter(F.col("branch_id").isNotNull()).join(readers, "child_id", "left_semi")
    anywhere = count_overlaps(placed, ["child_id"], *times, "__anywhere")
    same = count_overlaps(placed, ["child_id", "branch_id"], *times, "__same")
    other = (anywhere.select("session_id", "__anywhere").unionByName(
                same.select("session_id", (-F.col("__same")).alias("__anywhere")))
             .groupBy("session_id").agg(F.sum("__anywhere").alias("other_branch_overlaps")))
    joined = join_null_safe(found, other, ["session_id"])
    return joined.select(*SESSION_TIMES, "overlaps",
                         F.coalesce("other_branch_overlaps", F.lit(0)).alias("other_branch_overlaps"))


def branch_peak_occupancy(sessions: DataFrame) -> DataFrame:
    """The most sessions open at once at each branch and day, and when that was first so.

    Only starts can reach a new peak, so the open sessions are counted at each start: those
    begun by then less those ended.  Sessions without length are never open.
    """
    spans = sessions.select("branch_id", "checked_in_at", "checked_out_at")
    lasts = F.col("checked_in_at") < F.col("checked_out_at")
    change = F.when(~lasts, 0).when(F.col("__closing"), -1).otherwise(1)
    points = running_totals(interval_ends(spans, "checked_in_at", "checked_out_at"),
                            ["branch_id"], {"open": change})
    starts = points.filter(~F.col("__closing"))
    first = F.min_by("checked_in_at", F.struct(-F.col("open_upto"), F.col("checked_in_at")))
    return (starts.groupBy("branch_id", F.col("checked_in_at").cast("date").alias("visit_date"))
            .agg(F.max("open_upto").cast("long").alias("peak_sessions"), first.alias("peak_at")))
