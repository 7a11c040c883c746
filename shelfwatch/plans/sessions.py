"""Session fact: one row per session, the latest valid check-out event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.windows import dedupe_latest, latest_of_repeated
from .staging import stage_checkouts

FACT_SESSION_COLUMNS = [
    "session_id", "child_id", "branch_id", "librarian_id", "checked_in_at",
    "checked_out_at", "minutes_read", "is_auto_checkout", "client_id",
    "source_system", "schema_version", "partition_dt",
]

# The winning event of a session: latest check-out, then greatest event id
# (a missing id loses).  Remaining ties are deliveries of one event.
def latest_event_order():
    return [F.col("checked_out_at").desc(), F.col("event_id").desc_nulls_last()]


def latest_per_session(checkouts: DataFrame, stored: bool = False) -> DataFrame:
    """The winning staging row of each session id (NULL ids form one group).  A ``stored`` table
    is read several times, so that only repeated sessions are shuffled."""
    find = latest_of_repeated if stored else dedupe_latest
    return find(checkouts, "session_id", latest_event_order())


def fact_sessions_from(checkouts: DataFrame, stored: bool = False) -> DataFrame:
    """Session fact from ``stage_checkouts`` rows of every arrival day."""
    return latest_per_session(checkouts, stored).select(*FACT_SESSION_COLUMNS)


def fact_sessions(events: DataFrame) -> DataFrame:
    """Session fact straight from the raw events."""
    return fact_sessions_from(stage_checkouts(events))
