"""Staging: raw nested events to flat, typed check-out rows.

Two staging views exist because downstream tables were built on both:

* ``stage_checkouts`` parses the times and keeps rows whose parsed
  check-out is at or after check-in; it carries parish and birth date.
* ``stage_checkout_events`` keeps the times as text, compares them as text
  and carries the books array.

A sent value that cannot be parsed never fails the job: the row is set aside
in ``quarantine_invalid_events`` with the first failing field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (fails, parse_bool_strict, parse_int_strict,
                                 parse_iso_wallclock)

CHECKOUT = "checkout"
CHECKIN = "checkin"

# Fields validated by staging, in the order their failures are reported.
VALIDATED_FIELDS = ("checked_in_at", "checked_out_at", "minutes_read", "auto_checkout")


def filter_event_type(events: DataFrame, event_type: str = CHECKOUT) -> DataFrame:
    """Rows of one event type, compared exactly (legacy upper-case types are
    neither check-ins nor check-outs)."""
    return events.filter(F.col("event_type") == event_type)


def _raw(field: str) -> Column:
    return F.col(f"payload.{field}")


def _parsed(field: str, raw: Column) -> Column:
    if field in ("checked_in_at", "checked_out_at"):
        return parse_iso_wallclock(raw)
    if field == "minutes_read":
        return parse_int_strict(raw)
    return parse_bool_strict(raw)


def first_failure(fields=VALIDATED_FIELDS) -> tuple[Column, Column]:
    """(reason, raw_value) of the first field of ``parsed_checkouts`` whose sent text fails to parse."""
    reason = None
    value = None
    for field in fields:
        sent = F.col(f"__sent_{field}")
        bad = fails(sent, F.col(f"__parsed_{field}"))
        if reason is None:
            reason = F.when(bad, F.lit(field))
            value = F.when(bad, sent)
        else:
            reason = reason.when(bad, F.lit(field))
            value = value.when(bad, sent)
    return reason, value


def parsed_checkouts(events: DataFrame, fields=VALIDATED_FIELDS) -> DataFrame:
    """Flat check-outs with the validated fields as sent (``__sent_<field>``) and ``fields`` parsed
    (``__parsed_<field>``).

    Each value is parsed once: a generated column is computed before the filters that follow,
    which would otherwise repeat its expression at every use.
    """
    flat = filter_event_type(events).select(
        F.col("envelope.event_id").alias("event_id"),
        *[_raw(c).alias(c) for c in ("session_id", "child_id", "branch_id", "librarian_id", "client_id",
                                     "parish", "date_of_birth", "books")],
        F.col("envelope.source_system").alias("source_system"),
        F.col("envelope.schema_version").alias("schema_version"),
        F.col("dt").alias("partition_dt"),
        *[_raw(c).alias(f"__sent_{c}") for c in VALIDATED_FIELDS])
    parsed = F.struct(*[_parsed(c, F.col(f"__sent_{c}")).alias(f"__parsed_{c}") for c in fields])
    return flat.select("*", F.inline(F.array(parsed)))


def stage_checkouts(events: DataFrame) -> DataFrame:
    """Typed check-out events whose parsed check-out is at or after check-in.

    Not deduplicated.  Rows with an unparseable value are excluded here and
    reported by ``quarantine_invalid_events``.
    """
    return staged_or_rejected(events).filter(F.col("reason").isNull()).drop("reason", "raw_value")


def staged_or_rejected(events: DataFrame) -> DataFrame:
    """The rows of ``stage_checkouts`` and of ``quarantine_invalid_events`` in one pass; the latter
    have a ``reason`` and a ``raw_value``."""
    reason, value = first_failure()
    checked_in, checked_out = F.col("__parsed_checked_in_at"), F.col("__parsed_checked_out_at")
    return (parsed_checkouts(events)
            .filter(reason.isNotNull() | (checked_out.isNotNull() & (checked_out >= checked_in)))
            .select("event_id", "session_id", "child_id", "branch_id", "librarian_id",
                    checked_in.alias("checked_in_at"), checked_out.alias("checked_out_at"),
                    F.col("__parsed_minutes_read").alias("minutes_read"),
                    F.col("__parsed_auto_checkout").alias("is_auto_checkout"),
                    "client_id", "parish", "date_of_birth", "source_system", "schema_version",
                    "partition_dt", reason.alias("reason"), value.alias("raw_value")))


def stage_checkout_events(events: DataFrame) -> DataFrame:
    """Check-out events with their books, kept when the check-out text sorts
    at or after the check-in text.  A NULL auto flag becomes false."""
    fields = ("minutes_read", "auto_checkout")
    reason, _ = first_failure(fields)
    checked_in, checked_out = F.col("__sent_checked_in_at"), F.col("__sent_checked_out_at")
    return (parsed_checkouts(events, fields)
            .filter(reason.isNull() & checked_out.isNotNull() & (checked_out >= checked_in))
            .select("event_id", "session_id", "child_id", "branch_id", "librarian_id",
                    checked_in.alias("checked_in_at"), checked_out.alias("checked_out_at"),
                    F.col("__parsed_minutes_read").alias("minutes_read"),
                    F.coalesce("__parsed_auto_checkout", F.lit(False)).alias("is_auto_checkout"),
                    "client_id", "source_system", "schema_version", "books", "partition_dt"))


def quarantine_invalid_events(events: DataFrame) -> DataFrame:
    """Check-out rows with a sent value that fails to parse, one per row,
    naming the first failing field and its text exactly as sent."""
    reason, value = first_failure()
    return (parsed_checkouts(events)
            .select("event_id", "session_id", "partition_dt", reason.alias("reason"),
                    value.alias("raw_value"))
            .filter(F.col("reason").isNotNull()))
