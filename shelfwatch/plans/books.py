"""Book dimension, session-book bridge and catalogue clean-up reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import book_key, normalize_title
from ..operators.windows import dedupe_latest
from .staging import stage_checkout_events

BRIDGE_COLUMNS = ["session_id", "child_id", "branch_id", "book_key", "notes",
                  "checked_out_at", "is_auto_checkout", "partition_dt"]


# What a book row takes over from its event.
EVENT_COLUMNS = ("session_id", "child_id", "branch_id", "checked_out_at", "is_auto_checkout", "partition_dt")


def book_elements(checkout_events: DataFrame, carry=EVENT_COLUMNS) -> DataFrame:
    """One row per logged book with a non-blank title, keyed by ``book_key``.

    ``explode`` (not ``explode_outer``) drops NULL and empty arrays.  Only the
    book fields and ``carry`` columns are read, so the scan prunes the rest.
    """
    exploded = checkout_events.select(*carry, F.explode("books").alias("book"))
    normalized = normalize_title(F.col("book.book_title"))
    return (exploded
            .select(*carry,
                    F.col("book.book_title").alias("book_title"),
                    F.col("book.book_genre").alias("book_genre"),
                    F.col("book.notes").alias("notes"),
                    normalized.alias("normalized_title"))
            .filter(F.col("normalized_title").isNotNull())
            .withColumn("book_key", book_key(F.col("normalized_title"))))


def dim_books_from(checkout_events: DataFrame) -> DataFrame:
    """One row per book key: greatest raw title and greatest genre, each
    chosen independently."""
    return (book_elements(checkout_events, carry=())
            .groupBy("book_key")
            .agg(F.max("book_title").alias("book_title"),
                 F.max("book_genre").alias("book_genre")))


def dim_books(events: DataFrame) -> DataFrame:
    return dim_books_from(stage_checkout_events(events))


def fact_session_books_from(checkout_events: DataFrame) -> DataFrame:
    """Bridge rows for every book of every kept event; not deduplicated, so a
    repeated delivery or a title listed twice gives repeated rows."""
    return book_elements(checkout_events).select(*BRIDGE_COLUMNS)


def fact_session_books(events: DataFrame) -> DataFrame:
    return fact_session_books_from(stage_checkout_events(events))


# Latest delivery of a session among the text-time staging rows.
def latest_text_order():
    return [F.col("checked_out_at").desc(), F.col("event_id").desc_nulls_last()]


def fact_session_books_deduped_from(checkout_events: DataFrame) -> DataFrame:
    """One bridge row per (session, book) from the latest delivery only."""
    latest = dedupe_latest(checkout_events, "session_id", latest_text_order())
    elements = book_elements(latest)
    return (elements.groupBy("session_id", "book_key")
            .agg(F.max("notes").alias("notes"),
                 F.first("child_id").alias("child_id"),
                 F.first("branch_id").alias("branch_id"),
                 F.first("checked_out_at").alias("checked_out_at"),
                 F.first("is_auto_checkout").alias("is_auto_checkout"),
                 F.first("partition_dt").alias("partition_dt"))
            .select(*BRIDGE_COLUMNS))


def fact_session_books_deduped(events: DataFrame) -> DataFrame:
    return fact_session_books_deduped_from(stage_checkout_events(events))


def title_variants(events: DataFrame) -> DataFrame:
    """Book keys whose raw titles were written in more than one way."""
    return (book_elements(stage_checkout_events(events), carry=())
            .groupBy("book_key")
            .agg(F.array_sort(F.collect_set("book_title")).alias("titles"),
                 F.count(F.lit(1)).alias("occurrences"))
            .withColumn("variants", F.size("titles").cast("long"))
            .filter(F.col("variants") >= 2)
            .select("book_key", "variants", "titles", "occurrences"))


def genre_conflicts(events: DataFrame) -> DataFrame:
    """Books logged under more than one genre, with the genre the dimension kept."""
    return (book_elements(stage_checkout_events(events), carry=())
            .groupBy("book_key")
            .agg(F.array_sort(F.collect_set("book_genre")).alias("genres"),
                 F.max("book_genre").alias("kept_genre"))
            .filter(F.size("genres") >= 2)
            .select("book_key", "genres", "kept_genre"))
