"""Small raw inputs built row by row.  All ids, names and times here are
made up for the tests."""

from __future__ import annotations

from shelfwatch.sources.schemas import BRANCHES, CHILDREN, HONOREES, RAW_EVENTS


def event(event_type="checkout", event_id="e1", session_id="s1", child_id="c1", branch_id="b1",
          checked_in_at="2024-03-01T10:00:00Z", checked_out_at="2024-03-01T10:30:00Z",
          minutes_read="30", auto_checkout="false", parish=None, date_of_birth=None, books=None,
          dt="2024-03-01", librarian_id="l1", client_id="k1"):
    return (event_type, (event_id, "app", "1"),
            (session_id, child_id, branch_id, librarian_id, client_id, checked_in_at,
             checked_out_at, minutes_read, auto_checkout, parish, date_of_birth, books), dt)


def book(title, genre=None, notes=None):
    return (title, genre, notes)


def events_df(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENTS)


def children_df(spark, rows):
    return spark.createDataFrame(rows, CHILDREN)


def honorees_df(spark, rows):
    return spark.createDataFrame(rows, HONOREES)


def branches_df(spark, rows):
    return spark.createDataFrame(rows, BRANCHES)
