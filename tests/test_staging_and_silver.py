"""Hand-computed cases for staging, the session fact and the book tables."""

from builders import book, event, events_df
from shelfwatch.plans import books, sessions, staging
from shelfwatch.plans.reports import silver_health_daily


def test_invalid_times_keep_only_equal_end(spark):
    rows = [event(event_id="a", session_id="a", checked_in_at=None),
            event(event_id="b", session_id="b", checked_out_at=None),
            event(event_id="c", session_id="c", checked_out_at="2024-03-01T09:00:00Z"),
            event(event_id="d", session_id="d", checked_out_at="2024-03-01T10:00:00Z")]
    out = staging.stage_checkouts(events_df(spark, rows)).collect()
    assert [r.event_id for r in out] == ["d"]


def test_staging_views_disagree_on_mixed_time_text(spark):
    raw = events_df(spark, [event(checked_in_at="2024-03-01T10:00:00Z",
                                  checked_out_at="2024-03-01T10:00:00.500Z")])
    assert staging.stage_checkouts(raw).count() == 1
    assert staging.stage_checkout_events(raw).count() == 0
    health = silver_health_daily(raw, sessions.fact_sessions(raw), books.fact_session_books(raw))
    assert health.collect()[0].bronze_checkout_before_checkin == 1


def test_offset_is_dropped_and_milliseconds_kept(spark):
    raw = events_df(spark, [event(checked_in_at="2024-01-31T23:30:00-05:00",
                                  checked_out_at="2024-01-31T23:45:00.123+02:00")])
    r = staging.stage_checkouts(raw).collect()[0]
    assert str(r.checked_in_at) == "2024-01-31 23:30:00"
    assert str(r.checked_out_at) == "2024-01-31 23:45:00.123000"


def test_bad_values_are_quarantined_with_first_failing_field(spark):
    rows = [event(event_id="a", checked_in_at="2024-03-01 10:00", minutes_read="n/a"),
            event(event_id="b", minutes_read=" 20"),
            event(event_id="c", minutes_read="12.5"),
            event(event_id="d", auto_checkout="yes"),
            event(event_id="e", minutes_read="-4", auto_checkout="TRUE"),
            event(event_id="f", minutes_read="")]
    raw = events_df(spark, rows)
    q = {r.event_id: (r.reason, r.raw_value) for r in staging.quarantine_invalid_events(raw).collect()}
    assert q == {"a": ("checked_in_at", "2024-03-01 10:00"), "b": ("minutes_read", " 20"),
                 "c": ("minutes_read", "12.5"), "d": ("auto_checkout", "yes"),
                 "f": ("minutes_read", "")}
    kept = staging.stage_checkouts(raw).collect()
    assert [(r.event_id, r.minutes_read, r.is_auto_checkout) for r in kept] == [("e", -4, True)]
    assert {r.event_id for r in staging.stage_checkout_events(raw).collect()} == {"e"}


def test_latest_event_uses_lexical_event_id(spark):
    raw = events_df(spark, [event(event_id="e10"), event(event_id="e9"),
                            event(event_id=None)])
    fact = sessions.fact_sessions(raw)
    assert fact.count() == 1
    ids = staging.stage_checkouts(raw)
    winner = sessions.latest_per_session(ids).collect()[0]
    assert winner.event_id == "e9"


def test_null_sessions_collapse_into_one_row(spark):
    raw = events_df(spark, [event(event_id="a", session_id=None),
                            event(event_id="b", session_id=None,
                                  checked_out_at="2024-03-01T11:00:00Z")])
    rows = sessions.fact_sessions(raw).collect()
    assert len(rows) == 1 and rows[0].session_id is None
    assert str(rows[0].checked_out_at) == "2024-03-01 11:00:00"


def test_book_key_and_independent_maxima(spark):
    raw = events_df(spark, [event(books=[book("Dune", "Adventure"), book("dune", "Action"),
                                         book(" \t", "Poetry"), book(None, "Poetry")])])
    rows = books.dim_books(raw).collect()
    assert [(r.book_key, r.book_title, r.book_genre) for r in rows] == [
        ("CABDB1014252D39AC018F447E7D5FBC2", "dune", "Adventure")]


def test_repeated_delivery_multiplies_bridge_but_not_fact(spark):
    delivery = event(books=[book("Dune", "SF"), book("Emma", "Classic")])
    raw = events_df(spark, [delivery, delivery])
    assert sessions.fact_sessions(raw).count() == 1
    bridge = books.fact_session_books(raw)
    assert bridge.count() == 4
    from shelfwatch.plans.quality import check_unique_session_books

    assert check_unique_session_books(bridge).count() == 2
    assert books.fact_session_books_deduped(raw).count() == 2


def test_null_and_empty_books_give_no_bridge_rows(spark):
    raw = events_df(spark, [event(event_id="a", session_id="a", books=None),
                            event(event_id="b", session_id="b", books=[])])
    assert books.fact_session_books(raw).count() == 0


def test_time_text_variants(spark):
    rows = [event(event_id="a", checked_in_at="2024-03-01T10:00:00.1Z",
                  checked_out_at="2024-03-01T10:00:00.123456+00:00"),
            event(event_id="b", checked_in_at="2024-02-30T10:00:00Z"),
            event(event_id="c", checked_in_at="2024-03-01T10:00:00"),
            event(event_id="d", checked_in_at="2024-03-01T24:00:00Z")]
    raw = events_df(spark, rows)
    kept = {r.event_id: (str(r.checked_in_at), str(r.checked_out_at))
            for r in staging.stage_checkouts(raw).collect()}
    assert kept == {"a": ("2024-03-01 10:00:00.100000", "2024-03-01 10:00:00.123000")}
    reasons = {r.event_id: r.reason for r in staging.quarantine_invalid_events(raw).collect()}
    assert reasons == {"b": "checked_in_at", "c": "checked_in_at", "d": "checked_in_at"}


def test_flag_text_in_any_case_and_null_flag_rules(spark):
    rows = [event(event_id="a", session_id="a", auto_checkout="True"),
            event(event_id="b", session_id="b", auto_checkout="FALSE"),
            event(event_id="c", session_id="c", auto_checkout=None)]
    raw = events_df(spark, rows)
    fact = {r.session_id: r.is_auto_checkout for r in sessions.fact_sessions(raw).collect()}
    assert fact == {"a": True, "b": False, "c": None}
    staged = {r.event_id: r.is_auto_checkout
              for r in staging.stage_checkout_events(raw).collect()}
    assert staged == {"a": True, "b": False, "c": False}


def test_each_sent_time_is_parsed_once(spark):
    plan = staging.stage_checkouts(events_df(spark, [event()]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as timestamp_ntz") == 2
