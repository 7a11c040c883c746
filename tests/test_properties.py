"""Properties: repeated deliveries collapse, input order does not matter,
scores stay within 0..100."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch.plans import books, scoring, sessions, staging
from shelfwatch.sources.readers import read_inputs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_ignores_repeats_and_order(spark, data_dir):
    events = read_inputs(spark, f"{data_dir}/sf0.001").events
    fact = sessions.fact_sessions(events)
    doubled = events.unionByName(events)
    shuffled = events.orderBy(F.rand(7)).repartition(5)
    assert _same(fact, sessions.fact_sessions(doubled))
    assert _same(fact, sessions.fact_sessions(shuffled))


def test_deduplicated_scores_ignore_repeated_deliveries(spark, data_dir):
    inputs = read_inputs(spark, f"{data_dir}/sf0.001")

    def scores(events):
        checkouts = staging.stage_checkouts(events)
        staged = staging.stage_checkout_events(events)
        metrics = scoring.monthly_metrics_deduped_from(
            checkouts, inputs.children.unionByName(inputs.children),
            books.fact_session_books_deduped_from(staged), books.dim_books_from(staged))
        return scoring.monthly_scores_from(metrics)

    assert _same(scores(inputs.events), scores(inputs.events.unionByName(inputs.events)))


METRICS_SCHEMA = ("child_id string, parish string, date_of_birth string, score_month date, "
                  "visit_days bigint, total_sessions bigint, sessions_with_books bigint, "
                  "total_books bigint, genre_count bigint, completeness_ratio double")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 500), st.integers(0, 30),
                          st.floats(0, 1, allow_nan=False)), min_size=1, max_size=20))
def test_scores_stay_within_bounds(spark, rows):
    data = [("c", "p", None, dt.date(2024, 3, 1), d, 1, 1, b, g, r) for d, b, g, r in rows]
    out = scoring.monthly_scores_from(spark.createDataFrame(data, METRICS_SCHEMA))
    bad = out.filter((F.col("total_score") < 0) | (F.col("total_score") > 100)
                     | F.col("total_score").isNull())
    assert bad.count() == 0
