"""Hand-computed cases for metrics, scores, ages, ranks and the cooldown."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import book, children_df, event, events_df, honorees_df
from shelfwatch.plans import books, scoring, staging

METRICS_SCHEMA = ("child_id string, parish string, date_of_birth string, score_month date, "
                  "visit_days bigint, total_sessions bigint, sessions_with_books bigint, "
                  "total_books bigint, genre_count bigint, completeness_ratio double")


def _score(spark, days, books_n, genres, ratio):
    m = spark.createDataFrame([("c", "p", None, dt.date(2024, 3, 1), days, 1, 1, books_n, genres,
                                ratio)], METRICS_SCHEMA)
    return scoring.monthly_scores_from(m).collect()[0]


@pytest.mark.parametrize("days,books_n,genres,ratio,total", [
    (8, 10, 2, 0.75, 50.5),
    (3, 4, 1, 2 / 3, 24.17),
    (20, 25, 6, 1.0, 100.0),
    (1, 0, 0, 0.0, 2.5),
])
def test_score_examples(spark, days, books_n, genres, ratio, total):
    assert _score(spark, days, books_n, genres, ratio).total_score == total


def test_metrics_count_repeats_the_published_way(spark):
    delivery = event(books=[book("Dune", "SF"), book("Emma", "Classic")])
    raw = events_df(spark, [delivery, delivery])
    children = children_df(spark, [("c1", "North", "2015-01-01")])
    checkouts = staging.stage_checkouts(raw)
    events = staging.stage_checkout_events(raw)
    m = scoring.monthly_metrics_from(checkouts, children, books.fact_session_books_from(events),
                                     books.dim_books_from(events)).collect()[0]
    assert (m.visit_days, m.total_sessions, m.sessions_with_books, m.total_books,
            m.genre_count, m.completeness_ratio) == (1, 1, 1, 8, 2, 1.0)
    assert m.parish == "North"
    d = scoring.monthly_metrics_deduped_from(
        checkouts, children, books.fact_session_books_deduped_from(events),
        books.dim_books_from(events)).collect()[0]
    assert d.total_books == 2


def test_event_parish_wins_over_registration(spark):
    raw = events_df(spark, [event(parish="South ", date_of_birth=None)])
    children = children_df(spark, [("c1", "North", "2015-01-01"), ("c1", "East", "2015-01-01")])
    events = staging.stage_checkout_events(raw)
    rows = scoring.monthly_metrics_from(staging.stage_checkouts(raw), children,
                                        books.fact_session_books_from(events),
                                        books.dim_books_from(events)).collect()
    assert len(rows) == 1 and rows[0].parish == "South " and rows[0].date_of_birth == "2015-01-01"


@pytest.mark.parametrize("born,bracket", [
    ("2018-03-02", None), ("2018-03-01", "Primary"), ("2012-03-02", "Primary"),
    ("2012-03-01", "Secondary"), (None, "Unknown"), ("", "Unknown"), ("2012-13-01", "Unknown"),
])
def test_age_brackets_in_march_2024(spark, born, bracket):
    df = spark.createDataFrame([(born,)], "dob string")
    got = df.select(scoring.age_bracket(F.col("dob"), F.lit("2024-03-01").cast("date"))).first()[0]
    assert got == bracket


SCORES_SCHEMA = ("child_id string, parish string, date_of_birth string, visit_days bigint, "
                 "total_sessions bigint, total_books bigint, genre_count bigint, "
                 "completeness_ratio double, consistency_score double, volume_score double, "
                 "diversity_score double, completeness_score double, total_score double, "
                 "score_month date")


def _scores(spark, rows):
    return spark.createDataFrame(
        [(c, "P", "2014-01-01", 1, 1, 1, 1, 1.0, 0.0, 0.0, 0.0, 0.0, s, m) for c, s, m in rows],
        SCORES_SCHEMA)


def test_award_fan_out_takes_several_ranks(spark):
    march = dt.date(2024, 3, 1)
    scores = _scores(spark, [("A", 90.0, march), ("B", 80.0, march)])
    honorees = honorees_df(spark, [("A", "2023-06-01"), ("A", "2023-07-01")])
    ranks = sorted((r.child_id, r.parish_rank)
                   for r in scoring.monthly_rankings_from(scores, honorees).collect())
    assert ranks == [("A", 1), ("A", 2), ("B", 3)]


def test_cooldown_blocks_every_month_of_the_child(spark):
    months = [dt.date(2024, m, 1) for m in (1, 2, 4, 5)]
    scores = _scores(spark, [("A", 50.0, m) for m in months])
    honorees = honorees_df(spark, [("A", "2024-01-01")])
    published = scoring.monthly_rankings_from(scores, honorees).collect()
    assert {r.repeat_eligible for r in published} == {False}
    per_month = {r.score_month.month: r.repeat_eligible
                 for r in scoring.monthly_rankings_per_month_from(scores, honorees).collect()}
    assert per_month == {1: True, 2: False, 4: False, 5: True}


def test_cooldown_over_after_three_months(spark):
    scores = _scores(spark, [("A", 50.0, dt.date(2024, 5, 1))])
    honorees = honorees_df(spark, [("A", "2024-01-01")])
    assert scoring.monthly_rankings_from(scores, honorees).first().repeat_eligible
    assert scoring.monthly_rankings_per_month_from(scores, honorees).first().repeat_eligible


def test_award_inside_a_month_blocks_from_the_month_after_next(spark):
    scores = _scores(spark, [("A", 50.0, dt.date(2024, m, 1)) for m in (2, 3, 4, 5)])
    honorees = honorees_df(spark, [("A", "2024-01-15")])
    per_month = {r.score_month.month: r.repeat_eligible
                 for r in scoring.monthly_rankings_per_month_from(scores, honorees).collect()}
    assert per_month == {2: True, 3: False, 4: False, 5: True}


def test_candidates_keep_ties_and_skip_ineligible(spark):
    march = dt.date(2024, 3, 1)
    scores = _scores(spark, [("A", 90.0, march), ("B", 80.0, march), ("C", 80.0, march)])
    honorees = honorees_df(spark, [("A", "2024-02-01")])
    ranked = scoring.monthly_rankings_per_month_from(scores, honorees)
    top = sorted(r.child_id for r in scoring.honoree_candidates_from(ranked).collect())
    assert top == ["B", "C"]


def test_distributed_rank_equals_window_rank_on_a_hot_group(spark):
    from pyspark.sql import Window

    from shelfwatch.operators.windows import rank_within_group

    # Made-up scores: one parish holds most rows, with ties and NULL parishes.
    rows = [(f"c{i:04d}", "hot" if i % 10 else ("cold" if i % 20 else None),
             float(i % 37)) for i in range(2000)]
    df = spark.createDataFrame(rows, "child_id string, parish string, total_score double")
    order = [F.col("total_score").desc(), F.col("child_id").asc()]
    got = rank_within_group(df, ["parish"], order, "r", slices=7)
    expected = df.withColumn("r", F.row_number().over(
        Window.partitionBy("parish").orderBy(*order)).cast("long"))
    assert got.count() == 2000
    assert got.select(*expected.columns).exceptAll(expected).count() == 0


def test_sessions_are_counted_without_repeating_their_rows(spark, capsys):
    checkouts = spark.createDataFrame(
        [("s1", "a", None, None, "2024-03-01 10:00:00"), ("s1", "a", None, None, "2024-03-31 10:00:00"),
         ("s2", "a", None, None, "2024-03-31 11:00:00"), (None, "a", None, None, "2024-03-02 10:00:00"),
         (None, "a", None, None, "2024-03-02 11:00:00"), ("", "a", None, None, "2024-03-03 10:00:00")],
        "session_id string, child_id string, parish string, date_of_birth string, checked_in_at string"
    ).withColumn("checked_in_at", F.col("checked_in_at").cast("timestamp_ntz"))
    children = spark.createDataFrame([("a", "North", "2015-01-01")], "child_id string, parish string, date_of_birth string")
    bridge = spark.createDataFrame([("s1", "x"), ("s1", "y"), (None, "x")], "session_id string, book_key string")
    books = spark.createDataFrame([("x", "Fantasy"), ("y", "Science")], "book_key string, book_genre string")
    metrics = scoring.monthly_metrics_from(checkouts, children, bridge, books)
    row = metrics.first()
    assert (row.visit_days, row.total_sessions, row.sessions_with_books, row.total_books, row.genre_count) == (4, 3, 1, 4, 2)
    metrics.explain()
    assert "Expand" not in capsys.readouterr().out
