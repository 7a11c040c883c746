"""Rounding, formatting, freshness and the data-quality checks."""

import pytest
from pyspark.sql import functions as F

from builders import event, events_df
from shelfwatch.functions import plain_decimal, round_half_up
from shelfwatch.functions.text import packed_id, unpacked_id
from shelfwatch.operators import checks
from shelfwatch.plans.quality import (check_checkout_after_checkin, check_no_blank_titles,
                                      source_freshness)


# 23/40 scaled by 100 lands just below 57.5 in binary, so the rule rounds it
# down; 2.675 scaled lands on 267.5 exactly and rounds up.
@pytest.mark.parametrize("value,places,expected", [
    (23 / 40, 2, 0.57), (2.675, 2, 2.68), (0.125, 2, 0.13), (0.25, 1, 0.3), (-0.25, 1, -0.2),
    (7.5, 0, 8.0)])
def test_round_half_up(spark, value, places, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(round_half_up(F.col("x"), places)).first()[0] == expected


@pytest.mark.parametrize("value,places,text", [
    (3.0, 2, "3.0"), (2.25, 2, "2.25"), (12345678.5, 1, "12345678.5"), (0.1, 1, "0.1"),
    (-1.5, 1, "-1.5"), (None, 1, None)])
def test_plain_decimal(spark, value, places, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(plain_decimal(F.col("x"), places)).first()[0] == text


@pytest.mark.parametrize("as_of,status", [
    ("2024-04-29 12:00:00", "pass"), ("2024-04-30 12:00:00", "warn"),
    ("2024-05-01 12:00:00", "error")])
def test_freshness(spark, as_of, status):
    raw = events_df(spark, [event(dt="2024-04-29"), event(dt="2024-04-20")])
    assert source_freshness(raw, as_of).first().status == status


def test_checks_find_planted_defects_and_pass_clean_input(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", None, 101.0), (None, -2, None), (None, 3, 50.0)],
                               "k string, n int, s double")
    assert checks.check_not_null(df, "n").count() == 1
    assert checks.check_unique(df, "k").collect()[0]["rows"] == 2
    assert checks.check_unique_combination(df.select("k"), ["k"]).count() == 2
    assert checks.check_range(df, "n", lo=0).count() == 1
    assert checks.check_range(df, "s", lo=0, hi=100).count() == 1
    clean = df.filter((F.col("k") == "a") & (F.col("n") == 1))
    assert checks.check_unique(clean, "k").count() == 0
    assert checks.check_range(clean, "n", lo=0).count() == 0
    flags = spark.createDataFrame([("SPIKE",), ("spike",), (None,), ("spike",)], "f string")
    bad = checks.check_accepted_values(flags, "f", ["SPIKE", "SILENCE"]).collect()
    assert [(r.f, r.rows) for r in bad] == [("spike", 2)]
    ranks = spark.createDataFrame([("p", 1), ("p", 1), ("q", 1), ("q", 2)], "g string, r int")
    assert [r.g for r in checks.check_single_winner(ranks, ["g"], "r").collect()] == ["p"]


def test_checkout_before_checkin_is_found(spark):
    sessions = spark.sql("""
        select * from values
            ('early', timestamp_ntz'2024-03-01 10:00:00', timestamp_ntz'2024-03-01 09:59:59'),
            ('same', timestamp_ntz'2024-03-01 10:00:00', timestamp_ntz'2024-03-01 10:00:00'),
            ('later', timestamp_ntz'2024-03-01 10:00:00', timestamp_ntz'2024-03-01 10:30:00'),
            ('open', timestamp_ntz'2024-03-01 10:00:00', null)
        as t(session_id, checked_in_at, checked_out_at)""")
    assert [r.session_id for r in check_checkout_after_checkin(sessions).collect()] == ["early"]


def test_blank_titles_are_found(spark):
    books = spark.createDataFrame([("k1", ""), ("k2", " \t"), ("k3", "Matilda"), ("k4", None)],
                                  "book_key string, book_title string")
    assert sorted(r.book_key for r in check_no_blank_titles(books).collect()) == ["k1", "k2"]


def test_packed_ids_stay_different_and_come_back(spark):
    # Made-up ids; the second has as many bytes as a packed UUID.
    ids = ["00000000-0000-4000-8000-00000000002a", "\0" * 16, "", "UPPER-1", "0000", None, "é"]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed_id("id").alias("packed"))
    got = rows.select("id", "packed", unpacked_id("packed").alias("back")).collect()
    assert [r.back for r in got] == ids
    assert len({r.packed and bytes(r.packed) for r in got}) == len(ids) and len(got[0].packed) == 16
