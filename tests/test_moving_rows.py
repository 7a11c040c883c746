"""Rows that are moved between tasks come out unchanged.  All ids are made up."""

from pyspark.sql import functions as F

from shelfwatch.operators.windows import dedupe_latest, latest_of_repeated
from shelfwatch.sources.sinks import clustered_by

UUID = "0d4f767c-8f6b-4213-8000-6960cf68caa6"


def test_clustered_rows_keep_every_kind_of_id(spark):
    ids = [UUID, UUID.upper(), UUID + "\n", UUID.replace("-", ""), "0d4f767c8-f6b-4213-8000-6960cf68caa6", "c1", "", None]
    rows = spark.createDataFrame([("d1", i, n) for n, i in enumerate(ids)], "day string, child_id string, n int")
    moved = clustered_by(rows, "day")
    assert moved.schema == rows.schema
    assert sorted(moved.collect(), key=lambda r: r.n) == rows.orderBy("n").collect()


def test_latest_of_repeated_equals_a_full_comparison(spark):
    rows = spark.range(6000).select(
        F.when(F.col("id") % 50 != 0, F.concat(F.lit("s"), F.col("id") % 5500)).alias("key"), F.col("id").alias("at"))
    latest = latest_of_repeated(rows, "key", [F.col("at").desc()])
    expected = dedupe_latest(rows, "key", [F.col("at").desc()])
    assert latest.columns == rows.columns
    assert sorted(latest.collect(), key=lambda r: r["at"]) == expected.orderBy("at").collect()
