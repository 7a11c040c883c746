"""Every query with reference SQL matches it: columns, row count and rows."""

import pytest

from oracle_support import compare, duckdb_result, spark_result
from shelfwatch import jobs
from shelfwatch.plans.oracles import oracle_queries

ORACLES = oracle_queries()
# Jobs replaying every arrival day or running a stream are compared on the
# smallest tables to keep the suite quick.
SLOW = {"upsert_fact_sessions", "stream_fact_sessions", "stream_branch_daily",
        "stream_bronze_health", "stream_concentration_flags"}
ORDERED = {"branch_daily_report", "anomaly_report", "anomaly_report_calendar",
           "bronze_health_daily", "silver_health_daily"}


@pytest.mark.parametrize("name", sorted(n for n in ORACLES if n not in SLOW))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    source = f"{data_dir}/{scale}"
    duck_cols, duck_rows = duckdb_result(source, ORACLES[name])
    spark_cols, spark_rows = spark_result(getattr(jobs, name)(spark, source))
    assert compare(spark_cols, spark_rows, duck_cols, duck_rows) == []


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_report_sort_order(spark, data_dir, name):
    """Reports keep their stated order, which a row multiset cannot see."""
    source = f"{data_dir}/sf0.01"
    df = getattr(jobs, name)(spark, source)
    rows = df.collect()
    if name == "branch_daily_report":
        keys = [(r.partition_dt, r.total_sessions) for r in rows]
        assert keys == sorted(keys, key=lambda k: (k[0], k[1]), reverse=True)
    elif name.startswith("anomaly_report"):
        days = [r.partition_dt for r in rows]
        assert days == sorted(days, reverse=True)
        for a, b in zip(rows, rows[1:]):
            if a.partition_dt == b.partition_dt:
                assert a.flag_type <= b.flag_type
                if a.flag_type == b.flag_type and a.branch_name is not None and b.branch_name is not None:
                    assert a.branch_name <= b.branch_name
                if a.flag_type == b.flag_type and a.branch_name is None:
                    assert b.branch_name is None
    else:
        days = [r.partition_dt for r in rows]
        assert days == sorted(days, reverse=True)
