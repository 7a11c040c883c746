"""Jobs that return a report leave no tables by day behind.  All rows are made up."""

import pytest
from builders import book, branches_df, children_df, event, events_df, honorees_df

from shelfwatch import jobs
from shelfwatch.session import shared_dir
from shelfwatch.sources.sinks import list_names


@pytest.mark.parametrize("job, rows", [("award_approval_review", 1), ("check_not_null_columns", 24)])
def test_reports_store_their_steps_only(spark, tmp_path, job, rows):
    inputs = {
        "bronze_checkouts_raw": events_df(spark, [event(books=[book("Heidi", "Classic")]), event(event_id="e2")]),
        "children_dim": children_df(spark, [("c1", "North", "2015-05-05")]),
        "monthly_honorees": honorees_df(spark, []),
        "dim_branches": branches_df(spark, [("b1", "Main", "North", "County")])}
    for name, table in inputs.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    folder = f"{shared_dir(spark)}/shelfwatch/{job}"
    earlier = set(list_names(spark, folder))
    assert getattr(jobs, job)(spark, str(tmp_path)).count() == rows
    (run,) = set(list_names(spark, folder)) - earlier
    assert list_names(spark, f"{folder}/{run}") == ["staging"]
