"""The command-line runner lists the jobs and stores a job's result."""

import uuid

from shelfwatch import __main__ as cli
from shelfwatch import jobs
from shelfwatch.session import shared_dir


def test_list_names_every_job(capsys):
    cli.main(["--list"])
    names = capsys.readouterr().out.split()
    assert "monthly_rankings" in names and "stream_fact_sessions" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_run_writes_the_result(spark, data_dir):
    out = f"{shared_dir(spark)}/tests/cli/{uuid.uuid4().hex}"
    cli.main(["bronze_health_daily", f"{data_dir}/sf0.001", out])
    written = spark.read.parquet(out)
    expected = jobs.bronze_health_daily(spark, f"{data_dir}/sf0.001")
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
