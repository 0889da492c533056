"""The command-line entry runs a job and writes its result."""

from shoptrail.__main__ import _job_names, main
from shoptrail.session import fresh_folder


def test_cli_writes_a_job_result(spark, sf0001):
    assert "daily_stats" in _job_names() and "refresh_day" not in _job_names()
    out = fresh_folder(spark, "test-cli")
    assert main(["validate_report_requests", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 400
