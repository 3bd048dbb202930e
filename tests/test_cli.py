"""The command-line runner writes a job's result."""

from __future__ import annotations

from cohortpath.__main__ import available_jobs, main
from tests.conftest import data_path


def test_runner_lists_jobs_and_writes_results(spark, scratch):
    jobs = available_jobs()
    assert {"monthly_flow_report", "flow_by_cohort", "cohort_sizes"} <= set(jobs)
    main(["cohort_sizes", data_path("sf0.001"), "--out", f"{scratch}/sizes"])
    written = spark.read.parquet(f"{scratch}/sizes")
    assert written.columns == ["cohort_month", "users_last_midnight", "users_last_second",
                               "users_full"]
    assert written.count() == jobs["cohort_sizes"](spark, data_path("sf0.001")).count()
