"""Results must not depend on the session time zone: all times are wall-clock values."""

from __future__ import annotations

import pytest

from cohortpath.plans.cohort_analytics import cohort_sizes_job, milestone_lag_quartiles_job
from cohortpath.plans.flows import flow_by_cohort_job, flow_edges_job, journey_export_sorted_job
from tests.conftest import data_path, rows_of

JOBS = [flow_edges_job, milestone_lag_quartiles_job, cohort_sizes_job]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_a_daylight_saving_zone(spark, job):
    folder = data_path("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(job(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = rows_of(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted


def test_stored_months_and_text_times_in_another_zone(spark, scratch):
    folder = data_path("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(flow_by_cohort_job(spark, folder, out_dir=f"{scratch}/a"))
        text_utc = [tuple(r) for r in journey_export_sorted_job(
            spark, folder, export_dir=f"{scratch}/x").collect()]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = rows_of(flow_by_cohort_job(spark, folder, out_dir=f"{scratch}/b"))
        text_shifted = [tuple(r) for r in journey_export_sorted_job(
            spark, folder, export_dir=f"{scratch}/y").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
    assert text_utc == text_shifted
