"""Stored tables, exports and sources: round trips keep values and types."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortpath.operators.milestones import cohort_milestones
from cohortpath.plans.data_quality import activity_validation_job, read_validated
from cohortpath.plans.flows import (
    JUNE_2024, flow_by_cohort_job, monthly_flow_report_job,
)
from cohortpath.plans.milestone_reports import parameterized_milestone_sql_job
from cohortpath.sources.snapshots import (
    MONTH_EDGE_SCHEMA, read_milestones_csv, read_months, read_snapshot, write_milestones_csv,
)
from cohortpath.sources.tables import SchemaMismatch, check_schema, read_tables
from tests.conftest import data_path, rows_of


def test_csv_keeps_microseconds_and_repeats(spark, scratch):
    m = cohort_milestones(read_tables(spark, data_path("odd")), JUNE_2024)
    write_milestones_csv(m, f"{scratch}/csv")
    assert rows_of(read_milestones_csv(spark, f"{scratch}/csv")) == rows_of(m)
    first_line = spark.read.text(f"{scratch}/csv").first()[0]
    assert first_line == "user_id,play_type,ftp"


def test_month_snapshot_rewrites_only_its_month(spark, scratch):
    folder = data_path("sf0.001")
    every = flow_by_cohort_job(spark, folder, out_dir=f"{scratch}/edges")
    before = rows_of(every)
    monthly_flow_report_job(spark, folder, "2024", "June", snapshot_dir=f"{scratch}/edges")
    after = read_months(spark, f"{scratch}/edges")
    assert after.schema == MONTH_EDGE_SCHEMA
    assert rows_of(after) == before


def test_flow_by_cohort_resume_completes_missing_months(spark, scratch):
    folder = data_path("sf0.001")
    full = rows_of(flow_by_cohort_job(spark, folder, out_dir=f"{scratch}/a"))
    months = sorted({r[0] for r in full})
    partial = read_months(spark, f"{scratch}/a").where(F.col("cohort_month") <= months[len(months) // 2])
    partial.write.partitionBy("cohort_month").parquet(f"{scratch}/b")
    assert rows_of(flow_by_cohort_job(spark, folder, out_dir=f"{scratch}/b", resume=True)) == full


def test_missing_snapshot_reads_empty_with_columns(spark, scratch):
    empty = read_snapshot(spark, f"{scratch}/nothing-here")
    assert empty.count() == 0 and empty.columns == ["source", "target", "uniques", "avg_time"]


def test_bound_parameters_reject_bad_timestamps(spark):
    with pytest.raises(Exception):
        parameterized_milestone_sql_job(spark, data_path("sf0.001"), start="not a time").collect()


def test_validation_rerun_replaces(spark, scratch):
    folder = data_path("odd")
    first = rows_of(activity_validation_job(spark, folder, out_dir=scratch))
    again = rows_of(activity_validation_job(spark, folder, out_dir=scratch))
    assert first == again
    valid = read_validated(spark, scratch, "arcade_txns")
    assert valid.count() == valid.distinct().count()
    assert valid.where("user_id IS NULL OR date_added IS NULL").count() == 0
    for _, rows_read, replays, null_user, null_time, unknown_user, rows_valid in first:
        assert rows_read == replays + null_user + null_time + unknown_user + rows_valid


def test_schema_check_names_the_problem(spark):
    users = read_tables(spark, data_path("odd"))["app_users"]
    with pytest.raises(SchemaMismatch, match="registered_date"):
        check_schema(users.drop("registered_date"), "app_users")
    with pytest.raises(SchemaMismatch, match="user_id is string"):
        check_schema(users.withColumn("user_id", F.col("user_id").cast("string")), "app_users")
