"""Queries without an exact statement: checked against exact results or the source rows."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from cohortpath.plans.cohort_analytics import cohort_sizes_approx_job, cohort_sizes_job
from cohortpath.plans.data_quality import user_table_preview_job
from cohortpath.plans.flows import flow_edges_approx_job, journey_transitions_job
from cohortpath.sources.tables import read_table
from tests.conftest import data_path


def test_approximate_edges_stay_within_bounds(spark):
    folder = data_path("sf0.01")
    steps = journey_transitions_job(spark, folder)
    diffs = {}
    users = {}
    for r in steps.collect():
        diffs.setdefault((r.source, r.target), []).append(r.diff)
        users.setdefault((r.source, r.target), set()).add(r.user_id)
    approx = {(r.source, r.target): r for r in flow_edges_approx_job(spark, folder).collect()}
    assert set(approx) == set(diffs)
    for key, values in diffs.items():
        v = sorted(values)
        n = len(v)
        lo, hi = v[math.floor(0.49 * (n - 1))], v[math.ceil(0.51 * (n - 1))]
        assert lo <= approx[key].avg_time <= hi
        exact_users = len(users[key])
        assert abs(approx[key].uniques - exact_users) <= 0.05 * exact_users


def test_approximate_cohort_sizes(spark):
    folder = data_path("sf0.01")
    exact = {r.cohort_month: r.users_full for r in cohort_sizes_job(spark, folder).collect()}
    approx = {r.cohort_month: r.users for r in cohort_sizes_approx_job(spark, folder).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_preview_rows_come_from_the_table(spark):
    folder = data_path("odd")
    preview = [tuple(r) for r in user_table_preview_job(spark, folder).collect()]
    table = Counter(tuple(r) for r in read_table(spark, folder, "app_users").collect())
    assert len(preview) == min(10, sum(table.values()))
    for row, k in Counter(preview).items():
        assert table[row] >= k


def test_preview_of_a_tiny_table(spark, scratch):
    folder = data_path("odd")
    read_table(spark, folder, "app_users").where(F.col("user_id").isNotNull()).limit(3) \
        .write.parquet(f"{scratch}/app_users.parquet")
    assert user_table_preview_job(spark, scratch).count() == 3
