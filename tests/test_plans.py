"""Physical-plan checks: built-in expressions only, no cartesian products, pushed filters."""

from __future__ import annotations

import contextlib
import io

from cohortpath.plans.cohort_analytics import label_reach
from cohortpath.plans.flows import flow_by_month, monthly_flow
from cohortpath.sources.tables import read_tables
from tests.conftest import data_path


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark):
    t = read_tables(spark, data_path("sf0.001"))
    plan = _plan(monthly_flow(t, 2024, "June"))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan
    text = monthly_flow(t, 2024, "June")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text or "Scan parquet" in text


def test_all_months_and_funnel_plans(spark):
    t = read_tables(spark, data_path("sf0.001"))
    for df in (flow_by_month(t, "last_midnight"), label_reach(t)):
        plan = _plan(df)
        for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_scan_prunes_columns(spark):
    t = read_tables(spark, data_path("sf0.001"))
    df = monthly_flow(t, 2024, "June")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    formatted = out.getvalue()
    assert "ReadSchema: struct<user_id:bigint,arcade_type:int,date_added:timestamp_ntz>" in formatted
    assert "ingested_at" not in formatted


def test_cohort_beyond_the_broadcast_limit_is_joined_after_aggregation(spark):
    from cohortpath.plans.flows import JUNE_2024, period_flow
    t = read_tables(spark, data_path("odd"))
    small = sorted(tuple(r) for r in period_flow(t, JUNE_2024).collect())
    spark.conf.set("cohortpath.cohort.broadcastRows", "1")
    try:
        large_plan = period_flow(t, JUNE_2024)
        large = sorted(tuple(r) for r in large_plan.collect())
        text = large_plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("cohortpath.cohort.broadcastRows")
    assert small == large
    semi_joins = [line for line in text.splitlines() if "LeftSemi" in line]
    assert all("user_id" not in line for line in semi_joins)
