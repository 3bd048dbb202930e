"""Each job against its result SQL, run in DuckDB over the same raw tables.

The dirty copy of the tables (nulls, repeated rows, repeated keys, orphans) is
the main input; the smallest scale is a second one. Rows must match exactly,
doubles bit for bit.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortpath.plans import (
    active_users, cohort_analytics, data_quality, deposits, flows, milestone_reports, report_requests,
    segments, sessions, weekly_flows,
)
from tests.conftest import data_path, duck, rows_of, sql_rows

MODULES = (milestone_reports, flows, cohort_analytics, data_quality, segments, report_requests,
           sessions, active_users, deposits, weekly_flows)

NAMES = [
    "registration_cohort", "registration_milestones", "first_arcade_play", "first_fantasy_play",
    "first_stats_play", "first_league_entry", "first_stock_trade", "first_deposit",
    "cohort_milestones", "qualifying_bids", "parameterized_milestone_sql", "milestone_csv_export",
    "milestones_by_cohort", "journey_transitions", "flow_edges", "flow_nodes", "flow_links",
    "link_captions", "journey_export_sorted", "edge_gap_quartiles", "positional_flow_edges",
    "label_reachability", "monthly_flow_report", "previous_month_flow_report",
    "previous_day_flow_report", "flow_by_cohort", "flow_by_calendar_month",
    "flow_month_over_month", "edge_snapshot_roundtrip", "sankey_from_snapshot",
    "cohort_label_reach",
    "time_to_first_deposit", "milestone_lag_quartiles", "journey_path_counts",
    "top_journey_paths", "pre_registration_activity", "products_per_user",
    "daily_first_touch_counts", "cohort_period_assignment", "month_bounds_table", "cohort_sizes",
    "orphan_activity", "bids_missing_market", "repeated_registrations",
    "source_quality_profile", "activity_validation",
    "flow_by_signup_platform", "cohort_drop_off", "monthly_active_retention",
    "report_request_periods", "user_sessions", "rolling_active_users", "flow_by_cohort_week",
    "cohort_deposit_value", "deposit_amount_by_first_product",
]

# Sums of amounts, which depend on the order of the rows in their last digits.
SUMS = {"cohort_deposit_value", "deposit_amount_by_first_product"}

SMALL_SCALE = ["flow_edges", "flow_by_cohort", "cohort_milestones", "milestone_lag_quartiles",
               "activity_validation", "journey_path_counts"]


def _job_and_sql(name):
    for m in MODULES:
        if hasattr(m, f"{name}_job"):
            return getattr(m, f"{name}_job"), getattr(m, f"{name.upper()}_SQL")
    raise LookupError(name)


# The scheduled reports whose SQL is that of one day.
RUN_DATES = dict.fromkeys(["previous_month_flow_report", "previous_day_flow_report"],
                          {"run_date": dt.date(2024, 7, 15)})


def _check(spark, folder, name):
    job, sql = _job_and_sql(name)
    got = rows_of(job(spark, folder, **RUN_DATES.get(name, {})))
    want = sql_rows(duck(folder), sql)
    assert len(got) == len(want)
    if name in SUMS:
        got, want = ([[round(v, 6) if isinstance(v, float) else v for v in r] for r in rows]
                     for rows in (got, want))
    assert got == want


@pytest.mark.parametrize("name", NAMES)
def test_dirty_tables(spark, name):
    _check(spark, data_path("odd"), name)


@pytest.mark.parametrize("name", SMALL_SCALE)
def test_smallest_scale(spark, name):
    _check(spark, data_path("sf0.001"), name)


def test_export_rows_come_in_user_rank_step_order(spark, scratch):
    folder = data_path("odd")
    got = [tuple(r) for r in flows.journey_export_sorted_job(
        spark, folder, export_dir=f"{scratch}/export").collect()]
    ordered = (f"SELECT user_id, rank, source, target, ftp_text, diff FROM "
               f"({flows.JOURNEY_EXPORT_SORTED_SQL.replace('ftp_text, diff', 'ftp_text, diff, step')})"
               f" ORDER BY user_id, rank, step")
    want = [tuple(r) for r in duck(folder).sql(ordered).fetchall()]
    assert got == want
