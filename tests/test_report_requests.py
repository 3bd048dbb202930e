"""Reports asked for as text, and past reports against what is known now."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from cohortpath.functions.periods import MONTH_NAMES, Period, previous_month_period
from cohortpath.plans.flows import period_flow
from cohortpath.plans.report_drift import flow_report_drift_job
from cohortpath.plans.report_requests import (
    requested_flow_reports_job, requested_flows, resolve_requests,
)
from cohortpath.sources.tables import ACTIVITY_TABLES, TABLE_SCHEMAS, read_tables
from tests.conftest import data_path, rows_of

SECOND = dt.timedelta(seconds=1)


def _period(year, month, run_time):
    """The period that a request asks for, read in plain Python."""
    if run_time is not None:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", run_time):
            return None
        try:
            first = dt.datetime.strptime(run_time, "%Y-%m-%d %H:%M:%S").replace(
                day=1, hour=0, minute=0, second=0)
        except ValueError:
            return None
        end = first - SECOND
        return end.replace(day=1, hour=0, minute=0, second=0), end
    names = [n.lower() for n in MONTH_NAMES]
    if not re.fullmatch("[0-9]{4}", (year or "").strip(" ")) or (month or "").lower() not in names:
        return None
    k = names.index(month.lower())
    first = dt.datetime(int(year), k + 1, 1)
    return first, dt.datetime(int(year) + k // 11, (k + 1) % 12 + 1, 1) - dt.timedelta(days=1)


def test_text_is_read_strictly(spark):
    typed = [("2024", "June", None), (" 2024 ", "jUNE", None), ("2024", "December", None), ("2024", " June", None),
             ("24", "June", None), ("2024\n", "June", None), ("२०२४", "June", None), ("2024", "Jun", None),
             ("2024", None, None), (None, "June", None), (None, None, None), ("", "", ""),
             ("2024", "June", "2024-07-15 06:30:00"), (None, None, "2024-01-01 00:00:00"),
             (None, None, "2024-02-30 00:00:00"), (None, None, "2024-07-15 24:00:00"),
             (None, None, "2024-07-15T06:30:00"), (None, None, "2024-07-15 06:30:00\n"),
             (None, None, "2024-7-15 06:30:00"), (None, None, "2024-07-15")]
    rows = [(k, *t, None) for k, t in enumerate(typed)]
    got = resolve_requests(spark.createDataFrame(rows + rows, TABLE_SCHEMAS["report_requests"])).collect()
    assert len(got) == len(typed)
    for r in got:
        want = _period(*typed[r.request_id])
        assert ((r.period_start, r.period_end) if r.period_start else None) == want, r
        assert (r.reason is None) == (want is not None)


def test_requested_reports_are_those_of_their_periods(spark, scratch):
    folder = data_path("odd")
    tables = read_tables(spark, folder)
    asked, rejected = {}, 0
    for r in tables["report_requests"].dropDuplicates(["request_id"]).collect():
        period = _period(r.year, r.month, r.run_time)
        asked[period] = asked.get(period, 0) + 1
    rejected = asked.pop(None, 0)
    rows = requested_flow_reports_job(spark, folder, f"{scratch}/rejected").collect()
    assert spark.read.parquet(f"{scratch}/rejected").where("reason is not null").count() == rejected > 0
    assert all(r.requests == asked[r.period_start, r.period_end] for r in rows)
    by_second = sorted((p for p in asked if p[1].second), reverse=True)
    by_midnight = sorted((p for p in asked if not p[1].second), reverse=True)
    for start, end in [*by_second[3:5], *by_midnight[3:5]]:
        want = rows_of(period_flow(tables, Period(start, end)))
        assert want == sorted((tuple(r[3:]) for r in rows if (r[0], r[1]) == (start, end)), key=str)


def test_the_text_of_requests_is_not_read_at_each_use_of_their_periods(spark):
    tables = read_tables(spark, data_path("odd"))
    flows = requested_flows(tables, resolve_requests(tables["report_requests"]))
    assert "run_time" not in flows._jdf.queryExecution().optimizedPlan().toString()


def test_drift_compares_reports_of_both_states(spark):
    folder = data_path("odd")
    tables = read_tables(spark, folder)
    drift = flow_report_drift_job(spark, folder).collect()
    assert any(r.uniques_then != r.uniques_now for r in drift)
    for run in (dt.date(2024, 2, 1), dt.date(2024, 7, 1)):
        known = dict.fromkeys(TABLE_SCHEMAS) | {n: tables[n] for n in ("app_users", "markets")}
        for a in ACTIVITY_TABLES:
            known[a.name] = tables[a.name].where(F.col("ingested_at") < F.lit(str(run)).cast("timestamp_ntz"))
        period = previous_month_period(run)
        month = [r for r in drift if r.cohort_month == period.start.date()]
        for state, source in (("then", known), ("now", tables)):
            want = {(r.source, r.target): (r.uniques, r.avg_time) for r in period_flow(source, period).collect()}
            got = {(r.source, r.target): (r[f"uniques_{state}"], r[f"hours_{state}"]) for r in month}
            assert {k: v for k, v in got.items() if v != (0, None)} == want
