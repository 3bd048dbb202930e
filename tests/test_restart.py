"""Stops, late and missing data: stored results stay right."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortpath.__main__ import parse, run_job
from cohortpath.functions.periods import month_period
from cohortpath.plans import flows, incremental
from cohortpath.plans.flows import (
    flow_by_month, load_month, monthly_flow, sankey_from_snapshot_job, save_month,
)
from cohortpath.plans.milestone_reports import parameterized_milestone_sql_job
from cohortpath.sources.tables import (
    ACTIVITY_TABLES, ALL_TABLES, SchemaMismatch, catalog_source, read_tables,
)
from cohortpath.sources.versions import Version
from tests.conftest import data_path, rows_of

CUT = dt.datetime(2024, 9, 1)


def test_refresh_completes_after_a_stop_before_the_edges_are_written(spark, scratch, monkeypatch):
    tables = read_tables(spark, data_path("sf0.001"))
    first = {"app_users": tables["app_users"], "markets": tables["markets"]}
    second = {}
    for a in ACTIVITY_TABLES:
        first[a.name] = tables[a.name].where(F.col("ingested_at") < F.lit(CUT))
        second[a.name] = tables[a.name].where(F.col("ingested_at") >= F.lit(CUT))
    incremental.refresh_month_edges(spark, "1", first, scratch)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "write_months", stop)
        with pytest.raises(RuntimeError):
            incremental.refresh_month_edges(spark, "2", second, scratch)
    incremental.refresh_month_edges(spark, "2", second, scratch)
    assert rows_of(incremental.read_month_edges(spark, f"{scratch}/edges")) \
        == rows_of(flow_by_month(tables))


def test_saving_a_month_without_edges_clears_it(spark, scratch):
    edges = spark.createDataFrame([("a", "b", 3, 1.5)],
                                  "source string, target string, uniques long, avg_time double")
    june, july = (month_period(2024, m, "full") for m in (6, 7))
    for period in (june, july):
        save_month(edges, period, scratch)
    save_month(edges.limit(0), june, scratch)
    assert load_month(spark, scratch, june).count() == 0
    assert rows_of(load_month(spark, scratch, july)) == [("a", "b", 3, 1.5)]


def test_a_missing_snapshot_gives_no_links(spark, scratch):
    links = sankey_from_snapshot_job(spark, data_path("sf0.001"), snapshot_dir=f"{scratch}/none",
                                     nodes_dir=f"{scratch}/nodes")
    assert links.count() == 0 and links.columns[-1] == "caption"


def test_a_missing_column_is_an_error(spark, scratch):
    for name in ALL_TABLES:
        table = spark.read.parquet(f"{data_path('sf0.001')}/{name}.parquet").limit(5)
        if name == "payments":
            table = table.drop("status")
        table.write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(SchemaMismatch, match="payments: missing column status"):
        monthly_flow(read_tables(spark, scratch), 2024, "June")


@pytest.mark.parametrize("bad", [{"start": "2030-01-01", "end": "junk"}, {"start": "junk"}])
def test_a_bad_period_is_an_error_even_without_rows(spark, bad):
    with pytest.raises(ValueError, match="junk"):
        parameterized_milestone_sql_job(spark, data_path("sf0.001"), **bad)


def test_period_and_catalog_tables_from_the_command_line(spark):
    names = {}
    for name in ALL_TABLES:
        table = spark.read.parquet(f"{data_path('sf0.001')}/{name}.parquet")
        table.createOrReplaceTempView(f"raw_{name}")
        names[name] = f"raw_{name}"
    options = [x for name, table in names.items() for x in ("--table", f"{name}={table}")]
    args = parse(["monthly_flow_report", "--year", "2024", "--month", "february", *options])
    want = rows_of(monthly_flow(read_tables(spark, catalog_source(names)), 2024, 2))
    assert want and rows_of(run_job(spark, args)) == want
    args = parse(["previous_month_flow_report", data_path("sf0.001"), "--run-date", "2024-03-09"])
    assert len(rows_of(run_job(spark, args))) > 0


def test_bids_count_once_their_market_gets_its_status_later(spark, scratch):
    tables = read_tables(spark, data_path("sf0.001"))
    qualifies = F.coalesce(F.col("marketstatus") == 3, F.lit(False))
    early = {**{name: tables[name] for name in ALL_TABLES}, "markets": tables["markets"].where(~qualifies)}
    incremental.upsert_first_touches(spark, "1", early, scratch)
    late = {"markets": tables["markets"].where(qualifies)}
    assert incremental.upsert_first_touches(spark, "2", late, scratch) > 0
    got = incremental.read_first_touches(spark, f"{scratch}/first_touches")
    assert rows_of(got) == rows_of(incremental.delivery_first_touches(tables))


def _files(folder) -> dict:
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def _stop_at(function, call: int):
    """``function``, but its call number ``call`` raises instead."""
    calls = []

    def run(*args, **options):
        calls.append(args)
        if len(calls) == call:
            raise RuntimeError("stopped")
        return function(*args, **options)

    return run


def test_a_stopped_run_leaves_the_table_and_is_completed_by_the_next(spark, scratch, monkeypatch):
    folder, table = data_path("sf0.001"), f"{scratch}/edges"
    tables = read_tables(spark, folder)
    early = {**{name: tables[name] for name in ALL_TABLES},
             "app_users": tables["app_users"].where("registered_date < '2023-09-01'")}
    before = rows_of(flows.store_flow_by_month(spark, early, table, "last_midnight"))
    monkeypatch.setattr(flows, "MILESTONES_AT_ONCE", 400)
    with monkeypatch.context() as patched:
        patched.setattr(flows, "write_months", _stop_at(flows.write_months, 4))
        with pytest.raises(RuntimeError):
            flows.flow_by_cohort_job(spark, folder, table)
    assert before and rows_of(flows.read_months(spark, table)) == before
    finished = _files(f"{table}/b")
    done = flows.flow_by_cohort_job(spark, folder, table)
    assert rows_of(done) == rows_of(flow_by_month(tables))
    assert finished and finished.items() <= _files(f"{table}/b").items()


def test_a_stopped_merge_loses_no_first_touch(spark, scratch, monkeypatch):
    schema = "user_id long, label string, first_time timestamp_ntz"
    t = dt.datetime(2024, 6, 1, 12)
    first = spark.createDataFrame([(k, "Poker", t) for k in range(500)], schema)
    incremental.merge_first_touches(spark, first, scratch)
    stored = _files(scratch)
    later = spark.createDataFrame([(1, "Poker", t - dt.timedelta(days=1)), (2, "Poker", t), (3, "Ludo", t)],
                                  schema)
    monkeypatch.setattr(incremental, "APPENDED_DELIVERIES", 0)
    with monkeypatch.context() as patched:
        patched.setattr(Version, "finish", _stop_at(Version.finish, 1))
        with pytest.raises(RuntimeError):  # while it is compacted
            incremental.merge_first_touches(spark, later, scratch)
    want = sorted([(1, "Poker", t - dt.timedelta(days=1)), (3, "Ludo", t),
                   *((k, "Poker", t) for k in range(500) if k != 1)], key=str)
    assert sorted(map(tuple, incremental.read_first_touches(spark, scratch).collect()), key=str) == want
    assert stored.items() <= _files(f"{scratch}/a").items()
    new = [p for p in _files(f"{scratch}/a") if p not in stored]
    assert spark.read.parquet(*map(str, new)).count() == 2
    incremental.compact_first_touches(spark, scratch)
    assert incremental.current_path(spark, scratch).endswith("/b")
    assert sorted(map(tuple, incremental.read_first_touches(spark, scratch).collect()), key=str) == want
    assert incremental.merge_first_touches(spark, later, scratch).count() == 0
