"""Credit for first deposits, on a few paths worked out by hand, and forecasts of them."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortpath.plans.deposit_forecast import (
    SCORED_USERS_SQL, forecast_first_deposits, first_deposit_forecast_job,
)
from cohortpath.plans.deposits import deposit_attribution, deposit_attribution_job, deposit_paths
from cohortpath.sources.tables import TABLE_SCHEMAS, read_tables
from tests.conftest import data_path, duck


def _credit(spark, paths):
    rows = spark.createDataFrame([(k, p.split()) for k, p in enumerate(paths)],
                                 "user_id long, path array<string>")
    return {r[0]: tuple(r[1:]) for r in deposit_attribution(rows).collect()}


def test_credit_worked_by_hand(spark):
    credit = _credit(spark, ["START Poker deposit", "START Poker END", "START Ludo Poker deposit",
                             "START deposit"])
    # From START: Poker 1/2, Ludo 1/4, deposit 1/4. Poker leads to a deposit in 2 of 3 cases, Ludo
    # always to Poker: 1/2 * 2/3 + 1/4 * 2/3 + 1/4 = 3/4. Without Poker 1/4, without Ludo 7/12.
    assert credit["Poker"] == pytest.approx((3, 2 / 3, 0.75, 2.25))
    assert credit["Ludo"] == pytest.approx((1, 2 / 9, 0.25, 0.75))


def test_no_credit_without_deposits_or_products(spark):
    assert _credit(spark, ["START Poker END", "START END"]) == {}
    assert _credit(spark, ["START deposit"]) == {}


def test_label_that_no_deposit_needs(spark):
    assert _credit(spark, ["START deposit", "START Ludo END"]) == {"Ludo": (1, 0.0, None, None)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_paths_end_at_the_deposit_and_credit_adds_up(spark, folder):
    tables = read_tables(spark, data_path(folder))
    paths = deposit_paths(tables).collect()
    assert len({r.user_id for r in paths}) == len(paths)
    depositors = sum(r.path[-1] == "deposit" for r in paths)
    assert all("deposit" not in r.path[:-1] and r.path[0] == "START" for r in paths)
    rows = deposit_attribution_job(spark, data_path(folder)).collect()
    assert sum(r.attributed_deposits for r in rows) == pytest.approx(depositors)


def test_forecast_covers_the_sign_ups_and_ranks_them(spark):
    folder = data_path("sf0.1")
    rows = first_deposit_forecast_job(spark, folder).collect()
    want = dict(duck(folder).sql(SCORED_USERS_SQL).fetchall())
    assert {r.user_id: r.deposited for r in rows} == want and len(rows) == len(want)
    yes = [r.score for r in rows if r.deposited]
    no = [r.score for r in rows if not r.deposited]
    right = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert len(yes) >= 100 and right / len(yes) / len(no) > 0.65


def test_forecast_without_anything_to_learn_from(spark):
    late = dt.datetime(2024, 8, 1)
    schema = "user_id long, reg timestamp_ntz, deposited boolean, active_days long"
    rows = [(1, late, True, 3), (2, late, False, 0)]
    early = (3, dt.datetime(2024, 1, 1), True, 1)

    def scores(given):
        return {r[0]: r[1] for r in forecast_first_deposits(spark.createDataFrame(given, schema)).collect()}

    assert scores(rows) == {1: 0.0, 2: 0.0}
    assert scores([*rows, early]) == {1: 1.0, 2: 1.0}
    assert scores([]) == {}


def test_empty_tables_give_no_credit(spark):
    empty = {n: spark.createDataFrame([], s) for n, s in TABLE_SCHEMAS.items()}
    assert deposit_attribution(deposit_paths(empty)).count() == 0
