"""A hand-worked March 2024 cohort covering every label and the tricky cases.

All rows below are made up for this test. The expected edges were worked out by
hand: inclusive bounds, activity before registration and after the month, ties
with registration, rejected and missing markets, null times and user ids,
repeated sign-up rows, a reverse edge and a 0.125-hour gap.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortpath.operators.graph import flow_links, flow_nodes
from cohortpath.plans.flows import monthly_flow, sankey_links
from cohortpath.sources.tables import TABLE_SCHEMAS


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


USERS = [
    (1, "2024-03-01 00:00:00"), (2, "2024-03-05 10:00:00"), (3, "2024-03-10 12:00:00"),
    (4, "2024-03-15 08:00:00"), (5, "2024-03-31 00:00:00"), (6, "2024-03-31 09:00:00"),
    (7, "2024-03-31 23:59:59.500000"), (8, "2024-02-29 23:59:59"), (9, "2024-03-20 00:00:00"),
    (10, "2024-03-21 00:00:00"), (10, "2024-03-21 01:00:00"), (10, "2024-03-21 04:00:00"),
    (None, "2024-03-22 00:00:00"), (None, "2024-03-22 01:00:00"),
]
ARCADE = [(1, 2, "2024-03-01 03:00:00"), (1, 3, "2024-03-01 07:00:00"),
          (2, 5, "2024-03-05 11:00:00"), (2, 3, "2024-03-05 13:00:00"),
          (2, 2, "2024-03-05 13:07:30"), (3, 9, "2024-03-10 09:00:00")]
FANTASY = [(3, 2, 0, "2024-03-10 13:00:00"), (3, 1, 1, "2024-03-10 14:00:00"),
           (3, 2, 1, "2024-03-10 18:00:00")]
BIDS = [(4, 101, "2024-03-15 09:00:00"), (4, 999, "2024-03-15 09:30:00"),
        (4, 100, "2024-03-15 13:00:00"), (5, 100, "2024-04-03 00:00:00")]
MARKETS = [(100, 3), (101, 1)]
STATS = [(4, "2024-03-15 20:00:00"), (5, "2024-04-02 00:00:00")]
LEAGUES = [(5, "2024-04-02 12:00:00")]
STOCKS = [(5, "2024-04-02 12:30:00")]
PAYMENTS = [(1, 0, "2024-03-01 00:30:00"), (1, 1, "2024-03-01 01:00:00"),
            (1, 1, "2024-03-02 00:00:00"), (2, 1, "2024-03-05 12:00:00"),
            (4, 1, "2024-03-15 08:00:00"), (6, 1, "2024-03-31 19:00:00"),
            (7, 1, "2024-04-01 03:59:59.500000"), (8, 1, "2024-03-01 05:00:00"),
            (9, 1, None), (None, 1, "2024-03-23 00:00:00")]

EXPECTED_LAST_MIDNIGHT = {
    ("Ludo", "registered_date"): (1, 3.0), ("Poker", "Rummy"): (1, 4.0),
    ("Predictor_Leagues", "Player_Stocks"): (1, 0.5), ("Rummy", "Poker"): (1, 0.125),
    ("Stats_Pro", "Predictor_Leagues"): (1, 12.0), ("deposit", "Poker"): (1, 2.0),
    ("deposit", "Rummy"): (1, 1.0), ("deposit", "Stats_Pro"): (1, 5.0),
    ("registered_date", "DFS"): (1, 6.0), ("registered_date", "Stats_Pro"): (1, 48.0),
    ("registered_date", "deposit"): (3, 1.0), ("registered_date", "registered_date"): (1, 2.0),
}


def _frame(spark, name, columns, rows):
    schema = TABLE_SCHEMAS[name]
    full = []
    for r in rows:
        values = dict(zip(columns, r))
        full.append(tuple(ts(values.get(f.name)) if f.dataType.typeName() == "timestamp_ntz"
                          and values.get(f.name) is not None else values.get(f.name)
                          for f in schema.fields))
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def golden(spark):
    return {
        "app_users": _frame(spark, "app_users", ["user_id", "registered_date"], USERS),
        "arcade_txns": _frame(spark, "arcade_txns", ["user_id", "arcade_type", "date_added"], ARCADE),
        "fantasy_txns": _frame(spark, "fantasy_txns",
                               ["user_id", "admin_status", "league_status", "date_added"], FANTASY),
        "bids": _frame(spark, "bids", ["userid", "marketid", "createdat"], BIDS),
        "markets": _frame(spark, "markets", ["marketid", "marketstatus"], MARKETS),
        "stats_txns": _frame(spark, "stats_txns", ["user_id", "transaction_date"], STATS),
        "league_entries": _frame(spark, "league_entries", ["user_id", "date_added"], LEAGUES),
        "stock_txns": _frame(spark, "stock_txns", ["user_id", "transaction_date"], STOCKS),
        "payments": _frame(spark, "payments", ["user_id", "status", "date_added"], PAYMENTS),
    }


def _edges(df):
    return {(r.source, r.target): (r.uniques, r.avg_time) for r in df.collect()}


def test_last_midnight_edges(golden):
    assert _edges(monthly_flow(golden, 2024, "March")) == EXPECTED_LAST_MIDNIGHT


@pytest.mark.parametrize("rule,uniques,median", [
    ("last_second", 4, 1.5),
    ("full", 5, 2.0),
])
def test_period_rules_change_only_registration_to_deposit(golden, rule, uniques, median):
    expected = dict(EXPECTED_LAST_MIDNIGHT)
    expected[("registered_date", "deposit")] = (uniques, median)
    assert _edges(monthly_flow(golden, "2024", "march", rule)) == expected


def test_nodes_and_links(golden):
    edges = monthly_flow(golden, 2024, "March")
    nodes = [tuple(r) for r in flow_nodes(edges).orderBy("node_id").collect()]
    assert nodes == list(enumerate([
        "DFS", "Ludo", "Player_Stocks", "Poker", "Predictor_Leagues", "Rummy", "Stats_Pro",
        "deposit", "registered_date"]))
    links = {(r.source, r.target): r for r in flow_links(edges).collect()}
    assert links[("Rummy", "Poker")].median_hours == 0.12
    assert (links[("Rummy", "Poker")].source_id, links[("Rummy", "Poker")].target_id) == (5, 3)


def test_captions(golden):
    links, _ = sankey_links(monthly_flow(golden, 2024, "March"))
    captions = {(r.source, r.target): r.caption for r in links.collect()}
    assert captions[("Rummy", "Poker")] == (
        "Source: Rummy<br>Target: Poker<br>Users: 1<br>Median Time: 0.12 hours")
    assert captions[("registered_date", "deposit")].endswith("Users: 3<br>Median Time: 1 hours")


def test_demo_edge_list(spark):
    edges = spark.createDataFrame([("A", "B", 10), ("A", "C", 20), ("B", "D", 30)],
                                  "source string, target string, value long")
    links = flow_links(edges, value_col="value", hours_col=None)
    got = sorted((r.source_id, r.target_id, r.value, r.median_hours) for r in links.collect())
    assert got == [(0, 1, 10, None), (0, 2, 20, None), (1, 3, 30, None)]


def test_empty_month_gives_no_rows(golden):
    assert monthly_flow(golden, 2019, "July").count() == 0


def test_bad_month_name_fails(golden):
    with pytest.raises(ValueError):
        monthly_flow(golden, 2024, "Mar")
