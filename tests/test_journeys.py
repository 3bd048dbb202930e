"""Journey steps against a plain-Python statement of the same rules, on built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cohortpath.operators.graph import flow_edges
from cohortpath.operators.journeys import transitions
from cohortpath.operators.milestones import collapse_repeats

LABELS = ["registered_date", "Poker", "Rummy", "DFS", "deposit"]
BASE = dt.datetime(2024, 6, 1)


def _milestones(seed: int):
    """Made-up milestones: ties, null times, a null user and one user with many repeats."""
    rnd = random.Random(seed)
    rows = []
    for user in range(1, 30):
        for label in LABELS:
            if rnd.random() < 0.6:
                t = BASE + dt.timedelta(hours=rnd.choice([0, 1, 1, 2, 5, 30]),
                                        microseconds=rnd.choice([0, 0, 7]))
                reps = rnd.choice([1, 1, 1, 2, 3]) if label == "registered_date" else 1
                rows += [(user, label, t)] * reps
    rows += [(99, "registered_date", BASE)] * 400 + [(99, "Poker", BASE)]
    rows += [(98, "Poker", None), (98, "registered_date", BASE), (None, "Rummy", BASE)]
    return rows


def _expected_steps(rows):
    by_user = {}
    for u, label, t in rows:
        if u is not None and t is not None:
            by_user.setdefault(u, []).append((t, label != "registered_date", label))
    steps = []
    for u, ms in by_user.items():
        ms.sort()
        times = sorted({t for t, _, _ in ms})
        for i in range(1, len(ms)):
            t, _, label = ms[i]
            gap = (t - ms[i - 1][0]) / dt.timedelta(microseconds=1) / 1e6 / 3600
            steps.append((u, ms[i - 1][2], label, t, times.index(t) + 1, gap, i))
    return sorted(steps, key=str)


def _got(df):
    return sorted(((r.user_id, r.source, r.target, r.ftp, r.rank, r.diff, r.step)
                   for r in df.collect()), key=str)


def test_steps_match_plain_python(spark):
    rows = _milestones(3)
    df = spark.createDataFrame(rows, "user_id long, play_type string, ftp timestamp_ntz")
    expected = _expected_steps(rows)
    assert _got(transitions(df)) == expected
    collapsed = collapse_repeats(df, ["user_id", "play_type", "ftp"])
    assert _got(transitions(collapsed)) == expected


def test_user_counts_per_edge_match_distinct_users(spark):
    rows = _milestones(5)
    df = spark.createDataFrame(rows, "user_id long, play_type string, ftp timestamp_ntz")
    steps = transitions(collapse_repeats(df, ["user_id", "play_type", "ftp"]))
    flagged = {(r.source, r.target): r.uniques for r in flow_edges(steps).collect()}
    distinct = {(r.source, r.target): r.n for r in steps.groupBy("source", "target")
                .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert flagged == distinct
    assert flagged[("registered_date", "registered_date")] >= 1
