"""Merging first touches batch by batch: earlier times win, re-merging changes nothing."""

from __future__ import annotations

import datetime as dt

from cohortpath.plans.incremental import merge_first_touches, read_first_touches
from cohortpath.session import stage_scope

SCHEMA = "user_id long, label string, first_time timestamp_ntz"


def _rows(spark, store):
    return sorted(tuple(r) for r in read_first_touches(spark, store).collect())


def test_merge_keeps_earlier_times_and_is_idempotent(spark, scratch):
    store = f"{scratch}/first"
    t = dt.datetime(2024, 6, 1, 12)
    first = spark.createDataFrame([(1, "Poker", t), (2, "deposit", t)], SCHEMA)
    later = spark.createDataFrame([(1, "Poker", t + dt.timedelta(days=1)),
                                   (1, "Rummy", t), (2, "deposit", t - dt.timedelta(hours=3))],
                                  SCHEMA)
    with stage_scope(spark):
        assert merge_first_touches(spark, first, store).count() == 2
    with stage_scope(spark):
        assert merge_first_touches(spark, later, store).count() == 2
    expected = [(1, "Poker", t), (1, "Rummy", t), (2, "deposit", t - dt.timedelta(hours=3))]
    assert _rows(spark, store) == expected
    with stage_scope(spark):
        assert merge_first_touches(spark, later, store).count() == 0
    assert _rows(spark, store) == expected
