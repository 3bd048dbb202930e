"""Period resolution from parameters and as column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortpath.functions.periods import (
    in_period, month_number, month_period, previous_day_period, previous_month_period,
    whole_second_text,
)


def test_month_rules():
    lm = month_period(2024, "February")
    assert (lm.start, lm.end, lm.end_exclusive) == (
        dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 29), False)
    assert month_period(2024, "february", "last_second").end == dt.datetime(2024, 2, 29, 23, 59, 59)
    full = month_period("2023", "DECEMBER", "full")
    assert (full.end, full.end_exclusive) == (dt.datetime(2024, 1, 1), True)


@pytest.mark.parametrize("bad", ["Jun", "Juni", "", "13", None])
def test_bad_month_names(bad):
    with pytest.raises(ValueError):
        month_number(bad)


def test_previous_month_and_day():
    p = previous_month_period(dt.date(2024, 1, 15))
    assert (p.start, p.end) == (dt.datetime(2023, 12, 1), dt.datetime(2023, 12, 31, 23, 59, 59))
    d = previous_day_period(dt.date(2024, 3, 1))
    assert (d.start, d.end) == (dt.datetime(2024, 2, 29), dt.datetime(2024, 2, 29, 23, 59, 59))


def test_column_rules_and_text(spark):
    rows = [("2024-06-30 00:00:00",), ("2024-06-30 00:00:00.000001",), ("2024-06-30 23:59:59",),
            ("2024-06-30 23:59:59.5",), ("2024-06-01 00:00:00",)]
    df = spark.createDataFrame(rows, "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    got = [(r.lm, r.ls, r.txt) for r in df.select(
        in_period(F.col("t"), "last_midnight").alias("lm"),
        in_period(F.col("t"), "last_second").alias("ls"),
        whole_second_text(F.col("t")).alias("txt")).collect()]
    assert got == [(True, True, "2024-06-30 00:00:00"), (False, True, "2024-06-30 00:00:00"),
                   (False, True, "2024-06-30 23:59:59"), (False, False, "2024-06-30 23:59:59"),
                   (True, True, "2024-06-01 00:00:00")]


def test_event_time_parses_text_and_rejects_junk(spark):
    from cohortpath.functions.hours import event_time
    df = spark.createDataFrame([("2024-06-01 10:00:00.000007",)], "t string")
    assert str(df.select(event_time(F.col("t")).alias("t")).first().t) == "2024-06-01 10:00:00.000007"
    bad = spark.createDataFrame([("yesterday-ish",)], "t string")
    with pytest.raises(Exception):
        bad.select(event_time(F.col("t"))).collect()
