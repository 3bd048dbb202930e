"""Distributed exact quantiles against NumPy on generated values."""

from __future__ import annotations

import numpy as np
import pytest

from cohortpath.operators.quantiles import exact_quantiles, value_bucket


def _numpy_quantile(values, q):
    v = np.sort(np.asarray(values, dtype=float))
    pos = q * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    if lo == hi:
        return v[lo]
    if q == 0.5:
        return (v[lo] + v[hi]) / 2
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_matches_numpy_on_mixed_groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    groups = {
        "wide": rng.normal(0, 1000, 2000),
        "ties": np.repeat([0.0, 0.0, 1.5, 2.25], 300),
        "tiny": rng.uniform(1e-9, 1e-6, 500),
        "one": np.array([42.0]),
        "two": np.array([1.0, 4.0]),
        "negative": -rng.exponential(5, 999),
    }
    for g, values in groups.items():
        rows += [(g, float(x)) for x in values]
    rows.append(("wide", None))
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p0": 0.0, "p100": 1.0}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g, values in groups.items():
        assert got[g].n == len(values)
        for name, q in probs.items():
            assert getattr(got[g], name) == pytest.approx(_numpy_quantile(values, q), rel=1e-12,
                                                          abs=1e-300)


def test_median_of_even_count_is_mean_of_middle(spark):
    df = spark.createDataFrame([("e", float(x)) for x in (1, 2, 4, 10)], "g string, v double")
    assert exact_quantiles(df, ["g"], "v", {"m": 0.5}).first().m == 3.0


def test_bucket_is_monotone(spark):
    values = sorted({0.0, -0.0, 1e-300, -1e-300, 0.5, 0.50000001, 1.0, 2.0, 3.0, 1e12, -5.0, -4.9})
    df = spark.createDataFrame([(v,) for v in values], "v double")
    buckets = [r.b for r in df.select("v", value_bucket(df.v).alias("b")).orderBy("v").collect()]
    assert buckets == sorted(buckets)


def test_sums_ride_along(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", 2.0, 0), ("a", 3.0, 1)],
                               "g string, v double, f int")
    from pyspark.sql import functions as F
    r = exact_quantiles(df, ["g"], "v", {"m": 0.5}, sums={"s": F.col("f")}).first()
    assert (r.n, r.m, r.s) == (3, 2.0, 2)


def test_the_input_is_computed_once_per_pass(spark):
    df = spark.range(100).selectExpr("id % 3 as g", "cast(id as double) as v")
    plan = exact_quantiles(df, ["g"], "v", {"m": 0.5})._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (0, 100") == 2


def test_rows_without_a_key_leave_other_groups_as_they_are(spark):
    rows = [(None, 1.0), (None, 5.0), ("a", 1.0), ("a", 1.001), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for few in (False, True):
        got = exact_quantiles(df, ["g"], "v", {"m": 0.5}, few_groups=few).where("g is not null").collect()
        assert [(r.g, r.n, r.m) for r in got] == [("a", 2, (1.0 + 1.001) / 2)]
