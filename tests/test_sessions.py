from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortpath.plans import sessions
from cohortpath.sources.tables import ACTIVITY_TABLES, TABLE_SCHEMAS


def test_more_rows_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sessions, "ROWS_PER_TASK", 20)
    tables = {a.name: spark.createDataFrame([], TABLE_SCHEMAS[a.name]) for a in ACTIVITY_TABLES}
    payments = next(a for a in ACTIVITY_TABLES if a.name == "payments")
    # Made-up payments: each of 40 users pays at 23:50, at 00:10 and at noon.
    times = [dt.datetime(2024, 6, 1, 23, 50), dt.datetime(2024, 6, 2, 0, 10), dt.datetime(2024, 6, 2, 12)]
    rows = spark.createDataFrame([(3 * u + k, u, t) for u in range(40) for k, t in enumerate(times)],
                                 "id long, user long, at timestamp_ntz")
    schema = TABLE_SCHEMAS["payments"]
    source = {schema.names[0]: "id", payments.user_col: "user", payments.time_col: "at"}
    tables["payments"] = rows.select(*(
        (F.col(source[f.name]) if f.name in source else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema))
    found = sessions.user_sessions(tables)
    assert found.rdd.getNumPartitions() == 6
    assert sorted(map(tuple, found.collect())) == sorted(
        row for u in range(40) for row in ((u, times[0], times[1], 2, 1), (u, times[2], times[2], 1, 1)))
