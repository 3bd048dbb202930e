"""How likely recent sign-ups are to make a first deposit, learned from earlier ones.

What a user did in its first week predicts whether it deposits in the 60 days after. Users whose
60 days ended before the first scored sign-up teach the model, so nothing that came later than
a score's own week reaches it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpath.functions.periods import ntz_literal
from cohortpath.operators.milestones import first_touches, user_cohorts
from cohortpath.plans.deposits import deposit_touches
from cohortpath.plans.sessions import activity_rows
from cohortpath.session import materialize, materialize_result
from cohortpath.sources.tables import ACTIVITY_TABLES, read_tables

SEEN_DAYS = 7  # after sign-up, on which a score is based
AHEAD_DAYS = 60  # after those, in which a deposit counts
SCORED_FROM, SCORED_UNTIL = dt.datetime(2024, 7, 1), dt.datetime(2024, 11, 1)


def week_examples(tables: Mapping[str, DataFrame]) -> DataFrame:
    """A row per user without a deposit in its first week, with what it did in that week.

    Returns (user_id, reg, deposited, active_days, last_day, and a count of rows per activity
    table). Activity is counted per user and day before it meets the sign-ups, so a busy account
    sends a row per day. The day on which the week ends is left out, as part of it lies after.
    """
    week_end = F.col("reg") + F.expr(f"INTERVAL {SEEN_DAYS} DAY")
    end = F.col("reg") + F.expr(f"INTERVAL {SEEN_DAYS + AHEAD_DAYS} DAY")
    deposits = first_touches(deposit_touches(tables["payments"])).drop("label")
    users = (user_cohorts(tables["app_users"]).join(deposits, "user_id", "left")
             .where(F.col("first_time").isNull() | (F.col("first_time") > week_end))
             .select("user_id", "reg", F.coalesce(F.col("first_time") <= end, F.lit(False)).alias("deposited")))
    daily = activity_rows(tables).groupBy("user_id", F.to_date("ts").alias("day")).agg(
        *(F.count_if(F.col("source") == k).alias(a.name) for k, a in enumerate(ACTIVITY_TABLES)))
    since = F.datediff("day", "reg")
    seen = (daily.join(users.select("user_id", "reg"), "user_id").where(since < SEEN_DAYS)
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("active_days"), F.max(since).alias("last_day"),
                                    *(F.sum(a.name).alias(a.name) for a in ACTIVITY_TABLES)))
    return users.join(seen, "user_id", "left").fillna(0)


def forecast_first_deposits(examples: DataFrame, scored_from: dt.datetime = SCORED_FROM,
                            scored_until: dt.datetime = SCORED_UNTIL) -> DataFrame:
    """``(user_id, score, deposited)`` of the users who signed up in the given time.

    A logistic regression scores them from 0 to 1. If the earlier users all deposited, or none
    did, that share is everyone's score; without earlier users it is 0.
    """
    reg = F.col("reg")
    scored = examples.where((reg >= ntz_literal(scored_from)) & (reg < ntz_literal(scored_until)))
    known = examples.where(
        reg < ntz_literal(scored_from - dt.timedelta(days=SEEN_DAYS + AHEAD_DAYS)))
    outcomes = [r[0] for r in known.select("deposited").distinct().collect()]  # two at most
    if len(outcomes) < 2:
        return scored.select("user_id", F.lit(float(outcomes == [True])).alias("score"), "deposited")

    counts = [c for c in examples.columns if c not in ("user_id", "reg", "deposited")]
    features = VectorAssembler(inputCols=counts, outputCol="features")

    def with_features(rows: DataFrame) -> DataFrame:
        return features.transform(rows.select(
            "user_id", "deposited", F.col("deposited").cast("double").alias("label"),
            *(F.log1p(F.greatest(F.col(c), F.lit(0))).alias(c) for c in counts)))

    model = LogisticRegression(regParam=0.001).fit(with_features(known))
    return model.transform(with_features(scored)).select(
        "user_id", vector_to_array("probability")[1].alias("score"), "deposited")


def first_deposit_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of a first deposit for sign-ups of July to October 2024 without one in their first week."""
    return materialize_result(spark, lambda: forecast_first_deposits(
        materialize(week_examples(read_tables(spark, tables_dir)), "examples")), "forecast")


# The scored users and whether they deposited in time.
SCORED_USERS_SQL = """
WITH users AS (SELECT user_id, min(registered_date) AS reg FROM app_users
               WHERE registered_date IS NOT NULL GROUP BY user_id),
deposits AS (SELECT user_id, min(date_added) AS first FROM payments WHERE status = 1 GROUP BY user_id)
SELECT user_id, coalesce(first <= reg + INTERVAL 67 DAY, FALSE) AS deposited
FROM users LEFT JOIN deposits USING (user_id)
WHERE reg >= TIMESTAMP '2024-07-01' AND reg < TIMESTAMP '2024-11-01'
  AND coalesce(first > reg + INTERVAL 7 DAY, TRUE)
"""
