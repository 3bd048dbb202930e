"""What deposits bring in, by cohort and product, and which products lead to them."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortpath.functions.periods import cohort_month
from cohortpath.operators.milestones import (
    DEPOSIT_STATUS, first_touches, product_touches, touch_rows, user_cohorts,
)
from cohortpath.plans.milestone_reports import PRODUCT_TOUCHES_SQL
from cohortpath.sources.tables import read_tables

MONTH_KEY = "cohort_month"
DEPOSIT = "deposit"
START, END = "START", "END"  # of a path


def successful_deposits(payments: DataFrame) -> DataFrame:
    """``(user_id, amount, date_added)``: successful payments of users, each transaction once."""
    return (payments.where((F.col("status") == DEPOSIT_STATUS) & F.col("user_id").isNotNull())
            .dropDuplicates(["txn_id"]).select("user_id", "amount", "date_added"))


def deposit_touches(payments: DataFrame) -> DataFrame:
    """``(user_id, label, ts)`` of successful deposits, as journeys take them."""
    return touch_rows(payments, "user_id", "date_added", DEPOSIT, F.col("status") == DEPOSIT_STATUS)


# ---- money by cohort -------------------------------------------------------------------

def cohort_deposit_value(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Running deposits of every cohort by months since registration, in total and per user.

    Deposits are summed per user and month before they meet the cohorts. What a user
    deposited before its cohort's month counts from month 0. Every cohort has a row for each
    month up to that of the last deposit of all.
    """
    cohorts = user_cohorts(users)
    monthly = (successful_deposits(payments).where("date_added is not null")
               .groupBy("user_id", cohort_month(F.col("date_added")).alias("month"))
               .agg(F.sum("amount").alias("amount")))
    since = F.greatest(F.lit(0), F.months_between("month", MONTH_KEY).cast("int"))
    is_first = F.row_number().over(Window.partitionBy("user_id").orderBy("month")) == 1
    changes = (monthly.withColumn("is_first", is_first.cast("long")).join(cohorts, "user_id")
               .groupBy(MONTH_KEY, since.alias("months_since"))
               .agg(F.sum("is_first").alias("depositors"), F.sum("amount").alias("amount")))

    # From here on there is a row per pair of months.
    sizes = cohorts.groupBy(MONTH_KEY).agg(F.count(F.lit(1)).alias("cohort_users"))
    last = (payments.where((F.col("status") == DEPOSIT_STATUS) & F.col("user_id").isNotNull())
            .agg(cohort_month(F.max("date_added"))).scalar())
    months = F.months_between(last, MONTH_KEY).cast("int")
    calendar = sizes.withColumn("months", months).where("months >= 0").select(
        MONTH_KEY, "cohort_users", F.explode(F.sequence(F.lit(0), "months")).alias("months_since"))
    so_far = (Window.partitionBy(MONTH_KEY).orderBy("months_since")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum(F.coalesce("amount", F.lit(0.0))).over(so_far)
    return calendar.join(changes, [MONTH_KEY, "months_since"], "left").select(
        MONTH_KEY, "months_since", "cohort_users",
        F.sum(F.coalesce("depositors", F.lit(0))).over(so_far).alias("depositors"),
        total.alias("deposit_total"), (total / F.col("cohort_users")).alias("total_per_user"))


def deposit_amount_by_first_product(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Depositors and their deposits by cohort month and the first product they reached."""
    products = product_touches(tables).where(F.col("label") != DEPOSIT)
    first = products.groupBy("user_id").agg(F.min(F.struct("ts", "label")).alias("first"))
    paid = (successful_deposits(tables["payments"]).groupBy("user_id")
            .agg(F.sum("amount").alias("amount")))
    return (user_cohorts(tables["app_users"]).join(paid, "user_id").join(first, "user_id", "left")
            .groupBy(MONTH_KEY, F.coalesce("first.label", F.lit("none")).alias("first_product"))
            .agg(F.count(F.lit(1)).alias("depositors"), F.sum("amount").alias("deposit_amount")))


# ---- credit for first deposits -----------------------------------------------------------

def deposit_paths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(user_id, path)``: each user's labels in order of first touch, up to its first deposit.

    A path begins with START, and ends with END unless it ends with the deposit. It holds each
    label once at most. Labels first touched at the same time come in binary order.
    """
    touch = F.struct("first_time", "label")
    reached = first_touches(product_touches(tables)).groupBy("user_id").agg(
        F.array_sort(F.collect_list(touch)).alias("touches"))
    labels = F.coalesce(F.col("touches.label"), F.array().cast("array<string>"))
    until = F.array_position("labels", DEPOSIT)
    users = tables["app_users"].where("user_id is not null").select("user_id").distinct()
    return users.join(reached, "user_id", "left").select("user_id", labels.alias("labels")).select(
        "user_id", F.concat(F.array(F.lit(START)), F.when(until > 0, F.slice("labels", F.lit(1), until))
                            .otherwise(F.concat("labels", F.array(F.lit(END))))).alias("path"))


def conversion(steps: Mapping[tuple[str, str], int], without: str | None = None) -> float:
    """The chance that a walk from START by the shares of ``steps`` reaches a deposit.

    Moves into the label ``without`` end the walk.
    """
    states = sorted({a for a, _ in steps})
    leaving = {a: sum(n for (b, _), n in steps.items() if b == a) for a in states}
    walk, reached = np.eye(len(states)), np.zeros(len(states))
    for (a, b), n in steps.items():
        if b == DEPOSIT:
            reached[states.index(a)] = n / leaving[a]
        elif b not in (END, without):
            walk[states.index(a), states.index(b)] -= n / leaving[a]
    return float(np.linalg.solve(walk, reached)[states.index(START)])


def deposit_attribution(paths: DataFrame) -> DataFrame:
    """Credit for first deposits by label: how many would be lost without it.

    Paths are reduced to steps between labels, a few dozen rows, on which an absorbing
    Markov chain is solved with and without each label. Returns (label, users,
    removal_effect, share, attributed_deposits); no rows if nobody deposited.
    """
    spark = paths.sparkSession
    step = F.explode(F.arrays_zip(F.slice("path", F.lit(1), F.size("path") - 1).alias("a"),
                                  F.slice("path", F.lit(2), F.size("path") - 1).alias("b")))
    steps = {(r[0], r[1]): r[2] for r in paths.select(step.alias("step")).groupBy(
        "step.a", "step.b").count().collect()}  # at most a row per pair of labels
    depositors = sum(n for (_, b), n in steps.items() if b == DEPOSIT)
    labels = sorted({b for _, b in steps} - {DEPOSIT, END})
    rows = []
    if depositors:
        overall = conversion(steps)
        effects = {x: 1 - conversion(steps, x) / overall for x in labels}
        total = sum(effects.values())
        for x in labels:
            share = effects[x] / total if total else None
            rows.append((x, sum(n for (_, b), n in steps.items() if b == x), effects[x], share,
                         None if share is None else share * depositors))
    return spark.createDataFrame(rows, "label string, users long, removal_effect double, share double, "
                                       "attributed_deposits double")


# ---- jobs ----------------------------------------------------------------------------------

def cohort_deposit_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money deposited by each cohort by each month since, in total and per user."""
    tables = read_tables(spark, tables_dir)
    return cohort_deposit_value(tables["app_users"], tables["payments"])


def deposit_amount_by_first_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depositors and amounts per registration month and first product reached."""
    return deposit_amount_by_first_product(read_tables(spark, tables_dir))


def deposit_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First deposits credited to the products that users reached on the way."""
    return deposit_attribution(deposit_paths(read_tables(spark, tables_dir)))


# ---- result SQL ------------------------------------------------------------------------------

# Each user's cohort month, and its successful deposits.
_COHORTS_AND_DEPOSITS_SQL = """
cohorts AS (
    SELECT user_id, CAST(date_trunc('month', min(registered_date)) AS DATE) AS cohort_month
    FROM app_users WHERE user_id IS NOT NULL AND registered_date IS NOT NULL GROUP BY user_id),
deposits AS (
    SELECT txn_id, any_value(user_id) AS user_id, any_value(amount) AS amount,
           any_value(date_added) AS date_added
    FROM payments WHERE status = 1 AND user_id IS NOT NULL GROUP BY txn_id)"""

# Deposits of each cohort up to the end of every month since registration.
COHORT_DEPOSIT_VALUE_SQL = f"""
WITH {_COHORTS_AND_DEPOSITS_SQL},
dated AS (SELECT * FROM deposits WHERE date_added IS NOT NULL),
months AS (
    SELECT cohort_month, count(*) AS cohort_users,
           unnest(range(0, 1 + date_diff('month', cohort_month, (SELECT max(date_added) FROM dated))))
               AS months_since
    FROM cohorts GROUP BY cohort_month)
SELECT m.cohort_month, CAST(m.months_since AS INTEGER) AS months_since, any_value(m.cohort_users) AS cohort_users,
       count(DISTINCT d.user_id) AS depositors, coalesce(sum(d.amount), 0) AS deposit_total,
       coalesce(sum(d.amount), 0) / any_value(m.cohort_users) AS total_per_user
FROM months m LEFT JOIN (SELECT * FROM dated JOIN cohorts USING (user_id)) d
  ON d.cohort_month = m.cohort_month
 AND d.date_added < m.cohort_month + to_months(CAST(m.months_since + 1 AS INTEGER))
GROUP BY m.cohort_month, m.months_since
"""

# Depositors and amounts by cohort month and first product.
DEPOSIT_AMOUNT_BY_FIRST_PRODUCT_SQL = f"""
WITH {_COHORTS_AND_DEPOSITS_SQL},
first AS (
    SELECT user_id, arg_min(label, (ts, label)) AS label FROM ({PRODUCT_TOUCHES_SQL})
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND label <> 'deposit' GROUP BY user_id)
SELECT cohort_month, coalesce(label, 'none') AS first_product,
       count(DISTINCT user_id) AS depositors, sum(amount) AS deposit_amount
FROM deposits JOIN cohorts USING (user_id) LEFT JOIN first USING (user_id)
GROUP BY ALL
"""
