"""Cohort reports by segment: flows per sign-up platform, drop-off, retention.

* **Flow by platform** splits a period's flow edges by the sign-up platform,
  folding case and stray spaces (``' Web'`` is ``web``; missing is
  ``unknown``). A user who signed up on two platforms in the period belongs to
  both segments, as a user with sign-ups in two months belongs to both months.
* **Drop-off** counts, per cohort month, the users whose journey ended at each
  milestone: their last milestone in journey order.
* **Retention** counts, per cohort month and months since registration, the
  cohort users with any activity row in that calendar month. Activity is first
  reduced to distinct (user, month) pairs with a partial aggregate, so a heavy
  account sends one row per month per input split.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpath.functions.periods import Period, cohort_month
from cohortpath.operators.graph import flow_edges
from cohortpath.operators.journeys import transitions
from cohortpath.operators.milestones import (
    REGISTRATION, cohort_first_touches, collapse_repeats, first_touches, product_touches, signups, union_all, user_cohorts,
)
from cohortpath.plans.cohort_analytics import FIRST_TOUCHES_SQL, USER_COHORTS_SQL
from cohortpath.plans.flows import edges_sql
from cohortpath.plans.milestone_reports import JUNE_2024, PRODUCT_TOUCHES_SQL
from cohortpath.sources.tables import ACTIVITY_TABLES, read_tables

MONTH_KEY = "cohort_month"


def platform_segment(platform) -> F.Column:
    """Sign-up platform with case and surrounding spaces folded; null becomes 'unknown'."""
    return F.coalesce(F.lower(F.trim(platform)), F.lit("unknown"))


def flow_by_platform(tables: Mapping[str, DataFrame], period: Period) -> DataFrame:
    """``(platform, source, target, uniques, avg_time)`` of the cohort registered in ``period``."""
    rows = (signups(tables["app_users"]).where(period.contains(F.col("registered_date")))
            .select(platform_segment(F.col("signup_platform")).alias("platform"),
                    "user_id", "registered_date"))
    members = rows.select("platform", "user_id").distinct()
    first = cohort_first_touches(tables, members.select("user_id").distinct())
    products = members.join(first, "user_id", "inner").select(
        "platform", "user_id", "play_type", "ftp")
    regs = collapse_repeats(
        rows.select("platform", "user_id", F.lit(REGISTRATION).alias("play_type"),
                    F.col("registered_date").alias("ftp")),
        ["platform", "user_id", "play_type", "ftp"])
    milestones = products.withColumn("copies", F.lit(1).cast("long")).unionByName(regs)
    return flow_edges(transitions(milestones, ["platform"]), ["platform"])


def drop_off(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(cohort_month, last_label, users)``: where each cohort's journeys end.

    Each user's journey is its earliest sign-up plus its first touches; the last
    milestone is the greatest in journey order (time, registration first, label).
    """
    cohorts = user_cohorts(tables["app_users"])
    first = first_touches(product_touches(tables))
    products = cohorts.join(first, "user_id", "inner").select(
        MONTH_KEY, "user_id", F.col("label").alias("l"), F.col("first_time").alias("t"))
    regs = cohorts.select(MONTH_KEY, "user_id", F.lit(REGISTRATION).alias("l"),
                          F.col("reg").alias("t"))
    order = F.struct(F.col("t"), (F.col("l") != F.lit(REGISTRATION)), F.col("l"))
    last = (products.unionByName(regs).groupBy(MONTH_KEY, "user_id")
            .agg(F.max_by("l", order).alias("last_label")))
    return last.groupBy(MONTH_KEY, "last_label").agg(F.count(F.lit(1)).alias("users"))


def activity_months(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct ``(user_id, activity_month)`` over every activity row with a user and a time."""
    parts = [tables[a.name].where(F.col(a.user_col).isNotNull() & F.col(a.time_col).isNotNull())
             .select(F.col(a.user_col).alias("user_id"),
                     cohort_month(F.col(a.time_col)).alias("activity_month"))
             for a in ACTIVITY_TABLES]
    return union_all(parts).distinct()


def retention(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(cohort_month, months_since, active_users, cohort_users, share)`` for months_since >= 0."""
    cohorts = user_cohorts(tables["app_users"])
    sizes = cohorts.groupBy(MONTH_KEY).agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (cohorts.join(activity_months(tables), "user_id", "inner")
              .select(MONTH_KEY, F.months_between("activity_month", MONTH_KEY)
                      .cast("int").alias("months_since"))
              .where(F.col("months_since") >= 0)
              .groupBy(MONTH_KEY, "months_since").agg(F.count(F.lit(1)).alias("active_users")))
    return active.join(sizes, MONTH_KEY, "inner").select(
        MONTH_KEY, "months_since", "active_users", "cohort_users",
        (F.col("active_users") / F.col("cohort_users")).alias("share"))


# ---- jobs -------------------------------------------------------------------------------

def flow_by_signup_platform_job(spark: SparkSession, tables_dir: str,
                                period: Period = JUNE_2024) -> DataFrame:
    """Flow edges of the period's cohort, split by sign-up platform."""
    return flow_by_platform(read_tables(spark, tables_dir), period)


def cohort_drop_off_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration month, users whose journey ended at each milestone."""
    return drop_off(read_tables(spark, tables_dir))


def monthly_active_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration month and months since, cohort users active that month."""
    return retention(read_tables(spark, tables_dir))


# ---- result SQL ----------------------------------------------------------------------

_PLATFORM_STEPS_SQL = f"""
WITH rows AS (
    SELECT coalesce(lower(trim(signup_platform)), 'unknown') AS platform, user_id, registered_date
    FROM app_users
    WHERE user_id IS NOT NULL
      AND registered_date BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'),
members AS (SELECT DISTINCT platform, user_id FROM rows),
first AS (
    SELECT user_id, label, min(ts) AS ftp FROM ({PRODUCT_TOUCHES_SQL})
    WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, label),
milestones AS (
    SELECT m.platform, m.user_id, f.label AS play_type, f.ftp
    FROM members m JOIN first f ON m.user_id = f.user_id
    UNION ALL
    SELECT platform, user_id, 'registered_date', registered_date FROM rows),
ordered AS (
    SELECT platform, user_id, play_type, ftp,
           lag(play_type) OVER w AS source, lag(ftp) OVER w AS prev_ftp,
           row_number() OVER w - 1 AS step
    FROM milestones
    WINDOW w AS (PARTITION BY platform, user_id
                 ORDER BY ftp, play_type <> 'registered_date', play_type))
SELECT platform, user_id, source, play_type AS target, ftp,
       date_diff('microsecond', prev_ftp, ftp) / 1e6 / 3600 AS diff
FROM ordered WHERE step > 0
"""

FLOW_BY_SIGNUP_PLATFORM_SQL = edges_sql(_PLATFORM_STEPS_SQL, ("platform",))

COHORT_DROP_OFF_SQL = f"""
WITH uc AS ({USER_COHORTS_SQL}), ft AS ({FIRST_TOUCHES_SQL}),
m AS (SELECT uc.cohort_month, uc.user_id, ft.label AS l, ft.ft AS t
      FROM uc JOIN ft ON uc.user_id = ft.user_id
      UNION ALL SELECT cohort_month, user_id, 'registered_date', reg FROM uc),
r AS (SELECT cohort_month, user_id, l,
             row_number() OVER (PARTITION BY cohort_month, user_id
                                ORDER BY t DESC, l <> 'registered_date' DESC, l DESC) AS k
      FROM m)
SELECT cohort_month, l AS last_label, count(*) AS users FROM r WHERE k = 1 GROUP BY 1, 2
"""

_ACTIVITY_MONTHS_SQL = " UNION ".join(
    f"SELECT {a.user_col} AS user_id, CAST(date_trunc('month', {a.time_col}) AS DATE) AS m "
    f"FROM {a.name} WHERE {a.user_col} IS NOT NULL AND {a.time_col} IS NOT NULL"
    for a in ACTIVITY_TABLES)

MONTHLY_ACTIVE_RETENTION_SQL = f"""
WITH uc AS ({USER_COHORTS_SQL}), am AS ({_ACTIVITY_MONTHS_SQL}),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM uc GROUP BY 1),
a AS (SELECT uc.cohort_month,
             CAST(date_diff('month', uc.cohort_month, am.m) AS INTEGER) AS months_since
      FROM uc JOIN am ON uc.user_id = am.user_id),
g AS (SELECT cohort_month, months_since, count(*) AS active_users FROM a
      WHERE months_since >= 0 GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since, g.active_users, s.cohort_users,
       g.active_users / s.cohort_users AS share
FROM g JOIN sizes s ON g.cohort_month = s.cohort_month
"""
