"""Cohort analytics over every registration month at once.

Here each user belongs to exactly one cohort: the month of its earliest
sign-up time (``reg``). First touches are taken over all time for all users,
once, and joined to the cohort table on ``user_id``; every report then groups by
``cohort_month`` and label, which gives at most a few hundred groups. Quantiles
use the distributed exact selection, so no group is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortpath.functions.hours import gap_hours
from cohortpath.functions.periods import (
    cohort_month, in_period, month_end_last_midnight, month_end_last_second, month_name,
    next_month_start,
)
from cohortpath.operators.journeys import journey_paths
from cohortpath.operators.milestones import (
    REGISTRATION, first_touches, product_touches, signups, user_cohorts,
)
from cohortpath.operators.quantiles import exact_quantiles
from cohortpath.plans.milestone_reports import PRODUCT_TOUCHES_SQL
from cohortpath.sources.tables import read_tables

MONTH_KEY = "cohort_month"


def cohort_touches(tables: Mapping[str, DataFrame], how: str = "inner") -> DataFrame:
    """``(user_id, reg, cohort_month, label, first_time)``: each cohort user's first touches.

    With ``how="left"`` users without any touch keep one row with null label.
    """
    cohorts = user_cohorts(tables["app_users"])
    first = first_touches(product_touches(tables))
    return cohorts.join(first, "user_id", how)


def cohort_sizes_by_reg(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(cohort_month, cohort_users)`` with each user in the month of its earliest sign-up."""
    return user_cohorts(tables["app_users"]).groupBy(MONTH_KEY).agg(
        F.count(F.lit(1)).alias("cohort_users"))


def label_reach(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Funnel: per cohort month and label, users who ever reached the label and their share."""
    reached = cohort_touches(tables).groupBy(MONTH_KEY, "label").agg(
        F.count(F.lit(1)).alias("users"))
    return (reached.join(cohort_sizes_by_reg(tables), MONTH_KEY, "inner")
            .select(MONTH_KEY, "label", "users", "cohort_users",
                    (F.col("users") / F.col("cohort_users")).alias("share")))


def first_deposit_timing(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per cohort month: depositors and how long after sign-up they first deposited."""
    deposits = (cohort_touches(tables).where(F.col("label") == "deposit")
                .withColumn("gap", gap_hours(F.col("first_time"), F.col("reg"))))
    counts = deposits.groupBy(MONTH_KEY).agg(
        F.count(F.lit(1)).alias("depositors"),
        F.count(F.when((F.col("gap") >= 0) & (F.col("gap") <= 24), 1)).alias("within_day"),
        F.count(F.when(F.col("gap") < 0, 1)).alias("before_registration"))
    med = exact_quantiles(deposits, [MONTH_KEY], "gap", {"median_hours": 0.5})
    return (cohort_sizes_by_reg(tables)
            .join(counts, MONTH_KEY, "left").join(med, MONTH_KEY, "left")
            .select(MONTH_KEY, "cohort_users",
                    F.coalesce("depositors", F.lit(0)).cast("long").alias("depositors"),
                    "median_hours",
                    F.coalesce("within_day", F.lit(0)).cast("long").alias("within_day"),
                    F.coalesce("before_registration", F.lit(0)).cast("long")
                    .alias("before_registration")))


def lag_quartiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per cohort month and label: quartiles of hours from sign-up to first touch."""
    lags = cohort_touches(tables).withColumn("lag", gap_hours(F.col("first_time"), F.col("reg")))
    q = exact_quantiles(lags, [MONTH_KEY, "label"], "lag",
                        {"p25_hours": 0.25, "p50_hours": 0.5, "p75_hours": 0.75})
    return q.select(MONTH_KEY, "label", F.col("n").alias("users"),
                    "p25_hours", "p50_hours", "p75_hours")


def path_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Users per cohort month and complete milestone path ('registered_date > Poker > ...')."""
    cohorts = user_cohorts(tables["app_users"])
    first = first_touches(product_touches(tables))
    products = cohorts.join(first, "user_id", "inner").select(
        MONTH_KEY, "user_id", F.col("label").alias("play_type"), F.col("first_time").alias("ftp"))
    regs = cohorts.select(MONTH_KEY, "user_id", F.lit(REGISTRATION).alias("play_type"),
                          F.col("reg").alias("ftp"))
    paths = journey_paths(products.unionByName(regs), [MONTH_KEY])
    return paths.groupBy(MONTH_KEY, "path").agg(F.count(F.lit(1)).alias("users"))


def top_paths(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most common paths of each month: users descending, then path ascending."""
    w = Window.partitionBy(MONTH_KEY).orderBy(F.col("users").desc(), F.col("path").asc())
    return (counts.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= n)
            .select(MONTH_KEY, "position", "path", "users"))


def pre_registration(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per cohort month and label: users whose first touch came strictly before sign-up."""
    early = cohort_touches(tables).where(F.col("first_time") < F.col("reg"))
    return early.groupBy(MONTH_KEY, "label").agg(
        F.count(F.lit(1)).alias("users"),
        F.max(gap_hours(F.col("reg"), F.col("first_time"))).alias("earliest_gap_hours"))


def products_reached(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distribution of how many product labels each cohort's users reached (0 to 8)."""
    per_user = cohort_touches(tables, "left").groupBy(MONTH_KEY, "user_id").agg(
        F.count("label").cast("int").alias("products"))
    return per_user.groupBy(MONTH_KEY, "products").agg(F.count(F.lit(1)).alias("users"))


def daily_first_touches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per calendar day and label: users whose first touch of the label fell that day.

    Every non-null user id in the activity counts, registered or not.
    """
    first = first_touches(product_touches(tables))
    return (first.groupBy(F.to_date("first_time").alias("day"), "label")
            .agg(F.count(F.lit(1)).alias("users")))


def period_assignment(users: DataFrame) -> DataFrame:
    """Every sign-up row with a time, tagged with its month and each period rule's verdict."""
    reg = F.col("registered_date")
    return users.where(reg.isNotNull()).select(
        "user_id", "registered_date", cohort_month(reg).alias(MONTH_KEY),
        in_period(reg, "last_midnight").alias("in_last_midnight"),
        in_period(reg, "last_second").alias("in_last_second"),
        F.lit(True).alias("in_full"))


def month_bounds(users: DataFrame) -> DataFrame:
    """Bounds of every month with registrations, under the three period rules."""
    months = users.where(F.col("registered_date").isNotNull()).select(
        cohort_month(F.col("registered_date")).alias("m")).distinct()
    m = F.col("m")
    return months.select(
        F.year(m).cast("string").alias("year"), month_name(m).alias("month_name"),
        m.cast("timestamp_ntz").alias("period_start"),
        month_end_last_midnight(m).alias("end_last_midnight"),
        month_end_last_second(m).alias("end_last_second"),
        next_month_start(m).alias("next_start"))


def sizes_by_rule(users: DataFrame) -> DataFrame:
    """Distinct users of every registration month under each period rule."""
    tagged = period_assignment(signups(users))
    u = F.col("user_id")
    return tagged.groupBy(MONTH_KEY).agg(
        F.count_distinct(F.when(F.col("in_last_midnight"), u)).alias("users_last_midnight"),
        F.count_distinct(F.when(F.col("in_last_second"), u)).alias("users_last_second"),
        F.count_distinct(u).alias("users_full"))


def sizes_approx(users: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users of every registration month (whole month), HyperLogLog++."""
    s = signups(users)
    return s.groupBy(cohort_month(F.col("registered_date")).alias(MONTH_KEY)).agg(
        F.approx_count_distinct("user_id", rsd).alias("users"))


# ---- jobs -------------------------------------------------------------------------------

def cohort_label_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration month and product: users who ever reached it, and their share."""
    return label_reach(read_tables(spark, tables_dir))


def time_to_first_deposit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration month: depositors and median hours from sign-up to first deposit."""
    return first_deposit_timing(read_tables(spark, tables_dir))


def milestone_lag_quartiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration month and product: quartiles of hours from sign-up to first touch."""
    return lag_quartiles(read_tables(spark, tables_dir))


def journey_path_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per registration month and complete ordered milestone path."""
    return path_counts(read_tables(spark, tables_dir))


def top_journey_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most common milestone paths of each registration month."""
    return top_paths(path_counts(read_tables(spark, tables_dir)))


def pre_registration_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration month and product: users who touched it before registering."""
    return pre_registration(read_tables(spark, tables_dir))


def products_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different products each registration month's users reached."""
    return products_reached(read_tables(spark, tables_dir))


def daily_first_touch_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day and product: users touching it for the first time."""
    return daily_first_touches(read_tables(spark, tables_dir))


def cohort_period_assignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sign-up row with its cohort month and each period rule's verdict."""
    return period_assignment(read_tables(spark, tables_dir)["app_users"])


def month_bounds_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period bounds of every month with registrations, keyed by year and month name."""
    return month_bounds(read_tables(spark, tables_dir)["app_users"])


def cohort_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort size of every registration month under the three period rules."""
    return sizes_by_rule(read_tables(spark, tables_dir)["app_users"])


def cohort_sizes_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users of every registration month."""
    return sizes_approx(read_tables(spark, tables_dir)["app_users"])


# ---- result SQL ----------------------------------------------------------------------

# Each user's earliest sign-up time and its month.
USER_COHORTS_SQL = """
    SELECT user_id, min(registered_date) AS reg,
           CAST(date_trunc('month', min(registered_date)) AS DATE) AS cohort_month
    FROM app_users WHERE user_id IS NOT NULL AND registered_date IS NOT NULL
    GROUP BY user_id
"""

# Every user's first touch of every product label, over all time.
FIRST_TOUCHES_SQL = f"""
    SELECT user_id, label, min(ts) AS ft FROM ({PRODUCT_TOUCHES_SQL})
    WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, label
"""

_BASE = f"WITH uc AS ({USER_COHORTS_SQL}), ft AS ({FIRST_TOUCHES_SQL})"
_GAP = "date_diff('microsecond', uc.reg, ft.ft) / 1e6 / 3600"


def _interp_sql(v: str, n: str, q: float) -> str:
    """Linear interpolation at position q * (n - 1) of a sorted 1-based list."""
    pos = f"({q} * ({n} - 1))"
    lo = f"{v}[CAST(floor({pos}) AS BIGINT) + 1]"
    hi = f"{v}[CAST(ceil({pos}) AS BIGINT) + 1]"
    if q == 0.5:
        return f"({v}[({n} - 1) // 2 + 1] + {v}[{n} // 2 + 1]) / 2"
    return f"CASE WHEN floor({pos}) = ceil({pos}) THEN {lo} ELSE {lo} + ({hi} - {lo}) * ({pos} - floor({pos})) END"


COHORT_LABEL_REACH_SQL = f"""{_BASE},
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM uc GROUP BY cohort_month),
reach AS (SELECT uc.cohort_month, ft.label, count(*) AS users
          FROM uc JOIN ft ON uc.user_id = ft.user_id GROUP BY 1, 2)
SELECT r.cohort_month, r.label, r.users, s.cohort_users, r.users / s.cohort_users AS share
FROM reach r JOIN sizes s ON r.cohort_month = s.cohort_month
"""

TIME_TO_FIRST_DEPOSIT_SQL = f"""{_BASE},
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM uc GROUP BY cohort_month),
d AS (SELECT uc.cohort_month, {_GAP} AS gap
      FROM uc JOIN ft ON uc.user_id = ft.user_id WHERE ft.label = 'deposit'),
g AS (SELECT cohort_month, count(*) AS depositors, list(gap ORDER BY gap) AS v,
             count(*) FILTER (WHERE gap >= 0 AND gap <= 24) AS within_day,
             count(*) FILTER (WHERE gap < 0) AS before_registration
      FROM d GROUP BY cohort_month)
SELECT s.cohort_month, s.cohort_users, coalesce(g.depositors, 0) AS depositors,
       {_interp_sql('g.v', 'g.depositors', 0.5)} AS median_hours,
       coalesce(g.within_day, 0) AS within_day,
       coalesce(g.before_registration, 0) AS before_registration
FROM sizes s LEFT JOIN g ON s.cohort_month = g.cohort_month
"""

MILESTONE_LAG_QUARTILES_SQL = f"""{_BASE},
g AS (SELECT uc.cohort_month, ft.label, count(*) AS users, list({_GAP} ORDER BY {_GAP}) AS v
      FROM uc JOIN ft ON uc.user_id = ft.user_id GROUP BY 1, 2)
SELECT cohort_month, label, users,
       {_interp_sql('v', 'users', 0.25)} AS p25_hours,
       {_interp_sql('v', 'users', 0.5)} AS p50_hours,
       {_interp_sql('v', 'users', 0.75)} AS p75_hours
FROM g
"""

JOURNEY_PATH_COUNTS_SQL = f"""{_BASE},
m AS (SELECT uc.cohort_month, uc.user_id, ft.label AS l, ft.ft AS t FROM uc JOIN ft ON uc.user_id = ft.user_id
      UNION ALL SELECT cohort_month, user_id, 'registered_date', reg FROM uc),
p AS (SELECT cohort_month, user_id,
             string_agg(l, ' > ' ORDER BY t, l <> 'registered_date', l) AS path
      FROM m GROUP BY cohort_month, user_id)
SELECT cohort_month, path, count(*) AS users FROM p GROUP BY 1, 2
"""

TOP_JOURNEY_PATHS_SQL = f"""
WITH c AS ({JOURNEY_PATH_COUNTS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY cohort_month ORDER BY users DESC, path)
                     AS INTEGER) AS position FROM c)
SELECT cohort_month, position, path, users FROM r WHERE position <= 10
"""

PRE_REGISTRATION_ACTIVITY_SQL = f"""{_BASE}
SELECT uc.cohort_month, ft.label, count(*) AS users,
       max(date_diff('microsecond', ft.ft, uc.reg) / 1e6 / 3600) AS earliest_gap_hours
FROM uc JOIN ft ON uc.user_id = ft.user_id WHERE ft.ft < uc.reg GROUP BY 1, 2
"""

PRODUCTS_PER_USER_SQL = f"""{_BASE},
p AS (SELECT uc.cohort_month, uc.user_id, CAST(count(ft.label) AS INTEGER) AS products
      FROM uc LEFT JOIN ft ON uc.user_id = ft.user_id GROUP BY 1, 2)
SELECT cohort_month, products, count(*) AS users FROM p GROUP BY 1, 2
"""

DAILY_FIRST_TOUCH_COUNTS_SQL = f"""
SELECT CAST(ft AS DATE) AS day, label, count(*) AS users FROM ({FIRST_TOUCHES_SQL}) GROUP BY 1, 2
"""

COHORT_PERIOD_ASSIGNMENT_SQL = """
SELECT user_id, registered_date, CAST(date_trunc('month', registered_date) AS DATE) AS cohort_month,
       registered_date <= CAST(last_day(registered_date) AS TIMESTAMP) AS in_last_midnight,
       registered_date <= CAST(last_day(registered_date) AS TIMESTAMP) + INTERVAL 86399 SECOND
           AS in_last_second,
       TRUE AS in_full
FROM app_users WHERE registered_date IS NOT NULL
"""

MONTH_BOUNDS_TABLE_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', registered_date) AS DATE) AS m
           FROM app_users WHERE registered_date IS NOT NULL)
SELECT CAST(year(m) AS VARCHAR) AS year, monthname(m) AS month_name,
       CAST(m AS TIMESTAMP) AS period_start,
       CAST(last_day(m) AS TIMESTAMP) AS end_last_midnight,
       CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 1 SECOND AS end_last_second,
       CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS next_start
FROM m
"""

COHORT_SIZES_SQL = f"""
WITH a AS ({COHORT_PERIOD_ASSIGNMENT_SQL})
SELECT cohort_month,
       count(DISTINCT user_id) FILTER (WHERE in_last_midnight) AS users_last_midnight,
       count(DISTINCT user_id) FILTER (WHERE in_last_second) AS users_last_second,
       count(DISTINCT user_id) AS users_full
FROM a WHERE user_id IS NOT NULL GROUP BY cohort_month
"""
