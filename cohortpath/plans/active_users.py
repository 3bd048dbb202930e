"""Active users over sliding windows of days, counted exactly.

An active day keeps its user active for as many days as the window is long, or up to
the user's next active day, which then takes over. So every active day adds one
user on its date and takes one away where its time ends. Running sums of these changes
over the calendar are the distinct users of every window; no row is copied per day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortpath.operators.milestones import product_touches
from cohortpath.plans.milestone_reports import PRODUCT_TOUCHES_SQL
from cohortpath.sources.tables import read_tables

WINDOWS = (1, 7, 30)  # days
ANY_LABEL = "all"


def rolling_active_users(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(day, label, users_1d, users_7d, users_30d)``: distinct users up to and on each day.

    A user is active on a day with a qualifying row of a product; the label ``all`` stands for any
    product. There is a row for each day whose longest window has a user, up to the last
    active day of all.
    """
    days = product_touches(tables).select(
        "user_id", F.explode(F.array("label", F.lit(ANY_LABEL))).alias("label"),
        F.to_date("ts").alias("day")).distinct()
    next_day = F.lead("day").over(Window.partitionBy("label", "user_id").orderBy("day"))
    names = [f"users_{n}d" for n in WINDOWS]

    def change(day, amounts, arrivals=0):
        return F.struct(day.alias("day"), F.lit(arrivals).cast("long").alias("arrivals"),
                        *(F.lit(x).cast("long").alias(n) for x, n in zip(amounts, names)))

    changes = [change(F.col("day"), [1] * len(WINDOWS), 1)]
    for k, n in enumerate(WINDOWS):
        until = F.least(F.date_add("day", n), F.col("next_day"))  # ignores a missing next day
        changes.append(change(until, [-(k == i) for i in range(len(WINDOWS))]))
    per_day = (days.withColumn("next_day", next_day)
               .select("label", F.explode(F.array(*changes)).alias("change"))
               .groupBy("label", "change.day")
               .agg(*(F.sum(f"change.{n}").alias(n) for n in ["arrivals", *names])))

    # From here on there is at most a row per label and calendar day. Counts hold from one
    # change to the day before the next.
    by_label = Window.partitionBy("label").orderBy("day")
    all_labels = Window.partitionBy(F.lit(0))
    counted = per_day.select(
        "label", "day", *(F.sum(n).over(by_label).alias(n) for n in names),
        F.date_sub(F.lead("day").over(by_label), 1).alias("until"),
        F.max(F.when(F.col("arrivals") > 0, F.col("day"))).over(all_labels).alias("last"))
    return (counted.where((F.col(names[-1]) > 0) & (F.col("day") <= F.col("last")))
            .select(F.explode(F.sequence("day", F.least("until", "last"))).alias("day"),
                    "label", *names))


def rolling_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and product, distinct active users on the day and over the last 7 and 30 days."""
    return rolling_active_users(read_tables(spark, tables_dir))


# Distinct users per day and label over windows of 1, 7 and 30 days.
ROLLING_ACTIVE_USERS_SQL = f"""
WITH touches AS (
    SELECT user_id, label, CAST(ts AS DATE) AS day FROM ({PRODUCT_TOUCHES_SQL})
    WHERE user_id IS NOT NULL AND ts IS NOT NULL),
active AS (SELECT DISTINCT * FROM touches UNION SELECT user_id, 'all', day FROM touches),
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM active)
SELECT c.day, a.label,
       count(DISTINCT a.user_id) FILTER (WHERE a.day = c.day) AS users_1d,
       count(DISTINCT a.user_id) FILTER (WHERE a.day > c.day - 7) AS users_7d,
       count(DISTINCT a.user_id) AS users_30d
FROM calendar c JOIN active a ON a.day BETWEEN c.day - 29 AND c.day
GROUP BY c.day, a.label
"""
