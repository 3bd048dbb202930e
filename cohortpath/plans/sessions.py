"""Sessions: every user's activity across all products, split at long pauses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortpath.operators.milestones import union_all
from cohortpath.sources.tables import ACTIVITY_TABLES, TABLE_SCHEMAS, read_tables

PAUSE_MINUTES = 30
ROWS_PER_TASK = 250_000


def activity_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(user_id, ts, source, id)``: all activity rows with user and time, whatever their status."""
    return union_all(
        tables[a.name].where(F.col(a.user_col).isNotNull() & F.col(a.time_col).isNotNull())
        .select(F.col(a.user_col).alias("user_id"), F.col(a.time_col).alias("ts"),
                F.lit(k).alias("source"), F.col(TABLE_SCHEMAS[a.name].names[0]).alias("id"))
        for k, a in enumerate(ACTIVITY_TABLES))


def user_sessions(tables: Mapping[str, DataFrame], pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``(user_id, session_start, session_end, actions, sources)``: one row per session.

    A pause of more than ``pause_minutes`` ends a session; repeated rows of one
    activity count once. Each user's days are split by themselves first, so a very
    busy account is spread over many tasks; what a day leaves is a few dozen
    stretches at most, which are then joined across midnight. The rows are counted
    beforehand, so that a task sorts about ``ROWS_PER_TASK`` of them however many there are.
    """
    counted = union_all(tables[a.name].select(F.lit(1)) for a in ACTIVITY_TABLES).count()
    tasks = max(-(-counted // ROWS_PER_TASK), 1)
    pause = F.expr(f"INTERVAL {int(pause_minutes)} MINUTES")
    day = Window.partitionBy("user_id", "day").orderBy("ts", "source", "id")
    user = Window.partitionBy("user_id").orderBy("start")

    def begins(at, before):
        return F.coalesce(at > before + pause, F.lit(True)).cast("long")

    placed = activity_rows(tables).withColumn("day", F.to_date("ts")).repartition(tasks, "user_id", "day")
    rows = placed.select(
        "*", begins(F.col("ts"), F.lag("ts").over(day)).alias("begins"),
        F.coalesce((F.lag("source").over(day) == F.col("source"))
                   & (F.lag("id").over(day) == F.col("id")), F.lit(False)).alias("copy"))
    stretches = (rows.withColumn("part", F.sum("begins").over(day)).groupBy("user_id", "day", "part")
                 .agg(F.min("ts").alias("start"), F.max("ts").alias("end"),
                      F.count_if(~F.col("copy")).alias("actions"),
                      F.bit_or(F.expr("shiftleft(1, source)")).alias("sources")))
    joined = stretches.repartition(tasks, "user_id").withColumn(
        "begins", begins(F.col("start"), F.lag("end").over(user)))
    return (joined.withColumn("session", F.sum("begins").over(user)).groupBy("user_id", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("actions").alias("actions"),
                 F.bit_count(F.bit_or("sources")).cast("int").alias("sources"))
            .drop("session"))


def user_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's sessions across all products."""
    return user_sessions(read_tables(spark, tables_dir))


# All activity rows with user and time, copies once.
_ACTIVITY_SQL = " UNION ".join(
    f"SELECT {a.user_col} AS user_id, {a.time_col} AS ts, '{a.name}' AS source, "
    f"{TABLE_SCHEMAS[a.name].names[0]} AS id FROM {a.name} "
    f"WHERE {a.user_col} IS NOT NULL AND {a.time_col} IS NOT NULL" for a in ACTIVITY_TABLES)

# Sessions of each user, split at pauses of more than 30 minutes.
USER_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, TRUE) AS begins
    FROM ({_ACTIVITY_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY ts, source, id)),
numbered AS (
    SELECT *, count(*) FILTER (WHERE begins)
              OVER (PARTITION BY user_id ORDER BY ts, source, id) AS session FROM gaps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS actions,
       CAST(count(DISTINCT source) AS INTEGER) AS sources
FROM numbered GROUP BY user_id, session
"""
