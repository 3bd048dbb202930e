"""How the reports of past months would differ if they were run again.

A scheduled report sees the activity that has arrived by its run time. Rows that arrive later can
add steps, or put an earlier one in place of a step that was reported.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpath.functions.periods import cohort_month
from cohortpath.operators.graph import flow_edges
from cohortpath.operators.journeys import transitions
from cohortpath.operators.milestones import keyed_registrations, monthly_signups, product_touches
from cohortpath.sources.tables import read_tables

MONTH_KEY = "cohort_month"
STATES = ("then", "now")


def flow_report_drift(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each month's edges as its report first gave them, beside those of all data.

    Returns (cohort_month, source, target, uniques_then, uniques_now, hours_then, hours_now), a row
    per edge in either state. The report of a month runs at the first instant of the next one
    and sees the activity ingested before. Activity is read once: first touches are kept per
    month of arrival, at most one row per user, label and month, from which both states follow.
    """
    arrived = (product_touches(tables, kept=["ingested_at"])
               .groupBy("user_id", "label", cohort_month(F.col("ingested_at")).alias("arrival_month"))
               .agg(F.min("ts").alias("ts")))
    signups = monthly_signups(tables["app_users"], "last_second")
    in_time = F.col("arrival_month") <= F.col(MONTH_KEY)
    first = (signups.select(MONTH_KEY, "user_id").distinct().join(arrived, "user_id")
             .groupBy(MONTH_KEY, "user_id", F.col("label").alias("play_type"))
             .agg(F.min(F.when(in_time, F.col("ts"))).alias("then"), F.min("ts").alias("now")))
    products = first.select(
        MONTH_KEY, "user_id", "play_type", F.lit(1).cast("long").alias("copies"),
        F.explode(F.create_map(*(x for s in STATES for x in (F.lit(s), F.col(s))))).alias("state", "ftp")
    ).where("ftp is not null")
    both = signups.withColumn("state", F.explode(F.array(*map(F.lit, STATES))))
    keys = [MONTH_KEY, "state"]
    edges = flow_edges(transitions(products.unionByName(keyed_registrations(both, keys)), keys), keys)

    def of(state, column):
        return F.max(F.when(F.col("state") == state, F.col(column)))

    return edges.groupBy(MONTH_KEY, "source", "target").agg(
        *(F.coalesce(of(s, "uniques"), F.lit(0)).alias(f"uniques_{s}") for s in STATES),
        *(of(s, "avg_time").alias(f"hours_{s}") for s in STATES))


def flow_report_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month's flow edges as first reported and as all data gives them now."""
    return flow_report_drift(read_tables(spark, tables_dir))
