"""Flow edges of weekly registration cohorts, for launches that need a finer grain than a month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpath.operators.graph import flow_edges
from cohortpath.operators.journeys import transitions
from cohortpath.operators.milestones import first_touches, keyed_milestones, product_touches, signups
from cohortpath.plans.flows import FLOW_BY_CALENDAR_MONTH_SQL
from cohortpath.session import job_store
from cohortpath.sources.tables import read_tables

WEEK_KEY = "cohort_week"


def flow_by_week(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(cohort_week, source, target, uniques, avg_time)``, weeks named by their Monday.

    A user with sign-ups in two weeks belongs to both cohorts.
    """
    week = F.trunc(F.to_date("registered_date"), "week").alias(WEEK_KEY)
    rows = signups(tables["app_users"]).select(week, "user_id", "registered_date")
    milestones = keyed_milestones(rows, first_touches(product_touches(tables)), [WEEK_KEY])
    return flow_edges(transitions(milestones, [WEEK_KEY]), [WEEK_KEY])


def flow_by_cohort_week_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flow edges of every weekly cohort, stored with a folder per week."""
    out_dir = out_dir or job_store(spark, tables_dir, "flow_by_cohort_week")
    edges = flow_by_week(read_tables(spark, tables_dir))
    edges.repartition(WEEK_KEY).write.mode("overwrite").partitionBy(WEEK_KEY).parquet(out_dir)
    return spark.read.schema(edges.schema).parquet(out_dir).select(*edges.columns)


FLOW_BY_COHORT_WEEK_SQL = (FLOW_BY_CALENDAR_MONTH_SQL.replace("'month'", "'week'")
                           .replace("cohort_month", WEEK_KEY))
