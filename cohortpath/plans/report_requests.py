"""Report requests as a table: the period each one covers, its users, and the reports themselves."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpath.functions.periods import (
    cohort_month, month_end_last_midnight, month_name, month_of_text, month_start, previous_day_bounds,
    previous_month_bounds, time_of_text,
)
from cohortpath.operators.graph import flow_edges
from cohortpath.operators.journeys import transitions
from cohortpath.operators.milestones import first_touches, keyed_milestones, product_touches, signups
from cohortpath.plans.cohort_analytics import sizes_by_rule
from cohortpath.session import job_store, materialize
from cohortpath.sources.tables import read_tables


def request_periods(users: DataFrame) -> DataFrame:
    """``(report, request, period_start, period_end, users)`` of every report that can be asked for.

    Each sign-up date is a run date of the previous-month and previous-day reports,
    each sign-up month a request for its own report. Users are counted once per
    month and day and joined by that key; the requests themselves grow with the
    calendar, not with the users.
    """
    reg, day = F.col("registered_date"), F.col("day")
    days = users.where(reg.isNotNull()).select(F.to_date(reg).alias("day")).distinct()
    months = days.select(cohort_month(day).alias("day")).distinct()
    by_month = sizes_by_rule(users)
    next_day = F.date_add(F.to_date(reg), 1)
    by_day = (signups(users).where(reg <= previous_day_bounds(next_day)[1])
              .groupBy(F.to_date(reg).alias("key")).agg(F.count_distinct("user_id").alias("users")))

    def requests(dates, report, request, bounds, sizes):
        start, end = bounds
        return (dates.select(F.lit(report).alias("report"), request.alias("request"),
                             start.alias("period_start"), end.alias("period_end"),
                             F.to_date(start).alias("key"))
                .join(sizes, "key", "left").withColumn("users", F.coalesce("users", F.lit(0)))
                .drop("key"))

    def month_sizes(column):
        return by_month.select(F.col("cohort_month").alias("key"), F.col(column).alias("users"))

    named = F.concat_ws(" ", F.year(day).cast("string"), month_name(day))
    return (requests(months, "month", named, (month_start(day), month_end_last_midnight(day)),
                     month_sizes("users_last_midnight"))
            .unionByName(requests(days, "previous_month", day.cast("string"),
                                  previous_month_bounds(day), month_sizes("users_last_second")))
            .unionByName(requests(days, "previous_day", day.cast("string"),
                                  previous_day_bounds(day), by_day)))


PERIOD = ("period_start", "period_end")


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Requests as typed, each once, with ``period_start``, ``period_end`` and ``reason``.

    A request with a ``run_time`` asks for the report of the month before it, which ends in
    that month's last second; any other for that of its ``year`` and ``month``, which ends at
    00:00:00 of the last day. Text that names no such time leaves the period null and gives the reason.
    """
    run_time, year, month = F.col("run_time"), F.col("year"), F.col("month")
    scheduled = run_time.isNotNull()
    before, asked = previous_month_bounds(time_of_text(run_time)), month_of_text(year, month)
    own = month_start(asked), month_end_last_midnight(asked)
    start, end = (F.when(scheduled, b).otherwise(o) for b, o in zip(before, own))
    good_year = month_of_text(year, F.lit("January")).isNotNull()
    reason = (F.when(start.isNotNull(), F.lit(None))
              .when(scheduled, "run time is not a time written as YYYY-MM-DD HH:MM:SS")
              .when(~good_year | year.isNull(), "year is not four digits")
              .otherwise("month is not a full English month name"))
    return requests.dropDuplicates(["request_id"]).select(
        "*", start.alias(PERIOD[0]), end.alias(PERIOD[1]), reason.alias("reason"))


def requested_flows(tables: Mapping[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Flow edges of every period that resolved ``requests`` ask for, with how many ask for it.

    Returns (period_start, period_end, requests, source, target, uniques, avg_time). All periods are
    computed together. Each lies within a month, so sign-ups meet periods by their month.
    The few periods are written once: read from the requests at each use, they would keep Spark
    from seeing that the milestones behind both passes of the medians are the same.
    """
    periods = (requests.where("period_start is not null")
               .groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("requests")))
    periods = materialize(periods, "periods")
    rows = (signups(tables["app_users"])
            .withColumn("period_start", month_start(F.col("registered_date")))
            .join(periods.select(*PERIOD), "period_start")
            .where("registered_date <= period_end").select(*PERIOD, "user_id", "registered_date"))
    milestones = keyed_milestones(rows, first_touches(product_touches(tables)), PERIOD)
    edges = flow_edges(transitions(milestones, PERIOD), PERIOD, few_keys=True)
    return edges.join(periods, [*PERIOD]).select(
        *PERIOD, "requests", "source", "target", "uniques", "avg_time")


def requested_flow_reports_job(spark: SparkSession, tables_dir: str,
                               rejected_dir: str | None = None) -> DataFrame:
    """Flow edges of every period asked for; requests that can't be read are stored with the reason."""
    tables = read_tables(spark, tables_dir)
    requests = resolve_requests(tables["report_requests"])
    (requests.where("reason is not null").drop(*PERIOD).write.mode("overwrite")
     .parquet(rejected_dir or job_store(spark, tables_dir, "rejected_requests")))
    return requested_flows(tables, requests)


def report_request_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period and cohort size of every report that the sign-up dates allow."""
    return request_periods(read_tables(spark, tables_dir)["app_users"])


# Requests from the sign-up dates, with the users who registered in each period.
REPORT_REQUEST_PERIODS_SQL = """
WITH reg AS (SELECT user_id, registered_date AS ts FROM app_users WHERE registered_date IS NOT NULL),
days AS (SELECT DISTINCT date_trunc('day', ts)::TIMESTAMP AS d FROM reg),
requests AS (
    SELECT DISTINCT 'month' AS report, strftime(d, '%Y %B') AS request,
           date_trunc('month', d)::TIMESTAMP AS period_start, last_day(d)::TIMESTAMP AS period_end
    FROM days
    UNION ALL
    SELECT 'previous_month', strftime(d, '%Y-%m-%d'), date_trunc('month', d) - INTERVAL 1 MONTH,
           date_trunc('month', d) - INTERVAL 1 SECOND FROM days
    UNION ALL
    SELECT 'previous_day', strftime(d, '%Y-%m-%d'), d - INTERVAL 1 DAY, d - INTERVAL 1 SECOND
    FROM days)
SELECT report, request, period_start, period_end, count(DISTINCT user_id) AS users
FROM requests LEFT JOIN reg ON ts BETWEEN period_start AND period_end
GROUP BY report, request, period_start, period_end
"""
