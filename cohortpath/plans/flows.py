"""Flow reports: one cohort's edges, or every monthly cohort's edges in one job.

Each report is one lazy plan from the raw tables to the edges: cohort →
milestones → steps → edges. Nothing per user is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpath.functions.hours import round_hours
from cohortpath.functions.periods import (
    Period, month_period, previous_day_period, previous_month_period, whole_second_text,
)
from cohortpath.operators.graph import (
    edge_gap_spread, flow_edges, flow_links, flow_nodes, link_caption, positional_edges,
    reachability,
)
from cohortpath.operators.journeys import STEP_COLUMNS, transitions
from cohortpath.operators.milestones import cohort_milestones, milestones_by_month
from cohortpath.plans.milestone_reports import (
    COHORT_MILESTONES_SQL, JUNE_2024, PRODUCT_TOUCHES_SQL,
)
from cohortpath.session import job_store, materialize, stage_scope
from cohortpath.sources.snapshots import (
    EDGE_SCHEMA, MONTH_EDGE_SCHEMA, MONTH_MILESTONE_SCHEMA, read_months, stored_months, write_months,
)
from cohortpath.sources.tables import ALL_TABLES, read_tables
from cohortpath.sources.versions import (
    current_path, input_state, next_version, path_exists, touch,
)

MONTH_KEY = "cohort_month"


def period_steps(tables: Mapping[str, DataFrame], period: Period) -> DataFrame:
    """Journey steps of the cohort registered in ``period``."""
    return transitions(cohort_milestones(tables, period, collapsed=True))


def period_flow(tables: Mapping[str, DataFrame], period: Period) -> DataFrame:
    """Flow edges ``(source, target, uniques, avg_time)`` of the cohort registered in ``period``."""
    return flow_edges(period_steps(tables, period))


def monthly_flow(tables: Mapping[str, DataFrame], year: int | str, month: int | str,
                 rule: str = "last_midnight") -> DataFrame:
    """Flow edges of the cohort registered in a year and month (a full English name or 1–12).

    The default rule ends the period at 00:00:00 of the month's last day, as the
    monthly report always has. A month name that is not a full English name
    raises ``ValueError`` before any job runs.
    """
    return period_flow(tables, month_period(year, month, rule))


def previous_month_flow(tables: Mapping[str, DataFrame], run_date: dt.date | None = None) -> DataFrame:
    """Flow edges of the calendar month before ``run_date`` (default today), to 23:59:59."""
    return period_flow(tables, previous_month_period(run_date))


def previous_day_flow(tables: Mapping[str, DataFrame], run_date: dt.date | None = None) -> DataFrame:
    """Flow edges of the cohort registered on the day before ``run_date`` (default today)."""
    return period_flow(tables, previous_day_period(run_date))


def steps_by_month(tables: Mapping[str, DataFrame], rule: str = "last_midnight",
                   milestones: DataFrame | None = None) -> DataFrame:
    """Journey steps of every monthly cohort, keyed by ``cohort_month``."""
    if milestones is None:
        milestones = milestones_by_month(tables, rule, collapsed=True)
    return transitions(milestones, [MONTH_KEY])


def flow_by_month(tables: Mapping[str, DataFrame], rule: str = "last_midnight",
                  milestones: DataFrame | None = None) -> DataFrame:
    """``(cohort_month, source, target, uniques, avg_time)`` for every monthly cohort.

    Equal, month by month, to :func:`monthly_flow` with the same rule: the month
    joins the user in every grouping and window key, so one shuffle per stage
    serves all months instead of one job per month.
    """
    return flow_edges(steps_by_month(tables, rule, milestones), [MONTH_KEY])


def month_over_month(edges_by_month: DataFrame) -> DataFrame:
    """Users per step this cohort month against the previous calendar month.

    For every month present, one row per edge seen in that month or the one
    before; a missing side counts 0.
    """
    cur = edges_by_month.select(MONTH_KEY, "source", "target", "uniques")
    prev = edges_by_month.select(
        F.add_months(F.col(MONTH_KEY), 1).alias(MONTH_KEY), "source", "target",
        F.col("uniques").alias("prev_uniques"))
    months = edges_by_month.select(MONTH_KEY).distinct()
    both = (cur.join(prev, [MONTH_KEY, "source", "target"], "full_outer")
            .join(months, MONTH_KEY, "left_semi"))
    return both.select(
        MONTH_KEY, "source", "target",
        F.coalesce("uniques", F.lit(0)).cast("long").alias("uniques"),
        F.coalesce("prev_uniques", F.lit(0)).cast("long").alias("prev_uniques"),
        (F.coalesce("uniques", F.lit(0)) - F.coalesce("prev_uniques", F.lit(0)))
        .cast("long").alias("change"))


# ---- result SQL ----------------------------------------------------------------------

# Journey steps of the June 2024 cohort, with each step's number.
JUNE_STEPS_SQL = f"""
WITH milestones AS ({COHORT_MILESTONES_SQL}),
ordered AS (
    SELECT user_id, play_type, ftp,
           lag(play_type) OVER w AS source,
           lag(ftp) OVER w AS prev_ftp,
           row_number() OVER w - 1 AS step,
           dense_rank() OVER (PARTITION BY user_id ORDER BY ftp) AS rnk
    FROM milestones
    WINDOW w AS (PARTITION BY user_id ORDER BY ftp, play_type <> 'registered_date', play_type))
SELECT user_id, source, play_type AS target, ftp, CAST(rnk AS INTEGER) AS rank,
       date_diff('microsecond', prev_ftp, ftp) / 1e6 / 3600 AS diff,
       CAST(step AS INTEGER) AS step
FROM ordered WHERE step > 0
"""

# Milestones of every monthly cohort, last-midnight rule.
MILESTONES_BY_COHORT_SQL = f"""
WITH touches AS ({PRODUCT_TOUCHES_SQL}),
first AS (
    SELECT user_id, label, min(ts) AS ftp FROM touches
    WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, label),
rows AS (
    SELECT CAST(date_trunc('month', registered_date) AS DATE) AS cohort_month,
           user_id, registered_date
    FROM app_users
    WHERE user_id IS NOT NULL AND registered_date IS NOT NULL
      AND registered_date <= CAST(last_day(registered_date) AS TIMESTAMP)),
members AS (SELECT DISTINCT cohort_month, user_id FROM rows)
SELECT m.cohort_month, m.user_id, f.label AS play_type, f.ftp
FROM members m JOIN first f ON m.user_id = f.user_id
UNION ALL
SELECT cohort_month, user_id, 'registered_date', registered_date FROM rows
"""

JOURNEY_TRANSITIONS_SQL = f"""
SELECT user_id, source, target, ftp, rank, diff FROM ({JUNE_STEPS_SQL})
"""


def edges_sql(steps_sql: str, keys: tuple[str, ...] = ()) -> str:
    """Edges of a steps query: distinct users and the exact median (mean of the two middle)."""
    k = "".join(f"{x}, " for x in keys)
    return f"""
WITH steps AS ({steps_sql}),
ranked AS (
    SELECT {k}source, target, user_id, diff,
           row_number() OVER (PARTITION BY {k}source, target ORDER BY diff) - 1 AS i,
           count(*) OVER (PARTITION BY {k}source, target) AS n
    FROM steps)
SELECT {k}source, target, count(DISTINCT user_id) AS uniques,
       (min(diff) FILTER (WHERE i = (n - 1) // 2) + min(diff) FILTER (WHERE i = n // 2)) / 2
           AS avg_time
FROM ranked GROUP BY {k}source, target
"""


FLOW_EDGES_SQL = edges_sql(JUNE_STEPS_SQL)
MONTHLY_FLOW_REPORT_SQL = FLOW_EDGES_SQL

FLOW_NODES_SQL = f"""
WITH e AS ({FLOW_EDGES_SQL}),
l AS (SELECT source AS label FROM e UNION SELECT target FROM e)
SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS node_id, label FROM l
"""

FLOW_LINKS_SQL = f"""
WITH e AS ({FLOW_EDGES_SQL}), n AS ({FLOW_NODES_SQL})
SELECT s.node_id AS source_id, t.node_id AS target_id, e.uniques AS value,
       round_even(e.avg_time * 100, 0) / 100 AS median_hours
FROM e JOIN n s ON e.source = s.label JOIN n t ON e.target = t.label
"""

LINK_CAPTIONS_SQL = f"""
WITH e AS ({FLOW_EDGES_SQL})
SELECT source, target,
       'Source: ' || source || '<br>Target: ' || target || '<br>Users: ' || CAST(uniques AS VARCHAR)
       || '<br>Median Time: '
       || regexp_replace(regexp_replace(printf('%.2f', round_even(avg_time * 100, 0) / 100),
                                        '0+$', ''), '\\.$', '')
       || ' hours' AS caption
FROM e
"""

POSITIONAL_FLOW_EDGES_SQL = edges_sql(JUNE_STEPS_SQL, ("step",))

JOURNEY_EXPORT_SORTED_SQL = f"""
SELECT user_id, rank, source, target, substr(CAST(ftp AS VARCHAR), 1, 19) AS ftp_text, diff
FROM ({JUNE_STEPS_SQL})
"""

EDGE_GAP_QUARTILES_SQL = f"""
WITH steps AS ({JUNE_STEPS_SQL}),
ranked AS (
    SELECT source, target, diff,
           row_number() OVER (PARTITION BY source, target ORDER BY diff) - 1 AS i,
           count(*) OVER (PARTITION BY source, target) AS n
    FROM steps),
g AS (
    SELECT source, target, count(*) AS steps, count(*) FILTER (WHERE diff = 0) AS zero_steps,
           min(diff) AS min_hours, max(diff) AS max_hours, any_value(n) AS n,
           list(diff ORDER BY diff) AS v
    FROM ranked GROUP BY source, target),
q AS (
    SELECT *, 0.25 * (n - 1) AS p25, 0.75 * (n - 1) AS p75 FROM g)
SELECT source, target, steps, zero_steps, min_hours,
       CASE WHEN floor(p25) = ceil(p25) THEN v[CAST(floor(p25) AS BIGINT) + 1]
            ELSE v[CAST(floor(p25) AS BIGINT) + 1]
                 + (v[CAST(ceil(p25) AS BIGINT) + 1] - v[CAST(floor(p25) AS BIGINT) + 1])
                   * (p25 - floor(p25)) END AS p25_hours,
       (v[(n - 1) // 2 + 1] + v[n // 2 + 1]) / 2 AS p50_hours,
       CASE WHEN floor(p75) = ceil(p75) THEN v[CAST(floor(p75) AS BIGINT) + 1]
            ELSE v[CAST(floor(p75) AS BIGINT) + 1]
                 + (v[CAST(ceil(p75) AS BIGINT) + 1] - v[CAST(floor(p75) AS BIGINT) + 1])
                   * (p75 - floor(p75)) END AS p75_hours,
       max_hours
FROM q
"""

PREVIOUS_MONTH_FLOW_REPORT_SQL = edges_sql(
    JUNE_STEPS_SQL.replace("TIMESTAMP '2024-06-30 00:00:00'", "TIMESTAMP '2024-06-30 23:59:59'"))

PREVIOUS_DAY_FLOW_REPORT_SQL = edges_sql(
    JUNE_STEPS_SQL.replace("TIMESTAMP '2024-06-01 00:00:00'", "TIMESTAMP '2024-07-14 00:00:00'")
    .replace("TIMESTAMP '2024-06-30 00:00:00'", "TIMESTAMP '2024-07-14 23:59:59'"))


def _month_steps_sql(period_test: str) -> str:
    return f"""
WITH touches AS ({PRODUCT_TOUCHES_SQL}),
first AS (
    SELECT user_id, label, min(ts) AS ftp FROM touches
    WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, label),
rows AS (
    SELECT CAST(date_trunc('month', registered_date) AS DATE) AS cohort_month,
           user_id, registered_date
    FROM app_users
    WHERE user_id IS NOT NULL AND registered_date IS NOT NULL AND {period_test}),
members AS (SELECT DISTINCT cohort_month, user_id FROM rows),
milestones AS (
    SELECT m.cohort_month, m.user_id, f.label AS play_type, f.ftp
    FROM members m JOIN first f ON m.user_id = f.user_id
    UNION ALL
    SELECT cohort_month, user_id, 'registered_date', registered_date FROM rows),
ordered AS (
    SELECT cohort_month, user_id, play_type, ftp,
           lag(play_type) OVER w AS source, lag(ftp) OVER w AS prev_ftp,
           row_number() OVER w - 1 AS step
    FROM milestones
    WINDOW w AS (PARTITION BY cohort_month, user_id
                 ORDER BY ftp, play_type <> 'registered_date', play_type))
SELECT cohort_month, user_id, source, play_type AS target, ftp,
       date_diff('microsecond', prev_ftp, ftp) / 1e6 / 3600 AS diff
FROM ordered WHERE step > 0
"""


FLOW_BY_COHORT_SQL = edges_sql(
    _month_steps_sql("registered_date <= CAST(last_day(registered_date) AS TIMESTAMP)"),
    ("cohort_month",))

FLOW_BY_CALENDAR_MONTH_SQL = edges_sql(_month_steps_sql("TRUE"), ("cohort_month",))

FLOW_MONTH_OVER_MONTH_SQL = f"""
WITH e AS ({FLOW_BY_COHORT_SQL}),
months AS (SELECT DISTINCT cohort_month FROM e),
cur AS (SELECT cohort_month, source, target, uniques FROM e),
prev AS (SELECT CAST(cohort_month + INTERVAL 1 MONTH AS DATE) AS cohort_month, source, target,
                uniques AS prev_uniques FROM e),
j AS (
    SELECT coalesce(c.cohort_month, p.cohort_month) AS cohort_month,
           coalesce(c.source, p.source) AS source, coalesce(c.target, p.target) AS target,
           coalesce(c.uniques, 0) AS uniques, coalesce(p.prev_uniques, 0) AS prev_uniques
    FROM cur c FULL OUTER JOIN prev p
      ON c.cohort_month = p.cohort_month AND c.source = p.source AND c.target = p.target)
SELECT cohort_month, source, target, CAST(uniques AS BIGINT) AS uniques,
       CAST(prev_uniques AS BIGINT) AS prev_uniques,
       CAST(uniques - prev_uniques AS BIGINT) AS change
FROM j WHERE cohort_month IN (SELECT cohort_month FROM months)
"""

EDGE_SNAPSHOT_ROUNDTRIP_SQL = FLOW_BY_COHORT_SQL


# ---- jobs -------------------------------------------------------------------------------

def journey_transitions_job(spark: SparkSession, tables_dir: str,
                            period: Period = JUNE_2024) -> DataFrame:
    """Each cohort user's consecutive milestone steps with the hours between them."""
    return period_steps(read_tables(spark, tables_dir), period).select(*STEP_COLUMNS)


def flow_edges_job(spark: SparkSession, tables_dir: str, period: Period = JUNE_2024) -> DataFrame:
    """Distinct users and median hours per ordered label pair of the cohort's steps."""
    return period_flow(read_tables(spark, tables_dir), period)


def flow_nodes_job(spark: SparkSession, tables_dir: str, period: Period = JUNE_2024) -> DataFrame:
    """Numbered node list of the cohort's flow graph."""
    return flow_nodes(flow_edges_job(spark, tables_dir, period))


def flow_links_job(spark: SparkSession, tables_dir: str, period: Period = JUNE_2024) -> DataFrame:
    """Chart-ready links: node numbers, users and rounded median hours per edge."""
    return flow_links(flow_edges_job(spark, tables_dir, period)).select(
        "source_id", "target_id", "value", "median_hours")


def link_captions_job(spark: SparkSession, tables_dir: str,
                      period: Period = JUNE_2024) -> DataFrame:
    """Hover caption of each link."""
    edges = flow_edges_job(spark, tables_dir, period)
    return (edges.withColumn("median_hours", round_hours(F.col("avg_time")))
            .select("source", "target",
                    link_caption(users="uniques", hours="median_hours").alias("caption")))


def journey_export_sorted_job(spark: SparkSession, tables_dir: str,
                              period: Period = JUNE_2024, export_dir: str | None = None) -> DataFrame:
    """The cohort's journey steps sorted by user and step, times as whole-second text.

    The sort is a range-partitioned global ``orderBy``; the CSV files follow it
    part by part. The result is the export read back with its schema and in the
    same order, so the pipeline runs once and the export is checked on the way.
    """
    steps = period_steps(read_tables(spark, tables_dir), period)
    out = (steps.orderBy("user_id", "rank", "step")
           .select("user_id", "rank", "source", "target",
                   whole_second_text(F.col("ftp")).alias("ftp_text"), "diff", "step"))
    export_dir = export_dir or job_store(spark, tables_dir, "journey_export")
    out.write.mode("overwrite").option("header", True).csv(export_dir)
    back = spark.read.schema(out.schema).option("header", True).csv(export_dir)
    return back.orderBy("user_id", "rank", "step").drop("step")


def edge_gap_quartiles_job(spark: SparkSession, tables_dir: str,
                           period: Period = JUNE_2024) -> DataFrame:
    """Spread of step hours per edge: count, zero-hour steps, quartiles, min and max."""
    return edge_gap_spread(period_steps(read_tables(spark, tables_dir), period))


def positional_flow_edges_job(spark: SparkSession, tables_dir: str,
                              period: Period = JUNE_2024) -> DataFrame:
    """Flow edges split by step number, an acyclic flow for charting."""
    return positional_edges(period_steps(read_tables(spark, tables_dir), period))


def label_reachability_job(spark: SparkSession, tables_dir: str,
                           period: Period = JUNE_2024) -> DataFrame:
    """Which labels lead to which through chains of flow edges, and in how few steps."""
    return reachability(flow_edges_job(spark, tables_dir, period))


def monthly_flow_report_job(spark: SparkSession, tables_dir: str, year: str = "2024",
                            month: str = "June", snapshot_dir: str | None = None) -> DataFrame:
    """Flagship: the chosen month's flow edges, saved as that month's snapshot.

    The month name is resolved first, so a name that is not a full English month
    fails before anything runs. The snapshot is one partition of a month-keyed
    table; saving a month replaces that month only.
    """
    period = month_period(year, month, "last_midnight")
    edges = period_flow(read_tables(spark, tables_dir), period)
    snapshot_dir = snapshot_dir or job_store(spark, tables_dir, "monthly_flow")
    save_month(edges, period, snapshot_dir)
    return load_month(spark, snapshot_dir, period)


def save_month(edges: DataFrame, period: Period, snapshot_dir: str) -> None:
    """Store one month's edges as its partition of a month-keyed snapshot table.

    The month's own folder is replaced, so a month without edges is emptied.
    """
    folder = current_path(edges.sparkSession, snapshot_dir)
    (edges.select(*EDGE_SCHEMA.names).coalesce(1).write.mode("overwrite")
     .parquet(f"{folder}/{MONTH_KEY}={period.start.date()}"))


def load_month(spark: SparkSession, snapshot_dir: str, period: Period) -> DataFrame:
    """Read one stored month's edges back with the declared schema (empty if none)."""
    stored = read_months(spark, snapshot_dir)
    return stored.where(F.col(MONTH_KEY) == F.lit(period.start.date()).cast("date")) \
        .select(*EDGE_SCHEMA.names)


def previous_month_flow_report_job(spark: SparkSession, tables_dir: str,
                                   run_date: dt.date | None = None) -> DataFrame:
    """Scheduled report: edges of the cohort of the month before ``run_date`` (default today)."""
    return previous_month_flow(read_tables(spark, tables_dir), run_date)


def previous_day_flow_report_job(spark: SparkSession, tables_dir: str,
                                 run_date: dt.date | None = None) -> DataFrame:
    """Daily report: edges of the cohort of the day before ``run_date`` (default today)."""
    return previous_day_flow(read_tables(spark, tables_dir), run_date)


# Milestones whose months are computed and committed together; a larger month comes alone.
MILESTONES_AT_ONCE = 100_000_000


def store_flow_by_month(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str,
                        rule: str, resume: bool = False) -> DataFrame:
    """Compute every month's edges and store them, partitioned by month, as a new version.

    Readers of ``out_dir`` see the version before until this one is complete. After a stop,
    the next run over the same files goes on with it: it leaves finished months
    unchanged and computes those that are missing. With ``resume``, the months that
    the stored table itself lacks are added to it instead.
    """
    if resume:
        _add_missing_months(spark, tables, current_path(spark, out_dir), rule)
        return read_months(spark, out_dir)
    version = next_version(spark, out_dir)
    state = input_state(tables[name] for name in ALL_TABLES)
    begun = f"{version.folder}/_begun-{version.number}-{rule}-{state}"
    if not path_exists(spark, begun):
        write_months(spark.createDataFrame([], MONTH_EDGE_SCHEMA), version.folder, keep_others=False)
        touch(spark, begun)
    _add_missing_months(spark, tables, version.folder, rule)
    version.finish(spark)
    return read_months(spark, out_dir)


def _add_missing_months(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str,
                        rule: str) -> None:
    with stage_scope(spark):
        done = [r[0] for r in stored_months(spark, folder).collect()]  # one value per month
        milestones = milestones_by_month(tables, rule, collapsed=True)
        if done:
            milestones = milestones.where(~F.col(MONTH_KEY).isin(done))
        milestones = materialize(milestones, "milestones")
        sizes = milestones.groupBy(MONTH_KEY).count().orderBy(MONTH_KEY).collect()
        for months in _groups([(r[0], r[1]) for r in sizes], MILESTONES_AT_ONCE):
            group = milestones if len(months) == len(sizes) else milestones.where(
                F.col(MONTH_KEY).isin(months))
            write_months(flow_by_month(tables, rule, group), folder)


def _groups(sizes: list[tuple[dt.date, int]], limit: int) -> list[list[dt.date]]:
    """Months in runs whose sizes add up to ``limit`` at most, or that are a single month."""
    groups, total = [], limit
    for month, size in sizes:
        if total + size > limit:
            groups.append([])
            total = 0
        groups[-1].append(month)
        total += size
    return groups


def flow_by_cohort_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       resume: bool = False) -> DataFrame:
    """Flow edges of every monthly cohort (last-midnight rule) in one job, stored per month.

    Started again after a stop, it does only the months that are missing.
    """
    out_dir = out_dir or job_store(spark, tables_dir, "flow_by_cohort")
    return store_flow_by_month(spark, read_tables(spark, tables_dir), out_dir,
                               "last_midnight", resume)


def flow_by_calendar_month_job(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Flow edges of every monthly cohort taken as the whole calendar month."""
    out_dir = out_dir or job_store(spark, tables_dir, "flow_by_calendar_month")
    return store_flow_by_month(spark, read_tables(spark, tables_dir), out_dir, "full")


def milestones_by_cohort_job(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Milestones of every monthly cohort, stored once partitioned by month."""
    out_dir = out_dir or job_store(spark, tables_dir, "milestones_by_cohort")
    ms = milestones_by_month(read_tables(spark, tables_dir), "last_midnight")
    ms.write.mode("overwrite").partitionBy(MONTH_KEY).parquet(out_dir)
    return read_months(spark, out_dir, MONTH_MILESTONE_SCHEMA)


def flow_month_over_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per step this cohort month against the previous one."""
    return month_over_month(flow_by_month(read_tables(spark, tables_dir), "last_midnight"))


def flow_edges_approx(steps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Edges with exact distinct users and a median from a quantile sketch.

    The sketch has a fixed size per group, so a heavy edge costs bounded memory;
    one shuffle of partial sketches replaces the exact plan's extra passes.
    """
    return steps.groupBy("source", "target").agg(
        F.sum("first_on_edge").alias("uniques"),
        F.percentile_approx("diff", 0.5, accuracy).alias("avg_time"))


def flow_edges_approx_job(spark: SparkSession, tables_dir: str,
                          period: Period = JUNE_2024) -> DataFrame:
    """Fast approximate flow edges for very large cohorts."""
    return flow_edges_approx(period_steps(read_tables(spark, tables_dir), period))


def edge_snapshot_roundtrip_job(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Store every month's edges, rewrite June 2024 from the monthly report, read all back."""
    out_dir = out_dir or job_store(spark, tables_dir, "edge_snapshots")
    tables = read_tables(spark, tables_dir)
    flow_by_month(tables, "last_midnight").repartition(MONTH_KEY).write.mode("overwrite") \
        .partitionBy(MONTH_KEY).parquet(out_dir)
    save_month(period_flow(tables, JUNE_2024), JUNE_2024, out_dir)
    return read_months(spark, out_dir)


def sankey_links(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(links, nodes)`` of an edge table: numbered nodes and captioned links, in key order."""
    nodes = flow_nodes(edges)
    links = flow_links(edges, nodes)
    links = links.select("source_id", "target_id", "source", "target", "value", "median_hours",
                         link_caption().alias("caption")).orderBy("source_id", "target_id")
    return links, nodes


def sankey_from_snapshot_job(spark: SparkSession, tables_dir: str,
                             snapshot_dir: str | None = None,
                             nodes_dir: str | None = None) -> DataFrame:
    """Reload June 2024's saved edges and emit the Sankey links; nodes go to a side table.

    A given ``snapshot_dir`` is only read: if it holds no such month, there are no
    links. Without one, the monthly report saves the month first.
    """
    if snapshot_dir is None:
        snapshot_dir = job_store(spark, tables_dir, "monthly_flow")
        monthly_flow_report_job(spark, tables_dir, "2024", "June", snapshot_dir)
    edges = load_month(spark, snapshot_dir, JUNE_2024)
    links, nodes = sankey_links(edges)
    nodes.write.mode("overwrite").parquet(nodes_dir or job_store(spark, tables_dir, "sankey_nodes"))
    return links

# Shortest directed path length between labels of the June 2024 flow graph.
LABEL_REACHABILITY_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT source, target FROM ({FLOW_EDGES_SQL})),
labels AS (SELECT source AS label FROM e UNION SELECT target FROM e),
paths(source, target, hops) AS (
    SELECT source, target, 1 FROM e
    UNION
    SELECT p.source, e.target, p.hops + 1 FROM paths p JOIN e ON p.target = e.source
    WHERE p.hops < (SELECT count(*) FROM labels))
SELECT source, target, CAST(min(hops) AS INTEGER) AS hops FROM paths GROUP BY source, target
"""

# Links of the saved June 2024 snapshot, with labels and hover captions.
SANKEY_FROM_SNAPSHOT_SQL = f"""
WITH e AS ({FLOW_EDGES_SQL}), n AS ({FLOW_NODES_SQL})
SELECT s.node_id AS source_id, t.node_id AS target_id, e.source, e.target, e.uniques AS value,
       round_even(e.avg_time * 100, 0) / 100 AS median_hours,
       'Source: ' || e.source || '<br>Target: ' || e.target || '<br>Users: '
       || CAST(e.uniques AS VARCHAR) || '<br>Median Time: '
       || regexp_replace(regexp_replace(printf('%.2f', round_even(e.avg_time * 100, 0) / 100),
                                        '0+$', ''), '\\.$', '')
       || ' hours' AS caption
FROM e JOIN n s ON e.source = s.label JOIN n t ON e.target = t.label
"""
