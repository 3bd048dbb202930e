"""Properties of the flow that must hold whatever the input order or repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortpath.operators.graph import flow_links, flow_nodes
from cohortpath.operators.journeys import transitions
from cohortpath.operators.milestones import cohort_milestones
from cohortpath.plans.flows import JUNE_2024, flow_by_month, monthly_flow, period_steps
from cohortpath.sources.tables import ALL_TABLES, read_tables
from tests.conftest import data_path, rows_of


def _tables(spark, folder="odd"):
    t = read_tables(spark, data_path(folder))
    return {n: t[n] for n in ALL_TABLES}


def test_reordering_and_repartitioning_change_nothing(spark):
    t = _tables(spark)
    shuffled = {n: t[n].orderBy(F.rand(11)).repartition(7) for n in ALL_TABLES}
    assert rows_of(monthly_flow(t, 2024, "June")) == rows_of(monthly_flow(shuffled, 2024, "June"))


def test_repeated_and_later_activity_change_nothing(spark):
    t = _tables(spark)
    doubled = dict(t)
    for n in ("arcade_txns", "payments", "bids"):
        later = t[n].withColumn(
            "date_added" if n != "bids" else "createdat",
            F.col("date_added" if n != "bids" else "createdat") + F.expr("INTERVAL 1 DAY"))
        doubled[n] = t[n].unionByName(t[n]).unionByName(later)
    assert rows_of(monthly_flow(t, 2024, "June")) == rows_of(monthly_flow(doubled, 2024, "June"))


def test_user_counts_add_up_with_one_registration_each(spark):
    t = _tables(spark)
    one = dict(t)
    one["app_users"] = (t["app_users"].groupBy("user_id")
                        .agg(F.min("registered_date").alias("registered_date"))
                        .where(F.col("user_id").isNotNull()))
    full = read_tables(spark, data_path("odd"))["app_users"]
    one["app_users"] = full.join(one["app_users"], ["user_id", "registered_date"], "left_semi") \
        .dropDuplicates(["user_id"])
    m = cohort_milestones(one, JUNE_2024)
    steps = transitions(m)
    per_user_steps = steps.count()
    assert per_user_steps == m.count() - m.select("user_id").distinct().count()
    no_repeat_pairs = steps.groupBy("user_id", "source", "target").count().where("count > 1").count()
    if no_repeat_pairs == 0:
        edges = monthly_flow(one, 2024, "June")
        assert edges.agg(F.sum("uniques")).first()[0] == per_user_steps


def test_no_negative_gap_and_links_point_at_nodes(spark):
    t = _tables(spark)
    steps = period_steps(t, JUNE_2024)
    assert steps.where(F.col("diff") < 0).count() == 0
    edges = monthly_flow(t, 2024, "June")
    nodes = flow_nodes(edges)
    ids = {r.node_id for r in nodes.collect()}
    assert ids == set(range(len(ids)))
    for r in flow_links(edges, nodes).collect():
        assert r.source_id in ids and r.target_id in ids


def test_all_months_job_equals_single_month(spark):
    t = _tables(spark, "sf0.001")
    by_month = flow_by_month(t, "last_midnight").where(F.col("cohort_month") == "2024-06-01")
    assert rows_of(by_month.drop("cohort_month")) == rows_of(monthly_flow(t, 2024, "June"))
