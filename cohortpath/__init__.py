"""Cohort journey analytics on Spark.

Given a user table and activity tables, select the users who registered in a
period, find when each first reached each product, order those milestones and
summarise the steps as a flow graph with distinct users and exact median hours.

The most used entry points::

    from cohortpath import read_tables, monthly_flow, flow_by_month, sankey_links
"""

from cohortpath.operators.graph import flow_edges, flow_links, flow_nodes
from cohortpath.operators.journeys import transitions
from cohortpath.operators.milestones import cohort_milestones, registration_cohort
from cohortpath.operators.quantiles import exact_quantiles
from cohortpath.plans.flows import flow_by_month, monthly_flow, period_flow, sankey_links
from cohortpath.sources.tables import read_tables

__all__ = [
    "cohort_milestones", "exact_quantiles", "flow_by_month", "flow_edges", "flow_links",
    "flow_nodes", "monthly_flow", "period_flow", "read_tables", "registration_cohort",
    "sankey_links", "transitions",
]
