"""The flow graph: edges from steps, numbered nodes, chart-ready links.

An edge is an ordered pair of labels. Its ``uniques`` are the distinct users who
took the step and ``avg_time`` the exact median of the step hours (every step
counts). The graph may hold cycles and self-loops: A→B and B→A can both appear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortpath.functions.hours import hours_text, round_hours
from cohortpath.operators.milestones import union_all
from cohortpath.operators.quantiles import exact_median, exact_quantiles
from cohortpath.session import materialize

def flow_edges(steps: DataFrame, keys: Sequence[str] = (), few_keys: bool = False) -> DataFrame:
    """``keys + (source, target, uniques, avg_time)`` from journey steps.

    Distinct users are counted as the sum of ``first_on_edge`` (set by
    :func:`~cohortpath.operators.journeys.transitions` inside its per-user
    window) when the steps carry it, otherwise with ``count_distinct``, which
    Spark plans as a shuffle on (edge, user) and then a count. The median is
    the distributed exact selection of :mod:`cohortpath.operators.quantiles`,
    and the user count rides along in its first pass. ``few_keys`` says that ``keys``
    take few values however much data there is, as months do; so then do the edges.
    """
    by_edge = [*keys, "source", "target"]
    if "first_on_edge" in steps.columns:
        med = exact_quantiles(steps, by_edge, "diff", {"avg_time": 0.5},
                              sums={"uniques": F.col("first_on_edge").cast("long")},
                              few_groups=few_keys)
        return med.select(*by_edge, F.col("uniques").cast("long").alias("uniques"), "avg_time")
    users = steps.groupBy(*by_edge).agg(F.count_distinct("user_id").alias("uniques"))
    median = exact_median(steps, by_edge, "diff", "avg_time")
    return users.join(median, by_edge, "inner").select(*by_edge, "uniques", "avg_time")


def edge_gap_spread(steps: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per edge: steps, zero-hour steps, min, quartiles and max of the step hours."""
    by_edge = [*keys, "source", "target"]
    basic = steps.groupBy(*by_edge).agg(
        F.count(F.lit(1)).alias("steps"),
        F.count(F.when(F.col("diff") == 0, 1)).alias("zero_steps"),
        F.min("diff").alias("min_hours"),
        F.max("diff").alias("max_hours"))
    q = exact_quantiles(steps, by_edge, "diff",
                        {"p25_hours": 0.25, "p50_hours": 0.5, "p75_hours": 0.75})
    return basic.join(q, by_edge, "inner").select(
        *by_edge, "steps", "zero_steps", "min_hours", "p25_hours", "p50_hours", "p75_hours",
        "max_hours")


def flow_nodes(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys + (node_id, label)``: labels on any edge, numbered from 0 in binary string order.

    The label set is bounded by the label catalogue, so the ordering window runs
    over a handful of rows per key.
    """
    labels = edges.select(*keys, F.explode(F.array("source", "target")).alias("label")).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col("label").asc()) if keys \
        else Window.orderBy(F.col("label").asc())
    return labels.select(*keys, (F.row_number().over(w) - 1).cast("int").alias("node_id"), "label")


def flow_links(edges: DataFrame, nodes: DataFrame | None = None, keys: Sequence[str] = (),
               value_col: str = "uniques", hours_col: str | None = "avg_time") -> DataFrame:
    """``keys + (source_id, target_id, value, median_hours, source, target)``.

    Works on any ``(source, target, value)`` edge table; ``median_hours`` is null
    when no hours column is given. The node table is tiny (one row per label),
    and Spark broadcasts it by its measured size.
    """
    if nodes is None:
        nodes = flow_nodes(edges, keys)
    src = nodes.select(*keys, F.col("label").alias("source"), F.col("node_id").alias("source_id"))
    dst = nodes.select(*keys, F.col("label").alias("target"), F.col("node_id").alias("target_id"))
    hours = round_hours(F.col(hours_col)) if hours_col else F.lit(None).cast("double")
    return (edges.join(src, [*keys, "source"], "inner").join(dst, [*keys, "target"], "inner")
            .select(*keys, "source_id", "target_id",
                    F.col(value_col).cast("long").alias("value"),
                    hours.alias("median_hours"), "source", "target"))


def link_caption(source: str = "source", target: str = "target", users: str = "value",
                 hours: str = "median_hours"):
    """Hover text of a link: labels, users and rounded median hours."""
    return F.concat(
        F.lit("Source: "), F.col(source),
        F.lit("<br>Target: "), F.col(target),
        F.lit("<br>Users: "), F.col(users).cast("string"),
        F.lit("<br>Median Time: "), hours_text(F.col(hours)),
        F.lit(" hours"))


def positional_edges(steps: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Edges split by step number (1 = the step out of the first milestone): an acyclic flow.

    A user has exactly one step of each number, so within a (step, source,
    target) group every step is a different user and the user count is the
    step count.
    """
    by_edge = [*keys, "step", "source", "target"]
    med = exact_quantiles(steps, by_edge, "diff", {"avg_time": 0.5})
    return med.select(*by_edge, F.col("n").alias("uniques"), "avg_time")


def reachability(edges: DataFrame, max_hops: int | None = None) -> DataFrame:
    """``(source, target, hops)``: fewest edges on a directed path from source to target.

    Breadth-first expansion by repeated joins of the frontier with the edge
    list; each round is a distributed join, and the loop stops when a round adds
    no new pair, after at most as many rounds as there are labels. The edge list
    is written once, so the rounds never recompute the flow behind it. A label
    reaches itself only through a cycle or self-loop.
    """
    # The edge list is tiny; cutting its lineage once keeps each round from
    # recomputing the whole flow.
    links = materialize(edges.select("source", "target").distinct(), "links")
    n_labels = links.select(F.explode(F.array("source", "target"))).distinct().count()
    limit = n_labels if max_hops is None else min(max_hops, n_labels)
    found = [links.withColumn("hops", F.lit(1))]
    reached = found[0]
    frontier = found[0]
    for hop in range(2, limit + 1):
        step = (frontier.alias("f").join(links.alias("e"), F.col("f.target") == F.col("e.source"))
                .select(F.col("f.source").alias("source"), F.col("e.target").alias("target"))
                .distinct())
        new = step.join(reached, ["source", "target"], "left_anti").withColumn("hops", F.lit(hop))
        if new.isEmpty():
            break
        found.append(new)
        reached = union_all(found)
        frontier = new
    return reached.select("source", "target", F.col("hops").cast("int").alias("hops"))
