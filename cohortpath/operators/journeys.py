"""Journeys: a user's milestones in order, and the steps between them.

Journey order is by time, then ``registered_date`` before any other label at the
same instant, then label in binary string order. Steps come from ``lag`` over a
window partitioned by user (and cohort month when several cohorts are processed
together). Identical milestones are collapsed to one row with a count before
the window, so a partition holds a user's distinct milestones: at most eight
product labels plus its distinct sign-up times, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortpath.functions.hours import gap_hours
from cohortpath.operators.milestones import REGISTRATION

STEP_COLUMNS = ("user_id", "source", "target", "ftp", "rank", "diff")


def journey_order(label: str = "play_type", time: str = "ftp") -> list[Column]:
    """Sort keys of a journey: time, registration first, then label."""
    return [F.col(time).asc(), (F.col(label) != F.lit(REGISTRATION)).asc(), F.col(label).asc()]


def transitions(milestones: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each milestone after a user's first, as a step from the one before it.

    Input ``keys + (user_id, play_type, ftp)`` and optionally ``copies``: a row
    standing for that many identical milestones (repeated sign-up rows). Output
    ``keys + (user_id, source, target, ftp, rank, diff, step, first_on_edge)``
    with one row per step: ``rank`` is the dense rank of the step's time among
    the user's milestone times, ``diff`` the hours since the previous milestone
    (0 for equal times), ``step`` the step's position in the journey (1 for the
    step out of the first milestone) and ``first_on_edge`` 1 on a user's first
    step of each (source, target) pair, so that summing it counts distinct users
    per edge without another shuffle. Milestones with a null time are dropped;
    a user with a single milestone gives no step.

    The window runs over distinct milestones only. A group of ``k`` identical
    rows is one window row; its ``k - 1`` repeat steps (zero hours, same label)
    are generated after the window, so a user's window partition is bounded by
    its distinct milestone times, not by how often a row was repeated.
    """
    by_user = [*keys, "user_id"]
    m = milestones.where(F.col("ftp").isNotNull() & F.col("user_id").isNotNull())
    copies = F.col("copies") if "copies" in m.columns else F.lit(1).cast("long")
    w = Window.partitionBy(*by_user).orderBy(*journey_order())
    w_time = Window.partitionBy(*by_user).orderBy(F.col("ftp").asc())
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    ordered = m.select(
        *by_user, F.col("play_type").alias("target"), "ftp", copies.alias("_copies"),
        F.lag("play_type").over(w).alias("_prev_label"),
        F.lag("ftp").over(w).alias("prev_ftp"),
        F.coalesce(F.sum(copies).over(earlier), F.lit(0)).cast("int").alias("_pos"),
        F.dense_rank().over(w_time).cast("int").alias("rank"))

    # Each window row yields up to two runs of steps: the step into it from the
    # previous milestone, and its repeats (target to itself).
    run = F.explode(F.filter(
        F.array(
            F.struct(F.col("_prev_label").alias("source"), F.col("_pos").alias("pos"),
                     F.lit(1).alias("n"), F.lit(False).alias("repeat")),
            F.struct(F.col("target").alias("source"), (F.col("_pos") + 1).alias("pos"),
                     (F.col("_copies") - 1).cast("int").alias("n"), F.lit(True).alias("repeat"))),
        lambda r: (r["pos"] > 0) & (r["n"] > 0)))
    runs = ordered.select(*by_user, "target", "ftp", "prev_ftp", "rank", run.alias("_r")).select(
        *by_user, F.col("_r.source").alias("source"), "target", "ftp", "prev_ftp", "rank",
        F.col("_r.pos").alias("_pos"), F.col("_r.n").alias("_n"), F.col("_r.repeat").alias("_rep"))
    # Finer partitions of the same user window: no new shuffle, only a sort.
    w_edge = Window.partitionBy(*by_user, "source", "target").orderBy("_pos")
    runs = runs.select("*", (F.row_number().over(w_edge) == 1).alias("_first"))

    i = F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_i")
    expanded = runs.select("*", i)
    diff = F.when(F.col("_rep"), F.lit(0.0)).otherwise(gap_hours(F.col("ftp"), F.col("prev_ftp")))
    return expanded.select(
        *keys, "user_id", "source", "target", "ftp", "rank", diff.alias("diff"),
        (F.col("_pos") + F.col("_i")).cast("int").alias("step"),
        (F.col("_first") & (F.col("_i") == 0)).cast("int").alias("first_on_edge"))


def journey_paths(milestones: DataFrame, keys: Sequence[str] = (), sep: str = " > ") -> DataFrame:
    """``keys + (user_id, path)``: a user's milestone labels in journey order, joined by ``sep``.

    Built per user with a sorted array. Give it one registration row per user
    (its earliest sign-up, as the path reports do): the array then holds at most
    the label catalogue and never grows with the data.
    """
    m = milestones.where(F.col("ftp").isNotNull())
    entry = F.struct(F.col("ftp").alias("t"),
                     (F.col("play_type") != F.lit(REGISTRATION)).alias("r"),
                     F.col("play_type").alias("l"))
    return (m.groupBy(*keys, "user_id")
            .agg(F.array_sort(F.collect_list(entry)).alias("_ms"))
            .select(*keys, "user_id",
                    F.array_join(F.transform("_ms", lambda e: e["l"]), sep).alias("path")))
