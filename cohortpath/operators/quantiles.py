"""Exact quantiles per group, computed without holding a group in one task.

Spark's ``median``/``percentile`` aggregate keeps every distinct value of a
group in one hash map on one task. A flow edge can hold a third of all steps, so
that map would grow with the data. This operator finds the order statistics by
distributed selection instead:

1. Each value is put in a monotone bucket: sign and ``floor(log2|v| * 256)``, so
   a bucket spans a relative width of 2^(1/256) (about 0.27%). A group's
   occupied buckets are bounded by 256 per doubling of its value range, not by
   its size: hours from a microsecond to ten years span about 37 doublings, so
   at most about 9,500 buckets per sign.
2. Counting per (group, bucket) is a partially aggregated ``groupBy``; a window
   over each group's few buckets gives cumulative counts, which tell which bucket
   holds each wanted rank and the rank's offset inside it.
3. Only the rows of these target buckets are read again (an equi-join with the
   small target list), collapsed to distinct (value, count) pairs before they are
   shuffled, and a running sum over each bucket's distinct values picks the value
   at each offset. That window sorts with spill, not in memory.

Both passes come from the same input plan, so Spark reuses its shuffles. The target
list is used in one place only: a second use would count the buckets again, as Spark
adds different null filters to each.
Interpolation follows the usual definition: position ``q * (n - 1)`` counting
from 0 in ascending order, linear between the two neighbouring order
statistics; at a half position the result is the mean of the two values,
``(lo + hi) / 2``, which is what an exact median of an even count means.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_OCTAVE = 256
# Larger than |floor(log2 |v|) * 256| for every finite double, so the sign of the
# bucket id equals the sign of the value.
_BUCKET_OFFSET = 300_000


def value_bucket(v: Column) -> Column:
    """Monotone non-decreasing bucket id of a double: 0 for 0, signed magnitude otherwise."""
    mag = F.floor(F.log2(F.abs(v)) * F.lit(float(_BUCKETS_PER_OCTAVE))).cast("long") \
        + F.lit(_BUCKET_OFFSET)
    return F.when(v == 0, F.lit(0).cast("long")).otherwise(F.signum(v).cast("long") * mag)


def _positions(q: float) -> tuple[Column, Column, Column]:
    """0-based lower and upper rank and the fraction between them, for ``n`` in column ``_n``."""
    pos = F.lit(float(q)) * (F.col("_n") - F.lit(1)).cast("double")
    lo = F.floor(pos).cast("long")
    hi = F.ceil(pos).cast("long")
    return lo, hi, pos - lo.cast("double")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Mapping[str, float],
                    sums: Mapping[str, Column] | None = None,
                    few_groups: bool = False) -> DataFrame:
    """``keys + (n, <name> for each prob, <name> for each sum)``: exact quantiles per group.

    Nulls are ignored; ``n`` counts the non-null values. Groups with no
    non-null value give no row. Group keys are compared with ``=``, so they should
    not be null: a group with a null key gives no row. ``sums`` are additive per-row
    columns (over rows with a value) that ride along in the first pass and come back
    summed per group. ``few_groups`` says that the groups stay few however much data
    there is; the target list is then broadcast, so no row is shuffled to meet it.
    """
    sums = dict(sums or {})
    keys = list(keys)
    for name, q in probs.items():
        if not 0.0 <= q <= 1.0 or math.isnan(q):
            raise ValueError(f"probability of {name} must be in [0, 1], got {q}")

    extra = [col.alias(f"_s_{name}") for name, col in sums.items()]
    v = F.col(value).cast("double")
    vals = df.where(v.isNotNull()).select(*keys, v.alias("_v"), value_bucket(v).alias("_b"), *extra)

    # Pass 1: bucket histogram and cumulative counts per group.
    hist = vals.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_c"), *[F.sum(f"_s_{name}").alias(f"_s_{name}") for name in sums])
    w_group = Window.partitionBy(*keys)
    w_run = (Window.partitionBy(*keys).orderBy("_b")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.sum("_c").over(w_run)
    hist = hist.select(*keys, "_b", (end - F.col("_c")).alias("_start"), end.alias("_end"),
                       F.sum("_c").over(w_group).alias("_n"),
                       *[F.sum(f"_s_{name}").over(w_group).alias(f"_s_{name}") for name in sums])

    wanted = []
    for q in probs.values():
        lo, hi, _ = _positions(q)
        wanted += [lo, hi]
    carried = [f"_s_{name}" for name in sums]
    # One row per (group, target bucket) with the ranks wanted inside it and
    # their offsets: at most two rows per group and probability.
    targets = (hist.select(*keys, "_b", "_n", "_start", "_end", *carried,
                           F.explode(F.array_distinct(F.array(*wanted))).alias("_r"))
               .where((F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_end")))
               .groupBy(*keys, "_b")
               .agg(F.first("_n").alias("_n"), *[F.first(c).alias(c) for c in carried],
                    F.collect_list(F.struct(F.col("_r").alias("r"),
                                            (F.col("_r") - F.col("_start")).alias("off")))
                    .alias("_want")))

    # Pass 2: only the rows of target buckets, collapsed to distinct values with
    # counts, then ranked inside their bucket by a running sum.
    cand = vals.select(*keys, "_b", "_v").join(
        F.broadcast(targets) if few_groups else targets, [*keys, "_b"])
    # ``_n``, the sums and ``_want`` depend on (group, bucket) alone; as grouping
    # keys they ride along in a plain hash aggregate.
    counts = cand.groupBy(*keys, "_b", "_v", "_n", *carried, "_want").agg(
        F.count(F.lit(1)).alias("_vc"))
    w_val = (Window.partitionBy(*keys, "_b").orderBy("_v")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    vend = F.sum("_vc").over(w_val)
    ranked = counts.select(*keys, "_v", "_n", *carried, "_want",
                           (vend - F.col("_vc")).alias("_vstart"), vend.alias("_vend"))
    picked = (ranked.select(*keys, "_v", "_n", *carried, "_vstart", "_vend",
                            F.explode("_want").alias("_w"))
              .where((F.col("_w.off") >= F.col("_vstart")) & (F.col("_w.off") < F.col("_vend")))
              .select(*keys, "_n", *carried, F.col("_w.r").alias("_r"), "_v"))

    # One small map rank -> value per group (at most two entries per probability).
    per_group = picked.groupBy(*keys).agg(
        F.first("_n").alias("_n"), *[F.first(c).alias(c) for c in carried],
        F.map_from_entries(F.collect_list(F.struct("_r", "_v"))).alias("_m"))
    outs = []
    for name, q in probs.items():
        lo, hi, frac = _positions(q)
        v_lo = F.element_at("_m", lo)
        v_hi = F.element_at("_m", hi)
        if q * 2 == 1.0:
            # Half positions give the mean of the two middle values.
            val = F.when(lo == hi, v_lo).otherwise((v_lo + v_hi) / F.lit(2.0))
        else:
            val = F.when(lo == hi, v_lo).otherwise(v_lo + (v_hi - v_lo) * frac)
        outs.append(val.alias(name))
    outs += [F.col(f"_s_{name}").alias(name) for name in sums]
    return per_group.select(*keys, F.col("_n").alias("n"), *outs)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """``keys + (n, name)``: exact median per group (mean of the two middle values)."""
    return exact_quantiles(df, keys, value, {name: 0.5})
