"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to whole numbers. For a block of rows, bit b of component d
of all rows is one bitmap, a slice. A query's scores are sums of slices, shifted by
the query's own bits, so they are computed by adding bitmaps: three of equal weight
become a sum and a carry. The scores come out as slices too. The best rows are
selected from the most significant slice downward, and rows that are still equal at
the end are tied exactly and settled by id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 64
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 1_024


def packed(bits: np.ndarray) -> np.ndarray:
    """Bitmaps of the last axis, as 64-bit words."""
    short = -bits.shape[-1] % 64
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, short)])
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def unpacked(bitmap: np.ndarray, rows: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little", count=rows))


def count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


class SlicedBlock:
    """The slices of a block of rows, a 2-d array of whole numbers."""

    def __init__(self, values: np.ndarray):
        self.rows = len(values)
        self.low = int(values.min(initial=0))
        above = (values - self.low).T
        self.bits = max(1, int(above.max(initial=0)).bit_length())
        slices = packed(np.stack([above >> b & 1 for b in range(self.bits)], 1).astype(np.uint8))
        # A negative factor adds the complement, which turns the order round in the same way.
        self.slices = {1: slices, -1: ~slices}

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of all rows' scores, lowest first, up to a constant of the query."""
        size = np.abs(query)
        weights: list[list[np.ndarray]] = [
            [] for _ in range(int(size.max(initial=0)).bit_length() + self.bits)]
        for a in range(int(size.max(initial=0)).bit_length()):
            for sign in (1, -1):
                chosen = np.flatnonzero((size >> a & 1 == 1) & (np.sign(query) == sign))
                for b in range(self.bits if len(chosen) else 0):
                    weights[a + b].append(self.slices[sign][chosen, b])
        out, carries = [], []
        while weights or carries:
            maps = np.concatenate([*(weights.pop(0) if weights else []), *carries]
                                  or [np.zeros((1, self.slices[1].shape[-1]), np.uint64)])
            carries = []
            while len(maps) > 1:
                third = len(maps) // 3
                if third:
                    a, b, c = maps[:third], maps[third:2 * third], maps[2 * third:3 * third]
                    odd = a ^ b
                    carries.append(a & b | odd & c)
                    maps = np.concatenate([odd ^ c, maps[3 * third:]])
                else:
                    carries.append(maps[:1] & maps[1:])
                    maps = maps[:1] ^ maps[1:]
            out.append(maps[0])
        return out

    def best(self, query: np.ndarray, k: int, able: np.ndarray) -> np.ndarray:
        """The ``k`` rows of the bitmap ``able`` with the highest scores, ties to the first."""
        sure, open_rows = np.zeros_like(able), able
        for bitmap in reversed(self.scores(query)):
            higher = sure | open_rows & bitmap
            if count(higher) > k:
                open_rows = open_rows & bitmap
            else:
                sure, open_rows = higher, open_rows & ~bitmap
        tied = unpacked(open_rows, self.rows)
        return np.concatenate([unpacked(sure, self.rows), tied[:k - count(sure)]])


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and values: floor(scale * x) of every component.

    Leaves out vectors that are null or empty or have a null or non-finite component,
    and rows without vec_id.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    finite = F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.where("vec_id is not null and size(embedding) > 0").where(finite)
            .select(F.col("vec_id").cast("long"), whole.alias("values")))


def top_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query its ``k`` rows with the highest inner product, ties to smaller vec_id.

    Both tables have vec_id and values, as :func:`quantised` gives them; a vector that
    is shorter than others counts as filled up with 0. A row isn't compared with the
    query of the same vec_id. Returns query_id, rank (from 1), vec_id and score.
    Blocks of queries meet blocks of rows, so a task's memory has a fixed bound.
    """
    row_blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    query_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    place = F.xxhash64("vec_id")
    rows = vectors.withColumn("r", F.pmod(place, F.lit(row_blocks))).withColumn(
        "q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1))))
    asked = queries.withColumn("q", F.pmod(place, F.lit(query_blocks))).withColumn(
        "r", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1))))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            left = left.sort_by("vec_id")
            lists = [t["values"].to_pylist() for t in (left, right)]
            width = max(max(map(len, part)) for part in lists)
            values, queries = (np.array([v + [0] * (width - len(v)) for v in part], np.int64)
                               for part in lists)
            ids, block = left["vec_id"].to_numpy(), SlicedBlock(values)
            everything = packed(np.ones(len(ids), np.uint8))
            for query_id, query in zip(right["vec_id"].to_pylist(), queries):
                able, own = everything, np.flatnonzero(ids == query_id)
                if len(own):
                    able = everything & packed((ids != query_id).astype(np.uint8))
                best = block.best(query, k, able)
                found.append((np.full(len(best), query_id), ids[best], values[best] @ query))
        columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * 3
        return pa.table([np.concatenate(c) for c in columns], ["query_id", "vec_id", "score"])

    near = (rows.groupBy("r", "q").cogroup(asked.groupBy("r", "q"))
            .applyInArrow(run, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
