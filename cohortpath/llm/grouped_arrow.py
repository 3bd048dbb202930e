"""Groups of rows inside Python tasks, with large groups split into cells of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_cells(df: DataFrame, key: str, member: str, size: str | None,
               limit: int) -> DataFrame:
    """Deal the rows of each group to cells so that every two rows of a group meet in one.

    Groups of one row are left out. ``member`` tells the rows of a group apart and
    fixes where each is dealt, also when a lost task runs again. ``size`` names a
    column with each row's size (None: 1 each). A group of total size up to ``limit`` is one cell. A larger
    one is split into blocks of about half ``limit``, and each pair of blocks is
    a cell: however large the group, a task holds only about ``limit`` at a time.
    Adds the column ``cell``; pass the rows through :func:`by_cell` to work on them.
    """
    weight = F.lit(1) if size is None else F.col(size)
    sizes = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), F.sum(weight).alias("_size"))
             .where("_rows > 1")
             .select(key, F.when(F.col("_size") <= limit, 1)
                     .otherwise(F.ceil(F.col("_size") * 2 / limit)).cast("int").alias("_blocks")))
    block = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.struct(
        F.least(F.col("_block"), other).alias("i"), F.greatest(F.col("_block"), other).alias("j")))
    return (df.join(sizes, key).withColumn("_block", block)
            .withColumn("_cell", F.explode(cells))
            .withColumn("cell", F.xxhash64(key, "_cell.i", "_cell.j"))
            .drop("_blocks", "_block", "_cell"))


def by_cell(df: DataFrame) -> DataFrame:
    """The rows of each cell one after another in one partition."""
    return df.repartition("cell").sortWithinPartitions("cell")


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, an integer column by which the batches are sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), batch.num_rows]
        if held and held[-1].column(key)[0].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, stop in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(start, stop - start))
            if stop < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
