"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact checks.

A document's set is its distinct runs of five words (lower-cased A-Z; a shorter
text is one run of all its words). Two documents are linked when their sets'
Jaccard similarity reaches the threshold, and linked documents form components.

1. Documents with equal sets become one node, so exact copies cost nothing more.
2. Each node gets a MinHash signature. Nodes that agree on a whole band of it
   meet in a bucket. There, signatures are compared batch by batch, and a pair is
   dropped once the posterior probability that it reaches the threshold falls
   below ``MISS``. Each bucket returns only a spanning forest of the pairs left.
3. The components of those forests are families: no link can leave one. Within
   a family the full sets are compared exactly, again returning a spanning
   forest, whose components are the result.

Large buckets and families are split into pairs of blocks, so a task never holds
more than a bounded part of one, and no step writes all pairs of a group. At any
threshold, a true link shares no band with a probability below 1e-6.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpath.llm.arrow_text import text_blocks, text_bytes
from cohortpath.llm.components import connected_components
from cohortpath.llm.grouped_arrow import by_cell, groups, pair_cells
from cohortpath.llm.word_hashes import mix, random_words, shingle_hashes, word_hashes, word_spans
from cohortpath.session import materialize

WIDTH = 5  # words in a shingle
VALUES = 180  # in a signature
# Values in a band, by the least percentage they are laid out for: both
# (1 - 0.85 ** 6) ** 30 and (1 - 0.8 ** 5) ** 36 are below 1e-6.
BAND_ROWS = {85: 6, 80: 5}
BATCH = 36  # signature values compared at a time
MISS = 1e-6  # chance taken, per look, of dropping a pair that reaches the threshold
CELL_NODES = 8_000  # nodes of a bucket held at once
CELL_SHINGLES = 4_000_000  # shingles of a family held at once


def text_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, with each text's offsets."""
    data, offsets = text_bytes(column)
    starts, ends, counts = word_spans(data, offsets)
    hashes, at = shingle_hashes(word_hashes(data, starts, ends), counts, WIDTH)
    sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([*sets, hashes[:0]]), np.concatenate([[0], np.cumsum(lengths)])


def _binary(values: np.ndarray) -> pa.Array:
    """Each row of a 2-d array as one binary value."""
    width = values.shape[1] * values.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(values), [None, pa.py_buffer(np.ascontiguousarray(values))]
    ).cast(pa.binary())


def _matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), -1)


def _signatures(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    factors, n_bands = random_words(3, VALUES), VALUES // rows
    for batch in text_blocks(batches, "text", 1 << 20):
        hashes, at = text_shingles(batch.column("text"))
        n, full = np.diff(at), np.flatnonzero(np.diff(at))
        least = np.zeros((len(n), VALUES), dtype=np.uint32)
        node = np.zeros((len(n), 2), dtype=np.uint64)
        if len(full):
            for k, factor in enumerate(factors):
                values = ((hashes * factor) >> np.uint64(32)).astype(np.uint32)
                least[full, k] = np.minimum.reduceat(values, at[full])
            for k in range(2):
                node[full, k] = np.add.reduceat(mix(hashes + factors[k]), at[full])
        weights = random_words(4, rows)
        bands = mix((least.reshape(len(n), n_bands, rows) * weights).sum(axis=2, dtype=np.uint64)
                    + np.arange(n_bands, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_id"), pa.array(n), _binary(node),
            pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * n_bands,
                                     bands.ravel().view(np.int64)),
            _binary(least.astype(np.uint16)),
        ], ["doc_id", "text_id", "n_shingles", "node", "bands", "signature"])


def least_matches(threshold: float) -> list[int]:
    """Per batch, the fewest equal signature values at which a pair is kept.

    With a uniform prior, the chance that a pair with m of n values equal reaches
    the threshold is that of at most m successes in n + 1 draws at the threshold.
    """
    kept = []
    for n in range(BATCH, VALUES + 1, BATCH):
        below, m = 0.0, -1
        while below < MISS:
            m += 1
            below += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        kept.append(m)
    return kept


def _forest(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of the graph in which ``near(i, others)`` tells the neighbours of i."""
    edges, rest = [], np.arange(n)
    while len(rest) > 1:
        front, rest = [int(rest[0])], rest[1:]
        while front and len(rest):
            at = front.pop()
            found = near(at, rest)
            edges += [(at, int(x)) for x in rest[found]]
            front += rest[found].tolist()
            rest = rest[~found]
    return edges


def _edge_batch(nodes: pa.ChunkedArray, edges: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*edges)
    return pa.RecordBatch.from_arrays(
        [pa.array([nodes[i].as_py() for i in side], pa.binary()) for side in (a, b)], ["a", "b"])


def _bucket_edges(threshold: float) -> Callable:
    """Spanning forests of the pairs that the Bayesian test keeps, bucket by bucket."""
    fewest = least_matches(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, "cell"):
            signatures = _matrix(rows["signature"], np.uint16)

            def near(at: int, others: np.ndarray) -> np.ndarray:
                left, equal = np.arange(len(others)), np.zeros(len(others), dtype=np.int64)
                for k, least in enumerate(fewest):
                    part = slice(k * BATCH, (k + 1) * BATCH)
                    equal[left] += (signatures[others[left], part] == signatures[at, part]).sum(1)
                    left = left[equal[left] >= least]
                found = np.zeros(len(others), dtype=bool)
                found[left] = True
                return found

            if edges := _forest(len(signatures), near):
                yield _edge_batch(rows["node"], edges)

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text", 1 << 20):
        hashes, at = text_shingles(batch.column("text"))
        sets = [hashes[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("family"), pa.array(np.diff(at)),
             pa.array(sets, pa.binary())], ["node", "family", "n_shingles", "shingles"])


def _family_edges(percent: int) -> Callable:
    """Spanning forests of the exact links, family by family."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, "cell"):
            sizes = rows["n_shingles"].to_numpy()
            at = np.concatenate([[0], np.cumsum(sizes)])
            values, ids = np.unique(
                np.frombuffer(b"".join(rows["shingles"].to_pylist()), np.uint64),
                return_inverse=True)
            marked = np.zeros(len(values), dtype=bool)

            def near(i: int, others: np.ndarray) -> np.ndarray:
                found = np.zeros(len(others), dtype=bool)
                able = np.flatnonzero(100 * np.minimum(sizes[others], sizes[i])
                                      >= percent * np.maximum(sizes[others], sizes[i]))
                own = ids[at[i]:at[i + 1]]
                marked[own] = True
                for k in able:
                    j = others[k]
                    both = int(np.count_nonzero(marked[ids[at[j]:at[j + 1]]]))
                    found[k] = 100 * both >= percent * (sizes[i] + sizes[j] - both)
                marked[own] = False
                return found

            if edges := _forest(len(sizes), near):
                yield _edge_batch(rows["node"], edges)

    return run


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (its component's least doc_id), kept.

    Documents are linked when 100 * shared shingles >= ``percent`` * shingles of
    both; ``percent`` is 80 or more. Returns one row per input row, whatever other
    columns the input has. A text that is null or has no words has no shingles and
    is its own component. Repeated rows share a component. A row without doc_id
    keeps a null doc_id; it links others but never names a component, unless no
    member has an id: then component_id is null. ``kept`` is true for the document
    that names its component, and for a row whose component_id is null.
    """
    if not min(BAND_ROWS) <= percent <= 100:
        raise ValueError("the bands are laid out for a similarity of 80 percent or more")
    rows = next(rows for least, rows in BAND_ROWS.items() if percent >= least)
    texts = documents.select(F.col("doc_id").cast("long"), "text",
                             F.xxhash64("text").alias("text_id"))
    signed = materialize(
        texts.mapInArrow(partial(_signatures, rows=rows),
                         "doc_id long, text_id long, n_shingles long, node binary, "
                         "bands array<long>, signature binary"), "signatures")
    filled = signed.where("n_shingles > 0")
    nodes = filled.groupBy("node").agg(F.min("doc_id").alias("first"))
    one_each = filled.dropDuplicates(["node"])
    in_buckets = one_each.select("node", F.explode("bands").alias("band"))
    shared = pair_cells(in_buckets, "band", "node", None, CELL_NODES).select("node", "cell")
    likely = by_cell(shared.join(one_each.select("node", "signature"), "node")).mapInArrow(
        _bucket_edges(percent / 100), "a binary, b binary")
    families = materialize(
        connected_components(likely).withColumnRenamed("component", "family"), "families")
    holder = F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")
    chosen = (filled.join(families, "node").groupBy("node", "family")
              .agg(F.min(holder).alias("row"))
              .select("node", "family", F.col("row.doc_id").alias("id"), "row.text_id"))
    held = (texts.join(chosen, "text_id").where(F.col("doc_id").eqNullSafe(F.col("id")))
            .select("node", "family", "text"))
    sets = held.mapInArrow(
        _sets, "node binary, family binary, n_shingles long, shingles binary"
    ).dropDuplicates(["node"])
    exact = by_cell(pair_cells(sets, "family", "node", "n_shingles", CELL_SHINGLES)).mapInArrow(
        _family_edges(percent), "a binary, b binary")
    components = connected_components(exact)
    named = nodes.join(components, "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    result = signed.join(named.join(least, "component").select("node", "component_id"),
                         "node", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (result.select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"),
                                           F.col("component_id").isNull())))
