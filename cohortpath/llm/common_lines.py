"""Lines that many documents share, such as licences and menus, kept in one of them only.

A line's key is the line without white space (space and the codes 9 to 13) at its
ends, A-Z in lower case. Lines whose key is long and found in many documents are
dropped, except in the document with the largest id that holds the key.

1. Two Bloom filters of equal size take in the keys of every document: the first
   has what was seen once, the second what was seen again. They are filled part by
   part, in segments, and their size follows the number of lines up to a fixed bound.
2. Only keys in the second filter may repeat. These alone are shuffled, as digests
   with their document's id, to be counted exactly and to choose who keeps them.
3. Each document is joined to the digests that it loses, and cut.

Beyond the bound the filters let more lines through to the exact count, which stays
right. A document without an id is left as it is and counts for no line. Rows that
share an id are one document. A null text is one empty line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpath.llm.arrow_text import text_blocks
from cohortpath.llm.grouped_arrow import groups
from cohortpath.session import materialize, materialize_result

BITS_PER_LINE = 8
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 29  # of a filter; the second one is broadcast: 64 MB at most
SEGMENT_BITS = 1 << 23  # of a filter, filled in one task
HELD_DIGESTS = 1 << 20  # gathered before a task passes them on

_DIGEST = 16  # bytes


def line_digests(lines: list[bytes], min_chars: int) -> list[bytes]:
    """A digest of each line's key, or nothing for a key of fewer than ``min_chars`` characters."""
    out = []
    for line in lines:
        key = line.strip().lower()
        long = len(key) >= min_chars and (
            key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars)
        out.append(xxhash.xxh3_128_digest(key) if long else b"")
    return out


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def _places(digests: bytes, bits: int) -> np.ndarray:
    """The two bits of a filter that stand for each digest, a row for each."""
    return np.frombuffer(digests, "<u8").reshape(-1, 2) & np.uint64(bits - 1)


def _partial_filters(batches: Iterator[pa.RecordBatch], bits: int,
                     min_chars: int) -> Iterator[pa.RecordBatch]:
    """Bits set by this task's documents, by segment; a bit set again comes twice."""
    held: list[bytes] = []

    def passed_on() -> pa.RecordBatch:
        places, times = np.unique(_places(b"".join(held), bits), return_counts=True)
        places = np.repeat(places, np.minimum(times, 2))
        segments, starts = np.unique(places // SEGMENT_BITS, return_index=True)
        parts = np.split((places % SEGMENT_BITS).astype(np.uint32), starts[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array(segments.astype(np.int32)),
             pa.array([part.tobytes() for part in parts[:len(segments)]], pa.binary())],
            ["segment", "places"])

    size = 0
    for batch in text_blocks(batches, "text"):
        for text in _texts(batch):
            own = set(line_digests(text.split(b"\n"), min_chars)) - {b""}
            held += own
            size += len(own)
        if size > HELD_DIGESTS:
            yield passed_on()
            held, size = [], 0
    yield passed_on()


def _seen_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a segment's parts into both filters, and return the second."""
    for parts in groups(batches, "segment"):
        once, again = np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
        for part in parts.column("places").to_pylist():
            places, times = np.unique(np.frombuffer(part, np.uint32), return_counts=True)
            again[places] |= once[places] | (times > 1)
            once[places] = True
        yield pa.RecordBatch.from_arrays(
            [parts.column("segment")[:1].combine_chunks(),
             pa.array([np.packbits(again, bitorder="little").tobytes()], pa.binary())],
            ["segment", "again"])


def _suspects(batches: Iterator[pa.RecordBatch], again, bits: int,
              min_chars: int) -> Iterator[pa.RecordBatch]:
    """Each document's digests that the second filter holds."""
    for batch in text_blocks(batches, "text"):
        own = [sorted(set(line_digests(text.split(b"\n"), min_chars)) - {b""})
               for text in _texts(batch)]
        digests = b"".join(map(b"".join, own))
        places = _places(digests, bits)
        hit = (again.value[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1
        found = np.flatnonzero(hit.all(axis=1))
        row = np.repeat(np.arange(len(own)), [len(lines) for lines in own])[found]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)),
             pa.array([digests[k * _DIGEST:(k + 1) * _DIGEST] for k in found.tolist()],
                      pa.binary())], ["doc_id", "line"])


def _cut(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text"):
        texts, n_lines, n_dropped = [], [], []
        for text, dropped in zip(_texts(batch), batch.column("dropped").to_pylist()):
            lines = text.split(b"\n")
            n_lines.append(len(lines))
            if dropped:
                gone = set(dropped)
                lines = [line for line, digest in zip(lines, line_digests(lines, min_chars))
                         if digest not in gone]
                text = b"\n".join(lines)
            n_dropped.append(n_lines[-1] - len(lines))
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
             pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            ["doc_id", "text", "n_lines", "n_dropped"])


def lines_seen_again(docs: DataFrame, min_chars: int) -> tuple[np.ndarray, int]:
    """The filter of keys that may be in several documents, as bytes, and its number of bits."""
    ends = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    n_lines = docs.agg(F.sum(ends + 1)).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_LINE * n_lines).bit_length()))
    parts = docs.select("text").mapInArrow(
        partial(_partial_filters, bits=bits, min_chars=min_chars), "segment int, places binary")
    merged = (parts.repartition("segment").sortWithinPartitions("segment")
              .mapInArrow(_seen_again, "segment int, again binary"))
    again = np.zeros(bits // 8, np.uint8)
    for segment, content in merged.toLocalIterator():
        at = segment * SEGMENT_BITS // 8
        again[at:at + SEGMENT_BITS // 8] = np.frombuffer(content, np.uint8)[:len(again)]
    return again, bits


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Documents (doc_id, text) without the lines that ``min_documents`` or more hold.

    Adds ``n_lines``, the lines before dropping, and ``n_dropped``. Shorter keys than
    ``min_chars`` characters stay. Other columns are left out.
    """
    if min_documents < 2:
        raise ValueError("a common line is in two documents at least")
    docs = docs.select("doc_id", "text")
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()

    def dropped() -> DataFrame:
        named = docs.where("doc_id is not null")
        content, bits = lines_seen_again(named, min_chars)
        again = spark.sparkContext.broadcast(content)
        suspects = materialize(named.mapInArrow(
            partial(_suspects, again=again, bits=bits, min_chars=min_chars),
            f"doc_id {id_type}, line binary"), "suspected-lines")
        common = materialize(
            suspects.distinct().groupBy("line")
            .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
            .where(F.col("documents") >= min_documents).select("line", "keeper"), "common-lines")
        return (suspects.join(common, "line").where("doc_id <> keeper")
                .groupBy("doc_id").agg(F.collect_set("line").alias("dropped")))

    lost = materialize_result(spark, dropped, "dropped-lines")
    # The same join at every size: documents are dealt by id, never the lost lines to all tasks.
    return docs.join(lost.hint("merge"), "doc_id", "left").mapInArrow(
        partial(_cut, min_chars=min_chars),
        f"doc_id {id_type}, text string, n_lines long, n_dropped long")
