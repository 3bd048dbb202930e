"""Packing of token sequences into windows, next to lexically related documents.

Documents are taken in shards of bounded size. Each shard gets an inverted index of
its token ids with BM25 weights. A window starts with a seed document; the index
returns the unused documents nearest to it, which fill the window one after another.
The one that no longer fits is cut and goes on as the seed of the next window, so
only the last window of a shard has room left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpath.llm.arrow_text import text_blocks
from cohortpath.llm.tokenizer_json import piece_memo

WINDOW_TOKENS = 2048
SHARD_BYTES = 8 << 20  # text bytes in a shard
ENCODED_BYTES = 1 << 20  # text bytes encoded at once
QUERY_TERMS = 24  # the seed's terms by weight that are looked up
_K1, _B = 1.2, 0.75  # customary BM25 parameters
_PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
           "offset long, ids binary")


class ShardIndex:
    """An inverted index over the documents of a shard, as token ids end to end."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.size = len(lengths)
        owner = np.repeat(np.arange(self.size, dtype=np.uint64), lengths)
        pairs, counts = np.unique(owner << np.uint64(32) | ids, return_counts=True)
        docs, terms = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF))
        terms = terms.astype(np.int64)
        holders = np.bincount(terms)
        rarity = np.log1p((self.size - holders + 0.5) / (holders + 0.5))
        norm = _K1 * (1 - _B + _B * lengths / max(lengths.mean(), 1))
        weights = rarity[terms] * counts * (_K1 + 1) / (counts + norm[docs])
        self._own = np.searchsorted(docs, np.arange(self.size + 1))
        self._terms, self._weights = terms, weights
        by_term = np.argsort(terms, kind="stable")
        self._docs, self._scores = docs[by_term], weights[by_term]
        self._lists = np.concatenate([[0], np.cumsum(holders)])

    def scores(self, seed: int) -> np.ndarray:
        """The BM25 score of every document for the seed's heaviest terms."""
        own = slice(self._own[seed], self._own[seed + 1])
        terms, weights = self._terms[own], self._weights[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(weights, -QUERY_TERMS)[-QUERY_TERMS:]]
        lists = [slice(self._lists[t], self._lists[t + 1]) for t in terms]
        return np.bincount(np.concatenate([self._docs[x] for x in lists]),
                           np.concatenate([self._scores[x] for x in lists]), self.size)


def pack_shard(index: ShardIndex, lengths: list[int],
               window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces of the shard's documents: document, start, length, window number, offset."""
    pieces, used, following = [], np.zeros(len(lengths), dtype=bool), iter(range(len(lengths)))
    number, offset, near = 0, 0, None
    for _ in lengths:
        doc = -1
        if near is not None:
            near[used] = 0
            doc = int(near.argmax())
        if doc < 0 or near[doc] <= 0:  # nothing related is left: go on in order
            doc = next(i for i in following if not used[i])
        used[doc] = True
        start, length = 0, lengths[doc]
        if not offset:
            near = None
        while start < length:
            size = min(length - start, window - offset)
            pieces.append((doc, start, size, number, offset))
            start, offset = start + size, offset + size
            if offset == window:
                number, offset, near = number + 1, 0, None
        if offset and near is None:
            near = index.scores(doc)
    return pieces


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int,
                   window: int = WINDOW_TOKENS) -> DataFrame:
    """Encode every text, add ``end_id`` and pack all ids into windows of ``window`` ids.

    ``tokenizer`` is the content of a tokenizers JSON file. Returns a row per piece:
    doc_id, start (ids of its document before it), length, doc_tokens, sequence_id,
    offset (in that sequence, without gaps) and ids (4-byte little-endian). Each id
    is in exactly one piece. A null or empty text has its end id alone; repeated
    rows are packed as often as they occur, and other columns are left out.
    """
    content = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, dtype = piece_memo(content.value)
        first = TaskContext.get().partitionId() << 33
        for batch in text_blocks(batches, "text", SHARD_BYTES):
            encoded = [memo.encode(part.column("text")) for part in text_blocks([batch], "text", ENCODED_BYTES)]
            lengths = np.concatenate([np.diff(starts) + 1 for _, starts in encoded])
            ids = np.concatenate([np.insert(own, starts[1:], dtype(end_id)) for own, starts in encoded]).astype("<u4")
            del encoded
            pieces = pack_shard(ShardIndex(ids, lengths), lengths.tolist(), window)
            doc, start, size, number, offset = np.array(pieces, dtype=np.int64).T
            begins = (np.cumsum(lengths) - lengths)[doc] + start
            data = ids.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(size),
                 pa.array(lengths[doc]), pa.array(first + number), pa.array(offset),
                 pa.array([data[4 * a:4 * b] for a, b in zip(begins, begins + size)],
                          pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            first += int(number.max()) + 1

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with ids_crc32, the CRC-32 of their 4-byte ids, in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
