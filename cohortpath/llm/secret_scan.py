"""Secrets in texts, found through a trigram index of each block of documents.

Every rule's regular expression is turned into a Boolean query over trigrams. A
block of texts is indexed once: each trigram that some query names gets the list
of texts that hold it. A rule's query is answered by uniting and intersecting
those lists, and its expression runs only on the texts left. A rule without
mandatory trigrams scans all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpath.llm.arrow_text import text_blocks, text_bytes
from cohortpath.llm.text_spans import replace_spans, spans_replaced
from cohortpath.llm.trigram_queries import Query, trigram_query

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Kinds of secrets that every scan reports.
BASE_RULES = (
    Rule("assign", r"(?:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", group=1, least=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Published token formats of common services. Those that begin with a run of any length may begin
# only where the run does, so that each run is read once.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("login_url", r"(?<![a-z0-9+.-])[a-z0-9+.-]+://[^\s/:@]+:[^\s/:@]+@[^\s/]+"),
)
RULES = BASE_RULES + FORMAT_RULES


class BlockIndex:
    """For each trigram of interest, the rows of a block whose lower-cased text holds it."""

    def __init__(self, texts: pa.Array, wanted: np.ndarray):
        data, offsets = text_bytes(texts)
        self.rows = np.arange(len(texts))
        low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
        codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:] if len(low) > 2 else low[:0]
        at = np.flatnonzero(wanted[codes])
        rows = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 3 <= offsets[rows + 1]
        pairs = np.unique(codes[at[inside]].astype(np.int64) << 32 | rows[inside])
        found, starts = np.unique(pairs >> 32, return_index=True)
        lists = np.split(pairs & 0xFFFFFFFF, starts[1:])
        self.postings = dict(zip(found.tolist(), lists))

    def candidates(self, query: Query) -> np.ndarray:
        """Rows that satisfy every clause of the query."""
        left = self.rows
        for clause in query:
            either = []
            for trigrams in clause:
                rows = left
                for code in map(code_of, trigrams):
                    rows = np.intersect1d(rows, self.postings.get(code, rows[:0]), True)
                either.append(rows)
            left = np.unique(np.concatenate(either))
        return left


def code_of(trigram: bytes) -> int:
    return int.from_bytes(trigram, "big")


MASK = "[secret]"


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES,
                 mask: str | None = None) -> DataFrame:
    """Add ``secrets``: kind, start and end (characters, end exclusive) of every match.

    Matches of one kind don't overlap; they are ordered by start, then as the rules
    are listed. All columns are kept, but for an earlier ``secrets``. A null or
    empty text has none. With ``mask``, that stands in ``text`` in place of every secret; this
    takes one Python worker a task, and :func:`mask_secrets` on the result a second one.
    """
    kept = documents.drop("secrets")
    queries = [trigram_query(rule.pattern) for rule in rules]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << 24, dtype=bool)
        wanted[[code_of(t) for query in queries for clause in query for part in clause
                for t in part]] = True
        patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        for batch in text_blocks(batches, "text"):
            column = batch.column("text")
            texts, index = column.to_pylist(), BlockIndex(column, wanted)
            spans: list[list[tuple]] = [[] for _ in texts]
            for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                for row in index.candidates(query).tolist():
                    spans[row] += [(m.start(), order, m.end())
                                   for m in pattern.finditer(texts[row] or "")
                                   if len(m.group(rule.group)) >= rule.least]
            found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(own)]
                     for own in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                       ("end", pa.int32())]))
            if mask is not None:
                masked = [replace_spans(text, [s["start"] for s in own], [s["end"] for s in own], mask)
                          if own else text for text, own in zip(texts, found)]
                batch = batch.set_column(batch.schema.get_field_index("text"), "text",
                                         pa.array(masked, column.type))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)],
                                             [*batch.schema.names, "secrets"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(run, f"{fields}, secrets {SPANS}")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(scanned: DataFrame) -> DataFrame:
    """Per document: counts and digest of the base kinds' spans, and all spans as text."""
    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    base = of(*(r.kind for r in BASE_RULES))
    counts = [F.size(of(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return scanned.select("doc_id", *counts,
                          F.sha2(span_text(base).cast("binary"), 256).alias("base_sha256"),
                          span_text(F.col("secrets")).alias("spans"))


def mask_secrets(scanned: DataFrame, mask: str = MASK) -> DataFrame:
    """Put ``mask`` in place of every secret in ``text``; overlapping ones count as one."""
    return scanned.withColumn("text", spans_replaced(F.col("text"), F.col("secrets"), mask)).drop("secrets")
