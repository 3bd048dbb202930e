"""Replacing many spans of a text at once."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: str, starts: list[int], ends: list[int], mask: str) -> str:
    """``text`` with ``mask`` in place of each span, given by start. One that begins inside an
    earlier span is taken out with it. The text is cut once, whatever the number of spans."""
    parts, upto = [], 0
    for start, end in zip(starts, ends):
        if start >= upto:
            parts += [text[upto:start], mask]
        upto = max(upto, end)
    return "".join([*parts, text[upto:]])


def spans_replaced(text: Column, spans: Column, mask: str = "") -> Column:
    """The column ``text`` with its ``spans``, an array of (start, end) by start, replaced by ``mask``.

    Spans count characters, their end exclusive. Texts that are null or have no spans stay as they are.
    """
    @F.pandas_udf("string")
    def replaced(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([replace_spans(t, a.tolist(), b.tolist(), mask)
                          for t, a, b in zip(texts, starts, ends)], dtype=object)

    able = text.isNotNull() & (F.size(spans) > 0)
    none = F.array().cast("array<bigint>")
    places = [F.when(able, spans[end].cast("array<bigint>")).otherwise(none) for end in ("start", "end")]
    return F.when(able, replaced(F.when(able, text).otherwise(""), *places)).otherwise(text)
