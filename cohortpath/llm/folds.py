"""Which documents a model learns from, and which are held out to test it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS, HELD_OUT = 4, 2


def fold(doc_id: str = "doc_id") -> Column:
    """0 to 3, by the CRC-32 of the id's decimal text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training. One without an id always is."""
    return F.coalesce(fold(doc_id) == HELD_OUT, F.lit(True))
