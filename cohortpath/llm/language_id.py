"""Language identification with hyperdimensional profiles.

Every letter has a pseudo-random vector of +1 and -1. The vectors of three letters
in a row, each permuted by its place, are multiplied to bind them into the vector
of that n-gram; the n-gram vectors of a text are added up to bundle them. A
language's prototype bundles all its labelled texts, and a text belongs to the
language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cohortpath.llm.arrow_text import text_blocks
from cohortpath.llm.letters import letter_codes, lower_letters
from cohortpath.llm.word_hashes import mix

DIMENSIONS = 1024
UNDETERMINED = "und"
_GRAMS = 8192  # n-gram vectors held at once
_TABLE = 1 << 22  # entries of a lookup table that replaces sorting
_BLOCK = 1 << 20


def _letter_bits(letters: np.ndarray) -> np.ndarray:
    """64-bit words that hold each letter's vector, a bit for each dimension."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    return mix(letters[:, None] * np.uint64(DIMENSIONS) + words + np.uint64(1 << 40))


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """The +1/-1 vector of each n-gram: its letters' vectors, permuted by place and bound."""
    bound = np.zeros((len(grams), DIMENSIONS // 64), dtype=np.uint64)
    for place in range(3):
        letters, at = np.unique(grams >> np.uint64(21 * place) & np.uint64((1 << 21) - 1),
                                return_inverse=True)
        bound ^= np.roll(_letter_bits(letters), place, axis=1)[at]
    bits = np.unpackbits(bound.view(np.uint8), axis=1)
    return 1 - 2 * bits.astype(np.float32)


def _numbered(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values``, all under ``size``, and each value's place among them."""
    if size > _TABLE:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(size, dtype=bool)
    seen[values] = True
    distinct = np.flatnonzero(seen)
    places = np.zeros(size, dtype=np.int64)
    places[distinct] = np.arange(len(distinct))
    return distinct, places[values]


def bundles(texts: list[str], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram vectors of each group of texts, added up, and whether a text has a letter.

    ``groups`` has the number of each text's group, from 0 without gaps.
    """
    codes, owner = letter_codes(texts, lower_letters())
    filled = np.bincount(owner[codes > 0], minlength=len(texts)) > 0
    letters, codes = _numbered(codes, int(codes.max(initial=0)) + 1)
    n = len(letters)
    grams = (codes[:-2] * n + codes[1:-1]) * n + codes[2:]
    inside = (owner[:-2] == owner[2:]) & (letters[codes[1:-1]] > 0)
    distinct, at = _numbered(grams[inside], n ** 3)
    group = groups[owner[:-2][inside]]
    size = int(groups.max(initial=-1)) + 1
    spelled = [letters[distinct // n ** k % n].astype(np.uint64) << np.uint64(21 * k)
               for k in range(3)]
    distinct = spelled[0] | spelled[1] | spelled[2]
    out = np.zeros((size, DIMENSIONS), dtype=np.float32)
    for low in range(0, len(distinct), _GRAMS):
        part = distinct[low:low + _GRAMS]
        own = (at >= low) & (at < low + _GRAMS) if len(distinct) > _GRAMS else slice(None)
        counts = np.bincount(group[own] * len(part) + at[own] - low, minlength=size * len(part))
        out += counts.reshape(size, -1).astype(np.float32) @ gram_vectors(part)
    return out, filled


@dataclass(frozen=True)
class Prototypes:
    """A unit vector for each learned language."""

    languages: list[str]
    vectors: np.ndarray


def learn_prototypes(labelled: DataFrame) -> Prototypes:
    """Bundle all texts of each language in ``labelled`` (columns text, lang).

    Rows without text or lang are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in text_blocks(batches, "text", _BLOCK):
            langs = batch.column("lang").dictionary_encode()
            vectors, _ = bundles(batch.column("text").to_pylist(), langs.indices.to_numpy())
            for lang, vector in zip(langs.dictionary.to_pylist(), vectors):
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        for lang, values in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()),
                 pa.array(values)], ["lang", "dimension", "value"])

    rows = (labelled.select("text", "lang").dropna()
            .mapInArrow(run, "lang string, dimension int, value double")
            .groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("dimension", "value")))
                                 .alias("v"))
            .select("lang", "v.value").orderBy("lang").collect())  # a row per language
    vectors = np.array([r.value for r in rows], dtype=np.float32).reshape(-1, DIMENSIONS)
    return Prototypes([r.lang for r in rows],
                      vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def identify_languages(documents: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add lang_pred (a learned language) and score (the cosine, 0 if negative).

    A text that is null or has no letter gets ``und`` and 0. If no language was
    learned, texts with letters get null and 0. All columns of ``documents`` are
    kept, but for an earlier lang_pred or score.
    """
    kept = documents.drop("lang_pred", "score")
    names = np.array([*prototypes.languages, None, UNDETERMINED], dtype=object)
    matrix = prototypes.vectors.T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", _BLOCK):
            vectors, filled = bundles([t or "" for t in batch.column("text").to_pylist()],
                                      np.arange(batch.num_rows))
            norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            cosines = np.hstack([vectors @ matrix / norms, np.full((len(norms), 2), -2)])
            best = np.where(filled, cosines.argmax(1), len(names) - 1)
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score)],
                [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, StructType(
        [*kept.schema.fields, StructField("lang_pred", StringType()),
         StructField("score", DoubleType())]))

