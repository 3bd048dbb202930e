"""Toxicity scores from two class-conditional Kneser-Ney letter models.

One model is learned from texts labelled toxic, one from the ordinary ones. Each
predicts a letter from the four before it, from its own class's counts. What they
leave to unseen letters is shared out by backoff counts that both classes have in
common, so expressions that are rare in both speak for neither. A text's score
grows with the difference of its two log-likelihoods, normalised by its length, and
with that of its few most telling words, so an insult isn't lost in a long text.

Letters count as a-z without accents, one more for all other letters and a gap
between words, so a model has at most 28 ** 5 entries, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from cohortpath.llm.arrow_text import text_blocks
from cohortpath.llm.folds import fold, held_out
from cohortpath.llm.letters import basic_letters, letter_codes

SYMBOLS, ORDER = 28, 5
DISCOUNT = 0.9
TELLING = 3  # words of a text, by their own likelihood ratio, that count by themselves
CALIBRATION_FOLD = 3
CALIBRATION_ROWS = 20_000  # labelled documents that the final logistic curve is fitted on
TOXIC_FROM = 0.3
_BLOCK = 1 << 20


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each run of ``ORDER`` symbols, and the text and the word it ends in."""
    codes, owner = letter_codes(texts, basic_letters())
    size = max(0, len(codes) - ORDER + 1)
    grams = np.zeros(size, dtype=np.int64)
    for k in range(ORDER):
        grams = grams * SYMBOLS + codes[k:k + size]
    inside = owner[:size] == owner[len(owner) - size:]
    gaps = codes == 0
    word = (np.cumsum(gaps) - gaps)[len(codes) - size:]  # the gap after a word belongs to it
    return grams[inside], owner[:size][inside], word[inside]


def telling_words(ratios: np.ndarray, owner: np.ndarray, word: np.ndarray,
                  rows: int) -> np.ndarray:
    """The highest sums of ``ratios`` over a word, ``TELLING`` of each text; 0 where it has fewer."""
    top = np.zeros((rows, TELLING))
    if not len(ratios):
        return top
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    sums, text = np.add.reduceat(ratios, starts), owner[starts]
    filled, first, counts = np.unique(text, return_index=True, return_counts=True)
    for k in range(TELLING):
        best = np.maximum.reduceat(sums, first)
        top[filled, k] = np.where(np.isfinite(best), best, 0)
        equal = np.flatnonzero(sums == np.repeat(best, counts))
        sums[equal[np.diff(text[equal], prepend=-1) != 0]] = -np.inf
    return top


def labelled_texts(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Texts with their labels, joined alike at every size: labels are never sent whole to each task."""
    return texts.join(known.hint("merge"), "doc_id")


def count_grams(labelled: DataFrame) -> DataFrame:
    """How often each n-gram occurs: gram, toxic, n, and calibration, its share in that fold.

    From columns text, toxic and fold.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", 4 * _BLOCK):
            grams, owner, _ = _grams(batch.column("text").to_pylist())
            group = (batch.column("toxic").to_numpy().astype(np.int64) * 4
                     + batch.column("fold").to_numpy())
            found, n = np.unique(grams * 8 + group[owner], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found // 8), pa.array(found // 4 % 2), pa.array(found % 4), pa.array(n)],
                ["gram", "toxic", "fold", "n"])

    return (labelled.select("text", F.col("toxic").cast("int"), F.col("fold").cast("long"))
            .mapInArrow(run, "gram long, toxic long, fold long, n long")
            .groupBy(F.col("gram").cast("int"), F.col("toxic").cast("byte")).agg(
                F.sum("n").alias("n"),
                F.sum(F.when(F.col("fold") == CALIBRATION_FOLD, F.col("n")).otherwise(0))
                .alias("calibration")))


def _interpolated(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Kneser-Ney estimates: rows are contexts; ``lower`` is used where one has no counts."""
    total = counts.sum(1, keepdims=True)
    left = DISCOUNT * np.count_nonzero(counts, axis=1)[:, None]
    mixed = (np.maximum(counts - DISCOUNT, 0) + left * lower) / np.maximum(total, 1)
    return np.where(total > 0, mixed, lower)


def log_ratios(grams: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For every possible n-gram, how much likelier its last letter is in toxic text (log)."""
    seen = np.unique(grams)
    shared = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for order in range(1, ORDER):
        # Continuation counts: the different letters found in front of each shorter n-gram.
        longer = np.unique(seen % SYMBOLS ** (order + 1))
        counts = np.bincount(longer % SYMBOLS ** order, minlength=SYMBOLS ** order)
        lower = np.tile(shared, (SYMBOLS if order > 1 else 1, 1))
        shared = _interpolated(counts.reshape(-1, SYMBOLS), lower)
    size = SYMBOLS ** (ORDER - 1)
    out = np.empty((SYMBOLS, size), dtype=np.float16)
    for first in range(SYMBOLS):
        own = grams // size == first
        models = [_interpolated(np.bincount(grams[own & (toxic == c)] % size,
                                            n[own & (toxic == c)], size).reshape(-1, SYMBOLS),
                                shared) for c in (0, 1)]
        out[first] = np.log(models[1] / models[0]).ravel()
    return out.ravel()


def _sums(documents: DataFrame, ratios: Broadcast) -> DataFrame:
    """Add the sum of each text's log ratios, their number and its most telling words' sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", _BLOCK):
            rows = batch.num_rows
            grams, owner, word = _grams([t or "" for t in batch.column("text").to_pylist()])
            own = ratios.value[grams].astype(np.float64)
            sums = np.bincount(owner, own, rows)
            telling = telling_words(own, owner, word, rows)
            others = [k for k, name in enumerate(batch.schema.names) if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in others), pa.array(sums, pa.float64()),
                 pa.array(np.bincount(owner, minlength=rows)), pa.array(telling.tolist())],
                [*(batch.schema.names[k] for k in others), "ratio", "grams", "telling"])

    fields = [f for f in documents.schema.fields if f.name != "text"]
    return documents.mapInArrow(run, StructType(
        [*fields, StructField("ratio", DoubleType()), StructField("grams", LongType()),
         StructField("telling", ArrayType(DoubleType()))]))


def _features() -> list:
    """The difference of log-likelihoods per letter, by the root of the length, and by word."""
    n = F.greatest("grams", F.lit(1))
    return [F.lit(1.0), F.col("ratio") / n * 100, F.col("ratio") / F.sqrt(n),
            *(F.col("telling")[k] for k in range(TELLING))]


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a slight pull towards 0."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    ratios: Broadcast
    weights: list[float]


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled documents that aren't held out.

    All of them are counted. The logistic curve that turns a ratio into a score is
    fitted on up to ``CALIBRATION_ROWS`` documents of one fold, scored by models
    that left this fold out. Rows without text or label are ignored; without any
    labelled row every score is 0.5 or less.
    """
    spark = documents.sparkSession
    known = (labels.where("toxic in (0, 1)").where(~held_out())
             .select("doc_id", "toxic", fold().cast("long").alias("fold")))
    texts = documents.where(~held_out()).where("text is not null").select("doc_id", "text")
    counts = count_grams(labelled_texts(texts, known)).toArrow()  # bounded by the alphabet
    grams, toxic, n, calibration = (column.to_numpy() for column in counts.columns)
    rest = n > calibration
    sample = (known.where(F.col("fold") == CALIBRATION_FOLD)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_ROWS))
    trial = spark.sparkContext.broadcast(log_ratios(
        grams[rest], toxic[rest], (n - calibration)[rest]))
    scored = _sums(texts.join(F.broadcast(sample), "doc_id").select("text", "toxic"), trial)
    rows = np.array(scored.select("toxic", *_features()).collect(), dtype=float)
    rows = rows.reshape(-1, 1 + len(_features()))
    trial.unpersist()
    return ToxicityModel(spark.sparkContext.broadcast(log_ratios(grams, toxic, n)),
                         fit_logistic(rows[:, 1:], rows[:, 0]).tolist())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: doc_id, score (0 to 1) and predicted (1 from ``TOXIC_FROM`` on).

    A text that is null or has no letters gets the score of a text without evidence.
    """
    total = sum((F.lit(w) * x for w, x in zip(model.weights, _features())), F.lit(0.0))
    score = 1 / (1 + F.exp(-total))
    return (_sums(documents.select("doc_id", "text"), model.ratios)
            .select("doc_id", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))
