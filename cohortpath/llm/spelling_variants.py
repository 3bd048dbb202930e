"""Groups words with their spelling variants: words that differ by one letter.

The vocabulary is indexed by position: for every position and letter, a bitset of
the words that have this letter there. Reading a word letter by letter, two families
of bitsets follow all words of the index at once: those equal so far, and those one
inserted, deleted or replaced letter away, found by looking one position to the side.

Two words that differ by one letter agree either on their first half or on their
last half. So words are indexed among those with an equal half, and a pair counts
where its first halves are equal, or else where its last halves are: once. Words
with equal halves beyond ``CELL_WORDS`` are split into blocks, each read against each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpath.llm.grouped_arrow import groups
from cohortpath.session import materialize

CELL_WORDS = 2048  # indexed together
READ_AT_ONCE = 1024  # words read against an index in one go

LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def written_words(docs: DataFrame, min_letters: int) -> DataFrame:
    """``(doc_id, run)``: every run of letters that is long enough, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{min_letters},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", _UPPER, _LOWER).alias("run"))


def with_slips(words: DataFrame, one_in: int) -> DataFrame:
    """``(word)``: the runs, of which one in ``one_in`` (document, run) pairs lacks a letter.

    Which pair, and which letter, follows from the CRC-32 of ``<doc_id>:<run>``. Runs of a
    document without an id stay as they are.
    """
    drawn = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), "run").cast("binary"))
    at = (F.col("drawn") % F.length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return words.withColumn("drawn", drawn).select(
        F.when(F.col("drawn") % one_in == 0, slipped).otherwise(F.col("run")).alias("word"))


def count_words(words: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)``: the words that are long and frequent enough, with how often they occur."""
    return (words.where(F.length("word") >= min_letters).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


# ---- words with an equal half, in cells --------------------------------------------------

def _halves() -> Column:
    """The four groups in which a word may meet its neighbours.

    Of two neighbours the shorter has ``size`` letters: it is as long as the word, or
    one letter shorter. They meet by their first ``size // 2`` letters or by the rest.
    """
    def half(size: Column, first: bool) -> Column:
        cut = F.floor(size / 2).cast("int")
        part = F.substring("word", F.lit(1), cut) if first else F.right("word", size - cut)
        return F.struct(size.alias("size"), F.lit(first).alias("first"), part.alias("part"))

    length = F.length("word")
    return F.array(*(half(size, first) for size in (length, length - 1) for first in (True, False)))


def _cells(vocabulary: DataFrame) -> DataFrame:
    """Words dealt to cells ``(size, first, cell)``: indexed there, read there, or both.

    Halves are dealt by hash to groups of about ``CELL_WORDS``. A larger group, which
    one frequent half makes, has ``blocks``; its cells are pairs of blocks, so that each
    word is read against each block of the index exactly once.
    """
    buckets = max(1, math.ceil(vocabulary.count() / CELL_WORDS))
    dealt = (vocabulary.select("word", "n", F.explode(_halves()).alias("half"))
             .select("word", "n", "half.size", "half.first",
                     F.pmod(F.xxhash64("half.part"), F.lit(buckets)).cast("int").alias("bucket")))
    keys = ["size", "first", "bucket"]
    sizes = (dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("words")).where("words > 1")
             .select(*keys, F.ceil(F.col("words") / (2 * CELL_WORDS)).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    places = F.flatten(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.when(
        other == F.col("own"), F.array(_place(F.col("own"), F.col("own"), True, True))).otherwise(
        F.array(_place(F.col("own"), other, True, False), _place(other, F.col("own"), False, True)))))
    return (dealt.join(sizes, keys).withColumn("own", own)
            .select("word", "n", "size", "first", "bucket", F.explode(places).alias("place"))
            .select("word", "n", "size", "first", "place.indexed", "place.read",
                    F.xxhash64(*keys, "place.index", "place.reader").alias("cell")))


def _place(index: Column, reader: Column, indexed: bool, read: bool) -> Column:
    return F.struct(index.alias("index"), reader.alias("reader"), F.lit(indexed).alias("indexed"),
                    F.lit(read).alias("read"))


# ---- the bit-sliced position index -------------------------------------------------------

def neighbours(index: np.ndarray, words: np.ndarray, size: int, first: bool) -> np.ndarray:
    """For each of ``words``, the bitset of the indexed words one letter away from it.

    Both arguments hold one row of letter codes per word, of ``size`` or ``size + 1``
    letters and then zeros, ``size + 2`` columns in all. Only pairs whose shorter word has ``size``
    letters count, and only those with equal (``first``) or unequal first halves.
    """
    letters = np.unique(index)
    width = -(-len(index) // 64)

    def bitsets(rows: np.ndarray) -> np.ndarray:
        """Rows of booleans over the index as rows of 64-bit words."""
        packed = np.zeros((len(rows), width * 8), np.uint8)
        bits = np.packbits(rows, axis=1, bitorder="little")
        packed[:, :bits.shape[1]] = bits
        return packed.view(np.uint64)

    # One bitset per letter at each position, and an empty one for letters not in the index.
    at = [np.vstack([bitsets(index[:, j] == letters[:, None]), np.zeros((1, width), np.uint64)])
          for j in range(size + 2)]
    codes = np.searchsorted(letters, words)
    codes[letters[np.minimum(codes, len(letters) - 1)] != words] = len(letters)

    everything = bitsets(np.ones((1, len(index)), bool))
    equal = np.repeat(everything, len(words), axis=0)
    replaced, longer, shorter = (np.zeros_like(equal) for _ in range(3))
    same_half = equal
    for j in range(size + 2):
        here = at[j][codes[:, j]]
        replaced = (replaced & here) | (equal & ~here)
        # ``longer``: the word read has a letter more than those in the set; ``shorter``: one less.
        longer = (longer & at[j - 1][codes[:, j]] | equal) if j else equal
        if j <= size:
            shorter = (shorter | equal) & at[j + 1][codes[:, j]]
        equal = equal & here
        if j + 1 == size // 2:
            same_half = equal
    near = (replaced | longer | shorter) & ~equal
    short = bitsets((index[:, size] == 0)[None, :])
    near &= np.where((words[:, size] == 0)[:, None], everything, short)
    return near & (same_half if first else ~same_half)


def _first_bit(bitsets: np.ndarray) -> np.ndarray:
    """The lowest bit set in each row; every row has one."""
    word = (bitsets != 0).argmax(axis=1)
    value = bitsets[np.arange(len(bitsets)), word]
    return word * 64 + np.bitwise_count((value - np.uint64(1)) & ~value)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per cell and word read there: how many near words it has, and the most frequent of them."""
    for cell in groups(batches, "cell"):
        size, first = cell.column("size")[0].as_py(), cell.column("first")[0].as_py()
        words = np.array(cell.column("word").to_pylist(), dtype=f"U{size + 2}")
        letters = words.view(np.uint32).reshape(len(words), size + 2)
        counts = cell.column("n").to_numpy()
        indexed = np.flatnonzero(cell.column("indexed").to_numpy())
        read = np.flatnonzero(cell.column("read").to_numpy())
        if not len(indexed):
            continue
        for k in range(0, len(read), READ_AT_ONCE):
            part = read[k:k + READ_AT_ONCE]
            near = neighbours(letters[indexed], letters[part], size, first)
            found = near.any(axis=1)
            near, part = near[found], part[found]
            best = indexed[_first_bit(near)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[part].tolist(), pa.string()),
                 pa.array(np.bitwise_count(near).sum(axis=1, dtype=np.int64)),
                 pa.array(words[best].tolist(), pa.string()), pa.array(counts[best])],
                ["word", "n_near", "best", "best_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, n_near, best, best_n)`` for every word of a vocabulary ``(word, n)``.

    ``n_near`` counts the words one letter away; ``best`` is the most frequent of them, on a
    tie the first in code-point order. Words are distinct runs of letters.
    """
    by_cell = _cells(vocabulary).repartition("cell").sortWithinPartitions(
        "cell", F.desc("n"), "word")  # the first bit set is then the best word
    found = by_cell.mapInArrow(_near_words, "word string, n_near long, best string, best_n long")
    none = vocabulary.select("word", "n", F.lit(0).cast("long").alias("n_near"),
                             F.lit(None).cast("string").alias("best"),
                             F.lit(None).cast("long").alias("best_n"))
    best = F.when(F.col("best").isNotNull(), F.struct(-F.col("best_n"), F.col("best")))
    return (none.unionByName(found.withColumn("n", F.lit(None).cast("long")))
            .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"),
                                 F.min(best).alias("first"))
            .select("word", "n", "n_near", F.col("first.best").alias("best"),
                    (-F.col("first.col1")).alias("best_n")))


def group_variants(vocabulary: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word of ``(word, n)`` with its usual form and the root of its group.

    A word's ``form`` is its most frequent near word, if that occurs ``ratio`` times as
    often or more; ``root`` is where its forms lead in the end, or the word itself.
    Returns (word, form, root, n, n_near, form_n).
    """
    if ratio < 2:
        raise ValueError("a form has to be more frequent than its variants")
    usual = F.col("best_n") >= ratio * F.col("n")
    words = materialize(near_words(vocabulary).select(
        "word", "n", "n_near", F.when(usual, F.col("best")).alias("form"),
        F.when(usual, F.col("best_n")).alias("form_n")), "word-forms")
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by ``ratio`` with every step to a form; each round doubles the steps taken.
    most = words.agg(F.max("form_n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio) + 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
