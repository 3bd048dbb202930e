"""Quality rules for texts, with cutoffs that control how many good ones are lost.

Every document is measured with DataFrame functions alone. Fixed base rules drop
texts that are too short or repeat themselves. Further rules compare a measure with
a cutoff, chosen for each stratum from documents whose quality is known: a cutoff is
used only if an exact binomial test shows that it rejects few good documents, and
the tests of all strata, rules and cutoffs together err with a small chance.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpath.session import materialize

WINDOW = 5  # words in a window that counts as repeated
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class CutoffRule:
    """Reject texts whose ``part`` per ``whole`` is above a cutoff; ``cutoffs`` are tried."""

    name: str
    part: str
    whole: str
    cutoffs: tuple[float, ...]

    def above(self, cutoff: Column) -> Column:
        return F.coalesce(F.try_divide(self.part, self.whole) > cutoff, F.lit(False))


RULES = (
    CutoffRule("symbols", "n_symbols", "n_words", (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0)),
    CutoffRule("duplicate_lines", "n_dup_lines", "n_lines", (0.05, 0.1, 0.2, 0.3, 0.5)),
    CutoffRule("repeated_words", "n_repeat_words", "n_words", (0.02, 0.05, 0.1, 0.15)),
    CutoffRule("long_words", "word_chars", "n_words", (7.0, 8.0, 10.0, 12.0, 15.0)),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` is a loop over it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words that the text holds more than once."""
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)),
                           lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    def covered(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return _let(placed, lambda s: _let(F.array_sort(F.filter(
            F.transform(s, lambda e, k: F.when(
                F.coalesce(F.get(s, k - 1)["h"] == e["h"], F.lit(False))
                | F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False)), e["at"])),
            lambda at: at.isNotNull())), spread))

    def spread(places: Column) -> Column:
        """Each place covers the words up to the next one, but no more than a window."""
        return F.aggregate(F.transform(places, lambda at, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n)

    found = _let(words, lambda w: _let(hashes(w), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))
    return F.when(F.size(words) > WINDOW, found).otherwise(0)


def measure_texts(documents: DataFrame, *kept: str) -> DataFrame:
    """Columns ``kept`` with the measures of ``text``; a null text has no words.

    n_words; word_chars: characters in words; n_symbols: characters of #*$%&|<>;
    n_lines: lines with a word; n_dup_lines: those equal to an earlier one;
    n_repeat_words: words in five-word windows found twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select(*kept, text.alias("text"), lines.alias("lines"),
                             F.array_remove(F.split(text, _SPACE), "").alias("words"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words")),
    }
    return split.select(*kept, *(c.cast("long").alias(name) for name, c in counts.items()))


def _log_factorial(n: Column) -> Column:
    n = n.cast("double")
    series = (n * F.log(n) - n + F.log(2 * math.pi * n) / 2
              + 1 / (12 * n) - 1 / (360 * n ** 3) + 1 / (1260 * n ** 5))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """The chance of at most ``k`` hits in ``n`` draws at ``rate``; 1 if k isn't below n * rate.

    Terms are added from k down. Each is smaller than the one before, and those
    over ten standard deviations away no longer change the sum.
    """
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                + k * math.log(rate) + (n - k) * math.log1p(-rate))
    steps = F.least(k, F.ceil(10 * F.sqrt(n * rate)) + 100)
    state = "struct<term:double,total:double>"
    added = F.aggregate(
        F.sequence(F.lit(0).cast("long"), steps),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")).cast(state),
        lambda s, i: F.struct(
            (s["term"] * (k - i) * (1 - rate) / ((n - k + i + 1) * rate)).alias("term"),
            (s["total"] + s["term"]).alias("total")).cast(state),
        lambda s: s["total"])
    return F.when(k < n * rate, F.least(F.lit(1.0), top * added)).otherwise(1.0)


def choose_cutoffs(good: DataFrame, stratum: str, max_lost: float = 0.05,
                   error: float = 0.05) -> DataFrame:
    """Per stratum and rule, the lowest cutoff shown to reject few of the ``good`` texts.

    ``good`` holds measured texts of good quality. With a chance of ``1 - error``,
    all rules together reject at most ``max_lost`` of the good texts of every
    stratum. Returns the stratum and a column per rule, null where no cutoff passes.
    """
    grid = [(rule, cutoff) for rule in RULES for cutoff in rule.cutoffs]
    lost = [F.struct(F.lit(rule.name).alias("rule"), F.lit(cutoff).alias("cutoff"),
                     F.count_if(rule.above(F.lit(cutoff))).alias("k")) for rule, cutoff in grid]
    tests = (good.where("n_words > 0").groupBy(stratum)
             .agg(F.count(F.lit(1)).alias("n"), F.array(*lost).alias("tests")))
    strata = max(1, tests.count())
    rate = max_lost / len(RULES)
    passed = (tests.select(stratum, "n", F.explode("tests").alias("t"))
              .where(binomial_tail(F.col("t.k"), F.col("n"), rate)
                     <= error / (strata * len(grid))))
    return passed.groupBy(stratum).agg(*(
        F.min(F.when(F.col("t.rule") == rule.name, F.col("t.cutoff"))).alias(f"max_{rule.name}")
        for rule in RULES))


def quality_verdicts(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measures of every document, whether it fails the base rules, and whether it is kept.

    ``labels`` tells the quality (1: good) of some documents. Returns one row per
    input row with doc_id, the measures, base_failed and kept. A document fails if
    it has under ten words or over 20 percent of them in repeated windows; it is
    kept if it passes and no measure exceeds its stratum's cutoff. Where a stratum
    (null is one too) has too few good labels, only the base rules hold.
    """
    named = documents.withColumn("_stratum", F.coalesce(F.col(stratum).cast("string"), F.lit("")))
    measured = materialize(measure_texts(named, "doc_id", "_stratum"), "measures")
    good = measured.join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    limits = choose_cutoffs(good, "_stratum")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | rule.above(F.col(f"max_{rule.name}"))
    return (measured.join(limits, "_stratum", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop("_stratum", *(f"max_{r.name}" for r in RULES)))
