"""Spelling variants against a plain version, on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from cohortpath.llm import spelling_variants as sv

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(counts: dict[str, int]) -> dict:
    forms, near_counts = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        near_counts[word] = len(near)
        forms[word] = best if best and counts[best] >= 10 * n else None
    out = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, n, near_counts[word], counts.get(forms[word]))
    return out


def found(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()}


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    rng = random.Random(8)
    words = {"".join(rng.choices("abÿ", k=rng.randrange(7, 10))) for _ in range(500)}
    words |= {"thonine" + "".join(rng.choices("abcd", k=4)) for _ in range(150)} | {"z" * 300, "z" * 301}
    return {w: rng.choice([2, 3, 25, 400, 6000, 90000]) for w in words}


@pytest.mark.parametrize("cell", [2048, 20])
def test_near_words_and_roots(spark, counts, monkeypatch, cell):
    monkeypatch.setattr(sv, "CELL_WORDS", cell)
    monkeypatch.setattr(sv, "READ_AT_ONCE", 64)
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert found(sv.group_variants(vocabulary)) == brute(counts)


def test_words_of_texts_with_their_slips(spark):
    rng = random.Random(4)
    stems = ["Übermorgen", "thoughtful", "STRAßENBAHN", "anything×else", "measured", "short"]
    rows = [(k, "1".join(rng.choices(stems, k=30)) + "ā" + rng.choice(stems)) for k in range(300)]
    rows += [(None, "thoughtful " * 3), (5000, None), (5001, ""), (5002, "漢字 12")]
    want = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if doc_id is not None and h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            want[run] += 1
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                                 "doc_id long, text string, word string, n int")
    got = sv.count_words(sv.with_slips(sv.written_words(docs, 7), 31))
    want = {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}
    assert {r.word: r.n for r in got.collect()} == want
    assert found(sv.group_variants(got)) == brute(want)


def test_no_words(spark):
    assert sv.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
