"""Common lines against a plain version, on small made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cohortpath.llm import common_lines
from cohortpath.llm.common_lines import drop_common_lines

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, min_chars=40, min_documents=5):
    def key(line):
        return line.strip(WHITE).translate(LOWER)

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key(x)]) < min_documents
                or doc_id == max(holders[key(x)])]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    shared = [f"  Shared line number {k}, made up for this test, ÀÉ{'x' * (k % 7)} \t" for k in range(30)]
    out = [(None, shared[0]), (1, None), (2, ""), (3, "\n\n"), (4, "é" * 39), (5, "é" * 40),
           (900, "\n".join(shared * 3)), (900, shared[1]), (901, "y" * 200_000)]
    for k in range(10, 120):
        lines = [rng.choice([str.upper, str.lower, str])(rng.choice(shared)) if rng.random() < 0.4
                 else f"own line {k} {rng.random()} with enough letters to count as long"
                 for _ in range(rng.randrange(1, 9))]
        out.append((k, "\n".join(lines)))
    return out + [(k, "é" * 40 + "\r") for k in range(200, 205)] + [(k, "short") for k in range(300, 310)]


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_lines_in_many_documents_stay_in_one(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                                 "doc_id long, text string, line string, n_lines int").repartition(5)
    got = found(drop_common_lines(docs))
    assert got == brute(rows) and any(r[3] for r in got)


def test_a_filter_that_is_too_small_changes_nothing(spark, rows, monkeypatch):
    for name in ("LEAST_BITS", "MOST_BITS"):
        monkeypatch.setattr(common_lines, name, 64)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(drop_common_lines(docs, 10, 2)) == brute(rows, 10, 2)


def test_no_documents(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
