"""Links between two tokenizers against a plain version, on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from cohortpath.llm import token_alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
PARTS = ["the", "'re", " ", "  ", "\n", "é", "12", "!!", "xyz", "漢字", "🙂", "\t ", " and", "\x00",
         "<|endoftext|>", "</s>", "<0x41>", "hello world"]


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    out, at = [], 0
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def brute(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))
    letters = token_alignment.byte_letters()
    assert decoders.ByteLevel().decode([c for c, b in letters.items() if b < 128]) == "".join(
        chr(b) for b in letters.values() if b < 128)
    results, holders = [], defaultdict(set)
    for row, (doc_id, text) in enumerate(rows):
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        spelt = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != spelt or b"".join(bytes_b) != spelt:
            results.append((doc_id, [], [], "", []))
            continue
        at_a, at_b = spans(bytes_a), spans(bytes_b)
        links = [(i, j) for i, (s, e) in enumerate(at_a) for j, (t, f) in enumerate(at_b)
                 if s < f and t < e]
        cuts = sorted({e for _, e in at_a} & {f for _, f in at_b})
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, at) if low < e <= cut)
                                   for ids, at in ((a, at_a), (b, at_b))))
            low = cut
        pairs = [(a[i], b[j]) for i, j in links]
        for pair in pairs:
            holders[pair].add(row)
        results.append((doc_id, a, b, ";".join(groups), pairs))
    best = Counter()
    for (i, _), docs in holders.items():
        best[i] = max(best[i], len(docs))
    return sorted(((doc_id, len(a), len(b), len(groups.split(";")) if groups else 0, len(pairs), groups,
                    sum(len(holders[p]) == best[p[0]] for p in pairs), sum(len(holders[p]) for p in pairs))
                   for doc_id, a, b, groups, pairs in results), key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    out = [(1, None), (2, ""), (3, " "), (4, "   x"), (5, "x  "), (6, "a▁b"), (6, "a b"), (None, "same text"),
           (None, "same text"), (7, "same text"), (8, "x" * 3000), (9, "漢" * 700), (10, "\n\n\n")]
    out += [(k, "".join(rng.choices(PARTS, k=rng.randrange(1, 60)))) for k in range(20, 80)]
    return out + [(99, " ".join(rng.choices(["unbelievable", "tokens", "meet", "Straße"], k=900)))]


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_links_and_groups(spark, rows, monkeypatch):
    tokenizer = (FOLDER / "byte_bpe_50k.json").read_text()
    model = (FOLDER / "piece_bpe_32k.model").read_bytes()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                                 "doc_id long, text string, links string, block int").repartition(4)
    assert found(token_alignment.align_tokenizers(docs, tokenizer, model)) == brute(rows)
    assert token_alignment.align_tokenizers(docs.limit(0), tokenizer, model).count() == 0


@pytest.mark.parametrize("piece", [1, 3, 10_000])
def test_pieces_of_a_text_change_nothing(monkeypatch, piece):
    import numpy as np
    monkeypatch.setattr(token_alignment, "PIECE_TOKENS", piece)
    rng = np.random.default_rng(2)
    ends_a, ends_b = (np.append(np.flatnonzero(rng.random(4999) < 0.4) + 1, 5000) for _ in range(2))
    links_a, links_b, cuts_a, cuts_b = token_alignment.merge(ends_a, ends_b, np.array([0]))
    starts_a, starts_b = (np.insert(ends[:-1], 0, 0) for ends in (ends_a, ends_b))
    overlap = (starts_a[:, None] < ends_b) & (starts_b < ends_a[:, None])
    assert sorted(zip(links_a.tolist(), links_b.tolist())) == [tuple(x) for x in np.argwhere(overlap).tolist()]
    shared = np.intersect1d(ends_a, ends_b)
    assert (ends_a[cuts_a] == shared).all() and (ends_b[cuts_b] == shared).all()
