"""Texts as sequences of letter codes with one gap between words."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

_END = 0x33480  # no letters are assigned from this code point on


@cache
def lower_letters() -> np.ndarray:
    """Code point to that of its lower-case letter; 0 for anything but letters."""
    chars = map(chr, range(_END))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in chars], dtype=np.uint32)


@cache
def basic_letters() -> np.ndarray:
    """Code point to 1-26 for a-z with or without accents, 27 for other letters, else 0."""
    base = [unicodedata.normalize("NFKD", chr(c))[0].lower() if c else "" for c in lower_letters()]
    return np.array([0 if not b else ord(b) - 96 if "a" <= b <= "z" else 27 for b in base],
                    dtype=np.uint32)


def letter_codes(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts' letters by ``table``, and the text that each belongs to.

    Code 0 stands before each word and after it: everything else between two
    words counts as one such gap.
    """
    joined = "".join(f" {t} " for t in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(points < _END, table[np.minimum(points, _END - 1)], 0)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    keep = codes > 0
    keep[1:] |= keep[:-1] | (owner[1:] != owner[:-1])
    keep[:1] = True
    return codes[keep], owner[keep]
