"""64-bit hashes of words and of word shingles, computed for whole blocks of texts.

A word is a run of bytes other than white space (space and the codes 9 to 13);
A-Z count as a-z. Everything works on NumPy arrays, so a block of texts costs a
few passes over its bytes and no Python object per word.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_M = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier of the polynomial word hash
_WINDOW = 1 << 18  # bytes hashed at a time

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@cache
def random_words(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _M + np.uint64(seed)) | np.uint64(1)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(int(_M), -1, 1 << 64)
    up, down = (np.full(n, x, dtype=np.uint64) for x in (int(_M), inverse))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (and in all)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]  # where one text follows another
    first[edges] = inside[1:-1][edges]
    last[edges[1:] - 1] = inside[1:-1][edges[1:] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word: a polynomial over its lower-cased bytes."""
    table = random_words(1, 256)[_LOWER]
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + _WINDOW, side="right")))
        high = ends[upto - 1]
        size = int(high - low)
        up, down = _powers(_WINDOW if size <= _WINDOW else 1 << size.bit_length())
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(table[data[low:high]] * up[:size], out=sums[1:])
        s, e = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = (sums[e] - sums[s]) * down[s]
        done = upto
    return mix(out)


def shingle_hashes(words: np.ndarray, counts: np.ndarray,
                   width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each text, and each text's offsets in them.

    ``counts`` has the number of words before each text, and in all. A text with
    fewer words gives one shingle of all its words; one without words gives none.
    """
    factors = random_words(2, width)
    n = np.diff(counts)
    per_text = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    offsets = np.concatenate([[0], np.cumsum(per_text)])
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    runs = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        runs += padded[k:k + len(words)] * factors[k]
    starts = np.repeat(counts[:-1] - offsets[:-1], per_text) + np.arange(offsets[-1])
    out = runs[starts]
    for text in np.flatnonzero((n > 0) & (n < width)):
        own = words[counts[text]:counts[text + 1]]
        out[offsets[text]] = (own * factors[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), offsets
