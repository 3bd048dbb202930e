"""Compact windows: all subsequences of a text that have the same min-hash, as one row.

The least hash of a subsequence stands for it. If a value is the least from ``low`` to
``high``, it stands for every subsequence in there that holds its place, so a text of n values has
only about 2n / m windows of at least m values. They are the nodes of the text's Cartesian tree: a
window reaches up to the nearest smaller value on either side.
"""

from __future__ import annotations

import numpy as np

_MOST = np.iinfo(np.uint64).max
_HIGH = np.uint64(32)


def leasts(values: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Places that hold the least value of any ``length`` in a row, the first one of equals.

    ``at`` has the offsets of each text in ``values``; shorter texts have none.
    """
    n = len(values)
    if n < length:
        return np.zeros(0, np.int64)
    padded = np.full(-(-n // length) * length, _MOST)
    padded[:n] = ordered(values)
    rows = padded.reshape(-1, length)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[:n - length + 1], before[length - 1:n])
    within = np.zeros(n + 1, np.int64)  # of one text, from here on
    sizes = np.diff(at)
    np.add.at(within, at[:-1][sizes >= length], 1)
    np.add.at(within, at[1:][sizes >= length] - length + 1, -1)
    least = least[np.cumsum(within)[:len(least)] > 0]
    least = least[np.diff(least, prepend=_MOST) != 0]
    return np.unique(least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def ordered(values: np.ndarray) -> np.ndarray:
    """Values by which to compare: the upper half of the bits, then the place."""
    return (values >> _HIGH << _HIGH) | np.arange(len(values), dtype=np.uint64)


def nearest_smaller(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each value, where the last smaller one before it is, or one of another text; -1 if none.

    All between a value and the place that it points at is greater. While that place is greater
    too, the value goes on to where that one points.
    """
    at = np.arange(len(values)) - 1
    left = np.flatnonzero(at >= 0)
    while len(left):
        to = at[left]
        left = left[(to >= 0) & (text[to] == text[left]) & (values[to] > values[left])]
        at[left] = at[at[left]]
    return at


def windows(values: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(place, low, high)`` of all compact windows of at least ``length`` values, ends included.

    The nearest smaller value of such a window is itself the least of ``length`` in a row, so
    the tree over those places alone has the same windows.
    """
    places = leasts(values, at, length)
    text = np.searchsorted(at, places, side="right") - 1
    order = (values[places] >> _HIGH << _HIGH) | places.astype(np.uint64)
    before = nearest_smaller(order, text)
    after = len(places) - 1 - nearest_smaller(order[::-1], text[::-1])[::-1]
    low, high = at[text], at[text + 1] - 1
    inside = (before >= 0) & (text[before] == text)
    low[inside] = places[before[inside]] + 1
    inside = after < len(places)
    inside[inside] = text[after[inside]] == text[inside]
    high[inside] = places[after[inside]] - 1
    return places, low, high
