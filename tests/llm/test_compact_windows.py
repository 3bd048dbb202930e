"""Compact windows against a plain search from every place."""

from __future__ import annotations

import numpy as np
import pytest

from cohortpath.llm.compact_windows import ordered, windows


@pytest.mark.parametrize("few_values", [False, True])
def test_windows_reach_to_the_nearest_smaller_values(few_values):
    rng = np.random.default_rng(1)
    for _ in range(200):
        at = np.concatenate([[0], np.cumsum(rng.integers(0, 60, 6))])
        values = rng.integers(0, 1 << 64, at[-1], dtype=np.uint64)
        if few_values:  # ties go to the first place
            values = values % np.uint64(3) << np.uint64(40)
        order, length, want = ordered(values), int(rng.integers(1, 12)), []
        for first, end in zip(at, at[1:]):
            for place in range(first, end):
                low = high = place
                while low > first and order[low - 1] > order[place]:
                    low -= 1
                while high < end - 1 and order[high + 1] > order[place]:
                    high += 1
                if high - low + 1 >= length:
                    want.append((place, low, high))
        assert list(zip(*(x.tolist() for x in windows(values, at, length)))) == want
