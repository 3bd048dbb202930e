"""Packed token ids by a byte-level BPE tokenizer file of the tokenizers library."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np

from cohortpath.llm.piece_memo import PieceMemo

_TOGETHER = 1000  # words handed to the tokenizer as one text


def id_type(vocabulary_size: int) -> type:
    """The smallest unsigned integer type that holds every id."""
    return np.uint16 if vocabulary_size <= 1 << 16 else np.uint32


@lru_cache(maxsize=1)
def piece_memo(content: str) -> tuple[PieceMemo, type]:
    """A memo that encodes by the tokenizer in ``content``, and the type of its ids.

    A Python worker's tasks use it one after another.
    """
    words, dtype = word_encoder(content)
    return PieceMemo(words, dtype), dtype


def word_encoder(content: str) -> tuple[Callable[[Sequence[str]], list[bytes]], type]:
    """A function that packs the ids of each word by the tokenizer in ``content``, and their type.

    No special tokens are added, and their strings in a text are ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    size = max(tokenizer.get_vocab().values()) + 1
    dtype = id_type(size)
    led_by_space = np.zeros(size, dtype=bool)
    led_by_space[[i for token, i in tokenizer.get_vocab().items() if token[0] == "Ġ"]] = True

    def encode(texts: Sequence[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=dtype)
                for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def words(texts: Sequence[str]) -> list[bytes]:
        """Words led by their only space are encoded together and told apart by it."""
        out = dict.fromkeys(texts, b"")
        plain = [t for t in out if t[:1] == " " and " " not in t[1:] and len(t) > 1]
        alone = [t for t in out.keys() - set(plain) if t]
        out |= zip(alone, (ids.tobytes() for ids in encode(alone)))
        runs = [plain[k:k + _TOGETHER] for k in range(0, len(plain), _TOGETHER)]
        for run, ids in zip(runs, encode(["".join(run) for run in runs])):
            at = [*np.flatnonzero(led_by_space[ids]).tolist(), len(ids)]
            packed, size = ids.tobytes(), ids.itemsize
            out |= zip(run, (packed[a * size:b * size] for a, b in zip(at, at[1:])))
        return [out[t] for t in texts]

    return words, dtype
