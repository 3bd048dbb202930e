"""Tokens of texts by several tokenizers at once, each distinct word encoded a single time.

A text led by a space is cut before every single space between two words. Every word is thus
written as a space and the word, and a text's tokens are those of its words end to end.
Known words have a number; arrays hold their tokens, so texts are put together by indexing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

# Words are forgotten once there are more, or they hold more characters.
KEPT_WORDS = 400_000
KEPT_CHARS = 32 << 20

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def starts_of(sizes: np.ndarray) -> np.ndarray:
    """Where each of the runs with these sizes starts, and the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def gather(starts: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Places of all items of the given runs, where run k goes from ``starts[k]`` to the next start."""
    sizes = starts[runs + 1] - starts[runs]
    ends = np.cumsum(sizes)
    return np.repeat(starts[runs] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Vocabulary:
    """A tokenizer: how it encodes words, and the bytes that each id stands for.

    ``encode`` takes strings and returns the ids of all, end to end, and how many each has.
    """

    def __init__(self, encode: Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]],
                 tokens: Sequence[bytes]):
        self.encode = encode
        self.sizes = np.array([len(token) for token in tokens])
        self._starts = starts_of(self.sizes)
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spells(self, ids: np.ndarray, counts: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Whether each word's tokens are its bytes, end to end."""
        lengths = np.array([len(word) for word in words], np.int64)
        right = np.diff(starts_of(self.sizes[ids])[starts_of(counts)]) == lengths
        wanted = np.frombuffer(b"".join(word for word, same in zip(words, right) if same), np.uint8)
        wrong = self._bytes[gather(self._starts, ids[np.repeat(right, counts)])] != wanted
        right[right] = np.diff(starts_of(wrong)[starts_of(lengths[right])]) == 0
        return right


class WordTokens:
    """Encodes texts by all ``vocabularies``."""

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self.vocabularies = vocabularies
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._chars = 0
        self._right = np.zeros(0, bool)
        self._ids = [np.zeros(0, np.int32) for _ in self.vocabularies]
        self._starts = [np.zeros(1, np.int64) for _ in self.vocabularies]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Which texts, each led by a space, all vocabularies spell; and, by vocabulary, the ids of
        these texts end to end and how many each has."""
        if len(self._number) > KEPT_WORDS or self._chars > KEPT_CHARS:
            self._forget()
        split = [text.split(" ") for text in texts]
        self._learn(set().union(*split))
        known = self._number.__getitem__
        numbers = [np.fromiter(map(known, words), np.int64, len(words)) for words in split]
        # White space beside a space belongs to one word with it.
        apart = {k: [w if w and not w[0].isspace() and not w[-1].isspace() else " " + w
                     for w in _BETWEEN_WORDS.split(texts[k])]
                 for k, own in enumerate(numbers) if own.min() < 0}
        self._learn(set(chain.from_iterable(apart.values())))
        for k, words in apart.items():
            numbers[k] = np.fromiter(map(known, words), np.int64, len(words))

        spelt = np.array([self._right[own].all() for own in numbers], bool)
        kept = [own for own, right in zip(numbers, spelt) if right]
        words = np.concatenate([np.zeros(0, np.int64), *kept])
        texts_at = starts_of(np.array([len(own) for own in kept], np.int64))
        return spelt, [(ids[gather(starts, words)],
                        np.diff(starts_of(starts[words + 1] - starts[words])[texts_at]))
                       for ids, starts in zip(self._ids, self._starts)]

    def _learn(self, words: set[str]) -> None:
        """Number new words. One led by a space is written as it is, others with a space before.

        A word that begins or ends with other white space, or is empty, gets -1: its
        text has to be cut with more care.
        """
        new = [w for w in words if w not in self._number]
        apart = [w for w in new if not w or w[0] != " " and (w[0].isspace() or w[-1].isspace())]
        self._number.update(dict.fromkeys(apart, -1))
        new = [w for w in new if w not in self._number] if apart else new
        if not new:
            return
        first = len(self._right)
        self._number.update(zip(new, range(first, first + len(new))))
        written = [w if w[0] == " " else " " + w for w in new]
        self._chars += sum(map(len, written))
        spelt = [w.encode() for w in written]
        right = np.ones(len(new), bool)
        for k, vocabulary in enumerate(self.vocabularies):
            ids, counts = vocabulary.encode(written)
            right &= vocabulary.spells(ids, counts, spelt)
            self._starts[k] = np.append(self._starts[k], self._starts[k][-1] + np.cumsum(counts))
            self._ids[k] = np.append(self._ids[k], ids.astype(np.int32))
        self._right = np.append(self._right, right)
