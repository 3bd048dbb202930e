"""Token ids of whole texts, encoding each distinct piece of a word once.

Byte-level BPE splits texts at certain places whatever stands around them: before a single space,
between a word and a punctuation mark or line break, and after a single line break. A text's ids are
those of the pieces between these places, end to end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from cohortpath.llm.arrow_text import text_bytes
from cohortpath.llm.word_tokens import gather, starts_of

# Pieces are forgotten once there are more, or they hold more characters.
KEPT_PIECES = 1_000_000
KEPT_CHARS = 32 << 20

_SPACE, _BREAK = b" \n"
_WORD = np.zeros(256, bool)
_WORD[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_LETTER_LEADS = np.zeros(256, bool)  # first bytes of U+00C0 to U+024F and U+0400 to U+047F
_LETTER_LEADS[[*range(0xC3, 0xCA), 0xD0, 0xD1]] = True
_STOPS = np.zeros(256, bool)  # an apostrophe may belong to the word before it
_STOPS[list(b"\n!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = True
_BLANK_LEADS = np.zeros(256, bool)  # first bytes of the white space outside ASCII
_BLANK_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def piece_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the pieces of UTF-8 texts start, and the end of the last; ``at`` has the texts' offsets."""
    cut = np.zeros(len(data) + 2, bool)
    cut[at] = True
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])  # data[p] is padded[p + 2]

    stops = np.flatnonzero(_STOPS[data])
    last, lead = padded[stops + 1], padded[stops]
    sign = (lead == 0xC3) & ((last == 0x97) | (last == 0xB7))  # multiplication and division
    after_word = _WORD[last] | (last >= 0x80) & _LETTER_LEADS[lead] & ~sign

    spaces = np.flatnonzero(data == _SPACE)
    last, following = padded[spaces + 1], padded[spaces + 3]
    single = (last > _SPACE) & (following > _SPACE) & ~cut[spaces + 1] & (
        (last < 0x80) | ~_BLANK_LEADS[following])

    breaks = np.flatnonzero(data == _BREAK)
    last = padded[breaks + 1]
    following = padded[breaks + 3]
    line = (last > _SPACE) & (last < 0x80) & (following > _SPACE) & ~_BLANK_LEADS[following]

    cut[stops[after_word]] = cut[spaces[single]] = cut[breaks[line] + 1] = True
    return np.flatnonzero(cut[:-1])


class PieceMemo:
    """Encodes texts; ``encode_pieces`` packs the ids of each string as ``dtype``."""

    def __init__(self, encode_pieces: Callable[[Sequence[str]], list[bytes]], dtype: type):
        self._encode_pieces, self._dtype = encode_pieces, np.dtype(dtype)
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._chars = 0
        self._ids, self._starts = np.zeros(0, self._dtype), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and where those of each begin and end; null is empty."""
        if len(self._number) > KEPT_PIECES or self._chars > KEPT_CHARS:
            self._forget()
        data, at = text_bytes(texts)
        cuts = piece_starts(data, at)
        pieces = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        numbers = self._numbers(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        sizes = starts_of(self._starts[numbers + 1] - self._starts[numbers])
        return self._ids[gather(self._starts, numbers)], sizes[np.searchsorted(cuts, at)]

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        number = self._number
        new = [piece for piece in pieces if piece not in number]
        if new:
            packed = self._encode_pieces(new)
            counts = np.array([len(ids) for ids in packed]) // self._dtype.itemsize
            number.update(zip(new, range(len(number), len(number) + len(new))))
            self._chars += sum(map(len, new))
            self._ids = np.append(self._ids, np.frombuffer(b"".join(packed), self._dtype))
            self._starts = np.append(self._starts, self._starts[-1] + np.cumsum(counts))
        return np.fromiter(map(number.__getitem__, pieces), np.int64, len(pieces))
