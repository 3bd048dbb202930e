"""Token ids of whole texts, encoding each distinct word once.

Byte-level BPE splits texts before every single space between two words, so a
text's ids are those of its words, each with the space before it, end to end.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

# Words kept at once, and the longest word kept: together they bound the memory used.
KEPT_WORDS = 400_000
KEPT_CHARS = 64

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class WordMemo:
    """Encodes texts as packed ids; ``encode_words`` does so for a list of strings."""

    def __init__(self, encode_words: Callable[[Sequence[str]], list[bytes]]):
        self._encode_words = encode_words
        self._known: dict[str, bytes | None] = {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The packed ids of each text."""
        split = [text.split(" ") for text in texts]
        known = self._learn(split)
        out = []
        for text, words in zip(texts, split):
            try:
                out.append(b"".join(map(known.__getitem__, words)))
            except TypeError:  # white space beside a space: cut only between words
                words = _BETWEEN_WORDS.split(text)
                own = self._learn([words], whole=True)
                out.append(b"".join(map(own.__getitem__, words)))
        return out

    def _learn(self, split: list[list[str]], whole: bool = False) -> dict[str, bytes | None]:
        """Ids of all words by key, which is the word, led by a space if the text starts with it.

        Words next to other white space get None unless ``whole``: their texts
        have to be split with more care.
        """
        for words in split:
            words[0] = " " + words[0]
        if len(self._known) > KEPT_WORDS:
            self._known = {}
        known = self._known
        new = [w for w in set().union(*split) if known.get(w) is None]
        apart = [] if whole else [w for w in new if w != " " and (
            not w or w[-1].isspace() or w[0].isspace() and w[0] != " ")]
        found: dict[str, bytes | None] = dict.fromkeys(apart)
        new = [w for w in new if w not in found]
        found |= zip(new, self._encode_words([w[1:] if w[:1] == " " else " " + w for w in new]))
        known.update((w, ids) for w, ids in found.items() if len(w) <= KEPT_CHARS)
        return known if all(len(w) <= KEPT_CHARS for w in found) else known | found
