"""Byte-level BPE by prefix dynamic programming, with exact appends and local edits.

For every prefix of a piece of text, the BPE encoding of that prefix ends in one
certain token. Those last tokens are stored: following them back from the end
gives the encoding, appending bytes only adds entries, and an edit only renews
the entries from the edited place on.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpath.llm.arrow_text import text_blocks
from cohortpath.llm.word_memo import WordMemo

# How the rank files' vocabularies split a text; each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LOOKAHEAD = 2  # characters after a match that can decide where it ends
_KEPT_PAIRS = 500_000  # verdicts on neighbouring tokens that an encoder remembers
_SLOTS = 21  # bits of the slot under which an array has such a verdict at hand
_LONG = 48  # bytes from which a piece is encoded by itself, not side by side with others


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to ids, from the content of a rank file (base64 token and id per line)."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class PrefixEncoder:
    """Encodes pieces of text by the last token of each of their prefixes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self._starts = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self._longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        # Beginnings of tokens met so far, by number; where a byte leads from each (place << 8 | byte);
        # and the tokens that each ends in, longest first, with their sizes.
        self._reached, self._places = [b""], {b"": 0}
        self._steps: dict[int, int] = {}
        self._endings: list[list[tuple[int, int]]] = [[]]
        self._side_by_side = _SideBySide(self)

    def _adjacent(self, a: int, b: int, bound: float = float("inf")) -> bool:
        """Whether BPE leaves token a followed by token b as they are.

        Takes their merges back, latest first: BPE must never have had an
        earlier merge to make across the border. ``bound`` is the id from which
        merges across it don't count.
        """
        tokens, ranks = self.tokens, self.ranks
        while True:
            across = ranks.get(tokens[a] + tokens[b])
            if across is not None and across < bound:
                return False
            last_a, last_b = (x if len(tokens[x]) > 1 else -1 for x in (a, b))
            if last_a == last_b == -1:
                return True
            if last_a > last_b:  # of two equal merges, BPE makes the left one first
                bound, a = a, self._merged(a)[1]
            else:
                bound, b = b + 1, self._merged(b)[0]

    def _merged(self, token: int) -> tuple[int, int] | None:
        """The two tokens that BPE merges into this one; None if it never makes it."""
        if token not in self._halves:
            data, found = self.tokens[token], None
            for cut in range(1, len(data)):
                a, b = self.ranks.get(data[:cut]), self.ranks.get(data[cut:])
                if (a is not None and b is not None and self._made(a) and self._made(b)
                        and max(self._level(a), self._level(b)) < token
                        and self._adjacent(a, b, token)):
                    found = a, b
                    break
            self._halves[token] = found
        return self._halves[token]

    def _level(self, token: int) -> int:
        return token if len(self.tokens[token]) > 1 else -1

    def _made(self, token: int) -> bool:
        return len(self.tokens[token]) == 1 or self._merged(token) is not None

    def _next_place(self, place: int, byte: int) -> int:
        """The place after one more byte: the longest beginning of a token that the text ends in."""
        found = self._reached[place] + bytes([byte])
        while found and found not in self._starts:
            found = found[1:]
        if found not in self._places:
            self._places[found] = len(self._reached)
            self._reached.append(found)
            tokens = [(len(found) - k, self.ranks.get(found[k:])) for k in range(len(found))]
            self._endings.append([(n, t) for n, t in tokens if t is not None and self._made(t)])
        self._steps[place << 8 | byte] = self._places[found]
        return self._places[found]

    def last_tokens(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``data``; entry 0 stands for the empty one.

        ``last`` holds the entries already known, those of an unchanged beginning. Only
        one token can be the last of a prefix, so the first that fits is taken.
        """
        last = list(last or [-1])
        steps, endings, fits = self._steps, self._endings, self._fits
        if len(fits) > _KEPT_PAIRS:
            fits.clear()
        if len(steps) > _KEPT_PAIRS:
            steps.clear()
        place, known = 0, len(last)
        for byte in data[max(0, known - 1 - self._longest):known - 1]:
            place = self._next_place(place, byte)
        for byte in data[known - 1:] if known > 1 else data:
            try:
                place = steps[place << 8 | byte]
            except KeyError:
                place = self._next_place(place, byte)
            for size, token in endings[place]:
                pair = last[-size], token
                try:
                    fit = fits[pair]
                except KeyError:
                    fit = fits[pair] = pair[0] < 0 or self._adjacent(*pair)
                if fit:
                    last.append(token)
                    break
            else:
                last.append(-1)
        return last

    def walk(self, data: bytes, last: list[int]) -> list[int]:
        """The ids of ``data``, read back from the last tokens of its prefixes."""
        if data in self.ranks:  # a piece that is a token stays whole, even if no merges make it
            return [self.ranks[data]]
        ids, end, tokens = [], len(data), self.tokens
        while end:
            token = last[end]
            ids.append(token)
            end -= len(tokens[token])
        return ids[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        return self.walk(data, self.last_tokens(data))

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after another, and where those of each begin and end."""
        whole = list(map(self.ranks.get, pieces))
        left = [k for k, token in enumerate(whole) if token is None]
        short = [k for k in left if len(pieces[k]) < _LONG]
        found = {k: self.encode_piece(pieces[k]) for k in left if len(pieces[k]) >= _LONG}
        ids, sizes = self._side_by_side.encode([pieces[k] for k in short])
        counts = np.ones(len(pieces), np.int64)
        counts[short] = sizes
        counts[list(found)] = [len(own) for own in found.values()]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        out = np.array([0 if token is None else token for token in whole], np.int32).repeat(counts)
        from_short = np.zeros(len(pieces), bool)
        from_short[short] = True
        out[from_short.repeat(counts)] = ids
        for k, own in found.items():
            out[offsets[k]:offsets[k + 1]] = own
        return out, offsets

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _SideBySide:
    """Finds the last tokens of many short pieces at once, one more byte of each at a time."""

    def __init__(self, encoder: PrefixEncoder):
        self._encoder = encoder
        self._leads = np.full((1, 256), -1, np.int32)  # from each place, by byte
        self._first, self._sizes, self._tokens = (np.zeros(1, np.int64) for _ in range(3))
        self._pairs = np.full(1 << _SLOTS, -1, np.int64)
        self._fits = np.zeros(1 << _SLOTS, bool)
        self._lengths = np.zeros(max(encoder.tokens) + 1, np.int64)
        self._lengths[list(encoder.tokens)] = [len(token) for token in encoder.tokens.values()]

    def _next_places(self, places: np.ndarray, data: np.ndarray) -> np.ndarray:
        to = self._leads[places, data]
        if (to < 0).any():
            encoder, new = self._encoder, np.unique(places[to < 0].astype(np.int64) << 8 | data[to < 0])
            reached = [encoder._next_place(key >> 8, key & 255) for key in new.tolist()]
            endings = encoder._endings
            if len(endings) > len(self._leads):
                more = np.full((len(endings) * 5 // 4, 256), -1, np.int32)
                more[:len(self._leads)] = self._leads
                self._leads = more
            self._first = np.cumsum([0, *map(len, endings)])
            self._sizes, self._tokens = np.array(
                [pair for ending in endings for pair in ending], np.int64).reshape(-1, 2).T.copy()
            self._leads[new >> 8, new & 255] = reached
            to = self._leads[places, data]
        return to

    def _fit(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether BPE leaves each token after the one before it, which is -1 at the start."""
        pairs = before << 32 | token
        slots = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOTS)).view(np.int64)
        fit = self._fits[slots] | (before < 0)
        new = np.flatnonzero((self._pairs[slots] != pairs) & (before >= 0))
        if len(new):
            known, adjacent = self._encoder._fits, self._encoder._adjacent
            asked, back = np.unique(pairs[new], return_inverse=True)
            asked = list(zip((asked >> 32).tolist(), (asked & 0xFFFFFFFF).tolist()))
            for pair in asked:
                if pair not in known:
                    known[pair] = adjacent(*pair)
            fit[new] = np.array([known[pair] for pair in asked])[back]
            self._pairs[slots[new]], self._fits[slots[new]] = pairs[new], fit[new]
        return fit

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after another, and how many each has."""
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        if not len(sizes):
            return np.zeros(0, np.int32), sizes
        if len(self._encoder._fits) > _KEPT_PAIRS:
            self._encoder._fits.clear()
        order = np.argsort(-sizes, kind="stable")  # the longest first, so those that go on stay in front
        starts, data = (np.cumsum(sizes) - sizes)[order], np.frombuffer(b"".join(pieces), np.uint8)
        sizes = sizes[order]
        last = np.full((int(sizes[0]) + 1, len(sizes)), -1, np.int64)
        places = np.zeros(len(sizes), np.int32)
        for end in range(1, len(last)):
            on = int(np.searchsorted(-sizes, -end, side="right"))
            places = self._next_places(places[:on], data[starts[:on] + end - 1])
            at, stop, left = self._first[places], self._first[places + 1], np.arange(on)
            while len(left):
                token = self._tokens[at]
                fit = self._fit(last[end - self._sizes[at], left], token)
                last[end, left[fit]] = token[fit]
                on = ~fit & (at + 1 < stop)
                at, stop, left = at[on] + 1, stop[on], left[on]
        steps, left, end = [], np.arange(len(sizes)), sizes
        counts = np.zeros(len(sizes), np.int64)
        while len(left):
            token = last[end, left]
            if token.min() < 0:
                raise KeyError("a byte of the text has no token")
            steps.append((left, token))
            counts[left] += 1
            end = end - self._lengths[token]
            left, end = left[end > 0], end[end > 0]
        by_piece = np.empty_like(counts)
        by_piece[order] = counts
        ends = np.cumsum(by_piece)[order]
        ids = np.empty(int(counts.sum()), np.int32)
        for k, (which, token) in enumerate(steps, 1):
            ids[ends[which] - k] = token
        return ids, by_piece


class EncodedText:
    """A text with its ids, kept exact while the text grows or is edited."""

    def __init__(self, encoder: PrefixEncoder, text: str = "", split: str = SPLIT):
        self._encoder, self._split = encoder, regex.compile(split)
        self.text = ""
        self._pieces: list[tuple[int, bytes, list[int]]] = []  # start, bytes, last tokens
        self.append(text)

    @property
    def ids(self) -> list[int]:
        return [i for _, data, last in self._pieces for i in self._encoder.walk(data, last)]

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of text[start:stop]; only pieces near it are encoded again."""
        shift = len(new) - (stop - start)
        text = self.text[:start] + new + self.text[stop:]
        ends = [p[0] for p in self._pieces[1:]] + [len(self.text)]
        keep = next((k for k, end in enumerate(ends) if end + _LOOKAHEAD > start),
                    len(self._pieces))
        later = {p[0] + shift: k for k, p in enumerate(self._pieces) if p[0] >= stop}
        at = self._pieces[keep][0] if keep < len(self._pieces) else (ends[-1] if keep else 0)
        old, fresh, rest = self._pieces[keep:], [], []
        for match in self._split.finditer(text, at):
            if match.start() >= start + len(new) and match.start() in later:
                rest = [(p[0] + shift, *p[1:]) for p in self._pieces[later[match.start()]:]]
                break
            data = match.group().encode()
            known = [-1]
            if len(fresh) < len(old):
                _, before, last = old[len(fresh)]
                same = next((k for k, (x, y) in enumerate(zip(before, data)) if x != y),
                            min(len(before), len(data)))
                known = last[:same + 1]
            fresh.append((match.start(), data, self._encoder.last_tokens(data, known)))
        self._pieces = self._pieces[:keep] + fresh + rest
        self.text = text


@lru_cache(maxsize=1)
def _worker_encoder(ranks: bytes, split: str) -> tuple[PrefixEncoder, WordMemo]:
    """The encoder of this Python worker, which its tasks use one after another."""
    encoder, pattern = PrefixEncoder(parse_ranks(ranks)), regex.compile(split)

    def words(texts: list[str]) -> list[bytes]:
        split = [pattern.findall(text) for text in texts]
        ids, offsets = encoder.encode_pieces([piece.encode() for pieces in split for piece in pieces])
        ends = (4 * offsets[np.cumsum([0, *map(len, split)])]).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]

    return encoder, WordMemo(words)


def encode_documents(documents: DataFrame, ranks: bytes, split: str = SPLIT) -> DataFrame:
    """Encode every text and decode it again: doc_id, ids (array<int>) and decoded (binary).

    ``ranks`` is the content of a rank file. One row per input row, other columns
    are left out; a null text counts as empty and has no ids.
    """
    content = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, memo = _worker_encoder(content.value, split)
        for batch in text_blocks(batches, "text"):
            packed = memo.encode([t or "" for t in batch.column("text").to_pylist()])
            ids = np.frombuffer(b"".join(packed), dtype=np.int32)
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            decoded = [encoder.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, ids),
                 pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
             "ids array<int>, decoded binary")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Per encoded document: doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

