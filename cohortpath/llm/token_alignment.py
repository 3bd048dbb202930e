"""Links between the tokens of two tokenizers, over the same texts.

Both tokenizers cut ``" " + text`` into pieces of its UTF-8 bytes. A token of the one
is linked to each token of the other that shares a byte with it; places where tokens of
both end cut them into groups. A link's weight is the number of documents that link the
same two ids.

1. All texts of a block are merged in lockstep. Two vectors point at the current token
   of either tokenizer in every text; a step links both, records a cut where they end
   together, and moves on whichever ends first. Finished texts leave the vectors. A long
   text takes part as several pieces, cut where both tokenizers end a token.
2. Each block lists its distinct links with their documents. These are summed over the
   corpus, and the sums go back to the blocks that asked for them.

Texts are encoded once and never shuffled. A text that is null or empty, or whose tokens
don't spell it byte for byte, has no tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortpath.llm.arrow_text import text_blocks
from cohortpath.llm.tokenizer_json import word_encoder
from cohortpath.llm.word_tokens import Vocabulary, WordTokens, starts_of
from cohortpath.session import materialize

PIECE_TOKENS = 256  # of a text merged as one
MERGED_BYTES = 1 << 20  # of text merged in lockstep
BLOCK_LINKS = 2_000_000  # different links of single documents in a block

_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups string"
_LONGS = pa.list_(pa.int64())


# ---- tokens and the bytes they stand for ---------------------------------------------------

def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: visible Latin-1 ones stand for
    themselves, the others for those left, in order, from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(own))
    return {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(others)}


def _byte_level(content: str) -> Vocabulary:
    """A byte-level tokenizer in the tokenizers format."""
    from tokenizers import Tokenizer

    words, dtype = word_encoder(content)
    letters = byte_letters()
    vocabulary = Tokenizer.from_str(content).get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if all(c in letters for c in token):
            tokens[i] = bytes(letters[c] for c in token)

    def encode(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        packed = words(texts)
        ids = np.frombuffer(b"".join(packed), dtype)
        return ids, np.array([len(own) for own in packed], np.int64) // ids.itemsize

    return Vocabulary(encode, tokens)


def _pieces(model: bytes) -> Vocabulary:
    """A sentencepiece model that puts a space first."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    tokens = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            tokens.append(bytes([int(piece[3:-1], 16)]))
        elif processor.is_control(i) or processor.is_unknown(i):
            tokens.append(b"")
        else:
            tokens.append(piece.replace("▁", " ").encode())

    def encode(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        found = processor.encode([text[1:] for text in texts], num_threads=1)
        counts = np.array([len(ids) for ids in found], np.int64)
        return np.fromiter(chain.from_iterable(found), np.int32, counts.sum()), counts

    return Vocabulary(encode, tokens)


@cache
def _tokenizers(tokenizer: str, model: bytes) -> WordTokens:
    """Both tokenizers, shared by all tasks of a Python worker."""
    return WordTokens([_byte_level(tokenizer), _pieces(model)])


# ---- lockstep merging ----------------------------------------------------------------------

def _starts(ends_a: np.ndarray, ends_b: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """First tokens of all texts, and of the pieces that long ones are merged in."""
    near = np.arange(PIECE_TOKENS, len(ends_a), PIECE_TOKENS)[:, None] + np.arange(16)
    near = np.minimum(near, len(ends_a) - 1)
    shared = ends_b[np.searchsorted(ends_b, ends_a[near])] == ends_a[near]
    cut = near[np.arange(len(near)), shared.argmax(axis=1)][shared.any(axis=1)] + 1
    return np.unique(np.concatenate([texts, cut[cut < len(ends_a)]]))


def merge(ends_a: np.ndarray, ends_b: np.ndarray,
          texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Link two rows of tokens that spell the same bytes, all texts in lockstep.

    ``ends_a`` and ``ends_b`` say where tokens end, over all texts end to end; ``texts``
    has each text's first token in the former. Returns the linked tokens of both, and the tokens
    of both after which a group ends, in order.
    """
    a = _starts(ends_a, ends_b, texts)
    b = np.where(a > 0, np.searchsorted(ends_b, ends_a[a - 1]) + 1, 0)
    stop = np.append(a[1:], len(ends_a))
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return (*map(np.concatenate, (links_a, links_b)),
            *(np.sort(np.concatenate(cuts)) for cuts in (cuts_a, cuts_b)))


@cache
def _written(size: int, last: bytes) -> np.ndarray:
    """Ids in decimal, each followed by a comma; then the same, each followed by ``last``."""
    return np.array([b"%d%s" % (i, after) for after in (b",", last) for i in range(size)])


def written_groups(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray,
                   sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """All groups as bytes ``a1,a2|b1;a3|b2,b3;``, with the end of each group in them."""
    width = max(len(str(max(sizes))) + 1, 2)
    out = np.zeros(len(a) + len(b), f"S{width}")
    for ids, cuts, others, size, last in ((a, cuts_a, np.append(0, cuts_b[:-1] + 1), sizes[0], b"|"),
                                          (b, cuts_b, cuts_a + 1, sizes[1], b";")):
        code = ids.astype(np.int64)
        code[cuts] += size
        out[np.arange(len(ids)) + np.repeat(others, np.diff(cuts, prepend=-1))] = \
            _written(size, last)[code]
    letters = out.view(np.uint8)
    filled = letters != 0
    ends = np.cumsum(filled.reshape(len(out), width).sum(axis=1))
    return letters[filled], ends[cuts_a + cuts_b + 1]


def _align(texts: list[str], tokenizers: WordTokens, digest: bool) -> dict[str, list]:
    """Counts, groups and links of each text, a column each."""
    spelt, ((a, n_a), (b, n_b)) = tokenizers.encode(texts)
    right = spelt & np.array([text != "" for text in texts], bool)
    kept = np.flatnonzero(right).tolist()
    out = {name: [0] * len(texts) for name in ("n_a", "n_b", "n_groups", "n_links")}
    out |= {"groups": [""] * len(texts), "links": [b""] * len(texts), "times": [b""] * len(texts)}
    if not kept:
        return out
    a, b = a[np.repeat(right[spelt], n_a)], b[np.repeat(right[spelt], n_b)]
    at_a, at_b = starts_of(n_a[right[spelt]]), starts_of(n_b[right[spelt]])
    first, second = (v.sizes for v in tokenizers.vocabularies)
    links_a, links_b, cuts_a, cuts_b = merge(np.cumsum(first[a]), np.cumsum(second[b]), at_a[:-1])

    sizes = len(first), len(second)
    text_of = np.repeat(np.arange(len(kept)), np.diff(at_a))
    pair = a[links_a].astype(np.int64) * sizes[1] + b[links_b]
    spread = sizes[0] * sizes[1]
    links, times = np.unique(text_of[links_a] * spread + pair, return_counts=True)
    at = np.searchsorted(links, np.arange(len(kept) + 1) * spread)
    links %= spread
    n_links = np.bincount(text_of[links_a], minlength=len(kept))
    groups = np.searchsorted(cuts_a, at_a)  # before each text
    written, ends = written_groups(a, b, cuts_a, cuts_b, sizes)
    ends = np.concatenate([[0], ends])[groups]
    for i, k in enumerate(kept):
        text = written[ends[i]:ends[i + 1] - 1].tobytes()
        out["n_a"][k], out["n_b"][k] = int(at_a[i + 1] - at_a[i]), int(at_b[i + 1] - at_b[i])
        out["n_groups"][k], out["n_links"][k] = int(groups[i + 1] - groups[i]), int(n_links[i])
        out["groups"][k] = hashlib.sha256(text).hexdigest() if digest else text.decode()
        out["links"][k] = links[at[i]:at[i + 1]].tobytes()
        out["times"][k] = times[at[i]:at[i + 1]].astype(np.uint32).tobytes()
    return out


def _aligned(batches: Iterator[pa.RecordBatch], tokenizers: Callable[[], WordTokens],
             digest: bool) -> Iterator[pa.RecordBatch]:
    """A row for each document, in blocks; a block's first row lists its distinct links."""
    both, held, ids, size = tokenizers(), [], [], 0
    number = TaskContext.get().partitionId() << 32

    def block() -> pa.RecordBatch:
        links = np.concatenate([np.frombuffer(b"".join(part["links"]), np.int64) for part in held])
        links, docs = np.unique(links, return_counts=True)
        columns = {name: pa.array([x for part in held for x in part[name]]) for name in held[0]}
        rest = [None] * (len(columns["n_a"]) - 1)
        return pa.RecordBatch.from_pydict(
            {"block": pa.array([number] * (len(rest) + 1)), "doc_id": pa.concat_arrays(ids)} | columns
            | {"block_links": pa.array([links, *rest], _LONGS),
               "block_docs": pa.array([docs, *rest], _LONGS)})

    for batch in text_blocks(batches, "text", MERGED_BYTES):
        found = _align([text or "" for text in batch.column("text").to_pylist()], both, digest)
        held.append(found)
        ids.append(batch.column("doc_id"))
        size += sum(map(len, found["links"])) // 8
        if size >= BLOCK_LINKS:
            yield block()
            held, ids, size, number = [], [], 0, number + 1
    if held:
        yield block()


def _weighed(docs: pa.Table, weights: pa.Table) -> pa.Table:
    """Sum the weights of each document's links, and count the best links of their first ids."""
    order = np.argsort(weights.column("link").to_numpy())
    known, weight, best = (weights.column(name).to_numpy()[order] for name in ("link", "docs", "best"))
    n_best, total = [], []
    for links, times in zip(docs.column("links").to_pylist(), docs.column("times").to_pylist()):
        at, times = np.searchsorted(known, np.frombuffer(links, np.int64)), np.frombuffer(times, np.uint32)
        n_best.append(int(times[best[at]].sum(dtype=np.int64)))
        total.append(int((weight[at] * times).sum(dtype=np.int64)))
    return (docs.drop_columns(["block", "links", "times"])
            .append_column("n_best", pa.array(n_best, pa.int64()))
            .append_column("weight_sum", pa.array(total, pa.int64())))


def align_tokenizers(docs: DataFrame, tokenizer: str, model: bytes, digest: bool = False) -> DataFrame:
    """How the tokens of two tokenizers meet in each document (doc_id, text).

    ``tokenizer`` is the content of a byte-level tokenizers file (A), ``model`` that of a
    sentencepiece model (B). Returns doc_id; the numbers of tokens ``n_a`` and ``n_b``, of
    ``n_groups`` and ``n_links``; ``groups``, their ids as ``a1,a2|b1;a3|b2,b3``, or with
    ``digest`` the SHA-256 of that; ``n_best``, the links that are the most frequent
    of their A id, ties included; ``weight_sum``, the sum of all links' weights.
    Other columns are left out; rows without an id, or with the same id, stay apart.
    """
    docs = docs.select("doc_id", "text")
    id_type_ = docs.schema["doc_id"].dataType.simpleString()

    aligned = materialize(docs.mapInArrow(
        partial(_aligned, tokenizers=partial(_tokenizers, tokenizer, model), digest=digest),
        f"block long, doc_id {id_type_}, {_COUNTS}, links binary, times binary, "
        "block_links array<long>, block_docs array<long>"), "aligned")
    asked = (aligned.where("block_links is not null")
             .select("block", F.explode(F.arrays_zip("block_links", "block_docs")).alias("link"))
             .select("block", F.col("link.block_links").alias("link"), F.col("link.block_docs").alias("docs")))
    by_a = Window.partitionBy(F.floor(F.col("link") / len(_pieces(model).sizes)))  # a row per B id at most
    weights = asked.groupBy("link").agg(F.sum("docs").alias("docs"))
    weights = weights.withColumn("best", F.col("docs") == F.max("docs").over(by_a))
    answers = asked.select(F.col("block").alias("asker"), "link").join(weights, "link")
    return (aligned.drop("block_links", "block_docs").groupBy("block").cogroup(answers.groupBy("asker"))
            .applyInArrow(_weighed, f"doc_id {id_type_}, {_COUNTS}, n_best long, weight_sum long"))
