"""Boolean trigram queries that every match of a regular expression must satisfy."""

from __future__ import annotations

from re import _constants as op
from re import _parser as parser

# A query is a list of clauses that must all hold; a clause is a list of
# alternatives; an alternative is a set of trigrams that must all occur.
Query = list[list[frozenset[bytes]]]

_MOST_STRINGS = 64
_MOST_CHOICES = 8


def _choices(node: tuple) -> set[str] | None:
    """All strings that one parsed element can match, lower-cased; None if too many to list."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        found = {chr(c).lower() for _, c in value}
        return found if len(found) <= _MOST_CHOICES else None
    if kind is op.SUBPATTERN:
        return _strings(value[-1])
    if kind is op.BRANCH:
        parts = [_strings(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 2:
        one = _strings(value[2])
        if one is not None:
            twice = {a + b for a in one for b in one}
            return set().union(*([{""}, one, twice][value[0]:value[1] + 1]))
    return None


def _strings(sequence) -> set[str] | None:
    found = {""}
    for node in sequence:
        more = _choices(node)
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigrams(text: str) -> frozenset[bytes]:
    data = text.encode()
    return frozenset(data[k:k + 3] for k in range(len(data) - 2))


def trigram_query(pattern: str) -> Query:
    """The query of ``pattern`` over lower-cased text; empty if no trigram is mandatory.

    Neighbouring elements with few possible strings are joined into longer ones.
    Where that ends, each string gives one alternative; a string of under three
    bytes says nothing, and neither does its clause.
    """
    clauses: Query = []

    def close(strings: set[str]) -> None:
        parts = [trigrams(s) for s in strings]
        if all(parts):
            clauses.append(parts)

    def walk(sequence) -> None:
        open_strings = {""}
        for node in sequence:
            more = _choices(node)
            if more is not None and len(open_strings) * len(more) <= _MOST_STRINGS:
                open_strings = {a + b for a in open_strings for b in more}
                continue
            close(open_strings)
            open_strings = {""} if more is None or len(more) > _MOST_STRINGS else more
            kind, value = node
            if more is None and kind is op.SUBPATTERN:
                walk(value[-1])
            elif more is None and kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                walk(value[2])
        close(open_strings)

    walk(parser.parse(pattern))
    return clauses

