"""Build a trigram index over a batch of texts and compile regexes to Boolean trigram queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is a prefilter: it
may produce false positives but never false negatives. Trigrams are three UTF-8 bytes with ASCII
lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from re import _parser as syntax

import numpy as np
import pyarrow as pa

from tillwash.llm.batches import get_utf8_buffers

# A subpattern is expanded into literals only while it matches at most this many strings.
_MAX_LITERAL_VARIANTS = 32

# With Unicode case folding, these letters also match non-ASCII characters such as the Kelvin sign.
_UNICODE_CASEFOLD_LETTERS = frozenset(b"IKSiks")

_REPEAT_OPCODES = ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT")
_ASSERTION_OPCODES = ("AT", "ASSERT", "ASSERT_NOT")


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR of ``terms``, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        nested = [
            {term} if isinstance(term, bytes) else term.trigrams()
            for term in self.terms
        ]
        return set().union(*nested)

    @property
    def is_open(self) -> bool:
        """Whether the query matches every text, so that a full scan is required."""
        return self.needs_all and not self.terms


def _all_of(queries: Iterable[Query]) -> Query:
    terms = [query.terms if query.needs_all else {query} for query in queries]
    return Query(True, frozenset().union(*terms))


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if any(query.is_open for query in alternatives):
        return _all_of([])
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else Query(False, alternatives)
    )


def _as_query(known: set[bytes] | Query) -> Query:
    """Convert literals to a query for texts containing any of them. Queries pass through."""
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _analyze_characters(code_points: list[int], flags: int) -> set[bytes] | Query:
    uses_unicode_casefold = flags & re.IGNORECASE and not flags & re.ASCII
    is_ambiguous = uses_unicode_casefold and any(
        code > 0x7F or code in _UNICODE_CASEFOLD_LETTERS for code in code_points
    )
    if is_ambiguous or len(code_points) > _MAX_LITERAL_VARIANTS // 4:
        return _all_of([])
    return {chr(code).encode("utf-8", "surrogatepass").lower() for code in code_points}


def _analyze_node(opcode: str, value, flags: int) -> set[bytes] | Query:
    """Return all literals that a parsed regex node matches, or a query its matches must satisfy."""
    if opcode == "LITERAL":
        return _analyze_characters([value], flags)
    if opcode == "IN" and all(
        member.name in ("LITERAL", "RANGE") for member, _ in value
    ):
        spans = [
            span if member.name == "RANGE" else (span, span) for member, span in value
        ]
        return _analyze_characters(
            [code for low, high in spans for code in range(low, high + 1)], flags
        )
    if opcode in _ASSERTION_OPCODES:
        return {b""}
    if opcode == "SUBPATTERN":
        _, added_flags, removed_flags, nodes = value
        removed_flags |= re.ASCII if added_flags & re.UNICODE else 0
        return _analyze_sequence(nodes, (flags | added_flags) & ~removed_flags)
    if opcode == "BRANCH":
        branches = [_analyze_sequence(nodes, flags) for nodes in value[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _any_of(map(_as_query, branches))
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, nodes = value
        single_match = _analyze_sequence(nodes, flags)
        if (min_repeats, max_repeats) == (0, 1) and isinstance(single_match, set):
            return single_match | {b""}
        required = _analyze_sequence(list(nodes) * min(min_repeats, 3), flags)
        return required if min_repeats == max_repeats <= 3 else _as_query(required)
    return _all_of([])


def _analyze_sequence(nodes: Iterable, flags: int) -> set[bytes] | Query:
    """Apply ``_analyze_node`` to each node, joining adjacent literals for cross-node trigrams."""
    constraints, literals = [], {b""}
    for opcode, value in nodes:
        node_result = _analyze_node(opcode.name, value, flags)
        if isinstance(node_result, Query):
            constraints += [_as_query(literals), node_result]
            literals = {b""}
        elif len(literals) * len(node_result) > _MAX_LITERAL_VARIANTS:
            constraints.append(_as_query(literals))
            literals = node_result
        else:
            literals = {
                prefix + suffix for prefix, suffix in product(literals, node_result)
            }
    return _all_of([*constraints, _as_query(literals)]) if constraints else literals


def trigram_query(pattern: re.Pattern) -> Query:
    """Build the trigram query that any text containing a match for ``pattern`` must satisfy."""
    return _as_query(
        _analyze_sequence(syntax.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


class TrigramIndexer:
    """Builds posting lists for the given trigrams, one batch of texts at a time."""

    def __init__(self, trigrams: Iterable[bytes]):
        self.trigrams = sorted(set(trigrams))
        self.numbers = np.zeros(2**24, np.min_scalar_type(len(self.trigrams)))
        for trigram_id, trigram in enumerate(self.trigrams, start=1):
            self.numbers[int.from_bytes(trigram, "little")] = trigram_id

    def postings(self, texts: pa.Array) -> dict[bytes, np.ndarray]:
        """Map each trigram to a bitmap of the texts that contain it."""
        data, offsets = get_utf8_buffers(texts)
        # Overlapping 32-bit reads at every byte offset yield all trigrams without three copies.
        windows = np.ndarray(
            len(data), "<u4", data.tobytes().lower() + bytes(4), strides=(1,)
        )
        trigram_ids = self.numbers.take(windows & 0xFFFFFF)
        positions = np.flatnonzero(trigram_ids)
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + 3 <= offsets[text_indices + 1]
        bitmaps = np.zeros((len(self.trigrams) + 1, len(texts)), bool)
        bitmaps[trigram_ids[positions[in_bounds]], text_indices[in_bounds]] = True
        return dict(zip(self.trigrams, bitmaps[1:]))


def evaluate(
    query: Query, postings: dict[bytes, np.ndarray], num_texts: int
) -> np.ndarray:
    """Return a bitmap of the texts that satisfy a query, by posting list intersection and union."""
    result = np.full(num_texts, query.needs_all)
    for term in query.terms:
        matches = (
            postings[term]
            if isinstance(term, bytes)
            else evaluate(term, postings, num_texts)
        )
        result = result & matches if query.needs_all else result | matches
    return result
