"""Build a trigram inverted index over a batch of texts and translate regexes into Boolean queries against it.

A text can match ``api_?key`` only if it contains ``api`` and ``key`` and either ``pik`` and ``ike`` or
``pi_``, ``i_k`` and ``_ke``. Intersecting those posting lists leaves few candidates to run the regex on.
Trigrams are three UTF-8 bytes with A-Z lowercased, so one index serves rules regardless of case.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012).
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskscreen.llm.batches import flatten_bytes

# A subexpression that matches more strings than this is treated as unknown, which can only add candidates.
MAX_EXACT_STRINGS = 8


class Query(NamedTuple):
    """A Boolean AND or OR over ``terms``, which are trigrams or nested queries."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def _all_of(terms: Iterable) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _required_trigrams(known: set[bytes] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in known
    )


def _analyze_char_class(code_points: Iterable[int], flags: int) -> set[bytes] | Query:
    """Return the exact strings, or ``MATCH_ALL`` if they need Unicode case folding the index lacks (e.g. Kelvin sign to k)."""
    exact_strings = {
        chr(code_point).encode(errors="replace").lower() for code_point in code_points
    }
    uses_unicode_folding = flags & re.IGNORECASE and not flags & re.ASCII
    if uses_unicode_folding and any(
        not string.isascii() or string in b"iks" for string in exact_strings
    ):
        return MATCH_ALL
    return exact_strings


def _analyze_alternation(branches: list[set[bytes] | Query]) -> set[bytes] | Query:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(merged := set().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return merged
    return _any_of(map(_required_trigrams, branches))


def _analyze_element(opcode, argument, flags: int) -> set[bytes] | Query:
    """Return the exact strings a regex element matches if there are few, otherwise a query its matches must satisfy."""
    match str(opcode):
        case "LITERAL":
            return _analyze_char_class([argument], flags)
        case "RANGE" if argument[1] - argument[0] < MAX_EXACT_STRINGS:
            return _analyze_char_class(range(argument[0], argument[1] + 1), flags)
        case "IN":
            return _analyze_alternation(
                [_analyze_element(*member, flags) for member in argument]
            )
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch, flags) for branch in argument[1]]
            )
        case "SUBPATTERN":
            _, add_flags, del_flags, inner = argument
            return _analyze_sequence(
                inner,
                (flags & ~re.ASCII if add_flags & re.UNICODE else flags) & ~del_flags
                | add_flags,
            )
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {b""}
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, inner = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{b""}, _analyze_sequence(inner, flags)])
            analysis = _analyze_sequence(list(inner) * min(min_repeats, 3), flags)
            return (
                analysis
                if min_repeats == max_repeats <= 3
                else _required_trigrams(analysis)
            )
    return MATCH_ALL


def _analyze_sequence(elements: Iterable, flags: int) -> set[bytes] | Query:
    clauses, exact_strings = [], {b""}
    for opcode, argument in elements:
        analysis = _analyze_element(opcode, argument, flags)
        if isinstance(analysis, Query):
            clauses, exact_strings = [
                *clauses,
                _required_trigrams(exact_strings),
                analysis,
            ], {b""}
        elif len(exact_strings) * len(analysis) > MAX_EXACT_STRINGS:
            clauses, exact_strings = [
                *clauses,
                _required_trigrams(exact_strings),
            ], analysis
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return (
        _all_of([*clauses, _required_trigrams(exact_strings)])
        if clauses
        else exact_strings
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required."""
    parsed = syntax.parse(pattern)
    return _required_trigrams(_analyze_sequence(parsed, parsed.state.flags))


class TrigramIndex:
    """An inverted index mapping each of ``trigrams`` to the sorted indices of the ``texts`` that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        self._n_texts = len(texts)
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        data_int32 = data.astype(np.int32)
        codes = data_int32[:-2] << 16 | data_int32[1:-1] << 8 | data_int32[2:]

        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[int.from_bytes(trigram) for trigram in trigrams]] = True
        positions = np.flatnonzero(is_indexed.take(codes))
        text_indices = np.searchsorted(offsets, positions, side="right") - 1
        entries = (codes[positions].astype(np.int64) << 32 | text_indices)[
            positions + 3 <= offsets[text_indices + 1]
        ]
        self._codes, self._owners = np.divmod(np.unique(entries), 1 << 32)

    def search(self, query: Query | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy a query over the indexed trigrams."""
        if isinstance(query, bytes):
            code = int.from_bytes(query)
            return self._owners[slice(*np.searchsorted(self._codes, [code, code + 1]))]
        if not query.terms:
            return np.arange(self._n_texts)
        postings = sorted(map(self.search, query.terms), key=len)
        return reduce(np.intersect1d if query.needs_all else np.union1d, postings)
