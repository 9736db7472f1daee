"""Compile a regular expression into a Boolean trigram query that every matching text satisfies.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three
UTF-8 bytes with A-Z lowercased, packed into one integer. Unsupported syntax adds no constraint,
so a query may produce false positives, but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

_MAX_ALTERNATIVES = 16


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = int | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())

# Analysis result for a subpattern: the small set of exact strings it can match, or else a query.
_MatchInfo = set[bytes] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a pattern under `re.ASCII`, or `MATCH_ALL` if no trigram is required."""
    return _as_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def trigrams_in(query: Query) -> set[int]:
    return (
        {query}
        if isinstance(query, int)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(parts: Iterable[Query]) -> Query:
    required = frozenset(parts) - {MATCH_ALL}
    return next(iter(required)) if len(required) == 1 else AllOf(required)


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = frozenset(parts)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Take the cross product of adjacent string sets up to a size limit, and AND the results."""
    required, exact_strings = [], {b""}
    for match_info in (part for node in nodes for part in _analyze_node(*node)):
        if not isinstance(match_info, set):
            required += [_as_query(exact_strings), match_info]
            exact_strings = {b""}
        elif len(exact_strings) * len(match_info) > _MAX_ALTERNATIVES:
            required.append(_as_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_node(opcode: int, value: object) -> list[_MatchInfo]:
    """Return the match info for one node of the parsed pattern, as consecutive parts."""
    match opcode:
        case syntax.LITERAL:
            return [_analyze_char_class([(opcode, value)])]
        case syntax.IN:
            return [_analyze_char_class(value)]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return []
        case syntax.SUBPATTERN:
            _, added_flags, _, nodes = value
            return [MATCH_ALL if added_flags & re.UNICODE else _analyze_sequence(nodes)]
        case syntax.BRANCH:
            return [
                _analyze_alternation([_analyze_sequence(nodes) for nodes in value[1]])
            ]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, nodes = value
            body = _analyze_sequence(nodes)
            if (min_repeats, max_repeats) == (0, 1):
                return [_analyze_alternation([body, {b""}])]
            required = [body] * min(min_repeats, 3)
            return (
                required
                if max_repeats == len(required)
                else [*required, MATCH_ALL, *required]
            )
    return [MATCH_ALL]


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyze_char_class(members: list[tuple]) -> _MatchInfo:
    code_points: set[int] = set()
    for opcode, value in members:
        if opcode is syntax.LITERAL:
            code_points.add(value)
        elif opcode is syntax.RANGE and value[1] - value[0] < _MAX_ALTERNATIVES:
            code_points.update(range(value[0], value[1] + 1))
        else:
            return MATCH_ALL
    return {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }
