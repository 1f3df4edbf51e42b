"""Derive the trigrams a text must contain to match a regular expression.

Queries may produce false positives but never false negatives. They cover lowercased printable
ASCII only, and unsupported parts of a pattern add no constraints.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_ALTERNATIVES = 32
_PRINTABLE = range(ord(" "), ord("~") + 1)
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)

# Nested character classes and class intersections, which Python and Java parse differently.
_JAVA_CLASSES = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def all_of(parts: Iterable[Query]) -> Query:
    flat = frozenset().union(*(p.parts if isinstance(p, AllOf) else {p} for p in parts))
    return next(iter(flat)) if len(flat) == 1 else AllOf(flat)


def any_of(parts: Iterable[Query]) -> Query:
    flat = frozenset().union(*(p.parts if isinstance(p, AnyOf) else {p} for p in parts))
    if MATCH_ALL in flat:
        return MATCH_ALL
    return next(iter(flat)) if len(flat) == 1 else AnyOf(flat)


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _build_substring_query(strings: set[str]) -> Query:
    minimal_strings = [
        s for s in strings if not any(other in s for other in strings - {s})
    ]
    return any_of(
        all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in minimal_strings
    )


def _strings_if_within_limit(strings: set[str]) -> set[str] | None:
    return strings if len(strings) <= _MAX_ALTERNATIVES else None


def _concat_alternatives(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    return (
        prefixes
        and suffixes
        and _strings_if_within_limit({p + s for p in prefixes for s in suffixes})
    )


def _union_alternatives(alternatives: list[set[str] | None]) -> set[str] | None:
    return (
        _strings_if_within_limit(set().union(*alternatives))
        if all(alternatives)
        else None
    )


def _enumerate_matches(nodes: Iterable) -> set[str] | None:
    """Return all strings the parsed regex nodes can match, or None if too many or unsupported."""
    strings = {""}
    for opcode, value in nodes:
        node_matches = None
        if opcode is syntax.LITERAL and value in _PRINTABLE:
            node_matches = {chr(value).lower()}
        elif (
            opcode is syntax.RANGE and value[0] in _PRINTABLE and value[1] in _PRINTABLE
        ):
            node_matches = {chr(code).lower() for code in range(value[0], value[1] + 1)}
        elif opcode is syntax.IN:
            node_matches = _union_alternatives(
                [_enumerate_matches([member]) for member in value]
            )
        elif opcode is syntax.BRANCH:
            node_matches = _union_alternatives(
                [_enumerate_matches(branch) for branch in value[1]]
            )
        elif opcode is syntax.SUBPATTERN:
            node_matches = _enumerate_matches(value[-1])
        elif opcode in _REPEAT_OPCODES and value[1] <= 3:
            node_matches = _union_alternatives(
                [
                    _enumerate_matches(list(value[2]) * n)
                    for n in range(value[0], value[1] + 1)
                ]
            )
        elif opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            node_matches = {""}
        strings = _concat_alternatives(strings, node_matches)
    return strings


def _extract_required_trigrams(nodes: Iterable) -> Query:
    """Split regex nodes into enumerable runs and require the trigrams of one match per run."""
    clauses, run_matches = [], {""}
    for opcode, value in nodes:
        node_matches = _enumerate_matches([(opcode, value)])
        if extended := _concat_alternatives(run_matches, node_matches):
            run_matches = extended
            continue
        clauses.append(_build_substring_query(run_matches))
        run_matches = node_matches or {""}
        if opcode is syntax.BRANCH:
            clauses.append(any_of(map(_extract_required_trigrams, value[1])))
        elif opcode is syntax.SUBPATTERN:
            clauses.append(_extract_required_trigrams(value[-1]))
        elif opcode in _REPEAT_OPCODES:
            clauses.append(
                _extract_required_trigrams(list(value[2]) * min(value[0], 3))
            )
    return all_of([*clauses, _build_substring_query(run_matches)])


def build_trigram_query(pattern: str) -> Query:
    """Return the Boolean trigram query for a regex, or ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_CLASSES.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _extract_required_trigrams(syntax.parse(pattern))
    except (re.error, FutureWarning):
        return MATCH_ALL
