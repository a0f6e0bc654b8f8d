"""Compile byte-level regular expressions into a single minimal deterministic finite automaton (DFA).

Patterns may use literals, escapes, classes, groups, `|`, `?`, `*`, `+` and `{m,n}`, and may begin with
`(?i)` for case-insensitive ASCII matching. Compilation builds Glushkov's position automaton, then applies
the subset construction and Moore's minimisation.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

_TOKEN = re.compile(
    r"\[\^?(?:\\.|[^\]\\])+\]|\\x[0-9a-fA-F]{2}|\\.|\{\d+(?:,\d*)?\}|\(\?:|.", re.DOTALL
)
_REPEAT = re.compile(r"\{(\d+)(,?)(\d*)\}")
_SHORTHANDS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}", "(?:": "("}
_UNSUPPORTED = re.compile(r"[$^]|\\[bBAZ1-9]|\{.+|.*[^\x00-\x7f].*", re.DOTALL)
_LANE_BYTES = 250
_MAX_PATTERNS = 64


@dataclass(frozen=True)
class Automaton:
    """A DFA starting in state 0. `moves[state, byte]` is the next state; `accepts[state]` has a bit per pattern."""

    moves: np.ndarray
    accepts: np.ndarray

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes for a vectorised scan, each beginning in the start state. The leading
        states of each lane are then recomputed from the previous lane until they stop changing.
        """
        transitions = self.moves.ravel().astype(np.int32) << 8
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES))
        lanes = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        states = np.empty(lanes.shape, np.int32)
        state = 0
        for step, column in enumerate(lanes):
            states[step] = state = transitions.take(state + column)
        states = states.T.ravel()[: len(data)]
        pending = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(pending):
            state = transitions[states[pending - 1] + data[pending]]
            changed = (state != states[pending]) & (pending + 1 < len(data))
            states[pending] = state
            pending = pending[changed] + 1
        return states >> 8

    def longest_match(self, data: bytes, start: int) -> int | None:
        """Return the end offset of the longest match at `start`, or None if there is no match."""
        state, end = 0, start if self.accepts[0] else None
        for offset in range(start, len(data)):
            state, prev_state = self.moves.item(state, data[offset]), state
            if self.accepts.item(state):
                end = offset + 1
            elif state != prev_state and (self.moves[state] == state).all():
                break
        return end


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that accepts when the input consumed so far fully matches the pattern."""
    return _compile([pattern], search_backwards=False)


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text backwards and accepts wherever a match of any pattern starts."""
    return _compile(patterns, search_backwards=True)


class _Fragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and its first and last position sets."""

    optional: bool = True
    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()


class _Positions:
    """Glushkov automaton builder that records each position's byte class and the follow relation."""

    def __init__(self) -> None:
        self.classes: list[list[bool]] = []
        self.steps: set[tuple[int, int]] = set()

    def add_pattern(self, pattern: str) -> _Fragment:
        flags = re.IGNORECASE if pattern.startswith("(?i)") else re.NOFLAG
        tokens = deque(
            _SHORTHANDS.get(token, token)
            for token in _TOKEN.findall(pattern.removeprefix("(?i)"))
        )
        if tokens.count("(") != tokens.count(")"):
            raise ValueError(f"unbalanced parentheses in {pattern!r}")
        return self._choice(tokens, flags)

    def _choice(self, tokens: deque[str], flags: int) -> _Fragment:
        alternatives = [_Fragment()]
        while tokens:
            if tokens[0] == "|":
                tokens.popleft()
                alternatives.append(_Fragment())
            else:
                alternatives[-1] = self._then(
                    alternatives[-1], self._repeated(tokens, flags)
                )
        optional, first_sets, last_sets = zip(*alternatives)
        return _Fragment(
            any(optional), frozenset().union(*first_sets), frozenset().union(*last_sets)
        )

    def _repeated(self, tokens: deque[str], flags: int) -> _Fragment:
        atom = [tokens.popleft()]
        while atom.count("(") > atom.count(")"):
            atom.append(tokens.popleft())
        if not (tokens and _REPEAT.fullmatch(tokens[0])):
            return self._atom(atom, flags)
        min_count, comma, max_count = _REPEAT.fullmatch(tokens.popleft()).groups()
        unbounded = bool(comma and not max_count)
        copies = [
            self._atom(atom, flags)
            for _ in range(max(int(max_count or min_count), unbounded))
        ]
        if unbounded:
            self._then(copies[-1], copies[-1])
        copies[int(min_count) :] = [
            copy._replace(optional=True) for copy in copies[int(min_count) :]
        ]
        return reduce(self._then, copies, _Fragment())

    def _atom(self, atom: list[str], flags: int) -> _Fragment:
        if atom[0] == "(":
            return self._choice(deque(atom[1:-1]), flags)
        if _UNSUPPORTED.fullmatch(atom[0]):
            raise ValueError(f"a byte automaton cannot express {atom[0]!r} here")
        regex = re.compile(atom[0].encode(), flags)
        self.classes.append(
            [bool(regex.fullmatch(bytes([byte]))) for byte in range(256)]
        )
        position = frozenset([len(self.classes) - 1])
        return _Fragment(False, position, position)

    def _then(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        self.steps.update((src, dst) for src in head.last for dst in tail.first)
        return _Fragment(
            head.optional and tail.optional,
            head.first | tail.first if head.optional else head.first,
            head.last | tail.last if tail.optional else tail.last,
        )


def _compile(patterns: Sequence[str], search_backwards: bool) -> Automaton:
    """Build a DFA by subset construction: each state is the set of positions the last byte could have matched."""
    if len(patterns) > _MAX_PATTERNS:
        raise ValueError(f"one automaton takes at most {_MAX_PATTERNS} patterns")
    positions = _Positions()
    fragments = [positions.add_pattern(pattern) for pattern in patterns]
    edges = positions.steps
    if search_backwards:
        fragments = [
            _Fragment(fragment.optional, fragment.last, fragment.first)
            for fragment in fragments
        ]
        edges = {(dst, src) for src, dst in edges}

    # Add an extra position for the start. In search mode, it has a self-loop on every byte.
    start = len(positions.classes)
    follow_sets = defaultdict(
        set, {start: {start}.union(*(fragment.first for fragment in fragments))}
    )
    for src, dst in edges:
        follow_sets[src].add(dst)
    classes = np.array([*positions.classes, [search_backwards] * 256]).T
    equiv_classes, byte_to_class = np.unique(classes, axis=0, return_inverse=True)
    positions_by_class = [
        frozenset(np.flatnonzero(equiv_class).tolist()) for equiv_class in equiv_classes
    ]

    states, transitions = [frozenset([start])], []
    state_ids = {states[0]: 0}
    for state in states:
        reachable = frozenset().union(*(follow_sets[position] for position in state))
        targets = [
            reachable & class_positions for class_positions in positions_by_class
        ]
        for target in targets:
            if state_ids.setdefault(target, len(states)) == len(states):
                states.append(target)
        transitions.append([state_ids[target] for target in targets])
    final_sets = [
        fragment.last | {start} if fragment.optional else fragment.last
        for fragment in fragments
    ]
    accepts = [
        sum(1 << i for i, final_set in enumerate(final_sets) if state & final_set)
        for state in states
    ]
    transitions, accepts = _minimise(
        np.array(transitions), np.array(accepts, np.uint64)
    )
    return Automaton(np.ascontiguousarray(transitions[:, byte_to_class]), accepts)


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states, keeping the start as state 0."""
    groups = np.unique(accepts, return_inverse=True)[1]
    num_groups = 0
    while num_groups <= groups.max():
        num_groups = groups.max() + 1
        signatures = np.column_stack([groups, groups[transitions]])
        _, first_states, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    representatives = np.sort(first_states)
    return (
        np.searchsorted(representatives, first_states)[groups][
            transitions[representatives]
        ],
        accepts[representatives],
    )
