"""Several regular expressions as one deterministic automaton over bytes.

The expressions become one nondeterministic automaton, subset construction makes it deterministic,
and states that no continuation tells apart are merged. A transition is then one array look-up,
however many expressions there are."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as sre
from re import _parser

import numpy as np


@dataclass(frozen=True)
class Automaton:
    """``steps[state * classes + byte_class[byte]]`` is the next state; state 0 is the start.
    Bit k of ``found[state]`` says that expression k has just matched. ``resets`` marks the bytes
    after which every state is the start again: no match holds them."""

    byte_class: np.ndarray
    classes: int
    steps: np.ndarray
    found: np.ndarray
    resets: np.ndarray


class _Graph:
    """Nondeterministic automaton: per state its byte moves and its free moves."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []
        self.progress: dict[int, tuple[int, int]] = {}

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, parsed, at: int, fold: bool) -> int:
        """Append a parsed expression after state ``at`` and return the state it ends in."""
        for kind, value in parsed:
            if kind in (sre.LITERAL, sre.IN):
                end = self.state()
                self.moves[at].append((_bytes(kind, value, fold), end))
                at = end
            elif kind is sre.SUBPATTERN:
                at = self.add(value[3], at, fold)
            elif kind is sre.BRANCH:
                end = self.state()
                for option in value[1]:
                    self.free[self.add(option, at, fold)].append(end)
                at = end
            elif kind is sre.MAX_REPEAT:
                at = self._repeat(*value, at, fold)
            else:
                raise ValueError(f"expressions with {kind} are not supported")
        return at

    def _repeat(self, least, most, inner, at, fold) -> int:
        chain = len(self.moves)
        single = len(inner) == 1 and inner[0][0] in (sre.LITERAL, sre.IN) and most is sre.MAXREPEAT
        for k in range(least):
            at = self.add(inner, at, fold)
            if single:
                self.progress[at] = (chain, k)
        if most is sre.MAXREPEAT:
            loop = self.state()
            self.free[at].append(loop)
            self.free[self.add(inner, loop, fold)].append(loop)
            return loop
        end = self.state()
        self.free[at].append(end)
        for _ in range(most - least):
            at = self.add(inner, at, fold)
            self.free[at].append(end)
        return end

    def closure(self, states) -> frozenset:
        """All states reachable by free moves. Of several positions in one repeat of a byte set only
        the furthest stays: it matches whatever the others do."""
        seen, left = set(states), list(states)
        while left:
            for s in self.free[left.pop()]:
                if s not in seen:
                    seen.add(s)
                    left.append(s)
        furthest: dict[int, int] = {}
        for s in seen:
            if s in self.progress:
                chain, k = self.progress[s]
                furthest[chain] = max(k, furthest.get(chain, -1))
        return frozenset(s for s in seen if s not in self.progress or furthest[self.progress[s][0]] == self.progress[s][1])


def _bytes(kind, value, fold: bool) -> frozenset:
    """The bytes that one literal or character set accepts."""
    chosen: set[int] = set()
    for item, x in [(kind, value)] if kind is sre.LITERAL else value:
        if item is sre.LITERAL:
            chosen.add(x)
        elif item is sre.RANGE:
            chosen.update(range(x[0], x[1] + 1))
        else:
            raise ValueError(f"character sets with {item} are not supported")
    if fold:
        chosen |= {ord(f(chr(b))) for b in chosen if b < 128 for f in (str.lower, str.upper)}
    if max(chosen) > 127:
        raise ValueError("only ASCII characters are supported")
    return frozenset(chosen)


def compile_rules(patterns: Sequence[tuple[str, bool]]) -> Automaton:
    """One automaton that finds every pattern anywhere in a text; the flag ignores ASCII case."""
    graph = _Graph()
    starts, ends = [], []
    for pattern, fold in patterns:
        starts.append(graph.state())
        ends.append(graph.add(_parser.parse(pattern, re.ASCII), starts[-1], fold))
    used = [b for moves in graph.moves for b, _ in moves]
    kinds: dict[tuple, int] = {}
    byte_class = np.array([kinds.setdefault(tuple(b in u for u in used), len(kinds)) for b in range(256)], np.uint8)
    example = [int(np.flatnonzero(byte_class == c)[0]) for c in range(len(kinds))]

    first = graph.closure(starts)
    number, queue, steps = {first: 0}, [first], []
    for subset in queue:
        row = []
        for byte in example:
            after = graph.closure({t for s in subset for b, t in graph.moves[s] if byte in b} | set(starts))
            if after not in number:
                number[after] = len(queue)
                queue.append(after)
            row.append(number[after])
        steps.append(row)
    found = np.array([sum(1 << k for k, e in enumerate(ends) if e in s) for s in queue], np.int64)
    table, found = _merge(np.array(steps), found)
    return Automaton(byte_class, len(kinds), table.ravel().astype(np.int32), found, (table == 0).all(axis=0)[byte_class])


def _merge(table: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states: split groups by where their bytes lead until no group splits."""
    group = np.unique(found, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack((group, group[table])), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    order = {g: k for k, g in enumerate(dict.fromkeys(group.tolist()))}
    group = np.array([order[g] for g in group])
    member = np.unique(group, return_index=True)[1]
    return group[table[member]], found[member]
