"""Minimal acyclic transducer: sorted terms in, their ordinals out.

Terms are added in order.  As soon as a term leaves a branch, the states on it
are final and equal ones are merged, so the automaton is minimal at any time.
The output of an arc is the number of terms passed over by taking it; the
outputs along a term add up to its place among all terms.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class _State:
    __slots__ = ("arcs", "final", "terms", "number")

    def __init__(self):
        self.arcs: dict[int, _State] = {}
        self.final = False
        self.terms = 0
        self.number = -1


class Transducer:
    """Built from distinct terms (bytes) in ascending order."""

    def __init__(self, terms: Iterable[bytes]):
        self._known: dict[tuple, _State] = {}
        self._states: list[_State] = []
        root, last = _State(), b""
        branch = [root]
        for term in terms:
            shared = 0
            for a, b in zip(term, last):
                if a != b:
                    break
                shared += 1
            self._merge(branch, last, shared)
            for byte in term[shared:]:
                state = _State()
                branch[-1].arcs[byte] = state
                branch.append(state)
            branch[-1].final = True
            last = term
        self._merge(branch, last, 0)
        self._finish(root)
        self._flatten(root)

    def _finish(self, state: _State) -> _State:
        """The known state equal to this one, or this one, now known."""
        key = (state.final, *((byte, to.number) for byte, to in state.arcs.items()))
        known = self._known.setdefault(key, state)
        if known is state:
            state.number = len(self._states)
            state.terms = state.final + sum(to.terms for to in state.arcs.values())
            self._states.append(state)
        return known

    def _merge(self, branch: list[_State], last: bytes, keep: int) -> None:
        while len(branch) > keep + 1:
            state = branch.pop()
            branch[-1].arcs[last[len(branch) - 1]] = self._finish(state)

    def _flatten(self, root: _State) -> None:
        """Arcs as arrays, ordered by state and byte."""
        arcs = []
        for state in self._states:
            passed = int(state.final)
            for byte, to in state.arcs.items():
                arcs.append((state.number * 256 + byte, to.number, passed))
                passed += to.terms
        self.keys, self.targets, self.outputs = np.array(arcs, np.int64).reshape(-1, 3).T.copy()
        self.finals = np.array([s.final for s in self._states], bool)
        self.start, self.size = root.number, root.terms
        del self._known, self._states

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Ordinal of each term ``data[start:end]``, -1 for unknown ones.  All
        terms move through the states together, one byte at a time."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            found[(starts == ends) & self.finals[self.start]] = 0
            return found
        term = np.arange(len(starts))
        place, ends = starts.astype(np.int64), ends.astype(np.int64)
        state, passed = np.full(len(starts), self.start, np.int64), np.zeros(len(starts), np.int64)
        while len(term):
            over = place == ends
            accepted = over & self.finals[state]
            found[term[accepted]] = passed[accepted]
            term, place, ends, state, passed = (a[~over] for a in (term, place, ends, state, passed))
            key = state * 256 + data[place]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            moves = self.keys[arc] == key
            arc = arc[moves]
            term, place, ends = term[moves], place[moves] + 1, ends[moves]
            state, passed = self.targets[arc], passed[moves] + self.outputs[arc]
        return found
