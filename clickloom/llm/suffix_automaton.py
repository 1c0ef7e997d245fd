"""A suffix automaton over sequences of hashable symbols."""

from __future__ import annotations

from collections.abc import Sequence


class SuffixAutomaton:
    """Accepts every run of symbols of the sequences added so far."""

    def __init__(self) -> None:
        self.steps: list[dict] = [{}]
        self.links: list[int] = [-1]
        self.lengths: list[int] = [0]

    def add(self, sequence: Sequence) -> None:
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)

    def _state(self, length: int, steps: dict, link: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.lengths) - 1

    def _extend(self, last: int, symbol) -> int:
        steps, links, lengths = self.steps, self.links, self.lengths
        known = steps[last].get(symbol)
        if known is not None and lengths[known] == lengths[last] + 1:
            return known
        new = -1 if known is not None else self._state(lengths[last] + 1, {}, 0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = links[at]
        if at < 0:
            return new
        target = steps[at][symbol]
        if lengths[target] != lengths[at] + 1:
            # Only the shorter runs that end in target are seen here: split them off.
            split = self._state(lengths[at] + 1, dict(steps[target]), links[target])
            links[target] = split
            while at >= 0 and steps[at].get(symbol) == target:
                steps[at][symbol] = split
                at = links[at]
            target = split
        if new < 0:
            return target
        links[new] = target
        return new

    def matches(self, sequence: Sequence) -> list[int]:
        """Matching statistics: for each place, the length of the longest run
        ending there that the automaton accepts."""
        steps, links, lengths = self.steps, self.links, self.lengths
        state, length, out = 0, 0, []
        for symbol in sequence:
            while state and symbol not in steps[state]:
                state = links[state]
                length = lengths[state]
            following = steps[state].get(symbol)
            if following is None:
                length = 0
            else:
                state, length = following, length + 1
            out.append(length)
        return out
