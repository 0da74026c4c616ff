"""Generalised suffix automaton: the minimal automaton that recognises every substring of a set of sequences."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

ROOT = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton stored in flat arrays, with at most two states and three arcs per token.

    Attributes:
        lengths: The length of the longest substring that reaches each state.
        links: Each state's suffix link, pointing to its longest suffix that belongs to a different state.
        first_arcs: Each state's offset into ``labels`` and ``targets``, where its arcs are sorted by label.
    """

    lengths: array
    links: array
    first_arcs: array
    labels: array
    targets: array

    @classmethod
    def of(cls, sequences: Iterable[Iterable[int]]) -> SuffixAutomaton:
        """Build the automaton incrementally, in time linear in the number of tokens."""
        builder = _Builder()
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = builder.extend(state, token)
        return cls(
            lengths=array("i", builder.lengths),
            links=array("i", builder.links),
            first_arcs=array("i", accumulate(map(len, builder.arcs), initial=0)),
            labels=array(
                "i", (label for arcs in builder.arcs for label in sorted(arcs))
            ),
            targets=array(
                "i", (arcs[label] for arcs in builder.arcs for label in sorted(arcs))
            ),
        )

    def walk(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        lengths = self.lengths
        links = self.links
        first_arcs = self.first_arcs
        labels = self.labels
        state = length = ROOT
        for token in tokens:
            while True:
                end = first_arcs[state + 1]
                arc = bisect_left(labels, token, first_arcs[state], end)
                if arc < end and labels[arc] == token:
                    state, length = self.targets[arc], length + 1
                    break
                if state == ROOT:
                    break
                state = links[state]
                length = lengths[state]
            yield state, length


class _Builder:
    def __init__(self) -> None:
        self.arcs: list[dict[int, int]] = [{}]
        self.lengths = [0]
        self.links = [-1]

    def extend(self, last: int, token: int) -> int:
        """Append ``token`` to the sequence ending at state ``last`` and return the resulting state."""
        if token in self.arcs[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, self.lengths[last] + 1, ROOT)
        while last >= 0 and token not in self.arcs[last]:
            self.arcs[last][token] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor exactly one token longer than ``state``, cloning a longer successor if needed."""
        successor = self.arcs[state][token]
        if self.lengths[successor] == self.lengths[state] + 1:
            return successor
        clone = self._add_state(
            dict(self.arcs[successor]), self.lengths[state] + 1, self.links[successor]
        )
        self.links[successor] = clone
        while state >= 0 and self.arcs[state].get(token) == successor:
            self.arcs[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(self, arcs: dict[int, int], length: int, link: int) -> int:
        self.arcs.append(arcs)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.arcs) - 1
