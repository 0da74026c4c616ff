"""Byte-pair encoding (BPE) merges compiled into a deterministic finite automaton (DFA) over tokens.

The DFA accepts exactly the token sequences that the merges produce (Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA", 2024). It starts as a single state with a self-loop for every byte.
Each merge of ``left`` and ``right`` is then applied in two steps:

1. Every state with a transition on ``left`` gains one on the merged token, to the target state of ``right``.
2. Transitions on ``left`` are redirected to a copy of their target state that has no transition on ``right``.

All transitions on a token share one target state, so the table stores only that target and each state's excluded
tokens. A merged token is excluded wherever its left token was excluded at the time of the merge. Its column is
therefore placed next to the left token's, so a state's exclusions form a short list of column ranges.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

# Token ids: (left, right, merged).
Merge = tuple[int, int, int]

_NO_TOKEN = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """DFA transition table with a prefix index over the token labels.

    Attributes:
        columns: Column index of each token.
        targets: Target state of each token, stored as the sorted bounds of that state's excluded column ranges.
        longest: Maps every label prefix to the longest token that the prefix starts with.
        shorter: For each token, the longest token that is a proper prefix of its label.
        sizes: Length of each token's label, or 0 if the token is unreachable.
    """

    columns: list[int]
    targets: list[array]
    longest: dict[bytes, int]
    shorter: list[int]
    sizes: list[int]

    @classmethod
    def compile(
        cls, labels: Sequence[bytes], merges: Sequence[Merge]
    ) -> TokenAutomaton:
        """Build the DFA by applying ``merges`` in order. ``labels`` holds the bytes of each token id."""
        reachable = {token for token, label in enumerate(labels) if len(label) == 1}
        _validate_merge_order(labels, reachable, merges)
        columns, widths = _assign_columns(len(labels), merges)
        targets = [array("I")] * len(labels)
        for (left, right, merged), width in zip(merges, widths):
            # Skip merges whose tokens can no longer be adjacent, since they never apply.
            if (
                left in reachable
                and right in reachable
                and not bisect_right(targets[left], columns[right]) % 2
            ):
                reachable.add(merged)
                targets[merged] = targets[right]
                targets[left] = _exclude_columns(
                    targets[left], columns[right], columns[right] + width
                )

        longest = {labels[token]: token for token in reachable}
        shorter = [_NO_TOKEN] * len(labels)
        for token in reachable:
            for prefix_len in range(1, len(labels[token])):
                shorter[token] = longest.setdefault(
                    labels[token][:prefix_len], shorter[token]
                )
        sizes = [
            len(label) if token in reachable else 0
            for token, label in enumerate(labels)
        ]
        return cls(columns, targets, longest, shorter, sizes)

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether every token has a valid transition from the preceding state."""
        states = [(), *(self.targets[token] for token in tokens)]
        return all(
            self.sizes[token] and not bisect_right(state, self.columns[token]) % 2
            for state, token in zip(states, tokens)
        )

    def encode(self, word: bytes) -> list[int]:
        """Encode ``word`` as its unique accepted token sequence.

        Tries the longest match first and backtracks when no transition is valid. Only one path
        reaches each position in the word, so no position is visited twice and the running time is linear.
        """
        columns = self.columns
        targets = self.targets
        longest = self.longest
        shorter = self.shorter
        sizes = self.sizes
        path: list[int] = []
        state: Sequence[int] = ()
        position, length = 0, len(word)
        while position < length:
            for end in range(position + 1, length + 1):
                candidate = longest.get(word[position:end])
                if candidate is None:
                    break
                token = candidate
            while bisect_right(state, columns[token]) % 2:
                token = shorter[token]
                while token == _NO_TOKEN:
                    popped_token = path.pop()
                    position -= sizes[popped_token]
                    state = targets[path[-1]] if path else ()
                    token = shorter[popped_token]
            path.append(token)
            position += sizes[token]
            state = targets[token]
        return path


def _validate_merge_order(
    labels: Sequence[bytes], byte_tokens: set[int], merges: Sequence[Merge]
) -> None:
    if len({labels[token] for token in byte_tokens}) != 256:
        raise ValueError("The vocabulary needs a token for every byte")
    known_tokens = set(byte_tokens)
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                f"The merge that makes {labels[merged]!r} must join earlier tokens into a new one"
            )
        known_tokens.add(merged)


def _assign_columns(
    token_count: int, merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's column and, per merge, the width of its right token plus that token's later descendants.

    A token's descendants are the tokens merged with it on the left, recursively. Their columns follow it, newest first.
    """
    subtree_sizes = [1] * token_count
    offsets: dict[int, int] = {}
    widths = []
    for left, right, merged in reversed(merges):
        offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    columns = [0] * token_count
    next_column = 0
    for token in range(token_count):
        if token not in offsets:
            columns[token] = next_column
            next_column += subtree_sizes[token]
    for left, _, merged in merges:
        columns[merged] = columns[left] + offsets[merged]
    return columns, widths[::-1]


def _exclude_columns(state: array, start: int, end: int) -> array:
    """Return a copy of ``state`` that also excludes the column range ``[start, end)``."""
    start_idx = bisect_left(state, start)
    end_idx = bisect_right(state, end)
    bounds = [
        bound for bound, idx in ((start, start_idx), (end, end_idx)) if idx % 2 == 0
    ]
    return state[:start_idx] + array("I", bounds) + state[end_idx:]
