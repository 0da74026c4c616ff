"""Batched Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np

from petalake.llm.arrays import sizes_to_offsets, parent_indices


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and label of each span on the best paths, in order.

    ``scores`` has a row per label and a column per position, and ``offsets`` splits the columns into sequences.
    Every position needs at least one finite score. Ties prefer keeping the current label, then the lowest label.
    """
    trellis = _forward(scores, offsets, penalty)
    num_positions = scores.shape[1]
    non_empty = np.flatnonzero(np.diff(offsets))
    seq_starts = offsets[non_empty]
    ends = offsets[non_empty + 1] - 1

    # Mark the positions where the best path ending in a label switches to that label.
    is_switch = np.zeros(scores.shape, dtype=bool)
    is_switch[:, 1:] = (trellis - trellis.max(axis=0))[:, :-1] < -penalty
    is_switch[:, seq_starts] = True
    switches = np.flatnonzero(is_switch)

    span_labels = np.full(num_positions, -1)
    while len(ends):
        labels = trellis[:, ends].argmax(axis=0)
        starts = (
            switches[
                np.searchsorted(switches, labels * num_positions + ends, side="right")
                - 1
            ]
            % num_positions
        )
        span_labels[starts] = labels
        seq_starts, ends = (
            seq_starts[starts > seq_starts],
            starts[starts > seq_starts] - 1,
        )
    starts = np.flatnonzero(span_labels >= 0)
    return starts, span_labels[starts]


def _forward(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Compute the best path score for each label and position, relative to the best score at the previous position.

    Columns are reordered by time step, longest sequence first, so that each step advances
    all sequences with operations on contiguous columns.
    """
    seq_ids = parent_indices(offsets)
    time_steps = np.arange(len(seq_ids)) - offsets[seq_ids]
    length_ranks = np.argsort(np.argsort(-np.diff(offsets)))
    step_offsets = sizes_to_offsets(np.bincount(time_steps))
    columns = step_offsets[time_steps] + length_ranks[seq_ids]
    trellis = np.empty_like(scores)
    for label, row in enumerate(scores):
        trellis[label, columns] = row
    step_offsets = step_offsets.tolist()
    for prev_start, start, end in zip(step_offsets, step_offsets[1:], step_offsets[2:]):
        prev_scores = trellis[:, prev_start : prev_start + end - start]
        trellis[:, start:end] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -penalty
        )
    return trellis.take(columns, axis=1)
