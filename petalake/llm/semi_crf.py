"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over a given set of candidate segments.

A labelling splits each sequence into labelled candidates (entities) and single non-entity tokens. Its score
is the sum of its candidates' scores plus a transition score for each pair of adjacent entities.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from petalake.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets


class Segments(NamedTuple):
    """Each candidate's sequence index and ``[start, end)`` token range, plus the length of each sequence."""

    sequences: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray

    def nodes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each candidate's source and target lattice nodes, and each sequence's first node.

        Nodes are token boundaries, numbered consecutively across sequences.
        """
        seq_offsets = sizes_to_offsets(self.lengths + 1)[:-1]
        return (
            seq_offsets[self.sequences] + self.starts,
            seq_offsets[self.sequences] + self.ends,
            seq_offsets,
        )


class _Path(NamedTuple):
    score: float
    candidate: int
    kind: int
    before: _Path | None


def viable_candidate_mask(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the (candidate, label) pairs that could appear in an optimal labelling.

    A pair can be pruned if its score is not positive even with the best transition on both sides.
    """
    return scores > -2 * max(transitions.max(), 0)


def viterbi_decode(
    segments: Segments, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates and labels on the highest-scoring path, in order. ``scores`` has one column per label."""
    sources, targets, _ = segments.nodes()
    candidates, labels = np.nonzero(viable_candidate_mask(scores, transitions))
    paths_by_end: dict[int, list[_Path]] = defaultdict(list)
    best_paths = [_Path(0.0, -1, -1, None)]
    best_path_ends = [-1]
    for end, candidate, label in sorted(
        zip(targets[candidates].tolist(), candidates.tolist(), labels.tolist())
    ):
        start = int(sources[candidate])
        best_nonadjacent = best_paths[bisect_left(best_path_ends, start) - 1]
        adjacent = (
            (path.score + transitions[path.kind, label], path)
            for path in paths_by_end.get(start, ())
        )
        score, prev_path = max(
            [(best_nonadjacent.score, best_nonadjacent), *adjacent],
            key=lambda option: option[0],
        )
        path = _Path(
            float(score) + float(scores[candidate, label]), candidate, label, prev_path
        )
        paths_by_end[end].append(path)
        if path.score > best_paths[-1].score:
            best_paths.append(path)
            best_path_ends.append(end)
    backtrace, path = [], best_paths[-1]
    while path.before is not None:
        backtrace.append((path.candidate, path.kind))
        path = path.before
    return tuple(np.array(backtrace[::-1], dtype=np.int64).reshape(-1, 2).T)


def marginals(
    segments: Segments, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute (candidate, label) marginal probabilities and expected transition counts with forward-backward."""
    sources, targets, seq_offsets = segments.nodes()
    num_candidates, num_labels = scores.shape
    # Add a single-token arc for each token, using an extra label 0 for "outside".
    token_nodes = concat_ranges(seq_offsets, segments.lengths)
    sources = np.append(sources, token_nodes)
    targets = np.append(targets, token_nodes + 1)
    arc_scores = np.full((len(sources), num_labels + 1), -np.inf)
    arc_scores[:num_candidates, 1:], arc_scores[num_candidates:, 0] = scores, 0
    factors = np.exp(np.pad(transitions, (1, 0)))
    seq_ids = np.searchsorted(seq_offsets, sources, side="right") - 1
    positions = sources - seq_offsets[seq_ids]
    sort_order = np.argsort(positions)
    layers = np.split(sort_order, run_offsets(positions[sort_order])[1:-1])

    forward, backward = np.full(
        (2, seq_offsets[-1] + segments.lengths[-1] + 1, num_labels + 1), -np.inf
    )
    forward[seq_offsets, 0] = backward[seq_offsets + segments.lengths] = 0
    for arcs in layers:
        np.logaddexp.at(
            forward,
            targets[arcs],
            _log_matmul(forward[sources[arcs]], factors) + arc_scores[arcs],
        )
    for arcs in reversed(layers):
        np.logaddexp.at(
            backward,
            sources[arcs],
            _log_matmul(arc_scores[arcs] + backward[targets[arcs]], factors.T),
        )

    prefix_scores = forward[sources[:num_candidates]]
    suffix_scores = (
        scores
        + backward[targets[:num_candidates], 1:]
        - backward[seq_offsets, :1][segments.sequences]
    )
    joint = (
        np.exp(prefix_scores[:, :, None] + suffix_scores[:, None, :]) * factors[:, 1:]
    )
    return joint.sum(axis=1), joint[:, 1:].sum(axis=0)


def span_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return one row of scores per candidate. Each ``features`` column holds a candidate's ``weights`` row indices."""
    return sum(weights.take(feature_ids, axis=0) for feature_ids in features)


def train(
    segments: Segments,
    features: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    epochs: int,
    batch_size: int = 128,
    learning_rate: float = 0.4,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights of the given ``shape`` and transition scores with AdaGrad, maximizing the likelihood of ``labels``.

    Candidates must be sorted by sequence and start. ``labels`` holds each candidate's entity type, or -1 for
    non-entities. Row 0 of the weights is reserved for unknown features and stays 0.
    """
    weights = np.zeros(shape)
    transitions = np.zeros((shape[1], shape[1]))
    weight_accumulator = np.full(shape, 0.1)
    transition_accumulator = np.full(transitions.shape, 10.0)
    batch_starts = range(0, len(segments.lengths), batch_size)
    for start in [*batch_starts] * epochs:
        rows = slice(*np.searchsorted(segments.sequences, [start, start + batch_size]))
        lengths = segments.lengths[start : start + batch_size]
        batch = Segments(
            segments.sequences[rows] - start,
            segments.starts[rows],
            segments.ends[rows],
            lengths,
        )
        score_grads, transition_grads = marginals(
            batch, span_scores(weights, features[:, rows]), transitions
        )

        entities = np.flatnonzero(labels[rows] >= 0)
        entity_labels = labels[rows][entities]
        sources, targets, _ = batch.nodes()
        is_adjacent = targets[entities[:-1]] == sources[entities[1:]]
        score_grads[entities, entity_labels] -= 1
        np.subtract.at(
            transition_grads,
            (entity_labels[:-1][is_adjacent], entity_labels[1:][is_adjacent]),
            1,
        )

        feature_ids, inverse = np.unique(features[:, rows].ravel(), return_inverse=True)
        weight_grads = np.column_stack(
            [
                np.bincount(inverse, np.tile(grad, len(features)))
                for grad in score_grads.T
            ]
        )
        weight_accumulator[feature_ids] += weight_grads**2
        weights[feature_ids] -= (
            learning_rate * weight_grads / np.sqrt(weight_accumulator[feature_ids])
        )
        weights[0] = 0
        transition_accumulator += transition_grads**2
        transitions -= (
            learning_rate * transition_grads / np.sqrt(transition_accumulator)
        )
    return weights.astype(np.float32), transitions


def _log_matmul(log_values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    row_max = log_values.max(axis=1, keepdims=True)
    return np.log(np.exp(log_values - row_max) @ factors) + row_max
