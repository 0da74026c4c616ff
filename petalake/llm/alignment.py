"""Winnowing and banded local alignment of word hash sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, EDIT = 2, 1


class Alignment(NamedTuple):
    """A local alignment's score, number of matching words and span in the text."""

    score: int
    matched: int
    start: int
    end: int


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash (Schleimer, Wilkerson and Aiken, 2003)."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align_in_band(
    template: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> Alignment:
    """Run banded Smith-Waterman, aligning template word ``i`` within ``band`` of text position ``diagonal + i``."""
    band_offsets = np.arange(2 * band + 1)
    positions = diagonal - band + np.arange(len(template))[:, None] + band_offsets
    is_match = (
        (positions >= 0)
        & (positions < len(text))
        & (text.take(positions, mode="clip") == template[:, None])
    )
    match_scores = np.where(is_match, MATCH, -EDIT)

    # ``is_match[i, j]`` corresponds to ``scores[i + 1, j]``. The extra row and column are zero padding.
    scores = np.zeros((len(template) + 1, len(band_offsets) + 1), dtype=np.int64)
    for row, row_match_scores in enumerate(match_scores):
        from_above = np.maximum(
            np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] - EDIT), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(from_above + EDIT * band_offsets)
            - EDIT * band_offsets
        )

    row, column = np.unravel_index(scores.argmax(), scores.shape)
    matches = []
    while scores[row, column] > 0:
        if (
            scores[row, column]
            == scores[row - 1, column] + match_scores[row - 1, column]
        ):
            row -= 1
            if is_match[row, column]:
                matches.append(int(positions[row, column]))
        elif scores[row, column] == scores[row - 1, column + 1] - EDIT:
            row, column = row - 1, column + 1
        else:
            column -= 1
    if not matches:
        return Alignment(0, 0, 0, 0)
    return Alignment(int(scores.max()), len(matches), matches[-1], matches[0] + 1)
