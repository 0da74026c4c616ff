"""Improved consistent weighted sampling (Ioffe, 2010) with LSH banding."""

from __future__ import annotations

import numpy as np

from petalake.llm.arrays import GOLDEN_RATIO_64, mix64

_ELEMENTS_PER_STEP = 256


class WeightedSampler:
    """Weighted MinHash: samples of two sets collide with probability equal to their weighted Jaccard similarity."""

    def __init__(self, count: int):
        self._seeds = (
            mix64(np.arange(1, 5 * count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
            .astype(np.uint32)
            .reshape(5, count, 1)
        )
        self._places = np.arange(count)

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each sample's element and level. ``elements`` are hashes; ``weights`` must be positive."""
        min_log_a = np.full(len(self._places), np.inf, dtype=np.float32)
        samples = np.zeros(len(self._places), dtype=np.uint64)
        for start in range(0, len(elements), _ELEMENTS_PER_STEP):
            chunk = slice(start, start + _ELEMENTS_PER_STEP)
            draws = self._uniform_draws(elements[chunk])
            # r, c, beta and a follow the paper's notation; levels corresponds to its t.
            r = -np.log(draws[0] * draws[1])
            c = -np.log(draws[2] * draws[3])
            beta = draws[4]
            levels = np.floor(np.log(weights[chunk], dtype=np.float32) / r + beta)
            log_a = np.log(c) - r * (levels - beta + 1)
            min_idx = self._places, log_a.argmin(axis=1)
            candidates = (
                elements[chunk][min_idx[1]]
                + levels[min_idx].astype(np.int64).view(np.uint64) * GOLDEN_RATIO_64
            )
            samples = np.where(log_a[min_idx] < min_log_a, candidates, samples)
            min_log_a = np.minimum(log_a[min_idx], min_log_a)
        return samples

    def band_keys(
        self, elements: np.ndarray, weights: np.ndarray, num_bands: int
    ) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all of their samples in that band match."""
        sample_hashes = mix64(
            self.samples(elements, weights) + self._places.astype(np.uint64)
        )
        return sample_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)

    def _uniform_draws(self, elements: np.ndarray) -> list[np.ndarray]:
        """Generate five uniform values in (0, 1) per (sample, element) pair, determined only by that pair."""
        low = elements.astype(np.uint32)
        high = (elements >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        draws = []
        for seeds in self._seeds:
            state = (low ^ seeds) * high
            state ^= state >> np.uint32(16)
            state *= np.uint32(0x85EBCA6B)
            state >>= np.uint32(9)
            draws.append(
                (state.view(np.int32).astype(np.float32) + np.float32(0.5))
                * np.float32(2**-23)
            )
        return draws
