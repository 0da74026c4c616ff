"""Online logistic mixing of bit predictions, based on Mahoney's PAQ and vectorized across texts.

Every text starts from the same weights and updates them block by block, so each block is predicted using only
the preceding ones. The cost of a text is therefore a true code length, independent of the other texts.

Per-byte and per-bit lookups use ``mode="clip"``, which is about twice as fast as NumPy's default bounds checking.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from petalake.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    mix64,
    concat_ranges,
    run_offsets,
)
from petalake.llm.byte_contexts import ByteCode, Contexts, byte_pairs
from petalake.llm.texts import Texts

LOGIT_UNIT = 1 / 12
# The gate selects a weight set by bucketing the training count of the current word prefix at these thresholds.
GATE_COUNTS = (2, 8, 128)

_GATES = len(GATE_COUNTS) + 1
# Initial weight of the word predictor for each gate. The other predictors share the remainder.
_WORD_WEIGHTS = (0.0, 0.3, 0.6, 0.85)
_FIRST_BLOCK_BYTES = 128
_LARGEST_BLOCK_BYTES = 16_384
# Prior strength: how much evidence it takes to move the weights and refinements from their initial values.
_WEIGHT_INERTIA, _REFINEMENT_INERTIA = 100.0, 50.0
_REFINED_NODES, _REFINED_LEVELS = 32, 4
_CELLS = _REFINED_NODES * _REFINED_LEVELS
_MAX_LOGIT, _MAX_REFINEMENT = 12, 0.9
# Bytes mixed per batch, small enough for the working arrays to fit in the CPU cache.
_MIXED_BYTES = 32 << 10
# The most frequent contexts get a separate hash table, also sized to fit in the CPU cache.
_COMMON_CONTEXTS = 1 << 16
# A byte's address packs, from high to low bits: logit offset, encoding table offset and code length.
_SPELLING_BITS, _LENGTH_BITS = 22, 6
_PLACE_UNIT = 1 << (_SPELLING_BITS + _LENGTH_BITS)
_CACHED_CONTEXTS, _CACHED_NODES = 1 << 19, 32
# Nodes per cache layer. Layering keeps the hot nodes of all contexts close together in memory.
_LAYER_NODES = 16
# Sentinel gate values: a context the worker has not seen yet, and a context it does not cache.
_UNMET, _UNCACHED = 254, 255


class ContextIndex:
    """Hash index keyed by full context hash. Most lookups take one probe; collisions overflow to a smaller table."""

    def __init__(self, contexts: np.ndarray):
        self.absent = len(contexts)
        self._contexts = np.append(contexts, np.uint64(0))
        self._tables: list[np.ndarray] = []
        rows = np.arange(len(contexts), dtype=np.int32)
        keys = contexts
        while len(rows) or not self._tables:
            table = np.full(
                1 << (2 * len(rows) + (1 << 14)).bit_length(),
                self.absent,
                dtype=np.int32,
            )
            slots = _slots(keys, table)
            np.minimum.at(table, slots, rows)
            collisions = np.flatnonzero(self._contexts[table[slots]] != contexts[rows])
            rows = rows[collisions]
            keys = mix64(keys[collisions])
            self._tables.append(table)
        self._common = None
        if len(contexts) > _COMMON_CONTEXTS:
            rows = np.arange(
                _COMMON_CONTEXTS, dtype=np.min_scalar_type(_COMMON_CONTEXTS - 1)
            )
            self._common = np.full(4 * len(rows), rows[-1])
            np.minimum.at(self._common, _slots(contexts[rows], self._common), rows)

    def rows_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return the first row index of each context, or ``absent`` if it is not found."""
        if self._common is None:
            return self._probe(contexts, contexts, *self._tables)
        rows = self._common.take(_slots(contexts, self._common), mode="clip").astype(
            np.intp
        )
        misses = np.flatnonzero(self._contexts.take(rows, mode="clip") != contexts)
        remaining = contexts.take(misses, mode="clip")
        rows[misses] = self._probe(remaining, remaining, *self._tables)
        return rows

    def _probe(
        self,
        contexts: np.ndarray,
        keys: np.ndarray,
        table: np.ndarray,
        *overflow: np.ndarray,
    ) -> np.ndarray:
        rows = table.take(_slots(keys, table), mode="clip").astype(np.intp)
        misses = np.flatnonzero(self._contexts.take(rows, mode="clip") != contexts)
        misses = misses[rows[misses] != self.absent]
        if overflow and len(misses):
            rows[misses] = self._probe(contexts[misses], mix64(keys[misses]), *overflow)
        else:
            rows[misses] = self.absent
        return rows


def _slots(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(65 - len(table).bit_length())).view(np.int64)


@dataclass(frozen=True)
class ContextTable:
    """Trained statistics for a set of contexts. Unknown contexts map to an extra sentinel row with zero logits.

    Attributes:
        logits: Log odds of a 1 bit, in units of ``LOGIT_UNIT``, indexed by context start offset plus tree node.
        last_nodes: For each context, the node at and after which all logits are 0.
        gates: The gate for each context, used when the context is a word prefix.
    """

    index: ContextIndex
    logits: np.ndarray
    starts: np.ndarray
    last_nodes: np.ndarray
    gates: np.ndarray

    @classmethod
    def of(cls, contexts: pa.Array, counts: pa.Array, logits: pa.Array) -> ContextTable:
        """Build a table from ``count_contexts`` rows. Duplicates are allowed; earlier rows are faster to look up."""
        content, bounds = flatten_bytes(logits)
        return cls(
            ContextIndex(contexts.to_numpy().view(np.uint64)),
            np.frombuffer(content + bytes(1), np.int8),
            bounds,
            np.append(np.diff(bounds) - 1, 0).astype(np.uint8),
            np.searchsorted(
                GATE_COUNTS, np.append(counts.to_numpy(), 0), side="right"
            ).astype(np.uint8),
        )

    def logits_at(
        self, rows: np.ndarray, parent_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the logit of each node in its corresponding context, ``rows[parent_indices]``."""
        nodes = np.minimum(
            nodes, self.last_nodes.take(rows).take(parent_indices, mode="clip")
        )
        return self.logits.take(
            self.starts.take(rows).take(parent_indices, mode="clip") + nodes,
            mode="clip",
        )


class BitPredictors:
    """The part of the model held in memory on every worker.

    A byte's widest context determines its other contexts. When a worker first sees a common widest context, it caches
    the logits of all those contexts contiguously, so later lookups take a single read. The cache has a fixed size
    and does not affect results.
    """

    def __init__(self, code: ByteCode, orders: tuple[int, ...], frequent: ContextTable):
        self.code = code
        self.orders = orders
        self.frequent = frequent
        num_cached = min(frequent.index.absent, _CACHED_CONTEXTS)
        self._gates = np.append(np.full(num_cached, _UNMET), _UNCACHED).astype(np.uint8)
        self._cache_size = num_cached * _CACHED_NODES
        # Per-bit logits for the current stream's uncached bytes are stored after the cache.
        self._logits = _aligned_zeros(
            self._cache_size + self._cache_size // 8, len(orders) + 1
        )
        self._spellings = _build_encoding_table(code, num_cached)
        self._addresses = (code.firsts << _LENGTH_BITS) + code.lengths
        self._uncached_pairs = (
            np.maximum.reduceat(code.steps >> 1, code.firsts) >= _CACHED_NODES
        )

    def __reduce__(self) -> tuple:
        return BitPredictors, (self.code, self.orders, self.frequent)

    def predict(self, stream: Texts, rare: ContextTable | None) -> _Predictions:
        """Return per-context predictions for the bits of ``stream``. The result is only valid until the next call."""
        contexts = Contexts(stream, self.orders)
        pairs = byte_pairs(stream).astype(np.intp)
        rows = self.frequent.index.rows_of(contexts.widest)
        gates = self._gates.take(rows, mode="clip")
        unseen = np.flatnonzero(gates == _UNMET)
        new_rows, first_indices = np.unique(rows[unseen], return_index=True)
        self._remember(new_rows, contexts.hashes_at(unseen[first_indices]))
        gates[unseen] = self._gates[rows[unseen]]

        uncached = np.flatnonzero(
            (gates == _UNCACHED) | self._uncached_pairs.take(pairs, mode="clip")
        )
        logits, gates[uncached] = self._look_up(
            contexts.hashes_at(uncached), pairs[uncached], rare
        )
        if self._cache_size + len(logits) > len(self._logits):
            cache = self._logits[: self._cache_size]
            self._logits = _aligned_zeros(len(cache) + 2 * len(logits), logits.shape[1])
            self._logits[: len(cache)] = cache
        self._logits[self._cache_size :][: len(logits)] = logits
        logit_offsets = (
            self._cache_size + sizes_to_offsets(self.code.lengths[pairs[uncached]])[:-1]
        )
        addresses = np.multiply(rows, _LAYER_NODES * _PLACE_UNIT, out=rows)
        addresses[uncached] = logit_offsets * _PLACE_UNIT + (
            len(self.code.steps) << _LENGTH_BITS
        )
        addresses += self._addresses.take(pairs, mode="clip")

        by_gate = [np.flatnonzero(gates == gate) for gate in range(_GATES)]
        addresses = np.concatenate(
            [addresses.take(positions, mode="clip") for positions in by_gate]
        )
        return _Predictions(
            by_gate, addresses.view(np.uint64), self._logits, self._spellings
        )

    def _remember(self, rows: np.ndarray, hashes: np.ndarray) -> None:
        context_rows = [self.frequent.index.rows_of(keys) for keys in hashes]
        parent_indices = np.arange(len(rows))[:, None]
        nodes = np.arange(_CACHED_NODES, dtype=np.uint8)
        logits = np.stack(
            [
                self.frequent.logits_at(idx, parent_indices, nodes)
                for idx in context_rows
            ],
            axis=-1,
        )
        layers = self._logits[: self._cache_size].reshape(
            _CACHED_NODES // _LAYER_NODES, -1, _LAYER_NODES, len(hashes)
        )
        layers[:, rows] = np.split(logits, len(layers), axis=1)
        self._gates[rows] = self.frequent.gates.take(context_rows[-1])

    def _look_up(
        self, hashes: np.ndarray, pairs: np.ndarray, rare: ContextTable | None
    ) -> tuple[np.ndarray, ...]:
        """Return the logits for the bits of ``pairs`` (one column per context) and the gate of each pair."""
        steps, parent_indices = self.code.spell(pairs)
        frequent = self.frequent
        nodes = (steps >> 1).astype(np.uint8)
        lengths = self.code.lengths.take(pairs)
        logits = np.empty((len(steps), len(hashes)), dtype=np.int8)
        bounds = sizes_to_offsets(lengths)
        for column, keys in zip(logits.T, hashes):
            rows = frequent.index.rows_of(keys)
            column[:] = frequent.logits_at(rows, parent_indices, nodes)
            if rare and len(missing := np.flatnonzero(rows == frequent.index.absent)):
                rare_rows = rare.index.rows_of(keys[missing])
                idx = concat_ranges(bounds[missing], lengths[missing])
                column[idx] = rare.logits_at(
                    rare_rows,
                    np.arange(len(rare_rows)).repeat(lengths[missing]),
                    nodes[idx],
                )
        # The last context is the word prefix, which determines the gate.
        gates = frequent.gates.take(rows)
        if rare and len(missing):
            gates[missing] = rare.gates.take(rare_rows)
        return logits, gates


def _aligned_zeros(num_rows: int, num_columns: int) -> np.ndarray:
    """Allocate a zero-filled int8 matrix aligned to a CPU cache line."""
    buffer = np.zeros(num_rows * num_columns + 64, dtype=np.int8)
    return buffer[-buffer.ctypes.data % 64 :][: num_rows * num_columns].reshape(
        num_rows, num_columns
    )


def _build_encoding_table(code: ByteCode, num_cached: int) -> np.ndarray:
    """Pack ``code.steps`` twice: first for cached bytes, then for uncached bytes.

    Each bit's entry is ``256 * offset + step``. ``offset`` locates its logits relative to the byte's logit offset.
    ``step`` encodes its tree node and bit value, with nodes that share a refinement collapsed into one.
    """
    depths = np.arange(len(code.steps)) - code.firsts.repeat(code.lengths)
    nodes = code.steps.astype(np.intp) >> 1
    steps = 2 * np.minimum(nodes, _REFINED_NODES - 1) + (code.steps & 1)
    cache_offsets = (
        nodes // _LAYER_NODES * _LAYER_NODES * num_cached + nodes % _LAYER_NODES
    )
    return np.concatenate(
        [
            (256 * offsets + steps).astype(np.uint32)
            for offsets in (cache_offsets, depths)
        ]
    )


class _Predictions(NamedTuple):
    """Predictions for a stream's bytes, sorted by gate so that bytes in the same block and gate are contiguous.

    Attributes:
        by_gate: For each gate, the positions of its bytes in the stream.
    """

    by_gate: list[np.ndarray]
    addresses: np.ndarray
    logits: np.ndarray
    spellings: np.ndarray

    def first_from(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the first byte at or after each stream position, with one column per gate."""
        offsets = sizes_to_offsets(
            [len(gate_positions) for gate_positions in self.by_gate]
        )[:-1]
        return (
            np.stack(
                [
                    gate_positions.searchsorted(positions)
                    for gate_positions in self.by_gate
                ],
                axis=-1,
            )
            + offsets
        )

    def bits_of(
        self, byte_indices: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-context logits and the step for each bit of the given bytes, and ``bounds`` as bit offsets."""
        addresses = self.addresses.take(byte_indices, mode="clip")
        lengths = addresses & ((1 << _LENGTH_BITS) - 1)
        addresses >>= _LENGTH_BITS
        bit_offsets = sizes_to_offsets(lengths.view(np.int64))
        # The cumulative sum advances by one per bit within a byte, then jumps to the next byte's address.
        indices = np.ones(bit_offsets[-1], dtype=np.uint64)
        indices[0], indices[bit_offsets[1:-1]] = (
            addresses[0],
            addresses[1:] - addresses[:-1] - lengths[:-1] + 1,
        )
        np.cumsum(indices, out=indices)
        encoded = self.spellings.take(
            indices.view(np.int64) & ((1 << _SPELLING_BITS) - 1), mode="clip"
        )
        indices = np.right_shift(indices, _SPELLING_BITS, out=indices).view(np.int64)
        indices += encoded >> 8
        inputs = self.logits.take(indices, axis=0, mode="clip").T.astype(
            np.float32, order="C"
        )
        inputs *= np.float32(LOGIT_UNIT)
        return inputs, encoded.astype(np.uint8), bit_offsets.take(bounds)


class _Runs(NamedTuple):
    """Runs of consecutive bits with the same text and gate, ordered by text and delimited by ``bounds``."""

    texts: np.ndarray
    gates: np.ndarray
    bounds: np.ndarray


def code_lengths(
    stream: Texts, predictors: BitPredictors, rare: ContextTable | None = None
) -> np.ndarray:
    """Return each text's code length in bits. Block sizes double because updates have diminishing returns.

    ``rare`` holds the contexts of these texts that are in the model but not in its frequent table.
    """
    predictions = predictors.predict(stream, rare)
    order = np.argsort(-np.diff(stream.bounds))
    starts = stream.bounds[order]
    sizes = np.diff(stream.bounds)[order]
    mixer = _Mixer(len(stream), len(predictors.orders) + 1)
    offset, ends = 0, predictions.first_from(starts)
    while offset < sizes[0]:
        block_size = min(max(offset, _FIRST_BLOCK_BYTES), _LARGEST_BLOCK_BYTES)
        remaining = sizes[sizes > offset] - offset
        chunk_sizes = np.minimum(remaining, block_size)
        num_unfinished = np.count_nonzero(remaining > block_size)
        begins = ends[: len(remaining)]
        ends = predictions.first_from(starts[: len(remaining)] + offset + chunk_sizes)
        text_ids, gates = np.nonzero(ends > begins)
        run_starts = begins[text_ids, gates]
        run_lengths = (ends - begins)[text_ids, gates]
        for low, high in pairwise(
            run_offsets(
                sizes_to_offsets(chunk_sizes)[text_ids] // _MIXED_BYTES
            ).tolist()
        ):
            byte_indices = concat_ranges(run_starts[low:high], run_lengths[low:high])
            inputs, steps, bounds = predictions.bits_of(
                byte_indices, sizes_to_offsets(run_lengths[low:high])
            )
            mixer.learn(
                inputs,
                steps,
                _Runs(text_ids[low:high], gates[low:high], bounds),
                num_unfinished,
            )
        offset += block_size
    return mixer.costs[np.argsort(order)]


class _Mixer:
    """Per-text mixer state: gated weights and an adaptive probability map that refines the mixed probability."""

    def __init__(self, num_texts: int, inputs: int):
        ratios = 3.0 ** np.arange(inputs - 1)
        initial_weights = [
            [*((1 - word_weight) * ratios / ratios.sum()), word_weight]
            for word_weight in _WORD_WEIGHTS
        ]
        self._weights = np.tile(initial_weights, (num_texts, 1, 1))
        self._curvatures = np.tile(
            _WEIGHT_INERTIA * np.eye(inputs), (num_texts, _GATES, 1, 1)
        )
        self._cell_errors = np.zeros(num_texts * _CELLS, dtype=np.float32)
        self._cell_variances = np.full_like(self._cell_errors, _REFINEMENT_INERTIA)
        self.costs = np.zeros(num_texts)

    def learn(
        self, inputs: np.ndarray, steps: np.ndarray, runs: _Runs, num_unfinished: int
    ) -> None:
        """Add the log loss of a block of ``steps`` to each text's cost, then update the mixer state.

        Only the first ``num_unfinished`` texts are updated, since the others have no blocks left.
        """
        text_ids, gates, bounds = runs
        sizes = np.diff(bounds)
        bits = steps & 1
        weights = -self._weights[text_ids, gates].astype(np.float32).T
        mixed = weights[0].repeat(sizes)
        mixed *= inputs[0]
        for input_weights, logits in zip(weights[1:], inputs[1:]):
            terms = input_weights.repeat(sizes)
            terms *= logits
            mixed += terms
        np.exp(mixed.clip(-_MAX_LOGIT, _MAX_LOGIT, out=mixed), out=mixed)
        mixed += 1
        np.divide(1, mixed, out=mixed)
        variances = 1 - mixed
        variances *= mixed

        # The adaptive probability map corrects each prediction using past errors for its node and probability bin.
        active = slice(text_ids[0] * _CELLS, (text_ids[-1] + 1) * _CELLS)
        cells = (
            (text_ids * _CELLS - active.start)
            .astype(np.min_scalar_type(active.stop - active.start))
            .repeat(sizes)
        )
        cells += (steps >> 1) * _REFINED_LEVELS + np.multiply(
            mixed, _REFINED_LEVELS, out=terms
        ).astype(np.uint8)
        cells = cells.astype(np.intp)
        cell_errors = self._cell_errors[active]
        cell_variances = self._cell_variances[active]
        refined = (
            (cell_errors / cell_variances)
            .clip(-_MAX_REFINEMENT, _MAX_REFINEMENT)
            .take(cells, mode="clip")
        )
        refined *= variances
        refined += mixed
        refined -= bits ^ 1
        np.log2(np.abs(refined, out=refined), out=terms)
        np.subtract.at(self.costs, text_ids, np.add.reduceat(terms, bounds[:-1]))

        if count := np.searchsorted(text_ids, num_unfinished):
            end = bounds[count]
            errors = np.subtract(bits[:end], mixed[:end], out=terms[:end])
            variances = variances[:end]
            cell_errors += np.bincount(cells[:end], errors, len(cell_errors))
            cell_variances += np.bincount(cells[:end], variances, len(cell_variances))
            self._adapt(
                inputs[:, :end],
                errors,
                variances,
                _Runs(text_ids[:count], gates[:count], bounds[: count + 1]),
            )

    def _adapt(
        self, inputs: np.ndarray, errors: np.ndarray, variances: np.ndarray, runs: _Runs
    ) -> None:
        """Update the weights with an online Newton step. The inputs are too correlated for plain gradient descent."""
        text_ids = runs.texts
        gates = runs.gates
        run_starts = runs.bounds[:-1]
        sums = np.empty((len(inputs), len(inputs) + 1, len(text_ids)), dtype=np.float32)
        weighted = np.empty_like(errors)
        terms = np.empty_like(errors)
        for i, logits in enumerate(inputs):
            sums[i, -1] = np.add.reduceat(
                np.multiply(logits, errors, out=terms), run_starts
            )
            np.multiply(logits, variances, out=weighted)
            for j in range(i, len(inputs)):
                np.multiply(weighted, inputs[j], out=terms)
                sums[i, j] = sums[j, i] = np.add.reduceat(terms, run_starts)
        hessians = self._curvatures[text_ids, gates] + sums[:, :-1].T
        self._curvatures[text_ids, gates] = hessians
        self._weights[text_ids, gates] += np.linalg.solve(
            hessians, sums[:, -1].T[:, :, None]
        )[:, :, 0]
