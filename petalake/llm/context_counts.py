"""Count the bits that follow each context in a corpus. The output table grows with the number of distinct contexts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from petalake.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    to_binary_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    iter_slices,
)
from petalake.llm.byte_contexts import (
    PACKED_ORDER,
    ByteCode,
    Contexts,
    byte_pairs,
    byte_stream,
    context_hashes,
    word_byte_mask,
    pack_ngrams,
    pack_words,
    unpack_grams,
    word_start_mask,
)
from petalake.llm.mixer import LOGIT_UNIT
from petalake.llm.tasks import BATCH_BYTES, limit_arrow_batch_size
from petalake.llm.texts import Texts

# Additive smoothing for both bit counts, so a predicted probability is never 0 or 1.
_PRIOR_COUNT = 0.4
_SLICE_BYTES, _SORTED_BYTES = 32 << 10, 2 << 20
# Approximate number of event counts a task buffers before flushing them to Spark.
_EVENTS_PER_TALLY = 3 << 20
_TEXT_BYTES_PER_BUCKET = 1 << 20


class _EventCounts(NamedTuple):
    """Occurrence counts of (context, byte pair) events, stored as parallel arrays."""

    contexts: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray


_EVENT_DTYPES = _EventCounts(np.uint64, np.uint16, np.int64)


def count_contexts(
    texts: DataFrame,
    text_bytes: int,
    code: ByteCode,
    orders: Sequence[int],
    normalize: bool,
) -> DataFrame:
    """Return one row per ``context`` hash with its ``count`` and ``logits``.

    ``logits`` holds one byte per tree node, plus a trailing 0 that covers all later nodes. A node visited only once
    gets a logit of 0, since it would only let a training text predict itself. A context that occurs once is
    therefore equivalent to an unseen context and is omitted.
    """
    limit_arrow_batch_size(texts.sparkSession)
    count_partition = partial(
        _count_partition_events,
        orders,
        normalize,
        text_bytes // _TEXT_BYTES_PER_BUCKET + 1,
    )
    partial_counts = texts.mapInArrow(
        count_partition, "bucket long, contexts binary, pairs binary, counts binary"
    )
    by_bucket = partial_counts.repartition("bucket").sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(
        partial(_reduce_buckets, code), "context long, count long, logits binary"
    )


def _merge_events(
    contexts: np.ndarray, pairs: np.ndarray, counts: np.ndarray | None = None
) -> tuple[_EventCounts, np.ndarray]:
    """Sum the counts of identical events and return the merged events with one input index for each.

    Sort key collisions can occasionally leave an event split across several entries.
    """
    # Pack the indices into the low bits of the sort key, which is much faster than argsort.
    index_mask = np.uint64((1 << len(contexts).bit_length()) - 1)
    keys = contexts ^ pairs * GOLDEN_RATIO_64
    keys &= ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    sort_indices = keys.view(np.int64)
    contexts = contexts.take(sort_indices, mode="clip")
    pairs = pairs.take(sort_indices, mode="clip")
    offsets = run_offsets(contexts, pairs)
    run_starts = offsets[:-1]
    totals = np.diff(
        offsets
        if counts is None
        else sizes_to_offsets(counts.take(sort_indices, mode="clip")).take(offsets)
    )
    return _EventCounts(
        contexts.take(run_starts), pairs.take(run_starts), totals
    ), sort_indices.take(run_starts)


def _concat_events(pending: list[_EventCounts]) -> _EventCounts:
    events = _EventCounts(*map(np.concatenate, zip(*pending)))
    pending.clear()
    return events


def _flush_pending(pending: list[_EventCounts]) -> _EventCounts:
    return _merge_events(*_concat_events(pending))[0]


class _SortedCounts:
    """Integer counter backed by sorted runs, which allow cache-friendly merging."""

    def __init__(self) -> None:
        self._runs: list[tuple[np.ndarray, np.ndarray]] = []

    def __len__(self) -> int:
        return sum(len(values) for values, _ in self._runs)

    def add(self, values: np.ndarray) -> None:
        """Count ``values``, sorting the input array in place."""
        values.sort()
        offsets = run_offsets(values)
        self._runs.append((values.take(offsets[:-1], mode="clip"), np.diff(offsets)))

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge all runs and return the sorted distinct values with their counts."""
        if len(self._runs) > 1:
            values, counts = map(np.concatenate, zip(*self._runs))
            self._runs.clear()
            sort_indices = np.argsort(values, kind="stable")
            values = values.take(sort_indices, mode="clip")
            counts = counts.take(sort_indices, mode="clip")
            last_indices = run_offsets(values)[1:] - 1
            cum_counts = np.cumsum(counts, out=counts).take(last_indices, mode="clip")
            self._runs.append(
                (values.take(last_indices, mode="clip"), np.diff(cum_counts, prepend=0))
            )
        return self._runs[0]


class _EventAccumulator:
    """Accumulates event counts across batches of texts.

    Short contexts are counted as raw bytes, so each distinct one is hashed only once.
    """

    def __init__(self, orders: Sequence[int], normalize: bool):
        self._orders, self._normalize = orders, normalize
        self._short = [order for order in orders if order <= PACKED_ORDER]
        self._grams = _SortedCounts()
        self._words = _SortedCounts()
        self._first_pairs = np.zeros(256 * 256, dtype=np.int64)
        self._hashed: list[_EventCounts] = []

    def __len__(self) -> int:
        return (
            len(self._grams)
            + len(self._words)
            + sum(len(events.counts) for events in self._hashed)
        )

    def add(self, texts: pa.Array) -> None:
        """Count every byte of ``texts`` in each of its contexts."""
        stream = byte_stream(texts, self._normalize)
        if self._short:
            self._grams.add(pack_ngrams(stream, self._short[-1]))
        data = np.frombuffer(stream.content, np.uint8)
        starts = np.flatnonzero(word_start_mask(stream))
        sizes = np.diff(starts, append=len(data))
        self._first_pairs += np.bincount(
            data[starts - 1] * np.uint16(256) + data[starts], minlength=256 * 256
        )
        self._words.add(pack_words(stream, starts, sizes))
        if len(long_words := np.flatnonzero(sizes > PACKED_ORDER + 1)):
            self._hashed.append(
                _merge_events(
                    *_count_word_suffix_events(
                        stream, starts.take(long_words), sizes.take(long_words)
                    )
                )[0]
            )
        for order_idx in range(len(self._short), len(self._orders)):
            chunks = (
                byte_stream(texts[text_slice], self._normalize)
                for text_slice in iter_slices(texts, _SLICE_BYTES)
            )
            hashes = np.concatenate(
                [
                    context_hashes(chunk, self._orders)[order_idx].copy()
                    for chunk in chunks
                ]
            )
            self._hashed.append(
                _merge_events(hashes, byte_pairs(stream).astype(np.uint16))[0]
            )

    def merge(self) -> None:
        """Merge the buffered partial counts."""
        for counts in filter(None, (self._grams, self._words)):
            counts.merge()
        if len(self._hashed) > 1:
            self._hashed.append(_flush_pending(self._hashed))

    def events(self) -> Iterator[_EventCounts]:
        """Yield all accumulated event counts in chunks of bounded size."""
        self.merge()
        pending: list[_EventCounts] = []
        for chunk in chain(self._hashed, self._gram_events(), self._word_events()):
            n_pending = sum(len(events.counts) for events in pending)
            if n_pending and n_pending + len(chunk.counts) > _EVENTS_PER_TALLY:
                yield _concat_events(pending)
            pending.append(chunk)
        yield _concat_events(pending)

    def _gram_events(self) -> Iterator[_EventCounts]:
        """Yield the n-gram events for each short order. A single sort of the raw bytes groups all of them."""
        if not self._short:
            return
        ngrams, counts = self._grams.merge()
        cum_counts = sizes_to_offsets(counts)
        for order_idx, order in reversed(list(enumerate(self._short))):
            offsets = run_offsets(ngrams >> np.uint64(8 * (PACKED_ORDER - order)))
            ngrams = ngrams.take(offsets[:-1], mode="clip")
            cum_counts = cum_counts.take(offsets, mode="clip")
            yield _EventCounts(
                *unpack_grams(ngrams, order, self._orders, order_idx),
                np.diff(cum_counts),
            )

    def _word_events(self) -> Iterator[_EventCounts]:
        """Yield the events for word-prefix contexts.

        Words that share a prefix are adjacent after sorting. The context of a word's first byte is the preceding byte.
        """
        words, counts = self._words.merge()
        cum_counts = sizes_to_offsets(counts)
        for order in range(PACKED_ORDER, 0, -1):
            prefixes = words >> np.uint64(8)
            valid_indices = np.flatnonzero(word_byte_mask(prefixes.astype(np.uint8)))
            yield _EventCounts(
                *unpack_grams(words[valid_indices].byteswap(), order, self._orders, -1),
                np.diff(cum_counts)[valid_indices],
            )
            offsets = run_offsets(prefixes)
            words = prefixes.take(offsets[:-1], mode="clip")
            cum_counts = cum_counts.take(offsets, mode="clip")
        pairs = np.flatnonzero(self._first_pairs)
        yield _EventCounts(
            *unpack_grams(pairs.astype(np.uint64).byteswap(), 1, self._orders, -1),
            self._first_pairs[pairs],
        )


def _count_word_suffix_events(
    stream: Texts, starts: np.ndarray, sizes: np.ndarray
) -> _EventCounts:
    """Count the events in long words beyond the bytes covered by ``pack_words``.

    Words are deduplicated first, so each distinct word is expanded only once.
    """
    data = np.frombuffer(stream.content, np.uint8)
    words, word_indices = _merge_events(
        stream.cut(starts, starts + sizes).hashes(), data.take(starts)
    )
    starts = starts.take(word_indices)
    sizes = sizes.take(word_indices)
    word_texts = Texts(
        data.take(concat_ranges(starts, sizes), mode="clip").tobytes(),
        sizes_to_offsets(sizes),
    )
    # With only order 1 requested, the word context is the widest one for every byte except the first.
    hashes = Contexts(word_texts, (1,)).widest
    sizes -= PACKED_ORDER + 1
    suffix_indices = concat_ranges(word_texts.bounds[1:] - sizes, sizes)
    return _EventCounts(
        hashes[suffix_indices],
        byte_pairs(word_texts)[suffix_indices].astype(np.uint16),
        words.counts.repeat(sizes),
    )


def _count_partition_events(
    orders: Sequence[int],
    normalize: bool,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    accumulator = _EventAccumulator(orders, normalize)
    for batch in batches:
        for text_slice in iter_slices(batch["text"], _SORTED_BYTES):
            accumulator.add(batch["text"][text_slice])
            if len(accumulator) >= _EVENTS_PER_TALLY:
                accumulator.merge()
                if len(accumulator) >= 0.7 * _EVENTS_PER_TALLY:
                    yield from (
                        out_batch
                        for events in accumulator.events()
                        for out_batch in _to_bucketed_batches(events, buckets)
                    )
                    accumulator = _EventAccumulator(orders, normalize)
    if accumulator:
        yield from (
            out_batch
            for events in accumulator.events()
            for out_batch in _to_bucketed_batches(events, buckets)
        )


def _to_bucketed_batches(events: _EventCounts, buckets: int) -> list[pa.RecordBatch]:
    bucket_ids = ((events.contexts >> np.uint64(24)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    sort_indices = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids.take(sort_indices))
    packed = [
        to_binary_array(
            column.take(sort_indices, mode="clip"), offsets * column.itemsize
        )
        for column in events
    ]
    table = pa.table(
        [bucket_ids[sort_indices[offsets[:-1]]].astype(np.int64), *packed],
        ["bucket", *_EventCounts._fields],
    )
    return table.to_batches(len(table) * BATCH_BYTES // table.nbytes + 1)


def _reduce_buckets(
    code: ByteCode, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        yield _build_logits_batch(
            code,
            _merge_partial_counts(
                _EventCounts(*map(np.frombuffer, row[1:], _EVENT_DTYPES))
                for row in bucket_rows
            ),
        )


def _merge_partial_counts(partial_counts: Iterable[_EventCounts]) -> _EventCounts:
    """Merge partial counts incrementally, since every task emits counts for the most frequent contexts."""
    pending, n_added = [], 0
    for events in partial_counts:
        pending.append(events)
        n_added += len(events.counts)
        if n_added >= _EVENTS_PER_TALLY // 2:
            pending, n_added = [_flush_pending(pending)], 0
    return _flush_pending(pending)


def _build_logits_batch(code: ByteCode, events: _EventCounts) -> pa.RecordBatch:
    sort_indices = np.argsort(events.contexts)
    offsets = run_offsets(events.contexts[sort_indices])
    counts = np.diff(sizes_to_offsets(events.counts[sort_indices])[offsets])
    repeated = np.flatnonzero(counts > 1)
    run_starts = offsets[repeated]
    sizes = np.diff(offsets)[repeated]
    event_indices = sort_indices[concat_ranges(run_starts, sizes)]

    steps, pair_indices = code.spell(events.pairs[event_indices])
    nodes = steps >> 1
    weights = events.counts[event_indices][pair_indices]
    step_offsets = np.searchsorted(pair_indices, sizes_to_offsets(sizes))
    logit_offsets = sizes_to_offsets(np.maximum.reduceat(nodes, step_offsets[:-1]) + 2)
    logit_indices, inverse = np.unique(
        logit_offsets[parent_indices(step_offsets)] + nodes, return_inverse=True
    )
    zero_counts, one_counts = (
        np.bincount(2 * inverse + (steps & 1), weights, 2 * len(logit_indices))
        .reshape(-1, 2)
        .T
    )
    odds = np.where(
        zero_counts + one_counts > 1,
        (one_counts + _PRIOR_COUNT) / (zero_counts + _PRIOR_COUNT),
        1,
    )
    logits = np.zeros(logit_offsets[-1], dtype=np.int8)
    logits[logit_indices] = np.rint(np.log(odds) / LOGIT_UNIT).clip(-127, 127)
    contexts = events.contexts[sort_indices[run_starts]].view(np.int64)
    return pa.record_batch(
        {
            "context": contexts,
            "count": counts[repeated],
            "logits": to_binary_array(logits, logit_offsets),
        }
    )
