"""Word shingles and their exact document frequencies.

Shingle counts are pre-aggregated within each block of texts, then hash-partitioned into buckets and summed.
Each block receives the frequencies of its shingles that occur in more than one text. Even a very common shingle
is therefore shuffled only once per block. Shingles are packed into binary columns, at about eight bytes each,
instead of being stored one per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from petalake.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    ngram_hashes,
    flatten_bytes,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    iter_slices,
)
from petalake.llm.tasks import SLICE_BYTES
from petalake.llm.texts import ALPHANUMERIC, Texts


class Shingles(NamedTuple):
    """Distinct 64-bit shingle hashes per text, their counts within that text, and the offsets delimiting texts."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def extract_shingles(column: pa.Array, size: int) -> Shingles:
    """Extract shingles of ``size`` consecutive words. A shorter text yields one shingle, or none if it has no words."""
    words = Texts.of(column).lowered().words(ALPHANUMERIC)
    # Zero-pad each text so that short texts still produce a full shingle.
    starts = words.bounds + size * np.arange(len(words.bounds))
    padded = np.zeros(starts[-1], dtype=np.uint64)
    padded[concat_ranges(starts[:-1], words.counts())] = words.hashes()
    counts = np.maximum(words.counts() - size + 1, words.counts() > 0)
    hashes = mix64(ngram_hashes(padded, size)[concat_ranges(starts[:-1], counts)])
    offsets = sizes_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    runs = run_offsets(hashes, parent_indices(offsets))
    return Shingles(hashes[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets))


def count_shared_shingles(texts_df: DataFrame, size: int, buckets: int) -> DataFrame:
    """Return, per ``block``, the ``shingles`` found in multiple texts and their document frequencies (``counts``)."""
    block_counts_df = texts_df.select("block", "text").mapInArrow(
        partial(_count_in_blocks, size, buckets),
        "bucket long, block long, shingles binary, counts binary",
    )
    return block_counts_df.groupBy("bucket").applyInArrow(
        _count_in_bucket, "block long, shingles binary, counts binary"
    )


class ShingleFrequencies:
    """Document frequency lookup built from one block's ``count_shared_shingles`` rows."""

    def __init__(self, rows: pa.Table):
        hashes, counts, _ = _unpack_counts(rows)
        unique_hashes, first_indices = np.unique(hashes, return_index=True)
        self._index = pd.Index(unique_hashes)
        self._counts = np.append(counts[first_indices], 1)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the document frequency of each given shingle hash from this block."""
        return self._counts[self._index.get_indexer(hashes)]


def _count_in_blocks(
    size: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        block_offsets = run_offsets(block_ids)
        for start, end in zip(block_offsets, block_offsets[1:]):
            texts = batch["text"][start:end]
            chunk_hashes = [
                extract_shingles(texts[chunk], size).hashes
                for chunk in iter_slices(texts, SLICE_BYTES)
            ]
            hashes, counts = np.unique(np.concatenate(chunk_hashes), return_counts=True)
            bucket_ids = (
                (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            ).view(np.int64)
            offsets = run_offsets(bucket_ids)
            keys = {
                "bucket": bucket_ids[offsets[:-1]],
                "block": np.full(len(offsets) - 1, block_ids[start]),
            }
            yield pa.record_batch(keys | _pack_counts(hashes, counts, offsets))


def _count_in_bucket(rows: pa.Table) -> pa.Table:
    hashes, counts, offsets = _unpack_counts(rows)
    codes, _ = pd.factorize(hashes)
    doc_freqs = np.bincount(codes, counts).astype(np.int64)[codes]
    shared_idx = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_idx, offsets)
    result = pa.table(
        {"block": rows["block"]}
        | _pack_counts(hashes[shared_idx], doc_freqs[shared_idx], offsets)
    )
    return result.filter(np.diff(offsets) > 0)


def _pack_counts(
    hashes: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    return {
        "shingles": to_binary_array(hashes, 8 * offsets),
        "counts": to_binary_array(counts, 8 * offsets),
    }


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (hashes, offsets), (counts, _) = flatten_bytes(rows["shingles"]), flatten_bytes(
        rows["counts"]
    )
    return (
        np.frombuffer(hashes, np.uint64),
        np.frombuffer(counts, np.int64),
        offsets // 8,
    )
