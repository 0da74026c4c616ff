"""Text batches stored in a contiguous byte buffer for vectorized word splitting and hashing."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from petalake.llm.arrays import sizes_to_offsets, flatten_bytes, mix64, parent_indices


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table for ``Texts.mapped`` that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Word byte classes: ASCII letters and digits plus all non-ASCII bytes, or everything except ASCII whitespace.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0d]")


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, each terminated by a newline so that words never cross text boundaries."""

    content: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        """Build a batch from an Arrow string column, treating nulls as empty strings."""
        return cls(
            *flatten_bytes(
                pc.binary_join_element_wise(
                    texts.cast(pa.string()).fill_null(""), "", "\n"
                )
            )
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Texts:
        """Return a copy with ASCII letters lowercased. Offsets are unchanged."""
        return Texts(self.content.lower(), self.bounds)

    def mapped(self, table: bytes) -> np.ndarray:
        """Map each byte through the lookup ``table``."""
        return np.frombuffer(self.content.translate(table), np.uint8)

    def words(self, word_class: bytes) -> Words:
        """Split the texts into maximal runs of bytes in ``word_class``, a ``byte_class`` table."""
        boundaries = np.flatnonzero(
            np.diff(self.mapped(word_class).view(bool), prepend=False)
        )
        return self.cut(boundaries[0::2].copy(), boundaries[1::2].copy())

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Words:
        """Build ``Words`` from start and end byte offsets, which must be sorted."""
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))

    def code_point_offsets(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets relative to each text."""
        if not len(offsets):
            return np.zeros(0, dtype=np.int64)
        continuations = np.flatnonzero(
            np.frombuffer(self.content, np.uint8) & 0xC0 == 0x80
        )
        starts = self.bounds[np.searchsorted(self.bounds, offsets, side="right") - 1]
        return (
            offsets
            - starts
            - np.searchsorted(continuations, offsets)
            + np.searchsorted(continuations, starts)
        )


@dataclass(frozen=True)
class Words:
    """Words stored as byte offsets. Text ``i`` contains the words at indices ``bounds[i]:bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte chunks."""
        content = self.texts.content
        uint64_windows = np.ndarray(
            len(content), "<u8", content + bytes(8), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            return mix64(
                mix64(uint64_windows[starts] << excess_bits)
                + remaining_bytes.view(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        offsets = sizes_to_offsets((lengths[long_words] - 1) >> 3)
        word_idx = parent_indices(offsets)
        starts = self.starts[long_words][word_idx] + 8 * (
            np.arange(len(word_idx)) - offsets[word_idx] + 1
        )
        hashes[long_words] += np.add.reduceat(
            hash_chunks(starts, self.ends[long_words][word_idx] - starts), offsets[:-1]
        )
        return hashes
