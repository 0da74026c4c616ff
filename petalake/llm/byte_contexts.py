"""Encode texts as streams of binary decisions and hash the contexts used to predict each decision."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from petalake.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, mix64
from petalake.llm.texts import Texts

# Terminator for every text. This byte never occurs in valid UTF-8.
END_OF_TEXT = 0xFF
# Maximum context length, in bytes, that fits in one 64-bit integer together with the following byte.
PACKED_ORDER = 7

_SPACE = np.uint8(0x20)
_INVERSE_GOLDEN_RATIO_64 = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


@dataclass(frozen=True)
class ByteCode:
    """A Huffman code conditioned on the previous byte. Typical text takes well under four bits per byte.

    Each byte is passed together with its predecessor, as the pair ``256 * previous + byte``.

    Attributes:
        steps: Binary decisions of all codewords, each as ``2 * node + bit``. More frequent tree nodes have lower ids.
        firsts: Start offset of each pair's decisions in ``steps``.
    """

    steps: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pair_counts: np.ndarray) -> ByteCode:
        """Build the code from the counts of all byte pairs. Unseen pairs still get a codeword of moderate length."""
        rows = [tuple(row) for row in pair_counts.reshape(256, 256).tolist()]
        trees = {row: _huffman_paths(row) for row in set(rows)}
        paths = [path for row in rows for path in trees[row]]
        lengths = np.array([len(path) for path in paths])
        return cls(
            np.fromiter(chain.from_iterable(paths), np.int16),
            sizes_to_offsets(lengths)[:-1],
            lengths,
        )

    def spell(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``pairs``, returning the concatenated binary decisions and the pair index of each decision."""
        lengths = self.lengths.take(pairs)
        pair_indices = np.repeat(np.arange(len(pairs)), lengths)
        step_indices = (self.firsts.take(pairs) - sizes_to_offsets(lengths)[:-1]).take(
            pair_indices
        )
        step_indices += np.arange(len(step_indices))
        return self.steps.take(step_indices), pair_indices


def _huffman_paths(counts: Sequence[int]) -> list[list[int]]:
    min_count = (sum(counts) >> 16) + 1
    heap = sorted((max(count, min_count), [byte]) for byte, count in enumerate(counts))
    paths: list[list[int]] = [[] for _ in heap]
    for node in reversed(range(len(heap) - 1)):
        (left_count, left_bytes), (right_count, right_bytes) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        for bit, subtree_bytes in enumerate((left_bytes, right_bytes)):
            for byte in subtree_bytes:
                paths[byte].insert(0, 2 * node + bit)
        heapq.heappush(heap, (left_count + right_count, left_bytes + right_bytes))
    return paths


def byte_stream(column: pa.Array, normalize: bool) -> Texts:
    """Convert a text column to a byte stream, terminating each text with ``END_OF_TEXT``.

    If ``normalize`` is set, lowercase ASCII letters and normalize whitespace to a single space after every word.
    """
    texts = Texts.of(column)
    data = np.frombuffer(texts.content, np.uint8).copy()
    if not normalize:
        data[texts.bounds[1:] - 1] = END_OF_TEXT
        return Texts(data.tobytes(), texts.bounds)
    data += _between(data, b"AZ") * np.uint8(32)
    np.maximum(data, _between(data, b"\t\r") * _SPACE, out=data)
    in_word = data != _SPACE
    mask = in_word | np.roll(in_word, 1)
    ends = texts.bounds[1:] - np.searchsorted(np.flatnonzero(~mask), texts.bounds[1:])
    return Texts(
        np.insert(data[mask], ends, END_OF_TEXT).tobytes(),
        np.append(0, ends) + np.arange(len(texts) + 1),
    )


def _between(data: np.ndarray, limits: bytes) -> np.ndarray:
    return data - np.uint8(limits[0]) <= limits[1] - limits[0]


def word_start_mask(stream: Texts) -> np.ndarray:
    """Return a mask of the bytes that start a text or follow a non-alphanumeric ASCII byte."""
    previous = np.roll(np.frombuffer(stream.content, np.uint8), 1)
    previous[stream.bounds[:-1]] = END_OF_TEXT
    return ~word_byte_mask(previous)


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and non-ASCII bytes other than ``END_OF_TEXT``."""
    return (
        _between(data | 32, b"az") | _between(data, b"09") | _between(data, b"\x80\xfe")
    )


def byte_pairs(stream: Texts) -> np.ndarray:
    """Pair each byte with its predecessor, using ``END_OF_TEXT`` as the predecessor of a text's first byte."""
    data = np.frombuffer(stream.content, np.uint8)
    previous = np.roll(data, 1)
    previous[stream.bounds[:-1]] = END_OF_TEXT
    return previous * np.uint32(256) + data


class Contexts:
    """Contexts for each byte in a stream: the preceding n-gram of each order, and the current word prefix.

    Every context includes the previous byte, which selects the Huffman code. Contexts never cross text boundaries.

    Attributes:
        widest: Hash of each byte's longest context. The other contexts are its suffixes, so it determines
            them, and each of them occurs at least as often as it does.
    """

    def __init__(self, stream: Texts, orders: Sequence[int]):
        size = len(stream.content)
        self._orders, self._salts = orders, _salts(orders)
        # Polynomial rolling hash: a span's hash is the difference of two prefix sums, scaled to its end position.
        # Bytes are complemented so that a leading ``END_OF_TEXT`` adds zero and hashes like the start of a text.
        terms = _powers(_INVERSE_GOLDEN_RATIO_64, size + 1)
        terms[1:] *= ~np.frombuffer(stream.content, np.uint8)
        self._sums = np.cumsum(terms, out=terms)
        self._scales = _powers(GOLDEN_RATIO_64, size + 1)[1:]

        context_starts = np.arange(size, dtype=np.int32)
        self._word_starts = np.maximum.accumulate(
            context_starts * word_start_mask(stream)
        )
        context_starts -= orders[-1]
        word_is_longest = self._word_starts <= context_starts
        np.minimum(context_starts, self._word_starts, out=context_starts)
        text_starts = stream.bounds[:-1].astype(np.int32).repeat(np.diff(stream.bounds))
        self._origins = np.maximum(context_starts, text_starts, out=context_starts)

        self.widest = self._sums.take(context_starts, mode="clip")
        np.subtract(self._sums[:-1], self.widest, out=self.widest)
        self.widest *= self._scales
        self.widest += self._salts[-2:].take(
            word_is_longest.view(np.uint8), mode="clip"
        )

    def hashes_at(self, positions: np.ndarray) -> np.ndarray:
        """Return 64-bit context hashes at ``positions``, salted by row: one row per order, then one for the word."""
        min_starts = self._origins.take(positions)
        hashes = np.empty((len(self._salts), len(positions)), np.uint64)
        context_starts = [positions - order for order in self._orders]
        context_starts.append(
            np.minimum(self._word_starts.take(positions), positions - 1)
        )
        for row, starts in zip(hashes, context_starts):
            self._sums.take(
                np.maximum(starts, min_starts, out=starts), mode="clip", out=row
            )
        np.subtract(self._sums.take(positions), hashes, out=hashes)
        hashes *= self._scales.take(positions)
        hashes += self._salts[:, None]
        return hashes


def context_hashes(stream: Texts, orders: Sequence[int]) -> np.ndarray:
    """Return the context hashes of every byte, in the same layout as ``Contexts.hashes_at``."""
    return Contexts(stream, orders).hashes_at(np.arange(len(stream.content)))


def pack_ngrams(stream: Texts, order: int) -> np.ndarray:
    """Pack each byte of a ``byte_stream`` and the ``order`` bytes before it into a little-endian integer."""
    content = bytes([END_OF_TEXT] * PACKED_ORDER) + stream.content
    windows = np.ndarray(len(stream.content), "<u8", content, strides=(1,))
    return windows & np.uint64((1 << 64) - (1 << 8 * (PACKED_ORDER - order)))


def pack_words(stream: Texts, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pack the first eight bytes of each word into a big-endian integer, zero-padding shorter words."""
    windows = np.ndarray(
        len(stream.content), "<u8", stream.content + bytes(8), strides=(1,)
    )
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], dtype=np.uint64)
    words = windows[starts]
    words &= masks.take(sizes, mode="clip")
    return words.byteswap(inplace=True)


def unpack_grams(
    grams: np.ndarray, order: int, orders: Sequence[int], row: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context hash and byte pair for the last byte of each n-gram from ``pack_ngrams``.

    The hashes cover the preceding ``order`` bytes and match the given ``row`` of ``context_hashes``.
    """
    hashes = np.full(len(grams), _salts(orders)[row])
    in_text = np.ones(len(grams), dtype=bool)
    for lag, scale in enumerate(_powers(GOLDEN_RATIO_64, order + 1)[1:], 1):
        values = ~grams.view(np.uint8)[PACKED_ORDER - lag :: 8]
        in_text &= values != 0
        hashes += values * in_text * scale
    return hashes, grams.view(np.uint16)[3::4].byteswap()


def _salts(orders: Sequence[int]) -> np.ndarray:
    """Return a distinct salt for each row of hashes. The word context's salt is independent of ``orders``."""
    return mix64(np.arange(len(orders) + 1, 0, -1))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2**64, starting with ``base**0``."""
    low = base ** np.arange(1024, dtype=np.uint64)
    high = base ** np.arange(0, count, 1024, dtype=np.uint64)
    return np.multiply.outer(high, low).ravel()[:count]
