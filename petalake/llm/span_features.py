"""Candidate span generation and span-level feature extraction for a batch of texts.

A token is a run of letters and digits, or a single ASCII punctuation mark. A candidate lies within one line,
has at most ``MAX_TOKENS`` tokens, and starts and ends with an anchor token. A token is an anchor if it contains
an uppercase letter in any script or a digit, is long, is next to certain punctuation, or closely follows a cue.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd

from petalake.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, mix64
from petalake.llm.semi_crf import Segments
from petalake.llm.texts import ALPHANUMERIC, Texts, byte_class

MAX_TOKENS = 16
# Maximum number of non-anchor words inside a candidate, such as "van der" in a name.
_MAX_PLAIN_WORDS = 2
# Words within this many tokens after a cue are anchors regardless of their shape.
_CUE_WINDOW = 5
_MIN_CUE_COUNT = 3
# Yield candidates in chunks, since every token in a numeric table starts ``MAX_TOKENS`` of them.
_SPAN_STARTS_PER_CHUNK = 4096

_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_LOWER, _UPPER, _DIGIT, _NOT_HEX = 1, 2, 4, 8
_CHAR_FLAGS = bytes(
    _LOWER * (character in string.ascii_lowercase)
    | _UPPER * (character in string.ascii_uppercase)
    | _DIGIT * (character in string.digits)
    | _NOT_HEX
    * (
        character not in string.hexdigits
        and (character.isalpha() or not character.isascii())
    )
    for character in map(chr, range(256))
)
# Bin edges for token lengths: one bin per length for short tokens, coarser bins for longer ones.
_LENGTH_CLASSES = np.array([1, 2, 3, 4, 5, 6, 9, 12, 16, 20, 21, 32, 48])


class Tokens:
    """A tokenized batch of texts. Candidates are two-row arrays of first and last token indices."""

    def __init__(self, texts: Texts, cues: pd.Index | None = None):
        data = np.frombuffer(texts.content, np.uint8)
        in_word = texts.mapped(ALPHANUMERIC).view(bool).copy()
        # Characters with these UTF-8 lead bytes are spaces, punctuation and symbols; treat them as delimiters.
        for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
            in_word[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)
            ] = False
        is_punct = texts.mapped(_PUNCTUATION).view(bool)
        is_boundary = np.diff(in_word, prepend=False)
        starts = np.flatnonzero(is_boundary & in_word | is_punct)
        ends = np.flatnonzero(is_boundary & ~in_word | np.roll(is_punct, 1))
        self._tokens = texts.lowered().cut(starts, ends)
        self._words = self._tokens.hashes()
        self._digits = _Digits(data)

        self._initial = data[starts]
        self._glued = starts == np.roll(ends, 1)
        line_starts = np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
        self._lines = np.bincount(line_starts, minlength=len(starts) + 1)[:-1].cumsum()
        byte_flags = _get_char_flags(texts) * in_word
        flags = np.bitwise_or.reduceat(byte_flags, starts)
        is_capitalized = byte_flags[starts] & _UPPER > 0
        # Only distinguish hex from non-hex letters in tokens that also contain a digit.
        word_shapes = (
            np.where(flags & _DIGIT, flags, flags | _NOT_HEX)
            + 16 * is_capitalized
            + 128
        )
        self._shapes = np.where(is_punct[starts], self._initial, word_shapes).astype(
            np.uint64
        )
        self._joints = 2 * self._shapes + self._glued

        has_anchor_shape = (flags & (_UPPER | _DIGIT) > 0) | (ends - starts >= 20)
        is_anchor = has_anchor_shape | self._in_marked_context(is_punct[starts])
        if cues is not None:
            is_anchor |= self._after(cues) & ~is_punct[starts]
        self._anchors = np.flatnonzero(is_anchor)
        self._plain_words_before = sizes_to_offsets(~is_anchor & ~is_punct[starts])[
            self._anchors
        ]

    def cues_of(self, entity_starts: set[tuple[int, int]]) -> pd.Index:
        """Return hashes of the unigrams and bigrams that usually precede an entity, given as (text index, start)."""
        tokens = np.tile(np.arange(len(self._words)), (2, 1))
        positions = zip(
            self.segments(tokens).sequences.tolist(), self.spans(tokens)[0].tolist()
        )
        is_hit = np.roll([pos in entity_starts for pos in positions], -1) & (
            np.roll(self._lines, -1) == self._lines
        )
        ngrams, inverse, counts = np.unique(
            np.concatenate(self._phrases()), return_inverse=True, return_counts=True
        )
        hit_counts = np.bincount(inverse, np.tile(is_hit, 2))
        return pd.Index(
            ngrams[(hit_counts >= _MIN_CUE_COUNT) & (2 * hit_counts >= counts)]
        )

    def candidates(self) -> Iterator[np.ndarray]:
        """Yield all candidates, sorted by first and last token, in bounded chunks. Always yields at least one chunk."""
        anchors = self._anchors
        plain_word_counts = self._plain_words_before
        lines = self._lines[self._anchors]
        for chunk_start in range(0, len(anchors) + 1, _SPAN_STARTS_PER_CHUNK):
            encoded_pairs = []
            first_idx = np.arange(chunk_start, chunk_start + _SPAN_STARTS_PER_CHUNK)
            for distance in range(MAX_TOKENS):
                first_idx = first_idx[first_idx + distance < len(anchors)]
                last_idx = first_idx + distance
                first_idx = first_idx[
                    (anchors[last_idx] - anchors[first_idx] < MAX_TOKENS)
                    & (lines[last_idx] == lines[first_idx])
                    & (
                        plain_word_counts[last_idx] - plain_word_counts[first_idx]
                        <= _MAX_PLAIN_WORDS
                    )
                ]
                encoded_pairs.append(first_idx * MAX_TOKENS + distance)
            first_idx, distance = np.divmod(
                np.sort(np.concatenate(encoded_pairs)), MAX_TOKENS
            )
            yield anchors[np.stack((first_idx, first_idx + distance))]

    def segments(self, candidates: np.ndarray) -> Segments:
        """Convert candidates to ``Segments``, with token indices relative to each text."""
        first_idx, last_idx = candidates
        text_idx = np.searchsorted(self._tokens.bounds, first_idx, side="right") - 1
        text_starts = self._tokens.bounds[text_idx]
        return Segments(
            text_idx,
            first_idx - text_starts,
            last_idx + 1 - text_starts,
            self._tokens.counts(),
        )

    def spans(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's ``[start, end)`` code point offsets within its text."""
        first_idx, last_idx = candidates
        to_char_offsets = self._tokens.texts.code_point_offsets
        return to_char_offsets(self._tokens.starts[first_idx]), to_char_offsets(
            self._tokens.ends[last_idx]
        )

    def features(self, candidates: np.ndarray) -> np.ndarray:
        """Return a matrix of feature hashes with one column per candidate."""
        first_idx, last_idx = candidates
        starts = self._tokens.starts
        ends = self._tokens.ends
        words = self._words
        shapes = self._shapes
        shapes_with_spacing = self._joints
        lines = self._lines[first_idx]

        def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
            """Look up ``values`` by token index, returning 0 for tokens outside the candidate's line."""
            in_line = (
                (indices >= 0)
                & (indices < len(values))
                & (self._lines.take(indices, mode="clip") == lines)
            )
            return values.take(indices, mode="clip") * in_line

        shape_hash, shape_length_hash, punct_bits = np.zeros(
            (3, len(first_idx)), dtype=np.uint64
        )
        active = np.arange(len(first_idx))
        for step in range(MAX_TOKENS):
            active = active[first_idx[active] + step <= last_idx[active]]
            tokens = first_idx[active] + step
            shape = shapes_with_spacing[tokens] if step else shapes[tokens]
            length_bin = np.searchsorted(
                _LENGTH_CLASSES, ends[tokens] - starts[tokens], side="right"
            ).astype(np.uint64)
            shape_hash[active] = shape_hash[active] * GOLDEN_RATIO_64 + shape
            shape_length_hash[active] = (
                shape_length_hash[active] * GOLDEN_RATIO_64 + 16 * shape + length_bin
            )
            punct_bits[active] |= (shapes[tokens] < 128).astype(np.uint64) << shapes[
                tokens
            ] % 64

        num_digits, passes_luhn = self._digits.between(
            starts[first_idx], ends[last_idx]
        )
        is_card_like = passes_luhn & (num_digits >= 12) & (num_digits <= 19)
        length_bin = np.searchsorted(
            _LENGTH_CLASSES, ends[last_idx] - starts[first_idx], side="right"
        )
        prefix_offsets = np.minimum(
            starts[first_idx, None] + np.arange(4), ends[last_idx, None]
        )
        prefix = np.frombuffer(self._tokens.texts.content, np.uint8)[
            prefix_offsets
        ].view("<u4")[:, 0]
        prev_words = [gather(words, first_idx - distance) for distance in (1, 2, 3)]
        left = (gather(shapes, first_idx - 1), self._glued[first_idx])
        right = gather(shapes_with_spacing, last_idx + 1)
        conjunctions = (
            (last_idx - first_idx > 0,),
            (shape_hash,),
            (shape_length_hash,),
            (punct_bits,),
            (punct_bits, num_digits),
            (is_card_like, shape_hash),
            (is_card_like, shape_length_hash),
            (is_card_like, num_digits),
            (length_bin, num_digits > 0),
            (shapes[first_idx], shapes[last_idx]),
            (prefix, length_bin > 8),
            (words[first_idx], last_idx > first_idx),
            (gather(words, first_idx + 1), last_idx > first_idx),
            (gather(words, last_idx - 1), last_idx > first_idx),
            (words[last_idx], last_idx > first_idx),
            (prev_words[0],),
            (prev_words[1],),
            (prev_words[0], prev_words[1]),
            (prev_words[0], prev_words[1], prev_words[2]),
            (
                *left,
                gather(shapes_with_spacing, first_idx - 1),
                gather(shapes, first_idx - 2),
            ),
            (*left, shapes[first_idx]),
            (gather(words, last_idx + 1),),
            (shapes[last_idx], right),
            (right, gather(shapes_with_spacing, last_idx + 2)),
        )
        hashes = np.zeros((len(conjunctions), len(first_idx)), dtype=np.uint64)
        for row, seed, parts in zip(
            hashes, mix64(np.arange(len(conjunctions)) + 1), conjunctions
        ):
            row += seed
            for part in parts:
                row *= GOLDEN_RATIO_64
                row += part.astype(np.uint64, copy=False)
        return hashes

    def _phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the unigram and bigram hashes ending at each token. Bigrams do not cross lines."""
        prev_hashes = np.roll(self._words, 1) * (np.diff(self._lines, prepend=-1) == 0)
        return self._words, (prev_hashes + np.uint64(1)) * GOLDEN_RATIO_64 + self._words

    def _after(self, cues: pd.Index) -> np.ndarray:
        """Return a mask of the tokens up to ``_CUE_WINDOW`` positions after a cue on the same line."""
        is_unigram_cue, is_bigram_cue = (
            cues.get_indexer(ngrams) >= 0 for ngrams in self._phrases()
        )
        cue_idx = np.flatnonzero(is_unigram_cue | is_bigram_cue)[:, None]
        window_idx = cue_idx + np.arange(1, _CUE_WINDOW + 1)
        in_window = np.zeros(len(self._words) + _CUE_WINDOW, dtype=bool)
        in_window[
            window_idx[
                self._lines.take(window_idx, mode="clip") == self._lines[cue_idx]
            ]
        ] = True
        return in_window[: len(self._words)]

    def _in_marked_context(self, is_punct: np.ndarray) -> np.ndarray:
        """Flag possible phone number starts and words next to punctuation typical of addresses and config settings."""

        def is_one_of(chars: bytes) -> np.ndarray:
            return np.isin(self._initial, np.frombuffer(chars, np.uint8), kind="table")

        group_ids = np.cumsum(~self._glued)
        in_identifier = (
            np.bincount(group_ids[is_one_of(b"@_")], minlength=len(group_ids) + 1)[
                group_ids
            ]
            > 0
        )
        same_line = np.diff(self._lines, prepend=-1) == 0
        next_to_delimiter = np.roll(is_one_of(b'=:")]'), 1) & same_line | np.roll(
            is_one_of(b"([") & same_line, -1
        )
        return is_one_of(b"+(") | ~is_punct & (in_identifier | next_to_delimiter)


def _get_char_flags(texts: Texts) -> np.ndarray:
    """Return character class flags for each byte. Non-ASCII letters have their case flag on the lead byte."""
    data = np.frombuffer(texts.content, np.uint8)
    flags = texts.mapped(_CHAR_FLAGS).copy()
    code_points = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    inverse, unique_code_points = pd.factorize(code_points)
    case_flags = [
        _UPPER * char.istitle() | _LOWER * char.islower()
        for char in map(chr, unique_code_points)
    ]
    flags[data >= 0xC0] |= np.array(case_flags, dtype=np.uint8)[inverse]
    return flags


class _Digits:
    """Digit positions in a batch, with prefix sums for the Luhn checksum."""

    def __init__(self, data: np.ndarray):
        values = data - np.uint8(ord("0"))
        self._places = np.flatnonzero(values < 10)
        digits = values[self._places]
        # Luhn doubles every second digit from the right, so keep one prefix sum for each parity of the end index.
        doubled = 2 * digits - 9 * (digits > 4)
        parities = np.arange(len(digits)) % 2
        self._sums = np.stack(
            [
                sizes_to_offsets(np.where(parities == parity, doubled, digits))
                for parity in (0, 1)
            ]
        )

    def between(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of digits in each byte range and whether they pass the Luhn check."""
        start = np.searchsorted(self._places, starts)
        end = np.searchsorted(self._places, ends)
        return (
            end - start,
            (self._sums[end % 2, end] - self._sums[end % 2, start]) % 10 == 0,
        )
