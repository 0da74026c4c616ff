r"""Vectorized pre-tokenization for byte-level BPE.

Splits a batch of texts into the same words as the standard regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
import sys

import numpy as np
from tokenizers import Regex, normalizers

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Beyond the first four planes, Unicode has only tags, variation selectors and private use areas.
_CODE_POINT_RANGES = (range(0xD800), range(0xE000, 0x40000))


def build_char_class_table() -> np.ndarray:
    """Classify every code point, using the Unicode version of ``tokenizers`` since we read that library's files."""
    characters = "".join(
        chr(code) for code_range in _CODE_POINT_RANGES for code in code_range
    )
    class_table = np.full(sys.maxunicode + 1, _OTHER, dtype=np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
            characters
        )
        class_table[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return class_table


def word_start_mask(
    content: bytes, offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return a word-start mask over all bytes plus the end. Segments between ``offsets`` are split independently."""
    data = np.frombuffer(content, np.uint8)
    classes = _char_classes_by_byte(content, class_table)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[offsets] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. A plain space prefixes the word; any other is its own word.
    before_word = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_prefix_space = before_word & (data[:-1] == ord(" "))
    is_start[:-2] |= is_prefix_space
    is_start[1:-1] &= ~is_prefix_space
    standalone_offsets = np.flatnonzero(before_word & ~is_prefix_space)
    while (is_continuation_byte := data[standalone_offsets] & 0xC0 == 0x80).any():
        standalone_offsets -= is_continuation_byte
    is_start[standalone_offsets] = True

    for start, end in (match.span() for match in _CONTRACTION.finditer(content)):
        if is_start[start] and not is_boundary[start + 1] and not is_boundary[end - 1]:
            is_start[start + 1], is_start[end] = False, True
    return is_start


def _char_classes_by_byte(content: bytes, class_table: np.ndarray) -> np.ndarray:
    data = np.frombuffer(content, np.uint8)
    classes = np.frombuffer(
        bytearray(content.translate(class_table[:256].tobytes())), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = class_table[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes
