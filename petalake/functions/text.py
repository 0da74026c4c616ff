"""Word matching for free text."""

from __future__ import annotations

import re

from pyspark.sql import Column

from petalake.functions.numbers import any_of, count_true

# A word is a maximal run of Unicode letters, digits and underscores.
_NON_WORD_CHAR = r"[^\p{L}\p{N}_]"


def search_words(search_text: str) -> list[str]:
    """Split ``search_text`` into sorted words, deduplicated case-insensitively."""
    return sorted(
        {word.lower(): word for word in re.findall(r"\w+", search_text)}.values()
    )


def _has_word(text: Column, word_pattern: str) -> Column:
    return text.rlike(
        rf"(?:\A|{_NON_WORD_CHAR})(?iu:{word_pattern})(?:{_NON_WORD_CHAR}|\z)"
    )


def has_any_word(text: Column, search_text: str) -> Column:
    """Check whether ``text`` contains any word in ``search_text`` (case-insensitive, no stemming)."""
    words = search_words(search_text)
    return any_of([_has_word(text, "|".join(words))] if words else [])


def count_matched_words(text: Column, search_text: str) -> Column:
    """Count the distinct words in ``search_text`` that occur in ``text``."""
    return count_true(_has_word(text, word) for word in search_words(search_text))
