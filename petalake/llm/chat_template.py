"""The ChatML template: ``<|im_start|>``, role, newline, text, ``<|im_end|>``, newline.

Each ``<|`` in a text is escaped by adding a backslash between the two characters, on top of any already there.
This prevents special token injection and is reversed by removing one backslash. Roles are percent-encoded.
"""

from __future__ import annotations

import re
from urllib.parse import unquote_plus

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, url_encode

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Per-turn overhead: one token each for the start marker, end marker and trailing newline.
MARKER_TOKENS = 3

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"<\\(\\*\|)")


def turn_content(role: Column, text: Column) -> Column:
    """Build the content between a turn's markers: the encoded role, a newline and the escaped text."""
    return concat(
        url_encode(role), lit("\n"), regexp_replace(text, r"<(\\*+\|)", r"<\\$1")
    )


def unescape(text: str) -> str:
    """Reverse the text escaping applied by ``turn_content``."""
    return _ESCAPE_PATTERN.sub(r"<\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a ChatML string into the original role and text of each turn."""
    return [
        (unquote_plus(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
