"""High-confidence PII detection using regex patterns and validation checks. All searches run in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

# (kind, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Also match standalone numbers so that the search does not restart at every digit.
_NUMBER_OR_IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, sorted by start and then kind.

    IP octets must be at most 255, card numbers need 12 to 19 digits that pass the Luhn check, and phone numbers need
    a plus sign and 9 to 15 digits. If a match fails validation, no shorter match is tried in its place.
    """
    ip_matches = (match for match in _NUMBER_OR_IP.finditer(text) if match[1])
    spans_by_kind = (
        _find_emails(text),
        (
            match.span()
            for match in ip_matches
            if all(map(_is_valid_octet, match[0].split(".")))
        ),
        (
            match.span()
            for match in _CARD.finditer(text)
            if len(match[0]) >= 12 and is_card_number(match[0])
        ),
        (
            match.span()
            for match in _PHONE.finditer(text)
            if 9 <= len(_digits(match[0])) <= 15
        ),
    )
    spans = [
        (kind, *span)
        for kind, kind_spans in zip(PATTERN_KINDS, spans_by_kind)
        for span in kind_spans
    ]
    return sorted(spans, key=lambda span: span[1])


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain and extending it left over the local part."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end()


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_octet(number: str) -> bool:
    return not number[:-3].strip("0") and int(number[-3:]) <= 255


def is_card_number(text: str) -> bool:
    """Return whether ``text`` has 12 to 19 digits and they pass the Luhn check."""
    digits = _digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10 == 0
