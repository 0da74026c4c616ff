"""Line-based quality filtering using built-in Spark functions, with no shuffle.

Each line is checked against punctuation, navigation and boilerplate rules, and failing lines are removed.
A document is rejected if this removes too much of its text, or if it is too short or repetitive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from petalake.functions.binding import let
from petalake.llm.documents import annotate, filter_and_rewrite, sanitized_text

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
# Sentence terminators in Latin, Arabic, Devanagari and Ethiopic scripts, plus CJK ones, which need no trailing space.
_SENTENCE_END = r"""[.!?…؟۔।።]["'”’»)\]]*+(?:\s|\z)|[。！？]"""
# Scripts without sentence-ending punctuation.
_UNSEGMENTED_SCRIPT_PATTERN = r"[\p{IsThai}\p{IsLao}]"
# Matches a symbol, or a question or exclamation mark adjacent to another.
_NOISE_PATTERN = r"[#*$%&<>^~!?](?:(?<![!?])|(?=[!?])|(?<=[!?]{2}))"
_MENU_SEPARATOR = r"[|›•·]"

# Lines consisting of one of these labels are treated as site navigation links.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "main menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Short lines containing one of these phrases are treated as site-wide boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality checks.

    Attributes:
        min_words: Minimum number of words in a document.
        repeat_window: Size, in words, of the n-grams used to detect repetition.
        max_repeat_percent: Maximum percentage of a document's words covered by repeated n-grams.
        max_lost_share: Maximum fraction of a document's characters in failing lines.
        max_noise_share: Maximum symbol-to-character ratio of a line. Applies only to lines with four or more symbols.
        max_menu_item_chars: Maximum average item length for a line with two or more separators to count as a menu.
        max_notice_chars: Longer lines are treated as prose, regardless of the phrases they contain.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.3
    max_noise_share: float = 0.15
    max_menu_item_chars: int = 30
    max_notice_chars: int = 160
    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, the text with failing lines removed, and a pass/fail flag to each document.

    Words are split on ASCII whitespace and lines on line feeds. Columns describing the original text: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words covered by repeated n-grams) and ``base_failed`` (too short or too repetitive).
    Columns describing the cleaning: ``removed_lines`` (the 1-based line number and first failed rule of each),
    ``clean_text``, ``lost_share`` and ``kept``.

    Null text is treated as empty: all its metrics are 0 and it fails as too short. Blank lines pass every rule.
    Rows are evaluated independently, so duplicate rows get the same result.
    """
    return annotate(docs, _assess_document(rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with their failing lines removed."""
    return filter_and_rewrite(
        docs,
        _assess_document(rules),
        text=lambda result: result["clean_text"],
        keep=lambda result: result["kept"],
    )


def _assess_document(rules: QualityRules) -> Column:
    def apply_thresholds(metrics: Column) -> Column:
        word_stats = metrics["words"]
        line_stats = metrics["lines"]
        is_repetitive = (
            100 * word_stats["n_repeat_words"]
            > rules.max_repeat_percent * word_stats["n_words"]
        )
        base_failed = (word_stats["n_words"] < rules.min_words) | is_repetitive
        return _struct(
            n_words=word_stats["n_words"],
            word_chars=word_stats["word_chars"],
            n_symbols=metrics["n_symbols"],
            n_dup_lines=line_stats["n_dup_lines"],
            n_repeat_words=word_stats["n_repeat_words"],
            base_failed=base_failed,
            kept=~base_failed & (line_stats["lost_share"] <= rules.max_lost_share),
            lost_share=line_stats["lost_share"],
            removed_lines=line_stats["removed_lines"],
            clean_text=line_stats["clean_text"],
        )

    def compute_metrics(text: Column) -> Column:
        return _struct(
            words=let(
                regexp_extract_all(text, lit(_WORD), 0),
                lambda words: _word_metrics(words, rules),
            ),
            lines=let(_evaluate_lines(text, rules), _line_metrics),
            n_symbols=regexp_count(text, lit(_SYMBOL)).cast("long"),
        )

    return let(let(sanitized_text(), compute_metrics), apply_thresholds)


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    return transform(
        split(text, "\n"),
        lambda line, index: _struct(
            line=index + 1, rule=_first_failed_rule(line, rules), text=line
        ),
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that the line fails, or null if it passes all of them."""
    num_chars = length(line)
    is_short = num_chars <= rules.max_notice_chars
    num_separators = regexp_count(line, lit(_MENU_SEPARATOR))
    is_menu = num_separators >= greatest(
        lit(2), num_chars / rules.max_menu_item_chars - 1
    )
    is_nav_link = is_short & line.rlike(
        rf"(?iU)\A\W*+(?:{_build_phrase_regex(rules.navigation_labels)})\W*+\z"
    )
    is_boilerplate = is_short & lower(line).rlike(
        rf"(?<![a-z])(?:{_build_phrase_regex(rules.boilerplate_phrases)})(?![a-z])"
    )
    is_noisy = regexp_count(line, lit(_NOISE_PATTERN)) > greatest(
        lit(3), rules.max_noise_share * num_chars
    )
    return (
        when(~line.rlike(_WORD), None)
        .when(is_menu | is_nav_link, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_noisy, "excess_punctuation")
        .when(
            ~line.rlike(_SENTENCE_END) & ~line.rlike(_UNSEGMENTED_SCRIPT_PATTERN),
            "no_sentence_end",
        )
    )


def _line_metrics(lines: Column) -> Column:
    def count_chars(selected_lines: Column) -> Column:
        return length(array_join(selected_lines["text"], ""))

    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    non_blank_lines = F.filter(lines["text"], lambda text: text.rlike(_WORD))
    return _struct(
        n_dup_lines=let(
            non_blank_lines, lambda texts: size(texts) - size(array_distinct(texts))
        ).cast("long"),
        lost_share=count_chars(failed_lines) / greatest(count_chars(lines), lit(1)),
        removed_lines=transform(failed_lines, lambda line: line.dropFields("text")),
        clean_text=array_join(
            F.filter(lines, lambda line: line["rule"].isNull())["text"], "\n"
        ),
    )


def _word_metrics(words: Column, rules: QualityRules) -> Column:
    return _struct(
        n_words=size(words).cast("long"),
        word_chars=length(array_join(words, "")).cast("long"),
        n_repeat_words=let(
            _find_repeated_ngrams(words, rules.repeat_window),
            lambda starts: _count_covered_words(starts, rules.repeat_window),
        ),
    )


def _find_repeated_ngrams(words: Column, ngram_size: int) -> Column:
    """Return the sorted start positions of n-grams that occur more than once.

    Candidates are found cheaply by sorting longs that pack a hash in the high bits and a position in the low bits.
    Only the candidates are then sorted by their words, which rules out hash collisions and makes the result exact.
    """
    num_ngrams = size(words) - (ngram_size - 1)
    starts = when(num_ngrams > 0, sequence(lit(1), num_ngrams)).otherwise(
        array().cast("array<int>")
    )
    packed_hashes = transform(
        starts,
        lambda start: shiftleft(
            F.hash(F.slice(words, start, ngram_size)).cast("long"), 32
        )
        + start,
    )
    candidate_starts = transform(
        _filter_to_duplicates(packed_hashes, lambda entry: shiftright(entry, 32)),
        lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    ngrams = transform(
        candidate_starts,
        lambda start: _struct(
            words=concat_ws(" ", F.slice(words, start, ngram_size)), at=start
        ),
    )
    return sort_array(_filter_to_duplicates(ngrams, lambda ngram: ngram["words"])["at"])


def _filter_to_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. Sorting the entries must also sort them by key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        def has_same_key(entry: Column, index: Column) -> Column:
            return key(entry).eqNullSafe(key(get(sorted_entries, index)))

        return F.filter(
            sorted_entries,
            lambda entry, index: has_same_key(entry, index - 1)
            | has_same_key(entry, index + 1),
        )

    return let(sort_array(entries), keep_adjacent_duplicates)


def _count_covered_words(starts: Column, ngram_size: int) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(ngram_size)),
    )
    return aggregate(
        new_word_counts, lit(0).cast("long"), lambda acc, count: acc + count
    )


def _build_phrase_regex(phrases: Sequence[str]) -> str:
    return "|".join(re.escape(phrase.lower()) for phrase in phrases) or "(?!)"


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
