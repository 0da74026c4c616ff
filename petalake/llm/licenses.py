"""Detect license texts, notices and names in documents.

An inverted index is built from the winnowed fingerprints of the templates. When a document contains enough of a
template's fingerprints at consistent offsets, a banded alignment measures the template's coverage.
Matching ignores case, punctuation and line breaks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array

from petalake.llm.alignment import Alignment, align_in_band, winnow
from petalake.llm.arrays import (
    ngram_hashes,
    to_list_array,
    concat_ranges,
    records,
    run_offsets,
)
from petalake.llm.documents import annotate, sanitized_text
from petalake.llm.license_templates import Template, default_templates
from petalake.llm.tasks import make_batch_udf
from petalake.llm.texts import ALPHANUMERIC, Texts, Words

# Any six consecutive words of a template contain at least one of its fingerprints.
_NGRAM_SIZE = 3
_WINNOW_WINDOW = 4
_MIN_FINGERPRINT_SHARE = 0.2
_MAX_BAND = 128
_RESULT_SCHEMA = "license_matches array<struct<license string, kind string, coverage double, start long, end long>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    max_template_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``license_matches`` (ordered by position) and ``licenses`` (their sorted, distinct identifiers).

    Each match has the template's ``license`` and ``kind``, the ``coverage`` (the fraction of template words matched
    in order), and ``start`` and exclusive ``end`` offsets in code points. Long excerpts match with partial coverage.
    Overlapping matches are resolved by highest alignment score, then highest coverage, then earliest template.
    Null or empty texts have no matches. Rows are processed independently. Every worker holds all templates in
    memory, so their total size is limited to ``max_template_bytes``.
    """
    templates = default_templates() if templates is None else templates
    if (
        not 0
        < sum(len(template.text.encode()) for template in templates)
        <= max_template_bytes
    ):
        raise ValueError(
            f"Give some templates, of at most max_template_bytes={max_template_bytes} together"
        )
    scanned = annotate(
        docs,
        make_batch_udf(docs.sparkSession, _Scanner(templates), _RESULT_SCHEMA)(
            sanitized_text()
        ),
    )
    return scanned.withColumn(
        "licenses", sort_array(array_distinct(col("license_matches")["license"]))
    )


def _tokenize_words(texts: pa.Array) -> Words:
    return Texts.of(texts).lowered().words(ALPHANUMERIC)


class _Scanner:
    """License matcher backed by an inverted index from fingerprint to template and word position."""

    def __init__(self, templates: Sequence[Template]):
        self._templates = templates
        words = _tokenize_words(pa.array([template.text for template in templates]))
        if words.counts().min() < _NGRAM_SIZE:
            raise ValueError(f"A template needs at least {_NGRAM_SIZE} words")
        self._words = np.split(words.hashes(), words.bounds[1:-1])
        ngrams = [
            ngram_hashes(word_hashes, _NGRAM_SIZE)[: 1 - _NGRAM_SIZE]
            for word_hashes in self._words
        ]
        winnowed_positions = [winnow(hashes, _WINNOW_WINDOW) for hashes in ngrams]
        counts = np.array([len(positions) for positions in winnowed_positions])
        needs_full_match = [template.min_coverage >= 1 for template in templates]
        excerpt_fractions = (
            np.array([template.min_excerpt_words for template in templates])
            / words.counts()
        )
        self._excerpt_coverages = np.where(
            needs_full_match, 1, np.minimum(excerpt_fractions, 1)
        )
        self._needed = np.ceil(
            counts
            * np.where(
                needs_full_match, 1, _MIN_FINGERPRINT_SHARE * self._excerpt_coverages
            )
        )

        fingerprints = np.concatenate(
            [hashes[positions] for hashes, positions in zip(ngrams, winnowed_positions)]
        )
        order = np.argsort(fingerprints)
        self._postings = run_offsets(fingerprints[order])
        self._index = pd.Index(fingerprints[order][self._postings[:-1]])
        self._posted_templates = np.repeat(np.arange(len(templates)), counts)[order]
        self._posted_places = np.concatenate(winnowed_positions)[order]

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _tokenize_words(texts)
        hashes = words.hashes()
        candidates = [
            (
                alignment._replace(
                    start=alignment.start + start, end=alignment.end + start
                ),
                template_id,
            )
            for start, end, template_id, positions, template_pos in self._candidates(
                words, hashes
            )
            for alignment in self._alignments(
                template_id, hashes[start:end], positions - start, template_pos
            )
        ]
        covered = np.zeros(len(words), dtype=bool)
        selected = []
        candidates.sort(
            key=lambda match: (-match[0].score, -self._coverage(*match), match[1])
        )
        for alignment, template_id in candidates:
            if not covered[alignment.start : alignment.end].any():
                covered[alignment.start : alignment.end] = True
                selected.append((alignment, template_id))
        selected.sort(key=lambda match: match[0].start)

        first_words = np.array(
            [alignment.start for alignment, _ in selected], dtype=np.int64
        )
        last_words = np.array(
            [alignment.end - 1 for alignment, _ in selected], dtype=np.int64
        )
        matches = records(
            license=pa.array(
                [self._templates[template_id].license for _, template_id in selected],
                pa.string(),
            ),
            kind=pa.array(
                [self._templates[template_id].kind for _, template_id in selected],
                pa.string(),
            ),
            coverage=pa.array(
                [self._coverage(*match) for match in selected], pa.float64()
            ),
            start=words.texts.code_point_offsets(words.starts[first_words]),
            end=words.texts.code_point_offsets(words.ends[last_words]),
        )
        return records(
            license_matches=to_list_array(
                np.searchsorted(first_words, words.bounds), matches
            )
        )

    def _coverage(self, alignment: Alignment, template_id: int) -> float:
        return alignment.matched / len(self._words[template_id])

    def _candidates(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
        """Yield the text-template pairs that share enough fingerprints.

        Each tuple holds the text's start and end word offsets, the template ID, and the positions of the shared
        fingerprints in the batch and in the template, both in text order.
        """
        entries = self._index.get_indexer(ngram_hashes(hashes, _NGRAM_SIZE))
        hits = np.flatnonzero(entries >= 0)
        hits = hits[
            hits + _NGRAM_SIZE
            <= words.bounds[np.searchsorted(words.bounds, hits, side="right")]
        ]
        sizes = np.diff(self._postings)[entries[hits]]
        postings = concat_ranges(self._postings[entries[hits]], sizes)
        order = np.argsort(self._posted_templates[postings], kind="stable")
        postings = postings[order]
        positions = np.repeat(hits, sizes)[order]
        templates = self._posted_templates[postings]
        texts = np.searchsorted(words.bounds, positions, side="right") - 1
        group_offsets = run_offsets(templates, texts)
        for group in np.flatnonzero(
            np.diff(group_offsets) >= self._needed[templates[group_offsets[:-1]]]
        ):
            seeds = slice(group_offsets[group], group_offsets[group + 1])
            start, end = words.bounds[
                texts[seeds.start] : texts[seeds.start] + 2
            ].tolist()
            yield start, end, int(templates[seeds.start]), positions[
                seeds
            ], self._posted_places[postings[seeds]]

    def _alignments(
        self,
        template_id: int,
        text: np.ndarray,
        positions: np.ndarray,
        template_pos: np.ndarray,
    ) -> Iterator[Alignment]:
        """Yield all matches of one template in one text.

        Full matches are found first and excerpts only in the gaps between them, so an excerpt never splits one.
        """
        full_coverage = self._templates[template_id].min_coverage
        excerpt_coverage = self._excerpt_coverages[template_id]
        stack = [(0, len(text), full_coverage)]
        while stack:
            start, end, coverage = stack.pop()
            seeds = slice(*np.searchsorted(positions, [start, end]))
            matches = self._occurrences(
                template_id,
                text[start:end],
                positions[seeds] - start,
                template_pos[seeds],
                coverage,
            )
            matches = [
                match._replace(start=match.start + start, end=match.end + start)
                for match in matches
            ]
            yield from matches
            if excerpt_coverage < full_coverage and (
                matches or coverage == full_coverage
            ):
                gaps = zip(
                    [start, *(match.end for match in matches)],
                    [*(match.start for match in matches), end],
                )
                stack += [(*gap, excerpt_coverage) for gap in gaps]

    def _occurrences(
        self,
        template_id: int,
        text: np.ndarray,
        positions: np.ndarray,
        template_pos: np.ndarray,
        min_coverage: float,
    ) -> Iterator[Alignment]:
        """Yield the alignments that reach ``min_coverage``, from left to right."""
        template_words = self._words[template_id]
        band = 0 if min_coverage >= 1 else min(len(template_words) // 4 + 1, _MAX_BAND)
        diagonals = positions - template_pos
        cursor, seen_diagonals = 0, set()
        for position, diagonal in zip(positions.tolist(), diagonals.tolist()):
            if position < cursor or diagonal in seen_diagonals:
                continue
            seen_diagonals.add(diagonal)
            start = max(diagonal - band, cursor)
            end = diagonal + len(template_words) + band
            window_words = set(text[start:end].tolist())
            if (
                sum(word in window_words for word in template_words.tolist())
                / len(template_words)
                < min_coverage
            ):
                continue
            seeds = slice(*np.searchsorted(positions, [start, end]))
            if (
                len(set(template_pos[seeds][abs(diagonals[seeds] - diagonal) <= band]))
                < self._needed[template_id]
            ):
                continue
            alignment = align_in_band(
                template_words, text[cursor:], diagonal - cursor, band
            )
            if (
                alignment.matched
                and self._coverage(alignment, template_id) >= min_coverage
            ):
                yield alignment._replace(
                    start=alignment.start + cursor, end=alignment.end + cursor
                )
                cursor += alignment.end
