"""Language identification for texts that may mix languages.

A word's script limits the candidates to the languages written in that script. Naive Bayes scores the candidates
using character unigram, character trigram and whole-word features, and Viterbi decoding with a language switch
penalty labels spans of words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from petalake.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    parent_indices,
    records,
    run_offsets,
    iter_slices,
    segment_sums,
)
from petalake.llm.documents import annotate, sanitized_text
from petalake.llm.scripts import NO_SCRIPT, SCRIPT_COUNT, script_tables
from petalake.llm.tasks import BATCH_BYTES, make_batch_udf
from petalake.llm.texts import Texts
from petalake.llm.totals import build_count_table
from petalake.llm.viterbi import decode_spans

UNDETERMINED = "und"

_FEATURE_BITS = 17
_FEATURES = 1 << _FEATURE_BITS
# A language is a candidate for a script if at least this fraction of its training letters are in that script.
_MIN_SCRIPT_SHARE = 0.02
# Interpolation weight of the background distribution over all languages, which covers features unseen in a language.
_SMOOTHING = 0.1
_SCORED_SLICE_BYTES = 128 << 10
_RESULT_SCHEMA = "lang_pred string, lang_score double, lang_spans array<struct<lang string, start long, end long>>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model, about 0.5 MB per language.

    Attributes:
        weights: The log probability of each hashed feature, one row per language.
        candidates: For each script, the row indices of the languages that use it.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    candidates: tuple[np.ndarray, ...]


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 10_000, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling about ``docs_per_language`` documents per language by hash.

    Rows with a null ``lang`` are ignored. To bound the model size, raises ``ValueError`` if there are more than
    ``max_languages`` distinct languages.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        "doc_id", col("lang").cast("string"), "text"
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"The documents name more than max_languages={max_languages} languages"
        )
    languages = sorted(doc_counts)
    if not languages:
        return LanguageModel(
            (UNDETERMINED,),
            np.zeros((1, _FEATURES), np.float32),
            (np.arange(0),) * SCRIPT_COUNT,
        )

    language_idx = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_key = pmod(
        xxhash64("doc_id", "text"),
        get(lit([doc_counts[language] for language in languages]), language_idx),
    )
    sample = labelled.where(sample_key < docs_per_language).select(
        language_idx.alias("language"), sanitized_text().alias("text")
    )
    table_size = len(languages) * (_FEATURES + SCRIPT_COUNT)
    counts = build_count_table(
        sample, table_size, partial(_count_features, script_tables())
    ).reshape(len(languages), -1)

    frequencies, script_shares = (
        block / np.maximum(block.sum(axis=1, keepdims=True), 1)
        for block in np.hsplit(counts, [_FEATURES])
    )
    background = frequencies.mean(axis=0) + 1 / max(counts.sum(), 1)
    weights = np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING * background).astype(
        np.float32
    )
    candidates = tuple(
        np.flatnonzero(shares >= _MIN_SCRIPT_SHARE) for shares in script_shares.T
    )
    return LanguageModel(tuple(languages), weights, candidates)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_spans`` (language, start and exclusive end in code points), ``lang_pred`` and ``lang_score``.

    The prediction is the language whose spans cover the most letters, with ties broken alphabetically. The score is
    the fraction of letters in those spans multiplied by the language's probability within them. A word in a script
    that no language uses scores equally for all languages. Text that is null or has no letters is labelled ``und``
    with score 0 and no spans, as is all text if the model has no trained languages. Rows are processed independently.
    """
    slice_bytes = min(BATCH_BYTES, 4 * BATCH_BYTES // len(model.languages))
    label_batch = partial(_label, script_tables(), model, switch_penalty)
    return annotate(
        docs,
        make_batch_udf(docs.sparkSession, label_batch, _RESULT_SCHEMA, slice_bytes)(
            sanitized_text()
        ),
    )


class _ScriptWords:
    """Texts tokenized into words (runs of letters in the same script), with code point offsets and hashed features."""

    def __init__(self, tables: tuple[np.ndarray, np.ndarray], texts: pa.Array):
        scripts, is_letter = tables
        code_points = np.frombuffer(
            Texts.of(pc.utf8_lower(texts)).content.decode().encode("utf-32-le"), "<u4"
        )
        text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        self._script_at = scripts.take(code_points)
        self._letters = code_points * (self._script_at != NO_SCRIPT)
        script_offsets = run_offsets(self._script_at)
        word_runs = np.flatnonzero(self._script_at[script_offsets[:-1]] != NO_SCRIPT)
        starts = script_offsets[word_runs]
        self.scripts = self._script_at[starts]
        self.sizes = script_offsets[word_runs + 1] - starts
        self.counts = np.diff(np.searchsorted(starts, text_offsets))
        self.starts = starts - np.repeat(text_offsets[:-1], self.counts)
        self.has_letter = np.logical_or.reduceat(
            is_letter.take(code_points), text_offsets[:-1]
        )

    def features(
        self, script: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the unigram, trigram and whole-word feature indices for ``script``, plus each word's start offset."""
        script_mask = self._script_at == script
        word_starts = sizes_to_offsets(self.sizes[self.scripts == script])[:-1]
        padded = np.pad(self._letters, 1)
        trigrams = _mix32(
            (padded[:-2] * np.uint32(65_599) + padded[1:-1]) * np.uint32(65_599)
            + padded[2:]
        )[script_mask]
        hashes = (
            _mix32(self._letters[script_mask]),
            trigrams,
            np.add.reduceat(trigrams, word_starts, dtype=np.uint32),
        )
        return (
            *(
                (values >> np.uint32(32 - _FEATURE_BITS)).astype(np.intp)
                for values in hashes
            ),
            word_starts,
        )

    def present_scripts(self) -> np.ndarray:
        return np.flatnonzero(np.bincount(self.scripts))

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Return a score matrix of shape (languages, words). A word's features overlap, so their sum is damped."""
        scores = np.zeros((len(model.languages), len(self.starts)), dtype=np.float32)
        for script in self.present_scripts():
            if len(model.candidates[script]):
                word_mask = self.scripts == script
                unigrams, trigrams, word_features, word_starts = self.features(script)
                damping = np.sqrt(2 * self.sizes[word_mask] + 1, dtype=np.float32)
                np.copyto(scores, -np.inf, where=word_mask)
                for language_idx in model.candidates[script]:
                    get_weights = model.weights[language_idx].take
                    log_likelihood = np.add.reduceat(
                        get_weights(unigrams) + get_weights(trigrams), word_starts
                    ) + get_weights(word_features)
                    scores[language_idx][word_mask] = log_likelihood / damping
        return scores


def _mix32(values: np.ndarray) -> np.ndarray:
    mixed = values * np.uint32(0x9E3779B1)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B)


def _count_features(
    tables: tuple[np.ndarray, np.ndarray], table: np.ndarray, batch: pa.RecordBatch
) -> None:
    for language_idx in pc.unique(batch["language"]).to_pylist():
        counts = table.reshape(-1, _FEATURES + SCRIPT_COUNT)[language_idx]
        texts = batch["text"].filter(pc.equal(batch["language"], language_idx))
        for text_slice in iter_slices(texts, _SCORED_SLICE_BYTES):
            words = _ScriptWords(tables, texts[text_slice])
            for script in words.present_scripts():
                *features, _ = words.features(script)
                np.add.at(counts, np.concatenate(features), 1)
                counts[_FEATURES + script] += len(features[0])


def _label(
    tables: tuple[np.ndarray, np.ndarray],
    model: LanguageModel,
    penalty: float,
    texts: pa.Array,
) -> pa.Array:
    # Scoring is fastest on slices that fit in the CPU cache, while Viterbi is fastest on the largest possible batch.
    slices = (
        _ScriptWords(tables, texts[text_slice])
        for text_slice in iter_slices(texts, _SCORED_SLICE_BYTES)
    )
    scored_slices = [
        (words.scores(model), words.starts, words.sizes, words.counts, words.has_letter)
        for words in slices
    ]
    scores, starts, sizes, counts, has_letter = (
        np.concatenate(column, axis=-1) for column in zip(*scored_slices)
    )
    text_word_offsets = sizes_to_offsets(counts)
    first_words, labels = decode_spans(scores, text_word_offsets, penalty)

    span_word_offsets = np.append(first_words, text_word_offsets[-1])
    text_span_offsets = np.searchsorted(first_words, text_word_offsets)
    text_indices = parent_indices(text_span_offsets)
    letter_counts = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        letter_counts, (text_indices, labels), segment_sums(sizes, span_word_offsets)
    )
    predictions = letter_counts.argmax(axis=1)
    log_likelihoods = segment_sums(
        np.where(
            (labels == predictions[text_indices])[:, None],
            segment_sums(scores.T, span_word_offsets),
            0,
        ),
        text_span_offsets,
    )
    relative_likelihoods = np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    )
    probability = relative_likelihoods[
        np.arange(len(texts)), predictions
    ] / relative_likelihoods.sum(axis=1)

    is_determined = has_letter & (model.languages != (UNDETERMINED,))
    language_names = pa.array([*model.languages, UNDETERMINED])
    last_words = span_word_offsets[1:] - 1
    spans = records(
        lang=language_names.take(labels),
        start=starts[first_words],
        end=starts[last_words] + sizes[last_words],
    )
    return records(
        lang_pred=language_names.take(
            np.where(is_determined, predictions, len(model.languages))
        ),
        lang_score=is_determined
        * probability
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        lang_spans=to_list_array(
            sizes_to_offsets(np.diff(text_span_offsets) * is_determined),
            spans.filter(is_determined[text_indices]),
        ),
    )
