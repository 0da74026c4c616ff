"""PII detection and masking using validated regex patterns and a semi-Markov conditional random field (CRF).

The CRF scores whole candidate segments by their shape, length, words and context, and predicts boundaries and
entity types jointly. It covers PII that fixed patterns miss: names, street addresses, birth dates, national phone
formats, obfuscated email addresses, account numbers and credentials.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from petalake.llm import semi_crf
from petalake.llm.arrays import records
from petalake.llm.documents import annotate, filter_and_rewrite, sanitized_text
from petalake.llm.pii_examples import (
    Example,
    generate_examples,
    augment_with_case_variants,
)
from petalake.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from petalake.llm.span_features import Tokens
from petalake.llm.tasks import make_batch_udf
from petalake.llm.texts import Texts, byte_class

_DEFAULT_EXAMPLES = 8_000
_PATTERN_PREFILTER = byte_class(rb"[0-9@]")
_SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"


@dataclass(frozen=True)
class SpanModel:
    """A fitted CRF. ``weights`` has one column per entity type, and a zero row followed by one per known feature."""

    kinds: tuple[str, ...]
    cues: pd.Index
    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray


def fit_span_model(examples: Iterable[Example], epochs: int = 2) -> SpanModel:
    """Train a span model on in-memory examples.

    Words that usually precede an entity become cues, after which even ordinary words are candidates. An entity that
    still matches no candidate segment cannot be learned and is treated as a non-entity.
    """
    examples = list(examples)
    kinds = tuple(sorted({kind for _, entities in examples for kind, _, _ in entities}))
    if not kinds:
        raise ValueError("The examples hold no entity to learn from")
    texts = Texts.of(pa.array([text for text, _ in examples]))
    cues = Tokens(texts).cues_of(
        {
            (text_idx, start)
            for text_idx, (_, entities) in enumerate(examples)
            for _, start, _ in entities
        }
    )
    tokens = Tokens(texts, cues)
    candidates = np.hstack(list(tokens.candidates()))
    segments = tokens.segments(candidates)
    hashes = tokens.features(candidates)
    label_by_span = {
        (text_idx, start, end): kinds.index(kind)
        for text_idx, (_, entities) in enumerate(examples)
        for kind, start, end in entities
    }
    spans = zip(
        *(values.tolist() for values in (segments.sequences, *tokens.spans(candidates)))
    )
    labels = np.array([label_by_span.get(span, -1) for span in spans], dtype=np.int64)
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    features = pd.Index(unique_hashes[counts > 1])
    crf_params = semi_crf.train(
        segments,
        _lookup_feature_rows(features, hashes),
        labels,
        (len(features) + 1, len(kinds)),
        epochs,
    )
    return SpanModel(kinds, cues, features, *crf_params)


def sample_examples(
    labelled_df: DataFrame, max_examples: int = 50_000
) -> list[Example]:
    """Collect a hash-based sample of up to ``max_examples`` rows of short ``text`` and ``spans`` (kind, start, end)."""
    sample_df = (
        labelled_df.select(sanitized_text().alias("text"), "spans")
        .orderBy(xxhash64("text", "spans"))
        .limit(max_examples)
    )
    return [
        (text, [tuple(span) for span in spans or ()])
        for text, spans in sample_df.collect()
    ]


@cache
def default_span_model() -> SpanModel:
    """Return a model trained on synthetic examples. For better accuracy, also train on your own labelled sentences."""
    return fit_span_model(
        augment_with_case_variants(generate_examples(_DEFAULT_EXAMPLES))
    )


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add ``pattern_spans`` and ``spans``: arrays of (kind, start, exclusive end) in code points, sorted by start.

    ``spans`` holds all pattern spans plus any model spans not contained in one. Ties on start follow the order of
    ``PATTERN_KINDS``, with other kinds last. Null or empty text has no spans. Rows are processed independently.
    """
    batch_fn = partial(_list_spans, model or default_span_model())
    detect_udf = make_batch_udf(
        docs.sparkSession,
        batch_fn,
        f"pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}",
    )
    return annotate(docs, detect_udf(sanitized_text()))


def mask_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each PII span with its kind, e.g. ``[EMAIL]``. Overlapping spans are merged and use the first kind."""
    mask_udf = make_batch_udf(
        docs.sparkSession, partial(_mask_batch, model or default_span_model()), "string"
    )
    return filter_and_rewrite(
        docs,
        mask_udf(sanitized_text()),
        text=lambda masked_text: coalesce(masked_text, "text"),
    )


def _lookup_feature_rows(features: pd.Index, hashes: np.ndarray) -> np.ndarray:
    return features.get_indexer(hashes.ravel()).reshape(hashes.shape) + 1


def _detect_spans(
    model: SpanModel, column: pa.Array
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the pattern spans and the merged pattern and model spans for each text."""
    texts = Texts.of(column)
    prefilter_mask = np.logical_or.reduceat(
        texts.mapped(_PATTERN_PREFILTER).view(bool), texts.bounds[:-1]
    )
    regex_spans = [
        pattern_spans(text.as_py()) if may_match else []
        for text, may_match in zip(column, prefilter_mask)
    ]

    model_spans: list[list[Span]] = [[] for _ in regex_spans]
    for text_idx, span in _decode_entities(model, Tokens(texts, model.cues)):
        model_spans[text_idx].append(span)
    return regex_spans, [
        _merge_spans(matched, predicted) if predicted else matched
        for matched, predicted in zip(regex_spans, model_spans)
    ]


def _decode_entities(model: SpanModel, tokens: Tokens) -> Iterator[tuple[int, Span]]:
    """Yield (text index, span) for each entity in the highest-scoring labelling."""
    viable_candidates, viable_scores = [], []
    for batch in tokens.candidates():
        scores = semi_crf.span_scores(
            model.weights, _lookup_feature_rows(model.features, tokens.features(batch))
        )
        is_viable = semi_crf.viable_candidate_mask(scores, model.transitions).any(
            axis=1
        )
        viable_candidates.append(batch[:, is_viable])
        viable_scores.append(scores[is_viable])
    candidates = np.hstack(viable_candidates)
    segments = tokens.segments(candidates)
    selected, labels = semi_crf.viterbi_decode(
        segments, np.vstack(viable_scores), model.transitions
    )
    for text_idx, label, start, end in zip(
        segments.sequences[selected], labels, *tokens.spans(candidates[:, selected])
    ):
        yield text_idx, (model.kinds[label], int(start), int(end))


def _merge_spans(regex_spans: list[Span], model_spans: list[Span]) -> list[Span]:
    starts = [start for _, start, _ in regex_spans]
    max_ends = list(accumulate((end for _, _, end in regex_spans), max, initial=0))
    new_spans = [
        (kind, start, end)
        for kind, start, end in model_spans
        if end > max_ends[bisect_right(starts, start)]
    ]
    return sorted(
        regex_spans + new_spans,
        key=lambda span: (span[1], (*PATTERN_KINDS, span[0]).index(span[0])),
    )


def _list_spans(model: SpanModel, column: pa.Array) -> pa.Array:
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    regex_spans, spans = _detect_spans(model, column)
    return records(
        pattern_spans=pa.array(regex_spans, spans_type),
        spans=pa.array(spans, spans_type),
    )


def _mask_batch(model: SpanModel, column: pa.Array) -> pa.Array:
    """Return the masked texts, with null for texts that need no masking."""

    def mask_text(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    _, spans = _detect_spans(model, column)
    return pa.array(
        [
            mask_text(text.as_py(), text_spans) if text_spans else None
            for text, text_spans in zip(column, spans)
        ],
        pa.string(),
    )
