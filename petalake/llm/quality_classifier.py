"""A multiple-instance quality classifier that learns passage importance from document-level labels.

Each document is a bag of passages. Passage features cover character classes, hashed words and repetition.
Gated attention pools the encoded passages into a weighted mean, which is then scored.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from petalake.llm import attention
from petalake.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    ngram_hashes,
    flatten_bytes,
    to_list_array,
    mix64,
    parent_indices,
    records,
)
from petalake.llm.documents import annotate, sanitized_text
from petalake.llm.tasks import make_batch_udf
from petalake.llm.texts import NOT_SPACE, Texts
from petalake.operators.lookup import join_lookup
from petalake.sources.scratch import scratch_scope, snapshot

# Byte classes for the character histogram. All remaining bytes, mostly non-ASCII, form one additional class.
_BYTE_KINDS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t\r",
    "\n",
    ".",
    ",",
    ":;",
    "!",
    "?",
    "\"'`",
    "-_",
    "()",
    "[]{}",
    "<>",
    "/\\",
    "|",
    "#*",
    "$%&",
    "+=^~",
    "@",
)
_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, members in enumerate(_BYTE_KINDS, 1) if chr(byte) in members), 0
    )
    for byte in range(256)
)
_WORD_BUCKETS = 128
_WORD_LENGTHS = 16
_NUM_FEATURES = len(_BYTE_KINDS) + 1 + _WORD_BUCKETS + _WORD_LENGTHS + 3
_RESULT_SCHEMA = (
    "quality_score double, passages array<struct<start long, attention float>>"
)


@dataclass(frozen=True)
class ClassifierParams:
    """Network hyperparameters and training sample limits.

    Attributes:
        passage_words: Number of words per passage. The last passage of a text may be shorter.
        max_documents: Maximum number of labelled documents to train on, sampled by a hash of their id.
        max_passages: Maximum number of passages in the sample. Documents that would exceed it are skipped.
    """

    passage_words: int = 64
    hidden: int = 24
    steps: int = 400
    max_documents: int = 5_000
    max_passages: int = 50_000


@dataclass(frozen=True)
class QualityModel:
    """A fitted network with the passage length it expects."""

    parameters: attention.Parameters
    passage_words: int


@scratch_scope()
def fit_quality_model(
    docs: DataFrame, labels: DataFrame, params: ClassifierParams = ClassifierParams()
) -> QualityModel:
    """Train on a bounded sample of the documents listed in ``labels`` (``doc_id``, ``label`` 0 or 1).

    Null ids and other label values are ignored. For duplicate ids, labels are averaged and the lexicographically
    greatest text is used. If there are no labelled documents, the model scores everything 0.5.
    """
    targets = snapshot(
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    labelled_df = join_lookup(
        docs.select("doc_id").dropna(), targets, ["doc_id"]
    ).distinct()
    sampled_df = (
        labelled_df.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(params.max_documents)
    )
    texts_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    features_udf = make_batch_udf(
        docs.sparkSession, partial(_pack_features, params.passage_words), "binary"
    )
    deduped_df = texts_df.groupBy("draw", "label").agg(
        F.max(sanitized_text()).alias("text")
    )
    features_df = snapshot(
        deduped_df.select("draw", "label", features_udf(col("text")).alias("features"))
    ).rows

    remaining_bytes = params.max_passages * _NUM_FEATURES * np.float32().nbytes
    skipped_hashes = []
    for id_hash, num_bytes in sorted(
        features_df.select("draw", length("features")).collect()
    ):
        if num_bytes <= remaining_bytes:
            remaining_bytes -= num_bytes
        else:
            skipped_hashes.append(id_hash)
    sample = (
        features_df.where(~col("draw").isin(skipped_hashes)).toArrow().sort_by("draw")
    )
    feature_bytes, byte_offsets = flatten_bytes(sample["features"])
    features = np.frombuffer(feature_bytes, np.float32).reshape(-1, _NUM_FEATURES)
    offsets = byte_offsets // (_NUM_FEATURES * features.itemsize)
    parameters = attention.train(
        features, offsets, sample["label"].to_numpy(), params.hidden, params.steps
    )
    return QualityModel(parameters, params.passage_words)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, and ``passages`` with their attention weights.

    Each passage runs from its start offset, in code points, to the start of the next. Null text or text without
    words is scored as a single empty passage. Rows are processed independently.
    """
    return annotate(
        docs,
        make_batch_udf(docs.sparkSession, partial(_score_batch, model), _RESULT_SCHEMA)(
            sanitized_text()
        ),
    )


def _score_batch(model: QualityModel, column: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    features, starts, offsets = _extract_passage_features(texts, model.passage_words)
    result = attention.forward(model.parameters, features, offsets)
    passages = records(
        start=texts.code_point_offsets(starts),
        attention=result.weights.astype(np.float32),
    )
    return records(
        quality_score=result.scores, passages=to_list_array(offsets, passages)
    )


def _pack_features(passage_words: int, column: pa.Array) -> pa.Array:
    features, _, offsets = _extract_passage_features(Texts.of(column), passage_words)
    return to_binary_array(
        features.tobytes(), offsets * _NUM_FEATURES * features.itemsize
    )


def _extract_passage_features(
    texts: Texts, passage_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix (one row per passage), each passage's start byte, and the row offsets of each text."""
    words = texts.lowered().words(NOT_SPACE)
    hashes = words.hashes()
    text_indices = parent_indices(words.bounds)
    positions = np.arange(len(words)) - words.bounds[text_indices]
    offsets = sizes_to_offsets(np.maximum(-(-words.counts() // passage_words), 1))
    passage_indices = offsets[text_indices] + positions // passage_words
    starts = np.sort(
        np.append(
            texts.bounds[:-1],
            words.starts[(positions % passage_words == 0) & (positions > 0)],
        )
    )

    def histogram(
        row_indices: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_indices * num_bins + values, minlength=offsets[-1] * num_bins
        ).reshape(-1, num_bins)
        return counts.astype(np.float32) / np.maximum(
            counts.sum(axis=1, keepdims=True), 1
        ).astype(np.float32)

    repeats_previous_word = (hashes == np.roll(hashes, 1)) & (positions > 0)
    trigrams = pd.Series(ngram_hashes(hashes, 3) ^ mix64(text_indices))
    is_repeated_trigram = trigrams.duplicated().to_numpy() & (
        positions + 3 <= words.counts()[text_indices]
    )
    feature_groups = (
        histogram(
            parent_indices(np.append(starts, texts.bounds[-1])),
            texts.mapped(_KIND_OF_BYTE),
            len(_BYTE_KINDS) + 1,
        ),
        histogram(
            passage_indices, hashes.view(np.int64) & (_WORD_BUCKETS - 1), _WORD_BUCKETS
        ),
        histogram(
            passage_indices,
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
        ),
        histogram(passage_indices, repeats_previous_word, 2)[:, 1:],
        histogram(passage_indices, is_repeated_trigram, 2)[:, 1:],
        np.bincount(passage_indices, minlength=offsets[-1])[:, None] / passage_words,
    )
    return np.sqrt(np.hstack(feature_groups, dtype=np.float32)), starts, offsets
