"""Baseline unigram language model with add-one smoothing and an unbounded vocabulary.

Texts are lowercased (A to Z only), split on ASCII whitespace and terminated with an end token.
Words are identified by 64-bit hashes. Frequent tokens are looked up map-side to avoid shuffling
hot keys; only rare tokens are joined with the count table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from petalake.llm.arrays import to_list_array, records, iter_slices, segment_sums
from petalake.llm.documents import unique_column_name, sanitized_text
from petalake.llm.tasks import SLICE_BYTES, make_batch_udf, limit_arrow_batch_size
from petalake.llm.texts import NOT_SPACE, Texts
from petalake.sources.scratch import snapshot

_END_TOKEN = 0
# Number of tokens a task buffers before emitting partial counts.
_TOKENS_PER_FLUSH = 2 << 20


@dataclass(frozen=True)
class UnigramModel:
    """Frequency table (``token``, ``count``) with the total and distinct token counts."""

    counts: DataFrame
    tokens: int
    distinct: int


def fit_unigrams(docs: DataFrame) -> UnigramModel:
    """Count token frequencies across all texts. A null text is treated as empty and yields only the end token."""
    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        _count_tokens, "token long, count long"
    )
    counts = snapshot(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
    )
    return UnigramModel(counts.rows, counts.figures["tokens"] or 0, counts.row_count)


def score_unigrams(
    docs: DataFrame, model: UnigramModel, max_frequent: int = 1 << 22
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (tokens seen in training) and ``unigram_score``.

    The score is the sum of log10((count + 1) / (total + distinct + 1)). Rows are scored separately, regardless of id.
    Workers hold the tokens with relative frequency >= ``1 / max_frequent``, so at most ``max_frequent`` tokens.
    """
    frequent = model.counts.where(col("count") >= model.tokens / max_frequent).toArrow()
    log_counts = np.log10(frequent["count"].to_numpy() + 1)
    kernel = partial(
        _score_frequent_tokens, pd.Index(frequent["token"].to_numpy()), log_counts
    )
    score_udf = make_batch_udf(
        docs.sparkSession,
        kernel,
        "n_tokens long, known long, logs double, rare array<long>",
    )
    row_id_col, partial_col, rare_col = (
        unique_column_name(docs, name) for name in ("_row", "_part", "_rest")
    )
    with_row_ids = docs.withColumns(
        {
            partial_col: score_udf(sanitized_text()),
            row_id_col: monotonically_increasing_id(),
        }
    )
    partial_scores = snapshot(with_row_ids.drop("text")).rows

    rare_tokens = partial_scores.select(
        col(row_id_col).alias("row"), explode(f"{partial_col}.rare").alias("token")
    )
    rare_scores = (
        rare_tokens.join(model.counts.hint("merge"), "token")
        .groupBy(col("row").alias(row_id_col))
        .agg(
            struct(
                count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("logs")
            ).alias(rare_col)
        )
    )
    n_tokens = col(f"{partial_col}.n_tokens")
    log_count_sum = col(f"{partial_col}.logs") + zeroifnull(f"{rare_col}.logs")
    scores = {
        "n_tokens": n_tokens,
        "n_known": col(f"{partial_col}.known") + zeroifnull(f"{rare_col}.known"),
        "unigram_score": log_count_sum
        - n_tokens * math.log10(model.tokens + model.distinct + 1),
    }
    return (
        partial_scores.join(rare_scores, row_id_col, "left")
        .withColumns(scores)
        .drop(row_id_col, partial_col, rare_col)
    )


def _tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets that delimit each text."""
    words = Texts.of(column).lowered().words(NOT_SPACE)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(buffer: list[np.ndarray]) -> list[pa.RecordBatch]:
        columns = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.table(list(columns), ["token", "count"]).to_batches(65_536)

    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer += [
            _tokenize(batch["text"][chunk])[0]
            for chunk in iter_slices(batch["text"], SLICE_BYTES)
        ]
        if sum(map(len, buffer)) >= _TOKENS_PER_FLUSH:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _score_frequent_tokens(
    frequent: pd.Index, logs: np.ndarray, column: pa.Array
) -> pa.Array:
    tokens, offsets = _tokenize(column)
    lookup_indices = frequent.get_indexer(tokens)
    rare_positions = np.flatnonzero(lookup_indices < 0)
    rare_offsets = np.searchsorted(rare_positions, offsets)
    return records(
        n_tokens=np.diff(offsets),
        known=np.diff(offsets - rare_offsets),
        logs=segment_sums(
            logs.take(lookup_indices[lookup_indices >= 0]), offsets - rare_offsets
        ),
        rare=to_list_array(rare_offsets, tokens[rare_positions]),
    )
