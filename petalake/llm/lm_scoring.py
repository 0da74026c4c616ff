"""Score texts by how well a context-mixing model of the corpus compresses them.

Spark counts the bits that follow each hashed context across all training texts. These counts form the bit
predictors; ``mixer`` combines them using gated weights learned online within each scored text.

Contexts are keyed by 64-bit hashes, and the context table grows with the corpus. Frequent contexts are looked up in
memory within each task; rare contexts are joined to the texts that contain them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode_outer,
    floor,
    log2,
    struct,
    xxhash64,
)

from petalake.llm.arrays import to_list_array, records, iter_slices
from petalake.llm.byte_contexts import ByteCode, Contexts, byte_pairs, byte_stream
from petalake.llm.context_counts import count_contexts
from petalake.llm.documents import annotate, unique_column_name, sanitized_text
from petalake.llm.mixer import BitPredictors, ContextIndex, ContextTable, code_lengths
from petalake.llm.tasks import make_batch_udf
from petalake.llm.totals import build_count_table
from petalake.session import configured
from petalake.sources.scratch import snapshot

_SLICE_BYTES = 128 << 10
# Delete the shuffle files of partial counts as soon as they have been aggregated.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_RESULT_SCHEMA = "n_bytes long, bits_per_byte double, log10_probability double"


@dataclass(frozen=True)
class MixingParams:
    """Parameters of the context-mixing model.

    Attributes:
        orders: Context lengths in bytes, ascending. The current word prefix is always used as an additional context.
        max_frequent: Maximum number of contexts held by each worker. The rest are joined, so scores are unaffected.
        normalize: Whether to model only the words, lowercased and each followed by a single space.
    """

    orders: tuple[int, ...] = (2, 3, 5)
    max_frequent: int = 1 << 20
    normalize: bool = True

    def __post_init__(self) -> None:
        if (
            not self.orders
            or self.orders[0] < 1
            or list(self.orders) != sorted(self.orders)
        ):
            raise ValueError(
                "Give at least one order; orders must be positive and ascending"
            )


@dataclass(frozen=True)
class MixingModel:
    """A fitted model: bit predictors, an optional table of rare contexts, and the normalization used in training."""

    predictors: BitPredictors
    rare: DataFrame | None
    normalize: bool


def fit_mixing_model(
    docs: DataFrame, params: MixingParams = MixingParams()
) -> MixingModel:
    """Fit the model in two full scans: one builds the byte-to-bit encoding, the other counts bits per context."""
    texts = docs.select(sanitized_text().alias("text"))
    count = col("count")
    pair_counts = build_count_table(texts, 256 * 256, partial(_count_pairs, params))
    code = ByteCode.of(pair_counts)
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        contexts = snapshot(
            count_contexts(
                texts, int(pair_counts.sum()), code, params.orders, params.normalize
            )
        ).rows
    threshold = _rare_count_threshold(contexts, params.max_frequent)
    frequent = (
        contexts.where(count > threshold)
        .toArrow()
        .sort_by([("count", "descending"), ("context", "ascending")])
    )
    predictors = BitPredictors(code, params.orders, ContextTable.of(*frequent.columns))
    return MixingModel(
        predictors,
        contexts.where(count <= threshold) if threshold else None,
        params.normalize,
    )


def score_texts(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Add ``n_bytes`` (modelled bytes, including the end marker), ``bits_per_byte`` and ``log10_probability``.

    Null texts are treated as empty, so only the end marker is scored. Scores are finite even if the model was fitted
    on an empty corpus. Rows are scored independently. Training texts score somewhat better than similar unseen texts.
    If the model has rare contexts, ``docs`` is read twice and must be deterministic.
    """
    output_col = unique_column_name(docs, "_scores")
    return annotate(with_text_scores(docs, model, output_col), col(output_col)).drop(
        output_col
    )


def with_text_scores(docs: DataFrame, model: MixingModel, output_col: str) -> DataFrame:
    """Add the ``score_texts`` columns as struct ``output_col``, which can share a Python worker with other columns."""
    spark = docs.sparkSession
    predictors = model.predictors
    score_udf = make_batch_udf(
        spark, partial(_score_batch, predictors, model.normalize), _RESULT_SCHEMA
    )
    if model.rare is None:
        return docs.withColumn(output_col, score_udf(sanitized_text()))

    kernel = partial(
        _find_rare_contexts,
        predictors.frequent.index,
        predictors.orders,
        model.normalize,
    )
    missing_contexts = make_batch_udf(spark, kernel, "array<long>")(sanitized_text())
    # Join key collisions are harmless: the rows just receive each other's contexts as well.
    # Including doc_id spreads duplicate texts across tasks to avoid skew.
    join_key = xxhash64(col("text").cast("string"), *({"doc_id"} & {*docs.columns}))
    key_col = unique_column_name(docs, f"{output_col}_key")
    rare_col = unique_column_name(docs, f"{output_col}_rare")
    rare_by_key = (
        docs.select(join_key.alias(key_col), missing_contexts.alias("missing"))
        .select(key_col, explode_outer(array_distinct("missing")).alias("context"))
        .join(model.rare.hint("merge"), "context")
        .repartition(key_col)
        .groupBy(key_col)
        .agg(collect_set(struct(*model.rare.columns)).alias(rare_col))
    )
    joined = docs.withColumn(key_col, join_key).join(
        rare_by_key.hint("merge"), key_col, "left"
    )
    return joined.withColumn(
        output_col, score_udf(sanitized_text(), col(rare_col))
    ).drop(key_col, rare_col)


def _rare_count_threshold(contexts: DataFrame, max_frequent: int) -> int:
    """Return a count exceeded by at most ``max_frequent`` contexts, or 0 if all contexts fit within that limit."""
    histogram = contexts.groupBy(floor(8 * log2("count"))).agg(
        F.max("count"), F.count("*")
    )
    num_contexts = 0
    for _, max_count, bin_size in sorted(histogram.collect(), reverse=True):
        num_contexts += bin_size
        if num_contexts > max_frequent:
            return max_count
    return 0


def _count_pairs(
    params: MixingParams, table: np.ndarray, batch: pa.RecordBatch
) -> None:
    for chunk in iter_slices(batch["text"], _SLICE_BYTES):
        table += np.bincount(
            byte_pairs(byte_stream(batch["text"][chunk], params.normalize)),
            minlength=len(table),
        )


def _find_rare_contexts(
    frequent: ContextIndex, orders: tuple[int, ...], normalize: bool, column: pa.Array
) -> pa.Array:
    """Return the context hashes of each text that are missing from ``frequent``.

    Bytes whose widest context is frequent are skipped, because their other contexts must be frequent too.
    """
    stream = byte_stream(column, normalize)
    contexts = Contexts(stream, orders)
    unresolved = np.flatnonzero(frequent.rows_of(contexts.widest) == frequent.absent)
    hashes = contexts.hashes_at(unresolved).T.ravel()
    missing = np.flatnonzero(frequent.rows_of(hashes) == frequent.absent)
    positions = unresolved[missing // (len(orders) + 1)]
    return to_list_array(
        np.searchsorted(positions, stream.bounds), hashes[missing].view(np.int64)
    )


def _score_batch(
    predictors: BitPredictors,
    normalize: bool,
    column: pa.Array,
    rare: pa.Array | None = None,
) -> pa.Array:
    stream = byte_stream(column, normalize)
    rare_table = None if rare is None else ContextTable.of(*rare.flatten().flatten())
    bits = code_lengths(stream, predictors, rare_table)
    sizes = np.diff(stream.bounds)
    return records(
        n_bytes=sizes,
        bits_per_byte=bits / sizes,
        log10_probability=-bits * math.log10(2),
    )
