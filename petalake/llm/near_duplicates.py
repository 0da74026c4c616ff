"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

A shingle with term frequency ``tf`` has weight ``(1 + ln tf) * (1 + ln((N + s) / (df + s)))``, where ``N`` is the
number of distinct texts, ``df`` the number that contain the shingle, and ``s`` the square root of ``N``. This
downweights corpus-wide boilerplate, while the smoothing stops a group of near duplicates from downweighting its own
shared content. Exact duplicates do not affect the weights. LSH banding of consistent weighted samples generates
candidate pairs, which are linked if their exact weighted Jaccard similarity meets the threshold. Each connected
component of the resulting graph is a cluster.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Identical texts always share
a cluster. Null is treated as the empty string, and a text without words matches only its exact duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from petalake.llm.arrays import iter_slices, segment_sums
from petalake.llm.documents import unique_column_name, sanitized_text
from petalake.llm.linking import VECTOR_SCHEMA, cluster_similar_nodes
from petalake.llm.shingles import (
    ShingleFrequencies,
    count_shared_shingles,
    extract_shingles,
)
from petalake.llm.tasks import SLICE_BYTES, limit_arrow_batch_size
from petalake.llm.weighted_sampling import WeightedSampler
from petalake.operators.lookup import join_lookup
from petalake.session import configured, get_shuffle_partitions
from petalake.sources.scratch import Snapshot, run_with_snapshot_cleanup, snapshot

# Ensures that a similarity equal to the threshold passes despite rounding error.
_ROUNDING_TOLERANCE = 1e-7
# Every step materializes its output, so its shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class DedupParams:
    """Similarity and partitioning settings for near-duplicate detection.

    Attributes:
        bands: Number of LSH bands. With the defaults, a pair with similarity 0.8 is missed once in 20,000 times.
        block_bytes: Approximate bytes of text or shingles that a task processes at once. Does not affect results.
            Increase it with the corpus size so that each block has several shingles per bucket.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_samples: int = 5
    block_bytes: int = 4 << 20


def find_near_duplicates(
    docs: DataFrame, params: DedupParams = DedupParams()
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in the document's cluster, and ``class_size``, the cluster's row count.

    Rows are keyed by text, so duplicate and null ids are safe. A cluster with only null ids has a null ``class_id``.
    """
    clustered_df, digest_col, cluster_col = _with_cluster_ids(docs, params)
    columns = {
        "class_id": coalesce(f"{cluster_col}.class_id", "doc_id"),
        "class_size": coalesce(f"{cluster_col}.class_size", lit(1)),
    }
    return clustered_df.withColumns(columns).drop(digest_col, cluster_col)


def drop_near_duplicates(
    docs: DataFrame, params: DedupParams = DedupParams()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` (nulls last) in each cluster, breaking ties deterministically."""
    clustered_df, digest_col, cluster_col = _with_cluster_ids(docs, params)
    singletons_df = clustered_df.where(col(cluster_col).isNull()).drop(
        digest_col, cluster_col
    )
    leaders_df = clustered_df.where(
        col(f"{cluster_col}.leads")
        & col("doc_id").eqNullSafe(col(f"{cluster_col}.class_id"))
    )
    packed_df = leaders_df.select(
        digest_col, struct("*").dropFields(digest_col, cluster_col).alias("row")
    )
    deduped_df = packed_df.groupBy(digest_col).agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return singletons_df.union(deduped_df.select("row.*"))


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _with_cluster_ids(
    docs: DataFrame, params: DedupParams
) -> tuple[DataFrame, str, str]:
    """Add text digest and cluster (null for singletons) columns. Return the DataFrame and both column names."""
    limit_arrow_batch_size(docs.sparkSession)
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        clusters = run_with_snapshot_cleanup(lambda: _cluster_texts(docs, params))
    digest_col = unique_column_name(docs, "_digest")
    cluster_col = unique_column_name(docs, "_class")
    lookup = clusters.select(**{digest_col: "digest", cluster_col: "class"})
    return (
        join_lookup(
            docs.withColumn(digest_col, _digest(sanitized_text())),
            lookup,
            [digest_col],
            "left",
        ),
        digest_col,
        cluster_col,
    )


def _cluster_texts(docs: DataFrame, params: DedupParams) -> Snapshot:
    distinct_df = docs.groupBy(sanitized_text().alias("text")).agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("rows")
    )
    texts = snapshot(
        distinct_df.withColumns(
            {"digest": _digest(col("text")), "node": monotonically_increasing_id()}
        )
    )
    components = cluster_similar_nodes(
        _build_vectors(texts, params).rows,
        params.threshold - _ROUNDING_TOLERANCE,
        params.block_bytes,
    )

    labelled_df = join_lookup(texts.rows.drop("text"), components, ["node"], "left")
    duplicates_df = labelled_df.where(col("component").isNotNull() | (col("rows") > 1))
    duplicates_df = duplicates_df.withColumn("component", coalesce("component", "node"))
    leaders_df = duplicates_df.groupBy("component").agg(
        F.min(struct(col("doc_id").isNull(), "doc_id", "digest")).alias("leader"),
        F.sum("rows").alias("class_size"),
    )
    is_leader = col("leader.digest") == col("digest")
    cluster_info = struct(
        col("leader.doc_id").alias("class_id"), "class_size", is_leader.alias("leads")
    )
    return snapshot(
        join_lookup(duplicates_df, snapshot(leaders_df), ["component"]).select(
            "digest", cluster_info.alias("class")
        )
    )


def _build_vectors(texts: Snapshot, params: DedupParams) -> Snapshot:
    """Compute TF-IDF weights and LSH band keys for texts with enough shared weight to have a near duplicate."""
    num_texts = texts.row_count
    num_blocks = texts.column_bytes["text"] // params.block_bytes + 1
    # Texts are in hash order, so ranges with equal row counts have roughly equal byte sizes.
    blocked_df = texts.rows.select(
        "node", "text", expr(f"node DIV {num_texts // num_blocks + 1}").alias("block")
    )
    num_buckets = max(num_blocks, get_shuffle_partitions(blocked_df.sparkSession))
    schema = StructType.fromDDL(VECTOR_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def vectorize_cogroup(block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(
                _vectorize_block(
                    block, ShingleFrequencies(shared_shingles), num_texts, params
                )
            ),
            arrow_schema,
        )

    with snapshot(
        count_shared_shingles(blocked_df, params.shingle_words, num_buckets)
    ) as frequencies:
        cogrouped = blocked_df.groupBy("block").cogroup(
            frequencies.rows.groupBy("block")
        )
        return snapshot(cogrouped.applyInArrow(vectorize_cogroup, schema))


def _vectorize_block(
    block: pa.Table,
    frequencies: ShingleFrequencies,
    num_texts: int,
    params: DedupParams,
) -> Iterator[dict]:
    sampler = WeightedSampler(params.bands * params.band_samples)
    threshold = params.threshold - _ROUNDING_TOLERANCE
    smoothing = math.sqrt(num_texts)
    for batch_slice in iter_slices(block["text"], SLICE_BYTES):
        hashes, term_freqs, offsets = extract_shingles(
            block["text"][batch_slice], params.shingle_words
        )
        doc_freqs = frequencies.of(hashes)
        idf = 1 + np.log((num_texts + smoothing) / (doc_freqs + smoothing))
        weights = ((1 + np.log(term_freqs)) * idf).astype(np.float32)
        is_shared = doc_freqs > 1
        total_weights = segment_sums(weights.astype(float), offsets)
        shared_weights = segment_sums(weights.astype(float) * is_shared, offsets)
        for text_idx in np.flatnonzero(
            (shared_weights >= threshold * total_weights) & (shared_weights > 0)
        ):
            shingle_slice = slice(offsets[text_idx], offsets[text_idx + 1])
            shared_indices = offsets[text_idx] + np.flatnonzero(
                is_shared[shingle_slice]
            )
            packed = {
                "shingles": hashes[shared_indices].tobytes(),
                "weights": weights[shared_indices].tobytes(),
            }
            yield {
                "node": block["node"][batch_slice.start + text_idx].as_py(),
                "total": total_weights[text_idx],
                "shared": shared_weights[text_idx],
                "bands": sampler.band_keys(
                    hashes[shingle_slice], weights[shingle_slice], params.bands
                ),
                "size": sum(map(len, packed.values())),
                **packed,
            }
