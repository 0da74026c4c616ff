"""Cluster similar texts that share LSH band keys, without materializing candidate pairs or capping bucket size.

The first pass compares each text with the hub (representative text) of each of its buckets. This takes linear time
and resolves nearly all of a duplicate group, however large. The second pass compares texts outside their hub's
cluster with the rest of the bucket, so the result is the same as verifying every candidate pair. Comparisons run in
tiles of bounded size, and each tile emits only edges that merge two clusters. A text is pruned from a bucket if it
has too much unique content to be similar to any other member.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from petalake.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    segment_sums,
)
from petalake.llm.components import connected_components
from petalake.operators.lookup import join_lookup
from petalake.sources.scratch import Snapshot, snapshot

# ``shingles`` and ``weights`` cover only shingles that also occur in other texts. ``shared`` is their combined
# weight, and ``total`` is the weight of all shingles in the text.
VECTOR_SCHEMA = "node long, total double, shared double, bands array<long>, size long, shingles binary, weights binary"

# The cost of a tile is quadratic in its number of texts, so limit the text count as well as the size in bytes.
_TEXTS_PER_SIDE = 128

Numbers = TypeVar("Numbers", Column, np.ndarray)


def cluster_similar_nodes(
    vectors: DataFrame, threshold: float, tile_bytes: int
) -> Snapshot:
    """Return the connected ``component`` of each ``node`` that is similar to at least one other node."""
    size = greatest("size", lit(tile_bytes // _TEXTS_PER_SIDE))
    members = vectors.select(
        explode("bands").alias("bucket"), "node", "shared", "total", size.alias("size")
    )
    # The hub is the text with the lowest fraction of unique content: the original, if the others are edits of it.
    hubs = members.groupBy("bucket").agg(
        F.max(struct(col("shared") / col("total"), "node"))["node"].alias("hub"),
        F.min("total").alias("least_total"),
        _num_partitions(F.sum("size"), tile_bytes).alias("parts"),
        count("*").alias("texts"),
    )
    with_hubs = join_lookup(members, snapshot(hubs.where(col("texts") > 1)), ["bucket"])
    can_match = _meets_threshold(
        col("shared"), col("total") + col("least_total"), threshold
    )
    candidates = with_hubs.where((col("node") != col("hub")) & can_match)
    clusters = connected_components(
        _compare(vectors, snapshot(_build_hub_tiles(candidates)), threshold)
    )

    # Skip buckets of two texts: the first pass already compared their only pair.
    assignments = _build_remaining_tiles(
        candidates.where(col("texts") > 2), clusters, tile_bytes
    )
    if assignments is None:
        return clusters
    return connected_components(
        _compare(vectors, assignments, threshold).union(clusters.rows)
    )


def _meets_threshold(
    intersection: Numbers, combined_total: Numbers, threshold: float
) -> Numbers:
    """Check whether the weighted Jaccard similarity of two texts reaches ``threshold``."""
    return intersection >= threshold * (combined_total - intersection)


def _build_hub_tiles(candidates: DataFrame) -> DataFrame:
    pairs = candidates.groupBy("hub", "node").agg(F.max("parts").alias("parts"))
    tiled = pairs.select(
        xxhash64("hub", _hash_partition_id("parts")).alias("tile"), "hub", "node"
    )
    assignments = tiled.selectExpr(
        "tile", "stack(2, hub, true, node, false) AS (node, probe)"
    ).distinct()
    return assignments.withColumns({"target": ~col("probe"), "label": col("node")})


def _build_remaining_tiles(
    candidates: DataFrame, classes: Snapshot, tile_bytes: int
) -> Snapshot | None:
    """Build tiles that compare texts outside their hub's cluster with all candidates in the bucket.

    Return None if no bucket needs further comparisons.
    """
    with_component = join_lookup(candidates, classes, ["node"], "left")
    with_hub = join_lookup(
        with_component,
        classes.select(hub="node", hub_component="component"),
        ["hub"],
        "left",
    )
    label = coalesce("component", "node")
    labelled = with_hub.withColumns(
        {"label": label, "outside": label != coalesce("hub_component", "hub")}
    )
    buckets = labelled.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("mixed"),
        bit_xor(xxhash64("node", "outside")).alias("cast"),
        _num_partitions(F.sum(when(col("outside"), col("size"))), tile_bytes).alias(
            "probe_parts"
        ),
        _num_partitions(F.sum("size"), tile_bytes).alias("target_parts"),
    )
    # The same texts often collide in several bands, so deduplicate buckets by their membership hash (``cast``).
    unresolved = snapshot(buckets.where("mixed").dropDuplicates(["cast"]))
    if not unresolved.row_count:
        return None

    def assign_tiles(
        count_col: str, tile_id: Callable[[Column], Column], probe: bool
    ) -> Column:
        part_ids = sequence(lit(0).cast("long"), col(count_col) - 1)
        return transform(
            part_ids,
            lambda i: struct(tile_id(i).alias("tile"), lit(probe).alias("probe")),
        )

    as_probe = assign_tiles(
        "target_parts",
        lambda i: xxhash64("bucket", _hash_partition_id("probe_parts"), i),
        True,
    )
    as_target = assign_tiles(
        "probe_parts",
        lambda i: xxhash64("bucket", i, _hash_partition_id("target_parts")),
        False,
    )
    members = join_lookup(labelled, unresolved, ["bucket"])
    roles = when(col("outside"), concat(as_probe, as_target)).otherwise(as_target)
    assignments = members.select("node", "label", inline(roles)).groupBy(
        "tile", "node", "label"
    )
    return snapshot(
        assignments.agg(
            bool_or("probe").alias("probe"), bool_or(~col("probe")).alias("target")
        )
    )


def _num_partitions(size: Column, tile_bytes: int) -> Column:
    return ceil(size / tile_bytes)


def _hash_partition_id(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _compare(vectors: DataFrame, seats: Snapshot, threshold: float) -> DataFrame:
    """Return edges between the labels of similar probes and targets, given the tile assignments in ``seats``."""
    tiled = join_lookup(vectors.drop("bands", "size"), seats, ["node"])
    return tiled.groupBy("tile").applyInArrow(
        lambda tile: _compare_tile(tile, threshold), "one long, other long"
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Link each probe to similar targets outside its cluster, using exact weighted Jaccard similarity."""
    (shingles, bounds), (weights, _) = flatten_bytes(tile["shingles"]), flatten_bytes(
        tile["weights"]
    )
    codes, unique_shingles = pd.factorize(np.frombuffer(shingles, np.uint64))
    weights = np.frombuffer(weights, np.float32)
    bounds = bounds // 8
    labels, totals, shared, is_probe, is_target = (
        tile[name].to_numpy().copy()
        for name in ("label", "total", "shared", "probe", "target")
    )
    sizes = np.diff(bounds)
    probe_weights = np.zeros(len(unique_shingles))
    edges = []
    for probe in np.flatnonzero(is_probe):
        can_match = _meets_threshold(
            np.minimum(shared, shared[probe]), totals + totals[probe], threshold
        )
        mask = is_target & can_match & (labels != labels[probe])
        if is_target[probe]:
            mask[:probe] &= ~is_probe[:probe]
        if not mask.any():
            continue
        probe_slice = slice(bounds[probe], bounds[probe + 1])
        target_idx = concat_ranges(bounds[:-1][mask], sizes[mask])
        probe_weights[codes[probe_slice]] = weights[probe_slice]
        overlap = segment_sums(
            np.minimum(probe_weights[codes[target_idx]], weights[target_idx]),
            sizes_to_offsets(sizes[mask]),
        )
        probe_weights[codes[probe_slice]] = 0
        matched_labels = np.unique(
            labels[mask][
                _meets_threshold(overlap, totals[mask] + totals[probe], threshold)
            ]
        )
        edges += [(labels[probe], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(
        list(np.array(edges, dtype=np.int64).reshape(-1, 2).T), ["one", "other"]
    )
