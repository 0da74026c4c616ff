"""Large-star/small-star connected components (Kiveris et al., "Connected Components in MapReduce", 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from petalake.operators.lookup import join_lookup
from petalake.sources.scratch import Snapshot, snapshot


def connected_components(edges_df: DataFrame) -> Snapshot:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest node id in that component.

    The number of iterations is logarithmic in the longest path length, and the edge count never increases. A node's
    neighbours are only ever aggregated, so high-degree nodes do not become a bottleneck.
    """
    edges = snapshot(_orient_edges(edges_df))
    while True:
        with edges:
            adjacency_df = edges.rows.selectExpr(
                "stack(2, high, low, low, high) AS (node, other)"
            )
            nodes_df = adjacency_df.groupBy("node").agg(
                least("node", F.min("other")).alias("component"),
                count("*").alias("degree"),
            )
            nodes = snapshot(
                nodes_df,
                inner=count_if((col("component") < col("node")) & (col("degree") > 1)),
            )
            if nodes.figures["inner"] == 0:
                return nodes.select("node", "component")
            with nodes:
                large_star_df = join_lookup(
                    edges.rows, nodes.select("component", low="node"), ["low"]
                )
                edges = _small_star_step(
                    large_star_df.select("high", col("component").alias("low"))
                )


def _small_star_step(edges_df: DataFrame) -> Snapshot:
    """Connect each node and all of its smaller neighbours to the smallest of those neighbours."""
    with snapshot(edges_df.groupBy("high").agg(F.min("low").alias("lowest"))) as minima:
        source = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        return snapshot(
            _orient_edges(
                join_lookup(edges_df, minima, ["high"]).select(
                    source.alias("moved"), "lowest"
                )
            )
        )


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    oriented_df = edges_df.select(
        greatest(*edges_df.columns).alias("high"), least(*edges_df.columns).alias("low")
    )
    return oriented_df.where(col("high") > col("low")).distinct()
