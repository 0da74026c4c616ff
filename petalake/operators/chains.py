"""Graph traversal by pointer jumping. Each iteration doubles the hop count, so long chains need few iterations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from petalake.operators.lookup import join_lookup, join_optional_lookup
from petalake.sources.scratch import Snapshot, snapshot


def trace_to_roots(edges: Snapshot) -> DataFrame:
    """Find the root of each node, given rows of ``node``, ``parent`` and an integer ``weight``.

    Returns ``node``, ``root``, ``depth`` and ``ancestor_weight``, the total weight of the node's
    ancestors. A node whose parent is null or unknown is a root. Nodes in a cycle and their descendants
    have no root and are omitted. Each iteration materializes only the nodes that were still unresolved.
    """
    at_root = col("at_root")
    state = snapshot(_init_ancestors(edges), arrivals=count_if(at_root))
    resolved_dfs = [state.rows.where(at_root)]
    # Depths are contiguous, so if an iteration resolves no nodes, only cycles and their descendants remain.
    while 0 < state.figures["arrivals"] < state.row_count:
        unresolved = state.where(~at_root)
        all_nodes = reduce(DataFrame.unionByName, resolved_dfs, unresolved.rows)
        state = snapshot(
            _jump_to_ancestors(unresolved, all_nodes), arrivals=count_if(at_root)
        )
        resolved_dfs.append(state.rows.where(at_root))
    return (
        reduce(DataFrame.unionByName, resolved_dfs)
        .withColumnRenamed("ancestor", "root")
        .drop("at_root")
    )


def _init_ancestors(edges: Snapshot) -> DataFrame:
    """Initialize each node's ``ancestor`` to its parent, or to itself if it is a root."""
    parents = edges.select(parent="node", parent_weight="weight")
    has_parent = col("parent_weight").isNotNull()
    return join_optional_lookup(edges.rows, parents, ["parent"]).select(
        "node",
        when(has_parent, col("parent")).otherwise(col("node")).alias("ancestor"),
        has_parent.cast("long").alias("depth"),
        coalesce("parent_weight", lit(0)).cast("long").alias("ancestor_weight"),
        (~has_parent).alias("at_root"),
    )


def _jump_to_ancestors(unresolved: Snapshot, all_nodes: DataFrame) -> DataFrame:
    """Point each unresolved node to its ancestor's ancestor, accumulating depth and weight."""
    ancestor_states = all_nodes.select(
        col("node").alias("ancestor"), struct("*").alias("onward")
    )
    return join_lookup(ancestor_states, unresolved, ["ancestor"]).select(
        "node",
        "onward.ancestor",
        (col("depth") + col("onward.depth")).alias("depth"),
        (col("ancestor_weight") + col("onward.ancestor_weight")).alias(
            "ancestor_weight"
        ),
        "onward.at_root",
    )


def follow_path(edges: DataFrame, start: int) -> Snapshot:
    """Number the nodes on the path from ``start``, given acyclic edges from ``node`` to ``successor``.

    Returns ``node`` and ``step``, which is 0 for the start node. After k iterations the first 2^k nodes of
    the path are numbered and every successor is 2^k hops ahead.
    """
    on_path = col("step").isNotNull()
    active_count = count_if(on_path & col("successor").isNotNull())
    initial_state = edges.select(
        "node", "successor", when(col("node") == start, 0).cast("long").alias("step")
    )
    state = snapshot(initial_state, goes_on=active_count)
    stride = 1
    while state.figures["goes_on"]:
        with state as previous_state:
            state = snapshot(
                _double_pointers(previous_state, stride), goes_on=active_count
            )
        stride *= 2
    with state:
        return snapshot(state.rows.where(on_path).select("node", "step"))


def _double_pointers(state: Snapshot, stride: int) -> DataFrame:
    """Propagate step numbers to successors, and point each node to its successor's successor.

    An unnumbered node with no incoming edge cannot be on the remaining path and is pruned, so
    the state shrinks as paths merge.
    """
    successor_nodes = state.rows.where(col("successor").isNotNull()).select(
        col("successor").alias("node"),
        (col("step") + stride).alias("step"),
        lit(True).alias("wanted"),
    )
    retained_nodes = (
        state.rows.withColumn("wanted", col("step").isNotNull())
        .unionByName(successor_nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(*(F.max(name).alias(name) for name in ("successor", "step", "wanted")))
        .where("wanted")
    )
    successor_lookup = state.select(successor="node", further="successor")
    two_hop_edges = join_lookup(retained_nodes, successor_lookup, ["successor"], "left")
    return two_hop_edges.select("node", col("further").alias("successor"), "step")
