"""Tests comparing pointer-doubling graph traversal with a sequential reference implementation."""

from random import Random

import pytest

from petalake.operators.chains import follow_path, trace_to_roots
from petalake.sources.scratch import snapshot
from tests.support import assert_rows, frame


def walk_to_root(node, parents, weights):
    path = [node]
    while parents[path[-1]] in parents:
        if parents[path[-1]] in path:
            return None
        path.append(parents[path[-1]])
    return (
        node,
        path[-1],
        len(path) - 1,
        sum(weights[ancestor] for ancestor in path[1:]),
    )


@pytest.mark.usefixtures("either_size")
def test_trace_to_roots_handles_long_chains_wide_trees_and_cycles(spark):
    random = Random(2)
    long_chain = {node: node - 1 for node in range(70)}
    wide_tree = dict.fromkeys(range(100, 300), 35)
    cycles = {400: 401, 401: 402, 402: 400, 403: 402, 404: 404}
    parents = {**long_chain, **wide_tree, **cycles, 500: None}
    weights = {node: random.randrange(2) for node in parents}
    edges_df = frame(
        spark,
        "node long, parent long, weight int",
        [(n, parents[n], weights[n]) for n in parents],
    )
    assert_rows(
        trace_to_roots(snapshot(edges_df)),
        filter(None, (walk_to_root(n, parents, weights) for n in parents)),
    )


def test_follow_path_numbers_only_reachable_nodes(spark):
    random = Random(3)
    successors = {
        node: node + random.randrange(1, 12) if node < 88 else None
        for node in range(100)
    }
    path = [4]
    while successors[path[-1]]:
        path.append(successors[path[-1]])
    actual = follow_path(
        frame(spark, "node long, successor long", successors.items()), start=4
    )
    assert_rows(actual.rows, [(node, step) for step, node in enumerate(path)])
