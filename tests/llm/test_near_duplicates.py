"""Tests that near-duplicate clusters match a brute-force all-pairs comparison, regardless of partitioning."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from petalake.llm import linking
from petalake.llm.arrays import mix64
from petalake.llm.components import connected_components
from petalake.llm.near_duplicates import (
    DedupParams,
    drop_near_duplicates,
    find_near_duplicates,
)
from petalake.llm.weighted_sampling import WeightedSampler
from petalake.session import configured
from tests.llm.support import documents, in_order, generate_text, words
from tests.support import LARGE_DATA_SETTINGS, frame, rows_of


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def cluster_by_brute_force(texts):
    def count_shingles(text):
        tokens = re.findall(r"\w+", text.lower())
        return Counter(
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        )

    bags = {text: count_shingles(text) for text in set(texts)}
    doc_frequency = Counter(shingle for bag in bags.values() for shingle in bag)
    smoothing = math.sqrt(len(bags))
    for bag in bags.values():
        for shingle in bag:
            idf = 1 + math.log(
                (len(bags) + smoothing) / (doc_frequency[shingle] + smoothing)
            )
            bag[shingle] = (1 + math.log(bag[shingle])) * idf

    def is_similar(left, right):
        return (
            left == right
            or (bags[left] & bags[right]).total()
            >= 0.8 * (bags[left] | bags[right]).total()
            > 0
        )

    doc_ids = range(len(texts))
    edges = [
        (left, right)
        for left, right in combinations(doc_ids, 2)
        if is_similar(texts[left], texts[right])
    ]
    return list(find_connected_components(doc_ids, edges).values())


def make_near_duplicate_corpus():
    """Build a corpus of chained edits, texts sharing only boilerplate, and exact, short and empty duplicates."""
    rng = random.Random(0)
    variants = [words(150, seed=0)]
    for edit_id in range(70):
        variant = list(rng.choice(variants))
        for _ in range(rng.randint(1, 4)):
            variant[rng.randrange(150)] = f"edit{edit_id}"
        variants.append(variant)
    boilerplate = [
        f"{generate_text(60, seed=1)} {generate_text(15, seed)}"
        for seed in range(10, 40)
    ]
    edge_cases = [
        "",
        "",
        "?!",
        "...",
        "two words",
        "Two, words!",
        "two words more",
        "la " * 50,
        "la " * 55,
        "la " * 900,
    ]
    return [
        *map(" ".join, variants),
        *boilerplate,
        *edge_cases,
        *[generate_text(40, seed=2)] * 30,
        generate_text(40, seed=2).upper(),
    ]


@pytest.mark.parametrize("scale", [0.3, 0.8, 1.0])
def test_sample_collision_rate_matches_weighted_jaccard_similarity(scale):
    elements = mix64(np.arange(1, 601))
    weights = np.random.default_rng(0).uniform(0.1, 20, 600)
    scaled_weights = weights[100:] * scale
    sampler = WeightedSampler(4000)
    collision_rate = np.mean(
        sampler.samples(elements, weights)
        == sampler.samples(elements[100:], scaled_weights)
    )
    assert collision_rate == pytest.approx(
        scaled_weights.sum() / weights.sum(), abs=0.025
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((300, spoke) for spoke in range(100, 400)),
        (100, 101),
        (101, 100),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        dict(rows_of(connected_components(frame(spark, "a long, b long", edges)).rows))
        == expected
    )


@pytest.mark.parametrize(
    ("settings", "block_bytes"),
    [({}, 4 << 20), (LARGE_DATA_SETTINGS, 6_000)],
    ids=["whole", "in_tiles"],
)
def test_clusters_match_brute_force(spark, settings, block_bytes):
    texts = make_near_duplicate_corpus()
    expected = cluster_by_brute_force(texts)
    with configured(spark, settings):
        rows = in_order(
            find_near_duplicates(
                documents(spark, texts), DedupParams(block_bytes=block_bytes)
            )
        )
    assert [row["class_id"] for row in rows] == expected
    assert [row["class_size"] for row in rows] == [
        expected.count(label) for label in expected
    ]
    assert 3 < len(set(expected[:71])) < 40


def test_comparison_count_is_linear_for_many_near_duplicates_and_near_misses(
    spark, monkeypatch
):
    def make_variant(doc_id):
        edit_positions = random.Random(doc_id).sample(
            range(5, 115, 5), 1 if doc_id % 2 else 3
        )
        return " ".join(
            f"edit{doc_id}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    def spy_compare(vectors, tiles, threshold):
        tile_row_counts.append(tiles.row_count)
        return original_compare(vectors, tiles, threshold)

    base_words = words(140, seed=0)
    tile_row_counts = []
    original_compare = linking._compare
    monkeypatch.setattr(linking, "_compare", spy_compare)
    texts = [
        " ".join(base_words),
        *map(make_variant, range(1, 601)),
        *(f"unrelated {i}" for i in range(20_000)),
    ]
    rows = in_order(
        find_near_duplicates(documents(spark, texts)).where("doc_id <= 600")
    )
    assert [row["class_id"] for row in rows] == [
        0 if doc_id % 2 else doc_id for doc_id in range(601)
    ]
    assert sum(tile_row_counts) < 2 * 600


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (generate_text(200, seed) for seed in (1, 2, 3))
    records = [
        (5, text_a, "a"),
        (3, f"{text_a} More.", "b"),
        (3, f"{text_a} More.", "b"),
        (None, text_a, "c"),
        (3, text_b, "d"),
        (None, text_c, None),
        (None, text_c, None),
        (8, None, "e"),
        (9, "", "f"),
    ]
    deduplicated_df = drop_near_duplicates(
        frame(spark, "doc_id long, text string, _class string", records)
    )
    assert rows_of(deduplicated_df, "_class", "doc_id") == [
        (None, None),
        ("b", 3),
        ("d", 3),
        ("e", 8),
    ]
    assert deduplicated_df.columns == ["doc_id", "text", "_class"]
