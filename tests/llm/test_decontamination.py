"""Tests for detecting and removing benchmark contamination. Detection is checked against a brute-force search."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from petalake.llm.decontamination import (
    GAP_MARKER,
    ContaminationLimits,
    decontaminate,
    find_contamination,
)
from petalake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import documents, in_order, words
from tests.support import frame, get_physical_plan

sequences = st.lists(st.integers(0, 2), max_size=12)


def contains(sequence, pattern):
    return any(
        sequence[start : start + len(pattern)] == pattern
        for start in range(len(sequence) - len(pattern) + 1)
    )


def make_benchmark_df(spark, texts):
    return frame(spark, "item_id long, text string", enumerate(texts))


@given(st.lists(sequences, max_size=4), sequences)
def test_automaton_tracks_longest_match(items, text):
    expected = [
        max(
            [
                0,
                *(
                    end - start
                    for start in range(end)
                    if any(contains(item, text[start:end]) for item in items)
                ),
            ]
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in SuffixAutomaton.of(items).walk(text)] == expected


@pytest.mark.parametrize("shard_bytes", [1 << 20, 80], ids=["one_automaton", "several"])
def test_hits_and_items_match_brute_force_search(spark, shard_bytes):
    rng = random.Random(0)

    def make_text(max_words):
        return "".join(
            rng.choice("aAbé7") + rng.choice([" ", ", ", "\n"])
            for _ in range(rng.randint(2, max_words))
        )

    items = [make_text(9) for _ in range(12)] + ["", None]
    texts = [make_text(25) for _ in range(150)] + ["", None]
    limits = ContaminationLimits(window=4, shard_bytes=shard_bytes)
    rows = in_order(
        find_contamination(
            documents(spark, texts), make_benchmark_df(spark, items), limits
        )
    )
    for row in rows:
        doc_words = re.findall(r"\w+", (row["text"] or "").lower())
        hit_positions = set()
        matched_ids = set()
        for item_id, item_words in enumerate(
            re.findall(r"\w+", (item or "").lower()) for item in items
        ):
            ngram_size = min(len(item_words), 4)
            for start in range(len(doc_words) - ngram_size + 1 if item_words else 0):
                if contains(item_words, doc_words[start : start + ngram_size]):
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids.add(str(item_id))
        assert (row["n_words"], row["n_hit"], row["items"]) == (
            len(doc_words),
            len(hit_positions),
            sorted(matched_ids),
        )
        assert [
            pos
            for span in row["spans"]
            for pos in range(span["first_word"], span["end_word"])
        ] == sorted(hit_positions)
    assert len(rows) == len(texts) and {row["contaminated"] for row in rows} == {
        True,
        False,
    }


def test_high_overlap_drops_document_and_low_overlap_removes_span(spark):
    item_words = [f"qü{i}" for i in range(15)]
    prefix = " ".join(words(123, seed=1))
    suffix = " ".join(words(124, seed=2))
    texts = [
        f"{prefix} {' '.join(item_words[:13])} {suffix}",
        f"é {prefix} {' '.join(item_words[:13]).replace('q', 'Q')}, {suffix}",
        " ".join(item_words[:12]),
        None,
    ]
    clean_rows = in_order(
        decontaminate(
            documents(spark, texts), make_benchmark_df(spark, [" ".join(item_words)])
        )
    )
    assert [tuple(row.values()) for row in clean_rows] == [
        (1, f"é {prefix} {GAP_MARKER}, {suffix}"),
        (2, texts[2]),
        (3, None),
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    item_words = words(20, seed=3)
    docs_df = documents(
        spark,
        [" ".join(item_words[:10]), " ".join(item_words[10:]), " ".join(item_words)],
    ).coalesce(1)
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, [" ".join(item_words)])
    )
    assert [row["longest_match"] for row in in_order(result_df)] == [0, 0, 20]
    assert "Exchange" not in get_physical_plan(result_df)
