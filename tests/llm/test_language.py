"""Tests for language identification: candidate filtering by Unicode script and Viterbi span decoding."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from petalake.llm import queries
from petalake.llm.arrays import sizes_to_offsets
from petalake.llm.language import fit_language_model, identify_languages
from petalake.llm.viterbi import decode_spans
from tests.llm.support import SYLLABLES, documents, in_order, generate_text
from tests.support import frame

# Three synthetic languages; the last uses the Cyrillic script.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": ("ex", "üb", "wy", "quo", "zz", "éc", "ij"),
    "cc": ("да", "ро", "ми", "жу", "ле"),
}


@pytest.fixture(scope="module")
def labelled(spark):
    records = [
        (seed, generate_text(200, seed, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for seed in range(6)
    ]
    return frame(
        spark,
        "doc_id long, text string, lang string",
        [*records, (7, None, "aa"), (8, "ex ex", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled.coalesce(2))


@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(-4, 0)] * 3), max_size=5),
        min_size=1,
        max_size=4,
    ),
    st.integers(0, 5),
)
def test_viterbi_finds_highest_scoring_path(sequences, penalty):
    def score_path(sequence, path):
        num_switches = sum(a != b for a, b in zip(path, path[1:]))
        return (
            sum(scores[label] for scores, label in zip(sequence, path))
            - penalty * num_switches
        )

    offsets = sizes_to_offsets([len(sequence) for sequence in sequences])
    scores = (
        np.array([scores for sequence in sequences for scores in sequence], np.float32)
        .reshape(-1, 3)
        .T
    )
    starts, labels = decode_spans(scores, offsets, penalty)
    paths = np.split(np.repeat(labels, np.diff([*starts, offsets[-1]])), offsets[1:-1])
    for sequence, path in zip(sequences, paths, strict=True):
        assert score_path(sequence, path) == max(
            score_path(sequence, candidate)
            for candidate in product(range(3), repeat=len(sequence))
        )


def test_mixed_text_is_split_at_language_boundaries(spark, model):
    word_counts = (("aa", 20), ("bb", 60), ("cc", 1), ("aa", 20))
    segments = [
        (lang, generate_text(count, 50, LANGUAGES[lang])) for lang, count in word_counts
    ]
    loanword_text = f"{generate_text(20, 51)} exüb {generate_text(20, 52)} 世界"
    docs_df = documents(
        spark, ["😀 ".join(text for _, text in segments), loanword_text]
    )
    mixed, monolingual = in_order(identify_languages(docs_df, model))
    assert [
        (span["lang"], mixed["text"][span["start"] : span["end"]] + ".")
        for span in mixed["lang_spans"]
    ] == segments
    assert mixed["lang_pred"] == "bb" and 0.4 < mixed["lang_score"] < 0.7
    assert (
        monolingual["lang_spans"]
        == [{"lang": "aa", "start": 0, "end": len(loanword_text)}]
        and monolingual["lang_score"] > 0.99
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = in_order(
        identify_languages(documents(spark, [None, "", "12 + ½ ́", "ᚠᚢ", "щ"]), model)
    )
    assert [
        (row["lang_pred"], round(row["lang_score"], 2), len(row["lang_spans"]))
        for row in rows
    ] == [
        *[("und", 0, 0)] * 3,
        ("aa", 0.33, 1),
        ("cc", 1, 1),
    ]


def test_fit_is_independent_of_partitioning_and_enforces_max_languages(labelled):
    single_partition_model, multi_partition_model = (
        fit_language_model(labelled.repartition(count), docs_per_language=3)
        for count in (1, 3)
    )
    assert np.array_equal(single_partition_model.weights, multi_partition_model.weights)
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(labelled, max_languages=2)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = in_order(
        queries.document_languages(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) > 0.98
    assert all(0 <= row["score"] <= 1 for row in rows)
