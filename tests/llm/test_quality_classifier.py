"""Tests that the classifier computes correct gradients and learns passage attention from document-level labels."""

import numpy as np
import pytest

from petalake.llm import attention, queries
from petalake.llm.quality_classifier import (
    ClassifierParams,
    fit_quality_model,
    score_quality,
)
from tests.llm.support import documents, in_order, words
from tests.support import frame

PARAMS = ClassifierParams(passage_words=10, steps=200)


def make_noisy_text(noisy_index, seed):
    """Generate eight passages, corrupting the one at ``noisy_index`` with symbols. Pass None for clean text."""
    return " ".join(
        f"{word}###" if i // 10 == noisy_index else word
        for i, word in enumerate(words(80, seed))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    parameters = attention.initial_parameters(5, 4, rng)._replace(
        output=rng.normal(size=4)
    )
    instances = rng.normal(size=(7, 5))
    bounds = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 0.5])

    def compute_loss():
        scores = attention.forward(parameters, instances, bounds).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for weights, gradients in zip(
        parameters, attention.gradient(parameters, instances, bounds, labels)
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )


def test_attention_identifies_noisy_passage_in_unseen_documents(spark):
    noisy_indices = [seed % 8 if seed % 3 == 0 else None for seed in range(240)]
    docs_df = documents(
        spark,
        [
            make_noisy_text(noisy_index, seed)
            for seed, noisy_index in enumerate(noisy_indices)
        ],
    )
    labels_df = frame(
        spark,
        "doc_id long, label int",
        [(seed, int(noisy_indices[seed] is None)) for seed in range(200)],
    )
    for row in in_order(
        score_quality(docs_df, fit_quality_model(docs_df, labels_df, PARAMS))
    )[200:]:
        assert (row["quality_score"] >= 0.5) == (noisy_indices[row["doc_id"]] is None)
        assert sum(
            passage["attention"] for passage in row["passages"]
        ) == pytest.approx(1)
        if noisy_indices[row["doc_id"]] is not None:
            start = max(row["passages"], key=lambda passage: passage["attention"])[
                "start"
            ]
            assert all(
                word.endswith("###") for word in row["text"][start:].split()[:10]
            )


def test_training_respects_document_and_passage_limits(spark, monkeypatch):
    train_sizes = []
    monkeypatch.setattr(
        attention,
        "train",
        lambda passages, _, labels, *__: train_sizes.append(
            (len(labels), len(passages))
        ),
    )
    docs_df = documents(spark, [make_noisy_text(None, seed) for seed in range(30)])
    labels_df = frame(
        spark, "doc_id long, label int", [(seed, 1) for seed in range(60)] * 2
    )
    fit_quality_model(
        docs_df.union(docs_df),
        labels_df,
        ClassifierParams(passage_words=10, max_documents=5),
    )
    fit_quality_model(
        docs_df, labels_df, ClassifierParams(passage_words=10, max_passages=30)
    )
    assert train_sizes == [(5, 40), (3, 24)]


def test_classifies_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = in_order(
        queries.quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row["predicted"] == label for row in rows if row["quality"] == label]
            )
            > 0.9
        )
