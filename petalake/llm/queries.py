"""Queries that run each operator on a full corpus table and return one comparable summary row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from petalake.llm import bpe
from petalake.llm.decontamination import find_contamination
from petalake.llm.documents import in_fold, read_documents
from petalake.llm.language import fit_language_model, identify_languages
from petalake.llm.licenses import scan_licenses
from petalake.llm.lm_scoring import fit_mixing_model, with_text_scores
from petalake.llm.near_duplicates import find_near_duplicates
from petalake.llm.pii import find_personal_data
from petalake.llm.pii_patterns import PATTERN_KINDS
from petalake.llm.quality_classifier import fit_quality_model, score_quality
from petalake.llm.quality_rules import assess_quality
from petalake.llm.unigrams import fit_unigrams, score_unigrams
from petalake.sources.inputs import read_input_as_stored


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark word overlap, a digest of the matched items, and a contamination flag."""
    hits_df = find_contamination(
        read_documents(spark, data_dir),
        read_input_as_stored(spark, data_dir, "benchmark"),
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        _sha256(array_join("items", ",")).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict document- and span-level languages, holding out a quarter of the documents from training."""
    docs_df = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    return identify_languages(
        docs_df, fit_language_model(docs_df.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        _format_spans("lang_spans", "lang").alias("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document quotes or references, with the match spans and maximum coverage."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        size("license_matches").cast("long").alias("n_matches"),
        array_join("licenses", ",").alias("licenses"),
        coalesce(array_max(col("license_matches")["coverage"]), lit(0.0)).alias(
            "coverage"
        ),
        _format_spans("license_matches", "license").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of the labels from training."""
    docs_df = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    labels_df = read_input_as_stored(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    score = col("quality_score")
    return score_quality(
        docs_df, fit_quality_model(docs_df, labels_df.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and context-mixing log10 probabilities, holding out a seventh from training."""
    docs_df = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(7, 2)
    train_df = docs_df.where(~held_out)
    unigrams = fit_unigrams(train_df)
    scored_df = with_text_scores(docs_df, fit_mixing_model(train_df), "mixing")
    return score_unigrams(scored_df, unigrams).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigrams.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        col("mixing.log10_probability").alias("score"),
        "mixing.n_bytes",
        "mixing.bits_per_byte",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Round-trip each document through the tokenizer and hash both the token IDs and the decoded text."""
    tokenizer = bpe.load_tokenizer(spark, tokenizer_file)
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        _sha256("tokens").alias("ids_sha256"),
        _sha256("decoded_text").alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum ID in its exact/near-duplicate cluster and flag the one to keep."""
    is_canonical = col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", is_canonical
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts and all PII spans, including those the model detects."""

    def count_matches(kind: str) -> Column:
        return size(F.filter("pattern_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        _sha256(_format_spans("pattern_spans", "kind")).alias("base_sha256"),
        _format_spans("spans", "kind").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics, and keep/drop decision."""
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_share",
    )


def _format_spans(spans: Column | str, field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries, reading the label from ``field``."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s[field], s["start"], s["end"])), ","
    )


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
