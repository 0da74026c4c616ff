"""Prepare training tokens from raw documents: quality filtering, deduplication, decontamination, PII masking, BPE.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petalake.llm import bpe
from petalake.llm.decontamination import decontaminate
from petalake.llm.documents import read_documents
from petalake.llm.near_duplicates import drop_near_duplicates
from petalake.llm.pii import mask_personal_data
from petalake.llm.quality_rules import filter_by_quality
from petalake.sources.inputs import read_input_as_stored
from petalake.sources.scratch import run_with_snapshot_cleanup, snapshot


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate and junk lines, and drop documents that are short, repetitive or lose too much text."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    return decontaminate(docs, read_input_as_stored(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and credentials with placeholders that name their type."""
    return mask_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's packed token IDs and token count."""
    return bpe.encode(docs, bpe.load_tokenizer(spark))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", hide_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back. Each snapshot is
    deleted as soon as the next one is written.
    """
    docs, previous_snapshot = read_documents(spark, sf_dir), None
    for _, stage in STAGES:
        stage_snapshot = run_with_snapshot_cleanup(
            lambda: snapshot(stage(spark, docs, sf_dir))
        )
        if previous_snapshot:
            previous_snapshot.folder.remove()
        docs, previous_snapshot = stage_snapshot.rows, stage_snapshot
    return docs
