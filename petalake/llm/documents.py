"""Helpers for reading corpus tables and attaching results to documents with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    when,
)

from petalake.functions.binding import evaluate_once
from petalake.sources.inputs import read_input_as_stored


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has too few partitions to use every core."""
    docs = read_input_as_stored(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    A null id belongs to no fold.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``docs``, ignoring case."""
    existing_names = {column.lower() for column in docs.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def annotate(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the ``result`` struct to ``docs`` as columns, overwriting any with the same name."""
    result_col = unique_column_name(docs, "_result")
    with_result = docs.select("*", evaluate_once(result).alias(result_col))
    return with_result.withColumns(
        {
            field: col(result_col)[field]
            for field in with_result.schema[result_col].dataType.names
        }
    ).drop(result_col)


def filter_and_rewrite(
    docs: DataFrame,
    result: Column,
    text: Callable[[Column], Column],
    keep: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Filter documents by ``keep(result)``, if given, and replace their text with ``text(result)``.

    The output has the same columns as ``docs``. Null text stays null, and ``n_chars``, if present, is recomputed
    when the text changes.
    """
    result_col = unique_column_name(docs, "_result")
    with_result = docs.select("*", evaluate_once(result).alias(result_col))
    filtered = with_result.where(keep(col(result_col))) if keep else with_result
    rewritten = filtered.withColumn(
        result_col, when(col("text").isNotNull(), text(col(result_col)))
    )
    updates = {"text": col(result_col)}
    if "n_chars" in docs.columns:
        new_length = length(result_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(col(result_col) != col("text"), new_length).otherwise(
            col("n_chars")
        )
    return rewritten.withColumns(updates).drop(result_col)
