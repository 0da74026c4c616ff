"""Threshold alerts on the dot products of vector pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    inline,
    isnan,
    lit,
    struct,
    when,
)

from petalake.functions.draws import uniform
from petalake.functions.vectors import dot_product

VECTOR_LOGGER = "app.vectors"


def with_alarm(pairs: DataFrame, threshold: float) -> DataFrame:
    """Add the ``dot_product`` of ``v1`` and ``v2`` (null for invalid pairs) and an ``alert`` flag.

    ``alert`` is true when the dot product is strictly greater than ``threshold``.
    """
    product = col("dot_product")
    scored_pairs = pairs.withColumn("dot_product", dot_product(col("v1"), col("v2")))
    return scored_pairs.withColumn(
        "alert", product.isNotNull() & ~isnan(product) & (product > threshold)
    )


def score_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Score pairs and deduplicate by ``pair_id``. Scoring first avoids shuffling the vectors."""
    return with_alarm(pairs, threshold).drop("v1", "v2").dropDuplicates(["pair_id"])


def build_alarm_log(scored_pairs: DataFrame, threshold: float) -> DataFrame:
    """Build an INFO log record for every valid pair and a WARN record for every alert."""

    def build_log_record(level: str, template: str) -> Column:
        message = format_string(template, "pair_id", "dot_product")
        return struct(lit(level).alias("level"), message.alias("message"))

    info_record = build_log_record("INFO", "Pair %d: dot product = %.4f")
    warn_record = build_log_record(
        "WARN", f"Pair %d: dot product %.4f exceeds the threshold {threshold}"
    )
    return scored_pairs.where(col("dot_product").isNotNull()).select(
        "pair_id",
        col("created_at").alias("logged_at"),
        lit(VECTOR_LOGGER).alias("logger"),
        inline(
            when(col("alert"), array(info_record, warn_record)).otherwise(
                array(info_record)
            )
        ),
    )


def random_pairs(
    spark: SparkSession, count: int, length: int = 10, seed: int = 42
) -> DataFrame:
    """Generate ``count`` pairs of uniform random vectors, determined only by ``seed`` and the 1-based ``iteration``."""
    iteration = col("id")
    vectors = (
        array(
            *(uniform(seed, iteration, f"{name}[{index}]") for index in range(length))
        ).alias(name)
        for name in ("v1", "v2")
    )
    return spark.range(1, count + 1).select(iteration.alias("iteration"), *vectors)
