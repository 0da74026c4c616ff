"""Data quality reports per batch, source and label. Each report aggregates before shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from petalake.functions.numbers import any_of, ratio_or_zero
from petalake.layers.silver import is_clean
from petalake.operators.checks import missing_cell, observe, verdict
from petalake.quality import rules
from petalake.schemas import FLOWER_COLUMNS, LABEL, SPECIES
from petalake.sources.inputs import create_values_df


def check_bronze_batches(bronze_df: DataFrame) -> DataFrame:
    """Evaluate the delivery rules per batch and return the observed metrics with their pass/fail results."""
    return observe(bronze_df, rules.DELIVERY_RULES, ["batch_id"]).select(
        "batch_id",
        col(rules.DELIVERY_SIZE.name).alias("record_count"),
        rules.DELIVERY_SIZE.passes().alias("count_valid"),
        rules.NO_MISSING_CELLS.name,
        rules.NO_MISSING_CELLS.passes().alias("null_checks_passed"),
        rules.THREE_SPECIES.name,
        rules.THREE_SPECIES.passes().alias("species_valid"),
        rules.POSITIVE_MEASURES.passes().alias("positive_values"),
        verdict(rules.DELIVERY_RULES).alias("passed"),
    )


def reconcile_silver_batches(
    bronze_df: DataFrame, min_rows: int = rules.MIN_CLEAN_ROWS
) -> DataFrame:
    """Count the rows that cleaning drops from each batch, by reason, and check that at least ``min_rows`` remain."""
    has_missing_value = any_of(
        missing_cell(bronze_df.schema, column) for column in FLOWER_COLUMNS
    )
    clean_count = count_if(is_clean())
    return bronze_df.groupBy("batch_id").agg(
        count("*").alias("rows_in"),
        count_if(has_missing_value).alias("dropped_missing"),
        (count("*") - count_if(has_missing_value) - clean_count).alias(
            "dropped_not_positive"
        ),
        clean_count.alias("rows_kept"),
        (clean_count / count("*")).alias("kept_share"),
        (clean_count >= min_rows).alias("passed"),
    )


def check_gold_batches(
    bronze_df: DataFrame, rows_per_species: tuple[int, int] = rules.ROWS_PER_SPECIES
) -> DataFrame:
    """Check that each batch's clean rows contain exactly the expected species, with row counts in range."""
    species = col(LABEL)
    # Group invalid rows under a null species so that batches with no clean rows still appear in the result.
    counts_df = bronze_df.groupBy(
        "batch_id", when(is_clean(), species).alias(LABEL)
    ).count()
    present_species = collect_list(when(species.isin(*SPECIES), species))
    out_of_range_species = collect_list(
        when(~col("count").between(*rows_per_species), species)
    )
    batches_df = counts_df.groupBy("batch_id").agg(
        count(species).alias("species_count"),
        array_except(lit(list(SPECIES)), present_species).alias("missing_species"),
        sort_array(out_of_range_species).alias("out_of_range_species"),
    )
    has_no_violations = size("missing_species") + size("out_of_range_species") == 0
    return batches_df.withColumn(
        "passed", (col("species_count") == len(SPECIES)) & has_no_violations
    )


def compute_missing_ratios(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    min_rows: int = rules.MIN_CLEAN_ROWS,
    max_missing_ratio: float = rules.MAX_MISSING_SHARE,
) -> DataFrame:
    """Compute the missing-value ratio per group and column, and check the row count and completeness thresholds."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count_if(missing_cell(df.schema, name)).alias("missing_count"),
        )
        for name in columns
    )
    group_stats_df = df.groupBy(group_col).agg(
        count("*").alias("row_count"), array(*column_stats).alias("columns")
    )
    missing_ratio = col("missing_count") / col("row_count")
    return group_stats_df.select(group_col, "row_count", inline("columns")).select(
        group_col,
        "column_name",
        "row_count",
        "missing_count",
        missing_ratio.alias("missing_share"),
        ((col("row_count") >= min_rows) & (missing_ratio <= max_missing_ratio)).alias(
            "passed"
        ),
    )


def audit_labels(
    bronze_df: DataFrame, expected_labels: Sequence[str] = SPECIES
) -> DataFrame:
    """Return the row count, percentage and batch count per raw species label, including absent expected labels."""
    expected_df = create_values_df(bronze_df.sparkSession, LABEL, expected_labels)
    per_batch_df = (
        bronze_df.groupBy(LABEL, "batch_id")
        .count()
        .unionByName(expected_df, allowMissingColumns=True)
    )
    counts_df = per_batch_df.groupBy(LABEL).agg(
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        count("batch_id").alias("batch_count"),
    )
    return counts_df.select(
        LABEL,
        "row_count",
        ratio_or_zero(100 * col("row_count"), bronze_df.agg(count("*")).scalar()).alias(
            "share_pct"
        ),
        "batch_count",
        col(LABEL).isin(*expected_labels).eqNullSafe(True).alias("expected"),
    )
