"""Named data quality queries for the bronze measurements and the layers derived from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from petalake.layers.silver import clean_rows
from petalake.operators.checks import Rule, run_checks
from petalake.operators.profile import profile_columns
from petalake.quality import audits
from petalake.quality.derived_layers import prepare_layer_checks
from petalake.quality.reporting import check_tables, summarise_layers
from petalake.quality.rules import ACCEPTANCE_RULES, LAYER_RULES, TRAINING_RULES
from petalake.schemas import FLOWER_COLUMNS
from petalake.sources.inputs import read_input, read_input_as_stored
from petalake.sources.warehouse import Warehouse


def bronze_batch_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze checks on each batch and return the results with the observed metrics."""
    return audits.check_bronze_batches(read_input(spark, data_dir, "measurements"))


def silver_batch_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning drops from each batch and flag batches left below the minimum row count."""
    return audits.reconcile_silver_batches(read_input(spark, data_dir, "measurements"))


def gold_batch_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches that are missing an expected species or have a species row count out of range."""
    return audits.check_gold_batches(read_input(spark, data_dir, "measurements"))


def null_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sources with too few rows or too many missing values in a required column."""
    return audits.compute_missing_ratios(
        read_input(spark, data_dir, "measurements"), "source", FLOWER_COLUMNS
    )


def species_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the species distribution in bronze, including unexpected spellings and absent species."""
    return audits.audit_labels(read_input(spark, data_dir, "measurements"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, NaNs, distinct values and range of each bronze column."""
    return profile_columns(read_input(spark, data_dir, "measurements"))


def bronze_acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schema, row count, completeness and species values of the full bronze table."""
    return run_checks(
        read_input_as_stored(spark, data_dir, "measurements"), ACCEPTANCE_RULES
    )


def training_readiness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether bronze and silver meet the training job's input requirements, without running the job."""
    bronze_df = read_input_as_stored(spark, data_dir, "measurements")
    has_columns = set(FLOWER_COLUMNS) <= set(bronze_df.columns)
    layer_dfs = {
        "bronze": bronze_df,
        "silver": clean_rows(bronze_df) if has_columns else bronze_df.where(lit(False)),
    }
    results_df = check_tables(
        Warehouse(spark, inputs=layer_dfs), dict.fromkeys(layer_dfs, TRAINING_RULES)
    )
    observed = col("observed").cast("long")
    return results_df.select(
        "layer", "check_name", observed, "passed", col("verdict").alias("ready")
    )


def layer_quality_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Mapping[str, Sequence[Rule]] = LAYER_RULES,
) -> DataFrame:
    """Run table-level checks on bronze, silver and gold, using each layer's rules and severities."""
    layer_dfs, rules = prepare_layer_checks(
        read_input(spark, data_dir, "measurements"), rules
    )
    return summarise_layers(
        Warehouse(spark, output, layer_dfs), rules
    ).withColumnRenamed("verdict", "layer_passed")
