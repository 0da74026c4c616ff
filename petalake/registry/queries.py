"""Named queries over tracked training runs and model stage change requests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from petalake.functions.times import as_utc, timestamp_literal
from petalake.operators.backlog import plan_loads
from petalake.registry import runs, versions
from petalake.registry.versions import PRODUCTION, UNSTAGED, ModelRegistry
from petalake.settings import DEFAULT_RUN_TIME
from petalake.sources.inputs import read_input
from petalake.sources.warehouse import Warehouse

LOG_LOSS_SINCE = datetime(2025, 3, 26, tzinfo=timezone.utc)


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "model_runs")


def _staged_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    changes_df = read_input(spark, data_dir, "stage_changes")
    return versions.apply_changes(
        versions.assign_version_numbers(_runs(spark, data_dir)), changes_df
    )


def run_log_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the parameters and metrics of all runs to a single long-format table."""
    return runs.log_runs(Warehouse(spark, output), _runs(spark, data_dir))


def model_stats_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    log_loss_since: datetime = LOG_LOSS_SINCE,
) -> DataFrame:
    """Append run statistics, evolving the schema to include ``log_loss`` for runs from ``log_loss_since`` onward."""
    warehouse = Warehouse(spark, output)
    runs_df = _runs(spark, data_dir)
    predates_log_loss = col("start_time") < timestamp_literal(log_loss_since)
    runs.append_statistics(
        warehouse, runs.build_run_statistics(runs_df.where(predates_log_loss))
    )
    return runs.append_statistics(
        warehouse,
        runs.build_run_statistics(
            runs_df.where(~predates_log_loss), {"log_loss": "log_loss"}
        ),
    )


def model_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest model in each experiment's recent runs, flagging the first found and the newest overall."""
    return runs.flag_selected_models(runs.discover_models(_runs(spark, data_dir)))


def model_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's test accuracy across consecutive runs and flag new best scores."""
    return runs.compute_accuracy_trend(_runs(spark, data_dir))


def registry_versions(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Incrementally register runs as numbered model versions, in start time order."""
    warehouse = Warehouse(spark, output)
    registry = ModelRegistry(warehouse)
    for _, batch_df in plan_loads(
        warehouse, "model_registry", data_dir, "model_runs", "start_time", loads
    ):
        registry.register(batch_df)
    return registry.versions.read().select(
        "model_name", "version", "run_id", "created_at", "model_uri"
    )


def registry_latest_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version per model and stage after applying all stage changes."""
    return versions.get_latest_by_stage(_staged_versions(spark, data_dir))


def registry_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stage: str = PRODUCTION,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the registry and its stage history, then promote each model's latest unstaged version."""
    registry = ModelRegistry(Warehouse(spark, output))
    request_id = f"{stage}@{as_utc(run_time).isoformat()}"
    registry.register(_runs(spark, data_dir))
    registry.record_changes(read_input(spark, data_dir, "stage_changes"))
    registry.promote(request_id, run_time, stage)
    is_promoted = col("last_change.request_id").eqNullSafe(request_id)
    previous_stage = when(is_promoted, UNSTAGED).otherwise(col("stage"))
    return registry.versions.read().select(
        "model_name",
        "version",
        "run_id",
        previous_stage.alias("previous_stage"),
        "stage",
        is_promoted.alias("promoted"),
    )


def scoring_model_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version to load for scoring for each model name, and the rule that selected it."""
    return versions.resolve_models(
        _runs(spark, data_dir), _staged_versions(spark, data_dir)
    )
