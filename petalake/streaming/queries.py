"""Named backfills: each replays an input table through a streaming job and returns the job's persisted output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from petalake.models.forest import ForestParams
from petalake.models.store import ModelStore
from petalake.models.training import ensure_released, prepare_training_input
from petalake.monitoring.runs import (
    combine_run_states,
    summarize_runs_by_job,
    get_run_outcomes,
)
from petalake.quality.rules import AVERAGE_COLUMNS
from petalake.schemas import LABEL
from petalake.settings import DEFAULT_RUN_TIME
from petalake.sources.inputs import read_input
from petalake.sources.warehouse import Warehouse
from petalake.streaming import jobs
from petalake.streaming.runner import replay


def stream_medallion(
    spark: SparkSession, data_dir: str, output: str | None = None, portions: int = 3
) -> DataFrame:
    """Stream measurements into the silver table and update the gold table after each micro-batch."""
    warehouse = Warehouse(spark, output)
    replay(warehouse, data_dir, "measurements", jobs.keep_layers_current, portions)
    return warehouse.read("live_gold").select(
        LABEL, *AVERAGE_COLUMNS, "count_records", "last_ingested"
    )


def stream_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None, portions: int = 3
) -> DataFrame:
    """Stream raw log lines into the log and reject tables, and return row counts by day and level."""
    warehouse = Warehouse(spark, output)
    replay(warehouse, data_dir, "log_lines", jobs.ingest_log_lines, portions)
    rejected_df = warehouse.read("live_log_rejects")
    all_lines_df = warehouse.read("live_log_entries").unionByName(
        rejected_df, allowMissingColumns=True
    )
    return all_lines_df.groupBy("log_date", "level").agg(count("*").alias("line_count"))


def stream_log_histogram(
    spark: SparkSession, data_dir: str, output: str | None = None, portions: int = 3
) -> DataFrame:
    """Stream log documents and aggregate daily counts per job and level."""
    warehouse = Warehouse(spark, output)
    replay(warehouse, data_dir, "log_documents", jobs.count_documents, portions)
    return warehouse.read("live_log_counts").drop("log_date")


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None, portions: int = 3
) -> DataFrame:
    """Stream log documents and compute the daily average and latest value of each model metric."""
    warehouse = Warehouse(spark, output)
    replay(warehouse, data_dir, "log_documents", jobs.average_model_metrics, portions)
    return warehouse.read("live_model_metrics").drop("window_end", "log_date")


def stream_vector_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    portions: int = 3,
    threshold: float | None = None,
) -> DataFrame:
    """Stream vector pairs and write one alert per pair whose dot product exceeds the threshold."""
    warehouse = Warehouse(spark, output)
    replay(
        warehouse,
        data_dir,
        "vector_pairs",
        partial(jobs.raise_vector_alerts, threshold=threshold),
        portions,
    )
    return warehouse.read("live_vector_alerts").drop("alert_date")


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, portions: int = 3
) -> DataFrame:
    """Stream monitor calls and write one alert per failed job or failed quality check."""
    warehouse = Warehouse(spark, output)
    replay(warehouse, data_dir, "monitor_calls", jobs.raise_failure_alerts, portions)
    return warehouse.read("live_failure_alerts").drop("alert_date")


def stream_run_tracking(
    spark: SparkSession, data_dir: str, output: str | None = None, portions: int = 3
) -> DataFrame:
    """Stream monitor calls into run states and summarize each job's open, successful and failed runs."""
    warehouse = Warehouse(spark, output)
    replay(warehouse, data_dir, "monitor_calls", jobs.track_runs, portions)
    return summarize_runs_by_job(
        get_run_outcomes(combine_run_states(warehouse.read("live_run_states")))
    )


def stream_inference(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    portions: int = 3,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Score streamed samples with the Production model, training one first if the warehouse has none."""
    warehouse = Warehouse(spark, output)
    measurements_df = prepare_training_input(
        read_input(spark, data_dir, "measurements")
    )
    ensure_released(
        ModelStore(warehouse), measurements_df, "measurements", DEFAULT_RUN_TIME, params
    )
    replay(warehouse, data_dir, "scoring_samples", jobs.score_samples, portions)
    columns = (
        "sample_id",
        "requested_at",
        "predicted_class",
        "confidence",
        "model_name",
    )
    return warehouse.read("live_predictions").select(*columns)
