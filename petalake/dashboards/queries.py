"""Named dashboard queries over the log documents."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from petalake.dashboards import jobs, panels
from petalake.functions.times import DAY
from petalake.sources.inputs import read_input


def _read_log_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "log_documents")


def dash_status_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monitoring events by job status."""
    return panels.status_overview(_read_log_documents(spark, data_dir))


def dash_quality_timeline(
    spark: SparkSession, data_dir: str, width: timedelta = DAY
) -> DataFrame:
    """Return the five tables with the most data quality messages per time bucket."""
    return panels.quality_timeline(_read_log_documents(spark, data_dir), width)


def dash_execution_timeline(
    spark: SparkSession, data_dir: str, width: timedelta = DAY
) -> DataFrame:
    """Return the ten jobs with the most start or completion messages per time bucket."""
    return panels.execution_timeline(_read_log_documents(spark, data_dir), width)


def dash_model_metrics(
    spark: SparkSession, data_dir: str, width: timedelta = DAY
) -> DataFrame:
    """Return the ten metrics with the highest average value per time bucket."""
    return panels.metric_timeline(_read_log_documents(spark, data_dir), width)


def dash_error_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten jobs with the most errors and warnings, broken down by log level."""
    return panels.error_table(_read_log_documents(spark, data_dir))


def dash_auto_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log volume over time, using the smallest bucket width that fits the time range on a chart."""
    documents = _read_log_documents(spark, data_dir)
    return panels.volume_histogram(documents, panels.choose_bucket_width(documents))


def job_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest status, last success time and subsequent failure count."""
    return jobs.current_status(_read_log_documents(spark, data_dir))


def log_counts_by_job_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate log volume, errors and run time by job definition tags."""
    return jobs.totals_by_tag(
        _read_log_documents(spark, data_dir),
        read_input(spark, data_dir, "job_listings"),
    )


def execution_time_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate execution time percentiles for each job."""
    return jobs.execution_percentiles(_read_log_documents(spark, data_dir))


def log_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hosts, jobs and messages in the logs, per day and overall."""
    return jobs.approx_distinct_counts(_read_log_documents(spark, data_dir))
