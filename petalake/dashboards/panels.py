"""Dashboard panels. Rows are aggregated before ranking, and ties are broken by name in ascending order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    unix_micros,
)

from petalake.functions.numbers import is_finite
from petalake.functions.text import has_any_word
from petalake.functions.times import DAY, MICROSECOND, bucket_start
from petalake.logs.levels import normalize_level
from petalake.monitoring.events import METRICS_LOGGER, MONITOR_LOGGER
from petalake.operators.ranking import get_top_n_rows

BUCKET_WIDTHS = (
    *(timedelta(seconds=count) for count in (1, 5, 10, 30)),
    *(timedelta(minutes=count) for count in (1, 5, 10, 30)),
    *(timedelta(hours=count) for count in (1, 3, 12)),
    *(timedelta(days=count) for count in (1, 7, 30)),
)


def choose_bucket_width(documents: DataFrame, max_buckets: int = 50) -> timedelta:
    """Return the smallest width that covers the time range in ``max_buckets``, or the largest if none does."""
    micros = unix_micros("logged_at")
    min_micros, max_micros = documents.agg(F.min(micros), F.max(micros)).first()
    for width in BUCKET_WIDTHS:
        width_micros = width // MICROSECOND
        if (
            min_micros is None
            or max_micros // width_micros - min_micros // width_micros < max_buckets
        ):
            return width
    return BUCKET_WIDTHS[-1]


def volume_histogram(documents: DataFrame, width: timedelta) -> DataFrame:
    """Count the documents in each non-empty time bucket."""
    return documents.groupBy(
        bucket_start(col("logged_at"), width).alias("bucket_start")
    ).agg(
        lit(int(width.total_seconds())).cast("long").alias("interval_seconds"),
        F.count("*").alias("doc_count"),
    )


def status_overview(documents: DataFrame, size: int = 10) -> DataFrame:
    """Count monitoring events by job status and return the top ``size`` statuses."""
    status_events_df = documents.where(
        (col("logger") == MONITOR_LOGGER) & col("pipeline_status").isNotNull()
    )
    counts_df = status_events_df.groupBy("pipeline_status").agg(
        F.count("*").alias("doc_count")
    )
    return get_top_n_rows(counts_df, [desc("doc_count"), "pipeline_status"], size)


def term_timeline(
    documents: DataFrame,
    term_column: str,
    search_text: str,
    size: int,
    width: timedelta,
) -> DataFrame:
    """Return the most frequent ``term_column`` values per time bucket among documents matching ``search_text``."""
    matched_df = documents.where(
        col(term_column).isNotNull() & has_any_word(col("message"), search_text)
    )
    grouped = matched_df.groupBy(
        bucket_start(col("logged_at"), width).alias("bucket_start"), term_column
    )
    counts_df = grouped.agg(F.count("*").alias("doc_count"))
    return get_top_n_rows(
        counts_df, [desc("doc_count"), term_column], size, by=["bucket_start"]
    )


def quality_timeline(documents: DataFrame, width: timedelta = DAY) -> DataFrame:
    """Return the five tables with the most data quality messages per time bucket."""
    return term_timeline(documents, "table_name", "Data quality check", 5, width)


def execution_timeline(documents: DataFrame, width: timedelta = DAY) -> DataFrame:
    """Return the ten jobs with the most start or completion messages per time bucket."""
    return term_timeline(documents, "pipeline_name", "started completed", 10, width)


def metric_readings(documents: DataFrame) -> DataFrame:
    """Filter to metrics logger documents with a metric name and a finite value."""
    is_valid_metric = col("metric_name").isNotNull() & is_finite(col("metric_value"))
    return documents.where((col("logger") == METRICS_LOGGER) & is_valid_metric)


def metric_timeline(
    documents: DataFrame, width: timedelta = DAY, size: int = 10
) -> DataFrame:
    """Return the metrics with the highest average value per time bucket."""
    averages_df = (
        metric_readings(documents)
        .groupBy(
            bucket_start(col("logged_at"), width).alias("bucket_start"), "metric_name"
        )
        .agg(avg("metric_value").alias("avg_value"), F.count("*").alias("value_count"))
    )
    # Rank on rounded values so that floating-point summation order cannot affect ties.
    return get_top_n_rows(
        averages_df,
        [F.round("avg_value", 9).desc(), "metric_name"],
        size,
        by=["bucket_start"],
    )


def error_table(documents: DataFrame, size: int = 10) -> DataFrame:
    """Return the jobs with the most errors and warnings, broken down by log level."""
    level = normalize_level(col("level"))
    included_levels = ("ERROR", "WARN")
    level_counts = map_from_arrays(
        lit(list(included_levels)),
        array(*(count_if(level == name) for name in included_levels)),
    )
    job_counts_df = (
        documents.where(col("pipeline_name").isNotNull() & level.isin(*included_levels))
        .groupBy("pipeline_name")
        .agg(F.count("*").alias("job_total"), level_counts.alias("per_level"))
    )
    top_jobs_df = get_top_n_rows(
        job_counts_df,
        [desc("job_total"), "pipeline_name"],
        size,
        position="job_position",
    )
    exploded_counts = explode("per_level").alias("level", "doc_count")
    return top_jobs_df.select(
        "pipeline_name", exploded_counts, "job_total", "job_position"
    ).where(col("doc_count") > 0)


# The panels of the standard dashboard.
DASHBOARD = {
    "status": status_overview,
    "quality": quality_timeline,
    "executions": execution_timeline,
    "metrics": metric_timeline,
    "errors": error_table,
}
