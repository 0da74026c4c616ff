"""Job status, cost and execution time metrics, and log cardinality estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from petalake.functions.numbers import finite_or_null, is_finite
from petalake.functions.times import utc_date
from petalake.logs.levels import is_error
from petalake.monitoring.events import ERROR, MONITOR_LOGGER, STATUS_BY_KIND, SUCCESS
from petalake.monitoring.job_lists import extract_job_definitions
from petalake.operators.lookup import join_lookup, join_null_safe
from petalake.operators.quantiles import approximate_quantiles
from petalake.sources.inputs import create_values_df
from petalake.sources.scratch import snapshot

_JOB_KEYS = ("environment", "pipeline_name")

# 2^14 entries: exact up to that many distinct values, with a standard error of 0.8% above it.
_SKETCH_SIZE_LOG2 = 14


def current_status(documents: DataFrame) -> DataFrame:
    """Return the latest status, last success time and subsequent failure count per environment and job.

    Uses two aggregations instead of a window, which would sort all logs of a high-volume job in a single task.
    """
    status = col("pipeline_status")
    order_key = struct("logged_at", "log_id")
    status_events_df = documents.where(
        (col("logger") == MONITOR_LOGGER)
        & col("pipeline_name").isNotNull()
        & status.isNotNull()
    )
    jobs_snapshot = snapshot(
        status_events_df.groupBy(*_JOB_KEYS).agg(
            max_by(status, order_key).alias("pipeline_status"),
            F.max("logged_at").alias("status_at"),
            F.max(when(status == STATUS_BY_KIND[SUCCESS], order_key)).alias(
                "last_success"
            ),
        )
    )
    failures_df = join_lookup(
        status_events_df.where(status == STATUS_BY_KIND[ERROR]),
        jobs_snapshot.select(*_JOB_KEYS, "last_success"),
        _JOB_KEYS,
    )
    failure_counts_df = (
        failures_df.where(
            col("last_success").isNull() | (order_key > col("last_success"))
        )
        .groupBy(*_JOB_KEYS)
        .count()
    )
    return join_null_safe(
        jobs_snapshot.rows, failure_counts_df, _JOB_KEYS, "left"
    ).select(
        *_JOB_KEYS,
        "pipeline_status",
        "status_at",
        col("last_success.logged_at").alias("last_success_at"),
        coalesce("count", lit(0)).alias("failures_since_success"),
    )


def totals_by_tag(documents: DataFrame, job_listings: DataFrame) -> DataFrame:
    """Sum log volume, errors and run time per job, then join tags and roll up by environment, layer and cost centre."""
    job_totals_df = documents.groupBy(
        "environment", col("pipeline_name").alias("job_name")
    ).agg(
        count("*").alias("doc_count"),
        count_if(is_error(col("level"))).alias("error_count"),
        F.sum(coalesce(finite_or_null(col("execution_time_seconds")), lit(0.0))).alias(
            "execution_seconds"
        ),
    )
    return (
        job_totals_df.join(
            extract_job_definitions(job_listings), ["environment", "job_name"], "left"
        )
        .groupBy("environment", "layer", "cost_center")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("doc_count", "error_count", "execution_seconds")
            )
        )
    )


def execution_percentiles(documents: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Compute the approximate p50, p95 and p99 and the exact maximum duration of each job's successful runs."""
    execution_seconds = col("execution_time_seconds")
    is_success = (col("pipeline_status") == STATUS_BY_KIND[SUCCESS]) & col(
        "pipeline_name"
    ).isNotNull()
    return (
        documents.where(is_success & is_finite(execution_seconds))
        .groupBy("pipeline_name")
        .agg(
            count("*").alias("value_count"),
            *approximate_quantiles(
                execution_seconds, {"p50": 0.5, "p95": 0.95, "p99": 0.99}, rank_error
            ),
            F.max(execution_seconds).alias("max_seconds"),
        )
    )


def approx_distinct_counts(documents: DataFrame) -> DataFrame:
    """Estimate distinct hosts, jobs and messages per day, plus a grand total row with a null date.

    Daily sketches are merged for the total, so the documents are scanned once and no messages
    are shuffled. Values are hashed first because the sketch ignores empty strings.
    """
    source_columns = {
        "distinct_hosts": "host",
        "distinct_jobs": "pipeline_name",
        "distinct_messages": "message",
    }
    hashes = {
        name: when(col(column).isNotNull(), xxhash64(column))
        for name, column in source_columns.items()
    }
    daily_sketches_df = documents.groupBy(
        utc_date(col("logged_at")).alias("log_date")
    ).agg(
        count("*").alias("doc_count"),
        *(
            theta_sketch_agg(value, _SKETCH_SIZE_LOG2).alias(name)
            for name, value in hashes.items()
        ),
    )
    null_date = lit(None).cast("date")
    rollup_input_df = daily_sketches_df.withColumn(
        "log_date", explode(array_distinct(array("log_date", null_date)))
    )
    default_total_df = create_values_df(documents.sparkSession, "doc_count", [0])
    return (
        rollup_input_df.unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("log_date")
        .agg(
            F.sum("doc_count").alias("doc_count"),
            *(
                theta_sketch_estimate(theta_union_agg(name, _SKETCH_SIZE_LOG2)).alias(
                    name
                )
                for name in source_columns
            ),
        )
    )
