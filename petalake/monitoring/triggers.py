"""Detection of downstream jobs that a successful run failed to trigger."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from petalake.monitoring.events import START, SUCCESS
from petalake.operators.ordered import max_before, scan_summary
from petalake.sources.scratch import snapshot

# Maps a job name suffix to the suffixes of its downstream jobs.
DOWNSTREAM_JOBS = {
    "bronze_ingestion": ("silver_transform",),
    "silver_transform": ("gold_aggregate", "model_training"),
    "model_training": ("model_inference",),
}


def find_untriggered_jobs(
    calls: DataFrame, downstream_jobs: Mapping[str, Sequence[str]] = DOWNSTREAM_JOBS
) -> DataFrame:
    """Return one row per successful run and downstream job (``missing_job``) that it did not trigger.

    A job counts as triggered if one of its start calls has the run as its parent. ``next_start_at`` is the job's
    first start in the same environment at or after the run's success. If it is null, the job must be started
    manually.
    """
    start_calls = calls.where(col("kind") == START).withColumnRenamed(
        "subject", "missing_job"
    )
    triggered_jobs = (
        start_calls.select(col("parent_run_id").alias("job_run_id"), "missing_job")
        .dropna()
        .distinct()
    )
    untriggered_jobs = _get_expected_jobs(calls, downstream_jobs).join(
        triggered_jobs, triggered_jobs.columns, "anti"
    )

    # In reverse chronological order, the next start is the last one scanned. The data is skewed (one job may have
    # a third of all starts), so use a distributed scan instead of a range join.
    start_times = start_calls.select(
        "missing_job", "environment", "called_at"
    ).distinct()
    timeline = untriggered_jobs.unionByName(
        start_times, allowMissingColumns=True
    ).withColumn("backwards", -unix_micros(coalesce("called_at", "succeeded_at")))
    max_negated_start = max_before(-unix_micros("called_at"))
    scanned = scan_summary(
        snapshot(timeline),
        ["missing_job", "environment"],
        ["backwards", "job_run_id"],
        seen=max_negated_start,
    )
    next_start = timestamp_micros(-col("seen")).alias("next_start_at")
    columns = ("job_run_id", "job_name", "environment", "succeeded_at", "missing_job")
    return scanned.where(col("job_run_id").isNotNull()).select(*columns, next_start)


def _get_expected_jobs(
    calls: DataFrame, downstream_jobs: Mapping[str, Sequence[str]]
) -> DataFrame:
    success_event = struct(
        col("subject").alias("job_name"),
        "environment",
        col("called_at").alias("succeeded_at"),
    )
    runs = (
        calls.where(col("kind") == SUCCESS)
        .groupBy("job_run_id")
        .agg(min_by(success_event, "call_id").alias("run"))
    )
    job_name = col("job_name")
    downstream_name_exprs = (
        when(
            job_name.endswith(suffix),
            concat(
                left(job_name, length(job_name) - len(suffix)), lit(downstream_suffix)
            ),
        )
        for suffix, downstream_suffixes in downstream_jobs.items()
        for downstream_suffix in downstream_suffixes
    )
    downstream_names = array_distinct(
        array_compact(array(*downstream_name_exprs).cast("array<string>"))
    )
    return runs.select("job_run_id", "run.*").withColumn(
        "missing_job", explode(downstream_names)
    )
