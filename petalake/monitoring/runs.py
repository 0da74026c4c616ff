"""Job runs reconstructed from monitor calls. Only min and max aggregates are used, so duplicates have no effect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from petalake.functions.times import seconds_between
from petalake.monitoring.events import ERROR, START, STATUS_BY_KIND, SUCCESS, by_kind
from petalake.monitoring.job_lists import extract_job_definitions
from petalake.operators.chains import trace_to_roots
from petalake.operators.lookup import join_lookup, join_optional_lookup
from petalake.sources.scratch import run_with_snapshot_cleanup, snapshot


def run_states(calls: DataFrame) -> DataFrame:
    """Aggregate calls into one state row per run, with ``first_call``, ``started_at`` and ``last_end``."""
    kind = col("kind")
    end_event = struct("called_at", "call_id", by_kind(STATUS_BY_KIND).alias("status"))
    partial_states = calls.where(kind.isin(*STATUS_BY_KIND)).select(
        "job_run_id",
        struct("called_at", "call_id", "subject").alias("first_call"),
        when(kind == START, col("called_at")).alias("started_at"),
        when(kind != START, end_event).alias("last_end"),
    )
    return combine_run_states(partial_states)


def combine_run_states(states: DataFrame) -> DataFrame:
    """Merge the partial states of each run. The result does not depend on input order."""
    return states.groupBy("job_run_id").agg(
        F.min("first_call").alias("first_call"),
        F.min("started_at").alias("started_at"),
        F.max("last_end").alias("last_end"),
    )


def get_run_outcomes(states: DataFrame) -> DataFrame:
    """Return each run's job name, start time, end time, status and execution time.

    Execution time is null unless the run succeeded at or after its start time.
    """
    started_at = col("started_at")
    ended_at = col("last_end.called_at")
    status = coalesce("last_end.status", lit(STATUS_BY_KIND[START]))
    has_execution_time = (status == STATUS_BY_KIND[SUCCESS]) & (started_at <= ended_at)
    return states.select(
        "job_run_id",
        col("first_call.subject").alias("job_name"),
        started_at,
        ended_at.alias("ended_at"),
        status.alias("status"),
        when(has_execution_time, seconds_between(started_at, ended_at)).alias(
            "execution_time_seconds"
        ),
    )


def summarize_runs_by_job(outcomes: DataFrame) -> DataFrame:
    """Count open, successful and failed runs per job, and average the execution time of successful runs."""
    status = col("status")
    return outcomes.groupBy("job_name").agg(
        count_if(status == STATUS_BY_KIND[START]).alias("open_runs"),
        count_if(status == STATUS_BY_KIND[SUCCESS]).alias("succeeded_runs"),
        count_if(status == STATUS_BY_KIND[ERROR]).alias("failed_runs"),
        avg("execution_time_seconds").alias("avg_seconds"),
    )


def get_started_runs(calls: DataFrame) -> DataFrame:
    """Return runs that have a start call, with a failure flag and their latest end time.

    Run attributes come from the start call with the lowest ``call_id``.
    """
    kind = col("kind")
    start_event = struct(
        col("subject").alias("job_name"),
        "environment",
        col("called_at").alias("started_at"),
        "parent_run_id",
    )
    runs = (
        calls.where(kind.isin(*STATUS_BY_KIND))
        .groupBy("job_run_id")
        .agg(
            min_by(start_event, when(kind == START, col("call_id"))).alias("start"),
            bool_or(kind == ERROR).alias("failed"),
            F.max(when(kind != START, col("called_at"))).alias("last_ended_at"),
        )
    )
    return runs.where(col("start").isNotNull()).select(
        "job_run_id", "start.*", "failed", "last_ended_at"
    )


def resolve_trigger_chains(calls: DataFrame) -> DataFrame:
    """Return each run's root run, depth and failed ancestor count; all are null if its ancestry has a cycle."""
    runs = snapshot(
        get_started_runs(calls).select(
            col("job_run_id").alias("node"),
            col("parent_run_id").alias("parent"),
            col("failed").cast("int").alias("weight"),
            "job_name",
        )
    )
    roots = run_with_snapshot_cleanup(lambda: snapshot(trace_to_roots(runs)))
    return runs.rows.join(roots.rows, "node", "left").select(
        col("node").alias("job_run_id"),
        "job_name",
        col("root").alias("root_run_id"),
        col("depth").cast("int"),
        col("ancestor_weight").cast("int").alias("failed_ancestors"),
    )


def audit_timeouts(calls: DataFrame, listings: DataFrame) -> DataFrame:
    """Count runs, failures, retries of failed runs and timeout overruns per environment and job."""
    runs = snapshot(get_started_runs(calls))
    failed_runs = runs.where(col("failed")).select(
        "job_name", parent_run_id="job_run_id", is_retry="failed"
    )
    timeouts = snapshot(
        extract_job_definitions(listings).select(
            "environment", "job_name", "timeout_seconds"
        )
    )
    runs_with_retry_flag = join_optional_lookup(
        runs.rows, failed_runs, ["parent_run_id", "job_name"]
    )
    duration_seconds = seconds_between(col("started_at"), col("last_ended_at"))
    return (
        join_lookup(runs_with_retry_flag, timeouts, ["environment", "job_name"], "left")
        .groupBy("environment", "job_name")
        .agg(
            count("*").alias("run_count"),
            count_if("failed").alias("failed_runs"),
            count_if("is_retry").alias("retry_runs"),
            F.max("timeout_seconds").alias("timeout_seconds"),
            count_if(duration_seconds > col("timeout_seconds")).alias("overrun_runs"),
        )
    )
