"""Named queries over raw log lines and log documents."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from petalake.functions.times import DAY
from petalake.logs import levels, parsing, rollover, search, traces
from petalake.logs.store import GIGABYTE, LogStore
from petalake.operators.backlog import plan_loads
from petalake.settings import DEFAULT_RUN_TIME
from petalake.sources.inputs import read_input
from petalake.sources.warehouse import Warehouse


def log_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse lines in either log layout into entries, and write all other lines to the rejects table."""
    lines = read_input(spark, data_dir, "log_lines")
    Warehouse(spark, output).table("log_rejects").replace(
        parsing.get_rejected_lines(lines)
    )
    return parsing.parse_entries(parsing.deduplicate_lines(lines)).select(
        *parsing.LINE_KEY, *parsing.ENTRY_COLUMNS
    )


def log_error_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged error with its stack trace."""
    return traces.extract_errors_with_details(read_input(spark, data_dir, "log_lines"))


def log_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job, status, error, table and model from monitor messages."""
    return parsing.extract_message_fields(read_input(spark, data_dir, "log_lines"))


def metric_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse metric log lines into numeric values with their scope, entity and name."""
    return parsing.extract_metric_values(read_input(spark, data_dir, "log_lines"))


def log_route(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: levels.RoutingRules = levels.RoutingRules(),
) -> DataFrame:
    """Drop documents below their logger's minimum level, and write metrics to a separate partition."""
    routed = levels.with_route(read_input(spark, data_dir, "log_documents"), rules)
    levels.write_routes(Warehouse(spark, output), routed)
    return routed.select("log_id", "min_level", "route")


def _populate_store(
    warehouse: Warehouse, data_dir: str, loads: int, max_file_bytes: int = GIGABYTE
) -> LogStore:
    store = LogStore(warehouse, "logs", max_file_bytes)
    for load, documents in plan_loads(
        warehouse, "logs", data_dir, "log_documents", "received_at", loads
    ):
        store.append(documents, load)
    return store


def log_store_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loads: int = 2,
    max_file_bytes: int = GIGABYTE,
) -> DataFrame:
    """Append documents to the log store in arrival order and return daily statistics."""
    return _populate_store(
        Warehouse(spark, output), data_dir, loads, max_file_bytes
    ).daily_stats()


def log_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loads: int = 2,
    as_of: date = DEFAULT_RUN_TIME.date(),
) -> DataFrame:
    """Populate the log store, apply the retention policy at ``as_of``, and report the outcome for each day."""
    return _populate_store(Warehouse(spark, output), data_dir, loads).apply_retention(
        as_of
    )


def log_index_rollover(
    spark: SparkSession,
    data_dir: str,
    max_age: timedelta = DAY,
    max_bytes: int = GIGABYTE,
) -> DataFrame:
    """Compute the numbered indices for incoming documents, rolling over by age or size."""
    return rollover.compute_rollover_indices(
        read_input(spark, data_dir, "log_documents"), max_age, max_bytes
    )


def log_text_search(
    spark: SparkSession, data_dir: str, search_text: str = "Data quality check"
) -> DataFrame:
    """Return the documents whose message contains any word in ``search_text``."""
    hits = search.search_by_text(
        read_input(spark, data_dir, "log_documents"), search_text
    )
    return hits.select("log_id", "logged_at", "message", "matched_words")


def log_recent(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the ``count`` most recent documents."""
    latest = search.newest(read_input(spark, data_dir, "log_documents"), count)
    return latest.select(
        "log_id", "position", "logged_at", "level", "logger", "pipeline_name", "message"
    )


def logs_of_one_job(
    spark: SparkSession, data_dir: str, job_name: str = "bronze_ingestion"
) -> DataFrame:
    """Return all log documents for a job, numbered in chronological order."""
    hits = search.search_by_job(read_input(spark, data_dir, "log_documents"), job_name)
    output_columns = (
        "logged_at",
        "level",
        "logger",
        "message",
        "pipeline_status",
        "environment",
    )
    return hits.select("log_id", "position", *output_columns)
