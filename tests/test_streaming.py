"""Tests for streaming recovery after a mid-batch failure and for handling late or duplicate rows."""

import re
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from petalake.models.forest import ForestParams
from petalake.models.store import MODEL_NAME, ModelStore
from petalake.schemas import MEASURE_TO_FEATURE, LOG_DOCUMENTS, LOG_LINES
from petalake.sources.inputs import read_input
from petalake.sources.tables import Table
from petalake.streaming import jobs, queries, sql
from petalake.streaming.runner import read_stream
from tests.support import (
    assert_matches_sql,
    at,
    plans_written_to,
    rows_of,
    collect_values,
    write_records,
)

# Maps each sink table to its streaming query and the reference SQL for the expected result.
STREAMS = {
    "live_gold": (queries.stream_medallion, sql.LIVE_GOLD),
    "live_log_entries": (queries.stream_log_ingest, sql.LINES_BY_DAY_AND_LEVEL),
    "live_log_counts": (
        queries.stream_log_histogram,
        sql.DOCUMENTS_BY_DAY_JOB_AND_LEVEL,
    ),
    "live_model_metrics": (queries.stream_model_metrics, sql.DAILY_MODEL_METRIC_STATS),
    "live_vector_alerts": (queries.stream_vector_alerts, sql.PAIRS_ABOVE_THRESHOLD),
    "live_failure_alerts": (queries.stream_failure_alerts, sql.FAILURE_ALERTS),
    "live_run_states": (queries.stream_run_tracking, sql.RUN_STATUS_SUMMARY),
}


@contextmanager
def stopped_after_second_write_to(name):
    """Fail a stream after its second micro-batch is written to table ``name``, but before Spark commits the batch."""
    original_publish = Table.publish
    write_counter = count(1)

    def publish_then_fail(table, *args, **kwargs):
        original_publish(table, *args, **kwargs)
        if table.location.endswith(name) and next(write_counter) == 2:
            raise RuntimeError("planned stop")

    with patch.object(Table, "publish", publish_then_fail), pytest.raises(
        StreamingQueryException, match="planned stop"
    ):
        yield


@pytest.mark.parametrize("table", STREAMS)
def test_failed_stream_resumes_without_data_loss_or_duplicates(
    spark, warehouse, awkward_dir, table
):
    query, reference_sql = STREAMS[table]
    with stopped_after_second_write_to(table):
        query(spark, awkward_dir, warehouse.root)
    assert_matches_sql(
        query(spark, awkward_dir, warehouse.root), reference_sql, awkward_dir
    )


def test_restart_after_failure_between_writes_keeps_tables_consistent(
    spark, warehouse, awkward_dir
):
    with stopped_after_second_write_to("live_silver"):
        queries.stream_medallion(spark, awkward_dir, warehouse.root)
    assert_matches_sql(
        queries.stream_medallion(spark, awkward_dir, warehouse.root),
        sql.LIVE_GOLD,
        awkward_dir,
    )
    stored_count = (
        warehouse.read("live_silver").count() + warehouse.read("live_rejects").count()
    )
    assert stored_count == read_input(spark, awkward_dir, "measurements").count()


def test_restarted_inference_keeps_original_model_and_matches_batch_scoring(
    spark, warehouse, awkward_dir
):
    with stopped_after_second_write_to("live_predictions"):
        queries.stream_inference(
            spark,
            awkward_dir,
            warehouse.root,
            params=ForestParams(trees=5, max_depth=4),
        )
    store = ModelStore(warehouse)
    classifier = store.load(store.find(MODEL_NAME).uri)
    assert (
        store.release(
            store.log_run(MODEL_NAME, "silver", at(50), {}, {}, classifier), at(50)
        )
        == 2
    )

    streamed_df = queries.stream_inference(spark, awkward_dir, warehouse.root)
    batch_df = classifier.score(
        read_input(spark, awkward_dir, "scoring_samples"), MEASURE_TO_FEATURE
    )
    columns = ("sample_id", "requested_at", "predicted_class", "confidence")
    assert rows_of(streamed_df, *columns) == rows_of(batch_df, *columns)
    assert set(collect_values(warehouse.read("live_predictions"), "model_version")) == {
        "1"
    }


def test_multi_file_input_streams_in_place_and_late_duplicate_alerts_once(
    spark, warehouse, tmp_path
):
    def write_error_calls(file_name, *call_ids):
        calls = [
            {"call_id": i, "called_at": at(i), "kind": "error", "subject": "job"}
            for i in call_ids
        ]
        write_records(
            tmp_path / "monitor_calls.parquet" / file_name, "monitor_calls", calls
        )

    for call_id in (10, 20, 30):
        write_error_calls(f"{call_id}.parquet", call_id)
    queries.stream_failure_alerts(spark, str(tmp_path), warehouse.root, portions=2)
    write_error_calls("late.parquet", 10, 1)
    alerts_df = queries.stream_failure_alerts(
        spark, str(tmp_path), warehouse.root, portions=2
    )
    assert collect_values(alerts_df, "call_id") == [1, 10, 20, 30]
    assert not Path(warehouse.location("monitor_calls_inbox")).exists()


@pytest.mark.parametrize("first_files", [1, 4])
def test_each_file_is_ingested_once_regardless_of_initial_file_count(
    spark, warehouse, tmp_path, first_files
):
    def write_documents(path, row_count):
        write_records(
            tmp_path / path, "log_documents", [{"logged_at": at(0)}] * row_count
        )

    def stream_and_count(input_dir="in put"):
        counts_df = queries.stream_log_histogram(
            spark, str(tmp_path / input_dir), warehouse.root, portions=2
        )
        return sum(collect_values(counts_df, "doc_count"))

    for file_index in range(first_files):
        write_documents(
            f"in put/log_documents.parquet/{file_index}.parquet", 4 // first_files
        )
    assert stream_and_count() == 4
    write_documents("in put/log_documents.parquet/new.parquet", 10)
    write_documents("in put/log_documents.parquet/0.parquet", 100)
    assert stream_and_count() == stream_and_count() == 114
    write_documents("next day/log_documents.parquet", 4)
    assert stream_and_count("next day") == 118


def stream_log_batches(warehouse, source_dir, *batches):
    """Ingest each batch of (file ID, line number, text) tuples into the log store as one micro-batch."""
    for batch_index, batch in enumerate(batches):
        records = (
            dict(zip(("log_file_id", "line_no", "line"), line)) for line in batch
        )
        write_records(source_dir / f"{batch_index}.parquet", "log_lines", records)
        jobs.ingest_log_lines(
            read_stream(warehouse.spark, str(source_dir), LOG_LINES), warehouse
        ).awaitTermination()


@pytest.mark.usefixtures("either_size")
def test_log_entries_are_parsed_after_a_single_shuffle(warehouse, tmp_path):
    # The log lines are synthetic test data.
    lines = [
        (1, line_no, "2025-03-01 08:00:00,000 INFO app - ready") for line_no in range(3)
    ]
    with plans_written_to("live_log_entries") as plans:
        stream_log_batches(warehouse, tmp_path / "inbox", lines[:2], lines[1:])
    assert len(plans) == 2
    for plan in plans:
        plan_above_scan = plan.partition("FileScan")[0]
        assert re.findall("Generate|Exchange", plan_above_scan) == [
            "Generate",
            "Exchange",
        ]
    assert collect_values(warehouse.read("live_log_entries"), "line_no") == [0, 1, 2]


@pytest.mark.usefixtures("either_size")
def test_malformed_and_duplicate_log_lines_are_stored_once(warehouse, tmp_path):
    # The log lines, including the malformed ones, are synthetic test data.
    valid_lines = [
        (None, None, "2025-03-01 00:00:00,000 INFO app - no key"),
        (1, None, "2025-03-01 23:59:59,999 WARNING app - no number"),
        (1, 1, "METRIC 2025-03-02 00:00:00,000 INFO metrics - record_count=3"),
    ]
    invalid_times = (
        "2025-02-30 08:00:00",
        "2025-03-01 24:00:00",
        "0000-03-01 08:00:00",
    )
    texts = [
        None,
        "",
        "2025-03-01 cut",
        "0001-01-01 cut",
        *(f"{ts},000 INFO app - never" for ts in invalid_times),
    ]
    invalid_lines = [(2, line_no, text) for line_no, text in enumerate(texts)]
    stream_log_batches(
        warehouse,
        tmp_path / "inbox",
        invalid_lines[:2],
        valid_lines[:2] * 2,
        [],
        (valid_lines + invalid_lines) * 2,
    )
    assert rows_of(
        warehouse.read("live_log_entries"),
        "log_file_id",
        "line_no",
        "log_date",
        "level",
        "message",
    ) == [
        (None, None, at(0).date(), "INFO", "no key"),
        (1, None, at(0).date(), "WARN", "no number"),
        (1, 1, at(1).date(), "INFO", "record_count=3"),
    ]
    assert (
        rows_of(warehouse.read("live_log_rejects"), "log_file_id", "line_no", "line")
        == invalid_lines
    )


def test_run_tracking_is_append_only(spark, warehouse, awkward_dir):
    queries.stream_run_tracking(spark, awkward_dir, warehouse.root)
    states_table = warehouse.table("live_run_states")
    assert (
        states_table.loads() == {"stream": 2} and not states_table.unpublished_folders()
    )


def test_watermark_closes_old_windows_but_keeps_their_counts(
    spark, warehouse, tmp_path
):
    for index, days in enumerate([(0, 9), (9,), (0, 8)]):
        write_records(
            tmp_path / "inbox" / f"{index}.parquet",
            "log_documents",
            [{"logged_at": at(d)} for d in days],
        )
        stream_df = read_stream(spark, str(tmp_path / "inbox"), LOG_DOCUMENTS)
        jobs.count_documents(stream_df, warehouse, lateness="4 days").awaitTermination()
    counts = rows_of(warehouse.read("live_log_counts"), "window_start", "doc_count")
    assert counts == [(at(0), 1), (at(8), 1), (at(9), 2)]
