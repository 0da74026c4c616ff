"""Tests for the monitor, alert cards and webhook delivery. No network connections are opened."""

import json
import logging
from unittest.mock import MagicMock, patch

import pytest

from petalake.monitoring import posting, queries, sql
from petalake.monitoring.cards import build_alert_cards
from petalake.monitoring.monitor import Monitor
from petalake.monitoring.runs import get_run_outcomes, run_states
from petalake.monitoring.webhook import deliver_cards
from petalake.schemas import MONITOR_CALLS
from petalake.session import configured
from petalake.sources.storage import Storage
from tests.support import (
    assert_matches_sql,
    at,
    frame,
    pairs,
    rows_of,
    collect_sql_rows,
    collect_values,
    write_inputs,
)

# Dummy URL; the host does not resolve.
WEBHOOK = "https://chat.invalid/hooks/made-up-token"


def test_monitor_logs_and_persists_job_events(warehouse, caplog):
    monitor = Monitor(warehouse)
    with caplog.at_level(logging.INFO, "app"), monitor.job("sorting", tray=4) as run:
        run.report_quality("trays", False, {"rows": 7})
        run.report_model_metrics("forest", {"accuracy": 0.5})
    assert [(record.levelname, record.getMessage()) for record in caplog.records][
        :6
    ] == [
        ("INFO", "Pipeline sorting started"),
        ("WARNING", "Data quality check for trays: FAILED"),
        ("INFO", "data_quality.trays.rows=7"),
        ("INFO", "Model metrics logged for forest"),
        ("INFO", "model.forest.accuracy=0.5"),
        ("INFO", "Pipeline sorting completed successfully"),
    ]
    (outcome,) = get_run_outcomes(run_states(monitor.calls())).collect()
    assert (outcome.job_name, outcome.status) == ("sorting", "Success")
    assert outcome.execution_time_seconds > 0


def test_decorated_job_reports_failure_and_reraises(warehouse):
    monitor = Monitor(warehouse)

    @monitor.job("sorting")
    def failing_job():
        raise ValueError("tray jammed")

    with pytest.raises(ValueError, match="tray jammed"):
        failing_job()
    assert rows_of(monitor.calls(), "kind", "error_text") == [
        ("error", "tray jammed"),
        ("start", None),
    ]


def test_monitor_write_error_does_not_fail_job(warehouse, monkeypatch, caplog):
    monkeypatch.setattr(Storage, "create", MagicMock(side_effect=OSError("disk full")))
    with Monitor(warehouse).job("sorting"):
        pass
    assert "Could not store a monitor call" in caplog.text


def test_card_payload_is_message_card_json(spark):
    call = {
        "kind": "model_metrics",
        "subject": "forest",
        "called_at": at(0),
        "facts": pairs(("f1", "0.95")),
    }
    (payload,) = collect_values(
        build_alert_cards(frame(spark, MONITOR_CALLS, [call])), "payload"
    )
    title = "\N{BAR CHART} Model Metrics: forest"
    assert json.loads(payload) == {
        "@type": "MessageCard",
        "@context": "https://schema.org/extensions",
        "summary": title,
        "themeColor": "0078d4",
        "sections": [
            {
                "activityTitle": title,
                "activitySubtitle": "Petalake - 2025-03-01 00:00:00",
                "text": "Model metrics logged for forest",
                "facts": pairs(
                    ("Model", "forest"),
                    ("Timestamp", "2025-03-01T00:00:00.000000"),
                    ("f1", "0.9500"),
                ),
            }
        ],
    }


def test_delivery_records_failures_and_retries_only_failed_posts(spark, warehouse):
    def flaky_post(url, body, key, timeout):
        if body == "slow":
            raise TimeoutError(f"{url} took over {timeout} s")
        return 200 if body == "fine" else 429

    cards_df = frame(
        spark,
        "call_id long, payload string",
        [(1, "fine"), (2, "slow"), (3, "too many")],
    )
    delivery_table = warehouse.table("deliveries")
    assert rows_of(
        deliver_cards(cards_df, delivery_table, WEBHOOK, connections=2, post=flaky_post)
    ) == [
        (1, "delivered", 200, None),
        (2, "failed", None, "TimeoutError: <webhook> took over 10.0 s"),
        (3, "failed", 429, "refused"),
    ]
    retried_df = deliver_cards(
        cards_df, delivery_table, WEBHOOK, connections=2, post=lambda *_: 202
    )
    assert rows_of(retried_df, "call_id", "status_code") == [
        (1, 200),
        (2, 202),
        (3, 202),
    ]


def test_client_reuses_connection_and_sends_payload_with_idempotency_key(monkeypatch):
    mock_connect = MagicMock()
    responses = [
        MagicMock(status=503),
        MagicMock(status=200),
        BrokenPipeError,
        BrokenPipeError,
    ]
    mock_connect.return_value.getresponse.side_effect = responses
    monkeypatch.setattr("http.client.HTTPSConnection", mock_connect)
    monkeypatch.setattr("urllib.request.getproxies", dict)
    post = posting.WebhookClient()
    assert [post(WEBHOOK, '{"a": "é"}', "17", 10.0) for _ in range(2)] == [503, 200]
    mock_connect.assert_called_once_with("chat.invalid", None, timeout=10.0)
    method, path, body, headers = mock_connect.return_value.request.call_args.args
    assert (method, path, body.decode()) == (
        "POST",
        "/hooks/made-up-token",
        '{"a": "é"}',
    )
    assert headers["Idempotency-Key"] == "17"

    with pytest.raises(BrokenPipeError):
        post(WEBHOOK, "{}", "18", 10.0)
    assert mock_connect.call_count == 2


def test_interrupted_delivery_resends_at_most_one_chunk(spark, warehouse):
    cards_df = frame(
        spark, "call_id long, payload string", [(call_id, "{}") for call_id in range(5)]
    )
    delivery_table = warehouse.table("deliveries")
    original_publish = delivery_table.publish

    def fail_after_first_publish(*args, **kwargs):
        if delivery_table.exists():
            raise OSError("planned stop")
        original_publish(*args, **kwargs)

    with patch.object(
        delivery_table, "publish", fail_after_first_publish
    ), pytest.raises(OSError):
        deliver_cards(
            cards_df,
            delivery_table,
            WEBHOOK,
            connections=1,
            cards_per_chunk=2,
            post=lambda *_: 200,
        )
    resumed_df = deliver_cards(
        cards_df,
        delivery_table,
        WEBHOOK,
        connections=1,
        cards_per_chunk=2,
        post=lambda *_: 202,
    )
    assert rows_of(resumed_df, "call_id", "status_code") == list(
        enumerate([200, 200, 202, 202, 202])
    )


def test_delivery_skips_remaining_cards_after_repeated_timeouts(spark, warehouse):
    def raise_timeout(*_):
        raise TimeoutError

    cards_df = frame(
        spark, "call_id long, payload string", [(call_id, "{}") for call_id in range(9)]
    )
    deliveries_df = deliver_cards(
        cards_df,
        warehouse.table("deliveries"),
        WEBHOOK,
        connections=1,
        post=raise_timeout,
    )
    errors = collect_values(deliveries_df, "error")
    assert [error.startswith("not tried") for error in errors] == [False] * 3 + [
        True
    ] * 6


def test_start_card_is_posted_first_and_http_error_does_not_fail_job(warehouse):
    events = []

    def post(url, body, key, timeout):
        events.append((json.loads(body)["summary"][2:], timeout))
        return 200 if len(events) == 1 else 500

    with Monitor(warehouse, webhook_url=WEBHOOK, post=post).job("sorting"):
        events.append("work")
    assert events == [
        ("Pipeline Started: sorting", 10.0),
        "work",
        ("Pipeline Success: sorting", 10.0),
    ]
    assert collect_values(Monitor(warehouse).unposted_calls(), "kind") == ["success"]


@pytest.mark.usefixtures("either_size")
def test_missed_trigger_reports_next_start_in_same_environment(spark, tmp_path):
    columns = (
        "job_run_id",
        "kind",
        "subject",
        "environment",
        "called_at",
        "parent_run_id",
    )
    records = [
        (1, "success", "x_silver_transform", None, at(1), None),
        (2, "start", "x_gold_aggregate", "prod", at(0), 1),
        (3, "start", "x_model_training", None, at(0), None),
        (4, "start", "x_model_training", "prod", at(1), None),
        (5, "start", "x_model_training", None, at(3), None),
        (6, "start", "x_model_training", None, at(2), 9),
        (7, "success", "bronze_ingestion", "dev", at(4), None),
        (8, "start", "silver_transform", "dev", at(4), None),
        (9, "success", "model_training", "dev", at(5), None),
        (10, "success", "Model_Training", "dev", at(5), None),
    ]
    calls = [
        {"call_id": call_id, **dict(zip(columns, record))}
        for call_id, record in enumerate(records)
    ]
    missed_df = queries.missed_triggers(
        spark, write_inputs(tmp_path, monitor_calls=calls * 2)
    )
    assert rows_of(missed_df, "job_run_id", "missing_job", "next_start_at") == [
        (1, "x_model_training", at(2)),
        (7, "silver_transform", at(4)),
        (9, "model_inference", None),
    ]


def test_cards_are_marked_not_configured_without_webhook(spark, awkward_dir):
    expected = f"SELECT call_id, 'not_configured' FROM ({sql.EVENT_ROWS}) WHERE table_name IS NULL OR level = 'WARN'"
    deliveries_df = queries.alert_webhook_delivery(spark, awkward_dir)
    assert rows_of(deliveries_df, "call_id", "outcome") == collect_sql_rows(
        expected, awkward_dir
    )


def test_event_append_is_idempotent(spark, warehouse, awkward_dir):
    queries.monitor_event_rows(spark, awkward_dir, warehouse.root)
    assert_matches_sql(
        queries.monitor_event_rows(spark, awkward_dir, warehouse.root),
        sql.EVENT_ROWS,
        awkward_dir,
    )


def test_metric_lines_are_written_as_text(spark, warehouse, tmp_path):
    call = {
        "call_id": 1,
        "kind": "success",
        "subject": "job",
        "called_at": at(0),
        "facts": pairs(("rows", "7")),
    }
    queries.monitor_metric_lines(
        spark, write_inputs(tmp_path, monitor_calls=[call, call]), warehouse.root
    )
    lines_df = spark.read.text(
        warehouse.location("metric_log"), recursiveFileLookup=True
    )
    assert collect_values(lines_df, "value") == [
        "METRIC 2025-03-01 00:00:00,000 INFO metrics - rows=7"
    ]


def test_each_exception_produces_one_alert(spark, warehouse, awkward_dir):
    queries.telemetry_rollup(spark, awkward_dir, warehouse.root)
    expected = "SELECT DISTINCT record_id, service_name, name, detail FROM telemetry_records WHERE kind = 'exception'"
    alerts = rows_of(
        warehouse.read("exception_alerts"),
        "record_id",
        "service_name",
        "exception_type",
        "context",
    )
    assert alerts == collect_sql_rows(expected, awkward_dir)


def test_vector_alerts_use_configured_threshold_and_log_each_dot_product(
    spark, warehouse, tmp_path
):
    vectors = [
        {"pair_id": i, "v1": [0.5], "v2": v2}
        for i, v2 in enumerate(([4.0], [4.5], None))
    ]
    with configured(spark, {"spark.petalake.alert.threshold": "2"}):
        queries.vector_dot_alerts(
            spark, write_inputs(tmp_path, vector_pairs=vectors), warehouse.root
        )
    assert rows_of(warehouse.read("vector_log"), "level", "message") == [
        ("INFO", "Pair 0: dot product = 2.0000"),
        ("INFO", "Pair 1: dot product = 2.2500"),
        ("WARN", "Pair 1: dot product 2.2500 exceeds the threshold 2.0"),
    ]
