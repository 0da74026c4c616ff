"""End-to-end tests for quarantined files, restarts, retries and the CLI."""

import logging
from datetime import date, timedelta
from random import Random
from unittest.mock import DEFAULT, patch

import pytest
from pyspark.errors import SparkRuntimeException

from petalake import cli
from petalake.layers import silver
from petalake.models.forest import ForestParams
from petalake.named_queries import QUERIES, parse_query_arguments
from petalake.plans import queries
from petalake.registry.runs import append_statistics
from tests.odd_tables import to_csv_text, make_landing_files, make_valid_flowers
from tests.support import (
    at,
    collect_events,
    inject_failure,
    rows_of,
    collect_values,
    write_inputs,
    write_records,
)

FLOWERS = make_valid_flowers(Random(0))


@pytest.fixture
def petalake(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test SparkSession and returns the exit code and stdout lines."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    monkeypatch.setattr(logging.getLogger("app"), "level", logging.NOTSET)

    def run_cli(*args):
        return cli.main(list(map(str, args))), capsys.readouterr().out.splitlines()

    return run_cli


def test_files_failing_quality_checks_stay_in_bronze(spark, warehouse, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        landing_files=make_landing_files(
            [to_csv_text(FLOWERS), to_csv_text(FLOWERS[:9])]
        ),
    )
    assert collect_values(
        queries.medallion_run(spark, data_dir, warehouse.root), "count_records"
    ) == [50, 50, 50]
    assert warehouse.read("bronze").count() == 159
    assert rows_of(warehouse.read("bronze_held_back")) == [(2, ["row_count"])]
    assert [kind for kind, _ in collect_events(warehouse)] == [
        "start",
        "quality",
        "success",
    ] * 3


def test_restart_skips_published_layers(spark, warehouse, awkward_dir):
    failure_patch = patch.object(
        silver, "clean_rows", lambda df: inject_failure(df, "species", "virginica")
    )
    with failure_patch, pytest.raises(SparkRuntimeException, match="planned stop"):
        queries.medallion_resume(spark, awkward_dir, warehouse.root, attempt=1)
    assert warehouse.table_names() == ["bronze"]

    resumed_rows = rows_of(
        queries.medallion_resume(spark, awkward_dir, warehouse.root, attempt=2)
    )
    assert {(row[0], row[-1]) for row in resumed_rows} == {
        ("bronze", 1),
        ("silver", 2),
        ("gold", 2),
    }
    events = collect_events(warehouse)
    assert (
        rows_of(queries.medallion_resume(spark, awkward_dir, warehouse.root, attempt=3))
        == resumed_rows
    )
    assert collect_events(warehouse) == events


@pytest.mark.parametrize(
    ("flowers", "row_counts", "failing_job", "attempts"),
    [
        pytest.param([], [], "bronze_ingestion", 2, id="no rows"),
        pytest.param(FLOWERS[:99], [99], "silver_transform", 3, id="too few rows"),
        pytest.param(
            FLOWERS[::3] * 2, [100, 100, 1], "model_training", 3, id="one species"
        ),
    ],
)
def test_failed_stage_is_retried_and_downstream_stages_are_skipped(
    spark, warehouse, tmp_path, flowers, row_counts, failing_job, attempts
):
    data_dir = write_inputs(
        tmp_path, landing_files=make_landing_files([to_csv_text(flowers)])
    )
    stages = rows_of(
        queries.five_stage_run(spark, data_dir, warehouse.root),
        "position",
        "status",
        "row_count",
    )
    skipped = [("Skipped", None)] * (4 - len(row_counts))
    assert [stage[1:] for stage in stages] == [
        *(("Success", n) for n in row_counts),
        ("Failed", None),
        *skipped,
    ]
    assert collect_events(warehouse).count(("error", failing_job)) == attempts


def test_cli_runs_all_stages_from_files(petalake, warehouse, tmp_path):
    (tmp_path / "files" / "meadow").mkdir(parents=True)
    (tmp_path / "files" / "meadow" / "b1.csv").write_text(
        to_csv_text(FLOWERS) + "0,1,1,1,setosa\n"
    )
    sample = {f"{name}_cm": value for name, value in FLOWERS[0].items()}
    data_dir = write_inputs(
        tmp_path, scoring_samples=[{"sample_id": 1, **sample}, {"sample_id": 2}]
    )
    path_args = (
        "--data",
        data_dir,
        "--files",
        tmp_path / "files",
        "--output",
        warehouse.root,
    )

    fail_once_kwargs = {
        "wraps": append_statistics,
        "side_effect": [OSError("planned stop"), DEFAULT],
    }
    with patch("petalake.models.training.append_statistics", **fail_once_kwargs):
        exit_code, lines = petalake(
            "run", *path_args, "--target", "prod", "--trees", 9, "--model-name", "own"
        )
    assert exit_code == 0
    assert rows_of(warehouse.read("prod_model_registry"), "model_name", "version") == [
        ("own", 1)
    ]
    assert [line.split()[2] for line in lines] == [
        "rows=151",
        "rows=150",
        "rows=3",
        "rows=30",
        "rows=1",
    ]
    assert set(rows_of(warehouse.read("prod_bronze"), "source", "batch_id")) == {
        ("meadow", "b1")
    }
    assert collect_values(warehouse.read("prod_model_stats"), "accuracy")[0] >= 0.85
    assert collect_values(
        warehouse.read("prod_inference_results"), "predicted_class"
    ) == [None, "setosa"]

    assert petalake("run", *path_args, "--target", "prod", "--stage", "gold")[0] == 0
    assert petalake("run", *path_args, "--target", "dev", "--stage", "gold")[0] == 1
    assert all(
        name.startswith("prod_")
        for name in petalake("tables", "--output", warehouse.root)[1]
    )
    assert any(
        "/prod_gold/" in path
        for path in petalake("tables", "--output", warehouse.root, "--unused")[1]
    )
    assert "not_configured" in "".join(
        petalake("notify", "--output", warehouse.root)[1]
    )


def test_cli_builds_dashboards_and_alert_cards_from_logs(petalake, warehouse, tmp_path):
    # Synthetic log lines.
    lines = [
        "2025-03-01 08:00:00,000 [main] INFO  app.monitoring - Pipeline sorting started",
        "2025-03-01 08:00:01,000 [main] INFO  monitoring - Data quality check for trays: PASSED",
        "METRIC 2025-03-01 08:00:02,000 INFO metrics - model.forest.accuracy=0.5",
        "2025-03-01 08:00:03,000 [main] ERROR app.monitoring - Pipeline sorting failed: tray jammed",
        "\tat Tray.lift",
    ]
    (tmp_path / "logs" / "sorting" / "host-1").mkdir(parents=True)
    (tmp_path / "logs" / "sorting" / "host-1" / "job.log").write_text("\n".join(lines))
    assert (
        petalake("logs", "--files", tmp_path / "logs", "--output", warehouse.root)[0]
        == 0
    )
    assert {name: warehouse.read(name).count() for name in warehouse.table_names()} == {
        "log_entries": 4,
        "log_rejects": 1,
        "log_alert_cards": 2,
        "dashboard_status": 2,
        "dashboard_quality": 1,
        "dashboard_executions": 1,
        "dashboard_metrics": 1,
        "dashboard_errors": 1,
    }


def test_streaming_job_processes_inbox_files(petalake, warehouse, tmp_path):
    pair = {"pair_id": 1, "created_at": at(0), "v1": [4.0], "v2": [3.0]}
    write_records(tmp_path / "inbox" / "pairs.parquet", "vector_pairs", [pair])
    assert (
        petalake(
            "stream",
            "vector-alerts",
            "--inbox",
            tmp_path / "inbox",
            "--output",
            warehouse.root,
        )[0]
        == 0
    )
    assert collect_values(warehouse.read("live_vector_alerts"), "dot_product") == [12.0]


def test_named_query_accepts_parameters_and_saves_result(
    spark, petalake, awkward_dir, tmp_path
):
    command = ("query", "log_recent", "--data", awkward_dir)
    assert petalake(*command, "--set", "count=3", "--save", tmp_path / "newest")[0] == 0
    assert collect_values(spark.read.parquet(str(tmp_path / "newest")), "position") == [
        1,
        2,
        3,
    ]
    assert petalake(*command, "--set", "unknown=3")[0] == 2
    assert petalake(*command, "--set", "count=many")[0] == 2
    assert [line.split()[0] for line in petalake("list")[1]] == list(QUERIES)


def test_query_arguments_are_parsed_by_type():
    assert parse_query_arguments(QUERIES["log_retention"], {"as_of": "2025-05-01"}) == {
        "as_of": date(2025, 5, 1)
    }
    assert parse_query_arguments(QUERIES["dash_model_metrics"], {"width": "3600"}) == {
        "width": timedelta(hours=1)
    }
    args = {"output": "7", "params": '{"trees": 3}'}
    assert parse_query_arguments(QUERIES["batch_inference"], args) == {
        "output": "7",
        "params": ForestParams(trees=3),
    }
