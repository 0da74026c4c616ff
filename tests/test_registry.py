"""Tests for retry behaviour of the model registry and run tables."""

import pytest

from petalake.registry import queries, sql
from petalake.registry.versions import ModelRegistry
from petalake.schemas import MODEL_RUNS, STAGE_CHANGES
from tests.support import assert_matches_sql, at, frame, rows_of


def make_runs_with_models(spark, *days):
    runs = [
        {
            "run_id": f"run{day}",
            "model_name": "m",
            "start_time": at(day),
            "artifacts": ["model"],
        }
        for day in days
    ]
    return frame(spark, MODEL_RUNS, runs)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        pytest.param(
            queries.run_log_store, sql.LOGGED_PARAMETERS_AND_METRICS, id="run log"
        ),
        pytest.param(queries.model_stats_append, sql.MODEL_STATISTICS, id="statistics"),
        pytest.param(
            queries.registry_promote, sql.VERSIONS_AFTER_PROMOTION, id="promotion"
        ),
    ],
)
def test_registry_queries_are_idempotent(
    spark, warehouse, awkward_dir, query, expected
):
    query(spark, awkward_dir, warehouse.root)
    assert_matches_sql(query(spark, awkward_dir, warehouse.root), expected, awkward_dir)


def test_late_arriving_run_gets_next_version_without_renumbering(spark, warehouse):
    registry = ModelRegistry(warehouse)
    registry.register(make_runs_with_models(spark, 5))
    registry.register(make_runs_with_models(spark, 1, 5))
    assert rows_of(registry.versions.read(), "version", "run_id") == [
        (1, "run5"),
        (2, "run1"),
    ]


def test_interrupted_promotion_resumes_without_duplicating_history(
    spark, warehouse, monkeypatch
):
    def failing_replace(*_):
        raise RuntimeError("planned stop")

    registry = ModelRegistry(warehouse)
    registry.register(make_runs_with_models(spark, 1, 2))
    registry.record_changes(frame(spark, STAGE_CHANGES, [(7, "m", 2, "None", at(40))]))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="planned stop"
    ):
        patch.setattr(registry.versions, "replace", failing_replace)
        registry.promote("request", at(3))
    registry.promote("request", at(3))
    assert rows_of(registry.versions.read(), "version", "stage") == [
        (1, "None"),
        (2, "Production"),
    ]
    assert rows_of(registry.history.read(), "version", "stage") == [
        (2, "None"),
        (2, "Production"),
    ]
