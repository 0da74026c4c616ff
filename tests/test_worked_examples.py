"""Tests for ties, nulls and boundaries, with hand-computed results independent of the code and its reference SQL."""

import json
from itertools import count

import pytest

from petalake.named_queries import QUERIES
from petalake.schemas import INPUT_SCHEMAS, MEASURES
from tests.support import INF, NAN, assert_rows, at, write_inputs

END_OF_DAY = at(1, microseconds=-1)

# (label, prediction) pairs for one model. Two of the five valid pairs are correct; virginica appears only as a prediction.
LABELS_AND_PREDICTIONS = [
    ("setosa", 0),
    ("setosa", 0),
    ("setosa", 2),
    ("versicolor", 0),
    ("Setosa", 0),
    (None, 1),
    ("setosa", 3),
]
HISTORY = [("m", END_OF_DAY, *row) for row in LABELS_AND_PREDICTIONS]


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that takes (column names, rows) per table. The first schema column defaults to the row index."""
    dir_counter = count()

    def run_query(query_name, **tables):
        records_by_table = {
            table: [
                {INPUT_SCHEMAS[table].names[0]: i, **dict(zip(columns.split(), row))}
                for i, row in enumerate(rows)
            ]
            for table, (columns, rows) in tables.items()
        }
        return QUERIES[query_name](
            spark, write_inputs(tmp_path / str(next(dir_counter)), **records_by_table)
        )

    return run_query


def test_status_overview_preserves_case_and_breaks_ties_by_code_point(run):
    rows = [
        ("app.monitoring", status)
        for status in ("failed", "Success", "Started", "Started", None)
    ]
    rows += [("app", "Success")]
    result_df = run(
        "dash_status_overview", log_documents=("logger pipeline_status", rows)
    )
    assert_rows(result_df, [("Started", 2, 1), ("Success", 1, 2), ("failed", 1, 3)])


def test_quality_timeline_keeps_top_five_tables_per_day_and_matches_whole_words(run):
    rows = [(END_OF_DAY, table, "a CHECK.") for table in "fedcbaf"] + [
        (at(1), "e", "data-set"),
        (at(1), None, "data"),
    ]
    rows += [(at(1), "a", message) for message in ("data_quality", "metadata", None)]
    expected_first_day = [
        (at(0), table, 2 if table == "f" else 1, rank)
        for rank, table in enumerate("fabcd", 1)
    ]
    result_df = run(
        "dash_quality_timeline", log_documents=("logged_at table_name message", rows)
    )
    assert_rows(result_df, [*expected_first_day, (at(1), "e", 1, 1)])


def test_execution_timeline_counts_message_with_both_keywords_once(run):
    messages = [
        ("b", "Started, completed"),
        ("a", "started"),
        ("b", "restarted"),
        (None, "started"),
    ]
    rows = [(at(0), *message) for message in messages]
    result_df = run(
        "dash_execution_timeline",
        log_documents=("logged_at pipeline_name message", rows),
    )
    assert_rows(result_df, [(at(0), "a", 1, 1), (at(0), "b", 1, 2)])


def test_metrics_are_ranked_by_rounded_mean_of_finite_values(run):
    metrics = [
        ("b", 2 + 1e-10),
        ("a", 1.0),
        ("a", 3.0),
        ("a", INF),
        ("c", 2.5),
        ("d", NAN),
        (None, 9.0),
    ]
    rows = [(at(0), "app.metrics", *metric) for metric in metrics]
    result_df = run(
        "dash_model_metrics",
        log_documents=("logged_at logger metric_name metric_value", rows),
    )
    assert_rows(
        result_df,
        [(at(0), "c", 2.5, 1, 1), (at(0), "a", 2.0, 2, 2), (at(0), "b", 2.0, 1, 3)],
    )


def test_jobs_are_ranked_by_combined_error_and_warning_count(run):
    rows = [
        ("z", "warning"),
        ("z", "WARN"),
        ("z", "error"),
        ("a", "FATAL"),
        (None, "ERROR"),
    ]
    rows += [(job, "ERROR") for job in "abcdefghij"]
    result_df = run("dash_error_table", log_documents=("pipeline_name level", rows))
    expected_tied_jobs = [
        (job, "ERROR", 1, 1, rank) for rank, job in enumerate("abcdefghi", 2)
    ]
    assert_rows(
        result_df,
        [("z", "WARN", 2, 3, 1), ("z", "ERROR", 1, 3, 1), *expected_tied_jobs],
    )


def test_histogram_interval_increases_above_fifty_buckets(run):
    at_limit_df, over_limit_df = (
        run(
            "dash_auto_histogram",
            log_documents=(
                "logged_at",
                [(at(seconds=0.9),), (at(seconds=end_seconds),)],
            ),
        )
        for end_seconds in (49.9, 50)
    )
    assert_rows(at_limit_df, [(at(0), 1, 1), (at(seconds=49), 1, 1)])
    assert_rows(over_limit_df, [(at(0), 5, 1), (at(seconds=50), 5, 1)])


def test_job_status_counts_failures_since_last_success_and_breaks_ties_by_id(run):
    events = [
        ("a", "Failed", 1),
        ("a", "Success", 1),
        ("a", "Failed", 1),
        ("a", "Started", 2),
        ("a", "Failed", 0),
    ]
    rows = [
        ("app.monitoring", job, status, at(day))
        for job, status, day in [*events, *[("b", "Failed", 0)] * 2]
    ]
    result_df = run(
        "job_current_status",
        log_documents=("logger pipeline_name pipeline_status logged_at", rows),
    )
    assert_rows(
        result_df,
        [
            (None, "a", "Started", at(2), at(1), 1),
            (None, "b", "Failed", at(0), None, 2),
        ],
    )


def test_timeout_audit_only_flags_runs_strictly_exceeding_timeout(run):
    calls = [
        (1, "start", "job", "dev", at(0), None),
        (1, "error", "job", "dev", at(seconds=60), None),
        (2, "start", "job", "dev", at(0), 1),
        (2, "success", "job", "dev", at(seconds=60, microseconds=1), None),
        (3, "start", "job", "dev", at(0), 2),
        (4, "start", "other", None, at(0), 1),
        (4, "success", "other", None, at(9), None),
    ]
    jobs = [
        {"settings": {"name": "job", "tasks": [{"timeout_seconds": timeout}]}}
        for timeout in (60, 1)
    ]
    result_df = run(
        "job_timeout_audit",
        monitor_calls=(
            "job_run_id kind subject environment called_at parent_run_id",
            calls,
        ),
        job_listings=(
            "environment body",
            [("dev", "{cut"), ("dev", json.dumps({"jobs": jobs}))],
        ),
    )
    assert_rows(
        result_df, [("dev", "job", 3, 1, 1, 60, 1), (None, "other", 1, 0, 0, None, 0)]
    )


def test_confusion_matrix_classification_report_and_daily_metrics(run):
    inputs = {
        "scored_history": (
            "model_name inference_timestamp species predictions",
            HISTORY,
        )
    }
    expected_matrix = [
        ("setosa", "setosa", 2, 2 / 3),
        ("setosa", "virginica", 1, 1 / 3),
    ]
    expected_matrix += [("versicolor", "setosa", 1, 1.0), ("Setosa", "setosa", 1, 1.0)]
    assert_rows(run("confusion_matrix", **inputs).drop("model_name"), expected_matrix)

    weighted_metrics = (0.3, 0.4, 12 / 35)
    expected_report = [
        ("class", "setosa", 0.5, 2 / 3, 4 / 7, 3),
        *(
            ("class", label, 0, 0, 0, support)
            for label, support in (("Setosa", 1), ("versicolor", 1), ("virginica", 0))
        ),
        ("accuracy", None, None, None, 0.4, 5),
        ("macro_avg", None, 1 / 8, 1 / 6, 1 / 7, 5),
        ("weighted_avg", None, *weighted_metrics, 5),
    ]
    assert_rows(
        run("classification_report", **inputs).drop("model_name"), expected_report
    )
    assert_rows(
        run("daily_model_metrics", **inputs),
        [("m", at(0).date(), 5, 0.4, *weighted_metrics)],
    )


def test_model_resolution_prefers_production_and_falls_back_to_last_three_runs(run):
    artifact_flags = {"staged": "110", "recent": "1100", "stale": "1000"}
    runs = [
        (
            f"{model_name}{day}",
            model_name,
            at(day),
            ["model" if flag == "1" else "Model"],
        )
        for model_name, flags in artifact_flags.items()
        for day, flag in enumerate(flags)
    ]
    changes = [
        ("staged", 1, "Production"),
        ("staged", 2, "Production"),
        ("staged", 2, "Archived"),
    ]
    changes += [("stale", 2, "Production")]
    result_df = run(
        "scoring_model_resolution",
        model_runs=("run_id model_name start_time artifacts", runs),
        stage_changes=(
            "changed_at model_name version stage",
            [(at(9), *change) for change in changes],
        ),
    )
    expected_resolved = [
        ("staged", "stage", 1, "staged0"),
        ("recent", "recent_run", 2, "recent1"),
    ]
    assert_rows(result_df, [*expected_resolved, ("stale", "none", None, None)])


def test_numeric_check_uses_first_occurrence_of_duplicate_column(run):
    # The malformed landing files are synthetic test data.
    header = ",".join([*MEASURES, "species"])
    contents = [
        f"{header}\r\n1,,n/a,1e3,x\r\ntoo,few",
        "petal_width,id,petal_width,sepal_length,id\n1,a,x,.5,b",
        None,
    ]
    result_df = run(
        "landing_schema_check",
        landing_files=("file_format content", [("csv", text) for text in contents]),
    )
    expected = [
        (0, True, True, [], [], ["petal_length"]),
        (
            1,
            False,
            False,
            ["sepal_width", "petal_length", "species"],
            ["id", "id"],
            ["sepal_length"],
        ),
        (2, False, False, header.split(","), [], []),
    ]
    assert_rows(result_df, expected)


def test_feature_shift_is_scaled_by_training_stddev_and_null_for_constant_feature(run):
    training_rows = [
        (length, 2.0, 1.0, 1.0, "setosa") for length in (1.0, 3.0, 5.0, INF, 0.0)
    ]
    scoring_rows = [(at(0), -1.0, 2.0), (END_OF_DAY, 0.0, NAN), (at(1), INF, None)]
    result_df = run(
        "training_scoring_shift",
        measurements=(" ".join([*MEASURES, "species"]), training_rows),
        scoring_samples=("requested_at sepal_length_cm sepal_width_cm", scoring_rows),
    )
    day = at(0).date()
    assert_rows(
        result_df,
        [
            (day, "sepal_length", 2, -0.5, 3.0, 2.0, -1.75),
            (day, "sepal_width", 1, 2.0, 2.0, 0.0, None),
        ],
    )
