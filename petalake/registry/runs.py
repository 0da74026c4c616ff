"""Training run tracking: parameter and metric logging, run statistics and model discovery."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    desc,
    format_string,
    inline,
    lit,
    max_by,
    struct,
    transform,
)

from petalake.functions.numbers import is_finite
from petalake.functions.pairs import distinct_entries, get_value
from petalake.operators.merge import insert_new
from petalake.operators.ordered import max_before, scan_in_order
from petalake.operators.ranking import get_top_n_rows
from petalake.sources.scratch import snapshot
from petalake.sources.warehouse import Warehouse

MODEL_ARTIFACT = "model"
MODEL_URI = "runs:/%s/model"
FINISHED = "FINISHED"

RUN_ORDER = ("start_time", "run_id")

# Number of most recent runs to search for a model.
RECENT_RUNS = 3

# Maps statistics table columns to their source metric names.
STATISTICS_METRICS = {
    "accuracy": "test_accuracy",
    "precision": "precision",
    "recall": "recall",
    "f1_score": "f1_score",
}


def has_model_artifact() -> Column:
    """Return a non-null boolean column indicating whether a run has the model artifact."""
    return array_contains("artifacts", MODEL_ARTIFACT).eqNullSafe(True)


def model_uri() -> Column:
    """Build the URI of a run's model artifact."""
    return format_string(MODEL_URI, "run_id").alias("model_uri")


def filter_finished_runs(runs_df: DataFrame) -> DataFrame:
    """Return finished runs with a non-null model name."""
    return runs_df.where((col("status") == FINISHED) & col("model_name").isNotNull())


def get_recent_runs(
    runs_df: DataFrame, group_col: str, count: int = RECENT_RUNS
) -> DataFrame:
    """Return the latest ``count`` runs per group, regardless of status, with ``position`` and ``has_model``."""
    projected_df = runs_df.select(
        group_col, *RUN_ORDER, has_model_artifact().alias("has_model")
    )
    return get_top_n_rows(
        projected_df, [desc(name) for name in RUN_ORDER], count, by=[group_col]
    )


def discover_models(runs_df: DataFrame) -> DataFrame:
    """Return the latest run with a model artifact among each experiment's recent runs."""
    candidates_df = get_recent_runs(runs_df, "experiment_id").where("has_model")
    latest_df = candidates_df.groupBy("experiment_id").agg(
        F.min(struct("position", *RUN_ORDER)).alias("run")
    )
    return latest_df.select(
        "experiment_id", "run.run_id", "run.start_time", "run.position"
    ).select("*", model_uri())


def flag_selected_models(models_df: DataFrame) -> DataFrame:
    """Flag the model with the lowest experiment ID as ``first_found`` and the latest one as ``newest_found``."""
    models_snapshot = snapshot(
        models_df,
        first=F.min("experiment_id"),
        newest=max_by("run_id", struct(*RUN_ORDER)),
    )
    return models_snapshot.rows.withColumns(
        {
            "first_found": col("experiment_id")
            == lit(models_snapshot.figures["first"]),
            "newest_found": col("run_id") == lit(models_snapshot.figures["newest"]),
        }
    )


def compute_accuracy_trend(runs_df: DataFrame) -> DataFrame:
    """Compare each finished run's test accuracy with the model's previous run and its best earlier run."""
    accuracy = col("accuracy")
    previous_accuracy = col("previous.accuracy")
    previous_best = col("best_before")
    accuracy_df = filter_finished_runs(runs_df).withColumn(
        "accuracy", get_value(col("metrics"), STATISTICS_METRICS["accuracy"])
    )
    valid_df = accuracy_df.where(is_finite(accuracy)).select(
        "run_id", "model_name", "start_time", accuracy
    )
    scans = {
        "previous": max_before(struct(*RUN_ORDER, accuracy)),
        "best_before": max_before(accuracy),
    }
    return scan_in_order(snapshot(valid_df), ["model_name"], RUN_ORDER, **scans).select(
        *valid_df.columns,
        previous_accuracy.alias("previous_accuracy"),
        (accuracy - previous_accuracy).alias("accuracy_change"),
        previous_best,
        (previous_best.isNull() | (accuracy > previous_best)).alias("new_best"),
    )


def build_run_log(runs_df: DataFrame) -> DataFrame:
    """Explode each run into one row per parameter or metric, with its last value and number of times logged."""

    def build_log_entries(pairs_col: str, kind: str) -> Column:
        def to_log_struct(entry: Column) -> Column:
            text_value, number_value = (
                (entry["value"], None) if kind == "param" else (None, entry["value"])
            )
            return struct(
                lit(kind).alias("kind"),
                entry["name"].alias("name"),
                "experiment_id",
                "run_name",
                lit(text_value).cast("string").alias("text_value"),
                lit(number_value).cast("double").alias("number_value"),
                entry["times"].cast("long").alias("times_logged"),
            )

        return transform(distinct_entries(col(pairs_col)), to_log_struct)

    return runs_df.select(
        "run_id",
        inline(
            concat(
                build_log_entries("params", "param"),
                build_log_entries("metrics", "metric"),
            )
        ),
    )


def log_runs(
    warehouse: Warehouse, runs_df: DataFrame, target: str = "run_log"
) -> DataFrame:
    """Insert entries not already in the run log and return the updated table."""
    table = warehouse.table(target)
    insert_new(table, build_run_log(runs_df), ["run_id", "kind", "name"])
    return table.read()


def build_run_statistics(
    runs_df: DataFrame, extra_metrics: Mapping[str, str] | None = None
) -> DataFrame:
    """Build one statistics row per finished run. ``extra_metrics`` adds columns at the end."""

    def build_metric_columns(metrics: Mapping[str, str]) -> list[Column]:
        return [
            get_value(col("metrics"), metric).alias(name)
            for name, metric in metrics.items()
        ]

    trained_at = col("end_time").alias("training_date")
    return filter_finished_runs(runs_df).select(
        "run_id",
        "model_name",
        trained_at,
        *build_metric_columns(STATISTICS_METRICS),
        "input_table",
        *build_metric_columns(extra_metrics or {}),
    )


def append_statistics(
    warehouse: Warehouse, rows: DataFrame, target: str = "model_stats"
) -> DataFrame:
    """Insert runs not already in the statistics table and return it. New columns are null for existing rows."""
    table = warehouse.table(target)
    insert_new(table, rows, ["run_id"])
    return table.read()
