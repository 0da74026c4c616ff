"""Training jobs: split the data, then fit, evaluate, track and register models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from petalake.functions.pairs import get_value
from petalake.layers.silver import get_trainable_rows
from petalake.models import forest
from petalake.models.forest import Classifier, ForestParams
from petalake.models.store import (
    MODEL_NAME,
    TRAINED_BY,
    ModelNotFoundError,
    ModelStore,
    new_run_id,
)
from petalake.monitoring.monitor import Monitor
from petalake.operators.checks import run_checks
from petalake.operators.evaluation import (
    SCORES,
    class_report,
    confusion_counts,
    weighted_metrics,
)
from petalake.operators.merge import insert_new
from petalake.operators.split import TEST, TRAIN, stratified_split
from petalake.quality.reporting import report_checks
from petalake.quality.rules import TRAINING_RULES
from petalake.registry.runs import append_statistics, build_run_statistics
from petalake.registry.versions import PRODUCTION
from petalake.schemas import (
    BOOLEAN,
    DOUBLE,
    FLOWER_COLUMNS,
    INT,
    LABEL,
    LONG,
    MEASURES,
    build_schema,
)
from petalake.sources.inputs import create_df_from_records
from petalake.sources.scratch import run_with_snapshot_cleanup, scratch_scope, snapshot
from petalake.sources.warehouse import Warehouse

_PARALLEL_FITS = 4

_COMPARISON_SCHEMA = build_schema(
    max_depth=INT,
    train_rows=LONG,
    test_rows=LONG,
    train_accuracy=DOUBLE,
    accuracy=DOUBLE,
    f1_score=DOUBLE,
    best=BOOLEAN,
)


def prepare_training_input(bronze_df: DataFrame) -> DataFrame:
    """Return the bronze rows that are valid for training, including their key columns."""
    return get_trainable_rows(bronze_df).select(
        "specimen_id", "batch_id", *FLOWER_COLUMNS
    )


@dataclass(frozen=True)
class Trial:
    """A random forest fitted on the training set, with its train and test metrics."""

    params: ForestParams
    classifier: Classifier
    train_rows: int
    test_rows: int
    metrics: Mapping[str, float]
    test_confusion: DataFrame

    def log(
        self,
        store: ModelStore,
        model_name: str,
        input_table: str,
        run_time: datetime,
        save: bool = True,
        run_id: str | None = None,
    ) -> str:
        """Log the trial as a run and return its ID. Row counts and feature importances are logged as metrics."""
        importances = {
            f"importance_{name}": importance
            for name, importance in self.classifier.importances().items()
        }
        metrics = {
            **self.metrics,
            "train_rows": self.train_rows,
            "test_rows": self.test_rows,
            **importances,
        }
        model_to_save = self.classifier if save else None
        return store.log_run(
            model_name,
            input_table,
            run_time,
            asdict(self.params),
            metrics,
            model_to_save,
            run_id,
        )


class HoldOut:
    """A stratified train/test split, materialized once and reused across fits.

    Bins are fitted on the training set only to avoid data leakage. ``params`` sets the split seed and bin count.
    """

    def __init__(
        self,
        rows: DataFrame,
        params: ForestParams = ForestParams(),
        features: Sequence[str] = MEASURES,
        label: str = LABEL,
        test_share: float = 0.2,
    ):
        self.rows = run_with_snapshot_cleanup(
            lambda: snapshot(stratified_split(rows, label, test_share, params.seed))
        ).rows
        self._label = label
        self._binning = forest.fit_quantile_bins(
            self.rows.where(col("split") == TRAIN), features, params.bins
        )
        self._cells = forest.count_cells(self.rows, self._binning, ["split", label])

    def fit(self, params: ForestParams) -> Classifier:
        """Fit a random forest on the training set."""
        return forest.fit_forest_from_counts(
            self._cells.where(col("split") == TRAIN), self._binning, self._label, params
        )

    def trial(self, params: ForestParams) -> Trial:
        """Fit a random forest and evaluate it on the training and test sets."""
        return self._evaluate(params, self.fit(params))

    def trials(self, param_grid: Sequence[ForestParams]) -> list[Trial]:
        """Run one trial per parameter set. Fits run in parallel because each uses only a few cores."""
        with ThreadPoolExecutor(_PARALLEL_FITS) as pool:
            classifiers = list(
                pool.map(
                    inheritable_thread_target(self.rows.sparkSession)(self.fit),
                    param_grid,
                )
            )
        return list(map(self._evaluate, param_grid, classifiers))

    def _evaluate(self, params: ForestParams, classifier: Classifier) -> Trial:
        predictions = classifier.score_cells(self._cells.rows)
        confusion_df = snapshot(
            confusion_counts(
                predictions,
                self._label,
                "predicted_class",
                ["split"],
                forest.WEIGHT_COLUMN,
            )
        ).rows
        metrics_by_split = {
            row.split: row
            for row in weighted_metrics(confusion_df, ["split"]).collect()
        }
        train = metrics_by_split[TRAIN]
        test = metrics_by_split[TEST]
        metrics = {
            "train_accuracy": train.accuracy,
            "test_accuracy": test.accuracy,
            **{name: test[name] for name in SCORES},
        }
        test_confusion = confusion_df.where(col("split") == TEST)
        return Trial(
            params,
            classifier,
            train.sample_count,
            test.sample_count,
            metrics,
            test_confusion,
        )


@scratch_scope()
def train_model(
    warehouse: Warehouse,
    source: str = "silver",
    statistics: str = "model_stats",
    *,
    run_time: datetime,
    model_name: str = MODEL_NAME,
    stage: str = PRODUCTION,
    params: ForestParams = ForestParams(),
    run_id: str | None = None,
    store: ModelStore | None = None,
    monitor: Monitor | None = None,
) -> DataFrame:
    """Train on an 80/20 split of ``source``, release the model to ``stage``, and return its statistics row.

    Validation fails if the input is empty, lacks a column, has missing values or has only one class.
    Per-class test metrics are appended to ``<statistics>_by_class``. Retries with the same ``run_id``
    are idempotent: completed steps are skipped, so nothing is logged, registered or appended twice.
    """
    store = store or ModelStore(warehouse)
    run_id = run_id or new_run_id()
    with (monitor or Monitor(warehouse)).job(
        "model_training", input_table=source, model_name=model_name
    ) as job_run:
        if store.run(run_id).isEmpty():
            source_df = warehouse.read(source)
            report_checks(
                job_run,
                source,
                run_checks(source_df, TRAINING_RULES).collect(),
                strict=True,
            )
            trial = HoldOut(source_df, params).trial(params)
            report = class_report(trial.test_confusion).select(
                lit(run_id).alias("run_id"), "*"
            )
            insert_new(warehouse.table(f"{statistics}_by_class"), report, ["run_id"])
            trial.log(store, model_name, source, run_time, run_id=run_id)
            job_run.report_model_metrics(model_name, trial.metrics)
            job_run.metrics |= {
                "train_rows": trial.train_rows,
                "test_rows": trial.test_rows,
            }
        version = store.release(run_id, run_time, stage)

        run_df = store.run(run_id)
        user = run_df.select(get_value(col("params"), TRAINED_BY)).first()[0]
        row_counts = {
            name: col(name).cast("long") for name in ("train_rows", "test_rows")
        }
        stats_df = build_run_statistics(
            run_df, {name: name for name in ("train_accuracy", *row_counts)}
        ).withColumns(
            {
                "model_version": lit(str(version)),
                "stage": lit(stage),
                TRAINED_BY: lit(user),
                **row_counts,
            }
        )
        return append_statistics(warehouse, stats_df, statistics).where(
            col("run_id") == run_id
        )


def build_version_report(
    warehouse: Warehouse, store: ModelStore, statistics: str = "model_stats"
) -> DataFrame:
    """Report each registered version's stage, metrics and author, with run counts per model and input table."""
    stats_df = warehouse.read(statistics).drop("stage")
    join_keys = ["model_name", "input_table"]
    run_counts = store.runs().groupBy(*join_keys).agg(count("*").alias("run_count"))
    stats_counts = stats_df.groupBy(*join_keys).agg(count("*").alias("stats_rows"))
    versions = store.registry.versions.read().join(
        stats_df, ["model_name", "run_id"], "left"
    )
    report = versions.join(run_counts, join_keys, "left").join(
        stats_counts, join_keys, "left"
    )
    output_cols = (
        "stage",
        "input_table",
        "train_rows",
        "test_rows",
        "accuracy",
        "run_count",
        "stats_rows",
        TRAINED_BY,
    )
    return report.select(
        "model_name", col("version").cast("string").alias("model_version"), *output_cols
    )


@scratch_scope()
def train_final_model(
    store: ModelStore,
    rows: DataFrame,
    input_table: str,
    run_time: datetime,
    model_name: str = MODEL_NAME,
    params: ForestParams = ForestParams(),
) -> str:
    """Fit a final model on the full dataset, log it with its run, and return the run ID."""
    classifier = forest.fit_forest(rows, MEASURES, LABEL, params)
    return store.log_run(
        model_name, input_table, run_time, asdict(params), {}, classifier
    )


def ensure_released(
    store: ModelStore,
    rows: DataFrame,
    input_table: str,
    run_time: datetime,
    params: ForestParams = ForestParams(),
    model_name: str = MODEL_NAME,
) -> None:
    """If no model is available for scoring, train one on all of ``rows`` and release it to Production."""
    try:
        store.find(model_name)
    except ModelNotFoundError:
        store.release(
            train_final_model(store, rows, input_table, run_time, model_name, params),
            run_time,
        )


@scratch_scope()
def compare_depths(
    store: ModelStore,
    rows: DataFrame,
    input_table: str,
    run_time: datetime,
    depths: Sequence[int] = (2, 5, 10),
    model_name: str = MODEL_NAME,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Evaluate each max depth on the same split, log every trial, and release only the best model.

    Models are ranked by test accuracy, with ties broken by the smaller depth.
    """
    param_grid = [replace(params, max_depth=depth) for depth in sorted(set(depths))]
    trials = HoldOut(rows, params).trials(param_grid)
    best_trial = max(trials, key=lambda trial: trial.metrics["test_accuracy"])
    records = []
    for trial in trials:
        run_id = trial.log(
            store, model_name, input_table, run_time, save=trial is best_trial
        )
        if trial is best_trial:
            store.release(run_id, run_time)
        scores = (
            trial.metrics[name]
            for name in ("train_accuracy", "test_accuracy", "f1_score")
        )
        records.append(
            (
                trial.params.max_depth,
                trial.train_rows,
                trial.test_rows,
                *scores,
                trial is best_trial,
            )
        )
    return create_df_from_records(store.spark, records, _COMPARISON_SCHEMA)
