"""Named queries for train/test splitting, training, model persistence and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from petalake.functions.numbers import all_of, is_finite
from petalake.functions.times import utc_date
from petalake.models import backtest, inference, training
from petalake.models.foreign import (
    BUNDLED_MODEL,
    MAX_MODEL_BYTES,
    score_with_model_file,
)
from petalake.models.forest import Classifier, ForestParams, fit_forest
from petalake.models.results import ResultsStore, run_stamp
from petalake.models.run_profile import profile_run
from petalake.models.store import MODEL_NAME, ModelStore
from petalake.models.synthetic import synthetic_flowers
from petalake.operators import split
from petalake.registry.versions import PRODUCTION
from petalake.schemas import (
    DOUBLE,
    MEASURE_TO_FEATURE,
    FEATURES,
    INT,
    LABEL,
    MEASURES,
    STRING,
    build_schema,
)
from petalake.settings import DEFAULT_RUN_TIME
from petalake.sources.inputs import (
    create_df_from_records,
    read_input,
    read_input_as_stored,
)
from petalake.sources.warehouse import Warehouse

_IMPORTANCE_SCHEMA = build_schema(
    feature=STRING, importance=DOUBLE, importance_rank=INT
)


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.prepare_training_input(read_input(spark, data_dir, "measurements"))


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Create a reproducible train/test split that preserves class proportions."""
    return split.stratified_split(
        _read_training_rows(spark, data_dir), LABEL, test_share, seed
    )


def train_and_register(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stage: str = PRODUCTION,
    run_time: datetime = DEFAULT_RUN_TIME,
    params: ForestParams = ForestParams(),
    model_name: str = MODEL_NAME,
    input_table: str = "measurements",
    run_id: str | None = None,
) -> DataFrame:
    """Train and evaluate the classifier, track the run, register the model in ``stage``, and append its statistics.

    A non-default ``input_table`` is read from the warehouse or Spark catalog. Pass a ``run_id`` for idempotent retries.
    """
    inputs = (
        {input_table: _read_training_rows(spark, data_dir)}
        if input_table == "measurements"
        else {}
    )
    options = {
        "model_name": model_name,
        "stage": stage,
        "params": params,
        "run_id": run_id,
    }
    statistics = training.train_model(
        Warehouse(spark, output, inputs), input_table, run_time=run_time, **options
    )
    metadata_cols = (
        "model_name",
        "model_version",
        "stage",
        "training_date",
        "input_table",
        "train_rows",
        "test_rows",
    )
    return statistics.select(
        *metadata_cols, "train_accuracy", "accuracy", "precision", "recall", "f1_score"
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, params: ForestParams = ForestParams()
) -> DataFrame:
    """Return predictions for all training and test rows, for error analysis."""
    holdout = training.HoldOut(_read_training_rows(spark, data_dir), params)
    return holdout.fit(params).score(holdout.rows.drop("batch_id"))


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Rank features by importance and log the importances with the training run."""
    trial = training.HoldOut(_read_training_rows(spark, data_dir), params).trial(params)
    trial.log(
        ModelStore(Warehouse(spark, output)),
        MODEL_NAME,
        "measurements",
        run_time,
        save=False,
    )
    ranked = sorted(
        trial.classifier.importances().items(), key=lambda item: (-item[1], item[0])
    )
    return create_df_from_records(
        spark,
        ((*item, rank) for rank, item in enumerate(ranked, start=1)),
        _IMPORTANCE_SCHEMA,
    )


def forest_depth_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    depths: Sequence[int] = (2, 5, 10),
    run_time: datetime = DEFAULT_RUN_TIME,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Compare forests of different depths on the same split and register only the best model."""
    store = ModelStore(Warehouse(spark, output))
    training_df = _read_training_rows(spark, data_dir)
    return training.compare_depths(
        store, training_df, "measurements", run_time, depths, params=params
    )


def model_save_reload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Compare a model's predictions before and after a save/load round trip."""
    fitted = fit_forest(_read_training_rows(spark, data_dir), MEASURES, LABEL, params)
    model_uri = Warehouse(spark, output).new_location("saved_models")
    fitted.save(spark, model_uri)
    scored = read_input_as_stored(spark, data_dir, "scoring_samples")
    for suffix, classifier in (
        ("before", fitted),
        ("after", Classifier.load(spark, model_uri)),
    ):
        renames = {
            "predicted_class": f"class_{suffix}",
            "confidence": f"confidence_{suffix}",
        }
        scored = classifier.score(scored, MEASURE_TO_FEATURE).withColumnsRenamed(
            renames
        )
    same_confidence = F.abs(col("confidence_before") - col("confidence_after")) <= 1e-9
    return scored.where(all_of(is_finite(col(feature)) for feature in FEATURES)).select(
        "sample_id",
        "class_before",
        "confidence_before",
        "class_after",
        "confidence_after",
        ((col("class_before") == col("class_after")) & same_confidence).alias("same"),
    )


def batch_inference(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    params: ForestParams = ForestParams(),
    model_name: str = MODEL_NAME,
    input_table: str = "scoring_samples",
) -> DataFrame:
    """Score all samples with the Production model, training one first if the warehouse has none.

    A non-default ``input_table`` is read from the warehouse or Spark catalog.
    """
    is_default_input = input_table == "scoring_samples"
    inputs = (
        {input_table: read_input_as_stored(spark, data_dir, input_table)}
        if is_default_input
        else {}
    )
    warehouse = Warehouse(spark, output, inputs)
    training_df = _read_training_rows(spark, data_dir)
    training.ensure_released(
        ModelStore(warehouse), training_df, "measurements", run_time, params, model_name
    )
    metadata_cols = ("inference_timestamp", "model_name", "model_version", "model_uri")
    results = inference.run_inference(
        warehouse, input_table, run_time=run_time, model_name=model_name
    )
    return results.select(
        "sample_id", *FEATURES, "predicted_class", "confidence", *metadata_cols
    )


def inference_run_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    params: ForestParams = ForestParams(),
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Profile the inference run at ``run_time``, running it first if its results are not in the warehouse."""
    warehouse = Warehouse(spark, output)
    results_store = ResultsStore(warehouse)
    run_timestamp = run_stamp(run_time)
    if (
        not results_store.table.exists()
        or results_store.read_run(model_name, run_timestamp).isEmpty()
    ):
        batch_inference(spark, data_dir, warehouse.root, run_time, params, model_name)
    return profile_run(warehouse, model_name, run_timestamp)


def model_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Rescore the prediction history with a new model and compare it with each previous version."""
    warehouse = Warehouse(spark, output)
    store = ModelStore(warehouse)
    run_id = training.train_final_model(
        store,
        _read_training_rows(spark, data_dir),
        "measurements",
        run_time,
        params=params,
    )
    classifier = store.load(store.find_by_run(run_id).uri)
    rescored = backtest.rescore(
        read_input(spark, data_dir, "scored_history"), classifier
    )
    return backtest.compare_with_previous_versions(
        warehouse.publish("backtest_predictions", rescored)
    )


def synthetic_inference_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sample_count: int = 100,
    run_time: datetime = DEFAULT_RUN_TIME,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Train and save a model, score synthetic samples, and summarize the results by predicted class."""
    warehouse = Warehouse(spark, output)
    training_df = _read_training_rows(spark, data_dir)
    run_id = training.train_final_model(
        ModelStore(warehouse), training_df, "measurements", run_time, params=params
    )
    return inference.try_on_synthetic_flowers(
        warehouse, run_time=run_time, run_id=run_id, sample_count=sample_count
    )


def synthetic_samples(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate reproducible synthetic samples with the same row count as the real scoring input."""
    return synthetic_flowers(
        spark, read_input(spark, data_dir, "scoring_samples").count(), seed
    )


def foreign_model_scoring(
    spark: SparkSession,
    data_dir: str,
    model_file: str = BUNDLED_MODEL,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> DataFrame:
    """Score all samples with the externally trained model in ``model_file``."""
    samples = read_input(spark, data_dir, "scoring_samples")
    scored = score_with_model_file(samples, model_file, max_model_bytes=max_model_bytes)
    return scored.select("sample_id", "predictions", "predicted_class", "confidence")


def inference_results_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill historical runs by run timestamp, rewrite the latest (still open) day, and summarize the stored runs."""
    history = read_input(spark, data_dir, "scored_history")
    results_store = ResultsStore(Warehouse(spark, output), "run_results")
    results_store.save(history)
    inference_date = utc_date(col("inference_timestamp"))
    latest_date = history.agg(F.max(inference_date)).first()[0]
    results_store.save(history.where(inference_date == lit(latest_date)))
    return results_store.run_summaries("predictions")
