"""Inference jobs that score samples with a stored model and save the results keyed by run timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from petalake.models.results import ResultsStore
from petalake.models.store import MODEL_NAME, ModelStore, StoredModel
from petalake.models.synthetic import synthetic_flowers
from petalake.monitoring.monitor import Monitor
from petalake.operators.profile import describe, group_means, with_percent_of_total
from petalake.registry.versions import PRODUCTION
from petalake.schemas import MEASURE_TO_FEATURE, FEATURES
from petalake.sources.scratch import scratch_scope
from petalake.sources.warehouse import Warehouse


def with_model_details(scored: DataFrame, model: StoredModel) -> DataFrame:
    """Add lineage columns identifying the model that made the predictions and how it was resolved."""
    return scored.withColumns(
        {
            "model_name": lit(model.name),
            "model_version": lit(model.version).cast("string"),
            "model_source": lit(model.source),
            "model_uri": lit(model.uri),
        }
    )


def _score_and_save(
    samples: DataFrame,
    store: ModelStore,
    model: StoredModel,
    results_store: ResultsStore,
    run_time: datetime,
) -> DataFrame:
    scored = store.load(model.uri).score(samples, MEASURE_TO_FEATURE)
    return results_store.save_run(
        with_model_details(scored, model), model.name, run_time
    )


@scratch_scope()
def run_inference(
    warehouse: Warehouse,
    source: str = "scoring_samples",
    target: str = "inference_results",
    *,
    run_time: datetime,
    model_name: str = MODEL_NAME,
    version: int | None = None,
    stage: str = PRODUCTION,
    store: ModelStore | None = None,
    monitor: Monitor | None = None,
) -> DataFrame:
    """Score ``source`` with the registered model and return the saved results. A retry overwrites only that run."""
    store = store or ModelStore(warehouse)
    with (monitor or Monitor(warehouse)).job(
        "model_inference", input_table=source, output_table=target
    ) as run:
        model = store.find(model_name, version=version, stage=stage)
        results = _score_and_save(
            warehouse.read(source),
            store,
            model,
            ResultsStore(warehouse, target),
            run_time,
        )
        run.metrics |= {"model_version": model.version, "model_source": model.source}
        return results


@scratch_scope()
def try_on_synthetic_flowers(
    warehouse: Warehouse,
    target: str = "synthetic_results",
    *,
    run_time: datetime,
    run_id: str | None = None,
    sample_count: int = 100,
    seed: int = 42,
    store: ModelStore | None = None,
    monitor: Monitor | None = None,
) -> DataFrame:
    """Score synthetic samples with a run's model, falling back to a recent one, and summarize by predicted class.

    Predictions are written to ``target`` and feature statistics to ``<target>_features``.
    """
    store = store or ModelStore(warehouse)
    with (monitor or Monitor(warehouse)).job(
        "synthetic_inference", sample_count=sample_count, output_table=target
    ):
        samples = synthetic_flowers(warehouse.spark, sample_count, seed)
        results = _score_and_save(
            samples,
            store,
            store.find_by_run(run_id),
            ResultsStore(warehouse, target),
            run_time,
        )
        warehouse.table(f"{target}_features").replace(describe(results, FEATURES))
        class_stats = with_percent_of_total(
            group_means(results, FEATURES, ["predicted_class"])
        )
        return class_stats.select(
            "predicted_class",
            "sample_count",
            "share_pct",
            *(f"avg_{name}" for name in FEATURES),
        )
