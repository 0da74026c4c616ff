"""Tests for model training, persistence and scoring. Accuracy is compared with a nearest-centroid baseline."""

import math
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from petalake.layers.sql import TRAINING_ROWS
from petalake.models import backtest, queries
from petalake.models.forest import (
    ForestParams,
    count_cells,
    fit_forest,
    fit_quantile_bins,
    expand_cells_to_rows,
)
from petalake.models.inference import run_inference
from petalake.models.results import ResultsStore
from petalake.models.store import MODEL_NAME, ModelNotFoundError, ModelStore
from petalake.models.training import (
    HoldOut,
    train_model,
    prepare_training_input,
    build_version_report,
)
from petalake.operators.checks import QualityError
from petalake.registry.runs import build_run_log
from petalake.schemas import MEASURE_TO_FEATURE, FEATURES, FLOWER, LABEL, MEASURES
from petalake.session import configured
from petalake.sources.inputs import read_input
from tests.odd_tables import TYPICAL_MEASURES
from tests.support import (
    NAN,
    at,
    collect_events,
    frame,
    rows_of,
    collect_sql_rows,
    collect_values,
)

# A small forest is enough for integration tests. The full-size forest is tested on the sample tables.
SMALL_FOREST = ForestParams(trees=10, max_depth=6)


class NearestCentroidClassifier:
    """Baseline that predicts by nearest centroid among the three most frequent training species."""

    def __init__(self, data_dir):
        rows = collect_sql_rows(
            f"SELECT species, {', '.join(MEASURES)} FROM ({TRAINING_ROWS})", data_dir
        )
        self.species = [row[0] for row in rows]
        self.measures = [row[1:] for row in rows]
        top_species = [name for name, _ in Counter(self.species).most_common(3)]
        self.means = {
            name: np.mean([row[1:] for row in rows if row[0] == name], axis=0)
            for name in top_species
        }

    def agreement(self, samples, labels):
        predictions = [
            min(self.means, key=lambda name: math.dist(sample, self.means[name]))
            for sample in samples
        ]
        return np.mean(
            [
                predicted == label
                for predicted, label in zip(predictions, labels, strict=True)
            ]
        )


def has_finite_features(features):
    return all(value is not None and math.isfinite(value) for value in features)


@pytest.fixture(scope="module")
def baseline(sample_dir):
    return NearestCentroidClassifier(sample_dir)


@pytest.fixture(scope="module")
def odd_rows(spark, awkward_dir):
    return prepare_training_input(read_input(spark, awkward_dir, "measurements"))


@pytest.fixture(scope="module")
def classifier(odd_rows):
    return fit_forest(odd_rows, MEASURES, LABEL, SMALL_FOREST)


def test_quantile_bins_are_balanced_for_continuous_values(spark):
    values = [
        *np.random.default_rng(8).normal(1, 2, 8000).tolist(),
        0.0,
        5e-324,
        -1e308,
        1e308,
    ]
    (edges,) = fit_quantile_bins(
        frame(spark, "x double", zip([*values, NAN, None])), ["x"], bins=8
    ).getSplitsArray()
    assert np.histogram(values, edges)[0] == pytest.approx([1000] * 8, rel=0.02)


def test_per_cell_scoring_matches_per_row_scoring(classifier, odd_rows):
    comparison_df = classifier.pipeline.transform(classifier.score(odd_rows))
    predictions = rows_of(
        comparison_df.select(
            "predicted_class", "confidence", vector_to_array(col("_probability"))
        )
    )
    assert len(predictions) == odd_rows.count()
    for predicted, confidence, probabilities in predictions:
        assert (predicted, confidence) == (
            classifier.labels[np.argmax(probabilities)],
            max(probabilities),
        )


def test_cell_scoring_uses_default_parallelism(spark, classifier, odd_rows):
    cells = odd_rows.groupBy(col("specimen_id").alias("_cell")).agg(
        *(F.min(name).alias(name) for name in MEASURES)
    )
    partition_ids = classifier.score_cells(cells).select(
        spark_partition_id().alias("task")
    )
    assert (
        len(set(collect_values(partition_ids, "task")))
        == spark.sparkContext.defaultParallelism
    )


def test_fit_is_independent_of_row_order_and_partitioning(spark, classifier, odd_rows):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        refitted_model = fit_forest(
            odd_rows.repartition(5), MEASURES, LABEL, SMALL_FOREST
        )
    assert refitted_model.importances() == pytest.approx(
        classifier.importances(), rel=1e-12
    )


def test_forest_handles_more_features_than_fit_in_one_integer_key(spark):
    features = [f"x{i}" for i in range(14)]
    feature_matrix = np.random.default_rng(9).uniform(-1, 1, (400, len(features)))
    schema = ", ".join(f"{name} double" for name in features) + ", side string"
    records = [
        (*values, "left" if values[-1] < 0 else "right")
        for values in feature_matrix.tolist()
    ]
    model = fit_forest(
        frame(spark, schema, records[:300]), features, "side", SMALL_FOREST
    )
    holdout_predictions = rows_of(
        model.score(frame(spark, schema, records[300:])), "side", "predicted_class"
    )
    assert (
        np.mean([label == predicted for label, predicted in holdout_predictions]) > 0.9
    )


def test_duplicated_separable_points_are_predicted_with_full_confidence(spark):
    points_df = frame(
        spark,
        FLOWER,
        [(*measures, name) for name, measures in TYPICAL_MEASURES.items()],
    )
    duplicated_df = points_df.withColumn("copy", explode(sequence(lit(1), lit(10_000))))
    model = fit_forest(
        duplicated_df, MEASURES, LABEL, replace(SMALL_FOREST, max_fit_rows=3000)
    )
    assert rows_of(model.score(points_df), "predicted_class", "confidence") == [
        (name, 1.0) for name in sorted(TYPICAL_MEASURES)
    ]
    with pytest.raises(QualityError, match="max_classes=2"):
        fit_forest(points_df, MEASURES, LABEL, ForestParams(max_classes=2))


@pytest.mark.parametrize(("share", "sizes"), [(2.0, [1, 99, 900]), (0.1, [1, 10, 90])])
def test_downsampling_is_stratified_by_class(spark, share, sizes):
    label_expr = "if(id = 0, 'rare', if(id < 100, 'few', 'many')) AS label"
    df = spark.range(1000).selectExpr("double(id % 7) AS x", label_expr)
    cells = count_cells(df, fit_quantile_bins(df, ["x"]), ["label"])
    assert (
        collect_values(
            expand_cells_to_rows(cells, "label", share, seed=1)
            .groupBy("label")
            .count(),
            "count",
        )
        == sizes
    )


def test_scoring_rejects_missing_feature_column(spark, classifier, awkward_dir):
    samples_df = read_input(spark, awkward_dir, "scoring_samples").drop(
        "petal_width_cm"
    )
    with pytest.raises(QualityError, match="petal_width_cm"):
        classifier.score(samples_df, MEASURE_TO_FEATURE)


def test_holdout_rows_do_not_leak_into_training(spark):
    """A deep forest overfits random labels, so test accuracy stays near chance unless holdout rows leak."""
    rng = np.random.default_rng(6)
    noise = [(*rng.uniform(1, 9, 4).tolist(), str(rng.integers(2))) for _ in range(500)]
    trial = HoldOut(frame(spark, FLOWER, noise)).trial(
        ForestParams(trees=20, max_depth=14)
    )
    assert trial.metrics["train_accuracy"] > 0.9
    assert trial.metrics["test_accuracy"] < 0.65


def test_full_size_forest_is_accurate_tracked_and_registered(
    spark, warehouse, sample_dir, baseline
):
    (row,) = queries.train_and_register(spark, sample_dir, warehouse.root).collect()
    total_rows = len(baseline.species)
    assert (row.model_version, row.stage, row.input_table) == (
        "1",
        "Production",
        "measurements",
    )
    assert (row.train_rows + row.test_rows, row.test_rows) == (
        total_rows,
        math.ceil(total_rows / 5),
    )
    assert (
        row.recall
        == row.accuracy
        >= baseline.agreement(baseline.measures, baseline.species) - 0.05
    )

    store = ModelStore(warehouse)
    run_log = rows_of(build_run_log(store.runs()), "name", "text_value", "number_value")
    logged_values = {name: values for name, *values in run_log}
    assert (logged_values["trees"], logged_values["max_depth"]) == (
        ["100", None],
        ["10", None],
    )
    assert logged_values["test_accuracy"] == [None, row.accuracy]
    saved_model = store.load(store.find(MODEL_NAME).uri)
    assert (saved_model.features, len(saved_model.examples)) == (list(MEASURES), 3)
    class_stats = warehouse.read("model_stats_by_class").where("row_type = 'class'")
    assert sum(collect_values(class_stats, "support")) == row.test_rows
    assert [kind for kind, _ in collect_events(warehouse)] == [
        "start",
        "quality",
        "model_metrics",
        "success",
    ]


@pytest.mark.parametrize(
    ("records", "dropped", "failed_check"),
    [
        ([], "nothing", "not_empty"),
        ([(*TYPICAL_MEASURES["setosa"], "setosa")] * 2, "nothing", "enough_classes"),
        (
            [
                (*TYPICAL_MEASURES["setosa"], "setosa"),
                (NAN, 1.0, 1.0, 1.0, "virginica"),
            ],
            "nothing",
            "no_missing",
        ),
        (
            [(*measures, name) for name, measures in TYPICAL_MEASURES.items()],
            "petal_width",
            "required_columns",
        ),
    ],
)
def test_invalid_input_is_rejected_before_training(
    spark, warehouse, records, dropped, failed_check
):
    warehouse.inputs["silver"] = frame(spark, FLOWER, records).drop(dropped)
    with pytest.raises(QualityError, match=failed_check):
        train_model(warehouse, run_time=at(0))
    assert warehouse.table_names() == []


def test_training_retry_after_registration_is_idempotent(spark, warehouse, odd_rows):
    warehouse.inputs["field"] = odd_rows
    options = {
        "run_time": at(0),
        "model_name": "own",
        "stage": "Staging",
        "params": SMALL_FOREST,
        "run_id": "r1",
    }
    with patch(
        "petalake.models.training.append_statistics", side_effect=OSError
    ), pytest.raises(OSError):
        train_model(warehouse, "field", **options)
    for _ in range(2):
        train_model(warehouse, "field", **options)
    report = build_version_report(warehouse, ModelStore(warehouse)).drop(
        "train_rows", "test_rows", "accuracy"
    )
    assert rows_of(report) == [
        ("own", "1", "Staging", "field", 1, 1, spark.sparkContext.sparkUser())
    ]


def test_backtest_counts_improvements_and_regressions(spark, warehouse, awkward_dir):
    label_rows = [
        ("a", "a", "a"),
        ("a", "b", "a"),
        ("a", None, "a"),
        ("a", "a", "b"),
        ("c", "a", "b"),
        (None, None, "a"),
    ]
    schema = "model_name string, model_version string, species string, old_class string, new_class string"
    example_comparison_df = backtest.compare_with_previous_versions(
        frame(spark, schema, [("m", None, *row) for row in label_rows])
    )
    assert rows_of(example_comparison_df) == [("m", None, 6, 5, 5, 2, 3, 2, 1)]

    backtest_df = queries.model_backtest(
        spark, awkward_dir, warehouse.root, params=SMALL_FOREST
    )
    history = collect_sql_rows(
        f"SELECT prediction_id, {', '.join(FEATURES)} FROM scored_history", awkward_dir
    )
    valid_ids = [row[0] for row in history if has_finite_features(row[1:])]
    assert (
        collect_values(warehouse.read("backtest_predictions"), "prediction_id")
        == valid_ids
    )
    assert sum(collect_values(backtest_df, "rescored_count")) == len(valid_ids)


def test_predictions_cover_train_and_test_splits(spark, sample_dir, baseline):
    predictions = queries.holdout_predictions(spark, sample_dir, SMALL_FOREST)
    rows = rows_of(
        predictions, "split", "species", "predicted_class", "confidence", *MEASURES
    )
    assert sorted(row[4:] for row in rows) == sorted(baseline.measures)
    assert all(0 < row[3] <= 1 for row in rows)
    for split in ("train", "test"):
        split_rows = [row for row in rows if row[0] == split]
        min_accuracy = (
            baseline.agreement(
                [row[4:] for row in split_rows], [row[1] for row in split_rows]
            )
            - 0.05
        )
        assert np.mean([row[1] == row[2] for row in split_rows]) >= min_accuracy


def test_petal_features_dominate_feature_importance(spark, warehouse, sample_dir):
    ranking = queries.feature_importance(
        spark, sample_dir, warehouse.root, params=SMALL_FOREST
    )
    importances = {
        name: importance
        for _, name, importance in rows_of(
            ranking, "importance_rank", "feature", "importance"
        )
    }
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["petal_length"] + importances["petal_width"] > 0.6
    logged_values = dict(
        rows_of(build_run_log(ModelStore(warehouse).runs()), "name", "number_value")
    )
    assert logged_values["importance_sepal_width"] == importances["sepal_width"] < 0.15


def test_depth_comparison_tracks_all_runs_and_registers_only_best(
    spark, warehouse, awkward_dir
):
    comparison_df = queries.forest_depth_comparison(
        spark, awkward_dir, warehouse.root, (4, 0), params=SMALL_FOREST
    )
    assert rows_of(comparison_df, "max_depth", "best") == [(0, False), (4, True)]
    store = ModelStore(warehouse)
    run_id_by_depth = dict(
        rows_of(
            build_run_log(store.runs()).where("name = 'max_depth'"),
            "text_value",
            "run_id",
        )
    )
    assert list(run_id_by_depth) == ["0", "4"]
    assert collect_values(store.registry.versions.read(), "run_id") == [
        run_id_by_depth["4"]
    ]


def test_reloaded_model_produces_same_predictions(spark, awkward_dir):
    comparison_df = queries.model_save_reload(spark, awkward_dir, params=SMALL_FOREST)
    samples = collect_sql_rows(
        f"SELECT sample_id, {', '.join(FEATURES)} FROM scoring_samples", awkward_dir
    )
    assert rows_of(comparison_df, "sample_id", "same") == [
        (row[0], True) for row in samples if has_finite_features(row[1:])
    ]


def test_batch_inference_scores_each_valid_sample_once(
    spark, warehouse, sample_dir, baseline
):
    results = queries.batch_inference(
        spark, sample_dir, warehouse.root, at(0), SMALL_FOREST
    )
    rows = rows_of(results, "sample_id", "predicted_class", *FEATURES)
    assert [row[:1] for row in rows] == collect_sql_rows(
        "SELECT sample_id FROM scoring_samples", sample_dir
    )
    assert all((row[1] is not None) == has_finite_features(row[2:]) for row in rows)
    scored_rows = [row for row in rows if row[1] is not None]
    assert (
        baseline.agreement(
            [row[2:] for row in scored_rows], [row[1] for row in scored_rows]
        )
        >= 0.85
    )

    warehouse.inputs["scoring_samples"] = read_input(
        spark, sample_dir, "scoring_samples"
    )
    rerun_df = run_inference(warehouse, run_time=at(0))
    assert set(rows_of(rerun_df, "model_version", "model_source", "run_stamp")) == {
        ("1", "stage", "20250301_000000")
    }
    assert warehouse.read("inference_results").count() == len(rows)


def test_stored_run_profile_matches_numpy(spark, warehouse, sample_dir):
    results = queries.batch_inference(
        spark, sample_dir, warehouse.root, at(0), SMALL_FOREST
    )
    scored_pdf = results.dropna(subset="predicted_class").toPandas()
    with patch("petalake.models.forest.Classifier.score", side_effect=AssertionError):
        profile = queries.inference_run_profile(
            spark, sample_dir, warehouse.root, at(0)
        ).collect()
    min_value = scored_pdf[list(FEATURES)].min(axis=None)
    max_value = scored_pdf[list(FEATURES)].max(axis=None)
    assert sorted(row.feature for row in profile) == sorted(FEATURES)
    for row in profile:
        values = scored_pdf[row.feature]
        percentiles = np.percentile(values, [0, 25, 50, 75, 100])
        correlations = [
            np.corrcoef(values, scored_pdf[feature])[0, 1] for feature in FEATURES
        ]
        assert row[1:-2] == pytest.approx(
            (len(values), values.mean(), values.std(), *percentiles, *correlations)
        )
        bins = np.minimum(
            np.floor(15 * (values - min_value) / (max_value - min_value)), 14
        ).astype(int)
        assert row.histogram == np.bincount(bins, minlength=15).tolist()
        for class_stats, (name, class_values) in zip(
            row.classes, values.groupby(scored_pdf["predicted_class"]), strict=True
        ):
            assert tuple(class_stats) == pytest.approx(
                (
                    name,
                    len(class_values),
                    class_values.mean(),
                    *np.percentile(class_values, [25, 50, 75]),
                )
            )
    for table, column in (
        ("classes", "sample_count"),
        ("box_plot", "value_count"),
        ("scatter", "sample_count"),
    ):
        assert sum(
            collect_values(warehouse.read(f"inference_results_{table}"), column)
        ) == len(scored_pdf)


def test_synthetic_samples_are_scored_saved_and_profiled(spark, warehouse, sample_dir):
    report = queries.synthetic_inference_report(
        spark, sample_dir, warehouse.root, params=SMALL_FOREST
    )
    class_stats = sorted(rows_of(report), key=lambda row: sum(row[3:]))
    assert [row[0] for row in class_stats] == ["setosa", "versicolor", "virginica"]
    assert (
        sum(row[1] for row in class_stats) == sum(row[2] for row in class_stats) == 100
    )
    saved_rows = rows_of(
        warehouse.read("synthetic_results"), "sample_id", "model_source"
    )
    assert saved_rows == [(sample_id, "named_run") for sample_id in range(100)]
    assert (
        collect_values(warehouse.read("synthetic_results_features"), "value_count")
        == [100] * 4
    )


def test_model_is_resolved_by_version_stage_or_latest_run(warehouse, classifier):
    store = ModelStore(warehouse)
    with pytest.raises(ModelNotFoundError):
        store.find(MODEL_NAME)
    with pytest.raises(ModelNotFoundError):
        store.find_by_run("unknown")
    older_run_id, newer_run_id = (
        store.log_run(MODEL_NAME, "silver", at(day), {}, {}, classifier)
        for day in (0, 1)
    )
    assert store.release(older_run_id, at(2), "Staging") == 1
    model_refs = (
        store.find(MODEL_NAME, version=1),
        store.find(MODEL_NAME, stage="Staging"),
        store.find(MODEL_NAME),
    )
    assert [(ref.run_id, ref.source) for ref in model_refs] == [
        (older_run_id, "version"),
        (older_run_id, "stage"),
        (newer_run_id, "recent_run"),
    ]
    assert store.find_by_run("unknown").run_id == newer_run_id
    assert store.find(MODEL_NAME, version=2).source == "recent_run"


def test_save_run_overwrites_only_older_run_with_same_model_and_run_stamp(
    spark, warehouse
):
    store = ResultsStore(warehouse)
    runs = [
        ("forest", at(0)),
        ("Forest", at(0)),
        ("forest", at(0, seconds=1)),
        ("forest", at(0, seconds=0.5)),
    ]
    for run_index, (model_name, run_time) in enumerate(
        [*runs, ("forest", at(0, seconds=0.2))]
    ):
        store.save_run(frame(spark, "number int", [(run_index,)]), model_name, run_time)
    assert collect_values(store.table.read(), "number") == [1, 2, 3]
