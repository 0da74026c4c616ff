"""Named reports on training features and historical predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from petalake.functions.times import utc_date
from petalake.layers.silver import get_trainable_rows
from petalake.operators import evaluation, profile
from petalake.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    unpivot_finite_values,
)
from petalake.operators.ranking import get_top_n_rows
from petalake.reports import predictions
from petalake.reports.predictions import (
    INFERENCE_RUN_KEYS,
    filter_valid_predictions,
    with_class_name,
)
from petalake.schemas import FEATURES, LABEL, MEASURES
from petalake.sources.inputs import read_input


def _read_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_trainable_rows(read_input(spark, data_dir, "measurements"))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "scored_history")


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each training measure."""
    return profile.describe(_read_training_data(spark, data_dir), MEASURES)


def feature_quartiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles per measure and species with single-pass sketches, for when exact ones are too expensive."""
    grouped = unpivot_finite_values(
        _read_training_data(spark, data_dir), MEASURES, [LABEL]
    ).groupBy(LABEL, "feature")
    return grouped.agg(
        F.count("*").alias("value_count"),
        *approximate_quantiles(col("value"), QUARTILES, rank_error),
    )


def training_scoring_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feature drift of the scoring input relative to the training data."""
    return predictions.compute_daily_drift(
        _read_training_data(spark, data_dir),
        read_input(spark, data_dir, "scoring_samples"),
    )


def scored_feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each scored feature."""
    return profile.describe(_history(spark, data_dir), FEATURES)


def feature_histogram(spark: SparkSession, data_dir: str, bins: int = 15) -> DataFrame:
    """Compute histograms of the scored features using equal-width bins over their combined range."""
    return profile.histogram(_history(spark, data_dir), FEATURES, bins)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the scored features."""
    return profile.correlation_matrix(_history(spark, data_dir), FEATURES)


def boxplot_by_class(
    spark: SparkSession, data_dir: str, feature: str = "sepal_length_cm"
) -> DataFrame:
    """Compute box plot statistics of one feature for each predicted class."""
    return profile.box_plot(
        filter_valid_predictions(_history(spark, data_dir)),
        feature,
        ["predicted_class"],
    )


def scatter_density(
    spark: SparkSession, data_dir: str, cell_size: float = 0.25
) -> DataFrame:
    """Compute a 2D histogram of sepal length and sepal width for each predicted class."""
    axes = {"length_low": "sepal_length_cm", "width_low": "sepal_width_cm"}
    return profile.density_grid(
        filter_valid_predictions(_history(spark, data_dir)),
        ["predicted_class"],
        cell_size,
        **axes,
    )


def predicted_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall predicted class distribution, grouping invalid class indexes under null."""
    counts_df = (
        with_class_name(_history(spark, data_dir)).groupBy("predicted_class").count()
    )
    return profile.with_percent_of_total(
        counts_df.withColumnRenamed("count", "sample_count")
    )


def predicted_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature means per model and predicted class."""
    return profile.group_means(
        filter_valid_predictions(_history(spark, data_dir)),
        FEATURES,
        ["model_name", "predicted_class"],
    )


def inference_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the predicted class distribution for each inference run."""
    return predictions.compute_class_proportions(
        with_class_name(_history(spark, data_dir))
    )


def inference_run_preview(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first ``count`` predictions of each inference run, with class names."""
    preview_df = get_top_n_rows(
        with_class_name(_history(spark, data_dir)),
        ["prediction_id"],
        count,
        by=INFERENCE_RUN_KEYS,
    )
    return preview_df.select(
        "prediction_id", *INFERENCE_RUN_KEYS, "position", *FEATURES, "predicted_class"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, with raw counts and proportions normalized by true species."""
    counts_df = predictions.compute_labeled_confusion(
        _history(spark, data_dir), ["model_name"]
    )
    species_share = col("sample_count") / F.sum("sample_count").over(
        Window.partitionBy("model_name", "label")
    )
    column_renames = {"label": LABEL, "prediction": "predicted_class"}
    return counts_df.withColumn("species_share", species_share).withColumnsRenamed(
        column_renames
    )


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 per model and day from labeled predictions."""
    group_cols = ["model_name", "inference_date"]
    history_df = _history(spark, data_dir).withColumn(
        "inference_date", utc_date(col("inference_timestamp"))
    )
    return evaluation.weighted_metrics(
        predictions.compute_labeled_confusion(history_df, group_cols), group_cols
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    group_cols = ["model_name"]
    return evaluation.class_report(
        predictions.compute_labeled_confusion(_history(spark, data_dir), group_cols),
        group_cols,
    )
