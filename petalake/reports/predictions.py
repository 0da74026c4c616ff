"""Reports on stored predictions and input feature drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    lit,
    map_from_arrays,
    struct,
    try_divide,
)

from petalake.functions.numbers import percent_to_one_decimal, sample_stddev
from petalake.functions.times import utc_date
from petalake.operators.evaluation import confusion_counts
from petalake.operators.quantiles import unpivot_finite_values
from petalake.schemas import MEASURE_TO_FEATURE, LABEL, SPECIES

INFERENCE_RUN_KEYS = ("model_name", "inference_timestamp")


def with_class_name(
    scored_df: DataFrame, classes: Sequence[str] = SPECIES
) -> DataFrame:
    """Add ``predicted_class`` from the class index in ``predictions``; null if the index is invalid."""
    return scored_df.withColumn(
        "predicted_class", get(lit(list(classes)), col("predictions"))
    )


def filter_valid_predictions(
    scored_df: DataFrame, classes: Sequence[str] = SPECIES
) -> DataFrame:
    """Keep rows with a valid class index and add the class name."""
    return with_class_name(
        scored_df.where(col("predictions").between(0, len(classes) - 1)), classes
    )


def compute_labeled_confusion(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion matrix counts for valid predictions with a ground-truth label."""
    return confusion_counts(
        filter_valid_predictions(scored_df).where(col(LABEL).isNotNull()),
        LABEL,
        "predicted_class",
        group_cols,
    )


def compute_class_proportions(
    predictions_df: DataFrame, group_cols: Sequence[str] = INFERENCE_RUN_KEYS
) -> DataFrame:
    """Compute the predicted class distribution per run. Each window partition holds only one row per class."""
    counts_df = predictions_df.groupBy(*group_cols, "predicted_class").agg(
        count("*").alias("sample_count")
    )
    totals_df = counts_df.withColumn(
        "run_total", F.sum("sample_count").over(Window.partitionBy(*group_cols))
    )
    return totals_df.withColumn(
        "share_pct", percent_to_one_decimal(col("sample_count"), col("run_total"))
    )


def compute_daily_drift(
    training_df: DataFrame,
    samples_df: DataFrame,
    column_mapping: Mapping[str, str] = MEASURE_TO_FEATURE,
) -> DataFrame:
    """Compute each feature's daily mean shift from the training mean, in training standard deviations.

    ``column_mapping`` maps training column names to scoring sample column names.
    """
    value = col("value")
    requests_df = samples_df.select(
        utc_date(col("requested_at")).alias("request_date"),
        *(
            col(sample_col).alias(training_col)
            for training_col, sample_col in column_mapping.items()
        ),
    )
    daily_stats_df = (
        unpivot_finite_values(requests_df, list(column_mapping), ["request_date"])
        .groupBy("request_date", "feature")
        .agg(count("*").alias("value_count"), avg(value).alias("scoring_mean"))
    )
    moments = (
        struct(avg(name).alias("mean"), sample_stddev(col(name)).alias("std"))
        for name in column_mapping
    )
    baseline = training_df.agg(
        map_from_arrays(lit(list(column_mapping)), array(*moments))
    ).scalar()[col("feature")]
    comparison_df = daily_stats_df.withColumns(
        {"training_mean": baseline["mean"], "training_std": baseline["std"]}
    )
    return comparison_df.withColumn(
        "shift", try_divide(col("scoring_mean") - col("training_mean"), "training_std")
    )
