"""Backtest a new model on the samples scored by previous models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from petalake.models.forest import Classifier
from petalake.reports.predictions import with_class_name
from petalake.schemas import MEASURE_TO_FEATURE, LABEL

_OLD_MODEL_KEY = ("model_name", "model_version")


def rescore(history: DataFrame, classifier: Classifier) -> DataFrame:
    """Return ``old_class`` and ``new_class`` for each historical prediction with finite features."""
    previous = with_class_name(history).withColumnRenamed(
        "predicted_class", "old_class"
    )
    rescored = classifier.score(previous, MEASURE_TO_FEATURE).withColumnRenamed(
        "predicted_class", "new_class"
    )
    return rescored.dropna(subset="new_class").select(
        "prediction_id", *_OLD_MODEL_KEY, LABEL, "old_class", "new_class"
    )


def compare_with_previous_versions(rescored: DataFrame) -> DataFrame:
    """Count changed predictions per previous model version, plus improvements and regressions on labelled rows."""
    has_label = col(LABEL).isNotNull()
    old_correct, new_correct = (
        has_label & col(name).eqNullSafe(col(LABEL))
        for name in ("old_class", "new_class")
    )
    return rescored.groupBy(*_OLD_MODEL_KEY).agg(
        count("*").alias("rescored_count"),
        count_if(~col("new_class").eqNullSafe(col("old_class"))).alias("changed_count"),
        count_if(has_label).alias("labelled_count"),
        count_if(old_correct).alias("old_right"),
        count_if(new_correct).alias("new_right"),
        count_if(new_correct & ~old_correct).alias("gained"),
        count_if(old_correct & ~new_correct).alias("lost"),
    )
