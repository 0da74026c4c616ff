"""Classification metrics, all derived from confusion counts computed in a single pass over the predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, posexplode, struct, when

from petalake.functions.numbers import ratio_or_zero

SCORES = ("precision", "recall", "f1_score")


def confusion_counts(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Compute ``sample_count`` for each observed ``label`` and ``prediction`` pair in each group."""
    grouped = df.groupBy(
        *by, col(label_col).alias("label"), col(prediction_col).alias("prediction")
    )
    return grouped.agg(
        (F.sum(weight_col) if weight_col else F.count("*")).alias("sample_count")
    )


def class_scores(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1, ``support`` and ``hits`` (true positives). Division by zero gives 0."""
    count = col("sample_count")
    is_label = col("role") == 0
    exploded_df = confusion_df.select(
        *by,
        count,
        col("label").eqNullSafe(col("prediction")).alias("is_hit"),
        posexplode(array("label", "prediction")).alias("role", "class_name"),
    )
    support = F.sum(when(is_label, count).otherwise(0))
    predicted_positives = F.sum(when(is_label, 0).otherwise(count))
    true_positives = F.sum(when(is_label & col("is_hit"), count).otherwise(0))
    return exploded_df.groupBy(*by, "class_name").agg(
        ratio_or_zero(true_positives, predicted_positives).alias("precision"),
        ratio_or_zero(true_positives, support).alias("recall"),
        ratio_or_zero(2 * true_positives, support + predicted_positives).alias(
            "f1_score"
        ),
        support.alias("support"),
        true_positives.alias("hits"),
    )


def _accuracy() -> Column:
    return ratio_or_zero(F.sum("hits"), F.sum("support"))


def _weighted_average(score: str) -> Column:
    if score == "recall":
        return _accuracy()
    return ratio_or_zero(F.sum(col(score) * col("support")), F.sum("support"))


def weighted_metrics(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``sample_count``, accuracy, and support-weighted precision, recall and F1 for each group."""
    return (
        class_scores(confusion_df, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("sample_count"),
            _accuracy().alias("accuracy"),
            *(_weighted_average(score).alias(score) for score in SCORES),
        )
    )


def class_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a classification report.

    The report has one row per class, plus ``accuracy`` (in the F1 column), ``macro_avg`` and ``weighted_avg`` rows.
    """

    def build_summary_row(row_type: str, *values: Column) -> Column:
        scores = (
            value.cast("double").alias(score) for score, value in zip(SCORES, values)
        )
        return struct(
            lit(row_type).alias("row_type"), *scores, F.sum("support").alias("support")
        )

    scores_df = class_scores(confusion_df, by)
    summaries = array(
        build_summary_row("accuracy", lit(None), lit(None), _accuracy()),
        build_summary_row("macro_avg", *map(avg, SCORES)),
        build_summary_row("weighted_avg", *map(_weighted_average, SCORES)),
    )
    summary_df = (
        scores_df.groupBy(*by)
        .agg(summaries.alias("summaries"))
        .select(*by, inline("summaries"))
    )
    report_df = scores_df.withColumn("row_type", lit("class")).unionByName(
        summary_df, allowMissingColumns=True
    )
    return report_df.select(*by, "row_type", "class_name", *SCORES, "support")
