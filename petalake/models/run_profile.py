"""Profile a stored inference run without rescoring it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from petalake.models.results import ResultsStore
from petalake.operators import profile
from petalake.operators.merge import replace_groups
from petalake.operators.quantiles import (
    QUARTILES,
    count_values,
    exact_quantiles,
    unpivot_finite_values,
    rank_values,
)
from petalake.schemas import FEATURES
from petalake.sources.scratch import scratch_scope
from petalake.sources.warehouse import Warehouse

_CLASS_COLUMN = "predicted_class"
_HISTOGRAM_BINS = 15


@scratch_scope()
def profile_run(
    warehouse: Warehouse,
    model_name: str,
    stamp: str,
    results: str = "inference_results",
    cell_size: float = 0.25,
) -> DataFrame:
    """Profile the scored samples of a run, and return one row per feature.

    Writes the feature profiles to ``<results>_features``, the class distribution to ``_classes``, the sepal length
    box plot to ``_box_plot`` and the sepal length vs. width density grid to ``_scatter``, keyed by model and stamp.
    """
    scored_df = (
        ResultsStore(warehouse, results)
        .read_run(model_name, stamp)
        .dropna(subset=_CLASS_COLUMN)
    )
    length_col, width_col = FEATURES[:2]
    profiles = {
        "classes": profile.with_percent_of_total(
            scored_df.groupBy(_CLASS_COLUMN).agg(count("*").alias("sample_count"))
        ),
        "box_plot": profile.box_plot(scored_df, length_col, [_CLASS_COLUMN]),
        "scatter": profile.density_grid(
            scored_df,
            [_CLASS_COLUMN],
            cell_size,
            length_low=length_col,
            width_low=width_col,
        ),
        "features": profile_features(scored_df),
    }
    run_keys = {"model_name": lit(model_name), "run_stamp": lit(stamp)}
    for suffix, df in profiles.items():
        replace_groups(
            warehouse.table(f"{results}_{suffix}"),
            df.withColumns(run_keys),
            list(run_keys),
            precedence=lit(0),
        )
    features_df = warehouse.read(f"{results}_features")
    return features_df.where(
        (col("model_name") == model_name) & (col("run_stamp") == stamp)
    ).drop(*run_keys)


def profile_features(scored_df: DataFrame) -> DataFrame:
    """Compute summary statistics, pairwise correlations, a histogram and per-class statistics for each feature."""
    other_feature = col("feature_b")
    correlations = (
        profile.correlation_matrix(scored_df, FEATURES)
        .groupBy(col("feature_a").alias("feature"))
        .agg(
            *(
                F.max(when(other_feature == name, col("correlation"))).alias(
                    f"corr_{name}"
                )
                for name in FEATURES
            )
        )
    )
    bin_counts = sort_array(collect_list(struct("bin", "value_count")))["value_count"]
    histograms = (
        profile.histogram(scored_df, FEATURES, _HISTOGRAM_BINS)
        .groupBy("feature")
        .agg(bin_counts.alias("histogram"))
    )

    group_cols = ["feature", _CLASS_COLUMN]
    value_count = F.sum("copies")
    by_class = rank_values(
        count_values(
            unpivot_finite_values(scored_df, FEATURES, [_CLASS_COLUMN]), group_cols
        ),
        group_cols,
    ).groupBy(*group_cols)
    mean = F.sum(col("value") * col("copies")) / value_count
    class_stats = by_class.agg(
        value_count.alias("value_count"),
        mean.alias("mean"),
        *exact_quantiles(QUARTILES),
    )
    sorted_stats = sort_array(collect_list(struct(class_stats.columns[1:])))
    class_profiles = class_stats.groupBy("feature").agg(sorted_stats.alias("classes"))

    profiles = (
        profile.describe(scored_df, FEATURES),
        correlations,
        histograms,
        class_profiles,
    )
    defaults = {"histogram": array_repeat(lit(0), _HISTOGRAM_BINS), "classes": array()}
    joined_df = reduce(
        lambda left, right: left.join(right, "feature", "left"), profiles
    )
    return joined_df.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )
