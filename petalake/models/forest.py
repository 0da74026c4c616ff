"""Spark ML random forest with a capped training set size and deduplicated scoring.

The trees only see binned values, so they cannot distinguish rows in the same cell (combination
of feature bins). Rows are therefore aggregated to counts per cell and label, then expanded
just before fitting so that bootstrap sampling draws individual rows. Scoring runs the forest
once per non-empty cell and joins the predictions back to the input, which gives exact results.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    floor,
    lit,
    log2,
    sequence,
    signum,
    when,
    xxhash64,
)

from petalake.functions.numbers import all_of, is_finite
from petalake.operators.checks import QualityError, require_columns
from petalake.operators.lookup import join_lookup
from petalake.operators.ordered import scan_summary, sum_before
from petalake.operators.quantiles import unpivot_finite_values, rank_values
from petalake.sources.scratch import Snapshot, snapshot
from petalake.sources.storage import Storage

WEIGHT_COLUMN = "row_count"

# A binary forest keeps a reference to the session and cannot be serialized to tasks. An empty class is harmless.
_MIN_DECLARED_CLASSES = 3

_CELL_COLUMN = "_cell"
_ROWS_PER_TASK = 16_000
_MIN_TASKS = 8
_STEPS_PER_DOUBLING = 1024


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters, including the seed for bootstrap and feature sampling.

    Attributes:
        bins: Maximum number of bins per feature; Spark ML's ``maxBins``.
        max_fit_rows: Larger training sets are downsampled to this size by hash-based stratified sampling,
            rounding up per class. Binning, evaluation and scoring always use all rows.
        max_classes: Labels with higher cardinality are rejected, because every tree node stores a count per class.
    """

    trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 1
    seed: int = 42
    bins: int = 32
    max_fit_rows: int = 100_000
    max_classes: int = 10_000


@dataclass(frozen=True)
class Classifier:
    """A fitted Spark ML pipeline with its feature names, ordered labels and example inputs."""

    pipeline: PipelineModel
    features: Sequence[str]
    labels: Sequence[str]
    examples: Sequence[Mapping[str, Any]] = ()

    def score(
        self, df: DataFrame, column_mapping: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add ``predicted_class`` and ``confidence``; both are null if any feature is not finite.

        ``column_mapping`` maps feature names to input columns where they differ. Input with a
        missing feature column is rejected. The results match those of ``pipeline.transform``.
        """
        input_cols = [
            (column_mapping or {}).get(feature, feature) for feature in self.features
        ]
        require_columns(df, input_cols)
        is_valid = all_of(is_finite(col(column)) for column in input_cols)
        value_cols = {
            f"_value_{i}": when(is_valid, col(column)).otherwise(0.0)
            for i, column in enumerate(input_cols)
        }
        bucketizer = self.pipeline.stages[0].copy().setInputCols(list(value_cols))
        binned = _with_cell_id(df.withColumns(value_cols), bucketizer).withColumn(
            _CELL_COLUMN, when(is_valid, col(_CELL_COLUMN))
        )
        feature_aggs = (
            F.min(column).alias(feature)
            for column, feature in zip(value_cols, self.features)
        )
        predictions = self.score_cells(
            binned.where(is_valid).groupBy(_CELL_COLUMN).agg(*feature_aggs)
        )
        lookup = snapshot(
            predictions.select(_CELL_COLUMN, "predicted_class", "confidence")
        )
        return join_lookup(binned, lookup, [_CELL_COLUMN], "left").drop(
            _CELL_COLUMN, *value_cols
        )

    def score_cells(self, cells: DataFrame) -> DataFrame:
        """Score cells in parallel and in sorted order: they are few but costly, and adjacent cells share tree paths."""
        # Use round-robin: a shuffle by cell would be merged with the previous one, then coalesced into a single task.
        repartitioned = cells.repartition(
            cells.sparkSession.sparkContext.defaultParallelism
        ).sortWithinPartitions(_CELL_COLUMN)
        scored = self.pipeline.transform(repartitioned).withColumn(
            "_chances", vector_to_array(col("_probability"))
        )
        argmax_position = array_position("_chances", array_max("_chances")).cast("int")
        return scored.select(
            *cells.columns,
            element_at(lit(list(self.labels)), argmax_position).alias(
                "predicted_class"
            ),
            array_max("_chances").alias("confidence"),
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized Gini importance, weighted by row count and averaged over trees."""
        return dict(
            zip(
                self.features,
                self.pipeline.stages[-1].featureImportances.toArray().tolist(),
            )
        )

    def save(self, spark: SparkSession, model_uri: str) -> None:
        """Save the model to a new location. The signature is written last so a partial write cannot be loaded."""
        self.pipeline.write().save(f"{model_uri}/pipeline")
        signature = {
            "features": list(self.features),
            "labels": list(self.labels),
            "examples": list(self.examples),
        }
        Storage(spark, model_uri).create(
            f"{model_uri}/signature.json", json.dumps(signature)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_uri: str) -> Classifier:
        """Load a model using only the files written by ``save``."""
        storage = Storage(spark, model_uri)
        signature_path = f"{model_uri}/signature.json"
        if not storage.exists(signature_path):
            raise FileNotFoundError(f"No model is saved at {model_uri}")
        return cls(
            PipelineModel.load(f"{model_uri}/pipeline"),
            **json.loads(storage.read_bytes(signature_path)),
        )


def fit_quantile_bins(
    df: DataFrame, features: Sequence[str], bins: int = ForestParams.bins
) -> Bucketizer:
    """Fit approximately equal-frequency bins, with edges midway between adjacent values.

    Values are counted on a fixed logarithmic grid. This bounds the shuffle size like a quantile sketch,
    but is deterministic regardless of row order or cluster configuration.
    """
    grouped = unpivot_finite_values(df, features).groupBy(
        "feature", _log_grid_index(col("value")).alias("step")
    )
    histogram = grouped.agg(
        F.count("*").alias("copies"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    with snapshot(histogram.withColumnRenamed("step", "value")) as counts:
        percentile_rank = (col("below") + col("copies") / 2) / col("total")
        bin_ranges = (
            rank_values(counts, ["feature"])
            .groupBy("feature", floor(bins * percentile_rank))
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .collect()
        )

    def compute_splits(feature: str) -> list[float]:
        sorted_ranges = sorted(
            bin_range for bin_range in bin_ranges if bin_range.feature == feature
        )
        edges = {
            lower.high / 2 + upper.low / 2 for lower, upper in pairwise(sorted_ranges)
        }
        # Bucketizer requires at least two bins, even for a constant feature.
        return [-math.inf, *sorted(edges or {0.0}), math.inf]

    return Bucketizer(
        splitsArray=[compute_splits(feature) for feature in features],
        inputCols=list(features),
        outputCols=[f"_bin_{feature}" for feature in features],
    )


def _log_grid_index(value: Column) -> Column:
    """Map a value to an order-preserving index on a logarithmic grid with steps of about 0.07%."""
    log_magnitude = log2(F.abs(value)) - math.log2(math.ulp(0.0))
    return coalesce(
        signum(value) * floor(log_magnitude * _STEPS_PER_DOUBLING), lit(0.0)
    )


def _with_cell_id(df: DataFrame, bucketizer: Bucketizer) -> DataFrame:
    """Add a cell ID that packs each row's bin indices into a long, or into a string if a long would overflow."""
    bins = [col(name).cast("long") for name in bucketizer.getOutputCols()]
    base = _max_bin_count(bucketizer)
    if base ** len(bins) < 2**63:
        cell_id = reduce(lambda acc, digit: acc * base + digit, bins)
    else:
        cell_id = concat_ws(",", *bins)
    return (
        bucketizer.transform(df)
        .withColumn(_CELL_COLUMN, cell_id)
        .drop(*bucketizer.getOutputCols())
    )


def _max_bin_count(bucketizer: Bucketizer) -> int:
    return max(len(splits) for splits in bucketizer.getSplitsArray()) - 1


def count_cells(
    df: DataFrame, bucketizer: Bucketizer, group_cols: Sequence[str]
) -> Snapshot:
    """Aggregate to one row per cell and group, with representative feature values and a row count."""
    feature_aggs = (
        F.min(feature).alias(feature) for feature in bucketizer.getInputCols()
    )
    return snapshot(
        _with_cell_id(df, bucketizer)
        .groupBy(*group_cols, _CELL_COLUMN)
        .agg(*feature_aggs, F.count("*").alias(WEIGHT_COLUMN))
    )


def expand_cells_to_rows(
    cells: Snapshot, label_col: str, fraction: float, seed: int
) -> DataFrame:
    """Explode cell counts into rows. If ``fraction`` is below 1, sample each class systematically in hash order."""
    count = col(WEIGHT_COLUMN)
    cell_counts = cells.rows
    if fraction < 1:
        hashed = cells.narrowed_to(
            cell_counts.withColumn("_draw", xxhash64(lit(seed), _CELL_COLUMN))
        )
        cell_counts = scan_summary(
            hashed, [label_col], ["_draw", _CELL_COLUMN], _before=sum_before(count)
        )
        count = ceil((col("_before") + count) * fraction) - ceil(
            col("_before") * fraction
        )
    return cell_counts.where(count > 0).withColumn(
        "_copy", explode(sequence(lit(1), count))
    )


def fit_forest_from_counts(
    cells: Snapshot, bucketizer: Bucketizer, label_col: str, params: ForestParams
) -> Classifier:
    """Fit a random forest from the output of ``count_cells``. Labels are indexed in sorted order."""
    features = bucketizer.getInputCols()
    class_counts = dict(
        cells.rows.groupBy(label_col)
        .agg(F.sum(WEIGHT_COLUMN))
        .take(params.max_classes + 1)
    )
    if not 0 < len(class_counts) <= params.max_classes:
        raise QualityError(
            f"Training needs between 1 and max_classes={params.max_classes} values of {label_col}"
        )
    labels = sorted(class_counts)
    total_rows = sum(class_counts.values())

    # Bootstrap weights depend on row position, so fixed partitioning and order keep the fit reproducible on task retry.
    num_partitions = max(
        _MIN_TASKS, min(total_rows, params.max_fit_rows) // _ROWS_PER_TASK
    )
    expanded = expand_cells_to_rows(
        cells, label_col, params.max_fit_rows / total_rows, params.seed
    )
    repartitioned = expanded.repartition(
        num_partitions, _CELL_COLUMN, "_copy"
    ).sortWithinPartitions(_CELL_COLUMN, label_col)
    assembler = VectorAssembler(
        inputCols=bucketizer.getOutputCols(), outputCol="_features"
    )
    class_index = array_position(lit(labels), col(label_col)).cast("double") - 1
    num_classes = max(len(labels), _MIN_DECLARED_CLASSES)
    training_df = assembler.transform(bucketizer.transform(repartitioned)).select(
        # Override Bucketizer's categorical metadata, which would make the trees ignore bin order.
        col("_features").alias(
            "_features", metadata={"ml_attr": {"num_attrs": len(features)}}
        ),
        class_index.alias(
            "_label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
        ),
    )
    forest = RandomForestClassifier(
        featuresCol="_features",
        labelCol="_label",
        probabilityCol="_probability",
        rawPredictionCol="",
        predictionCol="_prediction",
        numTrees=params.trees,
        maxDepth=params.max_depth,
        maxBins=_max_bin_count(bucketizer),
        minInstancesPerNode=params.min_leaf_rows,
        cacheNodeIds=True,
        seed=params.seed,
    ).fit(training_df)
    examples = [
        example.asDict()
        for example in cells.rows.select(*features).orderBy(xxhash64(*features)).take(3)
    ]
    return Classifier(
        PipelineModel([bucketizer, assembler, forest]), features, labels, examples
    )


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    params: ForestParams = ForestParams(),
) -> Classifier:
    """Fit a random forest on ``df``, which must have no missing feature or label values."""
    bucketizer = fit_quantile_bins(df, features, params.bins)
    with count_cells(df, bucketizer, [label_col]) as cells:
        return fit_forest_from_counts(cells, bucketizer, label_col, params)
