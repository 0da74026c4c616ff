"""Exact and approximate quantiles.

Spark's exact ``percentile`` holds all of a group's values in one task's memory. The exact implementation
here computes value counts in a single pass, then ranks the distinct values across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile_approx, when

from petalake.functions.numbers import is_finite
from petalake.operators.ordered import Scan, group_sum, scan_summary, sum_before
from petalake.sources.scratch import Snapshot, snapshot

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite value, with ``id_columns``, ``feature`` (the column name) and ``value``."""
    return df.unpivot(list(id_columns), list(columns), "feature", "value").where(
        is_finite(col("value"))
    )


def count_values(values_df: DataFrame, by: Sequence[str]) -> Snapshot:
    """Snapshot the frequency of each ``value`` per group, stored in the ``copies`` column."""
    return snapshot(values_df.groupBy(*by, "value").agg(count("*").alias("copies")))


def rank_values(
    value_counts: Snapshot, by: Sequence[str], **extra_scans: Scan
) -> DataFrame:
    """Add ``below``, the number of smaller values in the group, and ``total``, the group's size."""
    frequency = col("copies")
    return scan_summary(
        value_counts,
        by,
        ["value"],
        below=sum_before(frequency),
        total=group_sum(frequency),
        **extra_scans,
    )


def exact_quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    """Build quantile aggregates over ranked values, interpolating linearly at rank ``probability * (n - 1)``."""

    def build_quantile(probability: float) -> Column:
        rank = probability * (col("total") - 1)
        lower = F.max(when(col("below") <= floor(rank), col("value")))
        upper = F.max(when(col("below") <= ceil(rank), col("value")))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return [
        build_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]


def approximate_quantiles(
    value: Column, probabilities: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Build approximate quantile aggregates that share one mergeable sketch.

    Each result is an input value whose relative rank error is at most ``rank_error``.
    """
    sketch = percentile_approx(
        value, list(probabilities.values()), math.ceil(4 / rank_error)
    )
    return [sketch[index].alias(name) for index, name in enumerate(probabilities)]
