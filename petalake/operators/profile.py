"""Data profiling statistics for summaries, histograms, box plots and heat maps."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    covar_pop,
    explode,
    floor,
    greatest,
    inline,
    isnan,
    least,
    lit,
    sequence,
    sqrt,
    stack,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from petalake.functions.numbers import (
    all_of,
    finite_or_null,
    is_finite,
    nan_to_null,
    percent_to_one_decimal,
)
from petalake.operators.lookup import join_lookup
from petalake.operators.ordered import group_sum
from petalake.operators.quantiles import (
    QUARTILES,
    count_values,
    exact_quantiles,
    unpivot_finite_values,
    rank_values,
)
from petalake.sources.inputs import create_values_df
from petalake.sources.scratch import snapshot

WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute row, null, NaN and exact distinct counts per column, plus min and max for floating-point columns."""
    columns_by_type: dict[str, list[str]] = {}
    for name, type_name in rows.dtypes:
        columns_by_type.setdefault(type_name, []).append(name)
    counts_df = reduce(
        DataFrame.unionByName,
        (_distinct_values(rows, names) for names in columns_by_type.values()),
    )

    def count_rows_where(flag_col: str) -> Column:
        return F.sum(when(col(flag_col), col("copies")).otherwise(0))

    return (
        counts_df.unionByName(
            create_values_df(rows.sparkSession, "column_name", rows.columns),
            allowMissingColumns=True,
        )
        .groupBy("column_name")
        .agg(
            array_position(lit(rows.columns), col("column_name"))
            .cast("int")
            .alias("position"),
            coalesce(F.sum("copies"), lit(0)).alias("row_count"),
            count_rows_where("is_null").alias("null_count"),
            count_rows_where("is_nan").alias("nan_count"),
            count_if(~col("is_null") & ~col("is_nan")).alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def _distinct_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and distinct value. Only ``columns`` are read, and they must share a data type."""
    value = col("value")
    is_floating = isinstance(rows.schema[columns[0]].dataType, (DoubleType, FloatType))
    numeric_value = (value if is_floating else lit(None)).cast("double")
    counts_df = (
        rows.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    return counts_df.select(
        "column_name",
        col("count").alias("copies"),
        value.isNull().alias("is_null"),
        isnan(numeric_value).alias("is_nan"),
        nan_to_null(numeric_value).alias("number"),
    )


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    value = col("value")
    frequency = col("copies")
    value_counts = count_values(unpivot_finite_values(rows, columns), ["feature"])
    ranked_df = rank_values(
        value_counts, ["feature"], value_sum=group_sum(value * frequency)
    )
    mean = col("value_sum") / col("total")
    count = F.sum(frequency)
    sum_of_squares = when(F.min(value) == F.max(value), 0.0).otherwise(
        F.sum((value - mean) ** 2 * frequency)
    )
    return (
        ranked_df.unionByName(
            create_values_df(rows.sparkSession, "feature", columns),
            allowMissingColumns=True,
        )
        .groupBy("feature")
        .agg(
            coalesce(count, lit(0)).alias("value_count"),
            F.max(mean).alias("mean"),
            sqrt(try_divide(sum_of_squares, count - 1)).alias("std"),
            F.min(value).alias("min_value"),
            *exact_quantiles(QUARTILES),
            F.max(value).alias("max_value"),
        )
    )


def histogram(rows: DataFrame, columns: Sequence[str], bins: int = 15) -> DataFrame:
    """Count each column's finite values in equal-width bins over the columns' combined range, including empty bins."""
    finite_values = array(
        *(finite_or_null(col(column)).cast("double") for column in columns)
    )
    min_value, max_value = rows.agg(
        F.min(array_min(finite_values)), F.max(array_max(finite_values))
    ).first()
    start = lit(min_value).cast("double")
    span = lit(max_value).cast("double") - lit(min_value).cast("double")
    bin_index = floor(try_divide(bins * (col("value") - start), span))
    bin_number = least(coalesce(bin_index, lit(0)), lit(bins - 1)).cast("int") + 1
    binned_df = unpivot_finite_values(rows, columns).select(
        "feature", bin_number.alias("bin"), lit(1).alias("found")
    )
    all_bins_df = create_values_df(rows.sparkSession, "feature", columns).select(
        "feature",
        explode(sequence(lit(1), lit(bins))).alias("bin"),
        lit(0).alias("found"),
    )
    return (
        binned_df.unionByName(all_bins_df.where(start.isNotNull()))
        .groupBy("feature", "bin")
        .agg(
            (start + (col("bin") - 1) * span / bins).alias("bin_low"),
            (start + col("bin") * span / bins).alias("bin_high"),
            F.sum("found").alias("value_count"),
        )
    )


def box_plot(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers within the 1.5 IQR fences, and the outlier count for each group."""
    value = col("value")
    frequency = col("copies")
    value_counts = count_values(unpivot_finite_values(rows, [column], by), by)
    quartiles = snapshot(
        rank_values(value_counts, by).groupBy(*by).agg(*exact_quantiles(QUARTILES))
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = value.between(
        col("q1") - fence_offset - _FENCE_TOLERANCE,
        col("q3") + fence_offset + _FENCE_TOLERANCE,
    )
    return (
        join_lookup(value_counts.rows, quartiles, by)
        .groupBy(*by)
        .agg(
            F.sum(frequency).alias("value_count"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(frequency)).alias("outlier_count"),
        )
    )


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass, using the rows where both values are finite.

    Grouping by column pair keeps the aggregation narrow enough for whole-stage codegen, unlike a
    single wide aggregation. The coefficient is null if either column is constant, whereas Spark's
    ``corr`` raises an error.
    """
    pairs = list(itertools.combinations_with_replacement(columns, 2))
    stack_args = [
        arg for index, pair in enumerate(pairs) for arg in (lit(index), *map(col, pair))
    ]
    x = col("x")
    y = col("y")
    points_df = (
        rows.select(*(col(column).cast("double") for column in columns))
        .select(stack(lit(len(pairs)), *stack_args).alias("pair", "x", "y"))
        .where(is_finite(x) & is_finite(y))
        .unionByName(
            create_values_df(rows.sparkSession, "pair", range(len(pairs))),
            allowMissingColumns=True,
        )
    )

    name_a = lit([pair[0] for pair in pairs])[col("pair")]
    name_b = lit([pair[1] for pair in pairs])[col("pair")]
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    raw_corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped_corr = greatest(lit(-1.0), least(lit(1.0), raw_corr))
    coefficient = when(name_a == name_b, 1.0).when(is_finite(raw_corr), clamped_corr)
    upper_triangle_df = points_df.groupBy("pair").agg(
        F.count(x).alias("pair_count"),
        when(has_variance, coefficient).alias("correlation"),
    )
    symmetric_pairs = (
        struct(a.alias("feature_a"), b.alias("feature_b"))
        for a, b in ((name_a, name_b), (name_b, name_a))
    )
    return upper_triangle_df.select(
        inline(array_distinct(array(*symmetric_pairs))), "pair_count", "correlation"
    )


def group_means(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``sample_count`` and the mean of each column's finite values (``avg_<column>``) for each group."""
    means = (
        avg(finite_or_null(col(column))).alias(f"avg_{column}") for column in columns
    )
    return rows.groupBy(*by).agg(F.count("*").alias("sample_count"), *means)


def with_percent_of_total(
    counts_df: DataFrame, count_col: str = "sample_count"
) -> DataFrame:
    """Add ``share_pct``, each group's percentage of the total count, rounded to one decimal place."""
    return counts_df.withColumn(
        "share_pct",
        percent_to_one_decimal(
            col(count_col), counts_df.agg(F.sum(count_col)).scalar()
        ),
    )


def density_grid(
    rows: DataFrame, by: Sequence[str], cell_size: float, **axes: str
) -> DataFrame:
    """Count rows per group and square grid cell. Each ``name="column"`` axis outputs the cell's lower edge as ``name``."""
    if cell_size <= 0:
        raise ValueError(f"cell_size must be above 0, not {cell_size}")

    def get_lower_edge(column: str) -> Column:
        scaled = col(column) / cell_size
        # Doubles of magnitude 2**53 or more are already integral and could overflow the long that floor returns.
        return (
            when(F.abs(scaled) < 2.0**53, floor(scaled)).otherwise(scaled) * cell_size
        )

    finite_df = rows.where(all_of(is_finite(col(column)) for column in axes.values()))
    edges = (get_lower_edge(column).alias(name) for name, column in axes.items())
    return finite_df.groupBy(*by, *edges).agg(F.count("*").alias("sample_count"))
