"""Exact, deterministic stratified train/test split that shuffles only a small fraction of the rows."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    create_map,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from petalake.functions.numbers import integer_divide
from petalake.operators.lookup import join_lookup, join_null_safe
from petalake.operators.ordered import group_sum, position, scan_summary, sum_before
from petalake.session import get_shuffle_partitions
from petalake.sources.scratch import Snapshot, snapshot

TRAIN = "train"
TEST = "test"

# The bucket count is fixed so that the split does not depend on cluster size.
_BUCKETS = 16_384
_BUCKET_SKEW_FACTOR = 16
_DUPLICATES_PER_CHUNK = 65_536


def stratified_split(
    df: DataFrame, label_col: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a ``split`` column: ``'test'`` for exactly ``ceil(N * test_share)`` rows, otherwise ``'train'``.

    Test rows are allocated to classes proportionally, using the largest remainder method.
    The assignment depends only on the row values and the seed.

    Rows are hashed into buckets, and the bucket counts determine which buckets of a class go entirely
    to the test set. Only two kinds of bucket are shuffled and split at row level: the boundary bucket
    where a class reaches its quota, and buckets skewed by duplicate rows, which would otherwise
    dominate either the train or the test set.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    columns = df.columns
    keys = [label_col, "_bucket"]
    hashed_df = df.withColumn("_ticket", xxhash64(lit(seed), *columns))
    bucketed_df = hashed_df.withColumn("_bucket", pmod("_ticket", lit(_BUCKETS)))
    with snapshot(
        bucketed_df.groupBy(*keys).agg(F.count("*").alias("_rows")),
        total=F.sum("_rows"),
    ) as bucket_counts:
        total = bucket_counts.figures["total"] or 0
        quotas_df = _compute_class_quotas(
            bucket_counts,
            label_col,
            total,
            math.ceil(total * Fraction(str(test_share))),
        )
        bucket_quotas = snapshot(
            _compute_bucket_quotas(bucket_counts.rows, quotas_df, label_col)
        )

    needs_split = col("_test_rows") < col("_rows")
    split_counts_df = _split_buckets(
        join_lookup(bucketed_df, bucket_quotas.where(needs_split), keys), keys, columns
    )
    return (
        join_lookup(bucketed_df, bucket_quotas, keys, "left")
        .where(~needs_split.eqNullSafe(True))
        .select(
            *columns,
            when(col("_test_rows").isNull(), TRAIN).otherwise(TEST).alias("split"),
        )
        .unionByName(_explode_duplicates(split_counts_df))
    )


def _to_decimal(count: Column) -> Column:
    """Cast a row count to decimal so that multiplying two counts cannot overflow."""
    return count.cast("decimal(18,0)")


def _allocate_evenly(
    offset: Column, count: Column, quota: Column, total: Column
) -> Column:
    """Spread ``quota`` evenly over ``total`` rows and return the allocation for the ``count`` rows after ``offset``."""
    cumulative_quota = integer_divide(
        _to_decimal(offset + count) * _to_decimal(quota), total
    )
    return cumulative_quota - integer_divide(
        _to_decimal(offset) * _to_decimal(quota), total
    )


def _compute_class_quotas(
    bucket_counts: Snapshot, label_col: str, total: int, test_total: int
) -> DataFrame:
    """Compute each class's row count (``_class_rows``) and test ``_quota`` using the largest remainder method."""
    numerator = _to_decimal(col("_class_rows")) * _to_decimal(lit(test_total))
    classes_df = bucket_counts.rows.groupBy(label_col).agg(
        F.sum("_rows").alias("_class_rows")
    )
    classes_df = classes_df.withColumns(
        {
            "_floor": integer_divide(numerator, lit(total)),
            "_shortfall": (total - numerator % total).cast("long"),
        }
    )
    ranked_df = scan_summary(
        snapshot(classes_df),
        [],
        ["_shortfall", label_col],
        _place=position(),
        _allotted=group_sum(col("_floor")),
    )
    gets_extra_row = col("_place") <= test_total - col("_allotted")
    return ranked_df.select(
        label_col,
        "_class_rows",
        (col("_floor") + gets_extra_row.cast("long")).alias("_quota"),
    )


def _compute_bucket_quotas(
    buckets_df: DataFrame, quotas_df: DataFrame, label_col: str
) -> DataFrame:
    """Return the buckets that contribute test rows, with their quotas. Each class has at most ``_BUCKETS`` rows here."""
    size = col("_rows")
    class_rows = col("_class_rows")
    quota = col("_quota")
    is_skewed = size > class_rows * (_BUCKET_SKEW_FACTOR / _BUCKETS)
    window = Window.partitionBy(label_col).orderBy("_bucket")
    skewed_rows = F.sum(when(is_skewed, size).otherwise(0))
    skewed_offset = skewed_rows.over(window) - size
    skewed_total = skewed_rows.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    regular_offset = F.sum(when(is_skewed, 0).otherwise(size)).over(window) - size
    regular_quota = quota - _allocate_evenly(lit(0), skewed_total, quota, class_rows)
    test_rows = when(
        is_skewed, _allocate_evenly(skewed_offset, size, quota, class_rows)
    ).otherwise(least(size, regular_quota - regular_offset))
    allocated_df = join_null_safe(
        buckets_df, quotas_df, [label_col], "inner"
    ).withColumn("_test_rows", test_rows)
    return allocated_df.where(col("_test_rows") > 0).select(
        label_col, "_bucket", "_rows", "_test_rows"
    )


def _split_buckets(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Distribute each bucket's test quota evenly over its rows, collapsing duplicates into one row with a count."""
    copies = col("_copies")
    deduplicated = snapshot(df.groupBy(*df.columns).agg(F.count("*").alias("_copies")))
    sort_columns = ["_ticket", *(column for column in columns if column not in keys)]
    allocated_df = scan_summary(
        deduplicated, keys, sort_columns, _before=sum_before(copies)
    ).withColumn(
        "_test_copies",
        _allocate_evenly(col("_before"), copies, col("_test_rows"), col("_rows")),
    )
    split_counts = create_map(
        lit(TEST), col("_test_copies"), lit(TRAIN), copies - col("_test_copies")
    )
    return allocated_df.select(
        *columns, explode(split_counts).alias("split", "_copies")
    ).where(copies > 0)


def _explode_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, in chunks so that heavily duplicated rows are spread across tasks."""
    copies = col("_copies")
    chunks_df = df.withColumn(
        "_offset", explode(sequence(lit(0), copies - 1, lit(_DUPLICATES_PER_CHUNK)))
    )
    # Set the partition count explicitly, or AQE would coalesce these few rows into a single task.
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    chunk_size = least(copies - col("_offset"), lit(_DUPLICATES_PER_CHUNK)).cast("int")
    return repartitioned_df.withColumn(
        "split", explode(array_repeat("split", chunk_size))
    ).drop("_copies", "_offset")
