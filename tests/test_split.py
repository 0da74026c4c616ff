"""Tests for the stratified split: exact class quotas, reproducibility and unbiased sampling."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, count_if, desc, floor, lit, when

from petalake.layers.sql import TRAINING_ROWS
from petalake.models import queries
from petalake.operators.split import stratified_split
from petalake.session import configured
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    frame,
    rows_of,
    collect_sql_rows,
)


def compute_largest_remainder_quotas(class_sizes):
    total = sum(class_sizes.values())
    test_size = math.ceil(total / 5)
    quotas = Counter(
        {label: size * test_size // total for label, size in class_sizes.items()}
    )
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(class_sizes[label] * test_size % total), label),
    )
    return quotas + Counter(labels_by_remainder[: test_size - quotas.total()])


def test_split_preserves_all_rows_and_meets_class_quotas(spark, awkward_dir):
    split_df = queries.stratified_split(spark, awkward_dir)
    columns = split_df.columns[:-1]
    assert_rows(
        split_df.select(*columns),
        collect_sql_rows(
            f"SELECT {', '.join(columns)} FROM ({TRAINING_ROWS})", awkward_dir
        ),
    )
    assignments = rows_of(split_df, "species", "split")
    test_counts = Counter(
        species for species, split_name in assignments if split_name == "test"
    )
    assert test_counts == compute_largest_remainder_quotas(
        Counter(species for species, _ in assignments)
    )


def test_remainder_ties_are_broken_by_label_order(spark):
    df = frame(spark, "label string", zip(["b", "a", "B", "", "ｚ", "\U0001f33c", "c"]))
    assert rows_of(stratified_split(df, "label").where("split = 'test'"), "label") == [
        ("",),
        ("B",),
    ]


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(3000).withColumn("label", col("id") % 7 % 4)
    baseline = rows_of(stratified_split(df, "label"))
    with configured(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "3"}
    ):
        assert rows_of(stratified_split(df.orderBy(desc("id")), "label")) == baseline
    assert rows_of(stratified_split(df, "label", seed=7)) != baseline


def test_split_is_unbiased_across_id_ranges_and_duplicate_rows(spark):
    skewed_id = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(240_000).withColumns({"id": skewed_id, "label": lit("a")})
    grouped_by_range = stratified_split(df, "label").groupBy(floor(col("id") / 60_000))
    counts = rows_of(grouped_by_range.agg(count("*"), count_if(col("split") == "test")))
    assert [size for _, size, _ in counts] == [80_000] + [40_000] * 4
    assert sum(test_count for *_, test_count in counts) == 48_000
    assert [test_count / size for _, size, test_count in counts] == pytest.approx(
        [0.2] * 5, abs=0.01
    )


def test_empty_input_returns_empty_split(spark):
    assert stratified_split(frame(spark, "label string", []), "label").isEmpty()


def test_rejects_test_share_above_one(spark):
    with pytest.raises(ValueError, match="test_share"):
        stratified_split(spark.range(1), "id", test_share=1.5)
