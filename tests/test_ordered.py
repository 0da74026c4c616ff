"""Tests for running aggregates across blocks, backlog loads and lookup joins."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, struct, when

from petalake.operators.backlog import plan_loads
from petalake.operators.lookup import join_lookup
from petalake.operators.ordered import (
    group_sum,
    max_before,
    position,
    scan_summary,
    sum_before,
)
from petalake.operators.ranges import sample_bounds, with_range_index
from petalake.session import configured
from petalake.sources.scratch import snapshot
from tests.support import (
    LARGE_DATA_SETTINGS,
    INF,
    NAN,
    assert_rows,
    at,
    frame,
    get_physical_plan,
    rows_of,
    collect_values,
    write_records,
)


@pytest.mark.usefixtures("either_size")
def test_running_aggregates_match_python_reference(spark):
    rng = Random(1)
    groups = ["hot"] * 20 + [None, "", *map(str, range(20))]
    records = [
        (rng.choice(groups), index, rng.choice((None, -4, 0, index)))
        for index in range(1500)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(records, key=lambda record: repr(record[0])),
        key=lambda record: record[0],
    ):
        group_rows = list(group_rows)
        total = sum(value or 0 for *_, value in group_rows)
        for row_index, row in enumerate(group_rows):
            preceding_values = [
                value for *_, value in group_rows[:row_index] if value is not None
            ]
            expected.append(
                (
                    *row,
                    row_index + 1,
                    sum(preceding_values),
                    max(preceding_values, default=None),
                    total,
                )
            )

    df = frame(
        spark, "name string, place int, value long", rng.sample(records, len(records))
    )
    value = col("value")
    scans = {
        "number": position(),
        "so_far": sum_before(value),
        "best": max_before(value),
        "total": group_sum(value),
    }
    assert_rows(scan_summary(snapshot(df), ["name"], ["place"], **scans), expected)


def test_skewed_group_is_split_across_ranges(spark):
    df = spark.range(60_000).withColumn(
        "name", when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    )
    sort_key = struct("name", "id")
    indexed_df = with_range_index(
        df, "range", sort_key, sample_bounds(df, sort_key, 30, 60_000)
    )
    range_sizes = collect_values(indexed_df.groupBy("range").count(), "count")
    assert len(range_sizes) == 30
    assert max(range_sizes) < 60_000 / 10


@pytest.mark.parametrize(
    ("data_type", "ascending"),
    [
        ("double", [None, -INF, -1e-300, 0.0, 0.1, 1e300, INF, NAN]),
        ("string", [None, "", " ", '"', "Z", "a\\", "ｚ", "\U0001f33c"]),
        (
            "timestamp",
            [None, at(-30_000), at(8), at(8, microseconds=1), at(8, hours=10)],
        ),
    ],
)
def test_range_indices_follow_sort_order_for_edge_case_keys(
    spark, data_type, ascending
):
    df = frame(spark, f"place int, value {data_type}", enumerate(ascending))
    sort_key = struct("value")
    indexed_df = with_range_index(
        df,
        "range",
        sort_key,
        sample_bounds(df, sort_key, len(ascending), len(ascending)),
    )
    assert rows_of(indexed_df, "place", "range") == [
        (index, index) for index in range(len(ascending))
    ]


def collect_batches_by_load(warehouse, data_dir, num_loads):
    loads = plan_loads(
        warehouse, "backlog", str(data_dir), "measurements", "batch_id", num_loads
    )
    return [
        (load_id, collect_values(load_df, "batch_id")) for load_id, load_df in loads
    ]


def write_batches(data_dir, file, batches):
    write_records(
        data_dir / "measurements.parquet" / file,
        "measurements",
        ({"batch_id": batch} for batch in batches),
    )


def test_loads_include_each_row_once_without_splitting_batches(warehouse, tmp_path):
    batch_ids = [None, None, *(f"{i // 5:02}" for i in range(200))]
    write_batches(tmp_path, "all.parquet", batch_ids)
    loads = [batches for _, batches in collect_batches_by_load(warehouse, tmp_path, 3)]
    assert Counter(batch_id for load in loads for batch_id in load) == Counter(
        batch_ids
    )
    assert sum(len(set(load)) for load in loads) == len(set(batch_ids))
    assert all(loads)


def test_new_files_add_loads_without_changing_existing_loads(warehouse, tmp_path):
    batch_ids = [f"{i:02}" for i in range(11)]
    write_batches(tmp_path, "first.parquet", batch_ids[:10])
    initial_loads = collect_batches_by_load(warehouse, tmp_path, 2)
    write_batches(tmp_path, "other.parquet", batch_ids)
    loads = collect_batches_by_load(warehouse, tmp_path, 2)
    assert loads[:2] == initial_loads
    assert len(loads) == len({load_id for load_id, _ in loads}) == 4
    assert (
        sorted(batch_id for _, batches in loads[2:] for batch_id in batches)
        == batch_ids
    )


def test_lookup_broadcast_uses_in_memory_size_not_file_size(spark):
    lookup_df = snapshot(spark.range(100).withColumn("text", repeat(lit("x"), 20_000)))
    with configured(spark, {"spark.petalake.broadcast.bytes": "1000000"}):
        assert "BroadcastHashJoin" not in get_physical_plan(
            join_lookup(spark.range(500), lookup_df, ["id"])
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            join_lookup(spark.range(500), lookup_df.select("id"), ["id"])
        )


def test_large_lookup_uses_skew_join_and_matches_null_keys(spark):
    lookup_df = snapshot(
        frame(spark, "key long, name string", [(None, "none"), (1, "one")])
    )
    df = spark.range(0, 90_000, 1, 8).select(
        when(col("id") % 10 == 1, col("id")).alias("key"), F.hash("id")
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with configured(spark, LARGE_DATA_SETTINGS | skew_settings):
        joined_df = join_lookup(df, lookup_df, ["key"], "left")
        assert Counter(row.name for row in joined_df.collect()) == {
            "none": 81_000,
            "one": 1,
            None: 8_999,
        }
        assert "skew=true" in get_physical_plan(joined_df)
