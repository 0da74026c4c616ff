"""Tests for merge operations: which rows and partitions they rewrite or preserve."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, xxhash64

from petalake.operators.merge import compact, insert_new, replace_groups, upsert
from petalake.session import configured
from petalake.sources.tables import LoadId
from tests.support import assert_rows, inject_failure, frame, collect_values

SCHEMA = "key long, value int, day int"
EXISTING_ROWS = [(None, 5, 1), (1, 5, 1), (2, 5, 2)]


@pytest.fixture
def table(spark, warehouse):
    target_table = warehouse.table("values", partition_by="day")
    target_table.replace(frame(spark, SCHEMA, EXISTING_ROWS))
    return target_table


@pytest.mark.usefixtures("either_size")
def test_only_new_keys_are_inserted(spark, table):
    insert_new(
        table, frame(spark, SCHEMA, [(None, 6, 3), (2, 6, 3), (3, 6, 1)]), ["key"]
    )
    assert_rows(table.read(), [*EXISTING_ROWS, (3, 6, 1)])


@pytest.mark.usefixtures("either_size")
def test_upsert_rewrites_only_partitions_with_matched_keys(spark, table):
    original_folders = table.folders()["2"]
    upsert(table, frame(spark, SCHEMA, [(None, 6, 3), (4, 6, 3)]), ["key"])
    assert_rows(table.read(), [(None, 6, 3), (1, 5, 1), (2, 5, 2), (4, 6, 3)])
    assert table.folders()["2"] == original_folders


def test_failed_upsert_can_be_retried_idempotently(spark, table):
    updates_df = frame(spark, SCHEMA, [(1, 7, 2), (7, 9, 2)])
    with pytest.raises(SparkRuntimeException, match="planned stop"):
        upsert(table, inject_failure(updates_df, "value", 7), ["key"], LoadId("news"))
    assert_rows(table.read(), EXISTING_ROWS)
    for df in (updates_df, updates_df.withColumn("value", lit(0))):
        upsert(table, df, ["key"], LoadId("news"))
    assert_rows(table.read(), [(None, 5, 1), (1, 7, 2), (2, 5, 2), (7, 9, 2)])


@pytest.mark.usefixtures("either_size")
def test_replaces_entire_group_unless_existing_group_is_newer(spark, table):
    newer = [(None, 6, 3), (None, 6, 3)]
    equal = [(1, 5, 3)]
    older = [(2, 4, 3)]
    replace_groups(
        table,
        frame(spark, SCHEMA, newer + equal + older),
        ["key"],
        precedence=col("value"),
    )
    assert_rows(table.read(), [*newer, *equal, (2, 5, 2)])


def test_insert_splits_only_skewed_partitions_across_tasks(spark, warehouse):
    day = (col("id") % 1000 == 0).cast("int")
    skewed_df = spark.range(0, 80_000, 1, 8).select(
        xxhash64("id").alias("key"), day.alias("day")
    )
    target_table = warehouse.table("days", partition_by="day")
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        insert_new(target_table, skewed_df, ["key"])
    assert len(target_table.read([0]).inputFiles()) >= 4
    assert len(target_table.read([1]).inputFiles()) == 1


@pytest.mark.parametrize("copies", [1, 20_000])
def test_deduplicating_insert_spreads_skewed_partition_and_hot_key_across_tasks(
    spark, warehouse, copies
):
    key = greatest(col("id") - copies + 1, lit(0))
    skewed_df = spark.range(0, 100_000, 1, 8).select(
        key.alias("key"), (key % 1000 == 1).cast("int").alias("day")
    )
    target_table = warehouse.table("days", partition_by="day")

    def deduplicate(shuffled_df):
        assert (
            max(
                collect_values(
                    shuffled_df.groupBy(spark_partition_id()).count(), "count"
                )
            )
            < 10_000
        )
        return shuffled_df.dropDuplicates(["key", "day"])

    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        insert_new(target_table, skewed_df, ["key", "day"], fold=deduplicate)
    assert target_table.read().count() == 100_000 - copies + 1
    assert len(target_table.read([1]).inputFiles()) == 1


def test_compaction_merges_partition_folders_and_preserves_duplicates(spark, table):
    table.append(frame(spark, SCHEMA, EXISTING_ROWS[:2]))
    original_folders = table.folders()["2"]
    compact(table)
    assert len(table.folders()["1"]) == 1
    assert table.folders()["2"] == original_folders
    assert_rows(table.read(), EXISTING_ROWS + EXISTING_ROWS[:2])
