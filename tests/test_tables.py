"""Tests for published tables, the warehouse, scratch storage and exports."""

from itertools import cycle, product
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from petalake.session import configured
from petalake.sources.exports import read_database_table, read_folder, write_folder
from petalake.sources.scratch import scratch_scope, get_checkpoint_dir, snapshot
from petalake.sources.tables import LoadId, Table
from petalake.sources.warehouse import Warehouse
from tests.odd_tables import EDGE_CASE_NAMES, EDGE_CASE_NUMBERS
from tests.support import (
    assert_rows,
    at,
    inject_failure,
    frame,
    rows_of,
    collect_values,
)


def on_disk(location):
    return Path(urlparse(location).path).exists()


def make_fake_session(master, conf):
    """Return a SparkSession stub for a master that is unavailable in the test environment."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_table_can_be_overwritten_from_itself_with_new_schema(spark, warehouse):
    original_df = warehouse.publish("numbers", spark.range(3))
    updated_df = warehouse.publish(
        "numbers", original_df.select(col("id").cast("string").alias("text"))
    )
    assert collect_values(updated_df, "text") == ["0", "1", "2"]
    assert collect_values(original_df, "id") == [0, 1, 2]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException, match="planned stop"):
        table.replace(inject_failure(spark.range(100), "id", 99), LoadId("second"))
    reopened_table = Table(spark, table.location)
    assert collect_values(reopened_table.read(), "id") == [0, 1, 2]
    assert not reopened_table.has_load(LoadId("second"))


def test_loads_are_idempotent_across_table_instances(spark, warehouse):
    for sequence in (0, 1, 1, 0):
        Table(spark, warehouse.location("numbers")).append(
            spark.range(sequence, sequence + 1), LoadId("feed", sequence)
        )
    assert collect_values(warehouse.read("numbers"), "id") == [0, 1]


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(frame(spark, "id long", [(1,)]))
    table.append(frame(spark, "note string, id long", [("new", 2)]))
    with pytest.raises(ValueError, match="id:string"):
        table.append(frame(spark, "id string", [("3",)]))
    assert rows_of(table.read()) == [(1, None), (2, "new")]


def test_concurrent_write_conflict_rejects_stale_writer(spark, warehouse):
    stale_writer = warehouse.table("numbers")
    draft = stale_writer.draft(spark.range(1))
    Table(spark, stale_writer.location).replace(spark.range(2))
    with pytest.raises(FileExistsError):
        stale_writer.publish(draft)
    assert stale_writer.read().count() == 2


def test_reclaim_only_deletes_directories_written_by_current_run(spark, warehouse):
    location = warehouse.location("days")
    df = frame(spark, "id int, day int", [(0, 0), (1, 1)])
    with patch("petalake.sources.tables._written_by_this_run", {}):
        Table(spark, location, "day").replace(df)
    table = Table(spark, location)
    table.append(df)
    previous_run_dir, current_run_dir = table.folders()["0"]
    table.replace_partitions(df.limit(0), [0])
    table.reclaim()
    assert not on_disk(current_run_dir)
    assert table.unpublished_folders() == [previous_run_dir]
    assert sorted(
        int(file.stem) for file in Path(location, "versions").glob("*.json")
    ) == [1, 3]
    assert collect_values(table.read(), "id") == [1, 1]


def test_replaced_data_is_deleted_after_grace_period(spark, warehouse):
    def replace_at(seconds):
        with patch(
            "petalake.sources.tables.time", SimpleNamespace(monotonic=lambda: seconds)
        ):
            table = Table(spark, warehouse.location("numbers"))
            table.replace(spark.range(1))
        return table.folders()[""][0]

    data_dirs = [replace_at(seconds) for seconds in (1, 10, 3609)]
    untracked_file = Path(warehouse.location("numbers"), "data", "notes.txt")
    untracked_file.write_text("not written by the table")
    assert all(map(on_disk, data_dirs))
    replace_at(3610)
    assert (
        list(map(on_disk, data_dirs)) == [False, True, True] and untracked_file.exists()
    )


def test_published_tables_are_registered_as_catalog_views(spark, tmp_path):
    with configured(spark, {"spark.petalake.catalog.schema": "default"}):
        table = Warehouse(spark, str(tmp_path)).table("viewed_days", partition_by="day")
    table.replace(frame(spark, "id long, day date", []))
    assert spark.sql("SELECT id, day FROM viewed_days").isEmpty()
    table.append(frame(spark, "id long, day date", [(1, at(0).date())]))
    table.append(
        frame(spark, "id long, day date, note string", [(2, at(1).date(), "new")])
    )
    assert rows_of(spark.sql("SELECT * FROM viewed_days")) == [
        (1, at(0).date(), None),
        (2, at(1).date(), "new"),
    ]
    assert "mergeSchema" not in spark.sql("SHOW CREATE TABLE viewed_days").first()[0]


def test_warehouse_read_falls_back_to_catalog(spark, warehouse):
    spark.range(2).createOrReplaceTempView("catalog_numbers")
    assert warehouse.read("catalog_numbers").count() == 2
    with pytest.raises(FileNotFoundError):
        warehouse.read("unknown")


@pytest.mark.parametrize("name", ["", "..", "../other", "/other", "a/b"])
def test_table_name_validation_prevents_path_traversal(warehouse, name):
    with pytest.raises(ValueError, match="valid name"):
        warehouse.table(name)


def test_scratch_scope_only_deletes_its_own_snapshots(spark):
    outer_snapshot = snapshot(spark.range(5), highest=F.max("id"))
    with scratch_scope():
        inner_snapshot = snapshot(outer_snapshot.rows)
        assert on_disk(inner_snapshot.folder.location)
    assert not on_disk(inner_snapshot.folder.location)
    assert (
        outer_snapshot.row_count,
        outer_snapshot.figures["highest"],
        outer_snapshot.rows.count(),
    ) == (5, 4, 5)
    assert outer_snapshot.folder.location.startswith(get_checkpoint_dir(spark))


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {}))


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_exports_round_trip_and_are_never_overwritten(spark, tmp_path, file_format):
    names = [*EDGE_CASE_NAMES, *map("".join, product('"\r\n\0\ufeff#\\ ,', repeat=3))]
    records = [
        (name, number, at(8, hours=10, microseconds=7))
        for name, number in zip(names, cycle(EDGE_CASE_NUMBERS))
    ]
    df = frame(spark, "name string, number double, moment timestamp", records)
    export_dir = str(tmp_path / "export")
    write_folder(df, export_dir, file_format)
    with pytest.raises(AnalysisException, match="already exists"):
        write_folder(df.limit(1), export_dir, file_format)
    assert_rows(read_folder(spark, export_dir, file_format, df.schema), records)


def test_jdbc_read_is_range_partitioned_by_split_column():
    session = Mock()
    session.read.jdbc.return_value.first.return_value = (3, 900)
    read_database_table(
        session, "jdbc:example", "flowers", "specimen_id", connections=4
    )
    session.read.jdbc.assert_called_with(
        "jdbc:example", "flowers", "specimen_id", 3, 900, 4, properties={}
    )
