"""Tests for layer job side effects: quality checks, events, auxiliary tables and reruns."""

from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from petalake.layers import bronze, export, gold, incremental, queries, silver, sql
from petalake.layers.delivery_files import read_delivery_folder
from petalake.layers.gate import publish_passing_deliveries
from petalake.monitoring.monitor import Monitor
from petalake.operators.checks import QualityError
from petalake.schemas import FLOWER, FLOWER_COLUMNS, LANDING_FILES, MEASUREMENTS
from petalake.session import configured
from petalake.sources.exports import read_folder, write_folder
from petalake.sources.inputs import read_input
from petalake.sources.tables import LoadId
from tests.odd_tables import to_csv_text, make_landing_files, make_valid_flowers
from tests.support import (
    assert_matches_sql,
    at,
    collect_events,
    frame,
    plans_written_to,
    rows_of,
    collect_values,
    write_inputs,
    write_records,
)

FLOWERS = make_valid_flowers(Random(0))


def test_bronze_records_five_checks_per_file_and_keeps_rows(spark, warehouse):
    # The malformed deliveries are synthetic test data.
    contents = [
        to_csv_text(FLOWERS),
        to_csv_text(FLOWERS[:2]) + "0,,1,1,setosa\ncut",
        "other,header\n1,2",
    ]
    warehouse.inputs["landing_files"] = frame(
        spark, LANDING_FILES, make_landing_files(contents)
    )
    assert bronze.ingest(warehouse, target="raw").count() == 153

    results = rows_of(
        warehouse.read("raw_checks"), "file_id", "check_name", "severity", "passed"
    )
    assert len(results) == 3 * 5
    failed = [result[:3] for result in results if not result[-1]]
    assert failed[:5] == [
        (2, "missing_cells", "warn"),
        (2, "positive_minimums", "error"),
        (2, "row_count", "error"),
        (2, "species_count", "error"),
        (3, "exact_columns", "error"),
    ]
    assert rows_of(warehouse.read("raw_quarantine"), "file_id", "reason") == [
        (2, "field_count"),
        (3, "bad_header"),
    ]
    assert collect_events(warehouse) == [
        ("start", "bronze_ingestion"),
        ("quality", "raw"),
        ("success", "bronze_ingestion"),
    ]


def test_chunked_and_whole_file_reads_produce_same_bronze_tables(
    spark, warehouse, tmp_path
):
    # The malformed deliveries are synthetic test data.
    contents = {
        "a+1.csv": to_csv_text(FLOWERS).replace("\n", "\r\n") + "cut",
        "b.csv": "other,header\n" + to_csv_text(FLOWERS),
        "c.json": '{"species": "setosa"}\n' * 100,
    }
    (tmp_path / "files" / "wet meadow").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "files" / "wet meadow" / name).write_bytes(content.encode())

    def ingest_and_collect(**read_options):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
            warehouse.inputs["landing_files"] = read_delivery_folder(
                spark, str(tmp_path / "files"), **read_options
            )
        bronze.ingest(warehouse, formats=["csv", "json"])
        return [
            rows_of(warehouse.read(name))
            for name in ("bronze", "bronze_quarantine", "bronze_checks")
        ]

    assert ingest_and_collect() == ingest_and_collect(
        max_whole_bytes=0, lines_per_part=20
    )
    assert warehouse.read("landing_files").count() > 10
    assert set(rows_of(warehouse.read("bronze"), "source", "batch_id")) == {
        ("wet meadow", "a+1"),
        ("wet meadow", "c"),
    }


def test_strict_bronze_failure_writes_only_checks_and_quarantine(spark, warehouse):
    warehouse.inputs["landing_files"] = frame(
        spark, LANDING_FILES, make_landing_files(['{}\n\n{"cut'], "json")
    )
    with pytest.raises(QualityError, match="row_count"):
        bronze.ingest(warehouse, formats=["json"], strict=True)
    assert warehouse.table_names() == ["bronze_checks", "bronze_quarantine"]
    assert rows_of(warehouse.read("bronze_quarantine"), "reason", "line") == [
        ("not_an_object", '{"cut')
    ]
    assert collect_events(warehouse)[-1] == ("error", "bronze_ingestion")


def test_strict_silver_failure_preserves_previous_table(spark, warehouse):
    warehouse.inputs |= {
        "full": frame(spark, FLOWER, FLOWERS[:100]),
        "short": frame(spark, FLOWER, FLOWERS[:99]),
    }
    silver.build_silver(warehouse, "full", strict=True)
    with pytest.raises(QualityError, match="'row_count': 99"):
        silver.build_silver(warehouse, "short", strict=True)
    assert warehouse.read("silver").count() == 100
    assert collect_values(warehouse.read("silver_checks"), "passed") == [
        False,
        True,
        True,
    ]


def test_silver_rejects_wrong_column_order(spark, warehouse):
    warehouse.inputs["bronze"] = frame(spark, FLOWER, FLOWERS).select(
        *reversed(FLOWER_COLUMNS)
    )
    with pytest.raises(QualityError, match="order"):
        silver.build_silver(warehouse)
    assert collect_events(warehouse) == [
        ("start", "silver_transform"),
        ("error", "silver_transform"),
    ]


def test_gold_records_failed_checks_without_changing_output(spark, warehouse):
    warehouse.inputs["silver"] = frame(
        spark, FLOWER, [*FLOWERS, {**FLOWERS[0], "species": "Setosa"}]
    )
    assert collect_values(gold.build_gold(warehouse), "count_records") == [
        1,
        50,
        50,
        50,
    ]
    assert rows_of(warehouse.read("gold_checks"), "check_name", "passed") == [
        ("count_records_out_of_range", False),
        ("positive_minimums", True),
        ("required_species", True),
        ("row_count", False),
    ]


def test_late_arriving_rows_do_not_overwrite_newer_rows(spark, warehouse, awkward_dir):
    measurements = read_input(spark, awkward_dir, "measurements")
    silver.merge_specimens(
        warehouse, measurements.where(col("batch_id") >= "b3"), load=LoadId("newer")
    )
    silver.merge_specimens(
        warehouse, measurements.where(col("batch_id") <= "b3"), load=LoadId("older")
    )
    current_df = silver.current_specimens(warehouse)
    actual_df = current_df.select(
        "specimen_id", *FLOWER_COLUMNS, "ingestion_timestamp", "batch_id"
    )
    assert_matches_sql(actual_df, sql.CURRENT_SPECIMENS, awkward_dir)


def test_merge_specimens_uses_one_shuffle(spark, warehouse, awkward_dir):
    with plans_written_to("silver_changes") as plans:
        silver.merge_specimens(
            warehouse, read_input(spark, awkward_dir, "measurements")
        )
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_merge_specimens_deduplicates_load_with_null_keys_and_ties(spark, warehouse):
    columns = ("specimen_id", "ingestion_timestamp", "batch_id", "sepal_length")
    current = [
        (None, at(1), "a", 1.0),
        (1, at(0), "b", 2.0),
        (2, None, None, 1.0),
        (3, at(0), "", 1.0),
    ]
    older = [
        (None, at(0), "b", 9.0),
        (1, at(0), "a", 9.0),
        (1, at(0), "b", 1.0),
        (3, None, "z", 9.0),
    ]
    invalid = [(3, at(5), "z", None), (4, at(5), "z", 0.0)]
    for batch in ([], (older + current + invalid) * 2):
        records = ({**FLOWERS[0], **dict(zip(columns, row))} for row in batch)
        silver.merge_specimens(warehouse, frame(spark, MEASUREMENTS, records))
    assert rows_of(silver.current_specimens(warehouse), *columns) == current


def test_gold_incremental_refresh_is_idempotent(spark, warehouse, awkward_dir):
    queries.gold_incremental_refresh(spark, awkward_dir, warehouse.root, loads=2)
    rerun_df = queries.gold_incremental_refresh(
        spark, awkward_dir, warehouse.root, loads=2
    )
    assert_matches_sql(rerun_df, sql.SPECIES_AVERAGES_BY_DAY, awkward_dir)


def test_backfill_updates_aggregates_from_its_date_onward(spark, warehouse, tmp_path):
    for day, length in ((5, 1.0), (2, 3.0)):
        row = {
            **FLOWERS[0],
            "sepal_length": length,
            "ingestion_timestamp": at(day),
            "batch_id": f"b{day}",
        }
        data_dir = write_inputs(tmp_path / str(day), measurements=[row])
        history = queries.gold_incremental_refresh(
            spark, data_dir, warehouse.root, loads=1
        )
    actual = rows_of(history, "ingestion_date", "avg_sepal_length", "count_records")
    assert actual == [(at(2).date(), 3.0, 1), (at(5).date(), 2.0, 2)]


def test_refresh_loads_new_and_modified_files_and_skips_unchanged_files(
    spark, warehouse, tmp_path
):
    def write_input_file(name, day):
        row = {**FLOWERS[0], "ingestion_timestamp": at(day), "batch_id": "b"}
        write_records(
            tmp_path / "in put" / "measurements.parquet" / name, "measurements", [row]
        )

    def refresh_and_get_counts():
        history = queries.gold_incremental_refresh(
            spark, str(tmp_path / "in put"), warehouse.root, loads=1
        )
        return collect_values(history, "new_records")

    write_input_file("a[1]%.parquet", 0)
    assert refresh_and_get_counts() == [1]
    write_input_file("b.parquet", 1)
    assert refresh_and_get_counts() == refresh_and_get_counts() == [1, 1]
    write_input_file("b.parquet", 2)
    assert refresh_and_get_counts() == [1, 1, 1]


def test_small_load_does_not_rewrite_partitions_until_compaction(spark, warehouse):
    def merge_batch(*specimen_days, **options):
        records = [
            {**FLOWERS[0], "specimen_id": key, "ingestion_timestamp": at(day)}
            for key, day in specimen_days
        ]
        silver.merge_specimens(
            warehouse, frame(spark, MEASUREMENTS, records), **options
        )
        return warehouse.table("silver_changes").folders()

    before = merge_batch((1, 0), (2, 1), (3, 2))
    after = merge_batch((1, 5), (2, 5))
    assert all(after[day] == folders for day, folders in before.items())
    current = rows_of(
        silver.current_specimens(warehouse), "specimen_id", "ingestion_timestamp"
    )
    assert current == [(1, at(5)), (2, at(5)), (3, at(2))]
    merge_batch(max_pieces=0)
    assert (
        rows_of(warehouse.read("silver_changes"), "specimen_id", "ingestion_timestamp")
        == current
    )


def test_retry_recovers_from_failure_between_ledger_and_bronze_writes(spark, warehouse):
    def make_files_df(*file_specs):
        records = (
            {
                "file_id": file_id,
                "path": path,
                "file_format": "csv",
                "arrived_at": at(file_id),
                "content": to_csv_text(flowers),
            }
            for file_id, path, flowers in file_specs
        )
        return frame(spark, LANDING_FILES, records)

    incremental.load_new_files(warehouse, make_files_df((1, "a", FLOWERS[:2])))
    (first_folder,) = warehouse.table("bronze_history").folders()[""]
    next_batch_df = make_files_df(
        (2, "a", FLOWERS[:2]), (3, "b", FLOWERS[:2]), (4, "a", FLOWERS[2:4])
    )
    with patch(
        "petalake.layers.deliveries.csv_rows", side_effect=OSError
    ), pytest.raises(OSError):
        incremental.load_new_files(warehouse, next_batch_df)
    for _ in range(2):
        incremental.load_new_files(warehouse, next_batch_df)
    assert rows_of(incremental.ledger_report(warehouse).drop("path")) == [
        (1, "loaded", None, 2),
        (2, "repeat", 1, 0),
        (3, "loaded", None, 2),
        (4, "loaded", None, 2),
    ]
    assert warehouse.table("bronze_history").folders()[""][:-1] == [first_folder]


def test_silver_can_be_published_as_catalog_table(spark, warehouse, tmp_path):
    for count in (3, 2):
        data_dir = write_inputs(tmp_path / str(count), measurements=FLOWERS[:count])
        queries.silver_transform(
            spark, data_dir, warehouse.root, table="spark_catalog.garden.silver"
        )
    assert spark.table("garden.silver").count() == 2


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_export_check_fails_on_missing_column(spark, warehouse, tmp_path, file_format):
    df = frame(spark, FLOWER, [{**FLOWERS[0], "species": None}])
    with Monitor(warehouse).job("export") as run:
        for dropped in ("nothing", "species"):
            folder = f"{tmp_path}/{dropped}"
            write_folder(df.drop(dropped), f"{folder}/{file_format}", file_format)
            exported_df = read_folder(
                spark, f"{folder}/{file_format}", file_format, FLOWER
            )
            export.check_copies({file_format: exported_df}, folder, run)
    check_results = rows_of(
        Monitor(warehouse).calls().where("kind = 'quality'"), "called_at", "passed"
    )
    assert [passed for _, passed in check_results] == [True, False]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_export_check_avoids_full_scan(spark, warehouse, tmp_path, file_format):
    write_folder(
        frame(spark, FLOWER, FLOWERS).repartition(16),
        f"{tmp_path}/{file_format}",
        file_format,
    )
    exported_df = read_folder(spark, f"{tmp_path}/{file_format}", file_format, FLOWER)
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    previous_job_ids = get_job_ids()
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}), Monitor(
        warehouse
    ).job("export") as run:
        export.check_copies({file_format: exported_df}, str(tmp_path), run)
    stage_ids = {
        stage_id
        for job_id in get_job_ids() - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        sum(tracker.getStageInfo(stage_id).numCompletedTasks for stage_id in stage_ids)
        == 2
    )


@pytest.mark.parametrize("count", [0, 2])
def test_export_check_passes_on_duplicate_null_rows_and_fails_when_empty(
    spark, warehouse, tmp_path, count
):
    folder = str(tmp_path / "exports")
    exported_dfs = export.export_copies(
        frame(spark, FLOWER, [{}] * count), folder, f"null_rows_{count}"
    )
    with Monitor(warehouse).job("export") as run:
        export.check_copies(exported_dfs, folder, run)
    assert (
        collect_values(Monitor(warehouse).calls().where("kind = 'quality'"), "passed")
        == [count > 0] * 4
    )


def test_quality_gate_ignores_arrival_order_and_records_rejected_batches(
    spark, warehouse, awkward_dir
):
    measurements = read_input(spark, awkward_dir, "measurements")
    in_first_load = col("batch_id").isin("b2", "b4")
    publish_passing_deliveries(warehouse, measurements.where(in_first_load))
    published_df = publish_passing_deliveries(
        warehouse, measurements.where(~in_first_load)
    )
    actual_df = published_df.select(
        "source", "batch_id", "specimen_id", *FLOWER_COLUMNS
    )
    assert_matches_sql(actual_df, sql.LAST_PASSING_DELIVERIES, awkward_dir)
    rejected = dict(
        rows_of(warehouse.read("published_refused"), "batch_id", "failed_checks")
    )
    assert (rejected["b3"], rejected["b6"]) == (["row_count"], ["positive_minimums"])
    assert rejected.keys().isdisjoint({"b1", "b2", "b4", "b5"})
