"""Named queries that build the layers from the landing files or from the bronze measurements."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from petalake.layers import bronze, deliveries, export, gold, incremental, silver
from petalake.layers.gate import publish_passing_deliveries
from petalake.monitoring.monitor import Monitor
from petalake.operators.backlog import plan_loads
from petalake.quality.rules import AVERAGE_COLUMNS
from petalake.schemas import FLOWER_COLUMNS, LABEL
from petalake.settings import DEFAULT_RUN_TIME
from petalake.sources.inputs import read_input, read_input_as_stored
from petalake.sources.warehouse import Warehouse


def _build_landing_warehouse(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    return Warehouse(
        spark, output, {"landing_files": read_input(spark, data_dir, "landing_files")}
    )


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "bronze",
    strict: bool = False,
) -> DataFrame:
    """Load the landing CSV files into bronze, quarantining rejects and running five checks per file."""
    return bronze.ingest(
        _build_landing_warehouse(spark, data_dir, output), target=table, strict=strict
    )


def bronze_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five bronze checks on each landing CSV file without writing any tables."""
    files = deliveries.filter_by_format(
        read_input(spark, data_dir, "landing_files"), "csv"
    )
    return bronze.check_files(
        files,
        deliveries.csv_rows(files),
        deliveries.csv_refusals(deliveries.refused(files)),
    )


def landing_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 3
) -> DataFrame:
    """Load the landing CSV files into bronze incrementally, skip duplicates, and report each file's outcome."""
    root = Warehouse(spark, output).root
    loads = plan_loads(
        Warehouse(spark, root),
        "bronze_history",
        data_dir,
        "landing_files",
        "arrived_at",
        runs,
    )
    # Loads are idempotent, so it is always safe to finish by replaying the last one.
    for _, files in loads + loads[-1:]:
        incremental.load_new_files(Warehouse(spark, root), files)
    return incremental.ledger_report(Warehouse(spark, root))


def json_lines_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "bronze_json",
) -> DataFrame:
    """Load the JSON Lines deliveries into a bronze table, accepting either field name for each measure."""
    return bronze.ingest(
        _build_landing_warehouse(spark, data_dir, output),
        target=table,
        formats=["json"],
    )


def landing_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rejected CSV files and lines to the quarantine table, with the reason for each."""
    rejects = deliveries.csv_refusals(read_input(spark, data_dir, "landing_files"))
    return Warehouse(spark, output).publish(
        bronze.quarantine_table_name("bronze"), rejects
    )


def landing_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the columns of each landing CSV file differ from the expected schema."""
    return deliveries.csv_schema_report(read_input(spark, data_dir, "landing_files"))


def silver_transform(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "silver",
    strict: bool = False,
) -> DataFrame:
    """Clean the measurements, run the quality checks and publish the result as silver."""
    warehouse = Warehouse(
        spark,
        output,
        {"measurements": read_input_as_stored(spark, data_dir, "measurements")},
    )
    return silver.build_silver(warehouse, "measurements", table, strict=strict)


def silver_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rows rejected from silver, each with all the rules it violates."""
    rejects = silver.get_rejected_rows(read_input(spark, data_dir, "measurements"))
    published = Warehouse(spark, output).publish("silver_rejects", rejects)
    return published.select("specimen_id", "batch_id", *FLOWER_COLUMNS, "reasons")


def silver_quality_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the measurements to a table, then overwrite it in place with a quality score added to each row."""
    warehouse = Warehouse(spark, output)
    warehouse.table("scored_measurements").replace(
        read_input(spark, data_dir, "measurements")
    )
    return silver.score_in_place(warehouse, "scored_measurements", run_time)


def silver_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the measurements one load at a time and return the latest row for each specimen."""
    warehouse = Warehouse(spark, output)
    name = "silver_changes"
    for load, rows in plan_loads(
        warehouse, name, data_dir, "measurements", "batch_id", loads
    ):
        silver.merge_specimens(warehouse, rows, name, load)
    current = silver.current_specimens(warehouse, name)
    return current.select(
        "specimen_id", *FLOWER_COLUMNS, "ingestion_timestamp", "batch_id"
    )


def gold_aggregate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "gold",
    strict: bool = False,
) -> DataFrame:
    """Average the clean measurements per species, run the quality checks and publish the result as gold."""
    warehouse = Warehouse(
        spark,
        output,
        {"silver": silver.clean_rows(read_input(spark, data_dir, "measurements"))},
    )
    return gold.build_gold(warehouse, "silver", table, strict=strict)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Build the daily gold history incrementally, newest batches first to simulate late-arriving data."""
    warehouse = Warehouse(spark, output)
    name = "gold_history"
    for load, rows in reversed(
        plan_loads(warehouse, name, data_dir, "measurements", "batch_id", loads)
    ):
        gold.update_history(warehouse.table(name), silver.clean_rows(rows), load)
    return warehouse.read(name).select(
        "ingestion_date", LABEL, "new_records", *AVERAGE_COLUMNS, "count_records"
    )


def quality_gate_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish only the latest delivery that passes the quality checks for each source."""
    published = publish_passing_deliveries(
        Warehouse(spark, output), read_input(spark, data_dir, "measurements")
    )
    return published.select("source", "batch_id", "specimen_id", *FLOWER_COLUMNS)


def table_export_reload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    catalog_table: str | None = None,
) -> DataFrame:
    """Export bronze as Parquet, CSV, JSON and a catalog table, reload each, and return reconciliation metrics."""
    warehouse = Warehouse(spark, output)
    catalog_table = catalog_table or f"bronze_export_{uuid.uuid4().hex}"
    with Monitor(warehouse).job("bronze_export", catalog_table=catalog_table) as run:
        rows = read_input_as_stored(spark, data_dir, "measurements")
        folder = warehouse.new_location("exports")
        exports = export.export_copies(rows, folder, catalog_table)
        export.check_copies(exports, folder, run)
    return export.compute_fingerprints(exports)
