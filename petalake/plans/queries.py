"""Named queries that run the end-to-end pipelines."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from petalake.functions.times import timestamp_literal
from petalake.models.forest import ForestParams
from petalake.plans import announced, catalog_layers, medallion
from petalake.plans.five_stages import FiveStagePipeline
from petalake.plans.log_monitoring import monitor_logs
from petalake.schemas import DOUBLE, INT, LONG, STRING, build_schema
from petalake.settings import DEFAULT_RUN_TIME
from petalake.sources.inputs import create_df_from_records, read_input, read_inputs
from petalake.sources.warehouse import Warehouse

_STAGE_RESULTS_SCHEMA = build_schema(
    stage=STRING, position=INT, status=STRING, row_count=LONG, accuracy=DOUBLE
)


def medallion_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build bronze, silver and gold from the landing files, quarantining files that fail their checks."""
    return medallion.run_from_files(
        Warehouse(spark, output, read_inputs(spark, data_dir, "landing_files"))
    )


def medallion_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_key: str = "measurements",
    attempt: int = 1,
) -> DataFrame:
    """Resume a run by building its unfinished layers, and return the row counts of each layer."""
    warehouse = Warehouse(spark, output, read_inputs(spark, data_dir, "measurements"))
    medallion.resume_run(warehouse, "measurements", run_key, attempt)
    return medallion.count_layer_rows(warehouse, run_key)


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dev_schema: str = "flowers_dev",
    prod_schema: str = "flowers_prod",
    frozen_at: datetime = datetime(2025, 4, 1, tzinfo=timezone.utc),
    grace: timedelta = timedelta(0),
) -> DataFrame:
    """Publish the layers as of ``frozen_at`` to the dev and prod catalog schemas, then refresh prod with all data."""
    warehouse = Warehouse(spark, output)
    dev = catalog_layers.Target("dev", dev_schema)
    prod = catalog_layers.Target("prod", prod_schema)
    measurements_df = read_input(spark, data_dir, "measurements")
    as_of_df = measurements_df.where(
        col("ingestion_timestamp") < timestamp_literal(frozen_at)
    )
    for target, df in ((dev, as_of_df), (prod, as_of_df), (prod, measurements_df)):
        catalog_layers.publish_layers(warehouse, target, df)
    catalog_layers.vacuum_replaced_versions(warehouse, [dev, prod], grace)
    return catalog_layers.describe_layers(spark, [dev, prod])


def live_run_notifications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the layers with monitoring and return the chat notification cards for each step, without sending them."""
    return announced.preview_cards(
        Warehouse(spark, output, read_inputs(spark, data_dir, "measurements"))
    )


def five_stage_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    stage: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Run bronze, silver, gold, training and inference for a target, and return the status of each stage."""
    warehouse = Warehouse(
        spark, output, read_inputs(spark, data_dir, "landing_files", "scoring_samples")
    )
    results = FiveStagePipeline(warehouse, run_time, target, params).run(stage)
    return create_df_from_records(
        spark,
        (result[: len(_STAGE_RESULTS_SCHEMA)] for result in results),
        _STAGE_RESULTS_SCHEMA,
    )


def log_monitoring_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the log table, dashboard summaries and alert cards from raw logs, and return daily activity counts."""
    return monitor_logs(
        Warehouse(spark, output, read_inputs(spark, data_dir, "log_lines"))
    )
