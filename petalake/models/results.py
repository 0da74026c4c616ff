"""Store inference results in a single table, keyed by model name and run stamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_seconds

from petalake.functions.times import as_utc, timestamp_literal, utc_date, format_utc
from petalake.operators.lookup import join_lookup
from petalake.operators.merge import replace_groups
from petalake.sources.scratch import snapshot
from petalake.sources.warehouse import Warehouse

# Equivalent Spark and Python formats for the run stamp (the run time in UTC).
_STAMP_PATTERN = "yyyyMMdd_HHmmss"
_STAMP_FORMAT = "%Y%m%d_%H%M%S"


def run_stamp(run_time: datetime) -> str:
    """Format a run time as the UTC stamp that identifies the run's results."""
    return as_utc(run_time).strftime(_STAMP_FORMAT)


class ResultsStore:
    """Inference results table. Most runs are small, so it is partitioned by date, not run, to avoid small files."""

    def __init__(self, warehouse: Warehouse, name: str = "inference_results"):
        self.table = warehouse.table(name, partition_by="run_date")

    def save(self, results: DataFrame) -> None:
        """Upsert results from any number of runs, keeping only the latest run for each model and stamp."""
        run_keys = ["model_name", "inference_timestamp"]
        run_time = col("inference_timestamp")
        latest_per_second = results.groupBy("model_name", unix_seconds(run_time)).agg(
            F.max(run_time).alias(run_keys[1])
        )
        with snapshot(latest_per_second.select(*run_keys)) as latest_runs:
            latest_results = _with_run_columns(
                join_lookup(results, latest_runs, run_keys, "semi")
            )
            replace_groups(
                self.table,
                latest_results,
                ["model_name", "run_stamp", "run_date"],
                precedence=run_time,
            )

    def save_run(
        self, results: DataFrame, model_name: str, run_time: datetime
    ) -> DataFrame:
        """Upsert one run like ``save``, but in a single pass without a shuffle.

        Returns the rows stored for the run's model and stamp afterwards.
        """
        stamp = run_stamp(run_time)
        run_date = as_utc(run_time).date()
        run_metadata = {
            "model_name": lit(model_name),
            "inference_timestamp": timestamp_literal(run_time),
        }
        new_df = _with_run_columns(results.withColumns(run_metadata))
        existing_df = self.read_run(model_name, stamp) if self.table.exists() else None
        if existing_df is None or existing_df.isEmpty():
            self.table.append(new_df)
        elif existing_df.where(
            col("inference_timestamp") > timestamp_literal(run_time)
        ).isEmpty():
            other_runs = self.table.read([run_date]).where(
                ~_matches_run(model_name, stamp)
            )
            self.table.replace_partitions(
                other_runs.unionByName(new_df, allowMissingColumns=True), [run_date]
            )
        return self.read_run(model_name, stamp)

    def read_run(self, model_name: str, stamp: str) -> DataFrame:
        """Read the results for a model and stamp, scanning only that date's partition."""
        partition_df = self.table.read([datetime.strptime(stamp, _STAMP_FORMAT).date()])
        return partition_df.where(_matches_run(model_name, stamp))

    def run_summaries(self, prediction_col: str = "predicted_class") -> DataFrame:
        """Return the timestamp, row count and null prediction count for each stored run."""
        return (
            self.table.read()
            .groupBy("model_name", "run_stamp")
            .agg(
                F.max("inference_timestamp").alias("inference_timestamp"),
                count("*").alias("row_count"),
                count_if(col(prediction_col).isNull()).alias("unscored_count"),
            )
        )


def _with_run_columns(results: DataFrame) -> DataFrame:
    run_time = col("inference_timestamp")
    return results.withColumns(
        {
            "run_stamp": format_utc(run_time, _STAMP_PATTERN),
            "run_date": utc_date(run_time),
        }
    )


def _matches_run(model_name: str, stamp: str) -> Column:
    return (col("model_name") == model_name) & (col("run_stamp") == stamp)
