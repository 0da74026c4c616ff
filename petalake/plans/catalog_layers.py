"""Publish the medallion layers as catalog tables for SQL-only consumers, with one schema per target."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from petalake.functions.numbers import finite_or_null
from petalake.layers.gold import species_summary
from petalake.layers.silver import INGEST_COLUMNS, clean_rows
from petalake.monitoring.monitor import Monitor
from petalake.plans.medallion import LAYERS
from petalake.quality.rules import AVERAGE_COLUMNS
from petalake.schemas import MEASURES
from petalake.sources.catalog import read_catalog_table
from petalake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Target:
    """A deployment environment with its ``[catalog.]schema`` and its bronze, silver and gold table names."""

    name: str
    schema: str
    tables: Sequence[str] = LAYERS

    def table_names(self) -> list[str]:
        """Return the qualified table name of each layer."""
        return [f"{self.schema}.{table}" for table in self.tables]


def publish_layers(
    warehouse: Warehouse, target: Target, measurements_df: DataFrame
) -> None:
    """Overwrite the data and schema of the target's three tables, reading each upstream layer from the catalog."""
    bronze, silver, gold = target.table_names()
    with Monitor(warehouse, target.name).job("catalog_publish", schema=target.schema):
        warehouse.table(bronze).replace(measurements_df)
        warehouse.table(silver).replace(
            clean_rows(read_catalog_table(warehouse.spark, bronze)).drop(
                *INGEST_COLUMNS
            )
        )
        warehouse.table(gold).replace(
            species_summary(read_catalog_table(warehouse.spark, silver))
        )


def vacuum_replaced_versions(
    warehouse: Warehouse, targets: Sequence[Target], grace_period: timedelta
) -> None:
    """Wait ``grace_period`` for readers to finish, then delete the table versions this run wrote and replaced."""
    time.sleep(grace_period.total_seconds())
    for target in targets:
        for table_name in target.table_names():
            warehouse.table(table_name).reclaim(grace_period)


def describe_layers(spark: SparkSession, targets: Sequence[Target]) -> DataFrame:
    """Return each catalog table's columns, row count and the sum of the absolute values of its finite measures."""

    def describe_table(target: Target, layer: str, table_name: str) -> DataFrame:
        df = read_catalog_table(spark, table_name)
        abs_values = (
            F.abs(finite_or_null(col(column)))
            for column in (*MEASURES, *AVERAGE_COLUMNS)
            if column in df.columns
        )
        metadata = {
            "target": target.name,
            "layer": layer,
            "table_name": table_name,
            "column_names": df.columns,
        }
        return df.agg(
            *(lit(value).alias(column) for column, value in metadata.items()),
            count("*").alias("row_count"),
            sum(zeroifnull(F.sum(abs_value)) for abs_value in abs_values).alias(
                "abs_total"
            ),
        )

    summary_dfs = (
        describe_table(target, *layer)
        for target in targets
        for layer in zip(LAYERS, target.table_names())
    )
    return reduce(DataFrame.unionByName, summary_dfs)
