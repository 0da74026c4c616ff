"""Export bronze for downstream tools and verify that the data survives the round trip."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnan, lit

from petalake.functions.numbers import finite_or_null, count_true
from petalake.monitoring.monitor import JobRun
from petalake.schemas import FLOWER_COLUMNS, LABEL, MEASURES
from petalake.sources.catalog import read_catalog_table, write_catalog_table
from petalake.sources.exports import read_folder, read_stored_columns, write_folder

CATALOG_ROUTE = "sql"


def export_copies(
    bronze: DataFrame,
    folder: str,
    catalog_table: str,
    formats: Sequence[str] = ("parquet", "csv", "json"),
) -> dict[str, DataFrame]:
    """Write one subfolder per format and a catalog table, and return the reloaded exports keyed by route."""
    spark = bronze.sparkSession
    exports = {}
    for file_format in formats:
        write_folder(bronze, f"{folder}/{file_format}", file_format)
        exports[file_format] = read_folder(
            spark, f"{folder}/{file_format}", file_format, bronze.schema
        )
    write_catalog_table(bronze, catalog_table, f"{folder}/catalog")
    return {**exports, CATALOG_ROUTE: read_catalog_table(spark, catalog_table)}


def check_copies(exports: Mapping[str, DataFrame], folder: str, run: JobRun) -> None:
    """Emit a quality event per export, checking that it is non-empty and stores the required columns."""
    for route, df in exports.items():
        in_catalog = route == CATALOG_ROUTE
        columns = (
            df.columns
            if in_catalog
            else read_stored_columns(df.sparkSession, f"{folder}/{route}", route)
        )
        has_required = set(FLOWER_COLUMNS) <= set(columns)
        # An export with a missing column may not be readable at all.
        checks = {"required_columns": has_required} | (
            {"not_empty": _has_rows(df)} if has_required else {}
        )
        run.report_quality(f"export_{route}", all(checks.values()), checks)


def _has_rows(df: DataFrame) -> bool:
    """Check for rows, stopping at the first non-empty split. ``isEmpty`` would launch a task on every split."""
    return bool(df.select().take(1))


def compute_fingerprints(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Compute reconciliation metrics per route and species to detect lost nulls, NaNs, padding or precision."""
    measures = [col(measure) for measure in MEASURES]
    combined = reduce(
        DataFrame.unionByName,
        (df.withColumn("route", lit(route)) for route, df in exports.items()),
    )
    return combined.groupBy("route", LABEL).agg(
        count("*").alias("row_count"),
        F.sum(count_true(measure.isNull() for measure in measures)).alias("null_cells"),
        F.sum(count_true(isnan(measure) for measure in measures)).alias("nan_cells"),
        count_distinct("source").alias("source_count"),
        F.sum(
            sum(
                coalesce(F.abs(finite_or_null(measure)), lit(0.0))
                for measure in measures
            )
        ).alias("abs_total"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )
