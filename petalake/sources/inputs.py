"""Readers for input tables delivered by upstream systems."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from petalake.schemas import INPUT_SCHEMAS


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, either a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_input_path(data_dir, name)
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read input tables into a dict keyed by name, as expected by ``Warehouse``."""
    return {name: read_input(spark, data_dir, name) for name in names}


def read_input_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, for schema validation jobs."""
    return spark.read.parquet(get_input_path(data_dir, name))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def create_values_df(
    spark: SparkSession, column: str, values: Sequence[Any]
) -> DataFrame:
    """Create a DataFrame with one row per value. Union it with a table before grouping to preserve empty groups."""
    return spark.range(0, 1, 1, 1).select(explode(lit(list(values))).alias(column))


def create_df_from_records(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local records, e.g. job parameters. Uses Arrow to avoid starting Python workers."""
    record_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    if not record_dicts:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(record_dicts, to_arrow_schema(schema)), schema
    ).coalesce(1)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (col(field.name) if field.name in existing_columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )
