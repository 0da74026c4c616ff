"""Spark catalog tables and views, for SQL users who do not have this library."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_catalog_table(df: DataFrame, name: str, path: str) -> None:
    """Create the external catalog table ``name`` at ``path``. Fails if the table already exists."""
    df.write.format("parquet").option("path", path).saveAsTable(name)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view using Spark SQL."""
    return spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": name})


def define_view(
    spark: SparkSession,
    name: str,
    base_path: str,
    folder_groups: Mapping[tuple[str, ...], Sequence[str]],
    schema: StructType,
) -> None:
    """Atomically create or replace the view ``[catalog.]schema.name`` over Parquet folders under ``base_path``.

    No data is copied. ``folder_groups`` is keyed by missing columns, so each group has a single schema and readers
    need not open every file to infer it. Spark does not allow a view to replace a table, so no data can be lost.
    """

    def build_select(missing_columns: Sequence[str], source: str) -> str:
        exprs = (
            "NULL" if column.name in missing_columns else quote_identifier(column.name)
            for column in schema
        )
        casts = (
            f"CAST({expr} AS {column.dataType.simpleString()}) AS {quote_identifier(column.name)}"
            for expr, column in zip(exprs, schema)
        )
        return f"SELECT {', '.join(casts)} FROM {source}"

    def build_parquet_source(folders: Sequence[str]) -> str:
        pattern = quote_identifier(f"{base_path}/{{{','.join(folders)}}}")
        return f"parquet.{pattern} WITH ('basePath' = {_quote_literal(base_path)})"

    selects = [
        build_select(missing_columns, build_parquet_source(folders))
        for missing_columns, folders in folder_groups.items()
    ] or [build_select(schema.names, "range(0)")]
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER({_quote_literal(name.rpartition('.')[0])})"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW IDENTIFIER({_quote_literal(name)}) AS {' UNION ALL '.join(selects)}"
    )


def quote_identifier(identifier: str) -> str:
    """Quote an identifier with backticks so that Spark treats dots and spaces literally."""
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
