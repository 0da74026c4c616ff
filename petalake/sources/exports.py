"""Data exchange with external systems through files and JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import json_object_keys
from pyspark.sql.types import StructType

# Spark's default format truncates to milliseconds. Write-only: the default parser handles this format and is faster.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# A Unicode noncharacter, reserved for internal use and not expected in real data.
_SENTINEL_CHAR = "\ufdd0"

# Spark's CSV defaults trim whitespace, escape quotes with a backslash and treat NUL as a special character.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": _SENTINEL_CHAR,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "csv": {**_LOSSLESS_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
}

# Null is written as an unquoted empty field and the empty string as "". The reader can only
# distinguish them if nullValue is set to something else.
_READ_OPTIONS = {
    "csv": {**_LOSSLESS_CSV_OPTIONS, "multiLine": "true", "nullValue": _SENTINEL_CHAR}
}


def write_folder(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` so that it round-trips losslessly through ``read_folder``. Fails if ``path`` already exists."""
    df.write.format(file_format).options(**_WRITE_OPTIONS.get(file_format, {})).save(
        path
    )


def read_folder(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read files with an explicit schema. Malformed records fail the job instead of being parsed as nulls."""
    reader = spark.read.format(file_format).schema(schema).option("mode", "FAILFAST")
    return reader.options(**_READ_OPTIONS.get(file_format, {})).load(path)


def read_stored_columns(spark: SparkSession, path: str, file_format: str) -> list[str]:
    """Return the column names of ``write_folder`` output, from the file footer, CSV header or first JSON record."""
    if file_format == "json":
        first_row = spark.read.text(path).select(json_object_keys("value")).first()
        return first_row and first_row[0] or []
    return (
        spark.read.format(file_format)
        .options(**_READ_OPTIONS.get(file_format, {}))
        .load(path)
        .columns
    )


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a full JDBC table over parallel connections, range-partitioned on the integer ``partition_column``.

    ``table`` and ``partition_column`` are used verbatim and must be valid in the database's SQL dialect.
    """
    options = dict(properties or {})
    bounds_query = f"(SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest FROM {table}) extent"
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=options
    ).first()
    if lower_bound is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(
        url,
        table,
        partition_column,
        lower_bound,
        upper_bound,
        connections,
        properties=options,
    )
