"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from petalake.monitoring.monitor import Monitor
from petalake.schemas import INPUT_SCHEMAS
from petalake.sources.tables import StagedWrite, Table
from petalake.sources.warehouse import Warehouse

NAN = math.nan
INF = math.inf

# Force the large-data code paths: no input is small enough for a broadcast or a plain window.
LARGE_DATA_SETTINGS = {
    "spark.petalake.broadcast.bytes": "0",
    "spark.petalake.window.rows": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

Record = Mapping[str, Any]


def at(day: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(days=day, **offset)


def pairs(*entries: tuple[str | None, Any]) -> list[dict[str, Any]]:
    return [{"name": name, "value": value} for name, value in entries]


def frame(
    spark: SparkSession,
    schema: StructType | str,
    records: Iterable[Record | Sequence[Any]],
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Missing columns are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(struct.names, record))
        for record in records
    ]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def inject_failure(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Return a copy of ``df`` that fails with "planned stop" when a task reaches ``value`` in ``column``."""
    error_expr = when(col(column) == value, raise_error("planned stop"))
    return df.repartition(2).withColumn(column, error_expr.otherwise(col(column)))


def write_records(path: Path, table_name: str, records: Iterable[Record]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(
            list(records), to_arrow_schema(INPUT_SCHEMAS[table_name])
        ),
        path,
    )


def write_inputs(folder: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_records(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def _to_tuples(table: pyarrow.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value: Any) -> tuple:
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    if isinstance(value, (list, tuple, dict)):
        return (
            1,
            *map(_sort_key, value.values() if isinstance(value, dict) else value),
        )
    return (0,) if value is None else (1, value)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timezone-aware timestamps."""
    return sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()), key=_sort_key
    )


def collect_values(df: DataFrame, column: str) -> list[Any]:
    return [value for (value,) in rows_of(df, column)]


def collect_events(warehouse: Warehouse) -> list[tuple[str, str]]:
    """Return the kind and subject of each monitoring event logged by jobs, in chronological order."""
    return [
        event[1:]
        for event in rows_of(Monitor(warehouse).calls(), "called_at", "kind", "subject")
    ]


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return sorted(_to_tuples(run_sql(sql, data_dir)), key=_sort_key)


def _values_match(found: Any, expected: Any) -> bool:
    if isinstance(found, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order. Doubles are compared with a tolerance, and NaN equals NaN."""
    actual_rows = rows_of(df)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert_rows(df, _to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_written_to(name: str) -> Iterator[list[str]]:
    """Capture the physical plan of every write to the table ``name`` within the context."""
    plans: list[str] = []
    original_draft = Table.draft

    def draft_spy(table: Table, df: DataFrame) -> StagedWrite:
        if table.location.endswith(name):
            plans.append(get_physical_plan(df))
        return original_draft(table, df)

    with patch.object(Table, "draft", draft_spy):
        yield plans
