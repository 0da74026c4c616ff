"""Split a stored table into batches for an incremental job to load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from petalake.operators.ranges import bounds_array, sample_bounds
from petalake.schemas import INPUT_SCHEMAS
from petalake.sources.inputs import get_input_path
from petalake.sources.intake import read_files, register_new_files
from petalake.sources.tables import LoadId
from petalake.sources.warehouse import Warehouse


def plan_loads(
    warehouse: Warehouse,
    job_name: str,
    data_dir: str,
    table_name: str,
    range_column: str,
    num_loads: int,
) -> list[tuple[LoadId, DataFrame]]:
    """Split the input files discovered by each run of ``job_name`` into ``num_loads`` named loads of similar size.

    Loads are ascending ranges of ``range_column``. Rows with equal values stay together, and nulls go to the first
    load. Load names and range boundaries are persisted in the warehouse, so reprocessing a file, after a restart or
    alongside new files, produces identical loads. Tables skip any load that they have already applied.
    """
    if num_loads < 1:
        raise ValueError(f"A backlog needs at least one load, not {num_loads}")
    input_path = get_input_path(data_dir, table_name)
    file_batches, existing_files = register_new_files(warehouse, job_name, input_path)
    loads = []
    for batch_index, files in enumerate(file_batches):
        available_files = [file for file in files if file in existing_files]
        if available_files or not files:
            df = read_files(
                warehouse.spark, input_path, available_files, INPUT_SCHEMAS[table_name]
            )
            loads += _split_into_loads(
                warehouse,
                f"{job_name}_backlog_{batch_index}",
                df,
                range_column,
                num_loads,
            )
    return loads


def _split_into_loads(
    warehouse: Warehouse,
    batch_name: str,
    df: DataFrame,
    range_column: str,
    num_loads: int,
) -> list[tuple[LoadId, DataFrame]]:
    range_key = col(range_column)
    split_points = warehouse.decide_once(
        batch_name, lambda: sample_bounds(df, range_key, num_loads, df.count())
    )
    bounds = bounds_array(split_points, df.schema[range_column].dataType)
    bound_predicates = [
        range_key.isNotNull() & bounds[i].isNotNull() & (range_key >= bounds[i])
        for i in range(len(split_points))
    ]
    ranges = zip([lit(True), *bound_predicates], [*bound_predicates, lit(False)])
    return [
        (LoadId(f"{batch_name}-{i}"), df.where(gte_lower & ~gte_upper))
        for i, (gte_lower, gte_upper) in enumerate(ranges)
    ]
