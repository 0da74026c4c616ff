"""Range partitioning helpers that split a sort key into ranges with roughly equal row counts."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

_SAMPLES_PER_RANGE = 16
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def sample_bounds(
    df: DataFrame, key: Column, num_ranges: int, row_count: int
) -> list[Any]:
    """Return the ``num_ranges - 1`` sorted range boundaries as JSON values. Each boundary starts a new range.

    Boundaries come from a sample whose expected size depends only on ``num_ranges``. They affect only
    load balancing, since every row always falls into exactly one range. Unlike the boundaries used by
    ``repartitionByRange``, they are stable when a plan is re-executed.
    """
    if num_ranges == 1:
        return []
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(row_count, 1))
    sample_df = df.select(key.alias("key")).sample(fraction=fraction, seed=0)
    sorted_keys_df = sample_df.agg(sort_array(collect_list("key")).alias("keys"))
    range_starts = transform(
        sequence(lit(0), lit(num_ranges - 1)),
        lambda index: get("keys", (index / num_ranges * size("keys")).cast("int")),
    )
    return json.loads(
        sorted_keys_df.select(to_json(range_starts, _LOSSLESS_JSON_OPTIONS)).first()[0]
    )[1:]


def bounds_array(bounds: Sequence[Any], key_type: DataType) -> Column:
    """Convert boundaries from ``sample_bounds`` to a sorted constant array."""
    return sort_array(
        from_json(lit(json.dumps(bounds)), ArrayType(key_type), _LOSSLESS_JSON_OPTIONS)
    )


def with_range_index(
    df: DataFrame, output_col: str, key: Column, bounds: Sequence[Any]
) -> DataFrame:
    """Add ``output_col``, the number of boundaries less than or equal to the row's key.

    The binary search is unrolled into one projection per bit of the result, so that it stays
    within whole-stage codegen.
    """
    indexed_df = df.withColumns({"_key": key, output_col: lit(0)})
    key_type = indexed_df.schema["_key"].dataType
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = bounds_array(bounds[2**bit - 1 :: 2 ** (bit + 1)], key_type)
        in_upper_half = when(get(midpoints, output_col) <= col("_key"), 1).otherwise(0)
        indexed_df = indexed_df.withColumn(
            output_col, 2 * col(output_col) + in_upper_half
        )
    return indexed_df.drop("_key")
