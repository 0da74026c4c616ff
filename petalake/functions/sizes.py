"""Estimates of the uncompressed in-memory size of values."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, col, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_SLOT_BYTES = 8


def value_bytes(value: Column, data_type: DataType) -> Column:
    """Recursively estimate the size in bytes: a fixed-width slot per value plus string and binary lengths."""
    slot_bytes = lit(_SLOT_BYTES).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        content_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = reduce(
            operator.add,
            (value_bytes(value[field.name], field.dataType) for field in data_type),
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, item: acc + value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        content_bytes = octet_length(to_json(value))
    else:
        return slot_bytes
    return slot_bytes + coalesce(content_bytes, lit(0))


def row_bytes(schema: StructType) -> Column:
    """Estimate the row size in bytes across all columns in ``schema``."""
    return reduce(
        operator.add, (value_bytes(col(field.name), field.dataType) for field in schema)
    )
