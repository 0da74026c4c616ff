"""Helpers for running vectorized kernels in Spark tasks on Arrow batches of bounded size."""

import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from petalake.llm.arrays import iter_slices

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

Kernel = Callable[..., pa.Array]

BATCH_BYTES = 4 << 20
SLICE_BYTES = 512 << 10
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def make_batch_udf(
    spark: SparkSession,
    kernel: Kernel,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that takes a string or binary column, followed by any additional columns.

    The kernel receives about ``slice_bytes`` of complete values per call and returns one result per value. It is
    broadcast together with its bound model, so each Python worker loads the model once. The caller is
    responsible for keeping the model small enough to broadcast.
    """
    limit_arrow_batch_size(spark)
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)
    kernel_bc = spark.sparkContext.broadcast(_PickleByValue(kernel))

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        chunks = iter_slices(columns[0], slice_bytes)
        results = [
            kernel_bc.value(*(column[chunk] for column in columns)).cast(arrow_type)
            for chunk in chunks
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    return arrow_udf(apply_kernel, data_type)


class _PickleByValue:
    """A cloudpickle wrapper that unpickles as the wrapped value. A plain broadcast pickles classes by reference."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)
