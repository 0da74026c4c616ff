"""Read raw log files into the log lines schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    monotonically_increasing_id,
    split,
    xxhash64,
)

from petalake.operators.ordered import position, scan_in_order
from petalake.schemas import LOG_LINES
from petalake.settings import Settings
from petalake.sources.inputs import conform_to_schema
from petalake.sources.scratch import snapshot


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the text files at ``<log_dir>/.../<application>/<host>/<file>``, numbering lines from 1 in each file.

    Large files are read in splits, so line numbers are derived from the split's start offset and the
    row order within the split. The snapshot keeps that order stable across task retries.
    """
    raw_lines = spark.read.option("recursiveFileLookup", True).text(log_dir)
    path_parts = split("_metadata.file_path", "/")
    lines = raw_lines.select(
        xxhash64("_metadata.file_path").alias("log_file_id"),
        element_at(path_parts, -3).alias("application"),
        element_at(path_parts, -2).alias("host"),
        lit(Settings.of(spark).environment).alias("environment"),
        col("value").alias("line"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
    )
    numbered = scan_in_order(
        snapshot(lines), ["log_file_id"], ["split_start", "place"], line_no=position()
    )
    return conform_to_schema(numbered, LOG_LINES)
