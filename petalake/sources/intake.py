"""Source file tracking for incremental ingestion, so that jobs load new files and skip processed ones."""

from __future__ import annotations

import re
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.types import StructType

from petalake.sources.inputs import create_empty_df
from petalake.sources.warehouse import Warehouse


class SourceFile(NamedTuple):
    """An input file, identified by its URL, size and modification time."""

    url: str
    size: int
    modified_millis: int


def register_new_files(
    warehouse: Warehouse, job_name: str, location: str
) -> tuple[list[list[SourceFile]], set[SourceFile]]:
    """Register the files at ``location`` that are new to ``job_name`` as its next ingestion batch.

    Returns all batches, oldest first, and the files currently at ``location``. No file contents are read.
    """
    listing_df = warehouse.spark.read.format("binaryFile").load(location)
    metadata_columns = (
        "_metadata.file_path",
        "length",
        unix_millis("modificationTime"),
    )
    current_files = {
        SourceFile(*file) for file in listing_df.select(*metadata_columns).collect()
    }
    batches: list[list[SourceFile]] = []
    new_files = set(current_files)
    while (
        warehouse.has_decided(batch_key := f"{job_name}_intake_{len(batches)}")
        or new_files
        or not batches
    ):
        batches.append(
            [
                SourceFile(*file)
                for file in warehouse.decide_once(batch_key, lambda: sorted(new_files))
            ]
        )
        new_files.difference_update(batches[-1])
    return batches, current_files


def read_files(
    spark: SparkSession, location: str, files: list[SourceFile], schema: StructType
) -> DataFrame:
    """Read the given Parquet files from the table at ``location``."""
    if not files:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).options(**get_partition_options(location, files))
    return reader.parquet(*(escape_glob(unquote(file.url)) for file in files)).select(
        *schema.names
    )


def get_partition_options(location: str, files: list[SourceFile]) -> dict[str, str]:
    """Return the options needed to discover ``name=value`` partitions when not reading from the table root."""
    table_dir = location.rpartition("/")[2]
    return (
        {"basePath": location}
        if any("=" in file.url.rpartition(table_dir)[2] for file in files)
        else {}
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
