"""Helpers to read file streams, run foreachBatch jobs and backfill those jobs from input tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from petalake.operators.merge import compact
from petalake.schemas import INPUT_SCHEMAS
from petalake.sources.inputs import get_input_path
from petalake.sources.intake import (
    SourceFile,
    get_partition_options,
    read_files,
    register_new_files,
    escape_glob,
)
from petalake.sources.scratch import scratch_scope
from petalake.sources.tables import LoadId, Table
from petalake.sources.warehouse import Warehouse

StreamingJob = Callable[[DataFrame, Warehouse], StreamingQuery]

# A partition is compacted once this many micro-batches have each added a directory to it.
MAX_PIECES = 256

MAX_FILES_PER_BATCH = 10_000


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int = MAX_FILES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """Stream files from ``folder`` with an explicit schema, overriding ``maxFileAge`` so old files are not skipped."""
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d", **options
    ).load(folder)


def start_job(
    stream_df: DataFrame,
    tables: Sequence[Table],
    batch_handler: Callable[[DataFrame, LoadId], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch, triggered every ``interval`` or with ``availableNow`` if unset.

    ``tables`` are the tables the handler writes to; the checkpoint is stored under the first. On restart,
    Spark retries the unfinished micro-batch with the same load ID, and tables that already committed
    it skip the write. This gives exactly-once semantics.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in tables:
            compact(table, MAX_PIECES)
        with scratch_scope():
            batch_handler(batch_df, LoadId("stream", batch_id))

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{tables[0].location}/checkpoint"
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(process_batch).start()


def replay(
    warehouse: Warehouse,
    data_dir: str,
    table_name: str,
    job: StreamingJob,
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job from an input table, in roughly ``num_batches`` or more micro-batches.

    Each file is ingested exactly once, regardless of table size. Rerunning resumes an interrupted replay and
    picks up new or rewritten files, including those from a different ``data_dir``.

    Files are streamed in place, with two exceptions that are first copied to a staging directory: an initial load
    with fewer files than ``num_batches``, and rewritten files, since checkpoints track files by path only.
    """
    if num_batches < 1:
        raise ValueError(f"A replay needs at least one portion, not {num_batches}")
    spark = warehouse.spark
    schema = INPUT_SCHEMAS[table_name]
    input_path = get_input_path(data_dir, table_name)
    staging_dir = warehouse.location(f"{table_name}_inbox")
    file_batches, current_files = register_new_files(
        warehouse, f"{table_name}_stream", input_path
    )
    staged_urls: set[str] = set()
    for index, files in enumerate(_select_files_to_copy(file_batches, num_batches)):
        staged_urls.update(file.url for file in files)
        if (
            files_to_stage := sorted(current_files.intersection(files))
        ) and not warehouse.storage.exists(f"{staging_dir}/{index}"):
            _copy(
                warehouse,
                read_files(spark, input_path, files_to_stage, schema),
                f"{staging_dir}/{index}",
                num_batches,
            )

    def read_source(pattern: str, num_files: int, **options: str) -> DataFrame:
        files_per_batch = min(max(num_files // num_batches, 1), MAX_FILES_PER_BATCH)
        return read_stream(
            spark, pattern, schema, files_per_batch=files_per_batch, **options
        )

    # Use a glob so the input can be a single file and its path can change after the checkpoint is created.
    input_glob = f"{escape_glob(input_path[:-1])}[{input_path[-1]}]"
    source_df = read_source(
        input_glob,
        len(current_files),
        **get_partition_options(input_path, list(current_files)),
    )
    stream_df = source_df.where(
        ~col("_metadata.file_path").isin(*staged_urls)
    ).unionByName(read_source(f"{staging_dir}/*", len(staged_urls)))
    job(stream_df, warehouse).awaitTermination()


def _select_files_to_copy(
    file_batches: list[list[SourceFile]], min_files: int
) -> Iterator[list[SourceFile]]:
    seen_urls: set[str] = set()
    for index, files in enumerate(file_batches):
        too_few_files = index == 0 and len(files) < min_files
        yield [file for file in files if too_few_files or file.url in seen_urls]
        seen_urls.update(file.url for file in files)


def _copy(warehouse: Warehouse, df: DataFrame, target_dir: str, num_files: int) -> None:
    """Write ``df`` in its stored order to roughly ``num_files`` or more files and commit them atomically."""
    pending_dir = warehouse.storage.new_folder(warehouse.location("pending"), "inbox-")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
        pending_dir.location
    )
    pending_dir.hand_over(target_dir)
