"""Read delivered files from storage as landing table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
    xxhash64,
)

from petalake.layers.deliveries import HEADER, has_exact_header
from petalake.operators.lookup import join_lookup
from petalake.sources.scratch import snapshot

_FILE_PATH_PATTERN = r"([^/]*)/([^/]*)\.(csv|json)\z"


def read_delivery_folder(
    spark: SparkSession,
    folder: str,
    max_whole_bytes: int = 32 << 20,
    lines_per_part: int = 20_000,
) -> DataFrame:
    """Read the files matching ``<folder>/.../<source>/<batch>.csv`` or ``.json``.

    A file larger than ``max_whole_bytes`` is read in parallel and split into several rows with the same ``file_id``,
    each a well-formed file on its own. Splitting does not affect the bronze rows or their check results.
    """

    def read_files(file_format: str) -> DataFrame:
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": "*.{csv,json}",
            "lineSep": "\n",
        }
        metadata = {
            "path": col("_metadata.file_path"),
            "arrived_at": col("_metadata.file_modification_time"),
        }
        return (
            spark.read.format(file_format)
            .options(**options)
            .load(folder)
            .withColumns(metadata)
        )

    def extract_path_part(group: int) -> Column:
        return url_decode(
            replace(
                regexp_extract("path", _FILE_PATH_PATTERN, group), lit("+"), lit("%2B")
            )
        )

    is_small = col("_metadata.file_size") <= max_whole_bytes
    small_files = (
        read_files("binaryFile")
        .where(is_small)
        .select("path", "arrived_at", col("content").cast("string"))
    )
    return small_files.union(
        _split_into_chunks(read_files("text").where(~is_small), lines_per_part)
    ).select(
        xxhash64("path", "arrived_at").alias("file_id"),
        "path",
        extract_path_part(1).alias("source"),
        extract_path_part(2).alias("batch_id"),
        "arrived_at",
        extract_path_part(3).alias("file_format"),
        "content",
    )


def _split_into_chunks(text: DataFrame, lines_per_part: int) -> DataFrame:
    """Group lines into chunks, repeating the CSV header in each. If the header is bad, keep only the first chunk."""
    lines = text.withColumns(
        {
            "split": col("_metadata.file_block_start"),
            "place": monotonically_increasing_id(),
        }
    )
    ordered_lines = sort_array(collect_list(struct("place", "value")))["value"]
    chunks = snapshot(
        lines.groupBy(
            "path",
            "arrived_at",
            "split",
            expr(f"place DIV {lines_per_part}").alias("part"),
        ).agg(concat(array_join(ordered_lines, "\n"), lit("\n")).alias("content"))
    ).rows
    position = struct("split", "part")
    header_checks = chunks.groupBy("path").agg(
        F.min(position).alias("head"), min_by(has_exact_header(), position).alias("ok")
    )
    is_first_or_json = (position == col("head")) | col("path").endswith(".json")
    content = when(is_first_or_json, col("content")).otherwise(
        concat(lit(f"{HEADER}\n"), "content")
    )
    output_chunks = join_lookup(chunks, snapshot(header_checks), ["path"]).where(
        is_first_or_json | col("ok")
    )
    return output_chunks.select("path", "arrived_at", content.alias("content"))
