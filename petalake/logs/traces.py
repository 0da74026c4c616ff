"""Reassemble multiline errors from log entries and the stack trace lines that follow them.

Files are split into chunks by line number, so a single shuffle both deduplicates lines and distributes
large files across many tasks. Only the last entry of each chunk is shuffled again, to identify
the entry whose stack trace continues into subsequent chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    sort_array,
    struct,
    transform,
    when,
)

from petalake.logs.levels import is_error
from petalake.logs.parsing import parse_lines

_CHUNK_KEY = ("log_file_id", "chunk")


def extract_errors_with_details(
    lines: DataFrame, lines_per_chunk: int = 4096
) -> DataFrame:
    """Return each ERROR or FATAL entry with its continuation lines, up to the next entry in the same file."""
    error_lines = _assign_lines_to_errors(_chunk_lines(lines, lines_per_chunk))
    detail = col("detail")
    entry_aggs = (
        F.max("logged_at").alias("logged_at"),
        F.max("message").alias("message"),
    )
    partial_traces = error_lines.groupBy(*_CHUNK_KEY, "entry_no").agg(
        *entry_aggs,
        count(detail).alias("detail_lines"),
        _concat_ordered("line_no", detail).alias("detail"),
    )
    return partial_traces.groupBy("log_file_id", col("entry_no").alias("line_no")).agg(
        *entry_aggs,
        F.sum("detail_lines").alias("detail_lines"),
        _concat_ordered("chunk", detail).alias("error_details"),
    )


def _chunk_lines(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Return one row per chunk with its deduplicated ``lines``, dropping the text of non-error entries."""
    is_entry = col("logged_at").isNotNull()
    line = struct(
        "line_no",
        "logged_at",
        when(is_entry & is_error(col("level")), col("message")).alias("message"),
        when(~is_entry, col("line")).alias("detail"),
    )
    parsed = parse_lines(
        lines.where(col("log_file_id").isNotNull() & col("line").isNotNull())
    )
    chunk = floor(col("line_no") / lines_per_chunk).alias("chunk")
    return parsed.groupBy("log_file_id", chunk).agg(collect_set(line).alias("lines"))


def _entry_marker(line: Column) -> Column:
    """Return a ``(line_no, is_error)`` struct for a log entry, or null for a continuation line."""
    marker = struct(
        line["line_no"].alias("line_no"), line["message"].isNotNull().alias("is_error")
    )
    return when(line["logged_at"].isNotNull(), marker)


def _assign_lines_to_errors(chunks: DataFrame) -> DataFrame:
    """Return error entries and their continuation lines, tagged with the entry's line number as ``entry_no``."""
    preceding_chunks = (
        Window.partitionBy("log_file_id")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_entry = array_max(transform("lines", _entry_marker))
    open_errors = chunks.select(
        *_CHUNK_KEY, F.max(last_entry).over(preceding_chunks).alias("open")
    ).where("open.is_error")
    lines = chunks.join(open_errors, list(_CHUNK_KEY), "left").select(
        *_CHUNK_KEY, "open", explode("lines").alias("line")
    )
    current_entry = F.max(_entry_marker(col("line"))).over(
        Window.partitionBy(*_CHUNK_KEY).orderBy("line.line_no")
    )
    error_lines = lines.withColumn("owner", coalesce(current_entry, "open")).where(
        "owner.is_error"
    )
    return error_lines.select(
        *_CHUNK_KEY, col("owner.line_no").alias("entry_no"), "line.*"
    )


def _concat_ordered(order_by: str, text: Column) -> Column:
    """Aggregate non-null ``text`` values into a newline-separated string sorted by ``order_by``; null if none."""
    sorted_parts = sort_array(
        collect_list(when(text.isNotNull(), struct(order_by, text.alias("text"))))
    )
    return when(count(text) > 0, array_join(sorted_parts["text"], "\n"))
