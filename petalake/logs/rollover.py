"""Numbered log indices that roll over by age or size.

Each rollover boundary depends on the previous one, which would normally require a sequential scan. Instead,
totals per time block identify the few blocks that may contain a boundary, and every other block is aggregated
to one row. Each remaining row is then linked to its successor: the row where an index starting at it would roll
over. Following those links from the first document gives the actual boundaries.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from petalake.functions.numbers import integer_divide
from petalake.functions.times import DAY, MICROSECOND
from petalake.logs.store import GIGABYTE, text_bytes
from petalake.operators.chains import follow_path
from petalake.operators.ordered import position, scan_in_order, sum_before
from petalake.schemas import LONG, build_schema
from petalake.sources.inputs import create_df_from_records
from petalake.sources.scratch import Snapshot, snapshot

# Caps the number of block totals collected to the driver and block ids broadcast.
_DEFAULT_BLOCK_COUNT = 65_536


def compute_rollover_indices(
    documents: DataFrame, max_age: timedelta = DAY, max_bytes: int = GIGABYTE
) -> DataFrame:
    """Return one row per index with its number, time range, document count, size and write index flag.

    In arrival order, a document triggers a rollover if the current index was opened at least ``max_age``
    earlier or has already reached ``max_bytes``.
    """
    if max_age <= timedelta(0) or max_bytes <= 0:
        raise ValueError("The age and size limits of an index must be above 0")
    size = col("size")
    scans = {
        "node": position(),
        "bytes_before": sum_before(size),
        "docs_before": sum_before(col("docs")),
    }
    with snapshot(
        aggregate_non_boundary_blocks(documents, max_age, max_bytes)
    ) as aggregated:
        arrivals = snapshot(
            scan_in_order(aggregated, [], ["time", "log_id"], **scans).drop("log_id")
        )
    index_starts = follow_path(
        _find_next_index_starts(arrivals, max_age, max_bytes), start=1
    )
    # All index statistics can be derived from the times and running totals of its first and last rows.
    boundary_rows = arrivals.rows.join(
        _get_index_bounds(index_starts, arrivals.row_count), "node"
    )
    return boundary_rows.groupBy("index_number").agg(
        timestamp_micros(F.min("time")).alias("opened_at"),
        timestamp_micros(F.max("time")).alias("last_received"),
        (F.max(col("docs_before") + col("docs")) - F.min("docs_before")).alias(
            "doc_count"
        ),
        (F.max(col("bytes_before") + size) - F.min("bytes_before")).alias("text_bytes"),
        (col("index_number") == index_starts.row_count).alias("is_write_index"),
    )


def aggregate_non_boundary_blocks(
    documents: DataFrame,
    max_age: timedelta,
    max_bytes: int,
    blocks: int = _DEFAULT_BLOCK_COUNT,
) -> DataFrame:
    """Return ``time``, ``size`` and ``docs`` per document in blocks where an index may start, otherwise per block."""
    doc_sizes = documents.select(
        "log_id", unix_micros("received_at").alias("time"), text_bytes().alias("size")
    )
    min_time, max_time = doc_sizes.agg(
        zeroifnull(F.min("time")), zeroifnull(F.max("time"))
    ).first()
    binned = doc_sizes.withColumn(
        "block",
        integer_divide(
            col("time") - min_time, lit((max_time - min_time) // blocks + 1)
        ),
    )
    aggregations = (
        F.min("time").alias("start"),
        F.max("time").alias("time"),
        F.sum("size").alias("size"),
    )
    totals = snapshot(
        binned.groupBy("block").agg(*aggregations, count("*").alias("docs"))
    ).rows
    candidate_ids = _find_boundary_blocks(
        sorted(totals.collect()), max_age // MICROSECOND, max_bytes
    )
    candidates = broadcast(
        create_df_from_records(
            documents.sparkSession, zip(candidate_ids), build_schema(block=LONG)
        )
    )
    candidate_docs = binned.join(candidates, "block", "semi").withColumn("docs", lit(1))
    return candidate_docs.unionByName(
        totals.join(candidates, "block", "anti"), allowMissingColumns=True
    ).drop("block", "start")


def _find_boundary_blocks(
    totals: Sequence[Row], max_age_micros: int, max_bytes: int
) -> list[int]:
    """Return the blocks between each index's earliest and latest possible start. These bounds diverge only slowly."""
    end_times = [block.time for block in totals]
    bytes_before = [0, *accumulate(block.size for block in totals)]
    candidates: list[Row] = []
    earliest = latest = covered_until = 0
    while earliest < len(totals):
        time_limit = totals[earliest].start + max_age_micros
        byte_limit = bytes_before[earliest] + max_bytes
        next_earliest = min(
            bisect_left(end_times, time_limit),
            bisect_left(bytes_before, byte_limit) - 1,
        )
        if next_earliest <= earliest or latest >= len(totals):
            candidates += totals[max(earliest, covered_until) :]
            break
        candidates += totals[max(earliest, covered_until) : latest + 1]
        time_limit = end_times[latest] + max_age_micros
        byte_limit = bytes_before[latest + 1] + max_bytes
        earliest = next_earliest
        covered_until = latest + 1
        latest = min(
            bisect_left(end_times, time_limit), bisect_left(bytes_before, byte_limit)
        )
    return [block.block for block in candidates]


def _find_next_index_starts(
    arrivals: Snapshot, max_age: timedelta, max_bytes: int
) -> DataFrame:
    """For each document, find the document that would trigger the rollover of an index starting there.

    Documents and their rollover limits are sorted along a time axis and a cumulative bytes axis. A running
    count of the documents before each limit avoids a range join.
    """
    axes = [(col("time"), max_age // MICROSECOND), (col("bytes_before"), max_bytes)]
    points = (
        struct(
            lit(axis).alias("axis"),
            (start + offset).alias("at"),
            lit(int(offset == 0)).alias("documents"),
        )
        for axis, (start, limit) in enumerate(axes)
        for offset in (0, limit)
    )
    exploded = arrivals.rows.select("node", inline(array(*points)))
    running_counts = scan_in_order(
        exploded,
        ["axis"],
        ["at", "documents", "node"],
        fitting=sum_before(col("documents")),
    )
    successor = when(F.min("fitting") < arrivals.row_count, F.min("fitting") + 1)
    return (
        running_counts.where(col("documents") == 0)
        .groupBy("node")
        .agg(successor.alias("successor"))
    )


def _get_index_bounds(index_starts: Snapshot, row_count: int) -> DataFrame:
    """Return the first and last row of every index. An index ends just before the next one starts."""
    node = col("node")
    step = col("step")

    def make_bound(node_id: Column, index_number: Column) -> Column:
        return struct(
            node_id.cast("long").alias("node"),
            index_number.cast("int").alias("index_number"),
        )

    last_index_end = make_bound(lit(row_count), lit(index_starts.row_count))
    index_end = when(step > 0, make_bound(node - 1, step)).otherwise(last_index_end)
    return index_starts.rows.select(
        inline(array(make_bound(node, step + 1), index_end))
    )
