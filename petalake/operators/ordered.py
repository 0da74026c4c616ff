"""Running totals, row numbers and previous values for groups of any size.

A window function sorts each group in a single task. This module first splits the sort key range into
roughly equal blocks, runs windows within each block, and combines the results using a small table of
block totals. A skewed group with a third of the rows is spread across a third of the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, greatest, lit, struct

from petalake.operators.lookup import join_null_safe
from petalake.operators.ranges import sample_bounds, with_range_index
from petalake.session import get_shuffle_partitions
from petalake.settings import Settings
from petalake.sources.scratch import Snapshot

_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 32_768

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """An ``aggregate`` of ``value`` over a window ``frame`` within each group.

    ``combine`` merges the partial result carried from other blocks with the result for the row's own block.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int]


def position() -> Scan:
    """Build a scan for the 1-based row number within the group."""
    return Scan(
        lit(1),
        F.sum,
        lambda carried, local: _add_null_safe(carried, local) + 1,
        _PRECEDING_ROWS,
    )


def sum_before(value: Column) -> Scan:
    """Build a scan for the running sum of the group's preceding rows, which is 0 for the first row."""
    return Scan(value, F.sum, _add_null_safe, _PRECEDING_ROWS)


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum non-null value in the group's preceding rows.

    For a struct whose leading fields are the sort columns, this gives the previous row, like ``lag``.
    """
    return Scan(value, F.max, greatest, _PRECEDING_ROWS)


def group_sum(value: Column) -> Scan:
    """Build a scan for the sum over the entire group."""
    return Scan(value, F.sum, coalesce, _ALL_ROWS)


def scan_in_order(
    source: DataFrame | Snapshot, by: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed within each ``by`` group in ascending ``order``.

    ``order`` must uniquely identify rows within a group. The source is shuffled once but read several
    times, so pass a snapshot if it is expensive to compute.
    """
    df = source.rows if isinstance(source, Snapshot) else source
    row_count = source.row_count if isinstance(source, Snapshot) else source.count()
    block_count = min(
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        _MAX_BLOCKS,
        max(row_count, 1),
    )
    sort_key = struct(*by, *order)
    blocked_df = with_range_index(
        df, "_block", sort_key, sample_bounds(df, sort_key, block_count, row_count)
    )

    local_columns = _build_window_columns([*by, "_block"], order, scans)
    carries_df = broadcast(_compute_block_carries(blocked_df, by, scans))
    return join_null_safe(
        blocked_df.withColumns(local_columns), carries_df, [*by, "_block"], "left"
    ).select(
        *df.columns,
        *(
            scan.combine(col(f"_carried_{name}"), col(name)).alias(name)
            for name, scan in scans.items()
        ),
    )


def scan_summary(
    summary: Snapshot, by: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Apply scans to aggregated data, using ``scan_in_order`` if it is large and a plain window otherwise."""
    if summary.row_count > Settings.of(summary.rows.sparkSession).window_rows:
        return scan_in_order(summary, by, order, **scans)
    window_columns = _build_window_columns(by, order, scans)
    return summary.rows.withColumns(
        {
            name: scan.combine(lit(None), window_columns[name])
            for name, scan in scans.items()
        }
    )


def _build_window_columns(
    by: Sequence[str], order: Sequence[str], scans: Mapping[str, Scan]
) -> dict[str, Column]:
    window = Window.partitionBy(*by).orderBy(*order)
    return {
        name: scan.aggregate(scan.value).over(window.rowsBetween(*scan.frame))
        for name, scan in scans.items()
    }


def _compute_block_carries(
    blocked_df: DataFrame, by: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    """Compute the partial aggregates carried into each block for groups that span multiple blocks.

    Only a block's first and last groups can cross its boundaries, so the result has at most two rows
    per block, regardless of table size.
    """
    totals_df = blocked_df.groupBy(*by, "_block").agg(
        *(scan.aggregate(scan.value).alias(name) for name, scan in scans.items())
    )
    window = Window.partitionBy(*by).orderBy("_block")
    carries = {
        f"_carried_{name}": scan.aggregate(col(name)).over(
            window.rowsBetween(*scan.frame)
        )
        for name, scan in scans.items()
    }
    spans_blocks = count("*").over(window.rowsBetween(*_ALL_ROWS)) > 1
    return (
        totals_df.withColumns({**carries, "_spans": spans_blocks})
        .where("_spans")
        .select(*by, "_block", *carries)
    )


def _add_null_safe(carried: Column, local: Column) -> Column:
    return coalesce(carried, lit(0)) + coalesce(local, lit(0))
