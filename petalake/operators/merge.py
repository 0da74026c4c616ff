"""Keyed writes to published tables. Each write commits atomically, so it is safe to retry if interrupted.

Writes first look up the incoming keys in the table's key columns, then rewrite only the partitions
that contain rows to replace. If a ``load_id`` is given and already committed, the write is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, collect_set, lit, when, xxhash64
from pyspark.sql.types import IntegralType

from petalake.operators.lookup import join_lookup
from petalake.session import get_target_partition_bytes
from petalake.sources.scratch import Snapshot, scratch_scope, snapshot
from petalake.sources.tables import WHOLE_TABLE, LoadId, Table

# A top-k sketch of this size detects any key that accounts for more than about 0.4% of the rows.
_SKETCHED_KEYS = 512


def repartition_for_write(
    df: DataFrame, table: Table, keys: Sequence[str] = (), num_tasks: int = 1
) -> DataFrame:
    """Repartition so that a small table partition gets one file and a skewed one is written by many tasks.

    If ``keys`` are given (including the partition column), rows are range-partitioned across ``num_tasks``
    tasks. They can then be grouped by key without another shuffle.
    """
    if keys:
        range_keys = sorted(keys, key=lambda key: key != table.partition_by)
        return df.repartitionByRange(num_tasks, *range_keys)
    return df.hint("rebalance", table.partition_by) if table.partition_by else df


def insert_new(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    load_id: LoadId | None = None,
    fold: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append the rows whose key is not already in the table.

    This deduplicates a feed, however far apart the duplicates arrive, without keeping every key in
    streaming state. If ``keys`` includes the partition column, only the partitions present in ``df``
    are scanned.

    With ``fold``, ``df`` may contain duplicates, and ``fold`` reduces the new rows to the rows to write.
    If it groups by all of ``keys``, the aggregation, key lookup and file layout share a single shuffle.
    """
    if table.has_load(load_id):
        return
    with scratch_scope():
        if fold:
            table.append(fold(_filter_new_rows_clustered(table, df, keys)), load_id)
        else:
            table.append(
                repartition_for_write(filter_new_rows(table, df, keys), table), load_id
            )


def filter_new_rows(table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in the table. The scan is pruned to data that could contain those keys."""
    if not table.exists():
        return df
    incoming = _snapshot_incoming(table, df, keys)
    incoming_keys = incoming.select(*keys)
    matched_df = join_lookup(
        _read_candidate_rows(table, incoming, keys).select(*keys),
        incoming_keys,
        keys,
        "semi",
    ).distinct()
    return join_lookup(
        incoming.rows, incoming_keys.narrowed_to(matched_df), keys, "anti"
    )


def upsert(
    table: Table, df: DataFrame, keys: Sequence[str], load_id: LoadId | None = None
) -> None:
    """Upsert into a table with one row per key. ``df`` must have unique keys and is evaluated once.

    Best for keys concentrated in a few partitions. If changes span many, append them and merge on read.
    """
    if table.has_load(load_id):
        return
    if not table.exists():
        table.append(repartition_for_write(df, table), load_id)
        return
    with _snapshot_incoming(table, df, keys) as incoming, _find_existing_keys(
        table, incoming, keys
    ) as existing_keys:
        stale_partitions = existing_keys.figures["partitions"]
        retained_df = join_lookup(
            table.read(stale_partitions), existing_keys.select(*keys), keys, "anti"
        )
        table.replace_partitions(
            repartition_for_write(_union(retained_df, incoming.rows), table),
            stale_partitions,
            load_id,
        )


def replace_groups(
    table: Table, df: DataFrame, keys: Sequence[str], precedence: Column
) -> None:
    """Replace each key's existing rows with its incoming rows, unless the existing ``precedence`` is higher.

    ``precedence`` must be the same for all rows of a key. The result is then independent of write order.
    Conflicts are resolved on one row per key, so a key may have any number of rows. ``df`` is
    evaluated twice.
    """
    if not table.exists():
        table.append(repartition_for_write(df, table))
        return
    is_replaced = col("_replaced")
    with _snapshot_incoming(
        table, df.groupBy(*keys).agg(F.max(precedence).alias("_offered")), keys
    ) as incoming:
        existing_df = _read_candidate_rows(table, incoming, keys).select(
            *keys, _partition(table).alias("_partition"), precedence.alias("_held")
        )
        matched_df = join_lookup(existing_df.distinct(), incoming, keys).select(
            *keys, "_partition", (col("_offered") >= col("_held")).alias("_replaced")
        )
        with snapshot(
            matched_df, partitions=collect_set(when(is_replaced, col("_partition")))
        ) as conflicts:
            stale_partitions = conflicts.figures["partitions"]
            retained_df = join_lookup(
                table.read(stale_partitions),
                conflicts.where(is_replaced).select(*keys),
                keys,
                "anti",
            )
            accepted_df = join_lookup(
                df, conflicts.where(~is_replaced).select(*keys), keys, "anti"
            )
            table.replace_partitions(
                repartition_for_write(_union(retained_df, accepted_df), table),
                stale_partitions,
            )


def compact(
    table: Table,
    max_fragments: int = 1,
    fold: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Compact partitions fragmented across more than ``max_fragments`` writes. Pass 0 to rewrite all partitions.

    Rows are unchanged, unless the table stores appended changes and ``fold`` is its merge-on-read function.
    """
    fragmented = [
        partition
        for partition, folders in table.folders().items()
        if len(folders) > max_fragments
    ]
    if fragmented:
        df = table.read(fragmented)
        table.replace_partitions(
            repartition_for_write(fold(df) if fold else df, table), fragmented
        )


def _partition(table: Table) -> Column:
    return col(table.partition_by) if table.partition_by else lit(WHOLE_TABLE)


def _union(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _filter_new_rows_clustered(
    table: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in the table, clustered by ``keys``.

    Existing keys go through the clustering shuffle as marker rows, avoiding the extra shuffle of an anti join.
    """
    key_hash = xxhash64(*keys)
    top_hashes = call_function(
        "approx_top_k", key_hash, lit(_SKETCHED_KEYS), lit(_SKETCHED_KEYS)
    )
    incoming = _snapshot_incoming(table, df, keys, commonest=top_hashes)
    num_tasks = max(
        math.ceil(incoming.size_bytes / get_target_partition_bytes(df.sparkSession)), 1
    )
    if hot_hashes := [
        hashed
        for hashed, count in incoming.figures["commonest"]
        if count > incoming.row_count / num_tasks
    ]:
        # Deduplicate hot keys before the range shuffle so that they do not overload a single task.
        is_hot_key = key_hash.isin(hot_hashes)
        deduped_hot_df = incoming.rows.where(is_hot_key).dropDuplicates(list(keys))
        incoming = incoming.narrowed_to(
            _union(incoming.rows.where(~is_hot_key), deduped_hot_df)
        )
    if not table.exists():
        return repartition_for_write(incoming.rows, table, keys, num_tasks)
    existing_df = _read_candidate_rows(table, incoming, keys).select(*keys)
    # Omitting the partition column makes the lookup smaller, and unmatched marker rows are harmless.
    join_keys = [key for key in keys if key != table.partition_by] or keys
    markers_df = (
        join_lookup(existing_df, incoming.select(*join_keys), join_keys, "semi")
        .distinct()
        .withColumn("_held", lit(True))
    )
    clustered_df = repartition_for_write(
        _union(incoming.rows, markers_df), table, keys, num_tasks
    )
    flagged_df = clustered_df.withColumn(
        "_held", F.max("_held").over(Window.partitionBy(*keys))
    )
    return flagged_df.where(col("_held").isNull()).drop("_held")


def _snapshot_incoming(
    table: Table, df: DataFrame, keys: Sequence[str], **metrics: Column
) -> Snapshot:
    """Snapshot ``df``, collecting its partition values and key range for pruning the table scan."""
    pruning_stats = {}
    if table.partition_by in keys:
        pruning_stats["partitions"] = collect_set(table.partition_by)
    if isinstance(df.schema[keys[0]].dataType, IntegralType):
        pruning_stats |= {"lowest_id": F.min(keys[0]), "highest_id": F.max(keys[0])}
    return snapshot(df, **pruning_stats, **metrics)


def _read_candidate_rows(
    table: Table, incoming: Snapshot, keys: Sequence[str]
) -> DataFrame:
    """Read the existing rows that may match an incoming key. If IDs increase over time, old files are skipped."""
    existing_df = table.read(incoming.figures.get("partitions"))
    if incoming.figures.get("lowest_id") is None:
        return existing_df
    key = col(keys[0])
    return existing_df.where(
        key.isNull()
        | key.between(incoming.figures["lowest_id"], incoming.figures["highest_id"])
    )


def _find_existing_keys(
    table: Table, incoming: Snapshot, keys: Sequence[str]
) -> Snapshot:
    """Snapshot the incoming keys already in the table, recording their partitions in the ``partitions`` metric."""
    existing_df = _read_candidate_rows(table, incoming, keys).select(
        *keys, _partition(table).alias("_partition")
    )
    return snapshot(
        join_lookup(existing_df, incoming.select(*keys), keys, "semi"),
        partitions=collect_set("_partition"),
    )
