"""Size-aware lookup joins for data with potentially skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from petalake.functions.numbers import all_of
from petalake.settings import Settings
from petalake.sources.scratch import Snapshot

# Per-row memory overhead in a join's hash table.
_ENTRY_BYTES = 64


def join_lookup(
    df: DataFrame, lookup: Snapshot, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys`` using null-safe equality.

    If the lookup's measured size is within the broadcast threshold, it is broadcast and ``df`` is not
    shuffled. Otherwise a sort-merge join is used. Because the lookup is read from files rather than
    aggregated in the same stage, adaptive query execution can then split a hot key across tasks.
    """
    if (
        lookup.size_bytes + _ENTRY_BYTES * lookup.row_count
        <= Settings.of(df.sparkSession).broadcast_bytes
    ):
        return join_null_safe(df, broadcast(lookup.rows), keys, how)
    # Without the hint, Spark would choose the join strategy based on the compressed file size.
    return join_null_safe(df, lookup.rows.hint("merge"), keys, how)


def join_optional_lookup(
    df: DataFrame, lookup: Snapshot, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``join_lookup`` whose first key is often null. Rows with a null first key bypass the join."""
    has_join_key = col(keys[0]).isNotNull()
    joined_df = join_lookup(df.where(has_join_key), lookup, keys, "left")
    return joined_df.unionByName(df.where(~has_join_key), allowMissingColumns=True)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
