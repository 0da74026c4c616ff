"""Ordered dictionaries stored as ``array<struct<name, value>>``.

A null array is treated as empty, and entries with a null name are ignored. A duplicate name keeps
its first position and its last value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from petalake.functions.binding import let


def pair(name: Column, value: Column) -> Column:
    """Build a ``struct<name, value>`` entry."""
    return struct(name.alias("name"), value.alias("value"))


def build_pairs(values: Mapping[str, Column]) -> Column:
    """Build an array of entries with literal names."""
    return array(*(pair(lit(name), value) for name, value in values.items()))


def named_entries(pairs: Column) -> Column:
    """Return the entries with a non-null name, including duplicates. The result is never null."""
    return F.filter(coalesce(pairs, array()), lambda entry: entry["name"].isNotNull())


def get_value(pairs: Column, name: str) -> Column:
    """Return the last value for ``name``, or null if it is absent."""
    return try_element_at(
        F.filter(pairs, lambda entry: entry["name"] == name), lit(-1)
    )["value"]


def distinct_entries(pairs: Column) -> Column:
    """Deduplicate to one ``struct<name, value, times>`` per name in first-seen order; ``times`` counts occurrences."""

    def deduplicate(entries: Column) -> Column:
        has_unique_names = size(array_distinct(entries["name"])) == size(entries)
        entries_with_count = transform(
            entries, lambda entry: entry.withField("times", lit(1))
        )
        return when(has_unique_names, entries_with_count).otherwise(
            _merge_duplicate_keys(entries)
        )

    return let(named_entries(pairs), deduplicate)


def _merge_duplicate_keys(entries: Column) -> Column:
    """Sort by name and merge the first and last entry of each group, avoiding quadratic time on large arrays."""

    def merge_groups(sorted_entries: Column) -> Column:
        def find_group_boundaries(offset: int) -> Column:
            return F.filter(
                sequence(lit(0), size(sorted_entries) - 1),
                lambda index: ~get(sorted_entries, index + offset)["name"].eqNullSafe(
                    sorted_entries[index]["name"]
                ),
            )

        def merge_group(first_index: Column, last_index: Column) -> Column:
            entry = sorted_entries[last_index]["entry"].withField(
                "times", last_index - first_index + 1
            )
            return struct(
                sorted_entries[first_index]["place"].alias("place"),
                entry.alias("entry"),
            )

        return sort_array(
            zip_with(find_group_boundaries(-1), find_group_boundaries(1), merge_group)
        )["entry"]

    indexed_entries = transform(
        entries,
        lambda entry, index: struct(
            entry["name"].alias("name"), index.alias("place"), entry.alias("entry")
        ),
    )
    return let(sort_array(indexed_entries), merge_groups)
