"""Versioned Parquet tables with atomic commits, so readers never see partial writes.

Overwriting a Parquet folder deletes the old data before the new data exists, and a job cannot read
the folder it overwrites. Each write is therefore staged in a new folder and then published through
a numbered manifest that lists the table's folders::

    <table>/data/write_id=<random>/[<column>=<value>/]part-*.parquet
    <table>/versions/0000000001.json

All reads and writes go through Spark. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from petalake.settings import Settings
from petalake.sources.catalog import define_view
from petalake.sources.inputs import create_empty_df
from petalake.sources.storage import ManagedPath, Storage

# Placeholder partition value for unpartitioned tables.
WHOLE_TABLE = ""


class LoadId(NamedTuple):
    """Idempotency key for a write. A stream uses one name with increasing sequence numbers."""

    name: str
    sequence: int = 0


@dataclass(frozen=True)
class _Version:
    """Manifest of a table version. Version 0 represents a table that has never been published.

    ``lacking`` maps each write that has only part of the table schema to its missing columns.
    """

    number: int = 0
    schema: dict[str, Any] | None = None
    partition_by: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    lacking: dict[str, list[str]] = field(default_factory=dict)


@dataclass
class _WrittenPath:
    """A folder or manifest created by this run, and the time it was first found to be unreferenced."""

    path: ManagedPath
    unused_since: float | None = None


# Keyed by table, then by location. Only paths tracked here are deleted, so files from other runs are never affected.
_written_by_this_run: dict[str, dict[str, _WrittenPath]] = {}


@dataclass(frozen=True)
class StagedWrite:
    """An unpublished write, with the folder of each partition and the version it is based on."""

    schema: StructType
    folders: Mapping[str, str]
    follows: int


class Table:
    """A published table, optionally partitioned by one low-cardinality column of simple non-null values, e.g. dates.

    If ``view`` is set, every publish also updates that Spark catalog view to the new version.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        view: str | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._data = f"{self.location}/data"
        self._versions = f"{self.location}/versions"
        self._view = view
        self._storage = Storage(spark, location)
        self._written = _written_by_this_run.setdefault(self.location, {})
        self._known = _Version()
        self.partition_by = partition_by or self._latest().partition_by

    def exists(self) -> bool:
        """Return whether any version has been published, even an empty one."""
        return self._latest().number > 0

    def loads(self) -> dict[str, int]:
        """Return the last published sequence number for each load name."""
        return dict(self._latest().loads)

    def has_load(self, load: LoadId | None) -> bool:
        """Return whether this load, or a later one with the same name, has been published."""
        return load is not None and self.loads().get(load.name, -1) >= load.sequence

    def folders(self) -> dict[str, list[str]]:
        """Return the current data locations for each partition."""
        return {
            partition: self._locations(folders)
            for partition, folders in self._latest().folders.items()
        }

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the latest version. If ``partitions`` is given, all others are pruned before file listing."""
        version = self._latest()
        if version.schema is None:
            raise FileNotFoundError(f"No table is published at {self.location}")
        selected_partitions = (
            version.folders
            if partitions is None
            else {str(partition) for partition in partitions}
        )
        folders = [
            folder
            for partition in sorted(selected_partitions)
            for folder in version.folders.get(partition, [])
        ]
        return self._read(folders, StructType.fromJson(version.schema))

    def replace(self, rows: DataFrame, load: LoadId | None = None) -> None:
        """Overwrite the table's data and schema. ``rows`` may be derived from this table."""
        if not self.has_load(load):
            self.publish(self.draft(rows), load=load)

    def append(self, rows: DataFrame, load: LoadId | None = None) -> None:
        """Append rows. New columns are merged into the schema and read as null for existing rows."""
        self.replace_partitions(rows, (), load)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[Any], load: LoadId | None = None
    ) -> None:
        """Atomically drop ``partitions`` and append ``rows``."""
        if not self.has_load(load):
            self.publish(self.draft(rows), replacing=partitions, load=load)

    def draft(self, rows: DataFrame) -> StagedWrite:
        """Stage rows without exposing them to readers, so that they can be validated before ``publish``."""
        base_version = self._latest().number
        target = self._storage.new_folder(self._data, "write_id=w")
        if self.partition_by is None:
            rows.write.parquet(target.location)
            partition_folders = {WHOLE_TABLE: target}
        else:
            rows.write.partitionBy(self.partition_by).parquet(target.location)
            partition_folders = target.partitions(self.partition_by)
            if not partition_folders:
                target.remove()
        self._written.update(
            {
                folder.location: _WrittenPath(folder)
                for folder in (target, *partition_folders.values())
            }
        )
        relative_paths = {
            key: folder.location.removeprefix(f"{self._data}/")
            for key, folder in partition_folders.items()
        }
        nullable_schema = StructType(
            [StructField(column.name, column.dataType) for column in rows.schema]
        )
        return StagedWrite(nullable_schema, relative_paths, base_version)

    def read_draft(self, staged_write: StagedWrite) -> DataFrame:
        """Read back the data of a staged write."""
        return self._read(list(staged_write.folders.values()), staged_write.schema)

    def publish(
        self,
        staged_write: StagedWrite,
        *,
        replacing: Iterable[Any] | None = None,
        load: LoadId | None = None,
    ) -> None:
        """Commit a staged write, overwriting the partitions in ``replacing`` or, by default, the whole table.

        Raises ``FileExistsError`` if another writer has published since staging began. Also deletes
        files written by this run that have been unreferenced for the session's grace period.
        """
        previous = self._latest()
        if previous.number != staged_write.follows:
            raise FileExistsError(f"Another writer has published to {self.location}")
        schema = staged_write.schema
        folders: dict[str, list[str]] = {}
        if replacing is not None and previous.schema is not None:
            if previous.partition_by != self.partition_by:
                raise ValueError(
                    f"{self.location} is partitioned by {previous.partition_by}"
                )
            schema = _merge_schemas(StructType.fromJson(previous.schema), schema)
            dropped_partitions = {str(partition) for partition in replacing}
            folders = {
                key: list(paths)
                for key, paths in previous.folders.items()
                if key not in dropped_partitions
            }
        for partition, folder in staged_write.folders.items():
            folders.setdefault(partition, []).append(folder)
        loads = {**previous.loads, load.name: load.sequence} if load else previous.loads
        missing_by_write = _find_missing_columns(
            schema, folders, previous, staged_write
        )
        version = _Version(
            previous.number + 1,
            schema.jsonValue(),
            self.partition_by,
            folders,
            loads,
            missing_by_write,
        )
        version_file = self._storage.create(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self._written[version_file.location] = _WrittenPath(version_file)
        self._known = version
        if self._view:
            folder_groups: dict[tuple[str, ...], list[str]] = {}
            for folder in (folder for paths in folders.values() for folder in paths):
                folder_groups.setdefault(
                    tuple(missing_by_write.get(_get_write_dir(folder), ())), []
                ).append(folder)
            define_view(self.spark, self._view, self._data, folder_groups, schema)
        self.reclaim(Settings.of(self.spark).grace)

    def reclaim(self, grace_period: timedelta = timedelta(0)) -> None:
        """Delete folders and manifests written by this run that have been unreferenced for ``grace_period``."""
        active_locations = self._locations_in_use() | {
            self._version_file(self._known.number)
        }
        now = time.monotonic()
        for location in self._written.keys() - active_locations:
            entry = self._written[location]
            entry.unused_since = entry.unused_since or now
            if now - entry.unused_since >= grace_period.total_seconds():
                self._written.pop(location).path.remove()

    def unpublished_folders(self) -> list[str]:
        """List folders from any run that the latest version does not reference, for external storage cleanup."""
        active_locations = self._locations_in_use()
        folders = set(self._locations(self._storage.names_in(self._data)))
        for write_dir in folders & active_locations:
            folders |= {
                f"{write_dir}/{name}"
                for name in self._storage.names_in(write_dir)
                if "=" in name
            }
        return sorted(folders - active_locations)

    def _locations_in_use(self) -> set[str]:
        """Return the locations of the published folders and their parent write directories."""
        published = [
            folder for folders in self._latest().folders.values() for folder in folders
        ]
        return set(self._locations([*published, *map(_get_write_dir, published)]))

    def _locations(self, folders: Iterable[str]) -> list[str]:
        return [f"{self._data}/{folder}" for folder in folders]

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*self._locations(folders)).select(*schema.names)

    def _version_file(self, version_number: int) -> str:
        return f"{self._versions}/{version_number:010d}.json"

    def _latest(self) -> _Version:
        stems = (
            name.removesuffix(".json")
            for name in self._storage.names_in(self._versions)
        )
        version_number = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        if version_number > self._known.number:
            self._known = _Version(
                **json.loads(
                    self._storage.read_bytes(self._version_file(version_number))
                )
            )
        return self._known


def _get_write_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _find_missing_columns(
    schema: StructType,
    folders: Mapping[str, list[str]],
    previous: _Version,
    staged_write: StagedWrite,
) -> dict[str, list[str]]:
    """Map each write in ``folders`` to the ``schema`` columns it is missing, omitting writes that have them all."""
    previous_columns = (
        set(StructType.fromJson(previous.schema).names) if previous.schema else set()
    )
    staged_dirs = set(map(_get_write_dir, staged_write.folders.values()))
    missing_by_write = {}
    for write_dir in {
        _get_write_dir(folder) for paths in folders.values() for folder in paths
    }:
        stored_columns = (
            set(staged_write.schema.names)
            if write_dir in staged_dirs
            else previous_columns.difference(previous.lacking.get(write_dir, ()))
        )
        if missing_columns := [
            name for name in schema.names if name not in stored_columns
        ]:
            missing_by_write[write_dir] = missing_columns
    return missing_by_write


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raises ``ValueError`` if a column's type has changed."""
    for column in incoming:
        if (
            column.name in existing.names
            and existing[column.name].simpleString() != column.simpleString()
        ):
            raise ValueError(
                f"Cannot add {column.simpleString()} to {existing[column.name].simpleString()}"
            )
    return StructType(
        [
            *existing,
            *(column for column in incoming if column.name not in existing.names),
        ]
    )
