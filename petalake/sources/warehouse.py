"""Access to a deployment's tables by name."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from petalake.settings import Settings
from petalake.sources.scratch import new_folder
from petalake.sources.storage import Storage
from petalake.sources.tables import Table


class Warehouse:
    """A collection of published tables under one root folder. Jobs take a warehouse and table names.

    ``root`` defaults to a new folder in shared scratch storage. ``inputs`` registers external
    DataFrames by name. A table named ``[catalog.]schema.table`` is also exposed under that name
    in the Spark catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        inputs: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_folder(spark, "warehouse").location
        )
        self.inputs = dict(inputs or {})
        self.storage = Storage(spark, self.root)
        self._catalog_schema = Settings.of(spark).catalog_schema if root else None
        self._tables: dict[str, Table] = {}

    def location(self, name: str) -> str:
        """Return the path for ``name``, validating the name to prevent path traversal."""
        return f"{self.root}/{_validate_name(name)}"

    def new_location(self, name: str) -> str:
        """Return a unique folder path under ``name`` for non-table output."""
        return self.storage.new_folder(self.location(name), "run-").location

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to the table ``name``, which may not exist yet. Defaults to its existing partitioning."""
        table = self._tables.get(name)
        if table is None or partition_by not in (None, table.partition_by):
            view = (
                name
                if "." in name
                else self._catalog_schema and f"{self._catalog_schema}.`{name}`"
            )
            table = self._tables[name] = Table(
                self.spark, self.location(name), partition_by, view
            )
        return table

    def table_names(self) -> list[str]:
        """List the names of the published tables."""
        return [
            name
            for name in self.storage.names_in(self.root)
            if Table(self.spark, f"{self.root}/{name}").exists()
        ]

    def read(self, name: str) -> DataFrame:
        """Read ``name``, resolving it against inputs, then warehouse tables, then the Spark catalog."""
        if name in self.inputs:
            return self.inputs[name]
        table = self.table(name)
        if not table.exists() and self.spark.catalog.tableExists(name):
            return self.spark.table(name)
        return table.read()

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` and return a DataFrame of the stored data."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def decide_once(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return the JSON value for ``name``, computing and persisting it on first use so that restarts reuse it."""
        if not self.has_decided(name):
            self.storage.create(self._decision(name), json.dumps(compute_value()))
        return json.loads(self.storage.read_bytes(self._decision(name)))

    def has_decided(self, name: str) -> bool:
        """Return whether ``decide_once`` has persisted a value for ``name``."""
        return self.storage.exists(self._decision(name))

    def _decision(self, name: str) -> str:
        return f"{self.location('decisions')}/{_validate_name(name)}.json"


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(f"Not a valid name in a warehouse: {name!r}")
    return name
