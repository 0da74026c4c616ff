"""Intermediate results materialized in the shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from petalake.functions.sizes import value_bytes
from petalake.sources.catalog import quote_identifier
from petalake.sources.storage import ManagedPath, Storage

_scope_folders: ContextVar[list[ManagedPath]] = ContextVar("scope_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="petalake-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> ManagedPath:
    """Return a unique folder path in shared scratch storage whose name starts with ``prefix``."""
    parent = f"{get_checkpoint_dir(spark)}/petalake"
    return Storage(spark, parent).new_folder(parent, f"{prefix}-")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all snapshots created inside the block. Also works as a decorator.

    Intended for jobs that publish their results as tables, so that no lazy DataFrame references deleted files.
    """
    folders: list[ManagedPath] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.remove()


def run_with_snapshot_cleanup(compute: Callable[[], Snapshot]) -> Snapshot:
    """Run ``compute`` and return its snapshot, deleting any intermediate snapshots it created."""
    with scratch_scope():
        result = compute()
        _scope_folders.get().remove(result.folder)
    _scope_folders.get([]).append(result.folder)
    return result


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame with size statistics collected during the write.

    As a context manager, it deletes its files on exit. Otherwise they are retained until the
    enclosing ``scratch_scope``, if any, exits, because a lazy DataFrame may still read them.
    """

    rows: DataFrame
    row_count: int
    column_bytes: Mapping[str, int]
    figures: Mapping[str, Any]
    folder: ManagedPath

    @property
    def size_bytes(self) -> int:
        """The uncompressed size in bytes; an upper bound after ``where`` or ``narrowed_to``."""
        return sum(self.column_bytes.values())

    def select(self, *columns: str, **aliases: str) -> Snapshot:
        """Select ``columns``, plus any renamed columns given as ``new="old"``."""
        column_mapping = {**{name: name for name in columns}, **aliases}
        return replace(
            self,
            rows=self.rows.select(
                *(col(old).alias(new) for new, old in column_mapping.items())
            ),
            column_bytes={
                new: self.column_bytes[old] for new, old in column_mapping.items()
            },
        )

    def where(self, condition: Column) -> Snapshot:
        """Filter rows by ``condition``."""
        return self.narrowed_to(self.rows.where(condition))

    def narrowed_to(self, subset_df: DataFrame) -> Snapshot:
        """Return a snapshot wrapping ``subset_df``, keeping the original size statistics as upper bounds."""
        return replace(self, rows=subset_df)

    def __enter__(self) -> Snapshot:
        return self

    def __exit__(self, *_: object) -> None:
        self.folder.remove()


def snapshot(rows: DataFrame, **figures: Column) -> Snapshot:
    """Materialize ``rows`` to scratch storage, truncating lineage.

    ``figures`` are additional aggregate metrics observed during the write. Their results must be small.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "snapshot")
    _scope_folders.get([]).append(folder)
    size_exprs = {
        f"bytes of {field.name}": F.sum(
            value_bytes(col(quote_identifier(field.name)), field.dataType)
        )
        for field in rows.schema
    }
    agg_exprs = {"row count": count("*"), **size_exprs, **figures}
    observation = Observation()
    rows.observe(
        observation, *(expr.alias(name) for name, expr in agg_exprs.items())
    ).write.parquet(folder.location)
    metrics = observation.get
    return Snapshot(
        rows=spark.read.schema(rows.schema).parquet(folder.location),
        row_count=metrics["row count"],
        column_bytes={name: metrics[f"bytes of {name}"] or 0 for name in rows.columns},
        figures={name: metrics[name] for name in figures},
        folder=folder,
    )
