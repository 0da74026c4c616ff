"""Model storage: run tracking, model registration and lookup."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from petalake.functions.times import as_utc
from petalake.models.forest import Classifier
from petalake.registry.runs import (
    FINISHED,
    MODEL_ARTIFACT,
    MODEL_URI,
    discover_models,
    get_recent_runs,
    has_model_artifact,
)
from petalake.registry.versions import PRODUCTION, ModelRegistry
from petalake.schemas import MODEL_RUNS
from petalake.sources.inputs import create_df_from_records, create_empty_df
from petalake.sources.warehouse import Warehouse

MODEL_NAME = "species_classifier"

# Run parameter that records the Spark session user.
TRAINED_BY = "trained_by"


def new_run_id() -> str:
    """Generate a unique training run ID."""
    return uuid.uuid4().hex


class ModelNotFoundError(LookupError):
    """Raised when no saved model matches the request."""


@dataclass(frozen=True)
class StoredModel:
    """A reference to a saved model. ``source`` records which lookup resolved it."""

    name: str
    run_id: str
    version: int | None
    source: str

    @property
    def uri(self) -> str:
        """The model URI accepted by ``ModelStore.load``."""
        return MODEL_URI % self.run_id


class ModelStore:
    """Manage a warehouse's tracked runs, model artifacts and registry. ``prefix`` is prepended to their names."""

    def __init__(self, warehouse: Warehouse, prefix: str = ""):
        self.spark = warehouse.spark
        self.registry = ModelRegistry(warehouse, f"{prefix}model_registry")
        self._runs = warehouse.table(f"{prefix}model_runs")
        self._artifacts = warehouse.location(f"{prefix}model_artifacts")
        self._storage = warehouse.storage

    def runs(self) -> DataFrame:
        """Return all tracked runs."""
        return (
            self._runs.read()
            if self._runs.exists()
            else create_empty_df(self.spark, MODEL_RUNS)
        )

    def run(self, run_id: str) -> DataFrame:
        """Return the tracking record for ``run_id``."""
        return self.runs().where(col("run_id") == run_id)

    def log_run(
        self,
        model_name: str,
        input_table: str,
        run_time: datetime,
        params: Mapping[str, Any],
        metrics: Mapping[str, float],
        classifier: Classifier | None = None,
        run_id: str | None = None,
    ) -> str:
        """Log a finished run and the session user to the model's experiment, and return the run ID.

        If given, the classifier is saved first, unless an interrupted attempt with this ``run_id`` already saved one.
        """
        run_id = run_id or new_run_id()
        run_time_utc = as_utc(run_time)
        params = {
            **params,
            TRAINED_BY: self.spark.sql("VALUES (current_user())").first()[0],
        }
        artifact_path = self.location(MODEL_URI % run_id)
        if classifier and not self._storage.exists(artifact_path):
            staging_dir = self._storage.new_folder(self._artifacts, "_pending-")
            classifier.save(self.spark, staging_dir.location)
            staging_dir.hand_over(artifact_path)
        record = (
            run_id,
            zlib.crc32(model_name.encode()),
            f"{model_name}_training_{run_time_utc:%Y%m%d_%H%M%S}",
            model_name,
            run_time_utc,
            run_time_utc,
            FINISHED,
            input_table,
            [{"name": name, "value": str(value)} for name, value in params.items()],
            [{"name": name, "value": value} for name, value in metrics.items()],
            [MODEL_ARTIFACT] if classifier else [],
        )
        self._runs.append(create_df_from_records(self.spark, [record], MODEL_RUNS))
        return run_id

    def release(self, run_id: str, run_time: datetime, stage: str = PRODUCTION) -> int:
        """Register the run's model, promote it to ``stage``, and return its version. This is idempotent."""
        version = self.registry.register_one(self.run(run_id))
        self.registry.promote(run_id, run_time, stage, run_id)
        return version

    def find(
        self, model_name: str, *, version: int | None = None, stage: str = PRODUCTION
    ) -> StoredModel:
        """Look up a model by ``version``, or its highest version in ``stage`` if none is given.

        Falls back to a recent run with a saved model if no registered version matches.
        """
        if self.registry.versions.exists():
            filter_col, filter_value = (
                ("stage", stage) if version is None else ("version", version)
            )
            matches = self.registry.versions.read().where(
                (col("model_name") == model_name) & (col(filter_col) == filter_value)
            )
            if version_row := matches.orderBy(desc("version")).first():
                return StoredModel(
                    model_name, version_row.run_id, version_row.version, filter_col
                )
        recent_runs = get_recent_runs(
            self.runs().where(col("model_name") == model_name), "model_name"
        )
        if run := recent_runs.where("has_model").orderBy("position").first():
            return StoredModel(
                model_name, run.run_id, self._version_of(run.run_id), "recent_run"
            )
        raise ModelNotFoundError(
            f"No registered version and no recent run has a model {model_name!r}. Train it first."
        )

    def find_by_run(self, run_id: str | None = None) -> StoredModel:
        """Look up a model by run ID, falling back to the latest model across each experiment's recent runs."""
        source = "named_run"
        run = self.run(run_id).where(has_model_artifact()).first() if run_id else None
        if run is None:
            latest_model = (
                discover_models(self.runs())
                .orderBy(desc("start_time"), desc("run_id"))
                .first()
            )
            if latest_model is None:
                raise ModelNotFoundError(
                    "No recent run of any experiment saved a model. Train one first."
                )
            source = "recent_run"
            run = self.run(latest_model.run_id).first()
        return StoredModel(
            run.model_name, run.run_id, self._version_of(run.run_id), source
        )

    def location(self, uri: str) -> str:
        """Resolve a ``runs:/`` URI to its artifact path. Other URIs are returned unchanged."""
        return (
            self._artifacts + uri.removeprefix("runs:")
            if uri.startswith("runs:/")
            else uri
        )

    def load(self, uri: str) -> Classifier:
        """Load a model from a URI or path."""
        return Classifier.load(self.spark, self.location(uri))

    def _version_of(self, run_id: str) -> int | None:
        if not self.registry.versions.exists():
            return None
        version_row = (
            self.registry.versions.read().where(col("run_id") == run_id).first()
        )
        return version_row.version if version_row else None
