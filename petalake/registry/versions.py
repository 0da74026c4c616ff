"""Model versioning and stage transitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from petalake.functions.times import MICROSECOND, timestamp_literal, shift_timestamp
from petalake.operators.lookup import join_lookup
from petalake.operators.merge import insert_new
from petalake.operators.ordered import position, scan_in_order
from petalake.registry.runs import (
    RUN_ORDER,
    model_uri,
    get_recent_runs,
    has_model_artifact,
)
from petalake.schemas import LONG, STAGE_CHANGES, STRING, TIMESTAMP, build_schema
from petalake.sources.inputs import conform_to_schema
from petalake.sources.scratch import scratch_scope, snapshot
from petalake.sources.tables import LoadId
from petalake.sources.warehouse import Warehouse

UNSTAGED = "None"
PRODUCTION = "Production"

_VERSION_KEYS = ("model_name", "version")

# A stage change plus the ID of the promotion request that triggered it, if any.
_HISTORY_SCHEMA = build_schema(
    **{field.name: field.dataType for field in STAGE_CHANGES}, request_id=STRING
)

# Field order matters: structs compare field by field, so changed_at and change_id determine the latest change.
_LAST_CHANGE_SCHEMA = build_schema(
    changed_at=TIMESTAMP, change_id=LONG, stage=STRING, request_id=STRING
)


def assign_version_numbers(
    runs_df: DataFrame, registered_df: DataFrame | None = None
) -> DataFrame:
    """Convert runs with a model artifact to unstaged versions, numbered per model in start time order.

    Runs already in ``registered_df`` are skipped, and numbering continues from each model's highest version.
    """
    eligible_df = runs_df.where(
        col("model_name").isNotNull() & has_model_artifact()
    ).select("model_name", *RUN_ORDER)
    if registered_df is None:
        numbered_df = scan_in_order(
            snapshot(eligible_df), ["model_name"], RUN_ORDER, version=position()
        )
    else:
        unregistered_runs = snapshot(eligible_df.join(registered_df, "run_id", "anti"))
        max_versions = snapshot(
            registered_df.groupBy("model_name").agg(F.max("version").alias("highest"))
        )
        ranked_df = scan_in_order(
            unregistered_runs, ["model_name"], RUN_ORDER, place=position()
        )
        numbered_df = join_lookup(
            ranked_df, max_versions, ["model_name"], "left"
        ).withColumn("version", coalesce("highest", lit(0)) + col("place"))
    return _to_unstaged_versions(numbered_df)


def _to_unstaged_versions(numbered_df: DataFrame) -> DataFrame:
    return numbered_df.select(
        "model_name",
        col("version").cast("int"),
        "run_id",
        col("start_time").alias("created_at"),
        model_uri(),
        lit(UNSTAGED).alias("stage"),
        lit(None).cast(_LAST_CHANGE_SCHEMA).alias("last_change"),
    )


def apply_changes(versions_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Set each version's stage from its latest change, existing or incoming. Ignore changes to unknown versions."""
    latest_df = (
        conform_to_schema(changes_df, _HISTORY_SCHEMA)
        .groupBy(*_VERSION_KEYS)
        .agg(F.max(struct(*_LAST_CHANGE_SCHEMA.names)).alias("incoming"))
    )
    last_change = greatest("last_change", "incoming")
    updates = {
        "stage": coalesce(last_change["stage"], lit(UNSTAGED)),
        "last_change": last_change,
    }
    return (
        versions_df.join(latest_df, list(_VERSION_KEYS), "left")
        .withColumns(updates)
        .drop("incoming")
    )


def get_latest_by_stage(versions_df: DataFrame) -> DataFrame:
    """Return the latest version and the version count per model and stage."""
    return versions_df.groupBy("model_name", "stage").agg(
        F.max("version").alias("version"),
        max_by("run_id", "version").alias("run_id"),
        count("*").alias("version_count"),
    )


def resolve_models(
    runs_df: DataFrame, versions_df: DataFrame, stage: str = PRODUCTION
) -> DataFrame:
    """Resolve each model's scoring version: the latest in ``stage``, falling back to a recent run, then to null."""
    version_struct = struct("version", "run_id")
    candidates_df = versions_df.groupBy("model_name").agg(
        F.max(when(col("stage") == stage, version_struct)).alias("staged"),
        F.max(version_struct).alias("highest"),
    )
    recent_runs_df = get_recent_runs(
        runs_df.where(col("model_name").isNotNull()), "model_name"
    )
    models_df = recent_runs_df.groupBy("model_name").agg(
        bool_or("has_model").alias("saved_recently")
    )
    # Versions are numbered in run order, so the most recently saved model has the highest version.
    fallback = when(col("saved_recently"), col("highest"))
    resolved_by = when(col("staged").isNotNull(), "stage").when(
        fallback.isNotNull(), "recent_run"
    )
    return (
        models_df.join(candidates_df, "model_name", "left")
        .withColumn("taken", coalesce("staged", fallback))
        .select(
            "model_name", resolved_by.otherwise("none").alias("resolved_by"), "taken.*"
        )
    )


class ModelRegistry:
    """Store model versions and their current stages in table ``name``, and stage changes in a history table."""

    def __init__(self, warehouse: Warehouse, name: str = "model_registry"):
        self.versions = warehouse.table(name)
        self.history = warehouse.table(f"{name}_history")

    @scratch_scope()
    def register(self, runs_df: DataFrame) -> None:
        """Register each run with a model artifact as its model's next version, skipping registered runs."""
        self.versions.append(
            assign_version_numbers(
                runs_df, self.versions.read() if self.versions.exists() else None
            )
        )

    def register_one(self, run_df: DataFrame) -> int:
        """Register a single run and return its version, avoiding the sort that ``register`` needs."""
        run_row = (
            run_df.where(has_model_artifact()).select("model_name", "run_id").first()
        )
        if run_row is None:
            raise ValueError("Only a run that saved a model can be registered")
        run_version = max_version = None
        if self.versions.exists():
            versions_df = self.versions.read().where(
                col("model_name") == run_row.model_name
            )
            matching_version = when(col("run_id") == run_row.run_id, col("version"))
            run_version, max_version = versions_df.agg(
                F.max(matching_version), F.max("version")
            ).first()
        if run_version is None:
            run_version = (max_version or 0) + 1
            self.versions.append(
                _to_unstaged_versions(run_df.withColumn("version", lit(run_version)))
            )
        return run_version

    def record_changes(self, changes_df: DataFrame) -> None:
        """Insert stage changes into the history, deduplicated by ``change_id``, and update the versions table."""
        insert_new(
            self.history, conform_to_schema(changes_df, _HISTORY_SCHEMA), ["change_id"]
        )
        self.versions.replace(apply_changes(self.versions.read(), changes_df))

    def promote(
        self,
        request_id: str,
        promoted_at: datetime,
        stage: str = PRODUCTION,
        run_id: str | None = None,
    ) -> None:
        """Promote each model's latest unstaged version to ``stage``, considering only ``run_id`` if given.

        Selected versions are written to the history under ``request_id`` before any stage is updated.
        Retries are idempotent: they complete the recorded promotion instead of selecting new versions.
        """
        load_id = LoadId(f"promotion-{request_id}")
        versions_df = self.versions.read()
        unstaged_df = versions_df.where(col("stage") == UNSTAGED)
        candidates_df = (
            unstaged_df
            if run_id is None
            else unstaged_df.where(col("run_id") == run_id)
        )
        selected_df = candidates_df.groupBy("model_name").agg(
            F.max("version").alias("version"),
            max_by("last_change.changed_at", "version").alias("last_changed"),
        )
        promotions_df = selected_df.withColumns(
            {
                "change_id": xxhash64(lit(request_id), *_VERSION_KEYS),
                "stage": lit(stage),
                # A promotion must be the version's latest change, even with clock skew.
                "changed_at": greatest(
                    timestamp_literal(promoted_at),
                    shift_timestamp(col("last_changed"), MICROSECOND),
                ),
                "request_id": lit(request_id),
            }
        )
        self.history.append(conform_to_schema(promotions_df, _HISTORY_SCHEMA), load_id)
        recorded_df = self.history.read().where(col("request_id") == request_id)
        self.versions.replace(apply_changes(versions_df, recorded_df), load_id)
