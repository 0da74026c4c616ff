"""Silver layer: bronze rows filtered to complete records with positive measures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, struct, when

from petalake.functions.numbers import (
    all_of,
    count_true,
    is_finite,
    is_missing,
    is_positive,
)
from petalake.functions.times import timestamp_literal, utc_date
from petalake.monitoring.monitor import Monitor
from petalake.operators.checks import Rule, require_columns
from petalake.operators.lookup import join_lookup
from petalake.operators.merge import repartition_for_write, compact
from petalake.quality.reporting import publish_checked
from petalake.quality.rules import SILVER_RULES
from petalake.schemas import FLOWER_COLUMNS, LABEL, MEASURES
from petalake.session import configured, get_target_partition_bytes
from petalake.sources.scratch import scratch_scope, snapshot
from petalake.sources.tables import LoadId
from petalake.sources.warehouse import Warehouse

INGEST_COLUMNS = ("ingestion_timestamp", "source", "batch_id")

# Sort key for deduplication: a specimen's current row is the one that sorts highest on these columns.
_RECENCY_COLUMNS = ("ingestion_timestamp", "batch_id", *FLOWER_COLUMNS)


def _row_rules() -> list[Column]:
    return [
        *(is_positive(col(measure)) for measure in MEASURES),
        col(LABEL).isNotNull(),
    ]


def is_clean() -> Column:
    """Return whether a row is clean. Unlike ``dropna``, these per-column predicates are pushed down to the scan."""
    return all_of(_row_rules())


def clean_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows with a non-null species and four positive measures."""
    return bronze.where(is_clean())


def get_trainable_rows(bronze: DataFrame) -> DataFrame:
    """Return the clean rows whose measures are all finite."""
    return clean_rows(bronze).where(
        all_of(is_finite(col(measure)) for measure in MEASURES)
    )


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that fail validation, each with all its rejection ``reasons`` in column order."""
    measure_reasons = [
        when(is_missing(col(measure)), f"{measure}_missing").when(
            col(measure) <= 0, f"{measure}_not_positive"
        )
        for measure in MEASURES
    ]
    reasons = array_compact(
        array(*measure_reasons, when(col(LABEL).isNull(), f"{LABEL}_missing"))
    )
    return bronze.where(~is_clean()).withColumn("reasons", reasons)


@scratch_scope()
def build_silver(
    warehouse: Warehouse,
    source: str = "bronze",
    target: str = "silver",
    *,
    held_back: str | None = None,
    rules: Sequence[Rule] = SILVER_RULES,
    strict: bool = False,
    load: LoadId | None = None,
    monitor: Monitor | None = None,
) -> DataFrame:
    """Clean ``source``, run the quality checks, then overwrite and return the silver table.

    ``held_back`` names a table of ``file_id`` values whose rows are excluded from silver.
    """
    with (monitor or Monitor(warehouse)).job(
        "silver_transform", input_table=source, output_table=target
    ) as run:
        bronze = warehouse.read(source)
        require_columns(bronze, FLOWER_COLUMNS, in_order=True)
        rows = clean_rows(bronze).drop(*INGEST_COLUMNS)
        if held_back:
            rows = join_lookup(
                rows,
                snapshot(warehouse.read(held_back).select("file_id")),
                ["file_id"],
                "anti",
            )
        return publish_checked(
            warehouse, target, rows, rules, run, strict=strict, load=load
        )


def score_in_place(warehouse: Warehouse, name: str, run_time: datetime) -> DataFrame:
    """Overwrite a table, adding ``processed_timestamp`` and ``quality_score`` (the fraction of rules passed)."""
    rules = _row_rules()
    scores = {
        "processed_timestamp": timestamp_literal(run_time),
        "quality_score": count_true(rules) / len(rules),
    }
    return warehouse.publish(
        name, warehouse.table(name).read().drop(*INGEST_COLUMNS).withColumns(scores)
    )


def merge_specimens(
    warehouse: Warehouse,
    bronze: DataFrame,
    target: str = "silver_changes",
    load: LoadId | None = None,
    max_pieces: int = 32,
) -> None:
    """Upsert clean rows into the table read by ``current_specimens``. Loads are idempotent and order-independent.

    The table is merge-on-read: a load only appends, so its cost depends on its size, not on how scattered its updates
    are. Readers select the latest row per specimen, so loads need no shuffle to deduplicate. A daily partition is
    compacted once ``max_pieces`` loads have appended to it; 0 compacts the whole table.
    """
    table = warehouse.table(target, partition_by="ingestion_date")
    changes = _with_ingestion_date(
        clean_rows(bronze).select("specimen_id", *_RECENCY_COLUMNS)
    )
    # Rows in arrival order compress well, so partitions and files of the usual size would need more memory to sort.
    partition_bytes = get_target_partition_bytes(bronze.sparkSession) // 2
    with configured(
        bronze.sparkSession,
        {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes)},
    ):
        table.append(repartition_for_write(changes, table), load)
    compact(table, max_pieces, fold=_get_latest_rows)


def current_specimens(warehouse: Warehouse, name: str = "silver_changes") -> DataFrame:
    """Return the latest row for each specimen."""
    return _get_latest_rows(warehouse.read(name))


def _get_latest_rows(rows: DataFrame) -> DataFrame:
    latest = (
        rows.groupBy("specimen_id")
        .agg(F.max(struct(*_RECENCY_COLUMNS)).alias("row"))
        .select("specimen_id", "row.*")
    )
    return _with_ingestion_date(latest)


def _with_ingestion_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ingestion_date", utc_date(col("ingestion_timestamp")))
