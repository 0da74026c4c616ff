"""End-to-end medallion pipeline that builds the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from petalake.layers.bronze import failed_files, ingest
from petalake.layers.gold import build_gold
from petalake.layers.silver import build_silver
from petalake.monitoring.monitor import Monitor
from petalake.quality.reporting import get_checks_table_name
from petalake.schemas import LABEL
from petalake.sources.tables import LoadId
from petalake.sources.warehouse import Warehouse

LAYERS = ("bronze", "silver", "gold")


def run_from_files(
    warehouse: Warehouse, source: str = "landing_files", tables: Sequence[str] = LAYERS
) -> DataFrame:
    """Build all three layers from landing files and return the gold DataFrame.

    Bronze retains the rows of every readable file. Files that fail a check are quarantined: they are
    excluded from silver and listed with their failed checks in ``<bronze>_held_back``.
    """
    bronze, silver, gold = tables
    monitor = Monitor(warehouse)
    quarantine_table = f"{bronze}_held_back"
    ingest(warehouse, source, bronze, monitor=monitor)
    warehouse.table(quarantine_table).replace(
        failed_files(warehouse.read(get_checks_table_name(bronze)))
    )
    build_silver(warehouse, bronze, silver, held_back=quarantine_table, monitor=monitor)
    return build_gold(warehouse, silver, gold, monitor=monitor)


def resume_run(
    warehouse: Warehouse,
    source: str,
    run_key: str,
    attempt: int,
    tables: Sequence[str] = LAYERS,
) -> None:
    """Build the layers from measurement rows, skipping those published by an earlier attempt of run ``run_key``.

    Each table records the run and attempt atomically when it is published, so the record of completed
    stages stays consistent with the tables no matter where an attempt is interrupted.
    """
    bronze, silver, gold = tables
    monitor = Monitor(warehouse)
    load_id = LoadId(run_key, attempt)

    def is_pending(table_name: str) -> bool:
        return not warehouse.table(table_name).has_load(LoadId(run_key))

    if is_pending(bronze):
        with monitor.job(
            "bronze_ingestion", input_table=source, output_table=bronze, attempt=attempt
        ):
            warehouse.table(bronze).replace(warehouse.read(source), load_id)
    if is_pending(silver):
        build_silver(warehouse, bronze, silver, load=load_id, monitor=monitor)
    if is_pending(gold):
        build_gold(warehouse, silver, gold, load=load_id, monitor=monitor)


def count_layer_rows(
    warehouse: Warehouse, run_key: str, tables: Sequence[str] = LAYERS
) -> DataFrame:
    """Return the underlying record count and the publishing attempt per layer and species for a completed run."""
    count_exprs = (count("*"), count("*"), F.sum("count_records"))
    layer_counts = []
    for layer, table, count_expr in zip(
        LAYERS, map(warehouse.table, tables), count_exprs
    ):
        counts_df = (
            table.read()
            .groupBy(lit(layer).alias("layer"), LABEL)
            .agg(count_expr.alias("count_records"))
        )
        layer_counts.append(
            counts_df.withColumn("attempt", lit(table.loads()[run_key]))
        )
    return reduce(DataFrame.unionByName, layer_counts)
