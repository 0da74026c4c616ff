"""Gold layer: average measures and row counts per species, by full refresh or incremental update."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from petalake.functions.times import utc_date
from petalake.monitoring.monitor import Monitor
from petalake.operators.checks import Rule
from petalake.quality.reporting import publish_checked
from petalake.quality.rules import AVERAGE_COLUMNS, GOLD_RULES
from petalake.schemas import LABEL, MEASURES
from petalake.sources.tables import LoadId, Table
from petalake.sources.warehouse import Warehouse

SUM_COLUMNS = tuple(f"sum_{measure}" for measure in MEASURES)


def species_aggregates() -> list[Column]:
    """Return the gold aggregate expressions: the mean of each measure and the row count."""
    means = (
        avg(measure).alias(name) for measure, name in zip(MEASURES, AVERAGE_COLUMNS)
    )
    return [*means, count("*").alias("count_records")]


def species_summary(silver: DataFrame) -> DataFrame:
    """Aggregate silver to one row per species, without normalizing the labels."""
    return silver.groupBy(LABEL).agg(*species_aggregates())


def build_gold(
    warehouse: Warehouse,
    source: str = "silver",
    target: str = "gold",
    *,
    rules: Sequence[Rule] = GOLD_RULES,
    strict: bool = False,
    load: LoadId | None = None,
    monitor: Monitor | None = None,
) -> DataFrame:
    """Aggregate ``source``, run the quality checks, then overwrite and return the gold table."""
    with (monitor or Monitor(warehouse)).job(
        "gold_aggregate", input_table=source, output_table=target
    ) as run:
        summary = species_summary(warehouse.read(source))
        return publish_checked(
            warehouse, target, summary, rules, run, strict=strict, load=load
        )


def _merge_with_stored_totals(
    table: Table,
    silver: DataFrame,
    keys: Sequence[str],
    count_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Add new rows to the table's stored sums and counts. Sums are used because means are not additive."""
    increments = silver.withColumnsRenamed(dict(zip(MEASURES, SUM_COLUMNS))).withColumn(
        count_col, lit(1).cast("long")
    )
    combined = (
        increments.unionByName(table.read(), allowMissingColumns=True)
        if table.exists()
        else increments
    )
    return combined.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in (count_col, *SUM_COLUMNS)), *extra_aggs
    )


def update_totals(table: Table, silver: DataFrame, load: LoadId) -> None:
    """Merge new clean rows into the stored gold aggregates. Idempotent per load."""
    new_rows = silver.withColumnRenamed("ingestion_timestamp", "last_ingested")
    totals = _merge_with_stored_totals(
        table,
        new_rows,
        [LABEL],
        "count_records",
        F.max("last_ingested").alias("last_ingested"),
    )
    means = {
        name: col(sum_col) / col("count_records")
        for name, sum_col in zip(AVERAGE_COLUMNS, SUM_COLUMNS)
    }
    table.replace(totals.withColumns(means), load)


def update_history(table: Table, silver: DataFrame, load: LoadId) -> None:
    """Merge new clean rows into the daily history of cumulative gold aggregates. Idempotent per load.

    Daily sums are stored alongside the running aggregates, so a late-arriving batch corrects its day and all
    later days without rereading earlier source rows. Each window partition has only one row per day.
    """
    new_rows = silver.withColumn("ingestion_date", utc_date(col("ingestion_timestamp")))
    daily_totals = _merge_with_stored_totals(
        table, new_rows, ["ingestion_date", LABEL], "new_records"
    )
    window = Window.partitionBy(LABEL).orderBy("ingestion_date")
    running_count = F.sum("new_records").over(window)
    means = {
        name: F.sum(sum_col).over(window) / running_count
        for name, sum_col in zip(AVERAGE_COLUMNS, SUM_COLUMNS)
    }
    table.replace(
        daily_totals.withColumns({**means, "count_records": running_count}), load
    )
