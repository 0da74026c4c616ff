"""Bronze ingestion job: load raw deliveries, quarantine malformed input, and run quality checks on every file."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    sort_array,
)

from petalake.layers import deliveries
from petalake.monitoring.monitor import Monitor
from petalake.operators.checks import (
    ERROR,
    QualityError,
    Rule,
    build_check_results,
    observe,
)
from petalake.quality.reporting import get_checks_table_name, report_checks
from petalake.quality.rules import DELIVERY_RULES
from petalake.sources.warehouse import Warehouse

_ROW_PARSERS = {"csv": deliveries.csv_rows, "json": deliveries.json_rows}
_REJECT_FINDERS = {"csv": deliveries.csv_refusals, "json": deliveries.json_refusals}

# Evaluated on the quarantine table, which has one row for each file with a missing or mismatched header.
_EXACT_COLUMNS_RULE = Rule(
    "exact_columns",
    lambda _: count_if(
        col("reason").isin(deliveries.EMPTY_FILE, deliveries.BAD_HEADER)
    ),
    at_most=0,
)


def quarantine_table_name(bronze_table: str) -> str:
    """Return the name of the table that stores a bronze table's rejected files and lines."""
    return f"{bronze_table}_quarantine"


def ingest(
    warehouse: Warehouse,
    source: str = "landing_files",
    target: str = "bronze",
    *,
    formats: Sequence[str] = ("csv",),
    rules: Sequence[Rule] = DELIVERY_RULES,
    strict: bool = False,
    min_rows: int = 0,
    monitor: Monitor | None = None,
) -> DataFrame:
    """Overwrite the bronze table with the rows parsed from the landing files, and return it.

    Rejected files and lines go to ``<target>_quarantine``; per-file results of ``rules`` and of the column
    check go to ``<target>_checks``. Failed checks do not remove rows. The job fails without publishing
    bronze if there are fewer than ``min_rows`` rows or, when ``strict`` is set, if a file fails a check.
    """
    with (monitor or Monitor(warehouse)).job(
        "bronze_ingestion", input_table=source, output_table=target
    ) as run:
        files = warehouse.read(source).where(col("file_format").isin(*formats))
        rows = reduce(
            DataFrame.unionByName,
            (_ROW_PARSERS[file_format](files) for file_format in formats),
        )
        rejects = reduce(
            DataFrame.unionByName,
            (_REJECT_FINDERS[file_format](files) for file_format in formats),
        )

        table = warehouse.table(target)
        write_metrics = Observation()
        draft = table.draft(
            rows.observe(write_metrics, count("*").alias("record_count"))
        )
        quarantine = warehouse.publish(quarantine_table_name(target), rejects)
        results = check_files(files, table.read_draft(draft), quarantine, rules)
        check_summary = (
            warehouse.publish(get_checks_table_name(target), results)
            .groupBy("check_name", "severity")
            .agg(
                count_if(~col("passed")).alias("observed"),
                bool_and("passed").alias("passed"),
            )
        )
        report_checks(run, target, sorted(check_summary.collect()), strict)
        if write_metrics.get["record_count"] < min_rows:
            raise QualityError(
                f"{target} would have {write_metrics.get['record_count']} rows, fewer than {min_rows}"
            )
        table.publish(draft)
        run.metrics |= write_metrics.get
        return table.read()


def check_files(
    files: DataFrame,
    bronze: DataFrame,
    quarantine: DataFrame,
    rules: Sequence[Rule] = DELIVERY_RULES,
) -> DataFrame:
    """Return one check result per file and rule. Metrics default to 0 for files that produced no rows."""
    file_metrics = (
        files.select("file_id")
        .distinct()
        .join(observe(bronze, rules, ["file_id"]), "file_id", "left")
        .join(
            observe(quarantine, [_EXACT_COLUMNS_RULE], ["file_id"]), "file_id", "left"
        )
    )
    return build_check_results(
        file_metrics.fillna(0), [*rules, _EXACT_COLUMNS_RULE], ["file_id"]
    )


def failed_files(file_checks: DataFrame) -> DataFrame:
    """Return the files that failed an error-severity check, with the names of those checks."""
    failures = file_checks.where((col("severity") == ERROR) & ~col("passed"))
    return failures.groupBy("file_id").agg(
        sort_array(collect_list("check_name")).alias("failed_checks")
    )
