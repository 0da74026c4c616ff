"""Persist check results, report them to the monitor, and validate tables before publishing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import count, lit

from petalake.monitoring.monitor import JobRun, Monitor
from petalake.operators.checks import (
    ERROR,
    QualityError,
    Rule,
    build_check_results,
    figures,
    run_checks,
)
from petalake.quality.rules import LAYER_RULES
from petalake.sources.tables import LoadId
from petalake.sources.warehouse import Warehouse


def get_checks_table_name(table_name: str) -> str:
    """Return the name of the table that stores the latest check results for ``table_name``."""
    return f"{table_name}_checks"


def report_checks(
    run: JobRun, table_name: str, results: Sequence[Row], strict: bool
) -> None:
    """Emit one quality event with all results. If ``strict``, a failed error-level check raises ``QualityError``."""
    failed_checks = {
        row.check_name: row.observed
        for row in results
        if row.severity == ERROR and not row.passed
    }
    facts = {}
    for row in results:
        facts |= {row.check_name: row.observed, f"{row.check_name}_passed": row.passed}
    run.report_quality(table_name, not failed_checks, facts)
    if failed_checks and strict:
        raise QualityError(
            f"{table_name} failed these checks, with the observed values: {failed_checks}"
        )


def publish_checked(
    warehouse: Warehouse,
    target: str,
    df: DataFrame,
    rules: Sequence[Rule],
    run: JobRun,
    *,
    strict: bool = False,
    load: LoadId | None = None,
) -> DataFrame:
    """Stage ``df``, validate it and record the results before replacing ``target`` (write-audit-publish).

    Metrics are collected during the write unless a rule requires a shuffle. If a check fails in
    strict mode, readers continue to see the previous table version.
    """
    table = warehouse.table(target)
    observation = Observation()
    observe_on_write = not any(rule.needs_shuffle for rule in rules)
    metric_exprs = figures(df.schema, rules) if observe_on_write else []
    staged_version = table.draft(
        df.observe(observation, count("*").alias("rows written"), *metric_exprs)
    )
    if observe_on_write:
        observed_metrics = (
            lit(value).cast("double").alias(name)
            for name, value in observation.get.items()
        )
        results_df = build_check_results(
            warehouse.spark.range(0, 1, 1, 1).select(*observed_metrics), rules
        )
    else:
        results_df = run_checks(table.read_draft(staged_version), rules)
    report_checks(
        run,
        target,
        warehouse.publish(get_checks_table_name(target), results_df).collect(),
        strict,
    )
    table.publish(staged_version, load=load)
    run.metrics["record_count"] = observation.get["rows written"]
    return table.read()


def check_tables(
    warehouse: Warehouse, rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Run each table's rules and union the results, with the table name in the ``layer`` column."""
    result_dfs = (
        run_checks(warehouse.read(table_name), table_rules).select(
            lit(table_name).alias("layer"), "*"
        )
        for table_name, table_rules in rules.items()
    )
    return reduce(DataFrame.unionByName, result_dfs)


def summarise_layers(
    warehouse: Warehouse,
    rules: Mapping[str, Sequence[Rule]] = LAYER_RULES,
    target: str = "layer_quality",
    monitor: Monitor | None = None,
) -> DataFrame:
    """Run table-level checks on each layer, store the results, and emit one quality event per layer."""
    with (monitor or Monitor(warehouse)).job(
        "layer_quality", layers=",".join(rules)
    ) as run:
        summary_df = warehouse.publish(target, check_tables(warehouse, rules))
        rule_results = summary_df.collect()
        for layer in rules:
            report_checks(
                run,
                layer,
                [row for row in rule_results if row.layer == layer],
                strict=False,
            )
        return summary_df
