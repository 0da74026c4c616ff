"""Build the structured log table, dashboard tables and alert cards from raw job logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from petalake.dashboards.panels import DASHBOARD
from petalake.logs import parsing
from petalake.monitoring import events
from petalake.monitoring.cards import build_alert_cards
from petalake.monitoring.monitor import Monitor
from petalake.operators.merge import repartition_for_write
from petalake.sources.warehouse import Warehouse


def monitor_logs(warehouse: Warehouse, source: str = "log_lines") -> DataFrame:
    """Rebuild ``log_entries``, ``log_rejects``, the ``dashboard_*`` tables and ``log_alert_cards``.

    Log lines are parsed into the log table once, and downstream steps read from that table. Returns
    daily activity per job and validated table. No alerts are sent.
    """
    with Monitor(warehouse).job("log_monitoring", input_table=source):
        lines_df = warehouse.read(source)
        log_table = warehouse.table("log_entries", partition_by="log_date")
        log_table.replace(
            repartition_for_write(parsing.entry_documents(lines_df), log_table)
        )
        warehouse.table("log_rejects").replace(parsing.get_rejected_lines(lines_df))
        entries_df = log_table.read()
        for name, build_panel in DASHBOARD.items():
            warehouse.table(f"dashboard_{name}").replace(build_panel(entries_df))

        calls_df = _parse_monitor_calls(entries_df)
        cards_df = build_alert_cards(calls_df).select(
            *parsing.LINE_KEY, "log_date", "subject", "title", "message", "payload"
        )
        return _aggregate_job_activity(
            calls_df, warehouse.publish("log_alert_cards", cards_df)
        )


def _parse_monitor_calls(entries_df: DataFrame) -> DataFrame:
    """Parse job status and quality calls from the monitor's log messages. ``facts`` is null, as the text omits them."""
    calls_df = events.with_parsed_call(
        entries_df.where(col("logger") == events.MONITOR_LOGGER)
    )
    return calls_df.where(
        col("kind").isin(*events.STATUS_BY_KIND, events.QUALITY)
    ).withColumns(
        {
            "called_at": col("logged_at"),
            "facts": lit(None).cast("array<struct<name:string,value:string>>"),
        }
    )


def _aggregate_job_activity(calls_df: DataFrame, cards_df: DataFrame) -> DataFrame:
    kind = col("kind")
    group_keys = ("log_date", "subject")
    alerts_df = cards_df.select(*group_keys, lit(True).alias("is_card"))
    return (
        calls_df.select(*group_keys, kind, "passed")
        .unionByName(alerts_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            count_if(kind == events.START).alias("started"),
            count_if(kind == events.SUCCESS).alias("succeeded"),
            count_if(kind == events.ERROR).alias("failed"),
            count_if(col("passed")).alias("checks_passed"),
            count_if(~col("passed")).alias("checks_failed"),
            count_if("is_card").alias("alerts"),
        )
    )
