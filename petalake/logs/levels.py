"""Log levels and document routing by logger and level."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, upper, when

from petalake.monitoring.events import METRICS_LOGGER
from petalake.sources.tables import Table
from petalake.sources.warehouse import Warehouse

LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")

# Loggers that are too noisy below WARN.
QUIET_LOGGERS = (
    "org.apache.spark.storage",
    "org.apache.spark.scheduler.TaskSetManager",
    "org.apache.hadoop",
    "org.apache.parquet",
)

DROPPED = "dropped"


def normalize_level(level: Column) -> Column:
    """Uppercase the level and map Python's WARNING to WARN. Unknown levels are only uppercased."""
    return when(upper(level) == "WARNING", "WARN").otherwise(upper(level))


def is_error(level: Column) -> Column:
    """Return whether the level is ERROR or FATAL (case-insensitive)."""
    return upper(level).isin("ERROR", "FATAL")


@dataclass(frozen=True)
class RoutingRules:
    """Minimum levels and routes by logger name. Child loggers inherit the rule with the longest matching prefix."""

    min_levels: Mapping[str, str] = field(
        default_factory=lambda: dict.fromkeys(QUIET_LOGGERS, "WARN")
    )
    routes: Mapping[str, str] = field(
        default_factory=lambda: {METRICS_LOGGER: "metrics"}
    )
    default_level: str = "INFO"
    default_route: str = "main"

    def __post_init__(self) -> None:
        if unknown := {self.default_level, *self.min_levels.values()} - set(LEVELS):
            raise ValueError(f"Unknown levels {sorted(unknown)}; use one of {LEVELS}")


def _resolve_logger_setting(settings: Mapping[str, str], default: str) -> Column:
    logger = col("logger")
    longest_first = sorted(settings, key=len, reverse=True)
    matches = (
        when((logger == name) | logger.startswith(f"{name}."), settings[name])
        for name in longest_first
    )
    return coalesce(*matches, lit(default))


def with_route(documents: DataFrame, rules: RoutingRules) -> DataFrame:
    """Add ``min_level`` and ``route``. Documents with an unknown or below-minimum level are routed to ``DROPPED``."""
    severity_order = lit(list(LEVELS))
    min_level = _resolve_logger_setting(rules.min_levels, rules.default_level)
    meets_min_level = array_position(
        severity_order, normalize_level(col("level"))
    ) >= array_position(severity_order, min_level)
    route = when(
        meets_min_level, _resolve_logger_setting(rules.routes, rules.default_route)
    ).otherwise(DROPPED)
    return documents.withColumns({"min_level": min_level, "route": route})


def write_routes(
    warehouse: Warehouse, routed: DataFrame, table_name: str = "routed_logs"
) -> Table:
    """Write non-dropped documents in one pass, partitioned by route. Read a route with ``table.read([route])``."""
    table = warehouse.table(table_name, partition_by="route")
    table.replace(routed.where(col("route") != DROPPED).drop("min_level"))
    return table
