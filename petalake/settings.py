"""Deployment settings, read from the Spark configuration under ``spark.petalake``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

# Jobs never derive stored values from the system clock, so reruns are deterministic.
# Named queries use this run time unless the caller overrides it.
DEFAULT_RUN_TIME = datetime(2025, 4, 15, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Settings:
    """Deployment-specific configuration.

    Attributes:
        environment: Environment name recorded with every job event.
        webhook_url: URL that alert cards are posted to. If unset, no alerts are sent externally.
        alert_threshold: Dot product above which a vector pair triggers an alert.
        catalog_schema: Spark catalog schema in which every published table is registered as a view.
        broadcast_bytes: Maximum measured in-memory size of a lookup table for a broadcast join.
        window_rows: Maximum measured row count of a summary that is sorted with a plain window function.
        grace: Retention period for superseded files, so that in-flight reads can finish.
    """

    environment: str = "dev"
    webhook_url: str | None = None
    alert_threshold: float = 10.0
    catalog_schema: str | None = None
    broadcast_bytes: int = 128 * 1024 * 1024
    window_rows: int = 100_000
    grace: timedelta = timedelta(hours=1)

    @classmethod
    def of(cls, spark: SparkSession) -> Settings:
        """Load settings from the session configuration, using defaults for unset values."""

        def get_setting(name: str) -> str | None:
            return spark.conf.get(f"spark.petalake.{name}", None) or None

        return cls(
            environment=get_setting("environment") or cls.environment,
            webhook_url=get_setting("webhook.url"),
            alert_threshold=float(
                get_setting("alert.threshold") or cls.alert_threshold
            ),
            catalog_schema=get_setting("catalog.schema"),
            broadcast_bytes=int(get_setting("broadcast.bytes") or cls.broadcast_bytes),
            window_rows=int(get_setting("window.rows") or cls.window_rows),
            grace=timedelta(
                seconds=float(get_setting("grace.seconds") or cls.grace.total_seconds())
            ),
        )
