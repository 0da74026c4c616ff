"""Report job lifecycle events, data quality checks and metrics."""

from __future__ import annotations

import json
import logging
import secrets
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, inline, lit

from petalake.monitoring import events, posting
from petalake.monitoring.cards import build_alert_cards
from petalake.schemas import MONITOR_CALLS
from petalake.settings import Settings
from petalake.sources.inputs import create_empty_df
from petalake.sources.storage import Storage
from petalake.sources.warehouse import Warehouse

_event_log = logging.getLogger(events.MONITOR_LOGGER)
_metric_log = logging.getLogger(events.METRICS_LOGGER)
_event_log.addHandler(logging.NullHandler())


class Monitor:
    """Log each monitor call and persist it to the warehouse's ``monitor_calls`` directory.

    Each call is written immediately as a small JSON file, without a Spark job, so start events are
    visible while the job runs and failures are recorded even if all executors are lost. The directory
    can be used as a source for both batch and streaming analyses. Runs that share a monitor are
    chained: each run's parent is the previous run, which either triggered it or is being retried.

    If a webhook is configured, each call's card is posted synchronously. ``webhook_url`` overrides the
    session setting, and ``post`` replaces the default HTTP client.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        environment: str | None = None,
        webhook_url: str | None = None,
        post: posting.PostFunction | None = None,
    ):
        settings = Settings.of(warehouse.spark)
        self.spark = warehouse.spark
        self.folder = warehouse.location("monitor_calls")
        self.environment = environment or settings.environment
        self._webhook_url = webhook_url or settings.webhook_url
        self._post = post or posting.WebhookClient()
        self._receipts = warehouse.location("monitor_receipts")
        self._storage = Storage(self.spark, self.folder)
        self._last_run_id: int | None = None

    @contextmanager
    def job(self, name: str, /, **parameters: Any) -> Iterator[JobRun]:
        """Report a job's start, then its success or failure with the execution time. Also works as a decorator."""
        run = JobRun(self)
        self.record(
            run, events.START, name, parameters, parent_run_id=self._last_run_id
        )
        self._last_run_id = run.run_id
        start_time = time.monotonic()
        try:
            yield run
        except Exception as error:
            details = {
                "error_type": type(error).__name__,
                "execution_time_seconds": time.monotonic() - start_time,
            }
            self.record(run, events.ERROR, name, details, error_text=str(error))
            raise
        self.record(
            run,
            events.SUCCESS,
            name,
            {**run.metrics, "execution_time_seconds": time.monotonic() - start_time},
        )

    def calls(self) -> DataFrame:
        """Return all calls recorded by any monitor in this warehouse."""
        if not self._storage.exists(self.folder):
            return create_empty_df(self.spark, MONITOR_CALLS)
        return self.spark.read.schema(MONITOR_CALLS).json(self.folder)

    def unposted_calls(self) -> DataFrame:
        """Return the calls that had no card delivered to a webhook when they were recorded."""
        if not self._storage.exists(self._receipts):
            return self.calls()
        return self.calls().join(
            self.spark.read.schema("call_id long").json(self._receipts),
            "call_id",
            "anti",
        )

    def record(
        self,
        run: JobRun,
        kind: str,
        subject: str,
        facts: Mapping[str, Any],
        **extra_fields: Any,
    ) -> None:
        """Log, persist and post one call. ``extra_fields`` populates additional columns of the calls table."""
        call = {
            "call_id": secrets.randbits(63),
            "job_run_id": run.run_id,
            "called_at": datetime.now(timezone.utc).isoformat(timespec="microseconds"),
            "kind": kind,
            "subject": subject,
            "facts": [
                {"name": name, "value": None if value is None else str(value)}
                for name, value in facts.items()
            ],
            "environment": self.environment,
            **extra_fields,
        }
        _log_call(call, facts)
        for action, handler in (("store", self._keep), ("post", self._announce)):
            try:
                handler(call)
            except Exception:
                # Monitoring errors must not fail a healthy job or mask a failing job's exception.
                _event_log.exception(
                    "Could not %s a monitor call of %s", action, self.folder
                )

    def _keep(self, call: Mapping[str, Any]) -> None:
        self._storage.create(
            f"{self.folder}/call-{call['call_id']}.json", json.dumps(call)
        )

    def _announce(self, call: Mapping[str, Any]) -> None:
        if not self._webhook_url:
            return
        call_struct = from_json(lit(json.dumps(call)), MONITOR_CALLS)
        call_df = self.spark.range(0, 1, 1, 1).select(inline(array(call_struct)))
        for call_id, payload in (
            build_alert_cards(call_df).select("call_id", "payload").collect()
        ):
            _, outcome, status, error = posting.attempt(
                self._post, self._webhook_url, call_id, payload
            )
            if outcome == posting.DELIVERED:
                self._storage.create(
                    f"{self._receipts}/call-{call_id}.json",
                    json.dumps({"call_id": call_id}),
                )
            else:
                _event_log.warning(
                    "Could not post the card of call %s: %s (status %s)",
                    call_id,
                    error,
                    status,
                )


class JobRun:
    """A single job run. Values added to ``metrics`` are reported when the job succeeds."""

    def __init__(self, monitor: Monitor):
        self._monitor = monitor
        self.run_id = secrets.randbits(63)
        self.metrics: dict[str, Any] = {}

    def report_quality(
        self, table_name: str, passed: bool, check_results: Mapping[str, Any]
    ) -> None:
        """Report a table's overall data quality status and individual check results."""
        self._monitor.record(
            self, events.QUALITY, table_name, check_results, passed=passed
        )

    def report_model_metrics(
        self, model_name: str, metrics: Mapping[str, float]
    ) -> None:
        """Report a model's evaluation metrics."""
        self._monitor.record(self, events.MODEL_METRICS, model_name, metrics)


def _log_call(call: Mapping[str, Any], facts: Mapping[str, Any]) -> None:
    kind = call["kind"]
    subject = call["subject"]
    passed = call.get("passed", True)
    level = (
        logging.ERROR
        if kind == events.ERROR
        else logging.INFO if passed else logging.WARNING
    )
    outcome = "PASSED" if passed else "FAILED"
    _event_log.log(
        level,
        events.MESSAGE_TEMPLATES[kind].format(
            subject=subject, error=call.get("error_text"), outcome=outcome
        ),
    )
    if kind in events.METRIC_NAME_TEMPLATES:
        for name, value in facts.items():
            _metric_log.info(
                "%s=%s",
                events.METRIC_NAME_TEMPLATES[kind].format(subject=subject, name=name),
                value,
            )
