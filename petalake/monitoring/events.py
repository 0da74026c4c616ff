"""Convert monitor calls to log messages, structured log rows and metric lines, and parse messages back into calls."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    inline,
    lit,
    regexp_extract,
    when,
)

from petalake.functions.pairs import distinct_entries
from petalake.functions.times import utc_date, format_utc
from petalake.operators.merge import insert_new
from petalake.sources.warehouse import Warehouse

MONITOR_LOGGER = "app.monitoring"
METRICS_LOGGER = "app.metrics"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"

START = "start"
SUCCESS = "success"
ERROR = "error"
QUALITY = "quality"
MODEL_METRICS = "model_metrics"

# Job status reported by each call kind.
STATUS_BY_KIND = {START: "Started", SUCCESS: "Success", ERROR: "Failed"}

# Log message template for each call kind.
MESSAGE_TEMPLATES = {
    START: "Pipeline {subject} started",
    SUCCESS: "Pipeline {subject} completed successfully",
    ERROR: "Pipeline {subject} failed: {error}",
    QUALITY: "Data quality check for {subject}: {outcome}",
    MODEL_METRICS: "Model metrics logged for {subject}",
}

# Literal message prefixes, used to cheaply filter out unrelated log lines.
MESSAGE_PREFIXES = sorted(
    {template.partition("{")[0] for template in MESSAGE_TEMPLATES.values()}
)

# Name templates for logging a call's facts as metrics.
METRIC_NAME_TEMPLATES = {
    SUCCESS: "{name}",
    QUALITY: "data_quality.{subject}.{name}",
    MODEL_METRICS: "model.{subject}.{name}",
}

_MESSAGE_PATTERNS = {
    kind: r"(?s)\A"
    + template.format(subject=r"(\S+)", error="(.*)", outcome="(PASSED|FAILED)")
    + r"\z"
    for kind, template in MESSAGE_TEMPLATES.items()
}


def by_kind(values: Mapping[str, Column | str]) -> Column:
    """Map the ``kind`` column to its entry in ``values``, or null if there is none."""
    return coalesce(
        *(when(col("kind") == kind, value) for kind, value in values.items())
    )


def text_or_none(value: Column) -> Column:
    """Replace null with the string ``"None"`` to match Python's formatting."""
    return coalesce(value, lit("None"))


def is_failed_check() -> Column:
    """Return a predicate for failed quality checks. A null ``passed`` value counts as a failure."""
    return (col("kind") == QUALITY) & ~col("passed").eqNullSafe(True)


def _render_template(template: str, **values: Column) -> Column:
    segments = Formatter().parse(template)
    return concat(
        *(
            concat(lit(text), values[name]) if name else lit(text)
            for text, name, _, _ in segments
        )
    )


def format_call_message() -> Column:
    """Format a call's log message, or return null for an unknown kind."""
    values = {
        "subject": col("subject"),
        "error": text_or_none(col("error_text")),
        "outcome": when(col("passed"), "PASSED").otherwise("FAILED"),
    }
    return by_kind(
        {
            kind: _render_template(template, **values)
            for kind, template in MESSAGE_TEMPLATES.items()
        }
    )


def with_parsed_call(df: DataFrame) -> DataFrame:
    """Parse ``message`` into ``kind``, ``subject``, ``error_text`` and ``passed`` (null for non-monitor messages)."""
    message = col("message")
    kind = coalesce(
        *(
            when(message.rlike(pattern), kind)
            for kind, pattern in _MESSAGE_PATTERNS.items()
        )
    )
    subjects = {
        kind: regexp_extract(message, pattern, 1)
        for kind, pattern in _MESSAGE_PATTERNS.items()
    }
    return df.withColumn("kind", kind).withColumns(
        {
            "subject": by_kind(subjects),
            "error_text": by_kind(
                {ERROR: regexp_extract(message, _MESSAGE_PATTERNS[ERROR], 2)}
            ),
            "passed": by_kind({QUALITY: message.endswith("PASSED")}),
        }
    )


def log_fields() -> list[Column]:
    """Return the log schema columns derived from a monitor call."""
    subject = col("subject")
    return [
        by_kind(dict.fromkeys(STATUS_BY_KIND, subject)).alias("pipeline_name"),
        by_kind(STATUS_BY_KIND).alias("pipeline_status"),
        by_kind({QUALITY: subject}).alias("table_name"),
        by_kind({ERROR: col("error_text")}).alias("error_details"),
    ]


def build_event_rows(calls: DataFrame) -> DataFrame:
    """Build one structured log row per call so that dashboards do not have to parse text."""
    level = (
        when(col("kind") == ERROR, "ERROR")
        .when(is_failed_check(), "WARN")
        .otherwise("INFO")
    )
    return (
        calls.where(col("kind").isin(*MESSAGE_TEMPLATES))
        .dropDuplicates(["call_id"])
        .select(
            "call_id",
            col("called_at").alias("logged_at"),
            level.alias("level"),
            lit(MONITOR_LOGGER).alias("logger"),
            format_call_message().alias("message"),
            *log_fields(),
            "environment",
        )
    )


def append_events(
    warehouse: Warehouse, calls: DataFrame, target_table: str = "monitor_events"
) -> DataFrame:
    """Insert calls that are not already in the event table, and return the full table."""
    table = warehouse.table(target_table, partition_by="log_date")
    insert_new(
        table,
        build_event_rows(calls).withColumn("log_date", utc_date(col("logged_at"))),
        ["call_id", "log_date"],
    )
    return table.read()


def build_metric_lines(calls: DataFrame) -> DataFrame:
    """Format each job metric, check result and model metric as a metric log line."""
    facts = (
        calls.where(col("kind").isin(*METRIC_NAME_TEMPLATES))
        .dropDuplicates(["call_id"])
        .withColumn("time", format_utc(col("called_at"), LOG_TIME_FORMAT))
        .select(
            "call_id", "kind", "subject", "time", inline(distinct_entries(col("facts")))
        )
    )
    template_args = {"subject": col("subject"), "name": col("name")}
    name = by_kind(
        {
            kind: _render_template(template, **template_args)
            for kind, template in METRIC_NAME_TEMPLATES.items()
        }
    )
    value = text_or_none(col("value"))
    line = _render_template(
        "METRIC {time} INFO metrics - {name}={value}",
        time=col("time"),
        name=name,
        value=value,
    )
    return facts.select("call_id", name.alias("metric_name"), line.alias("line"))


def failure_alerts(calls: DataFrame) -> DataFrame:
    """Return one alert for each failed job and each failed quality check."""
    return (
        calls.where((col("kind") == ERROR) | is_failed_check())
        .dropDuplicates(["call_id"])
        .select(
            "call_id",
            by_kind({ERROR: "job_failed", QUALITY: "quality_failed"}).alias(
                "alert_type"
            ),
            "subject",
            format_call_message().alias("message"),
            "called_at",
            "environment",
        )
    )
