"""Parse raw log lines into entries, job events and metrics.

Lines shipped more than once are exact duplicates, so deduplication runs where the rows are fewest or
narrowest to minimize the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    when,
)

from petalake.functions.binding import evaluate_once
from petalake.functions.numbers import any_of, parse_decimal_number
from petalake.functions.times import parse_utc, utc_date
from petalake.logs.levels import normalize_level
from petalake.monitoring import events

LINE_KEY = ("log_file_id", "line_no")
ENTRY_COLUMNS = (
    "is_metric",
    "logged_at",
    "thread",
    "level",
    "logger",
    "context",
    "message",
)

# Matches the entry header in both log layouts. Capture groups: prefix, time, thread, level, logger and context.
ENTRY_HEADER_PATTERN = r"(METRIC )?(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) (?:\[([^\]]*)\] )?(\S+) +(\S+) (?:(\S*) )?- "

# Matches the date at the start of an entry, rejecting the invalid year 0000.
_DATE_PREFIX_PATTERN = r"\A(?:METRIC )?(?!0000)(\d{4}-\d\d-\d\d) "

_SCOPED_PATH_PATTERN = r"(?s)\A(data_quality|model)\.(.*)\.([^.]*)\z"


def deduplicate_lines(df: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Drop duplicates, keeping one row per file and line number.

    Duplicates match in every column, so ``key`` may include extra columns to reuse the existing partitioning.
    """
    return df.dropDuplicates(list(key))


def is_logger(full_name: str) -> Column:
    """Return whether an entry is from this logger. Some layouts keep only the last segment of the name."""
    return col("logger").isin(full_name, full_name.rpartition(".")[2])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the entry columns. ``logged_at`` is null if and only if the line is not a valid entry.

    Extracting groups individually would run the regex once per group. Instead, a single replacement
    rewrites the header with delimiters that cannot occur in the fields they terminate.
    """
    delimited = regexp_replace(
        "line", rf"(?s)\A(?:{ENTRY_HEADER_PATTERN}|.*)", "$2\t$4\t$5\t$6\t$3]"
    )
    time, level, logger, context, remainder = (get("_fields", i) for i in range(5))
    thread = substring_index(remainder, "]", 1)
    entry_columns = {
        "is_metric": col("line").startswith("METRIC "),
        "logged_at": _parse_entry_time(time),
        "thread": nullif(thread, lit("")),
        "level": normalize_level(level),
        "logger": logger,
        "context": nullif(context, lit("")),
        "message": substr(remainder, length(thread) + 2),
    }
    return (
        lines.withColumn("_fields", evaluate_once(split(delimited, "\t", 5)))
        .withColumns(entry_columns)
        .drop("_fields")
    )


def _parse_entry_time(text: Column) -> Column:
    return parse_utc(replace(text, lit(","), lit(".")))


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse lines and keep only valid entries. Does not deduplicate."""
    return parse_lines(lines).where(col("logged_at").isNotNull()).drop("line")


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Keep the raw lines that start with a date and add it as ``log_date``. All valid entries pass this filter."""
    log_date = regexp_extract("line", _DATE_PREFIX_PATTERN, 1).try_cast("date")
    return lines.where(col("line").rlike(_DATE_PREFIX_PATTERN)).withColumn(
        "log_date", log_date
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return unparseable lines: stack traces, banners, truncated or null lines, and lines with invalid timestamps."""
    return deduplicate_lines(
        lines.where(
            _parse_entry_time(
                regexp_extract("line", rf"\A{ENTRY_HEADER_PATTERN}", 2)
            ).isNull()
        )
    )


def extract_message_fields(lines: DataFrame) -> DataFrame:
    """Extract the job, status, error, table and model from entries that match a monitor message format."""
    candidates = lines.where(
        any_of(col("line").contains(prefix) for prefix in events.MESSAGE_PREFIXES)
    )
    calls = events.with_parsed_call(parse_entries(candidates)).where(
        col("kind").isNotNull()
    )
    model_name = events.by_kind({events.MODEL_METRICS: col("subject")}).alias(
        "model_name"
    )
    check_passed = col("passed").alias("check_passed")
    fields = calls.select(
        *LINE_KEY, "logged_at", *events.log_fields(), check_passed, model_name
    )
    output_columns = (
        "pipeline_name",
        "pipeline_status",
        "error_details",
        "table_name",
        "check_passed",
        "model_name",
    )
    return deduplicate_lines(fields.select(*LINE_KEY, "logged_at", *output_columns))


def _is_metric_entry() -> Column:
    return is_logger(events.METRICS_LOGGER) & col("message").contains("=")


def _metric_path() -> Column:
    return substring_index("message", "=", 1)


def _raw_value() -> Column:
    return substr("message", length(_metric_path()) + 2)


def extract_metric_values(lines: DataFrame) -> DataFrame:
    """Parse the metrics logger's ``path=value`` entries into scope, entity, metric name and value."""
    path = _metric_path()
    scope, entity, name = (
        when(
            path.rlike(_SCOPED_PATH_PATTERN),
            regexp_extract(path, _SCOPED_PATH_PATTERN, i),
        )
        for i in (1, 2, 3)
    )
    candidates = lines.where(
        col("line").contains("=") & col("line").contains("metrics ")
    )
    metric_entries = (
        parse_entries(candidates)
        .where(_is_metric_entry())
        .select(*LINE_KEY, "logged_at", "message")
    )
    return deduplicate_lines(metric_entries).select(
        *LINE_KEY,
        "logged_at",
        coalesce(scope, lit("job")).alias("scope"),
        entity.alias("entity"),
        coalesce(name, path).alias("metric_name"),
        _raw_value().alias("raw_value"),
        parse_decimal_number(_raw_value()).alias("metric_value"),
    )


def entry_documents(lines: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Build one log document per deduplicated entry, including the fields parsed from its message."""
    from_monitor = is_logger(events.MONITOR_LOGGER)
    from_metrics = is_logger(events.METRICS_LOGGER)
    full_logger = when(from_monitor, events.MONITOR_LOGGER).when(
        from_metrics, events.METRICS_LOGGER
    )
    metric_name = when(_is_metric_entry(), _metric_path())
    metric_value = when(_is_metric_entry(), parse_decimal_number(_raw_value()))
    calls = events.with_parsed_call(parse_entries(deduplicate_lines(lines, key)))
    return calls.withColumn("kind", when(from_monitor, col("kind"))).select(
        *LINE_KEY,
        "logged_at",
        "thread",
        "level",
        full_logger.otherwise(col("logger")).alias("logger"),
        "context",
        "message",
        *events.log_fields(),
        metric_name.alias("metric_name"),
        metric_value.alias("metric_value"),
        when(metric_name == "execution_time_seconds", metric_value).alias(
            "execution_time_seconds"
        ),
        when(metric_name == "record_count", metric_value.try_cast("long")).alias(
            "record_count"
        ),
        "environment",
        "host",
        "application",
        utc_date(col("logged_at")).alias("log_date"),
    )
