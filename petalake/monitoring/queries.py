"""Named queries over monitor calls, job listings, telemetry and vector feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from petalake.monitoring import events, runs, telemetry, triggers, vector_alarm
from petalake.monitoring.cards import build_alert_cards
from petalake.monitoring.job_lists import find_job
from petalake.monitoring.webhook import CARDS_PER_CHUNK, CONNECTIONS, deliver_cards
from petalake.settings import Settings
from petalake.sources.inputs import read_input
from petalake.sources.warehouse import Warehouse

_CARD_COLUMNS = ("title", "message", "theme_color", "facts")


def _load_cards(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    calls = read_input(spark, data_dir, "monitor_calls")
    cards = build_alert_cards(
        calls.where(col("kind").isin(*kinds)).dropDuplicates(["call_id"])
    )
    return cards.select("call_id", "kind", *_CARD_COLUMNS, "payload")


def monitor_event_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append monitor calls to the event table as structured log rows."""
    stored_events = events.append_events(
        Warehouse(spark, output), read_input(spark, data_dir, "monitor_calls")
    )
    return stored_events.drop("log_date")


def monitor_metric_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write job metrics, quality check results and model metrics to a dedicated text log."""
    lines = events.build_metric_lines(read_input(spark, data_dir, "monitor_calls"))
    lines.select("line").write.text(Warehouse(spark, output).new_location("metric_log"))
    return lines


def run_alert_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store an alert card for every job start, success and failure."""
    cards = Warehouse(spark, output).publish(
        "run_cards", _load_cards(spark, data_dir, *events.STATUS_BY_KIND)
    )
    return cards.select(
        "call_id", events.by_kind(events.STATUS_BY_KIND).alias("status"), *_CARD_COLUMNS
    )


def quality_alert_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store an alert card for every quality check that did not pass."""
    cards = Warehouse(spark, output).publish(
        "quality_cards", _load_cards(spark, data_dir, events.QUALITY)
    )
    return cards.select("call_id", *_CARD_COLUMNS)


def model_metric_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store an alert card for every model metrics report, with numbers formatted to four decimal places."""
    cards = Warehouse(spark, output).publish(
        "model_cards", _load_cards(spark, data_dir, events.MODEL_METRICS)
    )
    return cards.select("call_id", *_CARD_COLUMNS)


def alert_webhook_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    connections: int = CONNECTIONS,
    cards_per_chunk: int = CARDS_PER_CHUNK,
) -> DataFrame:
    """Post all cards to the webhook, if configured, and return each card's delivery outcome."""
    ledger = Warehouse(spark, output).table("card_deliveries")
    cards = _load_cards(spark, data_dir, *events.MESSAGE_TEMPLATES)
    url = Settings.of(spark).webhook_url
    return deliver_cards(
        cards, ledger, url, connections=connections, cards_per_chunk=cards_per_chunk
    )


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and execution time of every job run."""
    return runs.get_run_outcomes(
        runs.run_states(read_input(spark, data_dir, "monitor_calls"))
    )


def run_trigger_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every run through its triggers and retries to its root run."""
    return runs.resolve_trigger_chains(read_input(spark, data_dir, "monitor_calls"))


def missed_triggers(
    spark: SparkSession,
    data_dir: str,
    next_jobs: Mapping[str, Sequence[str]] = triggers.DOWNSTREAM_JOBS,
) -> DataFrame:
    """Return successful runs that did not trigger a downstream job, with that job's next start time, if any."""
    return triggers.find_untriggered_jobs(
        read_input(spark, data_dir, "monitor_calls"), next_jobs
    )


def job_timeout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each job failed, was retried, or exceeded its configured timeout."""
    return runs.audit_timeouts(
        read_input(spark, data_dir, "monitor_calls"),
        read_input(spark, data_dir, "job_listings"),
    )


def next_job_lookup(
    spark: SparkSession, data_dir: str, name_part: str = "silver_transform"
) -> DataFrame:
    """Find the job downstream of bronze in each of the scheduler's job listings."""
    return find_job(read_input(spark, data_dir, "job_listings"), name_part)


def telemetry_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate service counters, spans and exceptions, and store one alert per exception."""
    records = read_input(spark, data_dir, "telemetry_records")
    Warehouse(spark, output).table("exception_alerts").replace(
        telemetry.exception_alerts(records)
    )
    return telemetry.aggregate_telemetry(records)


def vector_dot_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and log each vector pair's dot product, with a warning if it exceeds the configured threshold."""
    warehouse = Warehouse(spark, output)
    threshold = Settings.of(spark).alert_threshold
    pairs = read_input(spark, data_dir, "vector_pairs")
    scored_pairs = warehouse.publish(
        "vector_products", vector_alarm.score_pairs(pairs, threshold)
    )
    warehouse.table("vector_log").replace(
        vector_alarm.build_alarm_log(scored_pairs, threshold)
    )
    return scored_pairs.select("pair_id", "feed", "dot_product", "alert")


def random_vector_dots(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Run the vector alarm on seeded random pairs, generating one per distinct input pair."""
    pair_count = (
        read_input(spark, data_dir, "vector_pairs").select("pair_id").distinct().count()
    )
    pairs = vector_alarm.random_pairs(spark, pair_count, seed=seed)
    return vector_alarm.with_alarm(pairs, Settings.of(spark).alert_threshold)
