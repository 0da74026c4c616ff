"""Counters, spans and exceptions reported by instrumented services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from petalake.functions.pairs import build_pairs
from petalake.functions.times import seconds_between
from petalake.monitoring.cards import COLORS, build_message_card
from petalake.monitoring.events import ERROR, text_or_none


def aggregate_telemetry(records: DataFrame) -> DataFrame:
    """Aggregate record counts, counter totals and completed span durations by service, kind and name."""
    is_counter = col("kind") == "counter"
    is_span = col("kind") == "span"
    recorded_at = col("recorded_at")
    ended_at = col("ended_at")
    duration = when(ended_at >= recorded_at, seconds_between(recorded_at, ended_at))
    # Sum as decimals to avoid intermediate overflow from large positive and negative increments.
    total_amount = F.sum(coalesce("amount", lit(0)).cast("decimal(20,0)")).try_cast(
        "long"
    )
    return (
        records.dropDuplicates(["record_id"])
        .groupBy("service_name", "kind", "name")
        .agg(
            count("*").alias("record_count"),
            when(is_counter, total_amount).alias("total_amount"),
            when(is_span, count(duration)).alias("timed_spans"),
            when(is_span, coalesce(F.sum(duration), lit(0.0))).alias("total_seconds"),
            F.max(recorded_at).alias("last_seen"),
        )
    )


def exception_alerts(records: DataFrame) -> DataFrame:
    """Build one alert card per exception record, with the service name, exception type and context."""
    service = col("service_name")
    exception_type = col("name")
    context = col("detail")
    title = concat(
        lit("Exception in "), service, lit(": "), text_or_none(exception_type)
    )
    facts = build_pairs(
        {
            "Service": service,
            "Type": text_or_none(exception_type),
            "Context": text_or_none(context),
        }
    )
    card = build_message_card(
        title, text_or_none(context), lit(COLORS[ERROR]), facts, col("recorded_at")
    )
    return (
        records.where(col("kind") == "exception")
        .dropDuplicates(["record_id"])
        .select(
            "record_id",
            "recorded_at",
            service,
            exception_type.alias("exception_type"),
            context.alias("context"),
            title.alias("title"),
            card.alias("payload"),
        )
    )
