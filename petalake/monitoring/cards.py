"""Build message cards for chat notifications from monitor calls. This module does not send them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from petalake.functions.numbers import four_decimals
from petalake.functions.pairs import distinct_entries, named_entries, pair, build_pairs
from petalake.functions.times import format_utc
from petalake.monitoring.events import (
    ERROR,
    MODEL_METRICS,
    QUALITY,
    START,
    STATUS_BY_KIND,
    SUCCESS,
    by_kind,
    format_call_message,
    is_failed_check,
    text_or_none,
)

# Card title prefix and theme colour for each call kind.
HEADINGS = {
    START: "\N{ROCKET} Pipeline Started",
    SUCCESS: "\N{WHITE HEAVY CHECK MARK} Pipeline Success",
    ERROR: "\N{CROSS MARK} Pipeline Failed",
    QUALITY: "\N{WARNING SIGN}\N{VARIATION SELECTOR-16} Data Quality Alert",
    MODEL_METRICS: "\N{BAR CHART} Model Metrics",
}
COLORS = {
    START: "0078d4",
    SUCCESS: "36c5f0",
    ERROR: "e74c3c",
    QUALITY: "e74c3c",
    MODEL_METRICS: "0078d4",
}

SENDER = "Petalake"


def build_message_card(
    title: Column, text: Column, color: Column, facts: Column, timestamp: Column
) -> Column:
    """Build the MessageCard JSON payload for a chat webhook."""
    section = struct(
        title.alias("activityTitle"),
        concat(lit(f"{SENDER} - "), format_utc(timestamp, "yyyy-MM-dd HH:mm:ss")).alias(
            "activitySubtitle"
        ),
        text.alias("text"),
        facts.alias("facts"),
    )
    return to_json(
        struct(
            lit("MessageCard").alias("@type"),
            lit("https://schema.org/extensions").alias("@context"),
            title.alias("summary"),
            color.alias("themeColor"),
            array(section).alias("sections"),
        )
    )


def _standard_facts() -> Column:
    subject = col("subject")
    status = by_kind(STATUS_BY_KIND)
    job_facts = {"Pipeline": subject, "Status": status}
    facts_by_kind = {
        START: job_facts,
        SUCCESS: job_facts,
        ERROR: {**job_facts, "Error": col("error_text")},
        QUALITY: {"Table": subject, "Status": lit("FAILED")},
        MODEL_METRICS: {"Model": subject},
    }
    timestamp_fact = build_pairs(
        {"Timestamp": format_utc(col("called_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")}
    )
    return concat(
        by_kind({kind: build_pairs(facts) for kind, facts in facts_by_kind.items()}),
        timestamp_fact,
    )


def _format_custom_fact(fact: Column) -> Column:
    name = when(col("kind") == QUALITY, concat(lit("Check_"), fact["name"])).otherwise(
        fact["name"]
    )
    value = when(col("kind") == MODEL_METRICS, four_decimals(fact["value"])).otherwise(
        fact["value"]
    )
    return pair(name, value)


def build_alert_cards(calls: DataFrame) -> DataFrame:
    """Add ``title``, ``message``, ``theme_color``, ``facts`` and ``payload`` to calls, filtering out passed checks.

    Custom facts are appended after the standard facts and override any with the same name in place.
    """
    all_facts = concat(
        _standard_facts(), transform(named_entries(col("facts")), _format_custom_fact)
    )
    should_notify = col("kind").isin(*STATUS_BY_KIND, MODEL_METRICS) | is_failed_check()
    cards = calls.where(should_notify).withColumns(
        {
            "title": concat(by_kind(HEADINGS), lit(": "), col("subject")),
            "message": format_call_message(),
            "theme_color": by_kind(COLORS),
            "facts": transform(
                distinct_entries(all_facts),
                lambda fact: pair(fact["name"], text_or_none(fact["value"])),
            ),
        }
    )
    card_cols = map(col, ("title", "message", "theme_color", "facts", "called_at"))
    return cards.withColumn("payload", build_message_card(*card_cols))
