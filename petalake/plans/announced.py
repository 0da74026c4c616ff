"""Medallion pipeline with quality gates and chat notifications, plus a preview of those notifications."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame

from petalake.layers.gold import species_summary
from petalake.layers.silver import clean_rows
from petalake.monitoring.cards import HEADINGS
from petalake.monitoring.monitor import Monitor
from petalake.operators import checks
from petalake.plans.medallion import LAYERS
from petalake.quality.reporting import publish_checked
from petalake.quality.rules import MIN_ROW_COUNT_RULE, ONE_ROW_PER_SPECIES
from petalake.schemas import INT, LONG, STRING, build_schema
from petalake.sources.inputs import create_df_from_records
from petalake.sources.warehouse import Warehouse

# For each layer: the transform applied to its upstream table, and the rule it must pass to be published.
_STAGES = (
    (lambda df: df, checks.row_count(at_least=1)),
    (clean_rows, MIN_ROW_COUNT_RULE),
    (species_summary, ONE_ROW_PER_SPECIES),
)

_RECEIVED_CARDS_SCHEMA = build_schema(
    position=INT,
    stage=STRING,
    kind=STRING,
    theme_color=STRING,
    record_count=LONG,
    tables_published=INT,
)


def run_with_quality_gates(
    warehouse: Warehouse, monitor: Monitor, source: str, tables: Sequence[str] = LAYERS
) -> None:
    """Publish the layers in order. If a layer fails its rule, raise ``QualityError`` without publishing it."""
    for upstream, table, (transform, rule) in zip((source, *tables), tables, _STAGES):
        with monitor.job(table, input_table=upstream) as run:
            publish_checked(
                warehouse,
                table,
                transform(warehouse.read(upstream)),
                [rule],
                run,
                strict=True,
            )


def preview_cards(
    warehouse: Warehouse, source: str = "measurements", tables: Sequence[str] = LAYERS
) -> DataFrame:
    """Run the pipeline with a stub webhook and return each card with the number of layers published at that point."""
    kind_by_heading = {heading: kind for kind, heading in HEADINGS.items()}
    received_cards = []

    def capture_card(url: str, body: str, key: str, timeout: float) -> int:
        card = json.loads(body)
        heading, _, stage = card["summary"].partition(": ")
        facts = {fact["name"]: fact["value"] for fact in card["sections"][0]["facts"]}
        count = facts.get("record_count") or facts.get("Check_row_count")
        tables_published = sum(warehouse.table(table).exists() for table in tables)
        fields = (
            stage,
            kind_by_heading[heading],
            card["themeColor"],
            count and int(float(count)),
            tables_published,
        )
        received_cards.append((len(received_cards) + 1, *fields))
        return 200

    with suppress(checks.QualityError):
        run_with_quality_gates(
            warehouse,
            Monitor(warehouse, webhook_url="preview", post=capture_card),
            source,
            tables,
        )
    return create_df_from_records(
        warehouse.spark, received_cards, _RECEIVED_CARDS_SCHEMA
    )
